"""One ledger from two sources: the delivered ledger and raw statement files.

A transaction may be in either or both, and in several files. The delivered
ledger counts first, then the statement row received last. All rows of both
sources are ranked and reduced per ``transaction_id`` in one shuffle, which
also removes delivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import CSV_COLUMNS, CLEAN_LEDGER_SQL, is_valid
from ledgerlens.sources.statements import parse_lines
from ledgerlens.sources.tables import write_snapshot

UNIFIED_COLUMNS = ["transaction_id", "account_id", *CSV_COLUMNS[1:], "source"]


def unify_ledger(txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Each valid transaction once, with ``source`` (``ledger`` or ``statement``).

    ``txns`` is a delivered ledger with its copies and invalid rows, ``lines``
    are statement lines (see ``sources.statements``). Of several statement
    rows the one with the latest ``received_at`` counts, then the larger
    ``file_id``, then ``line_no``.
    """
    received = lines.select("file_id", "line_no", "account_id", "line", "received_at")
    from_lines = parse_lines(received, carry=["received_at"]).filter("ok").withColumn("source", F.lit("statement"))
    delivered = txns.filter(is_valid()).withColumn("source", F.lit("ledger"))
    both = delivered.select(*UNIFIED_COLUMNS).unionByName(
        from_lines.select(*UNIFIED_COLUMNS, "received_at", "file_id", "line_no"), allowMissingColumns=True
    )
    rank = F.struct(F.col("source") == "ledger", "received_at", "file_id", "line_no")
    row = F.struct(*UNIFIED_COLUMNS[1:])
    return both.groupBy("transaction_id").agg(F.max_by(row, rank).alias("r")).select("transaction_id", "r.*")


def write_unified_ledger(spark: SparkSession, txns: DataFrame, lines: DataFrame, table: str) -> str:
    """Write the unified ledger as the next snapshot of ``table``; the same sources give the same rows."""
    return write_snapshot(unify_ledger(txns, lines), table)


# DuckDB statement over lines parsed by its own CSV rules: fields outside quotes split at commas.
UNIFY_LEDGER_SQL = f"""
WITH v AS ({CLEAN_LEDGER_SQL}),
l AS (SELECT *, regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',((?:[^,"]|"[^"]*")*)', 1) AS raw
      FROM export_lines WHERE line_no <> 1),
f AS (SELECT * EXCLUDE raw, raw, list_transform(raw, lambda x:
        CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS a FROM l),
s AS (
  SELECT a[1] AS transaction_id, account_id, try_cast(a[2] AS DATE) AS date, nullif(a[3], '') AS category, nullif(a[4], '') AS vendor,
         try_cast(a[5] AS DECIMAL(18, 2)) AS amount, nullif(a[6], '') AS payment_method,
         try_cast(nullif(a[7], '') AS DECIMAL(18, 2)) AS budget_allocated, received_at, file_id, line_no
  FROM f
  WHERE len(a) = 7 AND a[1] <> '' AND regexp_full_match(a[2], '\\d{{4}}-\\d\\d-\\d\\d') AND try_cast(a[2] AS DATE) IS NOT NULL
    AND regexp_full_match(a[5], '-?\\d+(\\.\\d{{1,2}})?') AND regexp_full_match(a[7], '(-?\\d+(\\.\\d{{1,2}})?)?')
    AND array_to_string(list_transform(raw, lambda x: ',' || x), '') = ',' || regexp_replace(line, '\\r$', '')
)
SELECT transaction_id, account_id, date, category, vendor, amount, payment_method, budget_allocated, 'ledger' AS source FROM v
UNION ALL
SELECT * EXCLUDE (received_at, file_id, line_no), 'statement' AS source FROM (
  SELECT DISTINCT ON (transaction_id) * FROM s ORDER BY transaction_id, received_at DESC, file_id DESC, line_no DESC)
WHERE transaction_id NOT IN (SELECT transaction_id FROM v)
"""
