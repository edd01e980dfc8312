"""Parsing raw CSV statement lines into typed ledger rows.

Statement files arrive as lines (``file_id``, ``line_no``, ``line``). Line 1
of every file is the header and is skipped whatever it holds; one trailing
carriage return is removed and lines then empty are skipped. Fields split at
commas outside double quotes; a quoted field loses its outer quotes and
doubled quotes become one.

A line is valid when it has exactly seven fields, a non-empty id, a real
``yyyy-MM-dd`` date, an amount of an optional minus, digits and at most two
decimals, and a budget that is empty or of that form. Valid lines become
rows of the seven statement columns with an empty text field as NULL;
anything else goes to quarantine with its raw text and a reason.

Parsing is pure column expressions (regular expressions and ``try_*``
casts), so each line is handled in place without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import snapshots, write_snapshot

# One field after a leading comma: plain characters or quoted sections.
# It never backtracks, so its depth does not grow with the field.
_FIELD = r',((?:[^,"]++|"[^"]*+")*+)'
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

STATEMENT_COLUMNS = [
    "file_id",
    "line_no",
    "account_id",
    "transaction_id",
    "date",
    "category",
    "vendor",
    "amount",
    "payment_method",
    "budget_allocated",
]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, or NULL when quotes do not balance."""
    s = F.concat(F.lit(","), line)
    tokens = F.regexp_extract_all(s, F.lit(_FIELD), 1)
    rebuilt = F.array_join(F.transform(tokens, lambda t: F.concat(F.lit(","), t)), "")
    return F.when(rebuilt == s, tokens)


def unquote(field: Column) -> Column:
    """Drop a field's outer quotes and undouble inner quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def parse_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse statement lines; returns every data line with ``ok`` and ``reason``.

    Columns: the statement columns (typed; NULL where invalid), ``line``
    (the raw text), ``ok`` and ``reason`` (NULL when ok), and the columns of
    ``lines`` named in ``carry``.
    """
    body = lines.filter(F.col("line_no") != 1).withColumn("text", F.regexp_replace("line", r"\r\z", ""))
    body = body.filter(F.col("text") != "")
    # The split is emitted by a generator, one row per line, so filters on
    # the parsed fields are not rewritten to repeat the split for each use.
    parsed = body.select("*", F.explode(F.array(split_fields(F.col("text")))).alias("fields"))
    f = [unquote(F.try_element_at("fields", F.lit(i))) for i in range(1, 8)]
    n = F.size("fields")
    amount_ok = F.coalesce(f[4].rlike(_MONEY), F.lit(False))
    budget_ok = (f[6] == F.lit("")) | F.coalesce(f[6].rlike(_MONEY), F.lit(False))
    date_val = F.when(f[1].rlike(_DATE), F.try_to_date(f[1], "yyyy-MM-dd"))
    amount_val = F.when(amount_ok, f[4].try_cast("decimal(18,2)"))
    budget_val = F.when(f[6] != F.lit(""), f[6].try_cast("decimal(18,2)"))
    reason = (
        F.when(F.col("fields").isNull(), F.lit("unbalanced_quotes"))
        .when(n != 7, F.lit("field_count"))
        .when(f[0] == F.lit(""), F.lit("empty_id"))
        .when(date_val.isNull(), F.lit("bad_date"))
        .when(amount_val.isNull(), F.lit("bad_amount"))
        .when(~budget_ok | (budget_val.isNull() & (f[6] != F.lit(""))), F.lit("bad_budget"))
    )
    typed = parsed.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        "account_id",
        f[0].alias("transaction_id"),
        date_val.alias("date"),
        _empty_to_null(f[2]).alias("category"),
        _empty_to_null(f[3]).alias("vendor"),
        amount_val.alias("amount"),
        _empty_to_null(f[5]).alias("payment_method"),
        budget_val.alias("budget_allocated"),
        "line",
        reason.alias("reason"),
        *carry,
    )
    return typed.withColumn("ok", F.col("reason").isNull())


def statement_rows(lines: DataFrame) -> DataFrame:
    """The valid lines as typed ledger rows, one per line (keyed by file and line)."""
    return parse_lines(lines).filter("ok").select(*STATEMENT_COLUMNS)


def statement_quarantine(lines: DataFrame) -> DataFrame:
    """The invalid data lines with ``file_id``, ``line_no``, raw text and reason."""
    return parse_lines(lines).filter(~F.col("ok")).select("file_id", "line_no", "account_id", "line", "reason")


def ingest_statement_files(spark: SparkSession, lines: DataFrame, table: str) -> str | None:
    """Append the rows of files not yet in the statement ledger at ``table``.

    A run commits one snapshot, partitioned by ``status``: ``clean`` rows,
    ``quarantine`` lines, and a ``file`` row for each file taken in. A run
    that breaks off leaves nothing that readers see; files of committed
    snapshots are left out, so a rerun adds nothing. Returns the snapshot
    written, or None when there was nothing new.
    """
    done = _appended(spark, table, "file")
    new_lines = lines if done is None else lines.join(done.select("file_id"), on="file_id", how="left_anti")
    files = new_lines.select("file_id").distinct()
    if files.isEmpty():
        return None
    status = F.when(F.col("ok"), F.lit("clean")).otherwise(F.lit("quarantine"))
    parsed = parse_lines(new_lines).withColumn("status", status).drop("ok")
    taken = files.withColumn("status", F.lit("file"))
    return write_snapshot(parsed.unionByName(taken, allowMissingColumns=True), f"{table}/lines", ["status"])


def _appended(spark: SparkSession, table: str, status: str) -> DataFrame | None:
    """Rows with ``status`` of all committed snapshots, or None before the first."""
    paths = [f"{table}/lines/v={n}" for n in snapshots(spark, f"{table}/lines")]
    if not paths:
        return None
    schema = f"{_STATEMENT_SCHEMA}, line string, reason string, status string"
    return spark.read.schema(schema).option("basePath", f"{table}/lines").parquet(*paths).filter(F.col("status") == status)


def read_statement_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every ingested statement row: the union of all appended snapshots."""
    rows = _appended(spark, table, "clean")
    return spark.createDataFrame([], _STATEMENT_SCHEMA) if rows is None else rows.select(*STATEMENT_COLUMNS)


def read_statement_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Every line set aside, with its raw text and reason."""
    columns = ["file_id", "line_no", "account_id", "line", "reason"]
    rows = _appended(spark, table, "quarantine")
    return spark.createDataFrame([], "file_id bigint, line_no int, account_id bigint, line string, reason string") if rows is None else rows.select(*columns)


_STATEMENT_SCHEMA = (
    "file_id bigint, line_no int, account_id bigint, transaction_id string, date date, category string, "
    "vendor string, amount decimal(18,2), payment_method string, budget_allocated decimal(18,2)"
)
