"""Merging a corrections feed (inserts, updates, deletes) into the ledger.

For each transaction the change with the latest ``changed_at`` wins, ties to
the larger ``change_id``; arrival order does not matter. A winning delete
removes the transaction; any other winner replaces (or inserts) the row with
its image, ``loaded_at`` set to its ``changed_at``.

A stored ledger is made of parts that are never rewritten: rows as delivered,
and changes. Applying a feed only adds a part with its winners, so a small feed
costs little however large the ledger is. Readers merge the parts. Once the
changes have grown to a fair share of the ledger, both are written as one new
part. A small ``state`` table names the parts that count; it is written last, so
a run that breaks off leaves nothing that readers see.

Merged rows keep the time and id of the change that last wrote them, and
deletes leave a tombstone row. A change therefore only replaces a row with a
newer one, so feeds may be applied again, in pieces or out of order, and the
result is the same. Changes are de-duplicated by ``change_id`` and reduced per
transaction before they meet the ledger, so the merge shuffles on
``transaction_id``, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import LEDGER_COLUMNS
from ledgerlens.sources.tables import read_latest, write_snapshot

IMAGE_COLUMNS = ["account_id", "date", "category", "vendor", "amount", "payment_method", "budget_allocated"]
MARK_COLUMNS = ["_changed_at", "_change_id", "_deleted"]

# The parts of a stored ledger, by snapshot folder, and the last change taken in.
STATE_SCHEMA = "last_change_id bigint, ledger array<string>, changes array<string>"


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change per transaction (copies by ``change_id`` count once)."""
    dedup = changes.dropDuplicates(["change_id"])
    image = F.struct("op", "changed_at", "change_id", *IMAGE_COLUMNS)
    win = dedup.groupBy("transaction_id").agg(F.max_by(image, F.struct("changed_at", "change_id")).alias("w"))
    return win.select("transaction_id", "w.*")


def as_stored(ledger: DataFrame) -> DataFrame:
    """A clean ledger with empty change marks, ready to store."""
    return ledger.select(
        *LEDGER_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(None).cast("bigint").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the winners of ``changes`` to a stored ledger (with marks).

    A winner replaces the stored row only when it is newer than the change
    that last wrote that row; rows never changed are always replaced.
    """
    win = winning_changes(changes)
    s = stored.alias("s")
    w = win.alias("w")
    joined = s.join(w, F.col("s.transaction_id") == F.col("w.transaction_id"), "full_outer")
    newer = F.col("w.transaction_id").isNotNull() & (
        F.col("s._changed_at").isNull()
        | (F.struct(F.col("w.changed_at"), F.col("w.change_id")) > F.struct(F.col("s._changed_at"), F.col("s._change_id")))
    )
    take = {
        "transaction_id": F.coalesce(F.col("s.transaction_id"), F.col("w.transaction_id")),
        **{c: F.when(newer, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")) for c in IMAGE_COLUMNS},
        "loaded_at": F.when(newer, F.col("w.changed_at")).otherwise(F.col("s.loaded_at")),
        "_changed_at": F.when(newer, F.col("w.changed_at")).otherwise(F.col("s._changed_at")),
        "_change_id": F.when(newer, F.col("w.change_id")).otherwise(F.col("s._change_id")),
        "_deleted": F.when(newer, F.col("w.op") == F.lit("delete")).otherwise(F.col("s._deleted")),
    }
    return joined.select(*[take[c].alias(c) for c in [*LEDGER_COLUMNS, *MARK_COLUMNS]])


def visible(stored: DataFrame) -> DataFrame:
    """The ledger as readers see it: tombstones dropped, nine columns."""
    return stored.filter(~F.col("_deleted")).select(*LEDGER_COLUMNS)


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """One-shot merge of a clean ledger and a feed, as the visible ledger."""
    return visible(merge_changes(as_stored(ledger), changes))


def _merged(spark: SparkSession, ledger: list[str], changes: list[str]) -> DataFrame:
    stored = spark.read.parquet(*ledger)
    return merge_changes(stored, spark.read.parquet(*changes)) if changes else stored


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The ledger stored at ``table`` with all its changes, as readers see it."""
    state = read_latest(spark, f"{table}/state").first()
    return visible(_merged(spark, state.ledger, state.changes))


def apply_txn_changes_to_table(
    spark: SparkSession, table: str, base: DataFrame, changes: DataFrame, rewrite_share: float = 0.2
) -> int | None:
    """Take new transactions of ``base`` and new ``changes`` into the ledger at ``table``.

    Transactions that the table has never held are added on every run; a
    stored row or tombstone stands against a later delivery. Once there are
    more than ``rewrite_share`` as many stored changes as ledger rows, the
    parts are written as one. Returns the last applied ``change_id``. Without
    new transactions and newer changes nothing is written.
    """
    stored = read_latest(spark, f"{table}/state")
    last, ledger, changed = (None, [], []) if stored is None else stored.first()
    fresh = as_stored(base)
    if ledger:
        fresh = fresh.join(spark.read.parquet(*ledger).select("transaction_id"), "transaction_id", "left_anti")
    pending = changes if last is None else changes.filter(F.col("change_id") > F.lit(last))
    new_last = pending.agg(F.max("change_id")).first()[0]
    grown = not ledger or not fresh.isEmpty()
    if not grown and new_last is None:
        return last
    if grown:
        ledger = [*ledger, write_snapshot(fresh, f"{table}/ledger")]
    if new_last is not None:
        changed = [*changed, write_snapshot(winning_changes(pending), f"{table}/changes")]
    if changed and spark.read.parquet(*changed).count() > rewrite_share * spark.read.parquet(*ledger).count():
        ledger, changed = [write_snapshot(_merged(spark, ledger, changed), f"{table}/ledger")], []
    last = last if new_last is None else new_last
    write_snapshot(spark.createDataFrame([(last, ledger, changed)], STATE_SCHEMA).coalesce(1), f"{table}/state")
    return last


# DuckDB statement of the merged ledger after one application of the feed.
APPLY_TXN_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT ON (transaction_id) * FROM spend_txns
  WHERE amount IS NOT NULL AND date IS NOT NULL
    AND date >= DATE '2000-01-01' AND date <= CAST(loaded_at AS DATE)
),
c AS (SELECT DISTINCT ON (change_id) * FROM txn_changes),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c)
  WHERE rn = 1
)
SELECT transaction_id, account_id, date, category, vendor, amount, payment_method, budget_allocated, loaded_at
FROM v ANTI JOIN w USING (transaction_id)
UNION ALL
SELECT transaction_id, account_id, date, category, vendor, amount, payment_method, budget_allocated,
       changed_at AS loaded_at
FROM w WHERE op <> 'delete'
"""
