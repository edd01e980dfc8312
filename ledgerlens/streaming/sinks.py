"""Write-once micro-batch output for sinks the file sink cannot serve.

Update-mode results go through ``foreachBatch``. A micro-batch that fails
after writing is replayed with the same input and state, so it produces the
same rows; ``write_batch_once`` therefore writes a batch's rows only if no
committed copy exists, and never deletes or replaces anything. Each batch
folder holds snapshots ``v=1``, ``v=2``, ... (see ``sources.tables``); an
interrupted write leaves no ``_SUCCESS`` and is ignored by readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import snapshots, subfolders, write_snapshot


def write_batch_once(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store micro-batch ``batch_id`` under ``table`` unless it is already there."""
    path = f"{table}/batch={batch_id}"
    if snapshots(batch.sparkSession, path):
        return
    write_snapshot(batch, path)


def committed_batches(spark: SparkSession, table: str, since: int = 0, before: int | None = None) -> dict[int, str]:
    """Folder of the first committed snapshot of every stored batch from ``since`` up to, not including, ``before``."""
    out = {}
    for name in subfolders(spark, table):
        if name.startswith("batch="):
            number = int(name.removeprefix("batch="))
            if number >= since and (before is None or number < before):
                snaps = snapshots(spark, f"{table}/{name}")
                if snaps:
                    out[number] = f"{table}/{name}/v={snaps[0]}"
    return out


def read_batches(spark: SparkSession, table: str, schema: str, since: int = 0, before: int | None = None) -> DataFrame:
    """The stored batches in that range with a ``batch`` column (the micro-batch id)."""
    paths = committed_batches(spark, table, since, before)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    df = spark.read.schema(f"{schema}, batch bigint, v int").option("basePath", table).parquet(*paths.values())
    return df.drop("v")


# Every so many micro-batches all rows are stored, not only changed ones, so readers need not go back further.
ALL_ROWS_EVERY = 50


def writes_all(batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` must store every row of a table read by ``read_newest``."""
    return batch_id % ALL_ROWS_EVERY == 0


def read_newest(spark: SparkSession, table: str, schema: str, key: Sequence[str], before: int) -> DataFrame:
    """The newest row per ``key`` as it stood when micro-batch ``before`` began."""
    since = max(before - 1, 0) // ALL_ROWS_EVERY * ALL_ROWS_EVERY
    log = read_batches(spark, table, schema, since, before)
    rest = [c for c in log.columns if c not in (*key, "batch")]
    return log.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("r")).select(*key, "r.*")
