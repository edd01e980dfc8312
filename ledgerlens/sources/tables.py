"""Append-only table snapshots on any Hadoop-compatible file system.

A table is a folder of numbered snapshots ``v=1``, ``v=2``, ...; each write
adds the next snapshot and never deletes or overwrites an earlier one, so a
failed or repeated job cannot damage data a reader is using. Readers take
the highest snapshot that Spark committed (it holds ``_SUCCESS``). Old
snapshots are left for the operator's retention policy. Where a
transactional table format is installed, its ``MERGE`` and ``overwrite``
replace this helper.

Job outputs live under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT = re.compile(r"^v=(\d+)$")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the tables at ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/ledgerlens/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def snapshots(spark: SparkSession, path: str) -> list[int]:
    """Committed snapshot numbers of the table at ``path``, ascending."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _SNAPSHOT.match(st.getPath().getName())
        if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _next_number(spark: SparkSession, path: str) -> int:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return 1
    taken = [int(m.group(1)) for st in fs.listStatus(p) if (m := _SNAPSHOT.match(st.getPath().getName()))]
    return max(taken, default=0) + 1


def latest_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, or None for a new table."""
    snaps = snapshots(spark, path)
    return f"{path}/v={snaps[-1]}" if snaps else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed snapshot as a DataFrame, or None."""
    latest = latest_path(spark, path)
    return spark.read.parquet(latest) if latest else None


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next snapshot of the table at ``path``; return its folder.

    The write fails rather than replace anything if the folder exists.
    """
    spark = df.sparkSession
    target = f"{path}/v={_next_number(spark, path)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table of its own in the shared work folder, read back.

    For results that are read more than once or must not be worked out again
    in another order after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/ledgerlens/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it is missing)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
