"""What the text operators share: reading texts, words, and running Python over Arrow batches."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.deploy import ship_package
from ledgerlens.sources.tables import work_root

# ASCII white space, where bytes.split() cuts words.
WHITE = b" \t\n\r\x0b\x0c"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``table`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of anything but ASCII white space."""
    return text.split()


def id_remainder(doc_id: int | None, divisor: int) -> int:
    """Where a document falls in a fixed split of the corpus; a null id falls at -1, in no held-out part."""
    return -1 if doc_id is None else zlib.crc32(str(doc_id).encode()) % divisor


def map_rows(
    df: DataFrame,
    make: Callable[[], Callable[[dict[str, list]], Iterable[dict[str, list]]]],
    schema: str,
    rows: int = 512,
) -> DataFrame:
    """Run Python over ``df`` in slices of at most ``rows`` rows.

    ``make()`` runs once per task and returns a function from a slice's
    columns (lists) to any number of column sets with the fields of
    ``schema``; if that function has an attribute ``finish``, it is called
    after the task's last slice and returns column sets too. Slices keep the
    Python objects of one step small whatever the size of an Arrow batch.
    """
    ship_package(df.sparkSession)
    target = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                for columns in step(batch.slice(at, rows).to_pydict()):
                    yield pa.RecordBatch.from_pydict(columns, schema=target)
        for columns in getattr(step, "finish", tuple)():
            yield pa.RecordBatch.from_pydict(columns, schema=target)

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, make: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``df``, with all their columns, whose ``text`` passes the test that ``make()`` returns."""
    ship_package(df.sparkSession)
    at = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch.column(at)], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, in the session's shared work folder."""
    return f"{work_root(spark)}/ledgerlens-{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared work folder: lineage ends here, and no lost executor undoes it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
