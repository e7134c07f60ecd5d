"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.storage import write_parquet
from lakeforge.workspace import new_run_dir

HASH_SPACE = 1 << 30
_made: ContextVar[list[str] | None] = ContextVar("tables stored so far", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared job folder and read it back: the result survives lost
    executors, has a short lineage and known size, and is computed once."""
    folder = new_run_dir(df.sparkSession, f"llm/{job}")
    if (made := _made.get()) is not None:
        made.append(folder)
    return write_parquet(df, folder)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The folders of all tables that :func:`stored` writes inside, in order."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def delete_tables(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables that this run stored and needs no more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, id_column: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more), chosen by a hash of the id, so
    that retries and reruns choose the same ones."""
    total = df.select(id_column).count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(HASH_SPACE))
                    < int(rows / total * HASH_SPACE))


def maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows; otherwise Spark
    joins it by shuffling."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches of whole texts into portions, so that what a task makes of them stays small.

    Python workers live on from task to task; memory that Arrow has freed goes back after each batch.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text into pieces of about ``size`` characters, after white space where
    there is some, so that memory stays bounded; other texts come back whole."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + size // 2, start + size) + 1 or start + size
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Add ``whole``: the components of ``embedding``, times ``scale``, rounded down.  Vectors that are
    null or hold a null or non-finite component, or one of 2**26 or more after scaling, are left out."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    within = F.forall(F.col("__scaled"), lambda x: F.coalesce(F.abs(x) < (1 << 26), F.lit(False)))
    return (vectors.drop("whole").withColumn("__scaled", scaled).where(within)
            .withColumn("whole", F.transform("__scaled", lambda x: F.floor(x).cast("int"))).drop("__scaled"))
