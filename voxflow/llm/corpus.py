"""Reading the corpus tables, and small steps that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.sources import tables as sources

#: Ids up to this number (8 bytes each) may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder."""
    return spark.read.parquet(sources.table_path(tables, name))


def held_out(doc_id: Column | str, folds: int) -> Column:
    """Whether a document is in the fold that is kept from training (a null id is not)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files: nothing is computed twice, and a lost executor costs only the
    running stage.
    """
    path = session.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(ids: DataFrame) -> DataFrame:
    """Mark a table of ids for broadcast if it is small; ``ids`` should be cheap to count."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
