"""Erasing a device's voice data from every table that holds some of it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions import codec
from voxflow.functions.plan import fence, select_where
from voxflow.session import new_run_dir
from voxflow.sources import tables

TOPICS = ("voice_messages", "parsed_messages")
#: Tables about single commands, with the column that holds the command's id.
BY_COMMAND = {"transcripts": "id", "transcription_calls": "commandId"}


def _with_command_id(messages: DataFrame, name: str) -> DataFrame:
    """Messages with the id of the command they carry; null if the record is invalid."""
    decode = codec.decode_commands if name == "voice_messages" else codec.decode_parsed
    valid = F.col("error").isNull()
    if name == "parsed_messages":
        valid = valid & F.col("topic").isin(*schemas.RESULT_TOPICS)
    return decode(messages, "value").select(*messages.columns, F.when(valid, F.col("id")).alias("_id"))


def erase_device(spark: SparkSession, source: str, target: str, device: str) -> DataFrame:
    """Write all tables of ``source`` to ``target`` without the data of one device.

    Its commands are those in valid messages under its key. Their ids also mark messages under other keys,
    results, transcripts and service calls. All other rows stay as they are. Returns source (the table's
    name), records (its rows before) and erased. Nothing erased is left in any output; the list of ids is
    only held by the executors until the job ends.
    """
    key = F.lit(device).cast("binary")
    carrying = {name: _with_command_id(tables.read_table(spark, source, name), name) for name in TOPICS}
    own = [select_where(df, F.coalesce(F.col("key") == key, F.lit(False)) & F.col("_id").isNotNull(), "_id") for df in carrying.values()]
    ids = own[0].union(own[1]).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in carrying.items():
            kept = fence(df).filter(~F.col("key").eqNullSafe(key))
            kept = kept.join(ids.select(F.col("_id").cast("binary").alias("key")), "key", "left_anti").join(ids, "_id", "left_anti")
            kept.select(*schemas.MESSAGE.names).write.parquet(tables.table_path(target, name))
        for name, column in BY_COMMAND.items():
            df = tables.read_table(spark, source, name)
            df.join(ids.withColumnRenamed("_id", column), column, "left_anti").select(df.columns).write.parquet(
                tables.table_path(target, name))
    finally:
        ids.unpersist()
    counts = [(name, *(tables.read_table(spark, folder, name).count() for folder in (source, target))) for name in (*TOPICS, *BY_COMMAND)]
    return spark.createDataFrame([(name, before, before - after) for name, before, after in counts],
                                 "source string, records long, erased long")


def erase_device_data(spark: SparkSession, base: str, device: str = "dev-5e1f0c9a7b32d804") -> DataFrame:
    """Erase one device's data from all tables, into a new folder; rows before and erased per table."""
    return erase_device(spark, base, new_run_dir(spark, "erase_device_data"), device)
