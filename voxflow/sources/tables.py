"""Batch readers for topic dumps and lookup tables stored as Parquet.

A topic dump is a folder (or file) of message rows with the Kafka source
layout; reading it with an explicit schema lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (key, value, topic, partition, offset, timestamp, timestampType)."""
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def draw(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A random share of the rows of a Parquet scan, each drawn on its own.

    A row's file name and its number in the file decide, so every run draws the same rows, however
    many tasks read them, and copies of a record are drawn independently.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return stored.filter(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def voice_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The input topic dump."""
    return read_table(spark, base_dir, "voice_messages")


def parsed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result topics dump."""
    return read_table(spark, base_dir, "parsed_messages")


def transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known transcripts by command id (the lookup table)."""
    return read_table(spark, base_dir, "transcripts")


def audio_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing of the clip folder, one row per file with its content."""
    return read_table(spark, base_dir, "audio_files")


def command_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing of the JSON command-file folder, one row per file with its text."""
    return read_table(spark, base_dir, "command_files")


def transcription_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of calls to the transcription service."""
    return read_table(spark, base_dir, "transcription_calls")
