"""Folder sources: audio clips as binary files, JSON command files as whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas


def read_audio_folder(spark: SparkSession, path: str, glob: str | None = "*.flac") -> DataFrame:
    """List a clip folder recursively: one row (path, modificationTime, length, content) per file.

    ``glob`` filters file names while listing, so other files are never
    read (use None to list everything). Zero-byte files are skipped by
    Spark's binaryFile source.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def watch_audio_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       glob: str | None = "*.flac") -> DataFrame:
    """A stream of newly arriving clip files, oldest modification time first.

    Spark's file sources give no row for a zero-length file; when empty
    clips must be seen, stream a file listing instead (``listing_stream``).
    """
    reader = (spark.readStream.format("binaryFile").schema(schemas.AUDIO_FILE)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_text_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read every file under ``path`` whole: one row (path, modificationTime, content) per file."""
    reader = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modificationTime"),
                     F.col("value").alias("content"))


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of file-listing rows (path, modificationTime, length, content).

    A lister (or an upstream landing job) appends one row per arriving file
    to Parquet files under ``folder``; unlike a binary file watch, empty
    files arrive as rows too.
    """
    reader = spark.readStream.schema(schemas.AUDIO_FILE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
