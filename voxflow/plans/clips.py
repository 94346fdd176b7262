"""The whole system over a folder of clips: load them, route them, read the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow.plans import loading, routing
from voxflow.session import new_run_dir
from voxflow.sources import sinks, tables


def route_clips(listing: DataFrame, run: str) -> DataFrame:
    """Load a listing of clip files onto an input topic, route it, and return each file's result.

    Everything is kept under ``run``: the commands as JSON files, the input topic, and the outputs of the
    routing job, quarantine included. Files that are too short or set aside have no row.
    """
    spark, commands = listing.sparkSession, loading.ingest_clips(listing)
    loading.export_commands(commands, f"{run}/json")
    loading.publish(loading.command_messages(loading.read_export(spark, f"{run}/json")), f"{run}/topic")
    routing.run_routing_job(loading.read_topic_folder(spark, f"{run}/topic"), f"{run}/routed")
    results = sinks.decode_routed_results(sinks.read_destination(spark, f"{run}/routed"))
    paths = commands.select("path", F.col("id").alias("key"))
    return results.join(paths, "key").select("path", "topic", "key", "id", "textCommand", "probability", "language")


def process_clip_folder(spark: SparkSession, base: str) -> DataFrame:
    """From clip files to published results, one row per file whose command was routed."""
    return route_clips(tables.audio_files(spark, base), new_run_dir(spark, "process_clip_folder"))
