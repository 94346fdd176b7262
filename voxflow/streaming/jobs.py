"""Structured Streaming versions of the jobs.

The routing job is stateless, so the streaming plan is the batch plan over
a streaming source: ``route_records`` labels each micro-batch and one file
sink, partitioned by destination, receives both result topics and the
quarantine output. The checkpoint records source progress and the sink's
commit log, so a restart reads only input that was not committed, and the
file sink's metadata log makes its output exactly-once when read from the
sink root.

Sources are Kafka topics (``kafka_messages``) or folders of message files
(``folder_messages``), both with the message schema and both starting at
the earliest record on first start.
"""

from __future__ import annotations

import re
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxflow import schemas
from voxflow.operators.services import FixedTranslator
from voxflow.plans import results as result_plans
from voxflow.plans.loading import ingest_clips
from voxflow.plans.reports import dedupe_messages
from voxflow.plans.routing import (INVALID_RECORD, Transcribe, apply_error_policy, decode_messages,
                                   lookup_transcriber, route_records)
from voxflow.session import new_run_dir
from voxflow.sources import files, sinks, tables


def folder_messages(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic stored as a folder of Parquet message files, read as a stream.

    Existing files are read first (oldest first), then new arrivals.
    """
    reader = spark.readStream.schema(schemas.MESSAGE).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Kafka topics read as a stream from the earliest offset, message schema only.

    A topic has far fewer partitions than a cluster has cores, so the offset
    ranges are split into at least ``min_partitions`` tasks (default: the
    cluster's parallelism) without a shuffle. Needs the spark-sql-kafka
    package on the classpath.
    """
    splits = min_partitions or spark.sparkContext.defaultParallelism
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
              .option("minPartitions", str(splits)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in schemas.MESSAGE.fields])


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="0 seconds")


def start_routing(messages: DataFrame, out_dir: str | None, checkpoint: str, available_now: bool = True,
                  query_name: str | None = None, transcribe: Transcribe | None = None, translator=None,
                  on_error: str = "quarantine", kafka_servers: str | None = None) -> StreamingQuery:
    """Start the routing job over a message stream, writing through one routed sink.

    ``transcribe``, ``translator`` and ``on_error`` are those of the batch job (``run_routing_job``).
    Results go to files under ``out_dir`` or, with ``kafka_servers``, each to the Kafka topic that its
    destination names; Kafka may get a record twice if the job is restarted.
    """
    labelled = route_records(decode_messages(messages), transcribe, translator)
    routed = sinks.routed_messages(apply_error_policy(labelled, on_error))
    if (out_dir is None) == (kafka_servers is None):
        raise ValueError("name either an output folder or Kafka servers")
    if kafka_servers:
        writer = (sinks.kafka_records(routed).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers).option("includeHeaders", "true"))
    else:
        writer = routed.writeStream.format("parquet").partitionBy("destination").option("path", out_dir)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after_commits(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0) -> int:
    """Stop a running query cleanly once ``batches`` micro-batches have committed."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            break
        time.sleep(0.05)
    query.stop()
    return len(query.recentProgress)


def _table_pattern(path: str) -> str:
    """A pattern that matches only ``path``.

    A stream needs a folder or a pattern; through a pattern it reads a table stored as one file and
    one stored as a folder of files alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_voice_source(spark: SparkSession, base: str) -> DataFrame:
    """The input topic read as a stream from its earliest record into a file sink, read back."""
    folder = _table_pattern(f"{base}/voice_messages.parquet")
    run = new_run_dir(spark, "stream_voice_source")
    q = (folder_messages(spark, folder).writeStream.format("parquet")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out"))
    run_to_end(q)
    return spark.read.schema(schemas.MESSAGE).parquet(f"{run}/out")


def read_routed_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result topics written by a routing run, decoded back into rows."""
    return sinks.decode_routed_results(sinks.read_destination(spark, out_dir))


def route_voice_commands_stream(spark: SparkSession, base: str) -> DataFrame:
    """The routing job run as a stream over the input topic; result topics read back."""
    folder = _table_pattern(f"{base}/voice_messages.parquet")
    run = new_run_dir(spark, "route_voice_commands_stream")
    run_to_end(start_routing(folder_messages(spark, folder), f"{run}/out", f"{run}/checkpoint"))
    return read_routed_results(spark, f"{run}/out")


def resume_routing(spark: SparkSession, folder: str, run: str, glob: str | None = None,
                   files_per_batch: int = 1, input_rows: list[int] | None = None) -> DataFrame:
    """Run the streaming routing job, stop it after one committed batch, restart it.

    Both runs share one checkpoint; the second reads only files the first did
    not commit. Returns everything written to the result topics over both runs.
    When ``input_rows`` is given, the input row count of every committed
    micro-batch of both runs is appended to it.
    """
    first = start_routing(folder_messages(spark, folder, glob, files_per_batch), f"{run}/out",
                          f"{run}/checkpoint", available_now=False)
    stop_after_commits(first, 1)
    second = start_routing(folder_messages(spark, folder, glob, files_per_batch), f"{run}/out",
                           f"{run}/checkpoint", available_now=True)
    run_to_end(second)
    if input_rows is not None:
        for q in (first, second):
            input_rows.extend(p["numInputRows"] for p in q.recentProgress if p.get("numInputRows", 0) > 0)
    return read_routed_results(spark, f"{run}/out")


def route_stream_with_services(spark: SparkSession, base: str) -> DataFrame:
    """The streaming routing job with known transcripts and a fixed translation as its services."""
    folder = _table_pattern(f"{base}/voice_messages.parquet")
    run = new_run_dir(spark, "route_stream_with_services")
    run_to_end(start_routing(folder_messages(spark, folder), f"{run}/out", f"{run}/checkpoint",
                             transcribe=lookup_transcriber(tables.transcripts(spark, base)),
                             translator=FixedTranslator("call juan")))
    return read_routed_results(spark, f"{run}/out")


def route_past_invalid_records(spark: SparkSession, folder: str, run: str, glob: str | None = None,
                               files_per_batch: int | None = None) -> str | None:
    """Route until an invalid record ends the job, then go on with invalid records set aside.

    Both runs write to ``run``/out and share a checkpoint. The batch that failed has written nothing, and
    the second run takes it again, so nothing is lost or repeated. Returns the error that names the
    invalid record, or None if there was none. Any other failure is raised.
    """
    def start(on_error: str) -> StreamingQuery:
        return start_routing(folder_messages(spark, folder, glob, files_per_batch), f"{run}/out",
                             f"{run}/checkpoint", on_error=on_error)

    stopped = None
    try:
        run_to_end(start("fail"))
    except StreamingQueryException as failure:
        named = re.search(INVALID_RECORD.replace("%s", r"(?:\d+|null)", 2).replace("%s", r"\w+"), str(failure))
        if not named:
            raise
        stopped = named.group()
    run_to_end(start("quarantine"))
    return stopped


def resume_after_invalid_record(spark: SparkSession, base: str) -> DataFrame:
    """Stop the streaming routing job at an invalid record, resume it with such records set aside."""
    run = new_run_dir(spark, "resume_after_invalid_record")
    route_past_invalid_records(spark, _table_pattern(f"{base}/voice_messages.parquet"), run)
    return read_routed_results(spark, f"{run}/out")


def start_follow_results(spark: SparkSession, folder: str, run: str, glob: str | None = None,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the result-topic consumer: valid records to ``destination=results``,
    undecodable ones to ``destination=quarantine``, progress in the checkpoint."""
    decoded = result_plans.decode_result_messages(folder_messages(spark, folder, glob, files_per_batch))
    rows = decoded.select(
        F.when(F.col("error").isNull(), F.lit("results")).otherwise(F.lit("quarantine")).alias("destination"),
        *result_plans.RESULT_ROW, "value", F.col("error").alias("reason"))
    writer = (rows.writeStream.format("parquet").partitionBy("destination")
              .option("checkpointLocation", f"{run}/checkpoint"))
    return _trigger(writer, available_now).start(f"{run}/out")


def follow_results(spark: SparkSession, folder: str, run: str, glob: str | None = None,
                   files_per_batch: int | None = None, stop_after: int | None = None) -> DataFrame:
    """The result-topic consumer: follow both topics, commit progress, resume after a stop.

    Valid records go to ``destination=results``; undecodable ones to
    ``destination=quarantine``, once each. With ``stop_after`` the first run
    is stopped after that many committed batches and then resumed.
    """
    if stop_after:
        stop_after_commits(start_follow_results(spark, folder, run, glob, files_per_batch, False), stop_after)
    run_to_end(start_follow_results(spark, folder, run, glob, files_per_batch, True))
    out = spark.read.parquet(f"{run}/out")
    return out.filter(F.col("destination") == "results").select(*result_plans.RESULT_ROW)


def follow_result_topics(spark: SparkSession, base: str) -> DataFrame:
    """Follow both result topics as a stream into a checkpointed sink; valid records read back."""
    folder = _table_pattern(f"{base}/parsed_messages.parquet")
    return follow_results(spark, folder, new_run_dir(spark, "follow_result_topics"))


def ingest_stream(spark: SparkSession, folder: str, run: str, files_per_batch: int | None = None,
                  stop_after: int | None = None, source: str = "listing") -> DataFrame:
    """Turn each newly arriving clip file into a command, resumably.

    ``source="listing"`` streams file-listing rows landed under ``folder``
    (empty files included); ``source="files"`` watches a folder of clip
    files directly (Spark gives no row for zero-length files). With
    ``stop_after`` the first run stops after that many committed batches
    and a second run resumes from the checkpoint.
    """
    if source not in ("listing", "files"):
        raise ValueError("source must be 'listing' or 'files'")

    def start(available_now: bool) -> StreamingQuery:
        if source == "listing":
            arriving = files.listing_stream(spark, folder, files_per_batch)
        else:
            arriving = files.watch_audio_folder(spark, folder, files_per_batch)
        writer = (ingest_clips(arriving).writeStream.format("parquet")
                  .option("checkpointLocation", f"{run}/checkpoint"))
        return _trigger(writer, available_now).start(f"{run}/out")

    if stop_after:
        stop_after_commits(start(False), stop_after)
    run_to_end(start(True))
    return spark.read.parquet(f"{run}/out")


def upsert_latest(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of result rows into the latest-per-id table.

    The table is a change log: each batch id writes (idempotently, replays
    overwrite their own folder) the rows that may be the latest for their
    id; readers reduce the log with ``read_latest``. Only the batch's own
    rows are written, so a merge costs the size of the batch, not of the
    table; ``compact_latest`` folds the log into a snapshot when it grows.
    """
    result_plans.latest_per_id(batch).write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest result per id: the newest snapshot plus the changes written after it."""
    from pyspark.errors import AnalysisException
    try:
        changes = spark.read.parquet(f"{table_dir}/changes")
    except AnalysisException:
        changes = None
    try:
        snaps = spark.read.parquet(f"{table_dir}/snapshots")
        upto = snaps.agg(F.max("upto")).scalar()
        snapshot = snaps.filter(F.col("upto") == upto).drop("upto")
        if changes is not None:
            changes = changes.filter(F.col("batch") > upto)
    except AnalysisException:
        snapshot = None
    parts = [p.drop("batch") if "batch" in p.columns else p for p in (snapshot, changes) if p is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result_plans.latest_per_id(rows)


def compact_latest(spark: SparkSession, table_dir: str) -> None:
    """Fold the change log into a new snapshot (one shuffle by id over snapshot + changes)."""
    last = spark.read.parquet(f"{table_dir}/changes").agg(F.max("batch")).first()[0]
    read_latest(spark, table_dir).write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={last}")


def start_latest(results_stream: DataFrame, run: str, available_now: bool = True) -> StreamingQuery:
    """Upsert a stream of result rows into the latest-per-id table under ``run``.

    The newest record per id is kept in the checkpointed state of a
    streaming aggregation (partitioned by id across the cluster); each
    micro-batch emits only the ids whose newest record changed, and those
    are merged into the table.
    """
    best = F.max(F.struct(*result_plans.LATEST_ORDER, "textCommand", "probability", "language")).alias("best")
    changed = (results_stream.filter(F.col("id").isNotNull()).groupBy("id").agg(best)
               .select("id", "best.*"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, f"{run}/table", batch, batch_id)

    writer = (changed.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{run}/checkpoint"))
    return _trigger(writer, available_now).start()


def latest_result_table(spark: SparkSession, folder: str, run: str, glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Upsert both result topics, as a stream, into a table of the latest result per id."""
    decoded = result_plans.decode_result_messages(folder_messages(spark, folder, glob, files_per_batch))
    rows = result_plans.valid_results(decoded)
    run_to_end(start_latest(rows, run))
    return read_latest(spark, f"{run}/table")


def latest_result_per_command(spark: SparkSession, base: str) -> DataFrame:
    """Upsert both result topics, as a stream, into the latest-result-per-id table; read it back."""
    folder = _table_pattern(f"{base}/parsed_messages.parquet")
    t = latest_result_table(spark, folder, new_run_dir(spark, "latest_result_per_command"))
    return t.select("id", "topic", "textCommand", "probability", "language", "timestamp", "partition", "offset")


def start_dedupe(messages: DataFrame, run: str, watermark: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Streaming de-duplication of producer retries and repeated landings.

    State per group of equal key, hash of the value and timestamp, kept in the checkpoint, holds
    the smallest (partition, offset) seen so far; each micro-batch appends
    the groups whose minimum changed to a change log (one folder per batch
    id, overwritten on replay, so the sink is idempotent). With a
    ``watermark`` on create time the state of old groups is dropped; a retry
    carries its original create time, so the delay must cover the longest
    retry interval.
    """
    if watermark:
        messages = messages.withWatermark("timestamp", watermark)
    first = F.min(F.struct("partition", "offset", "topic", "timestampType", "value")).alias("first")
    groups = messages.groupBy("key", F.sha2("value", 256).alias("digest"), "timestamp").agg(first)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/changes/batch={batch_id}")

    writer = (groups.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{run}/checkpoint"))
    return _trigger(writer, available_now).start()


def deduped_table(spark: SparkSession, run: str) -> DataFrame:
    """The de-duplicated topic: the final minimum per group over the change log."""
    changes = spark.read.parquet(f"{run}/changes").drop("batch")
    flat = changes.select("key", "first.value", "timestamp", "first.partition", "first.offset", "first.topic",
                          "first.timestampType")
    return dedupe_messages(flat).select(*[f.name for f in schemas.MESSAGE.fields])


def dedupe_retried_messages_stream(spark: SparkSession, base: str) -> DataFrame:
    """The input topic de-duplicated by a stateful stream, read back after all input."""
    folder = _table_pattern(f"{base}/voice_messages.parquet")
    run = new_run_dir(spark, "dedupe_retried_messages_stream")
    run_to_end(start_dedupe(folder_messages(spark, folder), run))
    return deduped_table(spark, run)
