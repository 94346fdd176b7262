"""Operational reports over the input topic and the routing job's outcomes.

Every report is an aggregation over one scan: partial aggregation runs
map-side, so a hot key (one device sends a large share of all traffic)
collapses to one row per task before the shuffle. Fixed report rows (all
outcomes, all buckets, all thresholds) come from conditional counts in a
single aggregate, unpivoted with ``stack``; grand totals are scalar
subqueries, never cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxflow import schemas
from voxflow.functions.plan import select_where
from voxflow.functions.timeparts import utc_day, utc_hour
from voxflow.operators import routing
from voxflow.plans.routing import _labelled, decode_messages, route_records
from voxflow.sources import tables


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _unpivot(df: DataFrame, label: str, labels_and_cols: list[tuple[str, str]], value: str) -> DataFrame:
    """Turn one wide row of named counts into one row per label."""
    pairs = ", ".join(f"'{lab}', `{col}`" for lab, col in labels_and_cols)
    return df.selectExpr(f"stack({len(labels_and_cols)}, {pairs}) as (`{label}`, `{value}`)")


def _outcome_is(name: str) -> Column:
    return F.col("outcome") == name


def _eligible_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows the transcriber saw: timestamp, heard probability and language."""
    lab = _labelled(spark, base)
    seen = (F.col("outcome").isin(schemas.OUTCOME_UNRECOGNIZED, schemas.OUTCOME_ENGLISH, schemas.OUTCOME_TRANSLATED)
            | F.col("reason").isin(schemas.ERR_NULL_PROBABILITY, schemas.ERR_NULL_LANGUAGE))
    return select_where(lab, seen, "timestamp", "heard_probability", "heard_language")


def outcome_counts_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Routing outcomes of valid records per declared language tag."""
    valid = F.col("reason").isNull() | F.col("reason").isin(schemas.ERR_NULL_PROBABILITY, schemas.ERR_NULL_LANGUAGE)
    lab = select_where(_labelled(spark, base), valid, "declared_language", "outcome")
    return (lab.groupBy(F.col("declared_language").alias("language"))
            .agg(F.count(F.lit(1)).alias("records"),
                 _count(_outcome_is(schemas.OUTCOME_DROPPED)).alias("dropped_short"),
                 _count(_outcome_is(schemas.OUTCOME_UNRECOGNIZED)).alias("unrecognized"),
                 _count(_outcome_is(schemas.OUTCOME_ENGLISH)).alias("recognized_english"),
                 _count(_outcome_is(schemas.OUTCOME_TRANSLATED)).alias("recognized_translated"),
                 _count(_outcome_is(schemas.OUTCOME_QUARANTINED)).alias("quarantined")))


def device_daily_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per message key and UTC day: records and how they fared."""
    lab = _labelled(spark, base)
    return (lab.groupBy("key", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 _count(_outcome_is(schemas.OUTCOME_QUARANTINED)).alias("quarantined"),
                 _count(_outcome_is(schemas.OUTCOME_DROPPED)).alias("dropped_short"),
                 _count(_outcome_is(schemas.OUTCOME_UNRECOGNIZED)).alias("unrecognized"),
                 _count(F.col("outcome").isin(schemas.OUTCOME_ENGLISH, schemas.OUTCOME_TRANSLATED))
                 .alias("recognized")))


def recognition_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly share of transcribed commands recognized, by create time."""
    rows = _eligible_rows(spark, base)
    agg = (rows.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
           .agg(F.count(F.lit(1)).alias("transcribed"),
                _count(routing.is_recognized(F.col("heard_probability"))).alias("recognized")))
    return agg.withColumn("recognized_share", F.col("recognized") / F.col("transcribed"))


THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def threshold_sensitivity(spark: SparkSession, base: str, thresholds=THRESHOLDS) -> DataFrame:
    """Accepted and rejected counts for each candidate threshold, from one pass."""
    p = F.col("heard_probability")
    rows = _eligible_rows(spark, base).filter(p.isNotNull() & ~F.isnan(p))
    wide = rows.agg(F.count(F.lit(1)).alias("total"),
                    *[_count(p > F.lit(t)).alias(f"t{i}") for i, t in enumerate(thresholds)])
    pairs = ", ".join(f"CAST({t!r} AS DOUBLE), t{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("total", f"stack({len(thresholds)}, {pairs}) as (threshold, recognized)")
    return long.select("threshold", "recognized", (F.col("total") - F.col("recognized")).alias("unrecognized"))


def language_tag_audit(spark: SparkSession, base: str) -> DataFrame:
    """How the 'en' prefix rule treats each transcribed tag among recognized commands."""
    rows = _eligible_rows(spark, base).filter(routing.is_recognized(F.col("heard_probability")))
    lang = F.col("heard_language")
    return (rows.groupBy(lang.alias("language")).agg(F.count(F.lit(1)).alias("records"))
            .withColumn("route", F.when(F.col("language").isNotNull(),
                                        routing.language_branch(F.col("language")))))


def translation_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Rows sent to the translator per UTC day and transcribed source language."""
    rows = select_where(_labelled(spark, base), F.col("route") == schemas.BRANCH_LANG_OTHER,
                        "timestamp", "heard_language")
    return (rows.groupBy(utc_day(F.col("timestamp")).alias("day"), F.col("heard_language").alias("language"))
            .agg(F.count(F.lit(1)).alias("translated")))


def _top(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """Top-n rows with a dense 1..n rank; Spark plans this as a bounded top-k, not a sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def low_confidence_top_texts(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The most frequent transcripts among unrecognized commands."""
    rows = select_where(_labelled(spark, base), (F.col("topic") == schemas.UNRECOGNIZED_TOPIC)
                        & F.col("textCommand").isNotNull(), "textCommand")
    counts = (rows.groupBy("textCommand").agg(F.count(F.lit(1)).alias("records")))
    top = _top(counts, n, [F.col("records").desc(), F.col("textCommand").asc()])
    return top.select("rank", "textCommand", "records")


def sample_unrecognized_for_review(spark: SparkSession, base: str, fraction: float = 0.01,
                                   seed: int = 20260301) -> DataFrame:
    """Repeatable sample of unrecognized commands for human review.

    Records are drawn before they are decoded, each with the same chance, so only the sample is routed.
    """
    drawn = tables.draw(tables.voice_messages(spark, base), fraction, seed)
    return select_where(route_records(decode_messages(drawn)), F.col("topic") == schemas.UNRECOGNIZED_TOPIC,
                        "key", "partition", "offset", "id", "textCommand", "probability", "language")


def _valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid commands (key, id, audio, audioCodec), decoded once behind a fence."""
    d = decode_messages(tables.voice_messages(spark, base))
    return select_where(d, F.col("error").isNull(), "key", "id", "audio", "audioCodec")


def reused_command_ids(spark: SparkSession, base: str) -> DataFrame:
    """Command ids carried by records with at least two different audio payloads."""
    return (_valid(spark, base).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("records"),
                               F.count_distinct(F.sha2("audio", 256)).alias("distinct_audio"))
            .filter(F.col("distinct_audio") >= 2))


def short_clip_devices(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Keys sending the most clips too short to transcribe."""
    rows = _valid(spark, base).filter(F.col("key").isNotNull())
    short = F.octet_length("audio") <= schemas.MIN_AUDIO_BYTES
    per_key = (rows.groupBy("key").agg(_count(short).alias("short_records"),
                                       F.count(F.lit(1)).alias("records"))
               .filter(F.col("short_records") >= 1))
    top = _top(per_key, n, [F.col("short_records").desc(), F.col("key").asc()])
    return top.select("rank", "key", "short_records", "records",
                      (F.col("short_records") / F.col("records")).alias("short_share"))


def quarantine_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined input records per UTC day and reason."""
    rows = select_where(_labelled(spark, base), _outcome_is(schemas.OUTCOME_QUARANTINED), "timestamp", "reason")
    return (rows.groupBy(utc_day(F.col("timestamp")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


SIZE_BUCKETS = (("0", 0, 0), ("1-10", 1, 10), ("11-100", 11, 100), ("101-1000", 101, 1000),
                ("1001-10000", 1001, 10000), ("10001+", 10001, None))


def payload_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Exact histogram of decoded clip sizes; all six buckets always listed."""
    n = F.octet_length("audio")
    conds = []
    for i, (_, lo, hi) in enumerate(SIZE_BUCKETS):
        cond = n >= lo if hi is None else n.between(lo, hi)
        conds.append(_count(cond).alias(f"b{i}"))
    wide = _valid(spark, base).agg(*conds)
    return _unpivot(wide, "bucket", [(name, f"b{i}") for i, (name, _, _) in enumerate(SIZE_BUCKETS)],
                    "records")


def payload_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of decoded clip size per codec (values that occur)."""
    n = F.octet_length("audio")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    agg = (_valid(spark, base).groupBy("audioCodec")
           .agg(F.count(F.lit(1)).alias("records"), q.alias("q")))
    return agg.select("audioCodec", "records", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def top_message_keys(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The busiest keys and their share of all input records (null keys in the total)."""
    msgs = tables.voice_messages(spark, base)
    total = msgs.agg(F.count(F.lit(1))).scalar()
    counts = (msgs.filter(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count(F.lit(1)).alias("records")))
    top = _top(counts, n, [F.col("records").desc(), F.col("key").asc()])
    return top.select("rank", F.col("key").cast("string").alias("key"), "records",
                      (F.col("records") / total).alias("share"))


def approx_distinct_devices_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null keys per UTC day."""
    msgs = tables.voice_messages(spark, base)
    return (msgs.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("devices")))


def partition_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Offset and create-time coverage of each input partition."""
    msgs = tables.voice_messages(spark, base)
    return (msgs.groupBy("partition")
            .agg(F.count_distinct("offset").alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def late_arrival_report(spark: SparkSession, base: str, block: int = 100_000,
                        late_after_seconds: int = 3600) -> DataFrame:
    """Per partition: how late records arrive relative to earlier offsets.

    Lateness is the greatest create time among smaller offsets of the same
    partition minus the record's own. A running maximum over a whole topic
    partition would put all of it in one task, so offsets are cut into
    blocks of ``block``: a block-level prefix maximum (small table) plus a
    running maximum inside each block give the same answer with at most
    ``block`` rows per window task. Copies of one offset are collapsed by a
    map-side-combined aggregation first, so a record landed many times
    never reaches one task in bulk.
    """
    msgs = tables.voice_messages(spark, base).select("partition", "offset", "timestamp")
    blocked = msgs.withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    per_offset = blocked.groupBy("partition", "block", "offset").agg(F.max("timestamp").alias("ts"))
    ts_us = F.unix_micros("ts")
    inside = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_inner = per_offset.withColumn("inner_max", F.max(ts_us).over(inside))
    block_max = per_offset.groupBy("partition", "block").agg(F.max(ts_us).alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("partition", "block", F.max("block_max").over(before).alias("prior_max"))
    joined = with_inner.join(prefix, ["partition", "block"], "left")
    prev = F.greatest("inner_max", "prior_max")
    late_us = F.greatest(F.coalesce(prev - ts_us, F.lit(0)), F.lit(0))
    return (joined.withColumn("late_us", late_us)
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 _count(F.col("late_us") > late_after_seconds * 1_000_000).alias("late_records"),
                 (F.max("late_us") / F.lit(1e6)).alias("max_lateness_seconds")))


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of copies (same key, value and create time) at two or more offsets.

    Two aggregations, each combined map-side before its shuffle: first one
    row per (group, offset), which folds repeated landings, then one row per
    group. A group holding a large share of all records is reduced inside
    every task before anything moves.
    """
    msgs = tables.voice_messages(spark, base)
    hashed = msgs.select("key", F.sha2("value", 256).alias("digest"), "timestamp", "partition", "offset",
                         F.octet_length("value").cast("bigint").alias("value_bytes"))
    per_offset = hashed.groupBy("key", "digest", "value_bytes", "timestamp", "partition", "offset").count()
    grouped = (per_offset.groupBy("key", "digest", "value_bytes", "timestamp")
               .agg(F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies")))
    return grouped.filter(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("key").cast("string").alias("key"), "timestamp",
        "value_bytes", "copies")


def dedupe_messages(msgs: DataFrame) -> DataFrame:
    """One message per (key, value, timestamp) group: the one at the smallest (partition, offset)."""
    first = F.min(F.struct("partition", "offset", "topic", "timestampType", "value")).alias("first")
    return (msgs.groupBy("key", F.sha2("value", 256).alias("digest"), "timestamp").agg(first)
            .select("key", "first.value", F.col("first.topic").alias("topic"),
                    F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
                    "timestamp", F.col("first.timestampType").alias("timestampType")))


def dedupe_retried_messages(spark: SparkSession, base: str) -> DataFrame:
    """The input topic without producer retries and repeated landings."""
    return dedupe_messages(tables.voice_messages(spark, base))



def service_load_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Rows sent to the transcriber and to the translator per UTC hour of create time.

    For sizing the services: every valid clip over the size limit is one
    transcription call, every recognized non-English one a translation call.
    """
    lab = _labelled(spark, base)
    seen = (F.col("outcome").isin(schemas.OUTCOME_UNRECOGNIZED, schemas.OUTCOME_ENGLISH, schemas.OUTCOME_TRANSLATED)
            | F.col("reason").isin(schemas.ERR_NULL_PROBABILITY, schemas.ERR_NULL_LANGUAGE))
    rows = select_where(lab, seen, "timestamp", "route")
    return (rows.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("transcriber_rows"),
                 _count(F.col("route") == schemas.BRANCH_LANG_OTHER).alias("translator_rows")))


def translation_review_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                              seed: int = 20260302) -> DataFrame:
    """Repeatable sample of translated commands, source and translation side by side."""
    lab = route_records(decode_messages(tables.draw(tables.voice_messages(spark, base), fraction, seed)))
    return select_where(lab, F.col("route") == schemas.BRANCH_LANG_OTHER,
                        "partition", "offset", "id", F.col("heard_language").alias("source_language"),
                        F.col("heard_text").alias("source_text"), F.col("textCommand").alias("translated_text"),
                        "probability")
