"""Jobs over the two result topics: read, report, re-encode, upsert.

``decode_results`` reads both topics as one table tagged by topic; undecodable
records are kept apart (``result_quarantine``) and never reach the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions import codec
from voxflow.functions.plan import select_where
from voxflow.functions.timeparts import utc_hour
from voxflow.operators import routing
from voxflow.sources import tables

RESULT_ROW = ("topic", "partition", "offset", "timestamp", "key", "id", "textCommand", "probability", "language")


def decode_result_messages(messages: DataFrame) -> DataFrame:
    """Decode result-topic records; adds the parsed fields and ``error``."""
    base = messages.filter(F.col("topic").isin(*schemas.RESULT_TOPICS)).select(
        "topic", "partition", "offset", "timestamp", "value", codec.utf8_text(F.col("key")).alias("key"))
    return codec.decode_parsed(base, "value")


def valid_results(decoded: DataFrame) -> DataFrame:
    """Decodable result records: topic, partition, offset, timestamp, key and parsed fields."""
    return select_where(decoded, F.col("error").isNull(), *RESULT_ROW)


def result_quarantine(decoded: DataFrame) -> DataFrame:
    """Undecodable result records with their raw value and reason."""
    return select_where(decoded, F.col("error").isNotNull(),
                        "topic", "partition", "offset", "key", "value", F.col("error").alias("reason"))


def _results(spark: SparkSession, base: str) -> DataFrame:
    return valid_results(decode_result_messages(tables.parsed_messages(spark, base)))


def read_result_topics(spark: SparkSession, base: str) -> DataFrame:
    """Both result topics as one decoded table, one row per valid record."""
    return _results(spark, base)


def format_lines(results: DataFrame) -> DataFrame:
    """The console consumer's printable block for each result record."""
    def show(c):
        return F.coalesce(c, F.lit("null"))
    line = F.concat(F.lit("Topic: "), show(F.col("topic")), F.lit("\n"),
                    F.lit("Result: ParsedVoiceCommand(id="), show(F.col("id")),
                    F.lit(", textCommand="), show(F.col("textCommand")),
                    F.lit(", probability="), show(codec.java_double_text(F.col("probability"))),
                    F.lit(", language="), show(F.col("language")), F.lit(")"), F.lit("\n"))
    return results.select("topic", "partition", "offset", line.alias("line"))


def format_result_lines(spark: SparkSession, base: str) -> DataFrame:
    """The console report line of every valid result record."""
    return format_lines(_results(spark, base))


def encode_results(results: DataFrame) -> DataFrame:
    """Typed result rows back to keyed JSON messages (nulls written, NaN bare)."""
    value = codec.encode_parsed(F.col("id"), F.col("textCommand"), F.col("probability"), F.col("language"))
    return results.select("topic", "partition", "offset", "key", value.alias("value"))


def encode_parsed_results(spark: SparkSession, base: str) -> DataFrame:
    """Every valid result record re-encoded as a keyed JSON message."""
    return encode_results(_results(spark, base))


def recognized_below_threshold(spark: SparkSession, base: str,
                               threshold: float = schemas.THRESHOLD) -> DataFrame:
    """Recognized-topic records whose confidence is not above the threshold (incl. NaN, null)."""
    r = _results(spark, base)
    above = F.coalesce(routing.is_recognized(F.col("probability"), threshold), F.lit(False))
    return (r.filter((F.col("topic") == schemas.RECOGNIZED_TOPIC) & ~above)
            .select("partition", "offset", "id", "probability", "language"))


def ids_in_both_topics(spark: SparkSession, base: str) -> DataFrame:
    """Ids present in both result topics; one aggregation, no self-join."""
    r = _results(spark, base).filter(F.col("id").isNotNull())
    per_id = r.groupBy("id").agg(
        F.count_if(F.col("topic") == schemas.RECOGNIZED_TOPIC).alias("recognized_records"),
        F.count_if(F.col("topic") == schemas.UNRECOGNIZED_TOPIC).alias("unrecognized_records"))
    return per_id.filter((F.col("recognized_records") > 0) & (F.col("unrecognized_records") > 0))


def _usable(p):
    return p.isNotNull() & ~F.isnan(p)


def result_topic_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly volume and mean confidence per result topic."""
    r = _results(spark, base)
    p = F.col("probability")
    return (r.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(~_usable(p)).alias("missing_probability"),
                 F.avg(F.when(_usable(p), p)).alias("mean_probability")))


def confidence_bucket(p, width: float = 0.05):
    """Lower edge of the ``width`` bucket holding p; null outside [0, 1], for null or NaN.

    Edges are k / (1/width) as doubles (the nearest doubles to 0.00, 0.05, ...),
    and the index is corrected by one either way so that floating-point
    error in p / width never picks the wrong edge.
    """
    steps = round(1 / width)
    k = F.floor(p * F.lit(float(steps)))
    k = F.when(k / F.lit(float(steps)) > p, k - 1).otherwise(k)
    k = F.when((k + 1) / F.lit(float(steps)) <= p, k + 1).otherwise(k)
    inside = _usable(p) & (p >= 0) & (p <= 1)
    return F.when(inside, k / F.lit(float(steps)))


def confidence_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Records per result topic and 0.05-wide confidence bucket."""
    r = _results(spark, base)
    return (r.groupBy("topic", confidence_bucket(F.col("probability")).alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("records")))


LATEST_ORDER = ("timestamp", "topic", "partition", "offset")


def latest_per_id(results: DataFrame) -> DataFrame:
    """One row per non-null id: the latest record by (timestamp, topic, partition, offset)."""
    best = F.max(F.struct(*LATEST_ORDER, "textCommand", "probability", "language")).alias("best")
    return (results.filter(F.col("id").isNotNull()).groupBy("id").agg(best)
            .select("id", "best.topic", "best.textCommand", "best.probability", "best.language",
                    "best.timestamp", "best.partition", "best.offset"))


def quarantine_result_topics(spark: SparkSession, base: str) -> DataFrame:
    """Result-topic records the consumer cannot decode, with the reason."""
    return result_quarantine(decode_result_messages(tables.parsed_messages(spark, base)))
