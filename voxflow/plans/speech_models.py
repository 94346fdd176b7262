"""Reports on the speech models behind the transcription service, from its log of calls.

Known transcripts show how often a model is wrong, whether its confidence can be trusted, and what
another threshold or another version would change. Groups are as large as the busiest model version, so
nothing here needs a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import schemas
from voxflow.functions.timeparts import utc_day
from voxflow.operators.routing import is_recognized
from voxflow.operators.running import running
from voxflow.operators.wording import normal_text, with_word_errors
from voxflow.sources import tables


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def judged_calls(calls: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Calls for commands whose words are known: modelVersion, probability, words (known) and errors."""
    known = transcripts.select(F.col("id").alias("commandId"), F.col("textCommand").alias("known"))
    both = calls.select("commandId", "modelVersion", "probability", "textCommand").join(known, "commandId")
    found = with_word_errors(calls.sparkSession, F.col("known"), F.col("textCommand"))
    return (both.filter("known IS NOT NULL").select("modelVersion", "probability", found.alias("found"))
            .select("modelVersion", "probability", "found.words", "found.errors").filter("words > 0"))


def model_accuracy(judged: DataFrame, threshold: float = schemas.THRESHOLD) -> DataFrame:
    """Word error rate of each model version, and how well the threshold tells right from wrong."""
    accepted = F.coalesce(is_recognized(F.col("probability"), threshold), F.lit(False))
    wrong = F.col("errors") > 0
    return (judged.groupBy("modelVersion")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("words").alias("reference_words"), F.sum("errors").alias("errors"),
                 (F.sum("errors") / F.sum("words")).alias("word_error_rate"), _count(accepted).alias("accepted"),
                 _count(accepted & wrong).alias("accepted_wrong"), _count(~accepted & ~wrong).alias("rejected_right")))


def evaluate_speech_models(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of every model version over all calls for commands with a known transcript."""
    return model_accuracy(judged_calls(tables.transcription_calls(spark, base), tables.transcripts(spark, base)))


def best_thresholds(judged: DataFrame, current: float = schemas.THRESHOLD) -> DataFrame:
    """The confidence threshold of each model version that decides wrongly on the fewest calls.

    A call is accepted if its probability is greater than the threshold, which is wrong if it has errors;
    rejecting a call without errors is wrong, too. Candidates are 0 and all probabilities seen; the
    smallest of equally good ones wins. Calls without a probability are left out.
    """
    usable = judged.filter("probability IS NOT NULL AND NOT isnan(probability)")
    right = (F.col("errors") == 0).cast("long")
    # A threshold rejects what is at or below it. Rejecting a right call adds a wrong decision and
    # rejecting a wrong one takes one away, starting from the wrong calls, which no threshold would accept.
    levels = usable.groupBy("modelVersion", "probability").agg(F.sum(2 * right - 1).alias("change"))
    zero = usable.select("modelVersion").distinct().select("modelVersion", F.lit(0.0).alias("probability"), F.lit(0).alias("change"))
    levels = levels.unionByName(zero).groupBy("modelVersion", "probability").agg(F.sum("change").alias("change"))
    steps = running(levels, ["modelVersion"], ["probability"], sums={"changed": F.col("change")})
    best = (steps.groupBy(F.col("modelVersion").alias("version"))
            .agg(F.min(F.struct("changed", "probability")).alias("best")))
    wrong_now = F.when(F.col("probability") > current, 1 - right).otherwise(right)
    all_calls = usable.groupBy("modelVersion").agg(F.count(F.lit(1)).alias("calls"), F.sum(1 - right).alias("wrong"),
                                                   F.sum(wrong_now).alias("wrong_decisions_now"))
    return (all_calls.join(best, F.col("modelVersion").eqNullSafe(F.col("version")))
            .select("modelVersion", "calls", F.col("best.probability").alias("threshold"),
                    (F.col("wrong") + F.col("best.changed")).alias("wrong_decisions"), "wrong_decisions_now"))


def choose_confidence_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The best threshold of every model version, by all calls for commands with a known transcript."""
    return best_thresholds(judged_calls(tables.transcription_calls(spark, base), tables.transcripts(spark, base)))


def _quantiles(latencies: DataFrame, shares: dict[str, int]) -> DataFrame:
    """For each version and day, the smallest latency that the given percentages of calls don't exceed."""
    counts = latencies.groupBy("modelVersion", "day", "latency").agg(F.count(F.lit(1)).alias("n"))
    upto = running(counts, ["modelVersion", "day"], ["latency"], sums={"upto": F.col("n")})
    every = counts.groupBy(F.col("modelVersion").alias("v"), F.col("day").alias("d")).agg(F.sum("n").alias("all"))
    same = F.col("modelVersion").eqNullSafe(F.col("v")) & (F.col("day") == F.col("d"))
    return (upto.join(every, same).groupBy("modelVersion", "day")
            .agg(*[(F.min(F.when(100 * F.col("upto") >= share * F.col("all"), F.col("latency"))) / 1000).alias(name)
                   for name, share in shares.items()]))


def _drift(probabilities: DataFrame) -> DataFrame:
    """For each version and day, how far its probabilities are from those of the version's first day.

    That is the greatest difference between the two days' shares of probabilities up to any value.
    """
    counts = probabilities.groupBy("modelVersion", "day", "probability").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("modelVersion", "day").agg(F.sum("n").alias("all"))
    first = (days.groupBy(F.col("modelVersion").alias("v")).agg(F.min(F.struct("day", "all")).alias("first")))
    same_version = F.col("modelVersion").eqNullSafe(F.col("v"))
    # The first day's values take part in the comparison with every day of the version.
    base = (counts.join(first, same_version & (F.col("day") == F.col("first.day")))
            .select("v", "probability", F.col("n").alias("n_first")))
    compared = (days.select("modelVersion", "day").join(base, same_version)
                .select("modelVersion", "day", "probability", F.lit(0).cast("long").alias("n"), "n_first"))
    levels = (counts.withColumn("n_first", F.lit(0).cast("long")).unionByName(compared)
              .groupBy("modelVersion", "day", "probability").agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first")))
    upto = running(levels, ["modelVersion", "day"], ["probability"], sums={"own": F.col("n"), "base": F.col("n_first")})
    every = (days.join(first, same_version).select("v", F.col("day").alias("d"), "all", F.col("first.all").alias("all_first")))
    apart = F.abs(F.col("own") / F.col("all") - F.col("base") / F.col("all_first"))
    return (upto.join(every, same_version & (F.col("day") == F.col("d"))).groupBy("modelVersion", "day")
            .agg(F.max(apart).alias("drift")))


def latency_and_drift(calls: DataFrame) -> DataFrame:
    """Calls, unanswered calls, exact latency quantiles and confidence drift per model version and UTC day."""
    daily = calls.withColumn("day", utc_day(F.col("startTime")))
    counts = daily.groupBy("modelVersion", "day").agg(F.count(F.lit(1)).alias("calls"),
                                                      _count(F.col("endTime").isNull()).alias("unanswered"))
    latency = F.unix_micros("endTime") - F.unix_micros("startTime")
    quantiles = _quantiles(daily.select("modelVersion", "day", latency.alias("latency")).filter("latency >= 0"),
                           {"p50_ms": 50, "p95_ms": 95})
    drift = _drift(daily.filter("probability IS NOT NULL AND NOT isnan(probability)").select("modelVersion", "day", "probability"))
    for part in (quantiles, drift):
        part = part.withColumnsRenamed({"modelVersion": "v", "day": "d"})
        same = F.col("modelVersion").eqNullSafe(F.col("v")) & (F.col("day") == F.col("d"))
        counts = counts.join(part, same, "left").drop("v", "d")
    return counts


def speech_model_latency_and_drift(spark: SparkSession, base: str) -> DataFrame:
    """Daily latency and confidence drift of every model version."""
    return latency_and_drift(tables.transcription_calls(spark, base))


def compare_versions(calls: DataFrame, threshold: float = schemas.THRESHOLD) -> DataFrame:
    """What changes between each two model versions, over the commands that both answered.

    A version's last answer for a command counts, by start time and then call id. Texts differ if their
    words do. The pairs of one command are as many as the versions that answered it, squared.
    """
    answers = calls.filter("endTime IS NOT NULL AND textCommand IS NOT NULL AND probability IS NOT NULL "
                           "AND modelVersion IS NOT NULL")
    last = (answers.groupBy("commandId", "modelVersion")
            .agg(F.max(F.struct("startTime", "callId", "textCommand", "probability")).alias("last"))
            .select("commandId", "modelVersion", is_recognized(F.col("last.probability"), threshold).alias("recognized"),
                    normal_text(calls.sparkSession, F.col("last.textCommand")).alias("text")))
    versions = last.groupBy("commandId").agg(F.collect_list(F.struct("modelVersion", "recognized", "text")).alias("all"))
    pairs = (versions.filter(F.size("all") > 1).select("all", F.explode("all").alias("a"))
             .select("a", F.explode("all").alias("b")).filter("a.modelVersion <> b.modelVersion"))
    return (pairs.groupBy(F.col("a.modelVersion").alias("from_version"), F.col("b.modelVersion").alias("to_version"))
            .agg(F.count(F.lit(1)).alias("commands"),
                 _count(~F.col("a.recognized") & F.col("b.recognized")).alias("newly_recognized"),
                 _count(F.col("a.recognized") & ~F.col("b.recognized")).alias("newly_unrecognized"),
                 _count(F.col("a.recognized") & F.col("b.recognized") & (F.col("a.text") != F.col("b.text"))).alias("text_changed")))


def model_upgrade_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many commands each change of model version would route or read differently."""
    return compare_versions(tables.transcription_calls(spark, base))
