"""Lookup enrichment: attach a known transcript to each command by id.

This is an equi-join on the command id with a default for misses. The
lookup table grows with the data, so no broadcast is forced: Spark
broadcasts it only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the real size at
run time); larger tables take a shuffled sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Answer of the canned transcriber for ids it does not know.
DEFAULT_TEXT = "call john"
DEFAULT_PROBABILITY = 0.37


def enrich_lookup(commands: DataFrame, transcripts: DataFrame, id_col: str = "id",
                  mask: Column | None = None, default_text: str = DEFAULT_TEXT,
                  default_probability: float = DEFAULT_PROBABILITY) -> DataFrame:
    """Left-join ``transcripts`` (id, textCommand, probability) onto ``commands``.

    Adds ``matched``, ``textCommand`` and ``probability``. A matched row keeps
    the lookup values as they are (null and NaN included); a miss, a null id
    or a row outside ``mask`` gets the defaults. Lookup ids must be unique.
    """
    key = F.col(id_col) if mask is None else F.when(mask, F.col(id_col))
    # Rows that cannot match (null id, or outside the mask) get a non-zero salt:
    # they still never match, but they spread over the shuffle instead of all
    # hashing to the partition of the null key.
    salt = F.when(key.isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in commands.columns]), F.lit(1024)) + 1
                  ).otherwise(F.lit(0))
    left = commands.withColumn("_lookup_id", key).withColumn("_lookup_salt", salt)
    right = transcripts.select(F.col("id").alias("_lookup_id"), F.lit(0).cast("long").alias("_lookup_salt"),
                               F.col("textCommand").alias("_lookup_text"),
                               F.col("probability").alias("_lookup_prob"),
                               F.lit(True).alias("_lookup_hit"))
    joined = left.join(right, on=["_lookup_id", "_lookup_salt"], how="left")
    matched = F.coalesce(F.col("_lookup_hit"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in commands.columns if c not in ("matched", "textCommand", "probability")],
        matched.alias("matched"),
        F.when(matched, F.col("_lookup_text")).otherwise(F.lit(default_text)).alias("textCommand"),
        F.when(matched, F.col("_lookup_prob")).otherwise(F.lit(default_probability)).alias("probability"),
    )
