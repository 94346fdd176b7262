"""Filters and named splits of the routing job, as column expressions.

A named split is an ordered list of (name, predicate) pairs plus a default
name; the first matching predicate wins. Rather than forking the DataFrame
into branches (which would repeat every upstream step per branch), the split
becomes one label column; a branch is a filter on that label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxflow import schemas


def split_label(branches: Sequence[tuple[str, Column]], default: str | None) -> Column:
    """First-match-wins label for an ordered named split.

    A null predicate counts as no match, so rows fall through to later
    branches and finally to ``default``.
    """
    expr = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def split_named(df: DataFrame, prefix: str, branches: Sequence[tuple[str, Column]],
                default: str) -> dict[str, DataFrame]:
    """Named split into a dict of frames keyed ``prefix + name``.

    Each frame re-reads the input; for expensive upstream work prefer
    ``split_label`` and one pass over the labelled frame.
    """
    label = split_label([(prefix + n, p) for n, p in branches], prefix + default)
    labelled = df.withColumn("_branch", label)
    names = [prefix + n for n, _ in branches] + [prefix + default]
    return {n: labelled.filter(F.col("_branch") == n).drop("_branch") for n in names}


def payload_large_enough(audio: Column, min_bytes: int = schemas.MIN_AUDIO_BYTES) -> Column:
    """True when the decoded clip has more than ``min_bytes`` bytes."""
    return F.octet_length(audio) > F.lit(min_bytes)


def is_recognized(probability: Column, threshold: float = schemas.THRESHOLD) -> Column:
    """Strictly above the threshold; NaN is not (Spark orders NaN above all numbers)."""
    return (probability > F.lit(threshold)) & ~F.isnan(probability)


def is_english(language: Column, prefix: str = schemas.ENGLISH_PREFIX) -> Column:
    """Case-sensitive, untrimmed prefix test on the language tag."""
    return language.startswith(prefix)


def confidence_branch(probability: Column, threshold: float = schemas.THRESHOLD) -> Column:
    """Branch name of the confidence split: recognized above the threshold, else not recognized."""
    return F.when(is_recognized(probability, threshold), F.lit(schemas.BRANCH_RECOGNIZED)).otherwise(
        F.lit(schemas.BRANCH_NOT_RECOGNIZED))


def language_branch(language: Column, prefix: str = schemas.ENGLISH_PREFIX) -> Column:
    """Branch name of the language split: lang-en for the English prefix, else lang-other."""
    return F.when(is_english(language, prefix), F.lit(schemas.BRANCH_LANG_EN)).otherwise(
        F.lit(schemas.BRANCH_LANG_OTHER))


def route_label(probability: Column, language: Column, threshold: float = schemas.THRESHOLD,
                prefix: str = schemas.ENGLISH_PREFIX) -> Column:
    """The nested split as one label: error routes, not recognized, lang-en, lang-other."""
    return split_label([
        (schemas.ROUTE_NULL_PROBABILITY, probability.isNull()),
        (schemas.BRANCH_NOT_RECOGNIZED, ~is_recognized(probability, threshold)),
        (schemas.ROUTE_NULL_LANGUAGE, language.isNull()),
        (schemas.BRANCH_LANG_EN, is_english(language, prefix)),
    ], schemas.BRANCH_LANG_OTHER)
