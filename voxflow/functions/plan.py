"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Compute every column once, behind a generator.

    The optimizer moves filters below projections by substituting the
    projected expressions into the predicate. For derived labels (decoding,
    routing) that means evaluating the whole chain twice. Filters on the
    columns of a fenced frame stay above it.
    """
    return df.selectExpr("inline(array(struct(*)))")


def select_where(df: DataFrame, condition, *columns) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Only the named columns and the condition are computed, once, behind a
    fence, so column pruning still reaches the scan and the filter cannot be
    rewritten into a second evaluation of the columns it depends on.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    fenced = fence(df.select(*cols, condition.alias("_keep")))
    return fenced.filter(F.col("_keep")).drop("_keep")
