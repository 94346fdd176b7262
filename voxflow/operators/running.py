"""Running totals and running maxima over groups of any size.

A window function over a whole group puts it into one task, however large it is. Here rows are put in
order across the cluster instead. Each task works on its own stretch of the order, and what lies before a
stretch comes from one total per stretch and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxflow import session

_BLOCK = "_block"


def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
            maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add the sum or maximum of values over all rows of a group up to each row, itself included.

    ``keys`` name the group (nulls are a group) and ``order`` the order within it. ``sums`` and
    ``maxima`` map new column names to values. Rows that are equal in keys and order come in any order
    and stay in one task, so fold them first if they can be many.
    """
    found = {**{n: (F.sum, v) for n, v in (sums or {}).items()}, **{n: (F.max, v) for n, v in (maxima or {}).items()}}
    ranged = df.repartitionByRange(*keys, *order).withColumns({_BLOCK: F.spark_partition_id(),
                                                               **{n: v for n, (_, v) in found.items()}})
    # The stretches must be the same for all that follows, so they are stored.
    ranged = session.stored(ranged, "running")
    inside = Window.partitionBy(_BLOCK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(_BLOCK, *keys).agg(*[f(n).alias(n) for n, (f, _) in found.items()])
    before = totals.select(F.col(_BLOCK).alias("_b"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           *[f(n).over(earlier).alias(f"_before_{n}") for n, (f, _) in found.items()])
    same = F.col(_BLOCK) == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    here = ranged.withColumns({n: f(n).over(inside) for n, (f, _) in found.items()}).join(before, same, "left")

    def whole(name: str) -> Column:
        if name in (maxima or {}):
            return F.greatest(name, f"_before_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_before_{name}", F.lit(0))

    return here.select(*df.columns, *[whole(n).alias(n) for n in found])


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order, without gaps."""
    return running(df, keys, order, sums={name: F.lit(1).cast("long")}).withColumn(name, F.col(name) - 1)


def latest_before(asks: DataFrame, facts: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """For each distinct key and time asked for, the greatest values of a fact up to that time.

    ``asks`` has the key and the time; ``facts`` also the values, which decide in turn among facts of the
    same time. Returns key, time and the values; they are null if there is no such fact.
    """
    fact = F.struct(time, *values)
    both = (asks.select(key, time).distinct().withColumn("_asks", F.lit(True))
            .withColumn("_fact", F.lit(None).cast(facts.select(fact).schema[0].dataType))
            .unionByName(facts.select(key, time, F.lit(False).alias("_asks"), fact.alias("_fact"))))
    found = running(both, [key], [time, "_asks"], maxima={"_latest": F.col("_fact")})
    return found.filter("_asks").select(key, time, *[F.col("_latest")[v].alias(v) for v in values])
