"""How quality filters interact: what each removes, in which order, and how much of it is its own merit.

Filters that run one after another hide each other's work: the first takes documents that a later one
would have taken, too. So every document is judged by all filters, and documents are counted by the set
of filters that they fail. From these few counts follow the removals of every coalition of filters, and
from those the counts of every step of every order.

A filter's fair share of the removals is its Shapley value. It is found as the exact solution of a
weighted least-squares problem: the additive model that comes closest to all coalition removals, while
the shares add up to what all filters remove together. All arithmetic is in whole numbers and fractions.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus

_SPACES = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What documents are counted by: all of them, those of good quality, and toxic ones.
_KINDS = ("n", "good", "toxic")


def text_rules(text: Column) -> dict[str, Column]:
    """When a text fails each filter that looks at the text alone; a null text counts as empty.

    A: it has fewer than 200 words. B: fewer than half of its words are distinct. C: more than 3 % of its
    characters are capitals A-Z. D: it holds one of the signs ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def _failures(rules: Mapping[str, Column]) -> Column:
    """The failed filters as a whole number, one bit per filter."""
    bits = [F.when(rule, F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules.values())]
    return sum(bits[1:], bits[0]).cast("int")


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents by part and by the set of filters that they fail.

    ``docs`` has doc_id, text and the column named ``part``; ``labels`` has doc_id, quality and toxic.
    Returns part (a null counts as an empty string), failed (bits in the order of the filters A to E), n,
    good and toxic. Filter E fails if a document with a smaller id has the same text; a document without
    an id is never a copy and never has one. Rows that repeat an id all count. If labels repeat an id,
    one of them is enough to make the document good or toxic.
    """
    judged = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"),
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                         _failures(text_rules(F.col("text"))).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"),
                                         F.max(F.expr("toxic <=> 1")).alias("toxic"))
    known = (judged.join(marks, "doc_id", "left")
             .withColumns({m: F.coalesce(m, F.lit(False)) for m in ("good", "toxic")}))
    # Rows that repeat an id are folded first, then all copies of a text within each task, so a text that
    # makes up much of the corpus reaches its final count as one row per task.
    alike = ["digest", "part", "failed", "good", "toxic"]
    folded = known.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("rows"))
    groups = folded.groupBy(*alike).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"))
    # Few groups share a text (they differ in part or labels), so they fit in one row.
    texts = groups.groupBy("digest").agg(F.min("first.doc_id").alias("original"), F.collect_list(
        F.struct("part", "failed", "good", "toxic", "rows", "unnamed", "first")).alias("groups"))
    one = texts.select("original", F.inline("groups"))
    kept = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("original"), F.col("first.rows")).otherwise(0)
    copy = 1 << len(text_rules(F.lit("")))
    split = one.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), kept.alias("n")),
        F.struct((F.col("failed") + copy).alias("failed"), (F.col("rows") - kept).alias("n")))))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(k), F.col("n")).otherwise(0)).alias(k) for k in _KINDS[1:]])


def coalition_removals(counts: Mapping[int, int], filters: int) -> list[int]:
    """How many documents each set of filters removes; sets are whole numbers with one bit per filter."""
    return [sum(n for failed, n in counts.items() if failed & chosen) for chosen in range(1 << filters)]


def _solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, given with their right-hand sides, without rounding."""
    size = len(rows)
    for i in range(size):
        pivot = next(k for k in range(i, size) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(size):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removals: list[int]) -> list[Fraction]:
    """Each filter's share of what all filters remove, from the removals of all coalitions.

    Minimises the squared errors of the sum of shares over all true coalitions. One of s out of n filters
    has the weight (n - 1) / (C(n, s) s (n - s)). The shares must add up to the removals of all.
    """
    n = len(removals).bit_length() - 1
    if n == 1:
        return [Fraction(removals[1])]
    normal = [[Fraction(0)] * (n + 2) for _ in range(n)]
    for chosen in range(1, len(removals) - 1):
        s = chosen.bit_count()
        weight = Fraction(n - 1, comb(n, s) * s * (n - s))
        members = [i for i in range(n) if chosen >> i & 1]
        for i in members:
            for j in members:
                normal[i][j] += weight
            normal[i][-1] += weight * removals[chosen]
    for row in normal:
        row[n] = Fraction(1)
    total = [Fraction(1)] * n + [Fraction(0), Fraction(removals[-1])]
    return _solve([*normal, total])[:n]


def audit_steps(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """What happens at each step of each order of the filters, from the counts of one part."""
    n, every = len(names), (1 << len(names)) - 1
    gone = {kind: coalition_removals(dict(zip(counts["failed"].tolist(), map(int, counts[kind]))), n) for kind in _KINDS}
    removed, total = gone["n"], int(counts["n"].sum())
    orders = factorial(n)
    shares = [int(orders * share) for share in shapley_values(removed)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append(("".join(names[k] for k in order), step, total - removed[after], here, removed[1 << i] - here,
                         removed[every] - removed[every ^ 1 << i], gone["good"][after] - gone["good"][before],
                         gone["toxic"][after] - gone["toxic"][before], shares[i]))
            before = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def audit(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Every step of every order of filters, for each part, from counts by failed filters.

    Returns part, filter_order, step, kept, removed, redundant (failing this filter, but removed before),
    unique_fails (failing this filter only), good_lost, toxic_lost, and shapley: the filter's removals summed
    over all orders, which is its Shapley value times the number of orders.
    """
    session.ship_package(counts.sparkSession)

    def steps(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = audit_steps(rows, names)
        found.insert(0, "part", part[0])
        return found

    return counts.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents by language; see ``text_rules``, ``count_failures`` and ``audit``."""
    return audit(count_failures(corpus.read(spark, tables, "documents"), corpus.read(spark, tables, "labels")))
