"""Documents that contain passages of a benchmark.

A benchmark item is looked for in windows of its own length in words. Every window has a SimHash
fingerprint over its five-word shingles. Fingerprints are cut into five blocks; two that differ in at
most 14 of 64 bits have a block that differs in at most two, so an index over the blocks and their
changes finds all of them. The exact similarity of the shingles, weighted by how often each occurs,
then decides.

A few windows are similar enough although their fingerprint is further away. Such a window lacks few of
the item's shingles, so it holds one of the item's rarest, if one more of these are taken than it may
lack. A second index over them adds these windows, so none is lost.

A window can reach the needed similarity only if at least that share of its shingles occurs in the
benchmark. So only windows that are dense in benchmark shingles are looked up, which loses none. All
steps are Spark expressions.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow.functions.plan import fence, select_where
from voxflow.llm import bloom, corpus

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 5
BLOCK_BITS = 13
BLOCK_CHANGES = 2
#: Fingerprints that differ in no more bits than this always share a block up to its changes.
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1


def shingled(texts: DataFrame, *others: str) -> DataFrame:
    """``texts`` with column shingles: a hash per run of five words, in order.

    Words are runs of letters and digits, in lower case. Texts with fewer than five words have none.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = fence(texts.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("words")))
    run = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, SHINGLE)]))
    return hashed.select(*others, F.slice(run, 1, F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))).alias("shingles"))


def with_fingerprint(windows: DataFrame) -> DataFrame:
    """Add the 64-bit SimHash of column ``shingles``: each bit as in most of the shingles.

    Two 32-bit counters share a number, so 32 sums count all bits.
    """
    lanes = [F.expr(f"aggregate(shingles, 0L, (total, h) -> total + (shiftrightunsigned(h, {k}) & {0x0000000100000001}L))")
             .alias(f"_lane{k}") for k in range(32)]
    counted = fence(windows.select("*", *lanes))
    bits = [f"if((shiftrightunsigned(_lane{k}, {32 * j}) & {0xFFFFFFFF}L) * 2 > size(shingles), shiftleft(1L, {k + 32 * j}), 0L)"
            for k in range(32) for j in range(2)]
    return counted.withColumn("fingerprint", F.expr(" | ".join(bits))).drop(*[f"_lane{k}" for k in range(32)])


def _in_blocks(prints: DataFrame) -> DataFrame:
    """A row for each block of column ``fingerprint``: its number and value."""
    return (prints.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
            .withColumn("value", F.expr(f"shiftrightunsigned(fingerprint, number * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L")))


def near_prints(asked: DataFrame, given: DataFrame) -> DataFrame:
    """All pairs of fingerprints of windows of one length that differ in at most ``RADIUS`` bits.

    Both inputs have length and fingerprint; ``given``, whose blocks are listed with all their changes,
    also has item_row. Returns length, fingerprint (of ``asked``) and item_row.
    """
    changes = [sum(1 << b for b in bits) for n in range(BLOCK_CHANGES + 1) for bits in combinations(range(BLOCK_BITS), n)]
    listed = (_in_blocks(given).withColumn("change", F.explode(F.lit(changes)))
              .select("length", "number", F.col("value").bitwiseXOR(F.col("change")).alias("value"),
                      "item_row", F.col("fingerprint").alias("item_print")))
    return (_in_blocks(asked.select("length", "fingerprint").distinct()).join(listed, ["length", "number", "value"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("length", "fingerprint", "item_row").distinct())


def _numbered(shingles: str) -> Column:
    """Shingles as a set that keeps repeats: each hashed with how often it occurred before."""
    again = (f"transform({shingles}, (h, i) -> xxhash64(h, size(filter(slice({shingles}, 1, i), x -> x = h))))")
    return F.expr(f"if(size(array_distinct({shingles})) = size({shingles}), transform({shingles}, h -> xxhash64(h, 0)), {again})")


def _rarest(index: DataFrame, similarity: float) -> DataFrame:
    """The shingles (item_row, length, shingle) of each item of which a similar window has at least one."""
    each = index.select("item_row", F.size("shingles").alias("length"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    return (each.join(counts, "shingle").groupBy("item_row", "length")
            .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
            .select("item_row", "length", F.explode(F.array_distinct(F.expr(
                f"slice(found.shingle, 1, length - int(ceil({similarity} * length)) + 1)"))).alias("shingle")))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has id and text, ``items`` has item_id and text. Returns a row for each document and item
    with a window of at least ``similarity``: id, item_id, similarity and start (in words, from 0) of
    the best window. Items of fewer than five words are too short to tell copies from chance and are
    left out, as are null and empty texts. Rows that share an id count as one document.
    """
    index = corpus.keep(with_fingerprint(shingled(items, "item_id").filter("size(shingles) > 0"))
                        .withColumn("item_row", F.monotonically_increasing_id()), "benchmark_items")
    known = index.select(F.explode("shingles").alias("shingle"), F.size("shingles").alias("length")).distinct()
    facts = index.agg(F.min(F.size("shingles")).alias("least"), F.sum(F.size("shingles")).alias("all")).first()
    least = ceil(similarity * (facts["least"] or 1))
    bits = min(16, max(6, ceil(log2(facts["all"] or 1))))
    listed = bloom.build(known, "shingle", bits)

    cut = shingled(docs, "id").withColumn("_blocks", listed.scalar())
    hits = F.filter(F.transform("shingles", lambda h, i: F.when(bloom.may_contain(F.col("_blocks"), h, bits), i)),
                    lambda i: i.isNotNull())
    possible = fence(cut.filter(F.size("shingles") > 0).select("id", "shingles", hits.alias("hits")))
    possible = corpus.keep(possible.filter(F.size("hits") >= F.least(F.lit(least), F.size("shingles")))
                           .withColumn("row", F.monotonically_increasing_id()), "benchmark_hits")

    # Windows of an item's length that start at a benchmark shingle and hold enough of them.
    places = (possible.select("row", F.size("shingles").alias("total"), F.explode("hits").alias("at"),
                              "shingles").select("row", "total", "at", F.get("shingles", F.col("at")).alias("shingle"))
              .join(known, "shingle").groupBy("row", "length", "total")
              .agg(F.sort_array(F.collect_set("at")).alias("at")))
    need = f"int(ceil({similarity} * least(length, total)))"
    dense = f"filter(transform(at, (p, i) -> if(get(at, i + {need} - 1) - p < length, p, null)), p -> p is not null)"
    starts = places.select("row", "length", F.explode(F.expr(
        f"array_distinct(transform({dense}, p -> greatest(0, least(p, total - length))))")).alias("start"))
    windows = corpus.keep(with_fingerprint(
        possible.select("row", F.col("shingles").alias("whole")).join(starts, "row")
        .select("row", "length", "start", F.expr("slice(whole, start + 1, length)").alias("shingles"))), "benchmark_windows")

    # Copies of a passage share its fingerprint, so each is compared once, however many documents hold it.
    prints = index.select(F.size("shingles").alias("length"), "fingerprint", "item_row")
    near = corpus.small_enough(corpus.keep(near_prints(windows, prints), "benchmark_prints"))
    keys = corpus.small_enough(corpus.keep(_rarest(index, similarity), "benchmark_keys"))
    chosen = ["row", "start", "item_row"]
    further = windows.select("row", "length", "start", F.explode(F.array_distinct("shingles")).alias("shingle"))
    pairs = (windows.join(near, ["length", "fingerprint"]).select(chosen)
             .union(further.join(keys, ["length", "shingle"]).select(chosen)).distinct()
             .join(possible.select("row", "id", "shingles"), "row")
             .join(index.select("item_row", "item_id", F.col("shingles").alias("item")), "item_row")
             .select("id", "item_id", "start", "item", F.expr("slice(shingles, start + 1, size(item))").alias("window")))
    pairs = fence(pairs.select("id", "item_id", "start", _numbered("window").alias("a"), _numbered("item").alias("b")))
    shared = F.size(F.array_intersect("a", "b"))
    judged = select_where(pairs.withColumn("similarity", shared / (F.size("a") + F.size("b") - shared)),
                          F.col("similarity") >= similarity, "id", "item_id", "start", "similarity")
    best = F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start")))
    return (judged.groupBy("id", "item_id").agg(best.alias("best"))
            .select("id", "item_id", "best.similarity", "best.start"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark passage: doc_id, item_id, similarity and start of each."""
    docs = corpus.read(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    return find_items(docs, corpus.read(spark, tables, "benchmark")).withColumnRenamed("id", "doc_id")
