"""Near-duplicate documents by bottom-k sketches.

A document's sketch is the k smallest values that one hash function gives its word shingles. Documents
that are alike share most of their sketch, so inverted lists of the retained values bring them
together. The sketch of the union of two documents estimates their similarity and drops most pairs;
the full shingle sets confirm the rest. Documents with equal sets are one node from the start.

Some values are in very many documents: those of a passage that is repeated everywhere, or of a text
with thousands of near copies. Comparing all pairs in such a list would take the square of its length.
So its members are compared with one of them, the hub, only. If document X isn't similar enough to the
hub, then any Y that is similar enough to X differs from the hub in a shingle in which X differs, too
(the symmetric differences must overlap, or X and Y would be further apart than X and the hub). So
inverted lists over those differences bring the remaining pairs together, and long ones among them
are treated in the same way, while in lists of bounded size all differences are compared at once. This
goes on until no list is left whose members aren't all connected, so no link is lost and no list is
cut. It ends because hubs are taken in one fixed order of all documents: a list made of differences
from a hub has only documents that come after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, textbatch
from voxflow.llm.components import components

SET_KEY = ["n_shingles", "key1", "key2"]


@dataclass(frozen=True)
class Settings:
    """What counts as similar: shingles of ``words`` words, and a Jaccard similarity of ``percent``.

    ``sketch`` values are retained per document. Two similar documents share at least ``common`` of
    them (the chance of fewer is below one in a million), and the estimate from them is at most
    ``margin`` too low. Lists of more than ``short`` documents are resolved through a hub, and so are
    lists of more than ``block`` differences from it or ``elements`` in all of them.
    """

    words: int = 5
    percent: int = 80
    sketch: int = 32
    common: int = 18
    margin: float = 0.35
    short: int = 8
    block: int = 1024
    elements: int = 1 << 21


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text in column ``text``."""
    for part in textbatch.slices(batch, "text"):
        data, at = textbatch.utf8(part.column("text"))
        starts, ends, first = textbatch.words(data, at)
        runs, run_at = textbatch.shingles(textbatch.word_hashes(data, starts, ends), first, words)
        for a, b in zip(run_at[:-1].tolist(), run_at[1:].tolist()):
            yield np.unique(runs[a:b])


def sketches(docs: DataFrame, settings: Settings, whole: bool = False) -> DataFrame:
    """Size, identity (two hashes of the whole set) and sketch of each document's shingle set.

    With ``whole``, column ``sketch`` is the whole set as bytes instead.
    """
    session.ship_package(docs.sparkSession)
    id_type = docs.schema["id"].dataType.simpleString()
    kind = "binary" if whole else "array<long>"

    @textbatch.frugal
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch, "text"):
                sets = list(shingle_sets(part, settings.words))
                key1 = [int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets]
                key2 = [int(textbatch.mix(s).sum(dtype=np.uint64)) for s in sets]
                kept = ([s.tobytes() for s in sets] if whole else [s[:settings.sketch].view(np.int64) for s in sets])
                yield pa.record_batch({
                    "id": part.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "key1": np.array(key1, np.uint64).view(np.int64), "key2": np.array(key2, np.uint64).view(np.int64),
                    "sketch": pa.array(kept, pa.binary() if whole else pa.list_(pa.int64()))})

    return docs.select("id", "text").mapInArrow(
        sketch, f"id {id_type}, n_shingles long, key1 long, key2 long, sketch {kind}")


def _short_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of nodes that meet in a short list (key, node)."""
    other = lists.select("key", F.col("node").alias("b"))
    return lists.select("key", F.col("node").alias("a")).join(other, "key").filter("a < b").select("a", "b").distinct()


def _compare(pairs: DataFrame, sets: DataFrame, settings: Settings, differences: bool) -> DataFrame:
    """Exact comparison of pairs (a, b) by their full sets.

    Returns a, b, linked, the size of b's set and, if asked for, the shingles that only one of them has.
    """
    full = sets.select("node", "shingles")
    joined = (pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
              .select("a", "b", "set_a", "set_b"))

    @textbatch.frugal
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                linked, apart, size = [], [], []
                for raw_a, raw_b in zip(batch.column(2), batch.column(3)):
                    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (raw_a, raw_b))
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    size.append(len(b))
                    linked.append(100 * shared >= settings.percent * (len(a) + len(b) - shared))
                    apart.append(np.setxor1d(a, b, assume_unique=True).view(np.int64) if differences else None)
                yield pa.record_batch({"a": batch.column(0), "b": batch.column(1), "linked": pa.array(linked, pa.bool_()), "size": pa.array(size, pa.int64()),
                                       "apart": pa.array(apart, pa.list_(pa.int64()))})

    return joined.mapInArrow(judge, "a long, b long, linked boolean, size long, apart array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, settings: Settings) -> DataFrame:
    """The whole shingle sets of the wanted nodes, read from the texts again."""
    chosen = corpus.keep(nodes.join(wanted.distinct(), "node", "left_semi").select("node", "example", *SET_KEY), "chosen")
    ids = corpus.small_enough(chosen.select("example").distinct())
    found = sketches(docs.join(ids, F.col("id").eqNullSafe(F.col("example")), "left_semi"), settings, whole=True)
    return corpus.keep(found.join(chosen, SET_KEY)
                       .dropDuplicates(["node"]).select("node", F.col("sketch").alias("shingles")), "full_sets")


def _differences(compared: DataFrame) -> DataFrame:
    """What each node's difference from a hub shares with those of others, rarest first.

    Returns hub, node, linked, size (of the node's set), all (size of the difference) and found.
    """
    apart = compared.select(F.col("a").alias("hub"), F.col("b").alias("node"), "linked", "size",
                            F.size("apart").alias("all"), F.explode("apart").alias("shingle"))
    shared = (apart.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("linked").alias("all_linked"))
              .filter("n > 1"))
    return (apart.join(shared, ["hub", "shingle"]).groupBy("hub", "node", "linked", "size", "all")
            .agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "all_linked"))).alias("found")))


def _lists_of_differences(differences: DataFrame, settings: Settings) -> DataFrame:
    """New lists (hub, node, key) that bring together what may still be similar beside a hub.

    Two similar sets differ in at most ``most`` shingles, and so do their differences from the hub.
    From the sizes of both differences follows how many elements they share at least, so partners have
    one of the rarest elements in common, if enough of these are taken. Nodes that are linked to the
    hub need only partners that aren't. Lists in which all are linked to the hub already are left out.
    """
    most = F.floor(F.col("size") * (100 - settings.percent) / settings.percent)
    found = differences.withColumn("alone", F.col("all") - F.size("found"))
    partner = found.groupBy("hub").agg(*[F.min(F.when(who, F.col(name))).alias(f"{name}_{kind}") for name in ("all", "alone")
                                         for kind, who in (("any", F.lit(True)), ("open", ~F.col("linked")))])
    least_all, least_alone = (F.when(F.col("linked"), F.col(f"{name}_open")).otherwise(F.col(f"{name}_any"))
                              for name in ("all", "alone"))
    # Elements that nobody shares come first and take up places.
    places = F.least(most - least_alone, F.floor((F.col("all") - least_all + most) / 2)) + 1 - F.col("alone")
    rarest = (found.join(partner, "hub").filter(F.col("all_open").isNotNull())
              .withColumn("places", places.cast("int")).filter("places > 0"))
    return (rarest.select("hub", "node", F.explode(F.slice("found", 1, F.col("places"))).alias("e"))
            .filter("not e.all_linked").select("hub", "node", F.xxhash64("hub", "e.shingle").alias("key")))


def _similar_by_differences(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar among nodes whose differences from one hub are given.

    Nodes that are linked to the hub are connected through it, so pairs of them are not looked at.
    """
    group = group.take(pa.array(np.argsort(group.column("linked").to_numpy(), kind="stable")))
    node, size, apart = (group.column(name).to_numpy() for name in ("node", "size", "all"))
    n_open = len(node) - int(group.column("linked").to_numpy().sum())
    lists = group.column("shingles").combine_chunks()
    owner = np.repeat(np.arange(len(node)), lists.value_lengths().to_numpy())
    _, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n_open, len(node)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        lo, hi = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((len(node), 2048), np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        both += has[:n_open] @ has.T
    total = size[:n_open, None] + size
    shared = (total - (apart[:n_open, None] + apart - 2 * both.astype(np.int64))) // 2
    near = 100 * shared >= percent * (total - shared)
    for i in np.flatnonzero(near[:, n_open:].any(axis=1)).tolist():
        yield int(node[i]), int(node[n_open + near[i, n_open:].argmax()])
    left = np.ones(n_open, bool)
    for first in range(n_open):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(near[i, :n_open] & left)
            left[new] = False
            reached.extend(new.tolist())
            yield from ((int(node[i]), int(node[j])) for j in new)


def _links_in_lists(lists: DataFrame, differences: DataFrame, settings: Settings) -> DataFrame:
    """Links within lists (hub, node, key) of bounded size, each compared as a whole."""
    percent = settings.percent

    def judge(group: pa.Table) -> pa.Table:
        found = np.array(list(_similar_by_differences(group, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return (lists.join(differences.select("hub", "node", "linked", "size", "all", F.col("found.shingle").alias("shingles")), ["hub", "node"])
            .groupBy("key").applyInArrow(judge, "a long, b long"))


def _unsettled(lists: DataFrame, differences: DataFrame, grouped: DataFrame) -> DataFrame:
    """The lists whose nodes are not all connected yet, with their numbers of members and elements."""
    part = F.coalesce("component", "node")
    sizes = differences.select("hub", "node", F.size("found").alias("n"))
    settled = (lists.join(sizes, ["hub", "node"]).join(grouped, "node", "left").groupBy("key")
               .agg(F.min(part).alias("least"), F.max(part).alias("most"), F.count(F.lit(1)).alias("members"),
                    F.sum("n").alias("elements")).filter("least < most").select("key", "members", "elements"))
    return lists.join(settled, "key")


def _links(docs: DataFrame, nodes: DataFrame, settings: Settings) -> DataFrame:
    """All pairs of similar nodes that are needed to connect what belongs together."""
    values = nodes.select("node", F.explode("sketch").alias("key"))
    counts = values.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    lists = corpus.keep(values.join(counts, "key"), "inverted_lists")
    is_long = F.col("members") > settings.short

    # The sketch of the union estimates how similar two documents are.
    a, b = (nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}"))
            for x in "ab")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, settings.sketch)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    near = (_short_pairs(lists.filter(~is_long)).join(a, "a").join(b, "b")
            .filter(100 * F.least("n_a", "n_b") >= settings.percent * F.greatest("n_a", "n_b"))
            .filter(shared >= (settings.percent / 100 - settings.margin) * F.size(union)).select("a", "b"))
    near = corpus.keep(near, "near_pairs")

    # Only nodes whose sketch is mostly in long lists can have a partner that no short list shows. Any
    # two such partners share one of the first values, as too few others are left.
    needed = F.least(F.lit(settings.common), F.ceil(F.col("n_shingles") * settings.percent / 100))
    common = (lists.groupBy("node").agg(F.sum("members").alias("weight"),
                                        F.sort_array(F.collect_list(F.when(is_long, F.col("key")))).alias("long"))
              .join(nodes.select("node", "n_shingles"), "node").filter(F.size("long") >= needed)
              .select("node", "weight", F.explode(F.slice("long", 1, F.size("long") - needed.cast("int") + 1)).alias("key")))
    common = corpus.keep(common, "common_lists")
    sets = _full_sets(docs, nodes, near.select(F.explode(F.array("a", "b")).alias("node")).union(common.select("node")), settings)
    links = [corpus.keep(_compare(near, sets, settings, False).filter("linked").select("a", "b"), "links")]

    sizes = common.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    common = common.join(sizes, "key")
    links.append(corpus.keep(_compare(_short_pairs(common.filter(~is_long).select("key", "node")), sets, settings, False)
                             .filter("linked").select("a", "b"), "links"))
    # The member with the commonest values is most like all others.
    weights = corpus.keep(common.select("node", "weight").distinct(), "weights")
    common = common.filter(is_long).select("node", "key")
    while not common.isEmpty():
        hubs = common.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
        spokes = (common.join(hubs, "key").select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
                  .filter("a <> b").distinct())
        compared = corpus.keep(_compare(spokes, sets, settings, True), "spokes")
        links.append(compared.filter("linked").select("a", "b"))
        differences = corpus.keep(_differences(compared), "differences")
        lists = corpus.keep(_lists_of_differences(differences, settings), "difference_lists")
        lists = corpus.keep(_unsettled(lists, differences, components(reduce(DataFrame.union, links))), "common_lists")
        bounded = (F.col("members") <= settings.block) & (F.col("elements") <= settings.elements)
        links.append(corpus.keep(_links_in_lists(lists.filter(bounded), differences, settings), "links"))
        common = lists.filter(~bounded).select("node", "key")
    return reduce(DataFrame.union, links)


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group documents (id, text) that are linked by similarity, directly or through others.

    Returns a row per input row: id, n_shingles (size of its shingle set) and component_id, the
    smallest id in its group. Words are runs of signs other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle has one shingle, all of it; a null text or one
    without words has none and is alone. Rows that repeat an id are taken by their texts. A null id
    gets the smallest id of its group, or null.
    """
    found = corpus.keep(sketches(docs, settings), "sketches")
    nodes = corpus.keep(found.filter("n_shingles > 0").groupBy(*SET_KEY)
                        .agg(F.min("id").alias("example"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
                        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    grouped = components(_links(docs, nodes, settings))
    named = nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("example").alias("component_id"), F.sum("copies").alias("size"))
    # Documents that are alone need no partner in this join.
    groups = named.join(smallest.filter("size > 1"), "component").select(*SET_KEY, "component_id")
    return (found.drop("sketch").join(groups, SET_KEY, "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of three words and a similarity of 85 %.

    Returns doc_id, n_shingles, component_id and kept, which is true for one document of each group.
    """
    docs = corpus.read(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    groups = near_duplicates(docs, Settings(words=3, percent=85, common=20))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
