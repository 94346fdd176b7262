"""Alignment of two tokenizers on the same texts.

Two tokenizers cut a text at different places. Where both cut, the text falls into groups: runs of tokens
of either side that cover the same bytes. To find them, every token points to the token that reaches
farthest to the right among those that it overlaps. Following these pointers leads to the last token of a
group; doubling all of them at once (each token takes over the pointer of the token it points to) gets
there in as many turns as the logarithm of the longest chain.

Overlapping tokens are linked. Which tokens of the two vocabularies belong together shows over the whole
corpus: by the number of documents that have a pair of them linked.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, packing, textbatch

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token, one after another, and where each token's bytes start."""

    data: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum(lengths)]))

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return self.at[ids + 1] - self.at[ids]

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        lengths = self.lengths(ids)
        out = np.cumsum(lengths)
        return self.data[np.repeat(self.at[ids] - out + lengths, lengths) + np.arange(out[-1] if len(out) else 0)]


def byte_level_alphabet() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte.

    Printable signs of Latin-1 stand for themselves; all other bytes take the signs from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteSide:
    """A byte-level tokenizer; strings of its special tokens are plain text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        if not packing.splits_at_spaces(definition):
            raise ValueError("the first tokenizer must be a plain byte-level one")
        self.tokenizer, self.cache = Tokenizer.from_str(definition), packing.WordCache()
        self.tokenizer.encode_special_tokens = True
        signs = byte_level_alphabet()
        entries = sorted(self.tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda e: e[1])
        tokens = [b""] * (entries[-1][1] + 1)
        for token, number in entries:
            # Special tokens may hold signs outside the alphabet; they never occur.
            tokens[number] = bytes(signs.get(c, 0) for c in token)
        self.vocabulary = Vocabulary.of(tokens)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, first = packing.tokenize(self.tokenizer, data, at, self.cache)
        return ids.astype(np.int64), np.diff(first)


def space_cuts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces that hold spaces only at their start never reach across: before each run of spaces."""
    cut = data == 0x20
    cut[1:] &= data[:-1] != 0x20
    cut[at[:-1]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, at)


class PieceSide:
    """A sentencepiece tokenizer. It gets texts with the space that it would add itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        parts = sentencepiece_model_pb2.ModelProto.FromString(model)
        parts.normalizer_spec.add_dummy_prefix = False
        self.tokenizer = SentencePieceProcessor(model_proto=parts.SerializeToString())
        self.cache = packing.WordCache()
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the second tokenizer must not have pieces that run across words")
        self.vocabulary = Vocabulary.of([
            bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)])

    def encode_batch_fast(self, words: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        return [SimpleNamespace(ids=ids) for ids in self.tokenizer.encode(words, num_threads=1)]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, first = packing.tokenize(self, data, at, self.cache, space_cuts)
        return ids.astype(np.int64), np.diff(first)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of two sequences that cover the same bytes, given where tokens end."""
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends_a[:-1]])
    first, last = np.searchsorted(ends_b, starts, "right"), np.searchsorted(ends_b, ends_a, "left")
    count = last - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sequences: the number of the first one's token that ends the group.

    A token that ends where one of the other side ends has reached its group's end; there, the first
    sequence's token points to itself and the second one's to it.
    """
    n = len(ends_a)
    reach_b, reach_a = np.searchsorted(ends_b, ends_a, "left"), np.searchsorted(ends_a, ends_b, "left")
    place = np.arange(n)
    to = np.concatenate([np.where(ends_b[reach_b] == ends_a, place, n + reach_b) if n else place, reach_a])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n], to[n:]
        to = farther


@lru_cache(maxsize=1)
def _numbers(size: int) -> np.ndarray:
    """Every id as text, followed by each sign that can come after it."""
    return np.array([str(i).encode() + sign for i in range(size) for sign in (b",", b"|", b";", b"")], object)


def describe(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
             counts_a: np.ndarray, counts_b: np.ndarray, size: int) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``, from the tokens of all texts in one go."""
    if not len(ids_a):
        return [b""] * len(counts_a)
    last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
    text_end = np.zeros(len(ids_b), bool)
    text_end[np.cumsum(counts_b)[counts_b > 0] - 1] = True
    parts = np.empty(len(ids_a) + len(ids_b), object)
    # A group's tokens of the first side come before those of the second.
    table = _numbers(size)
    before_a = np.searchsorted(group_b, group_a, "left")
    before_b = np.searchsorted(group_a, group_b, "right")
    parts[np.arange(len(ids_a)) + before_a] = table[4 * ids_a + last_a]
    parts[np.arange(len(ids_b)) + before_b] = table[4 * ids_b + np.where(text_end, 3, 2 * last_b)]
    ends = np.cumsum(counts_a + counts_b).tolist()
    parts = parts.tolist()
    return [b"".join(parts[a:b]) for a, b in zip([0, *ends], ends)]


def _faithful(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which texts are the same bytes as their tokens."""
    doc, size = np.repeat(np.arange(len(counts)), counts), np.diff(at)
    same = np.bincount(doc, vocabulary.lengths(ids), len(counts)) == size
    wrong = vocabulary.join(ids[same[doc]]) != data[np.repeat(same, size)]
    same[np.repeat(np.arange(len(size)), size * same)[wrong]] = False
    return same


def align(texts: pa.Array, a: ByteSide, b: PieceSide) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray, np.ndarray]:
    """Figures for each text, and its distinct linked pairs: text number, pair and how often it is linked.

    A pair is the first token's id times the size of the second vocabulary, plus the second token's id.
    """
    data, at = textbatch.utf8(texts)
    rows = np.flatnonzero(np.diff(at) > 0)
    data, at = np.insert(data, at[rows], 0x20), np.concatenate([[0], np.cumsum(np.diff(at)[rows] + 1)])
    sides = [side.encode(data, at) for side in (a, b)]
    good = np.logical_and(*(_faithful(side.vocabulary, *found, data, at) for side, found in zip((a, b), sides)))
    rows = rows[good]
    (ids_a, n_a), (ids_b, n_b) = ((ids[np.repeat(good, counts)], counts[good]) for ids, counts in sides)
    ends_a, ends_b = np.cumsum(a.vocabulary.lengths(ids_a)), np.cumsum(b.vocabulary.lengths(ids_b))
    group_a, group_b = groups(ends_a, ends_b)
    left, right = overlaps(ends_a, ends_b)
    text = np.repeat(np.arange(len(rows)), n_a)
    closing = group_a == np.arange(len(ids_a))
    figures = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text[closing], minlength=len(rows)),
               "n_links": np.bincount(text[left], minlength=len(rows))}
    figures = {name: np.bincount(rows, x, len(texts)).astype(np.int64) for name, x in figures.items()}
    digests = [""] * len(texts)
    for row, written in zip(rows.tolist(), describe(ids_a, ids_b, group_a, group_b, n_a, n_b, len(a.vocabulary.at))):
        digests[row] = hashlib.sha256(written).hexdigest()
    size_b = len(b.vocabulary.at) - 1
    size = size_b * (len(a.vocabulary.at) - 1)
    linked, times = np.unique(text[left] * size + ids_a[left] * size_b + ids_b[right], return_counts=True)
    return {**figures, "groups_sha256": digests}, rows[linked // size], linked % size, times


@lru_cache(maxsize=1)
def _loaded(definition: str, model: bytes) -> tuple[ByteSide, PieceSide]:
    """Both tokenizers with their word caches, kept by each worker."""
    return ByteSide(definition), PieceSide(model)


_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def aligned_blocks(docs: DataFrame, definition: str, model: bytes, block_bytes: int) -> DataFrame:
    """Blocks of ``docs`` (id, text) with the figures of their documents and the pairs linked in them.

    A block lists its distinct pairs once, with the number of its documents that have them (``holders``).
    Documents refer to that list by place.
    """
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    id_type = docs.schema["id"].dataType.simpleString()

    def block(parts: list[tuple]) -> pa.RecordBatch:
        ids, figures, docs_of, pairs, times = zip(*parts)
        rows = np.cumsum([0, *map(len, ids)])
        doc = np.concatenate([d + first for d, first in zip(docs_of, rows)])
        distinct, place, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        return pa.record_batch({
            "ids": pa.array([[x for part in ids for x in part.to_pylist()]], pa.list_(ids[0].type)),
            **{name: pa.array([np.concatenate([f[name] for f in figures])]) for name in _FIGURES},
            "groups_sha256": pa.array([[x for f in figures for x in f["groups_sha256"]]], pa.list_(pa.string())),
            "lengths": pa.array([np.bincount(doc, minlength=rows[-1]).astype(np.int64)]),
            "places": pa.array([place.astype(np.int32).tobytes()]),
            "times": pa.array([np.concatenate(times).astype(np.int32).tobytes()]),
            "pairs": pa.array([distinct], pa.list_(pa.int64())), "holders": pa.array([holders], pa.list_(pa.int64()))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _loaded(*shared.value)
        parts, size = [], 0
        for batch in batches:
            for part in textbatch.slices(batch, "text", 1 << 20):
                parts.append((part.column("id"), *align(part.column("text"), *sides)))
                size += part.column("text").nbytes
                if size >= block_bytes:
                    yield block(parts)
                    parts, size = [], 0
        if parts:
            yield block(parts)

    longs = ", ".join(f"{name} array<long>" for name in _FIGURES)
    return (docs.select("id", "text").mapInArrow(
        cut, f"ids array<{id_type}>, {longs}, groups_sha256 array<string>, lengths array<long>, places binary, "
             "times binary, pairs array<long>, holders array<long>")
            .withColumn("block", F.monotonically_increasing_id()))


def pair_counts(blocks: DataFrame, size_b: int) -> DataFrame:
    """In how many documents each pair is linked, and whether no other pair of its first token is in more."""
    counts = (blocks.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("holders").alias("n")))
    first = F.floor(F.col("pair") / size_b)
    best = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.withColumn("first", first).join(best, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, block_bytes: int = 8 << 20) -> DataFrame:
    """Align the tokens of ``docs`` (id, text) by two tokenizer files: a byte-level and a sentencepiece one.

    Both tokenizers see a space before the text. Returns id, n_a, n_b (tokens), n_groups, n_links
    (overlapping pairs of tokens), n_best (links whose pair is linked in the most documents of all pairs
    with the same first token), count_sum (the documents of each link's pair, summed) and groups_sha256
    (of the groups, written as ``a1,a2|b1;a3|b2,b3``). A text that is null or empty, or that a tokenizer
    can't give back unchanged, has no tokens: its figures are 0 and the last column is empty. Each input
    row gives one row and counts as a document.
    """
    with open(byte_tokenizer, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_tokenizer, "rb") as f:
        model = f.read()
    size_b = len(PieceSide(model).vocabulary.at) - 1
    blocks = corpus.keep(aligned_blocks(docs, definition, model, block_bytes), "aligned_blocks")
    counts = corpus.keep(pair_counts(blocks, size_b), "pair_counts")
    # A block asks for each of its pairs once, so even a pair that is everywhere is in one row per block.
    found = (blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("found")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                doc = np.repeat(np.arange(len(lengths)), lengths)
                place, times = (np.frombuffer(row[name].as_buffer(), np.int32) for name in ("places", "times"))
                n, best = ((row["found"].values.field(k).to_numpy(zero_copy_only=False) for k in (1, 2))
                           if row["found"].is_valid else (np.zeros(0, np.int64), np.zeros(0, bool)))
                yield pa.record_batch({
                    "id": row["ids"].values, **{name: row[name].values for name in _FIGURES},
                    "n_best": np.bincount(doc, times * best[place], len(lengths)).astype(np.int64),
                    "count_sum": np.bincount(doc, times * n[place], len(lengths)).astype(np.int64),
                    "groups_sha256": row["groups_sha256"].values})

    longs = ", ".join(f"{name} long" for name in (*_FIGURES, "n_best", "count_sum"))
    return (blocks.drop("pairs", "holders").join(found, "block", "left")
            .mapInArrow(judge, f"id {docs.schema['id'].dataType.simpleString()}, {longs}, groups_sha256 string"))


def align_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token alignment of all documents by the tokenizers in the folder that TOKENIZER_DIR names."""
    docs = corpus.read(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    files = (packing.tokenizer_path(name=name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return align_tokens(docs, *files).withColumnRenamed("id", "doc_id")
