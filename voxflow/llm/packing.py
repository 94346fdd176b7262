"""Packing documents into training sequences by the sum-of-squares rule.

Each document is tokenised and closed with an end token. Documents longer than a sequence are cut;
what remains is placed so that the squared counts of open sequences per remaining gap become smallest.
That keeps gaps of every size in stock, so later documents find one that fits exactly.

The rule places one piece after another, so pieces are dealt by a hash into groups of bounded size,
and each group is packed on its own, longest pieces first. A group leaves only a few sequences partly
filled, which is a vanishing share.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, textbatch

TOKENIZER_FILE = "byte_bpe_50k.json"
GROUP_ROWS = 65_536
_CACHED_WORDS = 1 << 19
#: The tokenizer's answers are far larger than the ids in them, so they are taken in small lots.
_WORDS_AT_ONCE = 4_096


@dataclass
class WordCache:
    """Token ids of words already seen by this worker: sorted hashes, and where their ids lie."""

    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    length: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def add(self, hashes: np.ndarray, found: list[array]) -> None:
        length = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(length) - length
        flat = np.frombuffer(b"".join(ids.tobytes() for ids in found), np.uint32)
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.concatenate([self.ids, flat])
        self.at = np.concatenate([self.at, at])[order]
        self.length = np.concatenate([self.length, length])[order]


def word_cuts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a byte-level tokenizer always splits: before white space that follows a visible sign.

    Signs outside ASCII that could be white space themselves don't count as visible here; that only
    makes a part longer. Returns all starts and, for each text, its first start.
    """
    space = textbatch.is_space(data)
    cut = np.zeros(len(data), bool)
    if len(data):
        unclear = np.zeros(len(data), bool)
        unclear[1:] |= data[:-1] == 0xC2
        unclear[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        plain = ~space & ~((data >= 0x1C) & (data < 0x20)) & ~unclear
        cut[1:] = space[1:] & plain[:-1]
        cut[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, at)


def tokenize(tokenizer, data: np.ndarray, at: np.ndarray, cache: WordCache,
             cuts: Callable = word_cuts) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text's ids start.

    Each distinct word goes to the tokenizer once, which gives the ids of the whole text because the
    parts are cut where the tokenizer splits anyway; ``cuts`` finds these places.
    """
    starts, first = cuts(data, at)
    ends = np.append(starts[1:], len(data))
    hashes = textbatch.word_hashes(data, starts, ends, fold_case=False)
    distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    if len(cache.hashes) > _CACHED_WORDS:
        cache.__init__()
    known = np.isin(distinct, cache.hashes, assume_unique=True)
    new = example[~known]
    if len(new):
        raw = data.tobytes()
        words = [raw[s:e].decode("utf-8") for s, e in zip(starts[new].tolist(), ends[new].tolist())]
        found = []
        for i in range(0, len(words), _WORDS_AT_ONCE):
            part = tokenizer.encode_batch_fast(words[i:i + _WORDS_AT_ONCE], add_special_tokens=False)
            found.extend(array("I", e.ids) for e in part)
        cache.add(distinct[~known], found)
    place = np.searchsorted(cache.hashes, distinct)
    length = cache.length[place][which]
    out_at = np.concatenate([[0], np.cumsum(length)])
    source = np.repeat(cache.at[place][which] - out_at[:-1], length) + np.arange(out_at[-1])
    return cache.ids[source] if len(source) else np.zeros(0, np.uint32), out_at[first]


@lru_cache(maxsize=1)
def _loaded(definition: str) -> tuple:
    """The tokenizer, its word cache, and whether texts can be cut into words; kept by each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition), WordCache(), splits_at_spaces(definition)


def splits_at_spaces(definition: str) -> bool:
    """Whether a tokenizer file describes a plain byte-level tokenizer, for which words can be cut."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
            and before.get("use_regex", True) and not parts.get("normalizer"))


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
           with_ids: bool = True) -> DataFrame:
    """Tokenised pieces of ``docs`` (id, text), each at most ``capacity`` long.

    Returns id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of the ids
    as little-endian 32-bit numbers) and, if asked for, the ids. A null text counts as empty, so it
    has only the end token. If a document is cut, all pieces but the first are full.
    """
    session.ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    @textbatch.frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache, by_word = _loaded(shared.value)
        for batch in batches:
            for part in textbatch.slices(batch, "text", 1 << 20):
                data, at = textbatch.utf8(part.column("text"))
                if by_word:
                    ids, first = tokenize(tokenizer, data, at, cache)
                else:
                    texts = [t or "" for t in part.column("text").to_pylist()]
                    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                    first = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
                    ids = np.array([i for x in found for i in x], np.uint32)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                total = np.diff(first)
                count = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                head = total - (count - 1) * capacity
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[doc], capacity)
                lo = first[doc] + start
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(lo.tolist(), length.tolist())]
                columns = {"id": part.column("id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                           "start": start, "length": length, "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    # Pieces lie one after another in ids, so their lengths cut it into lists.
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(ends, ids.astype(np.int32))
                yield pa.record_batch(columns)

    return docs.select("id", "text").mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for pieces of the given lengths, placed in order.

    Each piece goes where the sum over all gaps of (open bins with that gap)**2 grows least; ties go
    to the tightest fit.
    """
    stock = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        # Taking a bin from a gap saves 2*stock-1 there; the smaller gap it leaves costs 2*stock+1.
        # A bin filled up leaves no gap, and a new bin comes from none.
        before, after = stock[n:], stock[:capacity + 1 - n]
        growth = 2 * (after - before) + 2
        growth[0] = 1 - 2 * before[0]
        usable = before > 0
        growth[-1] = 2 * after[-1] + 1 if n < capacity else 0
        usable[-1] = True
        gap = n + int(np.argmin(np.where(usable, growth, np.iinfo(np.int64).max)))
        if gap == capacity:
            bin_, opened = opened, opened + 1
        else:
            bin_ = bins[gap].pop()
            stock[gap] -= 1
        where[i], offset[i] = bin_, capacity - gap
        if gap > n:
            stock[gap - n] += 1
            bins[gap - n].append(bin_)
    return where, offset


def pack(parts: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to pieces (id, piece, length and any more columns).

    Every piece gets a place; a sequence is filled from 0 without holes. Full pieces are sequences of
    their own, with negative numbers; the others are packed in groups of about ``group_rows``. ``parts``
    is read more than once, so it should be a stored table.
    """
    session.ship_package(parts.sparkSession)
    names = parts.columns
    full = (parts.filter(F.col("length") == capacity)
            .select(*names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    parts = parts.filter(F.col("length") < capacity)
    groups = max(1, round(parts.count() / group_rows))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema.fields)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((group["piece"], group["id"].fillna(-1) if group["id"].dtype.kind == "f" else group["id"],
                            -group["length"]))
        group = group.iloc[order]
        bins, offset = sum_of_squares(group["length"].to_numpy(np.int64), capacity)
        out = group[names].copy()
        out["sequence_id"] = int(group["_group"].iloc[0]) * (1 << 40) + bins
        out["offset"] = offset
        return out

    dealt = parts.withColumn("_group", F.pmod(F.xxhash64("id", "piece", "length"), F.lit(groups)))
    return full.union(dealt.groupBy("_group").applyInPandas(place, schema + ", sequence_id long, offset long"))


def pack_with_ids(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Like ``pack``, for pieces with token ids.

    The ids are far larger than all else, so they wait in the shared folder while the pieces are placed
    by length, and are joined to their places afterwards.
    """
    parts = corpus.keep(parts.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack(parts.select("_row", "id", "piece", "length"), capacity)
    return (parts.join(placed.select("_row", "sequence_id", "offset"), "_row")
            .select(*[c for c in parts.columns if c != "_row"], "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences from packed pieces with ids: sequence_id, ids, and the documents in order."""
    part = F.struct("offset", "id", "length", "ids")
    return (packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.id").alias("doc_ids"),
                    F.col("parts.length").alias("lengths")))


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document in sequences of at most 2048 tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece.
    """
    docs = corpus.read(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    cut = corpus.keep(pieces(docs, tokenizer_path(), with_ids=False), "pieces")
    return pack(cut).withColumnRenamed("id", "doc_id")
