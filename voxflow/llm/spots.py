"""Document fingerprints from spot signatures.

Running text is full of very common words, while menus, lists and boilerplate have few of them. So the
places to sign are the common words: each starts a chain of the next content words, and the hashed chains
of a document are its fingerprint. An edit changes only the chains that it touches, so the share of
common chains tells how alike two documents are.

Two sets of very different sizes can't be much alike. So sets are dealt into partitions by their length,
and only those in the same or neighbouring partitions are compared at all.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, textbatch

#: Very common words of English, Spanish, French and German.
COMMON = """a an and are as at by for from in is it of on or that the this to was with
al con de del el en es la las lo los no para por que se su un una y
au aux ce dans des du elle est et il le les ne par pas pour qui sur une
das dem den der die ein eine ist mit nicht sich sie und von zu""".split()


@dataclass(frozen=True)
class Settings:
    """``chain`` content words follow each common word. After ``gap`` words without a common one, as in
    other languages, every word starts a chain. Likeness below ``least`` counts as none. ``range_rows``
    documents are put in order at a time."""

    chain: int = 2
    gap: int = 32
    least: float = 0.05
    range_rows: int = 16_384


#: Bytes of a word: letters, digits and all signs outside ASCII. What lies between words becomes a space.
_WORD_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_HASH_BYTES = 6


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = textbatch.utf8(texts)
    data = _WORD_BYTES[data]
    starts, ends, first = textbatch.words(data, at)
    return textbatch.word_hashes(data, starts, ends), first


_COMMON_HASHES = np.sort(_word_hashes(pa.array(COMMON))[0])


def signatures(texts: pa.Array, settings: Settings = Settings()) -> list[np.ndarray]:
    """The sorted set of 48-bit chain hashes of each text.

    The start of a text counts as a common word, so every text with a content word has a chain. A text of
    common words only is signed as a whole; one without words has an empty set.
    """
    hashes, at = _word_hashes(texts)
    n = len(hashes)
    if not n:
        return [np.zeros(0, np.uint64) for _ in texts]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    common = np.isin(hashes, _COMMON_HASHES)
    content = np.flatnonzero(~common)
    place = np.arange(n)
    last = np.maximum.accumulate(np.where(common, place, at[:-1][text] - 1))
    opens = np.flatnonzero(common | (place - last > settings.gap))
    # A chain starts with its common word, or with a zero at the start of a text.
    filled = np.flatnonzero(np.diff(at) > 0)
    spot = np.concatenate([opens, at[:-1][filled] - 1])
    owner = np.concatenate([text[opens], filled])
    chain = np.concatenate([hashes[opens], np.zeros(len(filled), np.uint64)])
    follow = np.searchsorted(content, spot, "right")
    found = np.zeros(len(spot), bool)
    for k in range(settings.chain):
        here = follow + k < len(content)
        word = np.append(content, 0)[np.where(here, follow + k, -1)]
        here &= text[word] == owner
        chain = np.where(here, textbatch.mix(chain + hashes[word] + np.uint64(k + 1)), chain)
        found |= here
    chain, owner = (chain >> np.uint64(64 - 8 * _HASH_BYTES))[found], owner[found]
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(at)))
    sets = [np.unique(chain[order[a:b]]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    for i in filled[[not len(sets[i]) for i in filled]]:
        whole = textbatch.mix(hashes[at[i]:at[i + 1]] + np.arange(at[i + 1] - at[i], dtype=np.uint64)).sum(dtype=np.uint64)
        sets[i] = np.array([whole >> np.uint64(64 - 8 * _HASH_BYTES)])
    return sets


def to_text(signature_set: np.ndarray) -> str:
    """A fingerprint as text: eight Base64 signs per signature, in the order of the hashes."""
    raw = signature_set.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _HASH_BYTES:]
    return base64.b64encode(raw.tobytes()).decode("ascii")


def from_text(fingerprint: str) -> np.ndarray:
    """The signature set of a fingerprint written by ``to_text``."""
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, _HASH_BYTES)
    return np.pad(raw, ((0, 0), (8 - _HASH_BYTES, 0))).copy().view(">u8").ravel().astype(np.uint64)


def likeness(left: list[np.ndarray], right: list[np.ndarray], least: float = Settings.least) -> np.ndarray:
    """The Jaccard similarity of each pair of signature sets; less than ``least`` counts as 0.

    Sets are dealt into partitions whose lengths grow by the factor 1 / least. If those of a pair aren't
    neighbours, or if the sizes alone rule the least likeness out, the sets are not compared. Two empty
    sets are equal, so their likeness is 1.
    """
    a, b = (np.array([len(s) for s in sets], float) for sets in (left, right))
    small, large = np.minimum(a, b), np.maximum(a, b)
    part = [np.floor(np.log(np.maximum(size, 1)) / -np.log(least)) for size in (small, large)]
    found = np.where(large == 0, 1.0, 0.0)
    for i in np.flatnonzero((small > 0) & (part[1] - part[0] <= 1) & (small >= least * large)).tolist():
        shared = len(np.intersect1d(left[i], right[i], assume_unique=True))
        found[i] = shared / (a[i] + b[i] - shared)
    return np.where(found < least, 0.0, found)


def _dealt(docs: DataFrame, settings: Settings) -> DataFrame:
    """``docs`` (key, text) in ranges of the key, each range with the document that follows its last one.

    Adds range and guest, which is true for the copy of a document that the range before needs. Only the
    greatest key of each range reaches the Spark driver, once for every ``range_rows`` documents.
    """
    ranges = max(1, -(-docs.count() // settings.range_rows))
    heads = (docs.select("key").repartitionByRange(ranges, "key").groupBy(F.spark_partition_id())
             .agg(F.max("key").alias("head")).select("head").toArrow().column("head").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(heads))

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        """The range of a key and, if it is the greatest there, the range above that it follows."""
        bounds, keys = shared.value, key.to_numpy()
        own = np.searchsorted(bounds, keys)
        above = (own + 1) % len(bounds)
        return pd.Series([[o, up] if head else [o] for o, up, head in zip(own, above, bounds[own] == keys)])

    return (docs.select("*", F.posexplode(ranges_of("key")).alias("guest", "range"))
            .withColumn("guest", F.col("guest") == 1))


def with_next(docs: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str,
              settings: Settings = Settings()) -> DataFrame:
    """Apply ``work`` to documents (key, text) together with the one that follows each.

    The order is by descending key, and by text where keys are equal; the first document follows the last.
    ``work`` gets tables of key and text in this order. It returns a row for each document but the last of
    a table, which comes again as the first of the next one. Texts are shuffled once.
    """
    session.ship_package(docs.sparkSession)
    ordered = (_dealt(docs, settings).repartition("range")
               .sortWithinPartitions("range", "guest", F.desc("key"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, closed = None, None
        for whole in batches:
            for batch in textbatch.slices(whole, "text"):
                numbers, guest = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("range", "guest"))
                for number in np.unique(numbers).tolist():
                    if number == closed:
                        continue
                    lo, hi = np.searchsorted(numbers, [number, number + 1])
                    guests = np.flatnonzero(guest[lo:hi])
                    if len(guests):
                        # The first guest follows the last document of this range; copies of it don't.
                        hi, closed = lo + int(guests[0]) + 1, number
                    table = pa.Table.from_batches([batch.slice(lo, hi - lo)]).select(["key", "text"])
                    if carried is not None:
                        table = pa.concat_tables([carried, table])
                    if table.num_rows > 1:
                        yield work(table)
                    carried = None if number == closed else table.slice(table.num_rows - 1).combine_chunks()

    return ordered.mapInArrow(run, schema)


def edited_likeness(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Fingerprints of documents (id, text), and how they stand an edit and tell neighbours apart.

    The edit replaces the last third of a text by the start of the next document, by descending id; the
    last document takes that of the first. Returns id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the next document),
    one row per input row. A null text counts as empty. Rows without an id come last, and rows that repeat
    an id are in the order of their texts. Ids are whole numbers.
    """
    least = -(1 << 63)

    def work(table: pa.Table) -> pa.RecordBatch:
        texts = table.column("text").to_pylist()
        edited = []
        for text, following in zip(texts, texts[1:]):
            cut = len(text) // 3
            edited.append(text[:len(text) - cut] + following[:cut])
        own, changed = signatures(table.column("text"), settings), signatures(pa.array(edited, pa.large_string()), settings)
        keys = table.column("key").to_numpy()[:-1]
        return pa.record_batch({
            "id": pa.array(keys, pa.int64(), mask=keys == least), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": list(map(to_text, own[:-1])), "edited_fingerprint": list(map(to_text, changed)),
            "near_edited": likeness(own[:-1], changed, settings.least),
            "near_next": likeness(own[:-1], own[1:], settings.least)})

    keyed = docs.select(F.coalesce(F.col("id").cast("long"), F.lit(least)).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return with_next(keyed, work, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double", settings)


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts; see ``edited_likeness`` for the columns."""
    docs = corpus.read(spark, tables, "documents").select(F.col("doc_id").alias("id"), "text")
    return edited_likeness(docs).withColumnRenamed("id", "doc_id")
