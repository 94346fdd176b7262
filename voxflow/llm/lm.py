"""Language-model scores for whole documents, with a model trained on the corpus itself.

The corpus is cut into blocks of documents. Each block lists its distinct tokens once, so the counts of
all tokens of the corpus are summed, and handed back to the blocks, without moving every single token.
All training documents then train a gated recurrent model (see ``gru``): each Spark task starts from
the same weights, reads its blocks, and the resulting weights are averaged.

Tokens are words (runs of signs other than ASCII white space, with A-Z in lower case) and one end per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, gru, textbatch

#: The end of a document, as a token hash.
END = 0


@dataclass(frozen=True)
class Settings:
    """The commonest tokens are predicted one by one, all others in bands by count. Their number is
    ``scale`` times the number of training tokens to the power of ``growth``, so it grows with the corpus.
    ``width`` is the size of the state. ``block_bytes`` of text form a block. ``rate`` is the step size of
    the tasks; the first block with training documents alone trains with twice that."""

    scale: float = 2.0
    growth: float = 0.4
    width: int = 16
    rate: float = 0.004
    block_bytes: int = 8 << 20


def pack_places(places: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first, as small numbers are zero in all others."""
    return pa.compress(places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_places(packed: pa.Buffer, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_places`` packed."""
    raw = pa.decompress(packed, 4 * n, "zstd")
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def token_blocks(docs: DataFrame, settings: Settings) -> DataFrame:
    """Blocks of ``docs`` (id, text, held_out): their tokens as numbers into a list of distinct ones."""
    session.ship_package(docs.sparkSession)
    id_type = docs.schema["id"].dataType.simpleString()

    @textbatch.frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch, "text", settings.block_bytes):
                data, at = textbatch.utf8(part.column("text"))
                starts, ends, first = textbatch.words(data, at)
                tokens = np.insert(textbatch.word_hashes(data, starts, ends), first[1:], np.uint64(END))
                lengths = np.diff(first) + 1
                listed = pa.array(tokens).dictionary_encode()
                distinct, place = listed.dictionary.to_numpy(), listed.indices.to_numpy()
                # The commonest tokens come first, so that most places are small numbers.
                order = np.argsort(-np.bincount(place, minlength=len(distinct)), kind="stable")
                distinct, place = distinct[order], np.argsort(order)[place]
                learn = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool), lengths)
                seen = np.bincount(place[learn], minlength=len(distinct))
                yield pa.record_batch({
                    "ids": pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)),
                    "held_out": pa.array([part.column("held_out").to_pylist()], pa.list_(pa.bool_())),
                    "lengths": pa.array([lengths]), "places": pa.array([pack_places(place)]),
                    "tokens": pa.array([distinct.view(np.int64)]), "seen": pa.array([seen.astype(np.int32)])})

    blocks = docs.select("id", "text", "held_out").mapInArrow(
        cut, f"ids array<{id_type}>, held_out array<boolean>, lengths array<long>, places binary, "
             "tokens array<long>, seen array<int>")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_tokens(blocks: DataFrame) -> DataFrame:
    """How often each token occurs in the training documents of the corpus (maybe never), and in how many blocks."""
    return (blocks.select(F.inline(F.arrays_zip(F.col("tokens").alias("token"), F.col("seen").alias("n"))))
            .toDF("token", "n").groupBy("token")
            .agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("blocks")))


def with_counts(blocks: DataFrame, counts: DataFrame, known: gru.Vocabulary) -> DataFrame:
    """Blocks with the corpus-wide counts of their tokens, by the tokens' places.

    Most distinct tokens are in a single block, whose own count is that of the corpus already. Only tokens
    common enough for the model to predict one by one are still named, so most hashes aren't moved along.
    """
    common = F.col("count") >= (float(known.head_counts[-1]) if len(known.head) else float("inf"))
    counts = counts.filter((F.col("blocks") > 1) | common).select("token", "count", common.alias("common"))
    listed = blocks.select("block", F.posexplode("tokens").alias("place", "token"))
    found = (listed.join(counts, "token").groupBy("block")
             .agg(F.collect_list(F.struct("place", "count", F.when(F.col("common"), F.col("token")).alias("token")))
                  .alias("found")))
    return blocks.drop("tokens").join(found, "block", "left")


def vocabulary(counts: DataFrame, settings: Settings) -> tuple[gru.Vocabulary, int, int]:
    """What the model needs of the counts, all training tokens, and how many are distinct."""
    band = F.floor(F.log2(F.col("count"))).cast("int").alias("band")
    rows = counts.groupBy(band).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    common = int(settings.scale * sum(r.n for r in rows) ** settings.growth)
    head = counts.orderBy(F.desc("count"), "token").limit(common).collect()
    bands = np.zeros(max([r.band for r in rows], default=0) + 1)
    for r in rows:
        bands[r.band] += r.n + gru.ADDED * r.distinct
    for r in head:
        bands[int(np.log2(r["count"]))] -= r["count"] + gru.ADDED
    bands = np.maximum(bands, 1e-6)
    bands[0] += gru.ADDED
    return (gru.Vocabulary(np.array([r.token for r in head], np.int64).view(np.uint64),
                           np.array([r["count"] for r in head], float), bands),
            sum(r.n for r in rows), sum(r.distinct for r in rows))


def _block(row: dict, known: gru.Vocabulary) -> tuple[np.ndarray, ...]:
    """A block's tokens as arrays: places, counts by distinct token, and their codes for the model."""
    counts = np.array(row["seen"].values, np.int64)
    named, tokens = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if row["found"].is_valid:
        at, count, token = row["found"].values.flatten()
        counts[at.to_numpy()] = count.to_numpy()
        named, tokens = at.filter(token.is_valid()).to_numpy(), token.drop_null().to_numpy().view(np.uint64)
    n = int(row["lengths"].values.to_numpy().sum())
    return unpack_places(row["places"].as_buffer(), n), counts, *known.encode(counts, named, tokens)


def train(blocks: DataFrame, known: gru.Vocabulary, settings: Settings) -> bytes:
    """Weights of a model trained on all blocks, without their held-out documents."""

    def learn(start: bytes | None, rate: float):
        @textbatch.frugal
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, read = gru.Model(known, settings.width), 0
            if start:
                model.unpack(start)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    place, _, kind, number, _ = _block(row, known)
                    lengths = row["lengths"].values.to_numpy()
                    first = np.zeros(len(place), bool)
                    first[np.cumsum(lengths) - lengths] = True
                    use = np.repeat(~row["held_out"].values.to_numpy(zero_copy_only=False).astype(bool), lengths)
                    place, first = place[use], first[use]
                    gru.train(model, kind[place], number[place], first, rate)
                    read += len(place)
            if read:
                yield pa.record_batch({"weights": pa.array([model.pack()], pa.binary()), "read": [float(read)]})
        return run

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, read = 0.0, 0.0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1).to_pylist()):
                total, read = total + n * np.frombuffer(weights.as_buffer(), np.float32).astype(float), read + n
        if read:
            yield pa.record_batch({"weights": pa.array([(total / read).astype(np.float32).tobytes()], pa.binary()),
                                   "read": [read]})

    schema = "weights binary, read double"
    first = blocks.filter(F.exists("held_out", lambda h: ~h)).agg(F.min("block")).first()[0]
    if first is None:
        return gru.Model(known, settings.width).pack()
    start = blocks.filter(F.col("block") == first).mapInArrow(learn(None, 2 * settings.rate), schema).first()
    # Averages of averages: at most eight sets of weights reach the driver, however many tasks trained.
    trained = blocks.mapInArrow(learn(start.weights, settings.rate), schema)
    parts = trained.repartition(8).mapInArrow(average, schema).collect()
    total = sum(p.read * np.frombuffer(p.weights, np.float32).astype(float) for p in parts)
    return (total / sum(p.read for p in parts)).astype(np.float32).tobytes()


def score(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on ``docs`` (id, text, held_out) and score each of them, held out or not.

    Returns id, held_out, n_tokens, n_known (tokens that occur in training documents), train_tokens,
    base_score (log10 probability by token frequencies alone) and score (by the recurrent model). A
    null or empty text is only an end. Without training documents both scores treat every token as
    unknown. Each input row gives one row.
    """
    blocks = corpus.keep(token_blocks(docs, settings), "token_blocks")
    counts = corpus.keep(count_tokens(blocks), "token_counts")
    known, total, distinct = vocabulary(counts.filter("count > 0"), settings)
    blocks = corpus.keep(with_counts(blocks, counts, known), "counted_blocks")
    weights = train(blocks, known, settings)

    @textbatch.frugal
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = gru.Model(known, settings.width).unpack(weights)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                place, count, kind, number, fixed = _block(row, known)
                lengths = row["lengths"].values.to_numpy()
                at, doc = np.concatenate([[0], np.cumsum(lengths)]), np.repeat(np.arange(len(lengths)), lengths)
                base = np.log10((count + gru.ADDED) / (total + gru.ADDED * (distinct + 1)))
                found = gru.score(model, kind[place], number[place], at)
                found += np.bincount(doc, fixed[place], len(lengths))
                yield pa.record_batch({
                    "id": row["ids"].values, "held_out": row["held_out"].values, "n_tokens": lengths,
                    "n_known": np.bincount(doc, count[place] > 0, len(lengths)).astype(np.int64),
                    "train_tokens": np.full(len(lengths), total),
                    "base_score": np.bincount(doc, base[place], len(lengths)), "score": found / np.log(10)})

    id_type = docs.schema["id"].dataType.simpleString()
    return blocks.mapInArrow(judge, f"id {id_type}, held_out boolean, n_tokens long, n_known long, "
                                    "train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; see ``score`` for the columns."""
    docs = corpus.read(spark, tables, "documents")
    return (score(docs.select(F.col("doc_id").alias("id"), "text", corpus.held_out("doc_id", 10).alias("held_out")))
            .withColumnRenamed("id", "doc_id"))
