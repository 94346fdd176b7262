"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Labels for toxic text are incomplete: a text without one may still be toxic. So the classifiers never
see a "clean" label. They learn from positive examples P and unlabelled texts U by the non-negative
positive-unlabelled risk

    prior * loss(P, toxic) + max(0, loss(U, clean) - prior * loss(P, clean))

where ``prior`` is the share of toxic texts. The second term is the risk on clean texts, corrected by
the class prior; when an over-fitted model drives it below zero, the step is reversed.

A text is described by which runs of bytes (hashed, six bytes by default) it contains. Each
classifier is a sparse linear model trained by numpy on its own share of the sample, inside one Spark
task; a score is the logistic function of the mean of their outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, textbatch

#: Text that is hashed at once; its byte runs take about fifty times as much memory.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Settings:
    """Training parameters.

    ``positives`` and ``unlabelled`` bound the sample that the classifiers are fitted on; larger
    tables are sampled by a hash of the id. ``per_classifier`` is the number of positive texts that
    each classifier gets (with its share of the unlabelled ones). A byte run becomes a feature if its
    excess in toxic texts has a log-likelihood ratio above ``evidence``.
    """

    positives: int = 6_000
    unlabelled: int = 24_000
    per_classifier: int = 1_500
    gram: int = 6
    bits: int = 20
    features: int = 4_096
    evidence: float = 12.0
    epochs: int = 200
    rate: float = 0.05
    sparsity: float = 3e-4


def text_features(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed byte runs of each text, as (text number, bucket) pairs, some texts at a time."""
    done = 0
    for part in textbatch.slices(pa.record_batch({"text": texts}), "text", SLICE_BYTES):
        data, at = textbatch.utf8(part.column("text"))
        grams, text = textbatch.byte_grams(data, at, settings.gram)
        bucket = (grams >> np.uint64(64 - settings.bits)).astype(np.int64)
        keys = np.unique((text << settings.bits) | bucket)
        yield (keys >> settings.bits) + done, keys & ((1 << settings.bits) - 1)
        done += part.num_rows


def distinct_texts(texts: pa.Array) -> np.ndarray:
    """Numbers of texts that are no near copies of an earlier one.

    Copies of one toxic text would make all of its words look telling. Texts are taken as copies if
    the smallest hash among their three-word runs is the same.
    """
    least, done = np.arange(len(texts)).astype(np.uint64), 0
    for part in textbatch.slices(pa.record_batch({"text": texts}), "text"):
        data, at = textbatch.utf8(part.column("text"))
        starts, ends, first = textbatch.words(data, at)
        runs, run_at = textbatch.shingles(textbatch.word_hashes(data, starts, ends), first, 3)
        filled = np.flatnonzero(np.diff(run_at))
        if len(filled):
            least[done + filled] = np.minimum.reduceat(runs, run_at[filled])
        done += part.num_rows
    return np.sort(np.unique(least, return_index=True)[1])


def fit(texts: pa.Array, positive: np.ndarray, prior: float,
        settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Train one classifier; returns its buckets, their weights and the intercept.

    ``positive`` marks the confirmed toxic texts; all others are unlabelled. Without any positive
    text the classifier has no features and puts every text below one half.
    """
    n, n_pos = len(texts), int(positive.sum())
    rest = n - n_pos
    none = (np.zeros(0, np.int64), np.zeros(0), -4.0)
    if not n_pos or not rest:
        return none
    one = distinct_texts(texts)
    texts, positive = texts.take(pa.array(one)), positive[one]
    n, n_pos = len(texts), int(positive.sum())
    rest = n - n_pos
    if not n_pos or not rest:
        return none
    size = 1 << settings.bits
    in_pos, in_rest = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for row, bucket in text_features(texts, settings):
        in_pos += np.bincount(bucket[positive[row]], minlength=size)
        in_rest += np.bincount(bucket[~positive[row]], minlength=size)
    # Only runs that are commoner in toxic texts than in general can be evidence; those whose excess
    # is no chance (by the log-likelihood ratio of a Poisson count) become features.
    p, u = (in_pos + 0.5) / (n_pos + 1), (in_rest + 0.5) / (rest + 1)
    gain = np.where(p > 1.5 * u, n_pos * (p * np.log(p / u) - p + u), 0)
    chosen = np.argsort(-gain, kind="stable")[:settings.features]
    chosen = np.sort(chosen[gain[chosen] > settings.evidence])
    if not len(chosen):
        return none
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    found = [(row[place[bucket] >= 0], place[bucket][place[bucket] >= 0]) for row, bucket in text_features(texts, settings)]
    row, col = (np.concatenate(x) for x in zip(*found))

    weight, bias = np.zeros(len(chosen)), -1.0
    speed, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    share = np.where(positive, 1 / n_pos, 1 / rest)
    for epoch in range(1, settings.epochs + 1):
        z = np.bincount(row, weight[col], n) + bias
        toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean_loss = np.logaddexp(0, z) * share
        clean_risk = clean_loss[~positive].sum() - prior * clean_loss[positive].sum()
        as_clean = toxic * share * np.where(positive, -prior, 1)
        slope = as_clean + np.where(positive, prior * share * (toxic - 1), 0) if clean_risk >= 0 else -as_clean
        step = np.append(np.bincount(col, slope[row], len(chosen)), slope.sum())
        speed = 0.9 * speed + 0.1 * step
        square = 0.99 * square + 0.01 * step ** 2
        move = settings.rate * (speed / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.99 ** epoch)) + 1e-6)
        weight = weight - move[:-1]
        shrink = settings.rate * settings.sparsity / (np.sqrt(square[:-1] / (1 - 0.99 ** epoch)) + 1e-6)
        weight = np.sign(weight) * np.maximum(np.abs(weight) - shrink, 0)
        bias -= move[-1]
    kept = weight != 0
    return chosen[kept], weight[kept], float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """The averaged classifiers: one weight per hashed byte run, and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    settings: Settings

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Scores between 0 and 1 of whole texts; null and empty texts get the score of no evidence."""
        table = np.zeros(1 << self.settings.bits, np.float32)
        table[self.buckets] = self.weights
        return self._score(texts, table)

    def _score(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        shift = np.uint64(64 - self.settings.bits)
        out = []
        for part in textbatch.slices(pa.record_batch({"text": texts}), "text", SLICE_BYTES):
            data, at = textbatch.utf8(part.column("text"))
            grams, text = textbatch.byte_grams(data, at, self.settings.gram)
            bucket = (grams >> shift).astype(np.int64)
            told = np.flatnonzero(table[bucket])
            found = np.unique((text[told] << self.settings.bits) | bucket[told])
            value = table[found & ((1 << self.settings.bits) - 1)]
            out.append(np.bincount(found >> self.settings.bits, value, part.num_rows) + self.bias)
        z = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, text: Column | str) -> Column:
        """The toxicity score of a text column."""
        model = self

        @F.arrow_udf("double")
        @textbatch.frugal
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << model.settings.bits, np.float32)
            table[model.buckets] = model.weights
            for texts in batches:
                yield pa.array(model._score(texts, table))

        return toxicity(text)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
          prior: float | None = None) -> ToxicityModel:
    """Fit the classifiers on texts ``docs`` (id, text) and ``labels`` (id, toxic).

    Only labels of 1 are used as such; every other text is unlabelled to the classifiers. ``prior`` is
    the share of toxic texts among all; left out, it is the share of 1 among the labels. Without any
    toxic example every text scores near 0.
    """
    session.ship_package(docs.sparkSession)
    labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    known = labels.agg(F.count_if(F.col("toxic") == 1).alias("p"), F.count("toxic").alias("n")).first()
    if not known.p:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -4.0, settings)
    prior = min(max(prior if prior is not None else known.p / known.n, 1e-4), 0.9)
    parts = max(1, min(known.p, settings.positives) // settings.per_classifier)
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    # The settings bound how many positive ids there are, so their table is safe to broadcast.
    positive = (labels.filter((F.col("toxic") == 1) & (draw < settings.positives / known.p))
                .select("id", F.lit(True).alias("positive")))
    sample = (docs.select("id", "text").join(F.broadcast(positive), "id", "left")
              .filter(F.col("positive") | (draw < settings.unlabelled / max(docs.count(), 1)))
              .select("id", "text", F.coalesce("positive", F.lit(False)).alias("positive"),
                      F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).alias("part")))

    def train_part(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        buckets, weights, bias = fit(rows.column("text").combine_chunks(),
                                     rows.column("positive").to_numpy().astype(bool), prior, settings)
        return pa.table({"buckets": pa.array([buckets], pa.list_(pa.int64())),
                         "weights": pa.array([weights], pa.list_(pa.float64())), "bias": pa.array([bias], pa.float64())})

    models = sample.groupBy("part").applyInArrow(
        train_part, "buckets array<long>, weights array<double>, bias double").collect()
    total = np.zeros(1 << settings.bits)
    for m in models:
        total[np.array(m.buckets, np.int64)] += np.array(m.weights) / len(models)
    buckets = np.flatnonzero(total)
    return ToxicityModel(buckets, total[buckets], float(np.mean([m.bias for m in models])), settings)


def train_on_tables(spark: SparkSession, tables: str, docs: DataFrame) -> ToxicityModel:
    """A model of ``docs`` (doc_id, text) and the labels table, without the held-out fifth of the ids."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter(~corpus.held_out("id", 5))
    labels = (corpus.read(spark, tables, "labels").select(F.col("doc_id").alias("id"), "toxic")
              .filter(~corpus.held_out("id", 5)))
    return train(texts, labels)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document.

    Returns doc_id, held_out (its label was not used), score (0 to 1) and predicted (1 from 0.5 up),
    one row for each row of the table. Null ids count as learnable but have no label.
    """
    docs = corpus.read(spark, tables, "documents").select("doc_id", "text")
    model = train_on_tables(spark, tables, docs)
    scored = docs.select("doc_id", corpus.held_out("doc_id", 5).alias("held_out"),
                         model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
