"""Language identification by a sparse logistic regression on character n-grams.

A text becomes a unit vector of TF-IDF weights over hashed runs of one to three characters; document
frequencies come from every document that may be learned from. A multinomial logistic regression is
trained on it by the follow-the-regularised-leader update with elastic-net penalties, which keeps most
weights at exactly zero. A temperature, fitted on texts that the weights never saw, then turns the
outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow import session
from voxflow.llm import corpus, textbatch

UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """Training parameters; ``per_language`` bounds the labelled texts used for each language."""

    per_language: int = 1_500
    sizes: tuple[int, ...] = (1, 2, 3)
    bits: int = 13
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


def gram_counts(texts: pa.Array | pa.ChunkedArray, settings: Settings) -> Iterator[np.ndarray]:
    """Counts of each hashed n-gram, as dense matrices with a row per text."""
    size = 1 << settings.bits
    for part in textbatch.slices(pa.record_batch({"text": texts}), "text", 1 << 20):
        for start in range(0, part.num_rows, 1024):
            data, at = textbatch.utf8(part.column("text").slice(start, 1024))
            codes, at = textbatch.character_codes(data, at)
            n = len(at) - 1
            counts = np.zeros(n * size, np.int64)
            for k in settings.sizes:
                grams, text = textbatch.character_grams(codes, at, k)
                bucket = (grams >> np.uint64(64 - settings.bits)).astype(np.int64)
                counts += np.bincount((text << settings.bits) | bucket, minlength=n * size)
            yield counts.reshape(n, size)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF rows; a text without n-grams stays zero."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, y: np.ndarray, classes: int, settings: Settings) -> tuple[np.ndarray, float]:
    """Weights (features and an intercept by class) and the temperature."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    order = np.random.default_rng(7).permutation(len(x))
    tune, learn = order[:len(x) // 5], order[len(x) // 5:]
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))

    def weights(rows):
        rate = (settings.beta + np.sqrt(n[rows])) / settings.alpha + settings.l2
        return np.where(np.abs(z[rows]) > settings.l1, -(z[rows] - np.sign(z[rows]) * settings.l1) / rate, 0)

    for _ in range(settings.epochs):
        for i in learn:
            used = np.flatnonzero(x[i])
            value, w = x[i, used], weights(used)
            error = softmax((value @ w)[None])[0]
            error[y[i]] -= 1
            slope = value[:, None] * error
            z[used] += slope - (np.sqrt(n[used] + slope ** 2) - np.sqrt(n[used])) / settings.alpha * w
            n[used] += slope ** 2
    w = weights(slice(None))
    if not len(tune):
        return w, 1.0
    out, right = x[tune] @ w, y[tune]
    heats = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(out / t)[np.arange(len(tune)), right] + 1e-12).mean() for t in heats]
    return w, float(heats[int(np.argmin(loss))])


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages with their n-gram weights."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    settings: Settings

    def predict_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
        for counts in gram_counts(texts, self.settings):
            out = tf_idf(counts, self.idf) @ self.weights[:-1].astype(np.float32) + self.weights[-1]
            p = softmax(out / self.temperature)
            best.append(p.argmax(axis=1))
            sure.append(p.max(axis=1))
        return np.concatenate(best), np.concatenate(sure)

    def predict(self, text: Column | str) -> Column:
        """Struct (lang, score) for a text column: ``und`` and 0 if it is null or has no letter."""
        model = self
        text = F.col(text) if isinstance(text, str) else text

        @F.pandas_udf("lang string, score double")
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            names = np.array(model.languages, object)
            for texts in batches:
                best, sure = model.predict_texts(pa.array(texts, pa.large_string(), from_pandas=True))
                yield pd.DataFrame({"lang": names[best], "score": sure.astype(float)})

        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return nothing
        return F.when(text.rlike(r"\p{L}"), language(text)).otherwise(nothing)


def document_frequencies(texts: DataFrame, settings: Settings) -> tuple[np.ndarray, int]:
    """In how many of the ``text`` rows each hashed n-gram occurs, and the number of rows."""
    session.ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << settings.bits, np.int64), 0
        for batch in batches:
            for counts in gram_counts(batch.column(0), settings):
                seen += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pa.record_batch({"bucket": np.arange(-1, len(seen)), "n": np.append(n, seen)})

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    found = np.zeros((1 << settings.bits) + 1, np.int64)
    for r in rows:
        found[r.bucket + 1] = r.n
    return found[1:], int(found[0])


def train(examples: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Learn from ``examples`` (id, text, lang); rows without text or language only count for nothing.

    Without any example, the model answers ``und`` for every text.
    """
    session.ship_package(examples.sparkSession)
    examples = examples.select("id", "text", "lang").filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in examples.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1, 0)), 1.0, settings)
    seen, n = document_frequencies(examples, settings)
    idf = (np.log((1 + n) / (1 + seen)) + 1).astype(np.float32)
    rates = F.create_map(*[F.lit(v) for k in languages for v in (k, settings.per_language / sizes[k])])
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = examples.filter(draw < F.element_at(rates, F.col("lang"))).withColumn("part", F.lit(0))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "lang", "text"], kind="stable")
        texts = pa.array(rows["text"], pa.large_string(), from_pandas=True)
        x = np.vstack([tf_idf(c, idf) for c in gram_counts(texts, settings)])
        y = np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))
        w, temperature = fit(x, y, len(languages), settings)
        return pd.DataFrame({"weights": [w.ravel()], "temperature": [temperature]})

    # The sample is bounded by its settings, so one task can hold it.
    model = sample.groupBy("part").applyInPandas(learn, "weights array<double>, temperature double").first()
    weights = np.array(model.weights).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, model.temperature, settings)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document: doc_id, held_out (its label was not used), lang_pred and score."""
    docs = corpus.read(spark, tables, "documents")
    known = docs.filter(~corpus.held_out("doc_id", 5)).select(F.col("doc_id").alias("id"), "text", "lang")
    model = train(known)
    named = docs.select("doc_id", corpus.held_out("doc_id", 5).alias("held_out"),
                        model.predict("text").alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
