"""Language identification with a string kernel.

Two texts are as similar as they share letter n-grams: the blended-spectrum
presence kernel counts n-grams of two to four bytes that both contain, divided
by the root of both counts.  The kernel is taken to a fixed set of landmark
texts (Nyström), and a ridge regression per language is fitted on these values.
Texts are compared in windows of equal size and a document's score is the mean
over all its windows, so length does not matter; scoring is two matrix products
for a batch of windows.

The classifier is fitted on at most ``per_language`` labelled documents of each
language.  Defined results: a text that is null or has no letters is ``und``
with score 0; equal scores go to the first language in order; an empty table
gives an empty result, and without labelled texts everything is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.membership import AT, located, stored
from plantflow.llm.workers import prepare_workers, tidy

UNKNOWN = "und"
WINDOW = 2048
ORDERS = 3
BITS = 14
BATCH = 256
SHORT = 80


def letters(text: str | None) -> bytes:
    """The text's words in lower case with one space around each; empty without letters."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return f" {re.sub(r'[\W\d_]+', ' ', text.lower()).strip()} ".encode()


def presence(windows: np.ndarray) -> np.ndarray:
    """For rows of zero-padded bytes, which hashed n-grams of 2 to 4 bytes occur."""
    size = 1 << BITS
    found = np.zeros((len(windows), size + 1), dtype=np.float32)
    row = np.arange(len(windows))[:, None]
    code = data = windows.astype(np.uint32)
    for n in range(1, ORDERS + 1):
        code = code[:, :-1] * np.uint32(0x01000193) + data[:, n:]
        slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        slot[data[:, n:] == 0] = size
        found[row, slot] = 1
    return found[:, :size]


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zeros, and each text's first window."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW), np.cumsum([0, *counts[:-1]])


@dataclass
class Model:
    """Landmarks (scaled presence rows) and, per language, a weight for each."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        return found @ self.landmarks.T / size

    def scores(self, texts: list[bytes]) -> np.ndarray:
        windows, first = cut(texts)
        parts = [self.kernel(presence(windows[k:k + BATCH])) @ self.weights for k in range(0, len(windows), BATCH)]
        total = np.clip(np.add.reduceat(np.concatenate(parts), first, axis=0), 0, None)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def fit(found: np.ndarray, labels: list[str], per_language: int = 40, ridge: float = 0.01) -> Model:
    """Fits the regressions; ``per_language`` rows of each language become landmarks."""
    languages = sorted(set(labels))
    names = np.array(labels)
    own = [np.flatnonzero(names == x) for x in languages]
    chosen = np.concatenate([k[np.unique(np.linspace(0, len(k) - 1, per_language).astype(int))] for k in own])
    rows = found[chosen]
    model = Model(languages, rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)), np.zeros(0))
    near = model.kernel(found).astype(np.float64)
    among = near[chosen]
    target = (names[:, None] == np.array(languages)).astype(np.float64)
    target /= target.sum(axis=0)
    weight = target.sum(axis=1, keepdims=True)
    left = near.T @ (near * weight) + ridge * (among + among.T) / 2 / len(chosen)
    model.weights = np.linalg.lstsq(left, near.T @ target, rcond=None)[0].astype(np.float32)
    return model


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text the n-grams of its first window and of a short part."""
    for batch in batches:
        labels, rows = [], []
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = letters(text)
            if data:
                middle = len(data) // 2
                found = presence(cut([data[:WINDOW], data[middle:middle + SHORT]])[0]).astype(bool)
                labels += [lang, lang]
                rows += [r.tobytes() for r in np.packbits(found, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(rows, pa.binary())],
                                         names=["lang", "found"])


def learn(docs: DataFrame, per_language: int = 200) -> Model:
    """Fits on documents (doc_id, text, lang); rows without a language are skipped."""
    prepare_workers(docs.sparkSession)
    rows = located(docs).where("lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), *AT)
    ids = stored(rows.select("lang", "doc_id", *AT).withColumn("n", F.row_number().over(order))
                 .where(F.col("n") <= per_language).select(*AT), "language_sample")
    examples = (rows.select("lang", "text", *AT).join(F.broadcast(ids), AT).select("lang", "text")
                .mapInArrow(_examples, "lang string, found binary").toPandas()
                .sort_values(["lang", "found"]))
    if examples.empty:
        return Model([], np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    bits = np.frombuffer(b"".join(examples.found), dtype=np.uint8).reshape(len(examples), -1)
    return fit(np.unpackbits(bits, axis=1).astype(np.float32), list(examples.lang))


def _predictor(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [letters(t) for t in part.column("text").to_pylist()]
                names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if languages:
                    scores = model.value.scores(texts)
                    names = [languages[k] if t else UNKNOWN for t, k in zip(texts, scores.argmax(axis=1))]
                    best = np.where([bool(t) for t in texts], scores.max(axis=1), 0.0)
                others = [part.column(c) for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(names, pa.string()), pa.array(best, pa.float64())],
                    names=[*[c for c in part.schema.names if c != "text"], "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language and score of every text; all columns but ``text`` are passed on."""
    spark = docs.sparkSession
    prepare_workers(spark)
    others = docs.drop("text")
    schema = others.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return docs.mapInArrow(tidy(_predictor(spark.sparkContext.broadcast(model))),
                           ", ".join(filter(None, [schema, "lang_pred string, score double"])))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    test = held_out(F.col("doc_id"), 5, 0)
    model = learn(docs.where(~test))
    return identify(docs.select("doc_id", test.alias("held_out"), "text"), model)
