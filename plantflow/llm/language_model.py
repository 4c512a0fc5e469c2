"""Probability of texts under online logistic context mixing.

A text is read as its words in lower case, each followed by a space, and an end
mark, and predicted bit by bit.  Several predictors look up the bits seen so
far in hashed contexts: the byte before, the three bytes before, and the word
so far.  Their log odds are added up with weights from a gate, which depends on
the bit's place in its byte and on how often the word so far was seen.  The
weights start from what all training texts taught and are refined after every
block of the text being scored, from the errors made in it.

The predictors' counts come from all training words: Spark counts the words of
each section of the training texts, such as a language, and a table of fixed
size is added up for each section.  A text is read with the table of the section
that most of its frequent words are typical of; naming the section is part of
the text's probability.  Beside the model stands a
plain word-frequency score.  The most frequent words are sent to all tasks; the
few others are joined with their counts.

Defined results: a null or empty text is only the end mark; repeated rows are
scored alike; without training texts every bit is a coin toss; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.language import held_out
from plantflow.llm.membership import stored
from plantflow.llm.workers import joined, prepare_workers

#: Table sizes, as powers of two, of the three contexts.
TABLES = (16, 20, 22)
STARTS = tuple(sum(1 << b for b in TABLES[:k]) for k in range(len(TABLES) + 1))
BLOCK = 1 << 16
UNIT = 16
GATES = 4
FIELDS = 1 + 8 * len(TABLES)
END = b"\xff"
#: Sections with a table of their own; smaller ones share the last.
SECTIONS = 8
FREQUENT = 1 << 17
REMEMBERED = 1 << 18
BATCH = 256
#: Bytes read between two updates of the weights: at first, and at most.
FIRST_BLOCK, LAST_BLOCK = 256, 8192
#: Words of a text that are looked up at a time.
PIECE = 1 << 14
RATE = 0.005
#: The largest log odds that a bit is given.
BOUND = 9
#: Adds up what the predictors say of the same bit, and hands a bit's error to them all.
SAME_BIT = np.tile(np.eye(8, dtype=np.float32), len(TABLES))
FIRST_WEIGHTS = np.full((GATES, 8 * len(TABLES)), 0.4 / UNIT, np.float32)
POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))


def _contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all bytes of the words (each with its closing space): the three
    contexts' hashes, the bytes, and each word's length."""
    closed = [w if w == END else w + b" " for w in words]
    sizes = np.fromiter(map(len, closed), np.int64, len(closed))
    data = np.frombuffer(b"".join(closed), np.uint8).astype(np.uint64)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(data)) - starts
    before = np.zeros((3, len(data)), np.uint64)
    for k in range(3):
        before[k, k + 1:] = data[:-k - 1] if k + 1 < len(data) else before[k, k + 1:]
        before[k][place <= k] = 0
    running = np.cumsum((data + 1) * POWERS[place % len(POWERS)])
    whole = np.concatenate([[np.uint64(0)], running[:-1]])
    whole = whole - whole[starts]
    hashes = np.stack([before[0] + 1, before[0] + (before[1] << 8) + (before[2] << 16) + (1 << 24), whole + (1 << 32)])
    return hashes, data.astype(np.int64), sizes


def _slots(hashes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table positions (contexts, 8, bytes) of all bits and the bits themselves."""
    shift = np.arange(7, -1, -1, dtype=np.uint32)[:, None]
    read = data.astype(np.uint32)
    nodes = ((read | 256) >> (shift + 1)) * np.uint32(0x9E3779B1)
    codes = ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    slots = np.empty((len(TABLES), 8, len(data)), np.int32)
    for k, bits in enumerate(TABLES):
        code = codes[k] ^ nodes
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x85EBCA6B)
        slots[k] = (code >> np.uint32(32 - bits)).view(np.int32) + STARTS[k]
    return slots, ((read >> shift) & 1).astype(np.int8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(section: str | None, counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([section] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()),
             pa.array(counts.values(), pa.int64())], names=["section", "word", "count"])

    found: dict[str | None, Counter] = {}
    for batch in batches:
        for section, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts = found.setdefault(section, Counter())
            counts.update((text or "").encode().lower().split())
            counts[END] += 1
            if len(counts) > 1 << 19:
                yield rows(section, found.pop(section))
    for section, counts in found.items():
        yield rows(section, counts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(section, word, count) over all texts; the end mark counts as a word."""
    prepare_workers(docs.sparkSession)
    parts = docs.select("section", "text").mapInArrow(_count_words, "section string, word binary, count long")
    return parts.groupBy("section", "word").agg(F.sum("count").alias("count"))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zeros and ones seen in every position of a section's table, in blocks."""
    tables: dict[int, np.ndarray] = {}
    for batch in joined(batches, 4096):
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            places = np.array(part.column("place").to_pylist())
            for place in np.unique(places).tolist():
                own = part.filter(pa.array(places == place))
                seen = tables.setdefault(place, np.zeros((2, STARTS[-1]), np.float32))
                hashes, data, sizes = _contexts(own.column("word").to_pylist())
                slots, bits = _slots(hashes, data)
                weight = np.repeat(np.array(own.column("count").to_pylist(), np.float32), sizes * 8)
                ones = bits.T.ravel() == 1
                for slot in slots.transpose(0, 2, 1).reshape(len(TABLES), -1):
                    np.add.at(seen[1], slot[ones], weight[ones])
                    np.add.at(seen[0], slot[~ones], weight[~ones])
    for place, seen in tables.items():
        for k in range(0, STARTS[-1], BLOCK):
            part = seen[:, k:k + BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place], pa.int32()), pa.array([k], pa.int64()), pa.array([part.tobytes()], pa.binary())],
                    names=["place", "block", "counts"])


def _odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the tallies up; per block the log odds and how often each position was seen."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for place, block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[place, block] = total.get((place, block), 0) + np.frombuffer(counts, np.float32).astype(np.float64)
    for (place, block), counts in total.items():
        zeros, ones = counts.reshape(2, -1)
        odds = np.clip(np.rint(UNIT * np.log((ones + 0.3) / (zeros + 0.3))), -127, 127).astype(np.int8)
        often = np.minimum(np.ceil(np.log10(zeros + ones + 1)), GATES - 1).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([place], pa.int32()), pa.array([block], pa.int64()), pa.array([odds.tobytes()], pa.binary()),
             pa.array([often.tobytes()], pa.binary())], names=["place", "block", "odds", "often"])


def tables(words: DataFrame, sections: int, tasks: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Per section the log odds and frequency class of every table position.

    ``words`` holds (place, word, count), the place being the section's number.
    """
    odds, often = np.zeros((sections, STARTS[-1]), np.int8), np.zeros((sections, STARTS[-1]), np.int8)
    spread = words.repartition(tasks, "place", F.crc32("word") % 4)
    tallies = spread.mapInArrow(_tally, "place int, block long, counts binary").repartition("place", "block")
    for r in tallies.mapInArrow(_odds, "place int, block long, odds binary, often binary").toLocalIterator():
        part = slice(r["block"], r["block"] + len(r["odds"]))
        odds[r["place"], part] = np.frombuffer(r["odds"], np.int8)
        often[r["place"], part] = np.frombuffer(r["often"], np.int8)
    return odds, often


def looked_up(words: list[bytes], odds: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``FIELDS`` numbers for each byte of the words: the gate, and the predictors'
    log odds of the bits that follow, positive where they favour the right one;
    and each word's length."""
    hashes, data, sizes = _contexts(words)
    slots, bits = _slots(hashes, data)
    rows = np.empty((len(data), FIELDS), np.int8)
    rows[:, 0] = often.take(slots[-1, 0])
    rows[:, 1:] = (odds.take(slots) * (2 * bits - 1)).reshape(FIELDS - 1, -1).T
    return rows, sizes


def read(rows: np.ndarray, weights: np.ndarray, last: bool = False) -> tuple[float, np.ndarray]:
    """Natural log probability of a text's rows, and the weights after reading them.

    Every block is predicted with the weights that the blocks before it left.  If
    nothing is read after the rows, the ``last`` block changes no weights.
    """
    total, start, size = 0.0, 0, FIRST_BLOCK
    while start < len(rows):
        part = rows[start:start + size]
        gate, said = part[:, 0], part.astype(np.float32)[:, 1:]
        parts = weights.take(gate, axis=0)
        parts *= said
        right = 1 / (1 + np.exp(np.clip(-(parts @ SAME_BIT.T), -BOUND, BOUND)))
        both = np.ascontiguousarray(right.T)
        while len(both) > 1:
            both = both[:len(both) // 2] * both[len(both) // 2:]
        total += float(np.log(both[0]).sum(dtype=np.float64))
        start += size
        if last and start >= len(rows):
            break
        chosen = (gate == np.arange(GATES)[:, None]).astype(np.float32)
        push = (1 - right) @ SAME_BIT
        push *= said
        change = RATE / UNIT * (chosen @ push) / (chosen.sum(axis=1, keepdims=True) + 64)
        weights = (weights + change).astype(np.float32)
        size = min(2 * size, LAST_BLOCK)
    return total, weights


def split(text: str | None) -> list[bytes]:
    """A text's words in lower case and the end mark."""
    return [*(text or "").encode().lower().split(), END]


def word_rows(words: list[bytes], odds: np.ndarray, often: np.ndarray) -> dict[bytes, bytes]:
    """Each word's rows as bytes."""
    found: dict[bytes, bytes] = {}
    for k in range(0, len(words), 4096):
        rows, sizes = looked_up(words[k:k + 4096], odds, often)
        data, ends = rows.tobytes(), np.cumsum(sizes) * FIELDS
        found.update(zip(words[k:k + 4096], (data[e - n:e] for e, n in zip(ends.tolist(), (sizes * FIELDS).tolist()))))
    return found


class Frequent:
    """The most frequent words with their score and the section they are typical of."""

    def __init__(self, words: list[bytes], scores: np.ndarray, places: np.ndarray):
        self.number = {w: k for k, w in enumerate(words)}
        self.scores, self.places = scores, places
        self.ready: list[dict[bytes, bytes]] = []

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1."""
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))

    def section(self, numbers: np.ndarray) -> int:
        """The section that most of the words are typical of."""
        return int(np.bincount(self.places[numbers[numbers >= 0]], minlength=1).argmax())

    def prepare(self, odds: np.ndarray, often: np.ndarray) -> None:
        """Looks every word up in its own section."""
        words = list(self.number)
        self.ready = [word_rows([words[k] for k in np.flatnonzero(self.places == p)], odds[p], often[p])
                      for p in range(len(odds))]


class Reader:
    """Reads texts with the table of the section that they seem to belong to."""

    def __init__(self, odds: np.ndarray, often: np.ndarray, frequent: Frequent):
        self.odds, self.often, self.frequent = odds, often, frequent
        self.ready = [dict(words) for words in frequent.ready]

    def read(self, words: list[bytes], place: int, weights: np.ndarray, last: bool = False) -> tuple[float, np.ndarray]:
        """Natural log probability of a text in a section, and the weights after reading
        it, which are not up to date if it is the ``last`` to be read with them."""
        total, ready = 0.0, self.ready[place]
        for k in range(0, len(words), PIECE):
            piece = words[k:k + PIECE]
            new = set(piece).difference(ready)
            if new:
                if sum(map(len, self.ready)) + len(new) > REMEMBERED:
                    self.ready = [dict(known) for known in self.frequent.ready]
                    ready = self.ready[place]
                    new = set(piece).difference(ready)
                ready.update(word_rows(list(new), self.odds[place], self.often[place]))
            rows = np.frombuffer(b"".join(map(ready.__getitem__, piece)), np.int8).reshape(-1, FIELDS)
            found, weights = read(rows, weights, last and k + PIECE >= len(words))
            total += found
        return total, weights


def _learner(model, base):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The weights after reading a task's texts, and how many words these have."""
        frequent = base.value
        reader, weights, amount = Reader(*model.value, frequent), FIRST_WEIGHTS, 0
        for batch in batches:
            for words in map(split, batch.column("text").to_pylist()):
                weights = reader.read(words, frequent.section(frequent.find(words)), weights)[1]
                amount += len(words)
        if amount:
            yield pa.RecordBatch.from_arrays([pa.array([amount], pa.int64()), pa.array([weights.tobytes()], pa.binary())],
                                             names=["amount", "weights"])

    return learn


def start_weights(training: DataFrame, model, base) -> np.ndarray:
    """The weights that all training texts teach: each task reads its own texts, and
    the results are averaged by the amount of text read."""
    total, amount = np.zeros(FIRST_WEIGHTS.shape), 0
    for r in training.select("text").mapInArrow(_learner(model, base), "amount long, weights binary").collect():
        total += r["amount"] * np.frombuffer(r["weights"], np.float32).reshape(total.shape)
        amount += r["amount"]
    return (total / amount).astype(np.float32) if amount else FIRST_WEIGHTS


def _scorer(model, base, weights: np.ndarray):
    names = ["doc_id", "n_tokens", "n_known", "base_score", "rare", "score"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.float64()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = base.value
        reader = Reader(*model.value, frequent)
        naming = math.log10(len(reader.odds))

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                rows = []
                for words in map(split, part.column("text").to_pylist()):
                    own = frequent.find(words)
                    known = own[own >= 0]
                    rare = [words[k] for k in np.flatnonzero(own < 0).tolist()]
                    score = reader.read(words, frequent.section(own), weights, last=True)[0]
                    rows.append((len(words), len(known), float(frequent.scores[known].sum()), rare,
                                 score / math.log(10) - naming))
                columns = [part.column("doc_id"), *zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text (doc_id, text), learned from ``training``
    (text, section)."""
    spark = docs.sparkSession
    counted = stored(word_counts(training), "section_words")
    sizes = counted.groupBy("section").agg(F.sum("count").alias("size")).orderBy(F.desc("size"), "section")
    sizes = sizes.limit(SECTIONS).collect()
    named = spark.createDataFrame([(k, r["section"], float(r["size"])) for k, r in enumerate(sizes[:SECTIONS - 1])],
                                  "place int, section string, size double")
    sections = max(len(sizes), 1)
    rest = F.lit(sections - 1)
    counted = (counted.join(F.broadcast(named), counted["section"].eqNullSafe(named["section"]), "left")
               .select(F.coalesce("place", rest).alias("place"), "word", "count", F.coalesce("size", F.lit(1e18)).alias("size")))
    words = stored(counted.groupBy("word").agg(F.sum("count").alias("count"), F.max_by(
        "place", F.struct(F.col("count") / F.col("size"), -F.col("place"))).alias("place")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1

    top = words.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    frequent = Frequent([bytes(w) for w in top["word"]], np.log10((top["count"].to_numpy(np.float64) + 1) / size),
                        top["place"].to_numpy(np.int64))
    odds, often = tables(counted.select("place", "word", "count"), sections)
    frequent.prepare(odds, often)
    send = spark.sparkContext.broadcast
    model, base = send((odds, often)), send(frequent)
    weights = start_weights(training, model, base)

    scored = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(_scorer(model, base, weights),
                          "doc_id long, n_tokens long, n_known long, base_score double, rare array<binary>, score double"))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    count = F.coalesce(F.col("count"), F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.log10((count + 1) / F.lit(float(size)))).alias("rare_score"),
                 F.count(F.when(count > 0, 1)).alias("rare_known")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    test = held_out(F.col("doc_id"), 7, 2)
    found = score_texts(docs, docs.where(~test).select("text", F.col("lang").alias("section")))
    return found.withColumn("held_out", held_out(F.col("doc_id"), 7, 2))
