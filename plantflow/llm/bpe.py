"""Byte-level BPE encoding and decoding of whole documents.

Each task lists the distinct words of its documents, in short rows that come
before the documents that need them.  Spark higher-order functions fold the
ranked merges over the bytes of every listed word; the documents then take their
ids from the list.  No text or token moves between tasks, and none holds more than
a few documents at a time.  Decoding looks the ids' byte strings up and
concatenates them.

Defined results: a null or empty text has no tokens; text that looks like a
special token is ordinary text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.tokens import PIECES, default_ranks, read_ranks
from plantflow.llm.workers import prepare_workers, tidy

BUCKETS = 8192
NO_RANK = 1 << 30
#: Words of up to so many bytes are merged as numbers, pair by pair.
SHORT = 64
ID_BITS = 24
#: Places that are tried at a time for the pairs of one first id.
TRIED = 4096
#: Distinct words after which a task starts a new list of them.
LISTED = 1 << 20
#: Words of a row, and documents or word occurrences after which a row is passed on.
WORDS, SLICE, OCCURRENCES = 1024, 64, 1 << 18


def rank_map(ranks: dict[bytes, int]) -> Column:
    """Ranks by the token's hexadecimal bytes: a literal, in buckets because Spark
    searches a map entry by entry."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        name = token.hex().upper()
        buckets[zlib.crc32(name.encode()) % BUCKETS][name] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged_ids(word: Column, ranks: Column) -> Column:
    """The ids of one word (binary): merges the pair of lowest rank until none is left.

    Tokens are written as ``<hex>``, so that one ``replace`` merges every
    occurrence of a pair from left to right.
    """
    def rank(token: Column) -> Column:
        bucket = F.get(ranks, (F.crc32(token.cast("binary")) % BUCKETS).cast("int"))
        return F.try_element_at(bucket, token)

    def tokens(line: Column) -> Column:
        return F.split(F.substring(line, F.lit(2), F.length(line) - 2), "><")

    def ranked(parts: Column) -> Column:
        return F.array_min(F.zip_with(parts, F.slice(parts, F.lit(2), F.size(parts)), lambda a, b: F.struct(
            F.coalesce(rank(F.concat(a, b)), F.lit(NO_RANK)).alias("rank"), a.alias("a"), b.alias("b"))))

    def state(line: Column) -> Column:
        return _let(line, lambda it: F.struct(it.alias("line"), _let(tokens(it), ranked).alias("best")))

    def merge(now: Column, _: Column) -> Column:
        a, b = now["best"]["a"], now["best"]["b"]
        return F.when(now["best"]["rank"] == NO_RANK, now).otherwise(state(F.replace(
            now["line"], F.concat(F.lit("<"), a, F.lit("><"), b, F.lit(">")),
            F.concat(F.lit("<"), a, b, F.lit(">")))))

    start = state(F.regexp_replace(F.hex(word), "(..)", "<$1>"))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, merge,
                       lambda end: F.transform(tokens(end["line"]), rank))


def pair_table(ranks: dict[bytes, int]) -> Column:
    """Which two ids merge into which third: a literal that is searched without a loop.

    The pairs with the same first id are shifted together to places in ``merged``
    that are still free.  The second id then tells a pair's place, which holds the
    first id (from 1) and the merged one.
    """
    count = max(ranks.values()) + 1
    rows: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                rows.setdefault(ranks[token[:i]], {})[ranks[token[i:]]] = rank
    room = max(TRIED, 3 * sum(map(len, rows.values())))
    merged = np.zeros(room + TRIED + count, np.int64)
    shifts = np.zeros(count, np.int64)
    for first, row in sorted(rows.items(), key=lambda item: -len(item[1])):
        start, found = first * 40503 % room, np.empty(0, np.int64)
        while not len(found):
            if start + TRIED + count > len(merged):
                merged = np.concatenate([merged, np.zeros(TRIED + count, np.int64)])
            found = np.arange(start, start + TRIED)
            for second in row:
                found = found[merged[found + second] == 0]
                if not len(found):
                    break
            start += TRIED
        shifts[first] = found[0]
        merged[found[0] + np.fromiter(row, np.int64)] = (first + 1 << ID_BITS) + np.fromiter(row.values(), np.int64)
    table = {"bytes": [ranks[bytes([i])] for i in range(256)], "shifts": shifts.tolist(), "merged": merged.tolist()}
    return F.from_json(F.lit(json.dumps(table)), "bytes array<int>, shifts array<int>, merged array<bigint>")


def merged_pairs(word: Column, table: Column) -> Column:
    """The ids of one short word (binary): merges the first pair of lowest rank until none is left."""
    def rank(a: Column, b: Column) -> Column:
        # Another first id's entry, or none, leaves a number beyond all ids.
        return F.get(table["merged"], F.get(table["shifts"], a) + b).bitwiseXOR(F.shiftleft((a + 1).cast("long"), ID_BITS))

    def merge(ids: Column, _: Column) -> Column:
        def at(best: Column, near: Column) -> Column:
            return _let(F.array_position(near, best).cast("int"), lambda i: F.concat(
                F.slice(ids, F.lit(1), i - 1), F.array(best.cast("int")), F.slice(ids, i + 2, F.size(ids))))

        near = F.zip_with(ids, F.slice(ids, F.lit(2), F.size(ids)), rank)
        return _let(near, lambda n: _let(F.array_min(n), lambda best: F.when(best < 1 << ID_BITS, at(best, n)).otherwise(ids)))

    # As ISO-8859-1 each byte is one character.
    start = F.transform(F.split(F.decode(word, "ISO-8859-1"), ""), lambda c: F.get(table["bytes"], F.ascii(c)))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, merge)


def encoded_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of each word of an array.

    Merging pair by pair takes a long word's length squared; there every
    occurrence of a pair is merged at once.
    """
    table, by_name = pair_table(ranks), rank_map(ranks)
    return F.transform(words, lambda word: _let(F.encode(word, "UTF-8"), lambda it: F.when(
        F.octet_length(it) <= SHORT, merged_pairs(it, table)).otherwise(merged_ids(it, by_name))))


def _numbered(documents: int):
    """Texts as numbers of words; each word is listed before the first text that has it.

    A row holds either new words or documents.  ``restart`` marks the first row of
    a new list, which begins when the old one has enough words or documents.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        split = regex.compile(PIECES).findall
        numbers: dict[str, int] = {}
        new: list[str] = []
        doc_ids: list[int] = []
        texts: list[bytes] = []
        listed, restart = 0, True

        def row(doc_ids: list, texts: list, words: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([restart]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())),
                 pa.array([words], pa.list_(pa.string()))], names=["restart", "doc_ids", "texts", "words"])

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal restart
            for k in range(0, len(new), WORDS):
                yield row([], [], new[k:k + WORDS])
                restart = False
            yield row(doc_ids, texts, [])
            restart = False

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = split(text.as_py() or "")
                for word in words:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                        new.append(word)
                doc_ids.append(doc_id)
                texts.append(np.fromiter(map(numbers.__getitem__, words), "<i4", len(words)).tobytes())
                size += len(words)
                listed += 1
                full = listed >= documents or len(numbers) >= LISTED
                if full or len(doc_ids) >= SLICE or size >= OCCURRENCES:
                    yield from rows()
                    new, doc_ids, texts, size = [], [], [], 0
                if full:
                    numbers, listed, restart = {}, 0, True
        if doc_ids:
            yield from rows()

    return number


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents with the ids of their words, which earlier rows of the task list."""
    nothing = np.empty(0, "<i4")
    flat, lengths = [nothing], [nothing]
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, texts, words = (batch.column(c)[row].values for c in ("doc_ids", "texts", "ids"))
            if batch.column("restart")[row].as_py():
                flat, lengths = [nothing], [nothing]
            if len(words):
                lengths.append(words.value_lengths().to_numpy(zero_copy_only=False).astype("<i4"))
                flat.append(words.flatten().to_numpy(zero_copy_only=False).astype("<i4"))
            if not len(doc_ids):
                continue
            flat, lengths = [np.concatenate(flat)], [np.concatenate(lengths)]
            starts = np.cumsum(lengths[0], dtype=np.int64) - lengths[0]
            ids, digests = [], []
            for text in texts:
                numbers = np.frombuffer(text.as_py(), "<i4")
                sizes = lengths[0][numbers]
                ends = np.cumsum(sizes, dtype=np.int64)
                within = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
                ids.append(flat[0][np.repeat(starts[numbers], sizes) + within])
                digests.append(hashlib.sha256(ids[-1].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())],
                names=["doc_id", "ids", "ids_sha256"])


def encode(docs: DataFrame, ranks_path: str, sample: int = 1 << 16) -> DataFrame:
    """Token ids (doc_id, ids, ids_sha256) of every document (doc_id, text).

    ``sample``: most documents that share a list of distinct words, each of which
    is encoded once; it affects speed only.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tidy(_numbered(sample)), "restart boolean, doc_ids array<bigint>, texts array<binary>, words array<string>")
    return (rows.select("restart", "doc_ids", "texts", encoded_words(F.col("words"), read_ranks(ranks_path)).alias("ids"))
            .mapInArrow(tidy(_encoded), "doc_id long, ids array<int>, ids_sha256 string"))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    table = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def bpe_round_trip_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again and reports both digests."""
    path = ranks_path or default_ranks()
    tokens = encode(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                         F.sha2(decoded(F.col("ids"), read_ranks(path)), 256).alias("decoded_sha256"))
