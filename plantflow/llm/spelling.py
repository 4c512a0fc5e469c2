"""Spelling variants: rare words grouped under the frequent word they nearly match.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Every word is rotated around a terminator, once for each place, with
the character at that place left out: words that differ only there then share the
whole rotation, and a word lacking the character has it among its own.  Sorted,
near words are next to each other, in groups no larger than the alphabet, and
each passes on how many neighbours it has and the best of them; pairs are never
formed.

Defined results: a null word is left out, as is a word holding the terminator
(U+0000); rows that repeat a word add up; words of any length are compared in
full, long ones by 256-bit digests of their rotations; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.membership import stored
from plantflow.llm.workers import prepare_workers, tidy

TERMINATOR = "\0"
#: Rotations of more letters than this are replaced by digests.
LONG = 64
ROWS = 1 << 16
#: How a row of the sorted rotations came about.  A character that repeats the one
#: before it can be left out as well as that one; only the first of them counts.
WHOLE, LEFT_OUT, REPEATED = 0, 1, 2


def letter_runs(text: Column, least: int) -> Column:
    """All maximal runs of at least ``least`` Latin letters, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def frequent_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) for all distinct words of enough letters that occur often enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _digests(letters: Iterator[str]) -> Iterator[bytes]:
    """The digest of nothing, the first letter, the first two, and so on."""
    running = blake2b(digest_size=16)
    yield running.digest()
    for letter in letters:
        running.update(letter.encode())
        yield running.digest()


def rotations(word: str) -> Iterator[tuple[bytes, int]]:
    """Every rotation of a word and its terminator, whole and with one character left out."""
    size = len(word)
    if size > LONG:
        heads, tails = _digests(word), b"".join(_digests(reversed(word)))
    for k in range(size + 1):
        if size > LONG:
            head = next(heads)
            yield tails[16 * (size - k):16 * (size - k + 1)] + head, WHOLE
        else:
            yield (word[k:] + TERMINATOR + word[:k]).encode(), WHOLE
        if k < size:
            kind = REPEATED if k and word[k - 1] == word[k] else LEFT_OUT
            if size > LONG + 1:
                yield tails[16 * (size - k - 1):16 * (size - k)] + head, kind
            else:
                yield (word[k + 1:] + TERMINATOR + word[:k]).encode(), kind


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, keys, kinds = [], [], []
    for batch in batches:
        for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for key, kind in rotations(word):
                ids.append(number)
                keys.append(key)
                kinds.append(kind)
                if len(ids) == ROWS:
                    yield _rows(ids, keys, kinds)
                    ids, keys, kinds = [], [], []
    yield _rows(ids, keys, kinds)


def _rows(ids: list[int], keys: list[bytes], kinds: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(kinds, pa.int8())],
                                      names=["id", "key", "kind"])


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for every word (id, word) with near words; ``best`` is the smallest id of those."""
    sorted_rotations = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding,
                                                                           Window.unboundedFollowing)
    def members(*kinds: int) -> Column:
        return F.sum(F.col("kind").isin(*kinds).cast("int")).over(sorted_rotations)

    rows = words.select("id", "word").mapInArrow(tidy(_rotate), "id long, key binary, kind byte").select(
        "id", "kind", F.first("id").over(sorted_rotations).alias("first"),
        F.nth_value("id", 2).over(sorted_rotations).alias("second"), members(WHOLE).alias("whole"),
        members(LEFT_OUT).alias("left_out"), members(LEFT_OUT, REPEATED).alias("members"))
    near = (F.when(F.col("kind") == WHOLE, F.col("left_out"))
            .when(F.col("kind") == LEFT_OUT, F.col("members") - 1 + F.col("whole")).otherwise(F.col("members") - 1))
    return (rows.where("second IS NOT NULL")
            .select("id", near.alias("near"), F.when(F.col("id") == F.col("first"), F.col("second"))
                    .otherwise(F.col("first")).alias("best"))
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where following ``forms`` (id, form) ends.

    Every pass doubles the steps taken; a form is several times as frequent as
    its variant, so a few passes are enough.
    """
    roots = stored(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left")
                       .select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spelling_roots")
    return roots.select("id", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``words`` (word, n).

    A word's form is its most frequent near word (of equally frequent ones the
    first in code-point order), if that is at least ``ratio`` times as frequent;
    its root is the last form that follows from form to form, or the word itself.
    """
    prepare_workers(words.sparkSession)
    distinct = (words.where(F.instr("word", TERMINATOR) == 0).groupBy("word").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "word"))
    # Ids follow the order, so that the best of some words is the one with the smallest id.
    words = stored(distinct.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling_words")
    named = words.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    near = stored(neighbours(words), "spelling_neighbours")
    known = (words.join(near, "id", "left").join(named, "best", "left")
             .withColumn("formed", F.coalesce(F.col("best_n") >= ratio * F.col("n"), F.lit(False))))
    roots = last_forms(known.where("formed").select("id", F.col("best").alias("form")))
    root_words = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return known.join(roots, "id", "left").join(root_words, "root", "left").select(
        "word", F.when(F.col("formed"), F.col("best_word")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("formed"), F.col("best_n")).alias("form_n"))
