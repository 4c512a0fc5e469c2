"""Best-fit packing of documents into sequences of at most ``capacity`` tokens.

Only the number of pieces of each length matters for the plan, and there are at
most ``capacity`` lengths, so the plan has the same size for any number of
documents.  The planner consumes, longest piece first, combinations of one, two
or three further pieces that fill a sequence exactly, as long as pieces of those
lengths are available; what is left is packed best-fit.  Spark counts the
pieces, numbers them within their length and joins each to its place.

Defined results: an empty or null text is one piece holding only the end token;
rows that repeat a document are packed again; an empty table gives no pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.membership import stored
from plantflow.llm.tokens import default_ranks, encoding, read_ranks
from plantflow.llm.workers import prepare_workers, tidy

CAPACITY = 2048
END = 0
SALTS = 256
SLICE = 256
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: A row places ``times`` pieces of one length into consecutive sequences.
SLOTS = "length long, first long, times long, sequence_id long, offset long"


def _cutter(ranks, capacity: int):
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*encode(text or ""), END], dtype="<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            columns = list(zip(*rows)) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return cut


def pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token counts, cut where a document exceeds ``capacity``.

    Each document's tokens end with the id 0.  Only the first piece of a cut
    document may be shorter than ``capacity``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(tidy(_cutter(ranks, capacity)), PIECES))


class _Stock:
    """Available pieces by length, with the sums of one, two and three of them.

    The sums are hashed by their complement: ``exact(gap)`` finds lengths that
    fill a gap to the last token.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def _pair(self, gap: int, taken: dict[int, int]) -> tuple[int, int] | None:
        """The two available lengths with this sum whose larger one is largest."""
        half = (gap + 1) // 2
        large = np.arange(gap - 1, half - 1, -1)
        if not len(large):
            return None
        free = self.left[:gap + 1].copy()
        for length, count in taken.items():
            if length <= gap:
                free[length] -= count
        small = gap - large
        fits = np.flatnonzero((free[large] > 0) & (free[small] > (large == small)))
        return (int(large[fits[0]]), int(small[fits[0]])) if len(fits) else None

    def exact(self, gap: int, taken: dict[int, int]) -> list[int] | None:
        if gap and self.left[gap] > taken.get(gap, 0):
            return [gap]
        if pair := self._pair(gap, taken):
            return list(pair)
        for first in np.flatnonzero(self.left[:gap])[::-1]:
            first = int(first)
            if self.left[first] > taken.get(first, 0):
                if pair := self._pair(gap - first, taken | {first: taken.get(first, 0) + 1}):
                    return [first, *pair]
        return None

    def take(self, lengths: list[int]) -> int:
        """Uses a combination as often as the stock allows; returns how often."""
        needs = {n: lengths.count(n) for n in lengths}
        times = min(int(self.left[n]) // k for n, k in needs.items())
        for n, k in needs.items():
            self.left[n] -= k * times
        return times


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences hold each."""
    stock = _Stock(counts, capacity)
    made, rest = [], []
    for length in sorted(counts, reverse=True):
        while stock.left[length]:
            if length == capacity:
                combination = [length]
            else:
                more = stock.exact(capacity - length, {length: 1})
                if more is None:
                    rest.append((length, int(stock.left[length])))
                    stock.left[length] = 0
                    break
                combination = [length, *more]
            made.append((combination, stock.take(combination)))
    return made + _best_fit(rest, capacity)


def _best_fit(rest: list[tuple[int, int]], capacity: int) -> list[tuple[list[int], int]]:
    """Packs what no exact combination took, longest first, into the fullest sequence with room.

    Equal sequences are kept as one entry with a count, so the work depends on
    the number of lengths, not of pieces.
    """
    open_by_room: dict[int, list[tuple[list[int], int]]] = {}
    rooms: list[int] = []

    def put(combination: list[int], times: int, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            bisect.insort(rooms, room)
        open_by_room[room].append((combination, times))

    for length, count in rest:
        while count:
            k = bisect.bisect_left(rooms, length)
            if k == len(rooms):
                each = capacity // length
                full, over = divmod(count, each)
                if full:
                    put([length] * each, full, capacity - each * length)
                if over:
                    put([length] * over, 1, capacity - over * length)
                break
            room = rooms[k]
            combination, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(k)
            used = min(times, count)
            if times > used:
                put(combination, times - used, room)
            put([*combination, length], used, room - length)
            count -= used
    return [entry for entries in open_by_room.values() for entry in entries]


def slots(combinations: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan as rows of ``SLOTS``: which pieces of a length go where."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in combinations:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return rows


def place(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Gives every piece its sequence and offset.

    Pieces of one length are interchangeable; they are numbered in ``SALTS``
    parts, so a length that many documents share is spread over many tasks.
    """
    spark = cut.sparkSession
    cut = stored(cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)).cast("int")), "pieces")
    parts = stored(cut.groupBy("length", "salt").agg(F.count("*").alias("pieces")), "piece_counts")
    counts = {r["length"]: r["pieces"] for r in parts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "salt", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start")
    numbered = (cut.withColumn("number", F.row_number().over(within) - 1)
                .join(F.broadcast(parts), ["length", "salt"])
                .withColumn("number", F.col("number") + F.col("before")))
    places = (spark.createDataFrame(slots(plan(counts, capacity)), SLOTS).groupBy("length")
              .agg(F.array_sort(F.collect_list(F.struct("first", "times", "sequence_id", "offset"))).alias("slots")))
    slot = F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("number")), -1)
    return (numbered.join(F.broadcast(places), "length").withColumn("slot", slot)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.sequence_id") + F.col("number") - F.col("slot.first")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document (doc_id, text) lies in the packed sequences."""
    return place(pieces(docs, ranks_path or default_ranks(), capacity), capacity)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
