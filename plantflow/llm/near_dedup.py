"""Documents linked by the Jaccard similarity of their word shingles.

An exact set-similarity join with adaptive multi-match prefixes.  Every
shingle set is read in one global order, rare shingles first.  Two sets that
are similar enough share at least k shingles within prefixes lengthened by k,
for any k; so a document can only have partners if k shingles of its prefix
occur elsewhere.  Documents whose prefix looks costly, because its shingles are
estimated to be frequent, get a longer prefix and must share more.

Similar sets also have similar sizes.  Sizes are divided into bands so wide that
partners lie in the same band or in neighbouring ones, and shared shingles count
only between such bands.  Long and short texts that quote the same passage so
never meet.

Only documents that pass are compared.  Those of two neighbouring bands that are
connected by shared prefix shingles form a candidate cluster, which one task
verifies exactly: again only pairs that share enough of their prefixes have their
whole sets compared.  A large cluster is cut into blocks and its pairs of blocks
are verified apart.  Copies
with equal sets are represented by one of them throughout.  A task compares every
pair that can be similar and reports how many links each document has and which
documents belong together, not the pairs themselves.

Defined results: a null text, or one without words, has no shingles and is
linked to nothing; a text shorter than one shingle is a single shingle;
repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.components import components
from plantflow.llm.membership import key_bitmap, stored, with_membership, without_rows
from plantflow.llm.workers import give_back_memory, prepare_workers, tidy

COUNTERS = 1 << 20
BLOCK = 1 << 14
SLICE = 256
#: By how much of a set's size its prefix is lengthened: usually, and when it looks costly.
USUAL, COSTLY = 0.05, 0.15
#: A prefix looks costly if its shingles seem to be this many times as frequent as most.
PARTNERS = 4.0
#: Shingles that one verifying task holds for each of its two blocks.
HELD = 1 << 19
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), size)
    count = len(words) - width + 1
    code = np.full(count, width, np.uint64)
    for k in range(width):
        code = (code ^ hashes[k:count + k]) * ODD
        code ^= code >> np.uint64(29)
    code = np.sort(code * ODD)
    return code[np.concatenate([[True], code[1:] != code[:-1]])]


def needed(size: int, percent: int) -> int:
    """The least overlap of a set of this size with any similar set."""
    return -(-size * percent // 100)


def matches(size: int, share: float) -> int:
    """How many prefix shingles must be shared."""
    return 1 + int(size * share)


def prefix(found: np.ndarray, counts: np.ndarray, bound: float, percent: int) -> tuple[np.ndarray, int, bool]:
    """The prefix in global order, the length of its usual part, and whether it is costly:
    whether its shingles are estimated to occur more than ``bound`` times."""
    frequency = counts[(found & np.uint64(len(counts) - 1)).astype(np.int64)]
    order = np.lexsort((found, frequency))
    least = len(found) - needed(len(found), percent)
    usual = min(len(found), least + matches(len(found), USUAL))
    costly = frequency[order[:usual]].mean() > bound
    long = min(len(found), least + matches(len(found), COSTLY)) if costly else usual
    return found[order[:long]], usual, bool(costly)


def _measure(size: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "signature", "block", "counts"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                found = [shingles(t, size) for t in part.column("text").to_pylist()]
                for own in found:
                    np.add.at(counts, (own & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                signatures = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in found]
                columns = [part.column("doc_id"), [len(own) for own in found], signatures, *[[None] * len(found)] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        blocks = [k for k in range(COUNTERS // BLOCK) if counts[k * BLOCK:(k + 1) * BLOCK].any()]
        rows = [None] * len(blocks)
        columns = [rows, rows, rows, blocks, [counts[k * BLOCK:(k + 1) * BLOCK].tobytes() for k in blocks]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return measure


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    for block, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                         names=["block", "counts"])


def _post(counts, percent: int, size: int):
    names = ["doc_id", "n", "costly", "shingle", "usual"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_()]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = PARTNERS * max(1.0, float(np.median(counts.value)))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                rows: list[tuple] = []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    found = shingles(text, size)
                    if len(found):
                        chosen, usual, costly = prefix(found, counts.value, bound, percent)
                        rows.append((doc_id, len(found), costly, chosen.view(np.int64), np.arange(len(chosen)) < usual))
                if rows:
                    long = [len(r[3]) for r in rows]
                    columns = [np.repeat([r[k] for r in rows], long) for k in range(3)]
                    columns += [np.concatenate([r[k] for r in rows]) for k in (3, 4)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return post


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def band(n: Column, percent: int) -> Column:
    """The band of a set's size; similar sets are at most one band apart."""
    # The small addition keeps rounding from moving partners two bands apart.
    return F.floor(F.log(n.cast("double")) / (math.log(100 / percent) + 1e-6)).cast("int")


def candidates(posts: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n, top, upper, shingle) of the documents that can have a partner, with
    the prefix shingles they share.

    A document appears among the sets of its own band and the one below (``upper``)
    and among those of its own band and the one above.
    """
    shared = posts.groupBy("shingle").agg(
        _count(F.col("usual")).alias("near"), _count(F.col("usual") & ~F.col("costly")).alias("plain"),
        _count(F.col("costly")).alias("long")).where("near > 1 OR long > 1")
    shared = stored(shared, "shared_shingles")
    live = (with_membership(posts, ["shingle"], key_bitmap(shared, ["shingle"]), "_shared").where("_shared")
            .drop("_shared").join(shared.select("shingle"), "shingle")
            .withColumn("upper", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("top", band(F.col("n"), percent) + F.when(F.col("upper"), 0).otherwise(1)))
    live = stored(live, "shared_postings")
    # Two documents of the lower band meet where that band is the upper one.
    hubs = live.groupBy("shingle", "top").agg(
        _count(F.col("usual")).alias("near"), _count(F.col("usual") & ~F.col("costly")).alias("plain"),
        _count(F.col("costly")).alias("long"), F.max("upper").alias("met")).where("met AND (near > 1 OR long > 1)")
    live = stored(live.join(hubs.drop("met"), ["shingle", "top"]), "met_postings")

    def enough(share: float) -> F.Column:
        smallest = F.floor((F.col("n") * percent + 99) / 100)
        return 1 + F.floor(smallest * F.lit(share))

    usual = F.col("usual") & (F.col("near") > 1)
    able = (live.groupBy("doc_id", "n", "costly", "top")
            .agg(_count(usual).alias("near"), _count(usual & (F.col("plain") > 0)).alias("plain"),
                 _count(F.col("long") > 1).alias("long"))
            .where((F.col("near") >= enough(USUAL))
                   & (~F.col("costly") | (F.col("long") >= enough(COSTLY)) | (F.col("plain") >= enough(USUAL))))
            .select("doc_id", "top"))
    return live.select("doc_id", "n", "top", "upper", "shingle").join(able, ["doc_id", "top"])


def linked(sets: list[np.ndarray], copies: np.ndarray, upper: np.ndarray, blocks: np.ndarray,
           pair: tuple[int, int], percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many documents each set is linked to, and pairs of positions that connect
    all linked sets.

    Compares exactly those pairs that share enough shingles of their prefixes and of
    which one is of the ``upper`` band; a set counts as often as it has ``copies``.
    With two blocks only pairs across them are compared.
    """
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(flat, return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    rows = [token[e - n:e] for e, n in zip(ends, sizes)]
    group = np.arange(len(sets))
    links = np.zeros(len(sets), np.int64)
    enough = 1 + (sizes * USUAL).astype(np.int64)
    postings: dict[int, list[int]] = {}
    marked = np.zeros(len(count), dtype=bool)
    joined = []
    for k in np.argsort(sizes, kind="stable"):
        row = rows[k]
        head = row[np.lexsort((row, count[row]))][:sizes[k] - needed(sizes[k], percent) + enough[k]].tolist()
        near = [postings[t] for t in head if t in postings] if upper[k] else []
        if near:
            # Smaller sets come first, so a partner has the shorter prefix and sets the number.
            shared = np.bincount(np.concatenate([np.array(n) for n in near]), minlength=len(sets))
            others = np.flatnonzero(shared >= enough)
            fits = sizes[others] >= needed(sizes[k], percent)
            if pair[0] != pair[1]:
                fits &= blocks[others] != blocks[k]
            others = others[fits]
            if len(others):
                marked[row] = True
                lengths = sizes[others]
                starts = np.cumsum(lengths) - lengths
                both = np.add.reduceat(marked[np.concatenate([rows[o] for o in others])].astype(np.int64), starts)
                marked[row] = False
                similar = others[100 * both >= percent * (lengths + sizes[k] - both)]
                links[k] += copies[similar].sum()
                links[similar] += copies[k]
                apart = similar[group[similar] != group[k]]
                while len(apart):
                    joined.append((int(k), int(apart[0])))
                    group[group == group[apart[0]]] = group[k]
                    apart = apart[group[apart] != group[k]]
        for t in head:
            if count[t] > 1:
                postings.setdefault(t, []).append(k)
    return links, joined


def _verify(size: int, percent: int):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        pair = (int(rows.left.iloc[0]), int(rows.right.iloc[0]))
        links, joined = linked([shingles(t, size) for t in rows.text], rows.copies.to_numpy(),
                               rows.upper.to_numpy(), rows.part.to_numpy(), pair, percent)
        ids, some = rows.doc_id.to_numpy(), np.flatnonzero(links)
        if len(ids) > SLICE:
            give_back_memory()
        return pd.DataFrame({"a": [*ids[some], *(ids[a] for a, _ in joined)], "b": [*ids[some], *(ids[b] for _, b in joined)],
                             "links": [*links[some], *[0] * len(joined)]}, dtype="int64")

    return verify


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, n_links, component_id) for every document (doc_id, text).

    Documents are linked when 100 * |A and B| >= percent * |A or B| for their
    sets of ``size``-word shingles; copies are linked to each other.  A component's
    id is its smallest document id.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(docs.mapInArrow(tidy(_measure(size)), "doc_id long, n_shingles long, signature binary, "
                                                      "block int, counts binary"), "shingle_sets")
    counts = np.zeros(COUNTERS, np.int64)
    blocks = measured.where("block IS NOT NULL").select("block", "counts").repartition("block")
    for r in blocks.mapInArrow(_add_blocks, "block int, counts binary").toLocalIterator():
        counts[r["block"] * BLOCK:(r["block"] + 1) * BLOCK] = np.frombuffer(r["counts"], np.int64)

    sets = measured.where("block IS NULL").select("doc_id", "n_shingles", "signature")
    first = sets.where("n_shingles > 0").groupBy("signature").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sets = stored(sets.join(first, "signature", "left"), "shingle_copies")
    copies = sets.where("doc_id <> first OR doc_id IS NULL")
    single = without_rows(docs.where("doc_id IS NOT NULL"), copies, ["doc_id"])

    posts = stored(single.mapInArrow(tidy(_post(spark.sparkContext.broadcast(counts), percent, size)),
                                     "doc_id long, n long, costly boolean, shingle long, usual boolean"), "postings")
    found = stored(candidates(posts, percent), "candidates")
    # Nodes are documents within a pair of bands.  Should two share a hash, their clusters are only compared together.
    found = found.withColumn("node", F.xxhash64("doc_id", "top"))
    roots = found.groupBy("shingle", "top").agg(F.min("node").alias("root"))
    clusters = components(found.join(roots, ["shingle", "top"]).select("node", "root").distinct())
    members = clusters.join(found.select("node", "doc_id", "n", "top", "upper").distinct(), "node")
    members = members.join(sets.where("doc_id = first").select("doc_id", "copies").dropDuplicates(["doc_id"]), "doc_id")
    parts = members.groupBy("component", "top").agg(F.ceil(F.sum("n") / HELD).alias("parts"))
    members = stored(members.join(parts, ["component", "top"]).select(
        "doc_id", "copies", "component", "top", "upper", "parts",
        F.pmod(F.xxhash64("doc_id"), "parts").alias("part")), "clusters")

    texts = (with_membership(docs, ["doc_id"], key_bitmap(members, ["doc_id"]), "_member").where("_member")
             .drop("_member").dropDuplicates(["doc_id"]).join(members, "doc_id"))
    tasks = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("component", "top", F.least("part", "other").alias("left"),
                     F.greatest("part", "other").alias("right"), "part", "upper", "doc_id", "copies", "text"))
    found = stored(tasks.groupBy("component", "top", "left", "right")
                   .applyInPandas(_verify(size, percent), "a long, b long, links long"), "similar_sets")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).select(F.col("node").alias("first"), "component")
    return sets.join(links, "first", "left").join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: four-word shingles, 85 in 100 shared."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
