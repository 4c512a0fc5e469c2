"""Near-duplicate embeddings, found with randomly rotated binary codes.

Every vector is rotated at random and reduced to its signs, kept with a
correction factor.  From the code of one vector and the rotated other one an
unbiased estimate of their cosine follows, with a confidence bound; only pairs
that the bound does not rule out are computed exactly, in double precision.

Vectors are compared where some selection of their code bits agrees.  The
number of selections and their width follow from the number of vectors and the
recall wanted for a pair right at the threshold, so that groups stay small in
large tables; closer pairs are found more surely.  A pair counts only in the
first selection it agrees in.  Large groups are cut into blocks whose pairs are
compared apart, and equal vectors are compared once.

Defined results: vectors that are null, zero, or hold a null or non-finite
component, and those without a label, are linked to nothing; vectors of
different length are not compared; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.components import components
from plantflow.llm.membership import stored
from plantflow.llm.workers import prepare_workers

CODE_BITS = 128
#: Vectors of one block; a task holds two blocks.
HELD = 2048
STRIP = 256
#: Width of the confidence bound in standard deviations.
CONFIDENCE = 4.0


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation into at least ``CODE_BITS`` dimensions."""
    bits = max(CODE_BITS, dims)
    random = np.random.default_rng(dims).standard_normal((bits, bits))
    return np.linalg.qr(random)[0][:, :dims]


def selections(vectors: int, least: float, recall: float) -> tuple[int, int]:
    """How many selections of code bits to compare by, and how many bits each has."""
    width = max(4, math.ceil(math.log2(max(vectors, 1) / HELD)) + 1)
    agree = (1 - math.acos(least) / math.pi) ** width
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), width


def keys(rotated: np.ndarray, count: int, width: int) -> np.ndarray:
    """For every vector and selection, the selected signs as a number."""
    bits = rotated.shape[1]
    random = np.random.default_rng(width)
    chosen = np.stack([random.choice(bits, width, replace=False) for _ in range(count)])
    return (rotated > 0)[:, chosen] @ (1 << np.arange(width, dtype=np.int64))


def _keyed(count: int, width: int):
    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.zeros((len(rows), count), np.int64)
            sizes = rows.embedding.map(len).to_numpy()
            for dims in np.unique(sizes):
                own = np.flatnonzero(sizes == dims)
                found[own] = keys(np.stack(rows.embedding.to_numpy()[own]) @ rotation(dims).T, count, width)
            yield rows.assign(keys=list(found))

    return key


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors with a cosine of at least ``least``."""
    turn = rotation(left.shape[1])
    turned = (right @ turn.T).astype(np.float32)
    codes = left @ turn.T
    root = math.sqrt(codes.shape[1])
    factor = np.abs(codes).sum(axis=1) / root
    bound = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(codes.shape[1] - 1)
    signs = np.where(codes > 0, 1, -1).astype(np.float32)
    found = []
    for start in range(0, len(left), STRIP):
        part = slice(start, start + STRIP)
        estimate = signs[part] @ turned.T / (root * factor[part, None])
        a, b = np.nonzero(estimate + bound[part, None] >= least)
        for k in range(0, len(a), 1 << 16):
            i, j = a[k:k + (1 << 16)] + start, b[k:k + (1 << 16)]
            exact = np.einsum("nd,nd->n", left[i], right[j]) >= least
            found.append((i[exact], j[exact]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(count: int, width: int, least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows.embedding.to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        found = keys(np.stack(rows.embedding.to_numpy()) @ rotation(vectors.shape[1]).T, count, width)
        block, ids, copies = rows.part.to_numpy(), rows.vec_id.to_numpy(), rows.copies.to_numpy()
        one, two = (np.flatnonzero(block == b) for b in (rows.left.iloc[0], rows.right.iloc[0]))
        a, b = close_pairs(vectors[one], vectors[two], least)
        a, b = one[a], two[b]
        new = a < b if rows.left.iloc[0] == rows.right.iloc[0] else np.ones(len(a), bool)
        for earlier in range(int(rows.selection.iloc[0])):
            new &= found[a, earlier] != found[b, earlier]
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        group = np.arange(len(ids))
        joined = []
        while True:
            apart = np.flatnonzero(group[a] != group[b])
            if not len(apart):
                break
            k = apart[0]
            star = apart[(a[apart] == a[k])]
            joined += [(ids[a[k]], ids[x]) for x in b[star]]
            group[np.isin(group, group[b[star]])] = group[a[k]]
        some = np.flatnonzero(links)
        return pd.DataFrame({"a": [*ids[some], *(x for x, _ in joined)], "b": [*ids[some], *(y for _, y in joined)],
                             "links": [*links[some].astype(np.int64), *[0] * len(joined)]}, dtype="int64")

    return compare


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id) for every vector (vec_id, embedding, label).

    Vectors of one label are linked at a cosine of ``least`` or more; a
    component's id is its smallest vector id.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"), "label")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
              & F.exists("embedding", lambda x: x != 0))
    content = F.sha2(F.to_json(F.struct("embedding")), 256)
    usable = F.coalesce(usable, F.lit(False))
    named = vectors.withColumn("content", F.when(usable, content))
    classes = stored(named.where("content IS NOT NULL").groupBy("label", "content")
                     .agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("first"),
                          F.count("*").alias("copies")), "vector_classes")

    count, width = selections(classes.count(), least, recall)
    keyed = classes.select(F.col("first").alias("vec_id"), "label", "copies", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema.fields)
    keyed = (keyed.mapInPandas(_keyed(count, width), f"{schema}, keys array<bigint>")
             .select("*", F.size("embedding").alias("dims"), F.posexplode("keys").alias("selection", "key")).drop("keys"))
    keyed = stored(keyed, "vector_keys")
    where = ["label", "dims", "selection", "key"]
    parts = keyed.groupBy(*where).agg(F.count("*").alias("members")).where("members > 1")
    parts = parts.select(*where, F.ceil(F.col("members") / HELD).alias("parts"))
    members = keyed.join(parts, where).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    tasks = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")))
    found = stored(tasks.groupBy(*where, "left", "right")
                   .applyInPandas(_compare(count, width, least), "a long, b long, links long"), "vector_links")

    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).select(F.col("node").alias("first"), "component")
    classes = (classes.select("label", "content", "first", "copies").join(links, "first", "left")
               .join(groups, "first", "left"))
    return named.drop("embedding").join(classes, ["label", "content"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings repeat another of their label: one row per vector."""
    found = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
