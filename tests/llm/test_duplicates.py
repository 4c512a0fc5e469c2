"""Exact and near duplicates of texts and vectors against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from plantflow.llm import exact_dedup, near_dedup, near_vectors
from plantflow.llm.components import components
from plantflow.llm.membership import key_bitmap, passing_tables, stored, with_membership, without_rows


def groups(ids: list, links: list[tuple]) -> dict:
    """The smallest id that each id can reach."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_match_brute_force(spark):
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 460)]
    found = components(spark.createDataFrame(links, "x long, y long"))
    want = groups(list({n for e in links for n in e}), links)
    real = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: want[n] for n in real}


def test_bitmap_holds_every_key(spark):
    table = spark.range(5000).withColumn("text", F.lit("x"))
    gone = table.where("id % 7 = 0").select("id")
    marked = with_membership(table, ["id"], key_bitmap(gone, ["id"]), "hit")
    assert marked.where("id % 7 = 0 AND NOT hit").count() == 0
    assert marked.where("id % 7 <> 0 AND hit").count() < 50
    assert sorted(r.id for r in without_rows(table, gone, ["id"]).collect()) == [k for k in range(5000) if k % 7]


TEXTS = ["a b", "a  b", "a\n\tb", "A b", None, "", " ", " ", "a b", "x" * 200000, "x" * 200000, "last"]


def test_exact_copies(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(0, "a b"), (None, "last"), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    plain = {t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows}
    for digest in (exact_dedup.sha256, lambda content: F.substring(F.sha2(content, 256), 1, 1)):
        found = exact_dedup.judged(docs, digest).collect()
        assert len(found) == len(rows)
        for r in found:
            same = [t for i, t in rows if i == r.doc_id]
            assert any(r.group_size == sum(plain[t] == plain[x] for _, x in rows)
                       and r.keep_id == min((i for i, x in rows if plain[t] == plain[x] and i is not None), default=None)
                       for t in same)
        assert sum(r.kept for r in found) == len(set(plain.values()))
    sums = {r.digest for r in exact_dedup.judged(docs).collect()}
    assert sums == {hashlib.sha256(t.encode()).hexdigest() for t in plain.values()}


def test_exact_copies_leave_the_first(spark):
    docs = spark.createDataFrame([(2, "b", 1), (1, "b ", 2), (1, "b ", 2), (3, "c", 3)], "doc_id long, text string, keep_id int")
    left = exact_dedup.deduplicate(docs)
    assert left.columns == docs.columns
    # "b" and "b " differ: a closing space is not removed.
    assert sorted(map(tuple, left.collect())) == [(1, "b ", 2), (2, "b", 1), (3, "c", 3)]
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0


def test_columns_may_have_any_names(spark):
    names = ["_file", "_row", "_Row_", "_bucket", "_bits", "_maybe"]
    docs = spark.createDataFrame([(k, "ab"[k % 2], *[f"{k}{n}" for n in names[:1]], *[k] * 5) for k in range(6)],
                                 ["doc_id", "text", *names])
    for some in (docs, docs.drop("_row"), docs.drop("_file")):
        left = exact_dedup.deduplicate(some)
        assert left.columns == some.columns
        assert sorted(map(tuple, left.collect())) == sorted(map(tuple, some.where("doc_id < 2").collect()))
        assert exact_dedup.judged(some).where("kept").count() == 2


def test_passing_tables_are_removed(spark):
    before = stored(spark.range(3), "kept")
    with passing_tables(spark):
        path = stored(spark.range(5), "passing").inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
    assert not os.path.exists(os.path.dirname(path))
    assert before.count() == 3


def word_sets(texts: dict, size: int) -> dict:
    found = {}
    for k, t in texts.items():
        words = [w.lower() for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w]
        found[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return found


def near_texts() -> dict:
    """Families of edited copies, passages shared by unrelated texts, and odd rows."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    texts = {}
    for _ in range(25):
        base = [word() for _ in range(pick.randint(5, 120))]
        for _ in range(pick.randint(1, 9)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
        texts[len(texts)] = " ".join([*passage, *(word() for _ in range(pick.randint(0, 60)))])
    for odd in (None, "", "  ", "one", "ONE", "one two three", "one two  three", "z " * 30000, "z " * 29000):
        texts[len(texts)] = odd
    return texts


def test_near_copies_match_brute_force(spark, monkeypatch):
    texts = near_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("component", F.lit(1))
    for size, percent, held in ((4, 85, 1 << 22), (5, 80, 300)):
        monkeypatch.setattr(near_dedup, "HELD", held)
        sets = word_sets(texts, size)
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = groups(list(texts), links)
        found = near_dedup.similar_groups(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), want[k]) for k in texts}
        ends = Counter(k for link in links for k in link)
        assert {r.doc_id: r.n_links for r in found} == {k: ends[k] for k in texts}


def test_near_copies_of_nothing(spark):
    none = spark.createDataFrame([(None, None), (1, None)], "doc_id long, text string")
    assert near_dedup.similar_groups(none.limit(0)).count() == 0
    assert {tuple(r) for r in near_dedup.similar_groups(none).collect()} == {(None, 0, 0, None), (1, 0, 0, 1)}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    random_numbers = np.random.default_rng(5)
    centre = random_numbers.standard_normal((150, 32))
    vectors = np.concatenate([centre, centre + random_numbers.standard_normal((150, 32)) * random_numbers.uniform(0, 0.5, (150, 1)),
                              centre[:1] + 0.05 * random_numbers.standard_normal((80, 32)), centre[:40] * 2])
    rows = [(k, v.tolist(), int(k) % 2) for k, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a < b and near[a, b] and a % 2 == b % 2]
    want = groups(list(range(len(rows))), links)
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [math.nan] * 32, 1), (903, [None] * 32, 1), (904, vectors[0].tolist(), None),
           (905, [math.inf] * 32, 1), (906, [1.0], 1), (907, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("copies", F.lit(9))
    counts = {k: sum(k in e for e in links) for k in range(len(rows))}
    for held in (2048, 16):
        monkeypatch.setattr(near_vectors, "HELD", held)
        found = {r.vec_id: r for r in near_vectors.link_vectors(table).collect()}
        assert len(found) == len(rows) + len(odd)
        assert all((found[k].n_links, found[k].component_id) == (0, k) for k, _, _ in odd)
        assert all(found[k].n_links <= n for k, n in counts.items())
        assert sum(found[k].n_links for k in counts) >= 0.97 * sum(counts.values())
        assert sum(found[k].component_id == want[k] for k in counts) >= 0.97 * len(rows)
    assert near_vectors.link_vectors(table.limit(0)).count() == 0
