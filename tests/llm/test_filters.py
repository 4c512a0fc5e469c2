"""URL verdicts, language identification, licence scans and text probabilities on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantflow.llm import language, language_model, licenses, url_trust

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judged(spark, pages):
    rules = spark.createDataFrame(url_trust.RULES, "host string, path string, verdict string")
    # The extra columns have names that the operator uses itself.
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    return url_trust.judge_urls(rows.withColumn("score", F.lit(1)), rules).collect()


def test_longest_fitting_rule_wins(spark):
    urls = ["http://a.example.net/en/x", "http://EXAMPLE.net/e", "http://net/", "http://net", "http://x.com/de/",
            "http://b.example.com/de/?q", "http://a.org/fr/b://c/d", "nothing", None, "://org/fr/", "http://wexample.net/en/"]
    found = {r.page_id: r for r in judged(spark, [(k, u, None) for k, u in enumerate(urls)])}
    assert [found[k].rule for k in range(len(urls))] == [
        "example.net/en/", "net/", "net/", None, None, "example.com/de/", "org/fr/", None, None, "org/fr/", "net/"]
    assert found[0].verdict == "allow" and found[1].verdict == "block"
    assert (found[8].host, found[8].path, found[8].verdict) == ("", "", "allow")
    assert found[1].host == "example.net" and found[5].path == "/de/"


def test_distrust_follows_links_backwards(spark):
    farm = '<a href="http://bad.example.com/x">buy</a>'
    pages = [(1, "http://bad.example.com/de/", None), (2, "http://farm.test/", farm), (3, "http://farm.test/2", farm),
             (4, "http://plain.test/", '<a href="/own">own</a>'), (5, "http://good.org/fr/", '<a href="//friend.test">f</a>'),
             (6, "http://friend.test/", farm)]
    verdicts = {r.page_id: r.verdict for r in judged(spark, pages)}
    assert verdicts[2] == verdicts[3] == "block"
    assert verdicts[4] == "allow" and verdicts[5] == "allow" and verdicts[6] == "allow"


def page_rank(edges, seeds, damping=0.85):
    """Scores by repeated spreading over weighted edges, until nothing moves."""
    out = Counter()
    for (source, _), weight in edges.items():
        out[source] += weight
    scores = dict(seeds)
    for _ in range(300):
        moved = {host: (1 - damping) * score for host, score in seeds.items()}
        for (source, target), weight in edges.items():
            moved[target] = moved.get(target, 0) + damping * scores.get(source, 0) * weight / out[source]
        scores = moved
    return scores


def test_scores_match_brute_force(spark):
    pick = random.Random(5)
    hosts = [f"h{k}" for k in range(30)]
    edges = Counter((pick.choice(hosts), pick.choice(hosts[:20])) for _ in range(90))
    edges = {(a, b): n for (a, b), n in edges.items() if a != b}
    seeds = {("trust", "h1"): 1.0, ("trust", "h2"): 0.5, ("distrust", "h3"): 1.0, ("distrust", "h2"): 0.5}
    found = url_trust.spread(spark.createDataFrame([(*e, n) for e, n in edges.items()], "source string, target string, weight long"),
                             spark.createDataFrame([(*k, v) for k, v in seeds.items()], "kind string, host string, score double"))
    found = {(r.kind, r.host): r.score for r in found.collect()}
    for kind, ways in (("trust", edges), ("distrust", {(b, a): n for (a, b), n in edges.items()})):
        wanted = page_rank(ways, {h: v for (k, h), v in seeds.items() if k == kind})
        assert {h for k, h in found if k == kind} == {h for h, score in wanted.items() if score}
        assert all(found[kind, h] == pytest.approx(score, abs=5e-3) for h, score in wanted.items() if score)


def test_distrust_fades_with_distance(spark):
    """Each host links to the one before it; the first is blocked."""
    pages = [(0, "http://example.com/de/", None)]
    pages += [(k, f"http://h{k}/", f'<a href="http://{"example.com" if k == 1 else f"h{k - 1}"}/x">x</a>') for k in range(1, 15)]
    found = {r.page_id: r for r in judged(spark, pages)}
    distrust = [found[k].distrust for k in range(15)]
    assert distrust == sorted(distrust, reverse=True)
    verdicts = [found[k].verdict for k in range(15)]
    assert verdicts == sorted(verdicts, reverse=True) and verdicts[1] == "block" and verdicts[-1] == "allow"


def test_names_with_many_labels(spark):
    long = "a." * 20000 + "example.net"
    found = {r.page_id: (r.rule, r.verdict) for r in judged(spark, [(1, f"http://{long}/en/", None), (2, "http://" + "a." * 20000, None)])}
    assert found == {1: ("example.net/en/", "allow"), 2: (None, "allow")}


def test_empty_pages(spark):
    assert judged(spark, []) == []


WORDS = {"aa": ["kata", "moro", "tiki", "lanu"], "bb": ["schrumpf", "welt", "gross", "zwerg"]}


def made_up(seed: int, per_language: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = [(" ".join(pick.choices(words, k=pick.randint(3, 60))), lang) for lang, words in WORDS.items()
            for _ in range(per_language)]
    return [(k, text, lang) for k, (text, lang) in enumerate(rows)]


def test_language_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = language.learn(spark.createDataFrame(made_up(1, 40), schema))
    odd = [(1000, None, None), (1001, "", None), (1002, "12 !? ²", None), (1003, "KATA " * 20000, "aa"), (None, "zwerg", "bb")]
    rows = made_up(2, 40) + odd
    docs = spark.createDataFrame(rows, schema).withColumn("score0", F.lit(1))
    found = language.identify(docs, model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1


def test_language_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "kata", None)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    assert language.identify(docs, model).first().lang_pred == "und"
    assert language.identify(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("expression, labels, value", [
    ("MIT OR GPL-2.0-only", {"mit", "gpl"}, 0.1),
    ("MIT AND GPL-2.0+", {"mit", "gpl"}, 0.8),
    ("MIT OR Apache-2.0 AND GPL-3.0", {"mit", "apache", "gpl"}, 0.1),
    ("(MIT OR Apache-2.0) AND GPL-3.0 and so on", {"mit", "apache", "gpl"}, 0.8), ("MIT and see the file", {"mit"}, 0.1),
    ("see LICENSE", set(), 0.0), ("mit-wirkung", set(), 0.0), ("BSD-3-Clause OR CC-BY-SA-4.0", {"bsd", "cc-by"}, 0.1),
    ("LicenseRef-ours", {"licenseref"}, 0.9), ("GPL-2.0 WITH", {"gpl"}, 0.8),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.4),
    ("(MIT", {"mit"}, 0.1), ("or", set(), 0.0), ("", set(), 0.0), ("MIT OR", {"mit"}, 0.1)])
def test_licence_expressions(expression, labels, value):
    assert licenses.evaluate(expression) == (pytest.approx(value), labels)


def phrase_places(text: str | None) -> tuple:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_licence_phrases_match_brute_force(spark):
    pick = random.Random(3)
    parts = ["MIT", "license", "cc", "by", "Apache", "é", "GNU general public", "-", "\n", "x1", "CC-BY", "mit license"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(300)] + [None, "", "a " * 50000 + "cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("labels", F.lit(1))
    for r in licenses.scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(texts[r.doc_id])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licence_tags_add_labels(spark):
    docs = spark.createDataFrame([(1, "# SPDX-License-Identifier: GPL-2.0 OR MIT\nrest"), (2, "All rights reserved.")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[1].base_labels, found[1].labels, found[1].score) == ("", "gpl,mit", 0.8)
    assert (found[2].labels, found[2].score) == ("all-rights-reserved", 1.0)


def test_text_scores_match_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 7)
    rows = made_up(4, 30) + [(500, None, None), (501, "", "aa"), (502, "Unseen WORD unseen", None), (502, "kata", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, section string").withColumn("word", F.lit(1))
    training = docs.where("doc_id < 502")
    split = {k: [[*(t or "").translate(LOWER).split(), "<end>"] for i, t, _ in rows if i == k] for k, _, _ in rows}
    counts = Counter(w for k, texts in split.items() if k < 502 for words in texts for w in words)
    total, distinct = sum(counts.values()), len(counts)

    def wanted(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        return len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)

    found = language_model.score_texts(docs, training).collect()
    got = sorted((r.doc_id, (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))) for r in found)
    assert got == sorted((k, wanted(words)) for k, texts in split.items() for words in texts)
    assert all(r.score < 0 for r in found)
    learned = [r for r in found if r.doc_id < 60]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)


def test_text_scores_are_probabilities(spark):
    """The probabilities of all bytes that may follow a word's start add up to one."""
    rows = spark.createDataFrame([("ab abc b ba", None)], "text string, section string")
    words = language_model.word_counts(rows).select(F.lit(0).alias("place"), "word", "count")
    odds, often = language_model.tables(words, 1)
    taught, _ = language_model.looked_up([b"ab", b"ba", language_model.END], odds[0], often[0])
    weights = language_model.read(taught, language_model.FIRST_WEIGHTS)[1]
    total = 0.0
    for byte in range(256):
        # Only the third byte's row counts, not the closing space's.
        rows, _ = language_model.looked_up([b"ab" + bytes([byte])], odds[0], often[0])
        total += math.exp(language_model.read(rows[2:3], weights)[0])
    assert total == pytest.approx(1, abs=1e-4)


def test_reading_ends_without_learning_from_the_last_block():
    some = np.random.default_rng(5)
    rows = some.integers(-127, 128, (language_model.FIRST_BLOCK + 40, language_model.FIELDS)).astype(np.int8)
    rows[:, 0] = some.integers(0, language_model.GATES, len(rows))
    start = language_model.FIRST_WEIGHTS
    total, weights = language_model.read(rows, start)
    first = language_model.read(rows[:language_model.FIRST_BLOCK], start)[1]
    again, left = language_model.read(rows, start, last=True)
    assert again == total and (left == first).all() and (weights != first).any()
    # The first block, bit by bit.
    wanted = 0.0
    for gate, *said in rows[:language_model.FIRST_BLOCK].tolist():
        for bit in range(8):
            odds = sum(float(start[gate, k]) * said[k] for k in range(bit, len(said), 8))
            wanted -= math.log1p(math.exp(-max(-language_model.BOUND, min(language_model.BOUND, odds))))
    assert math.isclose(language_model.read(rows[:language_model.FIRST_BLOCK], start)[0], wanted, rel_tol=1e-5)


def test_text_scores_adapt_to_a_long_text(spark):
    """The model gets used to a text unlike its training texts: later words cost less."""
    training = spark.createDataFrame(made_up(6, 40), "doc_id long, text string, section string")
    docs = spark.createDataFrame([(k, "zzyx qqov " * k) for k in (1000, 2000, 3000)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, training).collect()}
    assert score[3000] - score[2000] > score[2000] - score[1000] + 50


def test_text_scores_learn_from_all_texts(spark):
    """Which training texts come first does not matter."""
    rows = made_up(8, 300)
    docs = spark.createDataFrame(made_up(9, 3), "doc_id long, text string, section string")
    scores = []
    for ordered in (rows, rows[300:] + rows[:300]):
        training = spark.createDataFrame(ordered, "doc_id long, text string, section string")
        scores.append({r.doc_id: r.score for r in language_model.score_texts(docs, training).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_text_scores_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, section string")
    assert language_model.score_texts(none, none).count() == 0
