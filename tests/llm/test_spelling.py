"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

from plantflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def brute_force(counts: dict[str, int]) -> list[tuple]:
    forms, neighbours = {}, {}
    for word, n in counts.items():
        neighbours[word] = sorted((-counts[o], o) for o in counts if near(word, o))
        if neighbours[word] and -neighbours[word][0][0] >= 10 * n:
            forms[word] = neighbours[word][0][1]
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(neighbours[word]), counts.get(forms.get(word))))
    return sorted(rows)


def variants(spark, rows):
    return sorted(tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect())


def test_variants_match_brute_force(spark):
    pick = random.Random(1)
    words = {"".join(pick.choices("aabé𝛼", k=pick.randint(0, 6))) for _ in range(500)}
    for size in (63, 64, 65, 66, 300):
        word = "".join(pick.choices("ab", k=size))
        words |= {word, word[1:], word[:-1], word[:30] + "c" + word[30:], word[:30] + word[31:], word[:40] + "c" + word[41:]}
    counts = {word: pick.choice([1, 2, 3, 20, 20, 250, 4000]) for word in words}
    assert variants(spark, pick.sample(list(counts.items()), len(counts))) == brute_force(counts)


def test_odd_words(spark):
    long = "ab" * 100000
    rows = [(None, 5), ("a\0b", 5), ("repeated", 6), ("repeated", 6), ("repeted", 1), (long, 1), (long[1:], 30)]
    assert variants(spark, rows) == brute_force({"repeated": 12, "repeted": 1, long: 1, long[1:]: 30})
    assert variants(spark, []) == []


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Straße, STRASSE2strasse ÉCOLES\nx",), (None,), ("",)], "text string")
    runs = texts.select(spelling.letter_runs(texts.text, 6).alias("runs")).collect()
    assert [r.runs for r in runs] == [["straße", "strasse", "strasse", "Écoles"], None, []]
    words = spark.createDataFrame([("strasse",)] * 2 + [("kurz",)] * 3 + [("strassen",), (None,)], "word string")
    assert [tuple(r) for r in spelling.frequent_words(words).collect()] == [("strasse", 2)]
