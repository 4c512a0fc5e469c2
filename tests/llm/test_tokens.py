"""BPE, packing, archives and the corpus pipeline: exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantflow.llm import bpe, packing, tokens, warc
from plantflow.llm.membership import stored
from plantflow.sources.sinks import fresh_location

ODD = [None, "", " ", "a  b\n\n c\t", "it's 12 o'clock", "naïve 北京 🙂", "<|endoftext|>", "x" * 3000, "\x1c\x85 　 z", "éé" * 40]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_ranks(tokens.default_ranks())


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))


@pytest.mark.parametrize("sample", [0, 4, 100])
def test_bpe_matches_the_library_and_decodes(spark, ranks, sample):
    library = tokens.encoding(ranks)
    found = bpe.encode(table(spark, ODD), tokens.default_ranks(), sample=sample)
    rows = found.withColumn("bytes", bpe.decoded(F.col("ids"), ranks)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()
        assert r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()


def test_merges_fold_every_word(spark, ranks):
    library = tokens.encoding(ranks)
    words = [" the", "aaaaaaa", " thshsh", "ß", " \n", "🙂", " zzzzzzzzzzzzzzzzz"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    for r in frame.select("word", bpe.merged_ids(F.encode("word", "UTF-8"), bpe.rank_map(ranks)).alias("ids")).collect():
        assert r.ids == library.encode_ordinary(r.word)


def test_all_words_of_a_block_are_merged_by_spark(spark, ranks):
    library = tokens.encoding(ranks)
    words = [" q" + chr(97 + i % 26) * (i % 90) + "xe"[i % 2] for i in range(700)]
    frame = spark.createDataFrame([(words,)], "words array<string>")
    folded = frame.select(bpe.encoded_words(F.col("words"), ranks).alias("ids")).first().ids
    assert folded == [library.encode_ordinary(w) for w in words]


def test_first_and_second_id_lead_to_the_merged_one(spark):
    """A small vocabulary in which most letters can be merged with each other."""
    ranks = {bytes([i]): i for i in range(256)}
    for a in range(97, 117):
        ranks |= {bytes([a, b]): len(ranks) + k for k, b in enumerate(range(97 + a % 3, 117))}
    table = spark.range(1).select(bpe.pair_table(ranks).alias("t")).first().t
    found = {}
    for a in range(len(ranks)):
        for b in range(len(ranks)):
            entry = table.merged[table.shifts[a] + b] ^ (a + 1 << bpe.ID_BITS)
            if entry < 1 << bpe.ID_BITS:
                found[a, b] = entry
    assert found == {(t[0], t[1]): rank for t, rank in ranks.items() if len(t) == 2}


def test_words_are_passed_on_in_short_rows(ranks):
    texts = [f" word{chr(97 + k % 26)}x{k}" * 3 for k in range(5000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    rows = [r for b in bpe._numbered(1 << 16)(iter([batch])) for r in b.to_pylist()]
    assert max(len(r["words"]) for r in rows) <= bpe.WORDS and max(len(r["doc_ids"]) for r in rows) <= bpe.SLICE
    words, found = [], []
    for r in rows:
        words += r["words"]
        found += ["".join(words[n] for n in np.frombuffer(t, "<i4")) for t in r["texts"]]
    assert found == texts and len(set(words)) == len(words)
    assert [r["restart"] for r in rows] == [True] + [False] * (len(rows) - 1)


def test_packing_places_every_token(spark, ranks):
    library = tokens.encoding(ranks)
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["alpha", "be", "7", "ß"], k=pick.randint(0, 90))) for _ in range(200)] + ODD
    found = packing.pack(table(spark, texts), capacity=64).collect()
    sequences: dict[int, list] = {}
    for r in found:
        ids = np.array([*library.encode_ordinary(texts[r.doc_id] or ""), 0], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 64 or r.piece == 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    sizes = [len(library.encode_ordinary(t or "")) + 1 for t in texts]
    assert sum(r.length for r in found) == sum(sizes)
    assert len(sequences) <= -(-sum(sizes) // 64) * 1.02 + 1
    assert packing.pack(table(spark, texts).limit(0)).count() == 0


def test_plan_uses_every_piece_once():
    pick = random.Random(3)
    for _ in range(30):
        counts = {pick.randint(1, 100): pick.randint(1, 40) for _ in range(pick.randint(1, 30))}
        used: dict[int, int] = {}
        for lengths, times in packing.plan(dict(counts), 100):
            assert sum(lengths) <= 100 and times > 0
            for n in lengths:
                used[n] = used.get(n, 0) + times
        assert used == counts


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nx: y", "same"), (3, None, None), (4, "", ""), (None, "http://n/", "only"),
             (6, "http://é/", "ä\r\n\r\nWARC/1.1 " * 5000), (7, "http://a/", "same"), (7, "http://a/", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("offset", F.lit("x"))
    index = warc.write_archives(frame, fresh_location(spark, "archive_test"))
    found = warc.read_records(index).collect()
    assert len(found) == index.count() == len(pages)
    by_page = {k: (h or "").encode() for k, _, h in pages}
    for r in found:
        data = by_page[r.page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.payload_bytes == 4 and r.page_id)
    assert kinds == [(1, "revisit", 7), (2, "revisit", 7), (7, "response", None), (7, "revisit", 7)]
    assert {(r.page_id, r.refers_to) for r in found if r.payload_bytes == 0} == {(3, 4), (4, None)}

    chosen = warc.read_records(index.where("page_id = 6")).collect()
    assert [bytes(r.payload) for r in chosen] == [by_page[6]]
    long_only = warc.write_archives(frame, fresh_location(spark, "archive_test"), revisit_from=5)
    assert long_only.where("record_type = 'revisit'").count() == 0
    assert warc.read_records(warc.write_archives(frame.limit(0), fresh_location(spark, "archive_test"))).count() == 0


def test_ranges_are_joined():
    ranges = [(0, 10), (10, 5), (20, 5), (1 << 20, 10), ((1 << 20) + 10, warc.LARGEST_READ)]
    assert list(warc.joined_ranges(ranges)) == [[0, 1, 2], [3], [4]]


def test_pipeline_stages_keep_columns_and_clean_texts(spark, ranks):
    pick = random.Random(5)
    words = {"aa": ["kata", "moro", "tiki", "lanu", "pevo"], "bb": ["schrumpf", "welt", "gross", "zwerg", "turm"]}
    rows = [(k, " ".join(pick.choices(words[lang], k=60)), lang) for k, lang in enumerate(["aa", "bb"] * 20)]
    clean = len(rows)
    rows += [(clean, rows[0][1], "aa"), (clean + 1, rows[1][1] + " end", None), (clean + 2, None, "aa"), (clean + 3, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("digest", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, ""), f"test_{name}")
        assert kept.columns == docs.columns
        docs = kept
    assert sorted(r.doc_id for r in docs.collect()) == list(range(clean))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(range(clean))


def test_pipeline_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), f"empty_{name}")
        assert docs.count() == 0
