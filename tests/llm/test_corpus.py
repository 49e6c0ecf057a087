"""Operators that compare rows with each other, against plain versions. All rows are made up."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import counts, lines, neardup, search, warc
from churnscope.llm.texts import mix


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_signatures_estimate_weighted_similarity():
    rng, errors = np.random.default_rng(0), []
    for trial in range(40):
        a = rng.integers(0, 9, 30)
        b = np.where(rng.random(30) < 0.6, a, rng.integers(0, 9, 30))
        values = mix(np.arange(30, dtype=np.uint64) + np.uint64(trial * 1000))
        rows = np.concatenate([np.sort(np.repeat(values, a)), np.sort(np.repeat(values, b))])
        left, right = neardup.signatures(np.repeat([0, 1], [a.sum(), b.sum()]), rows, 2, 240)
        errors.append((left == right).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def test_near_copies_share_a_class(spark):
    base = words(1, 200)
    near, far = base[:100] + ["other"] + base[101:], base[:100] + words(2, 100)
    texts = [(10, base), (11, base), (12, near), (13, far), (14, words(3, 50)), (15, ["a", "b"]), (16, ["a", "b"]), (17, ["a", "c"])]
    rows = [(k, " ".join(t), 0) for k, t in texts] + [(18, None, 0), (19, "", 0), (20, " \n", 0), (11, " ".join(base), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 15, 17: 17, 18: 18, 19: 18, 20: 18}
    assert neardup.near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("original", [0, 500, 999])
def test_copies_of_an_original_with_any_id_share_its_class(spark, original):
    base = words(5, 600)
    texts = {original: base}
    for k in (k for k in range(100, 160) if k != original):
        # Every copy changes nine words of its own: 0.86 like the original, about 0.75 like each other.
        changed = random.Random(k).sample(range(0, 600, 6), 9)
        texts[k] = [f"own{k}" if n in changed else w for n, w in enumerate(base)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == dict.fromkeys(texts, min(texts))


def test_classes_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    texts = [words(700 + k, rng.choice([3, 30, 120])) for k in range(40)]
    for k in range(160):
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            copy[rng.randrange(len(copy))] = f"own{k}"
        texts.append(copy + copy[-10:] * rng.choice([0, 0, 3]))
    bags = [Counter(tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))) for t in texts]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = (bags[a] & bags[b]).total()
            if shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(classes)) and len(set(classes)) < 170


def test_pairs_within_a_group_of_less_similar_texts_are_found(spark):
    base, texts, n = words(9, 300), {}, 600
    for k in range(n):
        # Texts of different pairs are 0.75 alike, so they share many buckets; the two of a pair are 0.82 alike.
        own = words(1000 + k, 85)
        texts[k], texts[k + n] = base + own[:50], base + own[:15] + own[50:]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == {k: k % n for k in texts}


def test_texts_with_one_id_keep_their_own_classes(spark):
    one, two = words(21, 80), words(22, 80)
    near = lambda text: [*text[:40], "other", *text[41:]]
    rows = [(1, one), (2, two), (5, near(one)), (5, near(two)), (None, one), (None, words(23, 80))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["class_id"] or 0) for r in neardup.near_duplicates(docs).collect()))
    assert found == [(0, 0), (0, 1), (1, 1), (2, 2), (5, 1), (5, 2)]


def test_classes_of_a_chain(spark):
    chain = spark.createDataFrame([(k + 1, k) for k in range(20)] + [(50, 40)], "a long, b long")
    found = {r["id"]: r["smallest"] for r in neardup.classes(chain).collect()}
    assert found == {k: 0 for k in range(1, 21)} | {50: 40}


def test_later_copies_of_a_passage_go(spark):
    passage = [" ".join(words(9, 60)), "short end"]
    verses = [" ".join(words(100 + k, 12)) for k in range(6)]
    texts = {
        1: ["first", *passage, "tail one"], 2: ["second", *passage, "tail two"], 3: passage, 4: verses, 5: ["x", *verses, "y"],
        6: ["common line", "x"], 7: ["common line", "x"],
    }
    rows = [(k, "\n".join(t), 1) for k, t in texts.items()] + [(8, None, 1), (9, "", 1), (3, "\n".join(passage), 1), (None, "\n".join(passage), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in lines.remove_repeats(docs).collect()}
    assert found[1] == ("\n".join(texts[1]), 0) and found[2] == ("second\ntwo", 63) and found[3] == ("", 62)
    assert found[4][1] == 0 and found[5] == ("x\ny", 72) and found[6][1] == found[7][1] == 0
    assert found[8] == (None, 0) and found[9] == ("", 0) and found[None] == ("\n".join(passage), 0)
    assert lines.remove_repeats(docs.limit(0)).collect() == []


def plain_removal(docs, passage):
    """Words left of each text when every run of `passage` words is looked up among all earlier ones."""
    seen, left = set(), {}
    for key, text in sorted(docs.items()):
        own = (text or "").split()
        gone = set()
        for k in range(len(own) - passage + 1):
            run = tuple(own[k : k + passage])
            if run in seen:
                gone.update(range(k, k + passage))
            seen.add(run)
        left[key] = [w for k, w in enumerate(own) if k not in gone]
    return left


def test_repeated_passages_equal_looking_up_every_run(spark):
    rng, docs = random.Random(3), {}
    passages = [words(100 + k, rng.randint(45, 130)) for k in range(12)]
    for key in range(150):
        parts = [words(1000 + key, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.randrange(0, 30) if rng.random() < 0.4 else 0  # some documents hold only a part of it
            parts += [passage[start:], words(rng.random(), rng.randint(0, 9))]
        docs[key] = "".join(w + rng.choice("    \n") for part in parts for w in part)
    docs |= {200: " ".join(["tick"] * 300), 201: "one two three " * 60, 202: "two three one " * 60, 203: docs[5]}
    docs[204] = docs[200]
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lines.remove_repeats(frame.repartition(5)).collect()}
    expected = plain_removal(docs, 50)
    assert {k: r["text"].split() for k, r in found.items()} == expected
    assert all(r["removed_words"] == len(docs[k].split()) - len(expected[k]) for k, r in found.items())


def test_passages_inside_longer_lines_go(spark):
    passage = " ".join(words(7, 60))
    texts = [(1, f"a {passage} b\nend"), (2, f"top\nc {passage} d\nend"), (3, passage), (3, passage), (4, f"{passage}\n\nlast é"), (5, None), (6, ""), (None, passage)]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in texts], "doc_id long, text string, _hash string, removed_words int")
    found = lines.remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "_hash", "removed_words"]
    rows = Counter((r["doc_id"], r["text"], r["removed_words"]) for r in found.collect())
    expected = [(1, texts[0][1], 0), (2, "top\nc d\nend", 60), (3, "", 60), (3, "", 60), (4, "last é", 60), (5, None, 0), (6, "", 0), (None, passage, 0)]
    assert rows == Counter(expected)
    assert lines.remove_repeats(docs.limit(0)).collect() == []


def test_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = {k: rng.integers(-3, 4, 8) / 4 for k in range(300)}
    rows = [(k, v.tolist()) for k, v in vectors.items()] + [(300, None), (350, [None] + [0.0] * 7), (400, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    found = sorted(tuple(r) for r in search.nearest_vectors(frame).collect())
    expected = []
    for q in range(0, 300, 50):
        score = {k: int((np.floor(256 * v) * np.floor(256 * vectors[q])).sum()) for k, v in vectors.items() if k != q}
        expected += [(q, n + 1, k, score[k]) for n, k in enumerate(sorted(score, key=lambda k: (-score[k], k))[:5])]
    assert found == expected
    assert len(search.nearest_vectors(frame.filter("vec_id < 3")).collect()) == 2
    assert search.nearest_vectors(frame.limit(0)).collect() == []
    huge = spark.createDataFrame([(0, [1e30]), (1, [1.0]), (2, [-1e30])], "vec_id long, embedding array<double>")
    assert [(r["vec_id"], r["score"]) for r in search.nearest_vectors(huge).orderBy("rank").collect()] == [(1, 2**63 - 1), (2, -(2**63))]


def test_pages_come_back_from_archives(spark, scratch):
    html = {1: "same", 2: "same", 3: "é other", 4: None, 5: "", 6: "same"}
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://x.example/{k}\r\nX: y", t) for k, t in html.items()], "page_id long, url string, html string")
    archives = warc.write_archives(pages, scratch)
    assert archives.agg(F.sum("records")).first()[0] == 6
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    for k, text in html.items():
        payload, response = (text or "").encode(), {1: 6, 2: 6, 4: 5}.get(k)
        r = found[k]
        assert (r["payload_bytes"], r["refers_to"], r["record_type"]) == (len(payload), response, "revisit" if response else "response")
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r["payload"] == (None if response else payload)
    assert warc.archived_pages(pages.limit(0)).collect() == []


def test_directory_with_zip64_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # makes the writer use the wide fields in a small file
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a", b"x" * 50)
        archive.writestr("packed", b"y" * 50, zipfile.ZIP_DEFLATED)
        archive.writestr("b", b"z" * 70)
        archive.comment = b"a comment"
    file = pa.BufferReader(out.getvalue())
    members = warc.zip_members(file)
    assert {name: warc.read_at(file, *place) for name, place in members.items()} == {"a": b"x" * 50, "b": b"z" * 70}
    with pytest.raises(ValueError):
        warc.zip_members(pa.BufferReader(b"no archive"))


def test_token_totals_follow_changes(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    put = lambda name, rows, version="v1": counts.commit(scratch, name, spark.createDataFrame(rows, schema), path, version)
    now = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in counts.totals(spark, scratch).collect()}
    assert now() == {}
    assert put("one", [(1, "s", "en", "a a a", False), (2, "s", None, None, None), (1, "s", "en", "a", False), (None, "s", "en", "a", False)])
    assert now() == {("s", "en", "v1"): (1, 3), ("s", None, "v1"): (1, 0)}
    assert not put("one", [(7, "s", "en", "a", False)])
    put("two", [(1, "t", "en", "a a", False), (2, None, None, None, True), (9, None, None, None, True)])
    put("two", [(1, "t", "en", "a a a a", False)], "v2")
    assert now() == {("t", "en", "v1"): (1, 2)}
    put("three", [(1, "t", "en", "a a a a", False)], "v2")
    assert now() == {("t", "en", "v1"): (1, 2), ("t", "en", "v2"): (1, 4)}


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    extra = spark.createDataFrame([(10**6, None, None, None, None), (None, "a b", "en", None, 3)], docs.schema)
    for k, start in enumerate((docs.limit(150).union(extra), docs.limit(0))):
        table = start
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, odd)
            assert name == "packing" or out.columns == docs.columns
            out.write.parquet(f"{scratch}/{k}-{name}")
            table = spark.read.parquet(f"{scratch}/{k}-{name}")
        assert (table.count() > 100) == (k == 0)
