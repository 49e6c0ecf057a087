"""Ranked search, periodic runs and token files, against plain versions. All rows are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnscope.llm import lexical, periodic, tokenfiles


def plain_ranking(docs, items, k):
    """Every document scored against every item."""
    terms = lambda text: Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(key, terms(text)) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, own in counted:
            m = 75 + 25 * own.total() * n_docs // max(n_terms, 1)
            score = sum(
                q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t, q in terms(text).items()
                if own[t]
            )
            if score > 0:
                scores.append((-score, math.inf if key is None else key, key))
        out += [(item, n + 1, key, -score) for n, (score, _, key) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=lambda r: r[:2])


def test_ranking_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TREE_BYTES", 400)  # several trees, also for few items
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") * rng.choice([1, 1, 2, 3]) + rng.choice(["", "", "É", "7"])
    docs = [(k, " ".join(word() for _ in range(rng.choice([0, 3, 40])))) for k in range(400)]
    docs += [(k, docs[7][1]) for k in range(400, 430)] + [(None, docs[7][1]), (3, docs[7][1]), (3, docs[7][1]), (500, None), (501, "- .")]
    items = [(k, " ".join(word() for _ in range(12))) for k in range(40)] + [(50, None), (51, "!"), (52, "unheard"), (53, "A a A"), (54, docs[7][1])]
    table = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, rank int")
    found = sorted(map(tuple, lexical.rank_documents(table, wanted, 5).collect()), key=lambda r: r[:2])
    assert found == plain_ranking(docs, items, 5)
    assert lexical.rank_documents(table.limit(0), wanted).collect() == []
    assert lexical.rank_documents(table, wanted.limit(0)).collect() == []


def test_search_skips_batches_without_losing_any():
    rng = np.random.default_rng(1)
    topic = rng.integers(0, 16, 4000)
    rows = np.where(rng.random((4000, 320)) < 0.3, rng.integers(1, 10**6, (4000, 320)), 0) * (np.arange(320) // 20 == topic[:, None])
    items = [(k, {int(t): 1 for t in rng.choice(20, 8, replace=False) + 20 * (k % 16)}) for k in range(64)]
    tree = lexical.build_tree(items, np.full(320, 3))
    best, scored = lexical.Best(64, 10), 0
    for first in range(0, 4000, 500):
        scored += lexical.search(tree, rows[first : first + 500, tree.terms].astype(float), np.arange(first, first + 500), best)
    for k, counts in items:
        total = 3 * rows[:, list(counts)].sum(axis=1)
        order = np.lexsort((np.arange(4000), -total))[:10]
        assert best.doc[k].tolist() == order.tolist() and best.score[k].tolist() == total[order].tolist()
    assert scored < 64 * 4000 / 10


def plain_runs(words, min_words, exponent):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, exponent * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_trying_every_period():
    rng = random.Random(1)
    for trial in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 50))]
        if len(words) > 10 and trial % 2:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            for k in range(start, len(words)):
                words[k] = words[start + (k - start) % period] if rng.random() < 0.98 else 9
        least, exponent = rng.choice([(6, 4), (4, 2), (3, 3)])
        found = periodic.find_runs(np.array(words, dtype=np.int64), least, exponent)
        assert sorted(map(tuple, found.tolist())) == plain_runs(words, least, exponent)


def test_runs_of_texts(spark):
    texts = ["no loop here", "say it again\tsay it again say it\nagain  say it again now", "a a a a a a a", None, "", " \n", "é" * 3, "b a a a a a"]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(None, "x y " * 5, 0), (2, "a a a a a a a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").coalesce(1)
    found = [([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.with_runs(docs).collect()]
    assert found == [
        ([], "no loop here"), ([(0, 12, 3)], "say it again now"), ([(0, 7, 1)], "a"), ([], ""), ([], ""), ([], ""), ([], "ééé"),
        ([], "b a a a a a"), ([(0, 10, 2)], "x y"), ([(0, 7, 1)], "a"),
    ]
    report = {r["doc_id"]: r for r in periodic.run_report(docs).collect()}
    assert (report[1]["n_runs"], report[1]["start"], report[1]["length"], report[1]["period"], report[1]["exponent_milli"]) == (1, 0, 12, 3, 4000)
    assert report[0]["n_runs"] == 0 and report[0]["period"] is None and report[0]["runs_sha256"]
    assert periodic.run_report(docs.limit(0)).collect() == []


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_packed_ids_come_back(width):
    for n in (0, 1, 63, 64, 65, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << width, n).astype(np.uint32)
        data = tokenfiles.pack_ids(ids, width)
        assert len(data) == -(-n // 64) * width * 8 and (tokenfiles.unpack_ids(data, n, width) == ids).all()


def test_any_range_of_a_file(scratch):
    ids = np.random.default_rng(0).integers(0, 1 << 13, 5000).astype(np.uint32)
    writer = tokenfiles.TokenFileWriter(f"file://{scratch}/x/a.ids", 13, pa.int64(), block_ids=640)
    for k, part in enumerate(np.split(ids, [0, 3, 1500, 1500, 4999])):
        writer.add(k, part)
    assert writer.close()["ids"] == [5000]
    file = tokenfiles.TokenFile(f"file://{scratch}/x/a.ids")
    assert file.keys.to_pylist() == list(range(6)) and file.ends.tolist() == [0, 3, 1500, 1500, 4999, 5000]
    for start, stop in ((0, 5000), (639, 641), (700, 701), (4999, 9000), (10, 10)):
        assert (file.read(start, stop) == ids[start:stop]).all()
    with open(f"{scratch}/other", "wb") as out:
        out.write(b"x" * 100)
    with pytest.raises(ValueError):
        tokenfiles.TokenFile(f"file://{scratch}/other")


def test_token_files_hold_the_librarys_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_IDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Some words, SOME words.", None, "", "it's <|endoftext|>x<|EndOfText|>", "ẖ H̱ é ́a", "a b\x1cc\x85d　e", "x" * 500, "ΣΑΣ İ ß"]
    rng = random.Random(2)
    texts += ["".join(rng.choice("abC .'1é́‍漢\n\t") for _ in range(200)) for _ in range(60)]
    rows = [(3 * k - 5, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    files = tokenfiles.write_token_files(docs, path, 1)
    found = tokenfiles.read_token_files(files).orderBy("start").collect()
    at = 0
    for (key, text, _), row in zip(rows, found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (key, at, ids)
        at += len(ids)
    assert files.count() > 8
    again = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "z", 1)], docs.schema))
    starts = [tuple(r) for r in tokenfiles.token_file_digests(again, path).orderBy("start").collect()]
    assert len(starts) == len(texts) + 4 and starts[0][0] is None
    assert all(a[1] + a[2] == b[1] for a, b in zip(starts, starts[1:]))
    assert tokenfiles.token_file_digests(docs.limit(0), path).collect() == []
    with pytest.raises(ValueError):
        tokenfiles.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
