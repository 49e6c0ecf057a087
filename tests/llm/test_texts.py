"""Operators on single texts, each against a plain version or an exact round trip. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import bpe, language, packing, pii, quality

ODD = [None, "", " ", "\n\n", "a", "é #b\né #b", "one two three four five six " * 40, "x" * 5000, "in in in in in in in", " <|endoftext|>\t it's 42!"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, and extra columns named like those that operators add or use inside."""
    rows = [(k, t, "en", k) for k, t in enumerate(ODD)] + [(4, "a", "en", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids long").withColumns(
        {c: F.lit(7) for c in ("score", "masked", "start", "_id", "_text")}
    )


def test_encoder_equals_the_library(tokenizer_file):
    library, vocabulary = Tokenizer.from_file(tokenizer_file), bpe.Vocabulary(bpe.read_tokenizer(tokenizer_file))
    own, fast, rng = bpe.TextEncoder(vocabulary), bpe.LibraryEncoder(vocabulary), random.Random(5)
    signs = ["abcdefghijklmnop ' st", "aaab  \n\t", "0123 ½²", "éß漢😀‍\xa0\x85", ".,!?<|>", "the of and "]
    texts = ["".join(rng.choice(rng.choice(signs)) for _ in range(rng.randint(0, 50))) for _ in range(4000)]
    for text in texts + [t or "" for t in ODD] + ["ab" * 3000]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == np.frombuffer(fast.encode(text), "<u4").tolist() == expected
        assert vocabulary.decode(np.array(expected, "<u4")) == library.decode(expected, skip_special_tokens=False)


def test_round_trip_of_odd_rows(odd_docs, tokenizer_file):
    rows = bpe.encode_and_decode(odd_docs, tokenizer_file).collect()
    assert len(rows) == len(ODD) + 1 and all((r["text"] or "") == r["decoded"] for r in rows)
    assert bpe.token_digests(odd_docs.limit(0), tokenizer_file).collect() == []


def test_packing_covers_every_token_once(odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rows = packing.sequence_digests(odd_docs, tokenizer_file).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    by_doc = defaultdict(list)
    for r in rows:
        assert r["length"] == 1 << r["bucket"] <= packing.MAX_TOKENS and r["offset"] == 0
        by_doc[r["doc_id"]].append(r)
    for k, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        pieces = sorted({(r["start"], r["length"], r["ids_crc32"]) for r in by_doc[k]})
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces[:-1]]).tolist() and sum(p[1] for p in pieces) == len(ids)
        assert all(c == zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) for s, n, c in pieces)
    assert packing.piece_lengths(3000) == [1024, 1024, 512, 256, 128, 32, 16, 8]
    assert packing.sequence_digests(odd_docs.limit(0), tokenizer_file).collect() == []


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_certain_spans_equal_plain_patterns():
    def plain(text):
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                ok = {
                    "email": True,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and sum(int(c) for k, d in enumerate(digits[::-1]) for c in str(int(d) * (1 + k % 2))) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15,
                }
                if ok[kind]:
                    yield kind, *m.span()

    rng = random.Random(2)
    for n in range(30_000):
        text = "".join(rng.choice("0123456789.. -+()@@ab.-é" if n % 2 else "01.9-@a +") for _ in range(rng.randint(0, 45)))
        assert [s[:3] for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == list(plain(text)), text


def test_checksums_and_context_decide(spark, odd_docs):
    # Invented numbers; the account number is the usual example of its format.
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("account GB82 WEST 1234 5698 7654 32.") == ["iban"] and kinds("account GB83 WEST 1234 5698 7654 32.") == []
    assert kinds("my phone is 555-123-4567") == ["local_phone"] and kinds("part 555-123-4567") == []
    text = "mail a.b@c.example now"
    assert pii.mask(text, pii.find_spans(text)) == "mail [EMAIL] now"
    rows = pii.scan(odd_docs).collect()
    assert all(r["masked"] == r["text"] and r["pii_spans"] == [] for r in rows) and len(rows) == len(ODD) + 1
    assert pii.span_report(odd_docs.limit(0)).collect() == []


def test_quality_measures_equal_plain_counts(odd_docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def plain(text):
        words, lines = word.findall(text or ""), [x for x in (text or "").split("\n") if word.search(x)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered)

    for r in quality.measure(odd_docs, ["doc_id"]).collect():
        assert tuple(r)[1:] == plain(ODD[r["doc_id"]])


def test_cutoffs_keep_their_promise(spark):
    assert quality.binomial_tail(2, 10, 0.5) == pytest.approx(56 / 1024) and quality.binomial_tail(0, 10, 0.5) == pytest.approx(1 / 1024)
    assert quality.strictest_cutoff({0: 5000, 30: 1}, 0.0025, 0.001) == 1  # one of 5,001 is provably below 0.25 %
    assert quality.strictest_cutoff({0: 5000, 30: 50}, 0.0025, 0.001) == 31
    assert quality.strictest_cutoff({0: 20}, 0.0025, 0.001) == quality.STEPS + 1  # too few to prove anything
    bad = [(k, "en", 20, 100, 15 if k < 50 else 0, 1, 0, 0) for k in range(5000)]
    measured = spark.createDataFrame([*bad, (9999, None, 20, 100, 20, 1, 0, 0)], "doc_id long, lang string, " + quality.MEASURES)
    labels = spark.createDataFrame([(k, int(k >= 50)) for k in range(5000)], "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality.judge(measured, labels).collect()}
    assert not any(judged[k] for k in range(50)) and all(judged[k] for k in range(50, 5000)) and judged[9999]
    assert all(r["kept"] for r in quality.judge(measured, labels.limit(0)).collect())


def test_few_hundred_good_labels_prove_joint_cutoffs(spark):
    # Made up: of 540 documents 40 are bad, half by their symbols and half by repeated lines; 3 good ones have very long words.
    rows = [(k, "en", 20, 640 if 40 <= k < 43 else 100, 10 if k < 20 else 0, 10, 6 if 20 <= k < 40 else 0, 0) for k in range(540)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, " + quality.MEASURES)
    labels = spark.createDataFrame([(k, int(k >= 40)) for k in range(540)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.judge(measured, labels).collect() if not r["kept"]} == set(range(40))


def test_languages_of_held_out_texts(spark, odd_docs):
    words = {"en": "the of and that with from have this", "de": "der die und nicht mit auch sich von", "fr": "les des une dans pour avec sont leur"}
    rng = random.Random(1)
    rows = [(k, lang, " ".join(rng.choice(words[lang].split()) for _ in range(12))) for k in range(60) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    learned = language.learn(docs.filter("doc_id < 30"))
    found = language.predict(docs.filter("doc_id >= 30"), learned).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95 and all(0 <= r["score"] <= 1 for r in found)
    for r in language.predict(odd_docs, learned).collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    nothing = language.learn(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict(odd_docs, nothing).collect()} == {"und"}


def test_text_vectors_equal_plain_sums_in_bounded_memory():
    encoder = language.Encoder(64)
    texts = ["Ab, cab!", "ünï 12 x", None, "", "7", "abab " * 9]
    vectors, n_runs, has_letter = encoder.bundle(texts)
    for k, text in enumerate(texts):
        letters = [0] + [ord(c) for w in re.split(r"[^a-zü-ÿï]+", (text or "").lower()) if w for c in w + "\0"]
        runs = list(zip(letters, letters[1:], letters[2:]))
        plain = sum((np.roll(encoder.letter(a), 2) * np.roll(encoder.letter(b), 1) * encoder.letter(c) for a, b, c in runs), np.zeros(64))
        assert np.array_equal(vectors[k], plain) and n_runs[k] == len(runs) and has_letter[k] == (len(letters) > 1)
    rare = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FA5, 200_000)))
    tracemalloc.start()
    language.Encoder().bundle([rare])
    assert tracemalloc.get_traced_memory()[1] < 300e6  # one vector per distinct run at once would take 800 MB
    tracemalloc.stop()
