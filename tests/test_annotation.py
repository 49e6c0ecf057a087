"""Review annotation: resumable waves, a pluggable model client and tolerant answer parsing.

All reviews, answers and the model client here are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from churnscope.plans import text
from fixtures import purchase, review, shopper, write_tables

MESSAGES = [
    "O produto não chegou até hoje",
    "veio quebrado!!!",
    "FALTOU UM ITEM NO PEDIDO",
    "entrega demorou demais",
    "produto diferente do anunciado",
    "quero meu reembolso",
    "o atendimento não responde",
    "ruim",
    "   muito    ruim   \r\n  mesmo  ",
    "péssimo 😡",
    "não recebi e ninguém responde",
    "chegou amassado",
    "demora absurda",
    "errado",
    "nada",
    "horrível",
    "veio só metade",
    "sem resposta do vendedor",
    "devolução pendente",
    "atrasou uma semana",
    "x" * 900,
    "normal",
    "triste",
]


def review_tables(spark, folder):
    n = len(MESSAGES)
    rows = [review(f"r{i:03d}", f"o{i:03d}", 1 + i % 2, message=m) for i, m in enumerate(MESSAGES)]
    rows += [review("r900", "o900", 5, message="ótimo"), review("r901", "o901", 1, message="   ")]
    rows.append(rows[0])  # an exact repeated row
    return write_tables(spark, folder, {
        "purchases": [purchase(f"o{i:03d}", f"c{i:03d}") for i in range(n)],
        "shoppers": [shopper(f"c{i:03d}", f"u{i:03d}") for i in range(n)],
        "purchase_reviews": rows,
    })


def answer_rows(spark, path):
    return sorted((r["batch_id"], r["answer"]) for r in spark.read.parquet(path).collect())


def test_selection_numbering_and_batches(spark, scratch):
    d = review_tables(spark, scratch)
    sel = text.low_score_review_texts(spark, d).collect()
    assert len(sel) == len(MESSAGES)
    assert max(len(r["text"]) for r in sel) == text.TEXT_CAP
    assert {r["text"] for r in sel} >= {"muito ruim mesmo"}
    numbered = text.numbered_reviews(spark, d).orderBy("review_id").collect()
    assert [(r["batch_id"], r["position"]) for r in numbered[:12]] == [(0, p) for p in range(1, 11)] + [(1, 1), (1, 2)]
    batches = text.review_prompt_batches(spark, d).orderBy("batch_id").collect()
    assert [b["n_reviews"] for b in batches] == [10, 10, 3]
    assert batches[0]["prompt"].startswith("1. O produto não chegou")
    assert batches[0]["prompt"].count("\n") == 9


def test_waves_resume_without_repeating_a_batch(spark, scratch):
    d = review_tables(spark, scratch)
    whole = os.path.join(scratch, "whole")
    text.annotate_batches(spark, d, answers_dir=whole)
    assert [b for b, _ in answer_rows(spark, whole)] == [0, 1, 2]

    stepped = os.path.join(scratch, "stepped")
    text.annotate_batches(spark, d, answers_dir=stepped, wave=1, max_waves=1)  # a run stopped after one wave
    assert [b for b, _ in answer_rows(spark, stepped)] == [0]
    text.annotate_batches(spark, d, answers_dir=stepped, wave=1)
    assert answer_rows(spark, stepped) == answer_rows(spark, whole)
    text.annotate_batches(spark, d, answers_dir=stepped)  # nothing left to do
    assert answer_rows(spark, stepped) == answer_rows(spark, whole)


def test_lexicon_labels_and_every_review_once(spark, scratch):
    d = review_tables(spark, scratch)
    numbered = text.numbered_reviews(spark, d)
    answers = text.annotate_batches(spark, d, answers_dir=os.path.join(scratch, "a"), numbered=numbered)
    rows = {r["review_id"]: r for r in text.parse_answers(numbered, answers).collect()}
    assert len(rows) == len(MESSAGES)
    assert rows["r000"]["pain_point"] == "carrier"
    assert rows["r001"]["pain_point"] == "warehouse"
    assert rows["r002"]["pain_point"] == "warehouse"
    assert rows["r003"]["pain_point"] == "carrier"
    assert rows["r007"]["pain_point"] == "unclear"
    assert rows["r002"]["sentiment"] > rows["r007"]["sentiment"]
    assert all(0.0 <= r["sentiment"] <= 1.0 for r in rows.values())


def test_model_client_failures_give_error_rows(spark, scratch):
    d = review_tables(spark, scratch)

    # A stand-in for a remote model: batch 0 gets a fenced list, batch 1 an answer
    # that is too short, batch 2 fails on every attempt.
    def client(instruction, prompt):
        n = prompt.count("\n") + 1
        item = {"pain_point": "carrier", "subtype": "late", "sentiment": 0.5, "en_translation": "late",
                "key_phrase": "x", "suggestion": "y"}
        if prompt.startswith("1. O produto"):
            return "Here you go:\n```json\n" + json.dumps([item] * n) + "\n```"
        if n == 10:
            return json.dumps([item] * 4)
        raise ConnectionError("made-up outage")

    annotator = text.model_annotator(client, concurrency=2, retries=2, backoff=0.0, wave=2)
    numbered = text.numbered_reviews(spark, d)
    path = os.path.join(scratch, "model")
    answers = text.annotate_batches(spark, d, answers_dir=path, annotator=annotator, numbered=numbered)
    assert {r["batch_id"]: r["attempts"] for r in answers.collect()} == {0: 1, 1: 1, 2: 2}
    parsed = text.parse_answers(numbered, answers)
    got = {(r["batch_id"], r["pain_point"]): r["n"] for r in parsed.groupBy("batch_id", "pain_point").agg(F.count("*").alias("n")).collect()}
    assert got == {(0, "carrier"): 10, (1, "carrier"): 4, (1, "ERROR"): 6, (2, "ERROR"): 3}


def test_parse_answer_shapes(spark):
    item = {"pain_point": "support", "subtype": "s", "sentiment": 0.9, "en_translation": "t", "key_phrase": "k", "suggestion": "g"}
    bad = dict(item, pain_point="invented_label")
    answers = [
        (0, json.dumps([item, item])),
        (1, "```json\n" + json.dumps([item, item]) + "\n```"),
        (2, json.dumps({"reviews": [item, item]})),
        (3, json.dumps({"results": [item]})),
        (4, "Sure! " + json.dumps([item, item]) + " Hope it helps."),
        (5, json.dumps(item)),
        (6, "not json at all"),
        (7, ""),
        (8, None),
        (9, json.dumps([bad, item])),
    ]
    numbered = spark.createDataFrame(
        [(f"r{b}{p}", f"o{b}{p}", 1, b, p) for b in range(10) for p in (1, 2)],
        "review_id string, order_id string, review_score int, batch_id int, position int",
    )
    df = spark.createDataFrame(answers, "batch_id int, answer string")
    got = {(r["batch_id"], r["position"]): r["pain_point"] for r in text.parse_answers(numbered, df).collect()}
    ok, err = "support", "ERROR"
    expected = {
        0: (ok, ok), 1: (ok, ok), 2: (ok, ok), 3: (ok, err), 4: (ok, ok),
        5: (ok, err), 6: (err, err), 7: (err, err), 8: (err, err), 9: (err, ok),
    }
    assert got == {(b, p): v[p - 1] for b, v in expected.items() for p in (1, 2)}


def test_summary_theme_mix_and_strongest(spark, scratch):
    d = review_tables(spark, scratch)
    rows = text.parse_annotation_answers(spark, d).collect()
    valid = [r for r in rows if r["pain_point"] != "ERROR"]
    summary = {r["pain_point"]: r for r in text.annotation_summary(spark, d).collect()}
    assert summary["ALL"]["n"] == len(rows) and summary["ALL"]["n_errors"] == len(rows) - len(valid)
    ranked = sorted((r for k, r in summary.items() if k != "ALL"), key=lambda r: r["rank"])
    assert [r["n"] for r in ranked] == sorted((r["n"] for r in ranked), reverse=True)
    assert sum(r["n"] for r in ranked) == len(valid)
    assert ranked[-1]["cum_pct"] == 100.0
    first = min((r for r in valid if r["pain_point"] == "carrier"), key=lambda r: (r["batch_id"], r["position"]))
    assert summary["carrier"]["sample_review_id"] == first["review_id"]

    mix = text.theme_mix(spark, d).collect()
    assert sum(r["n"] for r in mix) == len(valid)
    assert abs(sum(r["pct"] for r in mix) - 100.0) < 1e-9

    top = text.strongest_complaints(spark, d, k=5).collect()
    expected = sorted(valid, key=lambda r: (-r["sentiment"], r["review_id"], r["order_id"]))[:5]
    assert [r["review_id"] for r in top] == [r["review_id"] for r in expected]


def test_a_batch_answered_twice_is_parsed_once(spark, scratch):
    d = review_tables(spark, scratch)
    numbered = text.numbered_reviews(spark, d)
    answers = text.annotate_batches(spark, d, answers_dir=os.path.join(scratch, "a"), numbered=numbered)
    doubled = answers.unionByName(answers.filter("batch_id = 1"))
    rows = text.parse_answers(numbered, doubled).collect()
    assert len(rows) == len(MESSAGES) and len({r["review_id"] for r in rows}) == len(MESSAGES)


def test_only_new_and_failed_texts_are_sent_again(spark, scratch):
    """Made-up model client: it notes every prompt in a file, and fails on some texts while the outage lasts."""
    item = {"pain_point": "unclear", "subtype": "s", "sentiment": 0.5, "en_translation": "t", "key_phrase": "k", "suggestion": "g"}
    log, outage = os.path.join(scratch, "calls"), os.path.join(scratch, "outage")
    os.mkdir(log)
    open(outage, "w").close()

    def client(instruction, prompt):
        if os.path.exists(outage) and "devolução" in prompt:
            raise ConnectionError("made-up outage")
        with open(os.path.join(log, str(hash(prompt))), "w", encoding="utf-8") as out:
            out.write(prompt)
        return json.dumps([item] * (prompt.count("\n") + 1))

    def sent():
        texts = []
        for name in os.listdir(log):
            with open(os.path.join(log, name), encoding="utf-8") as prompt:
                texts += [line.split(". ", 1)[1] for line in prompt.read().split("\n")]
            os.rename(os.path.join(log, name), os.path.join(scratch, f"seen-{name}"))
        return sorted(texts)

    def labels(folder):
        numbered = text.numbered_reviews(spark, folder)
        answers = text.annotate_batches(spark, folder, os.path.join(scratch, "store"), annotator, numbered=numbered)
        return {r["review_id"]: r["pain_point"] for r in text.parse_answers(numbered, answers).collect()}

    annotator = text.model_annotator(client, retries=1, backoff=0.0)
    d = review_tables(spark, scratch)
    found = labels(d)
    assert sum(v == "ERROR" for v in found.values()) == 10 and len(sent()) == len(MESSAGES) - 10
    # The outage is over and other files hold the same reviews, a new one, and one that repeats a text.
    os.rename(outage, outage + "-over")
    rows = [review(f"r{i:03d}", f"o{i:03d}", 1 + i % 2, message=m) for i, m in enumerate(MESSAGES)]
    rows += [review("a000", "o500", 1, message="algo novo"), review("a001", "o501", 1, message=MESSAGES[0])]
    more = write_tables(spark, os.path.join(scratch, "more"), {"purchase_reviews": rows, "purchases": [purchase("o1", "c1")], "shoppers": [shopper("c1", "u1")]})
    found = labels(more)
    assert set(found.values()) == {"unclear"} and len(found) == len(MESSAGES) + 2
    assert sent() == sorted([*MESSAGES[10:20], "algo novo"])
    assert labels(more) == found and sent() == []
