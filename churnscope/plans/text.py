"""Review-text mining: coverage, samples, low-score selection, prompt batches, annotation and pain points.

Annotation works batch by batch: selected reviews are numbered globally with
the distributed ranking operator and cut into batches of ten; each batch gets
one prompt. An annotator turns prompts into answers (a JSON list with one
object per review). The default annotator is a Portuguese complaint lexicon
evaluated as native Spark expressions, so it needs no network; an external
model client can be plugged in through `model_annotator`, which calls it from
`mapInPandas` with bounded concurrency and retries inside each task. Finished
batches are appended to an answer table that knows reviews by their content. A
later run sends only texts without a usable answer, so a stopped run resumes
where it stopped, failed calls are repeated and new files cost only new texts. Parsing is tolerant of code
fences, wrapper objects and prose around the list; short or broken answers give
ERROR rows, so no review is ever dropped.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from churnscope.functions.columns import has_text, month_start, pct, squash_ws
from churnscope.operators.ranks import running_totals
from churnscope.sources.storage import materialize, state_dir
from churnscope.sources.tables import load_tables

TEXT_CAP = 400
BATCH_SIZE = 10

# A complaint is filed under the team that can do something about it; the subtype says what went wrong.
TEAMS = ("carrier", "warehouse", "support", "unclear")

# Lexicon of the default annotator, checked in this order (first match wins):
# (team, subtype, Portuguese phrases, English summary, suggested fix).
LEXICON = (
    ("carrier", "still waiting", ("não chegou", "nao chegou", "não recebi", "nao recebi", "cadê", "cade meu"),
     "The parcel has not come.", "Ask the carrier where it is and send another one if it is lost."),
    ("warehouse", "something missing", ("faltou", "faltando", "falta", "incompleto", "incompleta", "veio só", "veio so"),
     "Part of the purchase was not in the parcel.", "Weigh parcels before they leave."),
    ("warehouse", "came broken", ("quebrado", "quebrada", "danificado", "danificada", "amassado", "amassada", "defeito"),
     "The item was broken on arrival.", "Test the packaging of this product."),
    ("warehouse", "another item", ("diferente", "errado", "errada", "não é o", "nao e o"),
     "Another item came than the one shown.", "Scan items when they are picked."),
    ("carrier", "came late", ("atraso", "atrasado", "atrasada", "demorou", "demora"),
     "The parcel took too long.", "Promise later dates on this route or change the carrier."),
    ("support", "money back", ("reembolso", "estorno", "devolução", "devolucao", "dinheiro de volta"),
     "The buyer wants their money back.", "Pay back on the day the return arrives."),
    ("support", "no reply", ("atendimento", "não responde", "nao responde", "sem resposta"),
     "Nobody answered the buyer.", "Show unanswered messages to a second person."),
)
OTHER = ("unclear", "no reason given", "The buyer is unhappy and does not say why.", "Ask the buyer.")

# Instruction sent with every batch to an external model.
INSTRUCTION = (
    "For each numbered Portuguese review return one JSON object, in order, with the fields pain_point (one of "
    + ", ".join(TEAMS)
    + "), subtype, sentiment (0 mild to 1 extreme), en_translation, key_phrase and suggestion. "
    "Answer with a JSON list only."
)

ANSWER_SCHEMA = (
    "array<struct<pain_point:string,subtype:string,sentiment:double,en_translation:string,key_phrase:string,suggestion:string>>"
)
_ITEM = ANSWER_SCHEMA[len("array<"):-1]


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tables(spark, data_dir).reviews.dropDuplicates()


def review_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct reviews carry a message or title, overall and for low and high scores."""
    r = distinct_reviews(spark, data_dir)
    msg, title, s = F.col("review_comment_message"), F.col("review_comment_title"), F.col("review_score")
    segs = F.filter(
        F.array(F.lit("all"), F.when(s <= 2, F.lit("low")), F.when(s >= 4, F.lit("high"))), lambda x: x.isNotNull()
    )
    e = r.select(has_text(msg).alias("_t"), has_text(title).alias("_ti"), F.length(msg).alias("_len"), F.explode(segs).alias("segment"))
    return e.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        (F.avg(F.col("_t").cast("double")) * 100).alias("text_pct"),
        (F.avg(F.col("_ti").cast("double")) * 100).alias("title_pct"),
        F.avg(F.when(F.col("_t"), F.col("_len").cast("double"))).alias("avg_text_chars"),
    )


def _one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the longer message wins, then the lexically smaller (a partial aggregation)."""
    rank = F.struct((-F.length("review_comment_message")).alias("l"), F.col("review_comment_message").alias("m"))
    payload = F.struct("review_score", "review_comment_title", "review_comment_message")
    return df.groupBy(*keys).agg(F.min_by(payload, rank).alias("_p")).select(*keys, "_p.*")


def review_samples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k low-score (<= 2) and k five-star reviews with a message, smallest (review_id, order_id) first."""
    r = distinct_reviews(spark, data_dir).filter(has_text("review_comment_message"))
    out = None
    for seg, cond in (("low", F.col("review_score") <= 2), ("high", F.col("review_score") == 5)):
        one = _one_per_key(r.filter(cond), ["review_id", "order_id"])
        part = one.orderBy("review_id", "order_id").limit(k).select(
            F.lit(seg).alias("segment"), "review_id", "order_id", "review_score", F.col("review_comment_message").alias("message")
        )
        out = part if out is None else out.unionByName(part)
    return out


def cap(text: Column, n: int = TEXT_CAP) -> Column:
    """White space squashed and trimmed, then the first n code points."""
    return F.substring(squash_ws(text), 1, n)


def low_score_frame(spark: SparkSession, data_dir: str, max_score: int = 2) -> DataFrame:
    """Low-score reviews with their whole message, white space squashed."""
    r = distinct_reviews(spark, data_dir).filter((F.col("review_score") <= max_score) & has_text("review_comment_message"))
    one = _one_per_key(r, ["review_id", "order_id"])
    title = cap(F.col("review_comment_title"))
    return one.select(
        "review_id", "order_id", "review_score",
        F.when(F.length(title) > 0, title).alias("title"),
        squash_ws("review_comment_message").alias("text"),
    )


def low_score_review_texts(spark: SparkSession, data_dir: str, max_score: int = 2) -> DataFrame:
    """Low-score reviews with a non-empty message, squashed and capped at 400 characters, one per (review, purchase)."""
    return low_score_frame(spark, data_dir, max_score).withColumn("text", cap(F.col("text")))


def numbered_reviews(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Selected reviews with a global position (by review_id, order_id), batch id and position in batch."""
    return number_batches(low_score_frame(spark, data_dir), size)


def number_batches(reviews: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut reviews into batches of `size` in the order of review_id, order_id."""
    return running_totals(reviews, ["review_id", "order_id"]).select(
        *reviews.columns,
        ((F.col("_pos") - 1) / size).cast("int").alias("batch_id"),
        (F.pmod(F.col("_pos") - 1, F.lit(size)) + 1).cast("int").alias("position"),
    )


def batches_of(numbered: DataFrame) -> DataFrame:
    """One prompt row per batch of numbered reviews; a prompt quotes each text up to the cap."""
    # A batch holds at most BATCH_SIZE rows, so each collected list is bounded.
    g = numbered.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("position", "review_id", "text"))).alias("_rows"))
    lines = F.transform("_rows", lambda x: F.concat(x["position"].cast("string"), F.lit(". "), cap(x["text"])))
    return g.select(
        "batch_id",
        F.size("_rows").alias("n_reviews"),
        F.transform("_rows", lambda x: x["review_id"]).alias("review_ids"),
        F.array_join(lines, "\n").alias("prompt"),
    )


def batches_frame(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    return batches_of(numbered_reviews(spark, data_dir, size))


def review_prompt_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of ten selected reviews with their ids in order and one numbered prompt text per batch."""
    return batches_frame(spark, data_dir)


# ------------------------------------------------------------------ annotators


def lexicon_annotation(text: Column, score: Column) -> Column:
    """Annotation struct of one review from the complaint lexicon (native expressions only)."""
    low = F.lower(text)
    pain = subtype = phrase = summary = fix = None
    for p, st, words, en, sug in LEXICON:
        hit = None
        for w in words:
            c = F.locate(w, low) > 0
            hit = c if hit is None else hit | c
        first = None
        for w in words:
            first = F.when(F.locate(w, low) > 0, F.lit(w)) if first is None else first.when(F.locate(w, low) > 0, F.lit(w))
        pain = F.when(hit, p) if pain is None else pain.when(hit, p)
        subtype = F.when(hit, st) if subtype is None else subtype.when(hit, st)
        phrase = F.when(hit, first) if phrase is None else phrase.when(hit, first)
        summary = F.when(hit, en) if summary is None else summary.when(hit, en)
        fix = F.when(hit, sug) if fix is None else fix.when(hit, sug)
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]", ""))
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}]", ""))
    shouting = F.when(letters > 0, upper / letters).otherwise(0.0)
    bangs = F.length(text) - F.length(F.regexp_replace(text, "!", ""))
    sentiment = F.least(F.lit(1.0), F.lit(0.4) + F.when(score <= 1, 0.2).otherwise(0.0) + F.lit(0.3) * shouting + F.least(bangs * 0.05, F.lit(0.1)))
    return F.struct(
        pain.otherwise(OTHER[0]).alias("pain_point"),
        subtype.otherwise(OTHER[1]).alias("subtype"),
        F.round(sentiment, 2).alias("sentiment"),
        summary.otherwise(OTHER[2]).alias("en_translation"),
        phrase.alias("key_phrase"),
        fix.otherwise(OTHER[3]).alias("suggestion"),
    )


def lexicon_answers(numbered: DataFrame) -> DataFrame:
    """Default annotator: one JSON answer per batch, built from the lexicon (no network)."""
    a = numbered.select("batch_id", "position", lexicon_annotation(F.col("text"), F.col("review_score")).alias("_a"))
    g = a.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("position", "_a"))).alias("_rows"))
    return g.select("batch_id", F.to_json(F.transform("_rows", lambda x: x["_a"])).alias("answer"), F.lit(1).alias("attempts"))


def model_annotator(
    client: Callable[[str, str], str], concurrency: int = 5, retries: int = 3, backoff: float = 1.0, wave: int = 500
):
    """Build an annotator that calls `client(instruction, prompt) -> answer text` for every batch.

    Calls run inside executor tasks (`mapInPandas`), at most `concurrency` at a
    time per task, each retried up to `retries` times with exponential back-off;
    a batch whose calls all fail gets an empty answer, turns into ERROR rows
    when parsed and is sent again by the next run. Spark re-runs a lost task. Answers are
    appended every `wave` batches, so a stopped run loses at most one wave of
    (paid, slow) calls.
    """

    def call(prompt: str) -> tuple[str, int]:
        for attempt in range(1, retries + 1):
            try:
                return client(INSTRUCTION, prompt), attempt
            except Exception:
                if attempt == retries:
                    return "", attempt
                time.sleep(backoff * 2 ** (attempt - 1))
        return "", retries

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for f in frames:
                results = list(pool.map(call, f["prompt"].tolist()))
                yield pd.DataFrame(
                    {"batch_id": f["batch_id"].astype("int32"), "answer": [r[0] for r in results], "attempts": [r[1] for r in results]}
                )

    def annotate(batches: DataFrame, numbered: DataFrame) -> DataFrame:
        return batches.select("batch_id", "prompt").mapInPandas(run, "batch_id int, answer string, attempts int")

    annotate.wave = wave
    return annotate


def default_annotator(batches: DataFrame, numbered: DataFrame) -> DataFrame:
    return lexicon_answers(numbered.join(batches.select("batch_id"), "batch_id", "left_semi"))


def text_key() -> Column:
    """Names a review by what annotators see of it, so equal reviews share an answer, whatever file they come from."""
    return F.sha2(F.concat_ws("|", "review_score", "text"), 256)


def usable(annotation: Column) -> Column:
    """True for an annotation that names one of the pain points."""
    return F.coalesce(annotation["pain_point"].isin(*TEAMS), F.lit(False))


def answers_by_text(answers: DataFrame) -> DataFrame:
    """Per text ever sent: key, `sends` (how often) and `annotation`, its usable answer from the fewest attempts, or null."""
    items = answers.select("attempts", parse_answer(F.col("answer")).alias("_list"), F.posexplode("text_keys").alias("_i", "key"))
    items = items.select("key", "attempts", F.get("_list", F.col("_i")).alias("_a"))
    best = F.min_by(F.when(usable(F.col("_a")), F.col("_a")), F.when(usable(F.col("_a")), F.struct("attempts", F.to_json("_a"))))
    return items.groupBy("key").agg(F.count("*").alias("sends"), best.alias("annotation"))


def annotate_batches(
    spark: SparkSession,
    data_dir: str,
    answers_dir: str | None = None,
    annotator=default_annotator,
    wave: int | None = None,
    max_waves: int | None = None,
    numbered: DataFrame | None = None,
    max_sends: int = 5,
) -> DataFrame:
    """Annotate every review without a usable answer, `wave` batches per append; returns the answer table.

    Answers are kept by the content of the reviews. A later run, also over new
    files, sends only texts that are new or whose calls failed; a text without a
    usable answer after `max_sends` runs is given up. The wave size defaults to
    the annotator's own (`annotator.wave`); an annotator without one, such as the
    lexicon, is cheap and deterministic and annotates all in one append, so the
    job count does not grow with the data.
    """
    path = answers_dir or f"{state_dir(spark)}/review_answers"
    wave = wave or getattr(annotator, "wave", None)
    reviews = (numbered if numbered is not None else numbered_reviews(spark, data_dir)).withColumn("key", text_key())
    first = 0
    try:
        stored = spark.read.parquet(path)
        first = (stored.agg(F.max("batch_id")).first()[0] or 0) + 1
        settled = answers_by_text(stored).filter(F.col("annotation").isNotNull() | (F.col("sends") >= max_sends))
        reviews = reviews.join(settled.select("key"), "key", "left_anti")
    except AnalysisException:  # nothing has been answered yet
        pass
    # Of equal reviews the first one is sent. Written before the first wave, because waves change the answer table.
    order = F.struct("review_id", "order_id")
    once = reviews.groupBy("key").agg(F.min_by(F.struct("review_id", "order_id", "review_score", "text"), order).alias("_r")).select("key", "_r.*")
    todo = materialize(number_batches(once).withColumn("batch_id", F.col("batch_id") + first))
    batches = batches_of(todo)
    keys = todo.groupBy("batch_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "key"))), lambda x: x["key"]).alias("text_keys"))
    last = todo.agg(F.max("batch_id")).first()[0]
    n_batches = 0 if last is None else last + 1 - first
    step, done = wave or max(n_batches, 1), 0
    while done * step < n_batches and (max_waves is None or done < max_waves):
        part = F.col("batch_id").between(first + done * step, first + (done + 1) * step - 1)
        answers = annotator(batches.filter(part), todo.filter(part)).select("batch_id", "answer", "attempts")
        answers.join(keys, "batch_id").write.mode("append").parquet(path)
        done += 1
    schema = "batch_id int, answer string, attempts int, text_keys array<string>"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no review has ever needed an answer
        return spark.createDataFrame([], schema)


def annotate_reviews_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate low-score review batches, appending each finished wave so a stopped run resumes."""
    return annotate_batches(spark, data_dir)


# ------------------------------------------------------------------ parsing


def parse_answer(answer: Column) -> Column:
    """Answer text -> array of annotation structs, or null when nothing can be read.

    Accepts a bare JSON list, a list inside a code fence or surrounded by prose,
    an object wrapping the list under "reviews" or "results", or a single object.
    """
    stripped = F.regexp_replace(F.regexp_replace(answer, r"(?s)^\s*```[a-zA-Z]*\s*", ""), r"(?s)\s*```\s*$", "")
    bracket = F.regexp_extract(stripped, r"(?s)(\[.*\])", 1)
    as_list = F.from_json(F.when(F.length(bracket) > 0, bracket), ANSWER_SCHEMA)
    wrapped = F.from_json(stripped, f"struct<reviews:{ANSWER_SCHEMA},results:{ANSWER_SCHEMA}>")
    single = F.from_json(F.regexp_extract(stripped, r"(?s)(\{.*\})", 1), _ITEM)
    one = F.when(single.isNotNull() & single["pain_point"].isNotNull(), F.array(single))
    return F.coalesce(wrapped["reviews"], wrapped["results"], F.when(F.length(bracket) > 0, as_list), one)


def parse_answers(numbered: DataFrame, answers: DataFrame) -> DataFrame:
    """One annotation row per selected review; missing answers give ERROR rows.

    Answers that list their texts are found by content, so it does not matter in
    which batch a review was sent. Others are joined by batch and position; a
    batch answered more than once is then parsed once: its answer from the
    fewest attempts, then the smallest text.
    """
    if "text_keys" in answers.columns:
        items = answers_by_text(answers).select("key", F.col("annotation").alias("_a"))
        j = numbered.withColumn("key", text_key()).join(items, "key", "left")
    else:
        attempts = F.coalesce(F.col("attempts"), F.lit(0)) if "attempts" in answers.columns else F.lit(0)
        once = answers.groupBy("batch_id").agg(F.min_by("answer", F.struct(attempts, F.col("answer"))).alias("answer"))
        items = once.select("batch_id", F.posexplode_outer(parse_answer(F.col("answer"))).alias("_i", "_a")).select(
            "batch_id", (F.col("_i") + 1).cast("int").alias("position"), "_a"
        )
        j = numbered.join(items, ["batch_id", "position"], "left")
    ok = usable(F.col("_a"))
    return j.select(
        "review_id", "order_id", "review_score", "batch_id", "position",
        F.when(ok, F.col("_a.pain_point")).otherwise(F.lit("ERROR")).alias("pain_point"),
        F.when(ok, F.col("_a.subtype")).alias("subtype"),
        F.when(ok, F.col("_a.sentiment")).alias("sentiment"),
        F.when(ok, F.col("_a.en_translation")).alias("en_translation"),
        F.when(ok, F.col("_a.key_phrase")).alias("key_phrase"),
        F.when(ok, F.col("_a.suggestion")).alias("suggestion"),
    )


def parse_annotation_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation rows per selected review from the batch answers; short or broken answers give ERROR rows."""
    numbered = numbered_reviews(spark, data_dir)
    answers = annotate_batches(spark, data_dir, numbered=numbered)
    return parse_answers(numbered, answers)


def pain_point_distribution(spark: SparkSession, data_dir: str, intense: float = 0.7) -> DataFrame:
    """Pain-point counts and shares overall, by subtype and by score, with mean sentiment and high-intensity share."""
    a = parse_annotation_answers(spark, data_dir)
    views = F.explode(
        F.array(
            F.struct(F.lit("pain_point").alias("view"), F.lit(None).cast("string").alias("detail")),
            F.struct(F.lit("subtype").alias("view"), F.col("subtype").alias("detail")),
            F.struct(F.lit("score").alias("view"), F.col("review_score").cast("string").alias("detail")),
        )
    ).alias("_v")
    e = a.select("pain_point", "sentiment", "review_score", views).select("pain_point", "sentiment", "review_score", "_v.*")
    g = e.groupBy("view", "pain_point", "detail").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("sentiment").alias("mean_sentiment"),
        pct(F.count_if(F.col("sentiment") >= intense), F.count(F.lit(1))).alias("high_intensity_pct"),
    )
    per_view = Window.partitionBy("view")  # a handful of rows per view
    return g.withColumn("pct", pct("n", F.sum("n").over(per_view)))


# Script classes of a review text, checked in this order (first match wins), as Java regular expressions.
SCRIPT_CLASSES = (
    ("cjk", r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"),
    ("cyrillic", r"\p{IsCyrillic}"),
    ("arabic", r"\p{IsArabic}"),
    ("other_script", r"[^\P{L}\p{IsLatin}]"),
    ("latin", r"\p{IsLatin}"),
)


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review month and script class: distinct review messages with text, their share of the month, emoji share.

    A tracked input-quality figure beside the purity scan: a month whose
    messages drift away from Latin script (or into symbols only) shows here
    before it reaches the text models. One partial aggregation by (month,
    class); texts without any letter are 'no_letters'.
    """
    r = distinct_reviews(spark, data_dir).filter(has_text("review_comment_message"))
    msg = F.col("review_comment_message")
    cls = None
    for name, pattern in SCRIPT_CLASSES:
        cls = F.when(msg.rlike(pattern), name) if cls is None else cls.when(msg.rlike(pattern), name)
    g = r.select(
        month_start("review_creation_date").alias("month"),
        cls.otherwise("no_letters").alias("script"),
        msg.rlike(r"\p{So}").alias("_emoji"),
    ).groupBy("month", "script").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_texts"),
        (F.avg(F.col("_emoji").cast("double")) * 100).alias("emoji_pct"),
    )
    # Bounded: at most six script classes per month.
    return g.withColumn("pct_of_month", pct("n_texts", F.sum("n_texts").over(Window.partitionBy("month"))))


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pain points ranked by count with share, cumulative share, mean sentiment and one sample; then a total row.

    The sample of each pain point is its first review in annotation order
    (batch, position). The total row (pain_point 'ALL', rank 0) counts every
    selected review, the ERROR rows and the mean sentiment of the valid ones.
    """
    a = parse_annotation_answers(spark, data_dir)
    valid = a.filter(F.col("pain_point") != "ERROR")
    sample = F.struct("review_id", "en_translation", "key_phrase", "suggestion")
    g = valid.groupBy("pain_point").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.min_by(sample, F.struct("batch_id", "position")).alias("_s"),
    )
    # At most one row per pain point, so the ranking windows hold a handful of rows.
    order = Window.orderBy(F.col("n").desc(), F.col("pain_point"))
    every = Window.partitionBy()
    ranked = g.select(
        "pain_point",
        F.row_number().over(order).alias("rank"),
        "n",
        pct("n", F.sum("n").over(every)).alias("pct"),
        pct(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.sum("n").over(every)).alias("cum_pct"),
        "mean_sentiment",
        F.lit(None).cast("bigint").alias("n_errors"),
        F.col("_s.review_id").alias("sample_review_id"),
        F.col("_s.en_translation").alias("sample_translation"),
        F.col("_s.key_phrase").alias("sample_key_phrase"),
        F.col("_s.suggestion").alias("sample_suggestion"),
    )
    total = a.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("pain_point") == "ERROR").cast("bigint").alias("n_errors"),
        F.avg(F.when(F.col("pain_point") != "ERROR", F.col("sentiment"))).alias("mean_sentiment"),
    ).select(
        F.lit("ALL").alias("pain_point"), F.lit(0).alias("rank"), "n",
        pct(F.col("n") - F.col("n_errors"), "n").alias("pct"), F.lit(None).cast("double").alias("cum_pct"),
        "mean_sentiment", "n_errors",
        *[F.lit(None).cast("string").alias(c) for c in ("sample_review_id", "sample_translation", "sample_key_phrase", "sample_suggestion")],
    )
    return total.unionByName(ranked)


def theme_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme (pain point) x subtype mix of the valid annotations: count, share, mean review score and sentiment."""
    valid = parse_annotation_answers(spark, data_dir).filter(F.col("pain_point") != "ERROR")
    g = valid.groupBy("pain_point", "subtype").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.avg("sentiment").alias("mean_sentiment"),
    )
    # One row per (theme, subtype): a bounded taxonomy, not the reviews.
    return g.withColumn("pct", pct("n", F.sum("n").over(Window.partitionBy())))


def strongest_complaints(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k valid annotations with the highest sentiment intensity (ties by review and purchase id)."""
    valid = parse_annotation_answers(spark, data_dir).filter(F.col("pain_point") != "ERROR")
    top = valid.orderBy(F.col("sentiment").desc(), "review_id", "order_id").limit(k)
    return top.select(
        "review_id", "order_id", "review_score", "pain_point", "subtype", "sentiment", "en_translation", "key_phrase", "suggestion"
    )


_REV_CTE = """
WITH r AS (SELECT DISTINCT * FROM purchase_reviews),
t AS (
  SELECT *,
         coalesce(length(regexp_replace(review_comment_message, '^\\s+|\\s+$', '', 'g')) > 0, false) AS has_t,
         coalesce(length(regexp_replace(review_comment_title, '^\\s+|\\s+$', '', 'g')) > 0, false) AS has_ti
  FROM r
)
"""

REVIEW_TEXT_COVERAGE_SQL = _REV_CTE + """
, seg AS (
  SELECT 'all' AS segment, * FROM t
  UNION ALL SELECT 'low', * FROM t WHERE review_score <= 2
  UNION ALL SELECT 'high', * FROM t WHERE review_score >= 4
)
SELECT segment, count(*) AS n_reviews, 100.0 * avg(CAST(has_t AS DOUBLE)) AS text_pct,
       100.0 * avg(CAST(has_ti AS DOUBLE)) AS title_pct,
       avg(CASE WHEN has_t THEN CAST(length(review_comment_message) AS DOUBLE) END) AS avg_text_chars
FROM seg GROUP BY segment
"""

REVIEW_SAMPLES_SQL = _REV_CTE + """
, one AS (
  SELECT review_id, order_id, review_score, review_comment_message AS message,
         row_number() OVER (PARTITION BY review_id, order_id, review_score <= 2, review_score = 5
                            ORDER BY length(review_comment_message) DESC, review_comment_message) AS rn
  FROM t WHERE has_t
), low AS (
  SELECT 'low' AS segment, review_id, order_id, review_score, message FROM one
  WHERE rn = 1 AND review_score <= 2 ORDER BY review_id, order_id LIMIT 5
), high AS (
  SELECT 'high' AS segment, review_id, order_id, review_score, message FROM one
  WHERE rn = 1 AND review_score = 5 ORDER BY review_id, order_id LIMIT 5
)
SELECT * FROM low UNION ALL SELECT * FROM high
"""

LOW_SCORE_REVIEW_TEXTS_SQL = _REV_CTE + """
, one AS (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                               ORDER BY length(review_comment_message) DESC, review_comment_message) AS rn
  FROM t WHERE has_t AND review_score <= 2
)
SELECT review_id, order_id, review_score,
       CASE WHEN length(substr(trim(regexp_replace(review_comment_title, '\\s+', ' ', 'g')), 1, 400)) > 0
            THEN substr(trim(regexp_replace(review_comment_title, '\\s+', ' ', 'g')), 1, 400) END AS title,
       substr(trim(regexp_replace(review_comment_message, '\\s+', ' ', 'g')), 1, 400) AS text
FROM one WHERE rn = 1
"""

REVIEW_LANGUAGE_MIX_SQL = _REV_CTE + """
, c AS (
  SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month,
         CASE WHEN regexp_matches(review_comment_message, '[\\p{Han}\\p{Hiragana}\\p{Katakana}\\p{Hangul}]') THEN 'cjk'
              WHEN regexp_matches(review_comment_message, '\\p{Cyrillic}') THEN 'cyrillic'
              WHEN regexp_matches(review_comment_message, '\\p{Arabic}') THEN 'arabic'
              WHEN regexp_matches(review_comment_message, '[^\\P{L}\\p{Latin}]') THEN 'other_script'
              WHEN regexp_matches(review_comment_message, '\\p{Latin}') THEN 'latin'
              ELSE 'no_letters' END AS script,
         regexp_matches(review_comment_message, '\\p{So}') AS emoji
  FROM t WHERE has_t
)
SELECT month, script, count(*) AS n_texts, 100.0 * avg(CAST(emoji AS DOUBLE)) AS emoji_pct,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS pct_of_month
FROM c GROUP BY 1, 2
"""
