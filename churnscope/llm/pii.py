"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Four kinds are certain once their pattern and checks hold: e-mail addresses,
IPv4 addresses, payment cards (Luhn) and international phone numbers. Further
kinds look like ordinary numbers or codes, so their pattern alone is not
enough: bank accounts need a valid mod-97 checksum, and phone numbers without a
country code and national identity numbers need a word such as "phone" or
"social security" close by.

Span positions count code points, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 48
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    """Luhn checksum of payment card numbers."""
    doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Checksum of international bank account numbers: letters count from 10 on, the remainder must be 1."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def digits_of(span: str) -> str:
    return "".join(c for c in span if c in "0123456789")


@dataclass(frozen=True)
class Rule:
    """A kind of personal data. `score` is the confidence of a confirmed span, `near` the words that add to it."""

    kind: str
    pattern: re.Pattern[str]
    confirm: Callable[[str], bool]
    score: float
    near: re.Pattern[str] | None = None
    bonus: float = 0.0


# A start inside a run of digits can match only if the run's own start does, so
# looking behind and possessive repeats save time without changing any match.
RULES = (
    Rule("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split(".")), 1.0),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), lambda s: 13 <= len(d := digits_of(s)) <= 19 and luhn(d), 1.0),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 9 <= len(digits_of(s)) <= 15, 1.0),
    Rule(
        "iban",
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        lambda s: mod97(s.replace(" ", "")),
        0.9,
    ),
    Rule(
        "national_id",
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
        0.3,
        re.compile(r"\b(?:ssn|social security|identity number|national id)\b", re.IGNORECASE),
        0.4,
    ),
    Rule(
        "local_phone",
        re.compile(r"(?<![0-9+().-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9-])"),
        lambda s: 7 <= len(digits_of(s)) <= 11,
        0.2,
        re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|teléfono|téléphone)\b", re.IGNORECASE),
        0.4,
    ),
)

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their "@": the local part reaches back to the last match or other character."""
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < found.start():
            yield start, (last := found.end())


def borders(spans: list[tuple[int, int]]) -> list[int]:
    """Start, end, start, end, ... of the merged spans."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def overlaps(merged: list[int], start: int, end: int) -> bool:
    at = bisect_right(merged, start)
    return at % 2 == 1 or (at < len(merged) and merged[at] < end)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All accepted spans (kind, start, end, score) of one text, by kind as in RULES after e-mail, then by start.

    A span of a kind that needs context is left out where it overlaps one of
    the certain kinds.
    """
    if not text:
        return []
    spans = [("email", start, end, 1.0) for start, end in emails(text)]
    for rule in RULES:
        taken = borders([(s, e) for _, s, e, score in spans if score == 1.0] if rule.score < 1.0 else [])
        for found in rule.pattern.finditer(text):
            start, end = found.span()
            if not rule.confirm(found[0]) or overlaps(taken, start, end):
                continue
            score = rule.score
            if rule.near and rule.near.search(text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS]):
                score += rule.bonus
            if score >= THRESHOLD:
                spans.append((rule.kind, start, end, score))
    return spans


def mask(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `pii_spans` and `masked`, the text without its personal data.

    A null text has no spans and stays null; an empty text has none. Existing
    columns of these names are replaced.
    """
    kept = docs.drop("pii_spans", "masked")
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = part.column(text).to_pylist()
                spans = [find_spans(t) for t in texts]
                rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in found] for found in spans]
                masked = pa.array([mask(t, s) for t, s in zip(texts, spans)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(rows, span_type), masked], names=[*part.schema.names, "pii_spans", "masked"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, pii_spans {SPANS}, masked string")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): counts of the four certain kinds, a digest of their spans, and all spans as text."""
    found = scan(docs.select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"),
        written(F.col("pii_spans")).alias("spans"),
    )
