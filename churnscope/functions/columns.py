"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from `start` to `end`, truncated toward zero (null if either is null)."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def hours_as_days(start: str | Column, end: str | Column) -> Column:
    """Truncated hours from `start` to `end` divided by 24, as a double."""
    return whole_hours(start, end).cast("double") / F.lit(24.0)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days between the dates of two timestamps (not elapsed 24 h periods)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_start(ts: str | Column) -> Column:
    """First day of the month of `ts`, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def months_between_starts(a: str | Column, b: str | Column) -> Column:
    """Whole calendar months from month `a` to month `b` (both month starts)."""
    a, b = col(a), col(b)
    return ((F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))).cast("int")


def strip_bom(s: str | Column) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col(s), "^" + BOM, "")


def has_text(s: str | Column) -> Column:
    """True when the text is not null and not empty after trimming white space."""
    c = col(s)
    return c.isNotNull() & (F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) > 0)


def squash_ws(s: str | Column) -> Column:
    """Collapse runs of white space (CR/LF and tabs included) to one space and trim."""
    return F.trim(F.regexp_replace(col(s), r"\s+", " "))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def flag(pred: Column) -> Column:
    """Boolean predicate as 0/1 int, null counted as 0."""
    return F.coalesce(pred, F.lit(False)).cast("int")


def rate(pred: Column) -> Column:
    """Share of rows where `pred` holds (null rows count as not holding), as a double."""
    return F.avg(F.coalesce(pred, F.lit(False)).cast("double"))


def cut_right_closed(x: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed interval labels: (-inf, e0] -> labels[0], (e0, e1] -> labels[1], ..., (e_last, inf) -> labels[-1]."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = col(x)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c <= F.lit(edge), label) if expr is None else expr.when(c <= F.lit(edge), label)
    return expr.when(c.isNotNull(), labels[-1])


def delivery_status(delay_hours: str | Column) -> Column:
    """'Late' when delivered after the estimate (>= 1 whole hour), 'OnTime' within the hour, 'Early' before; null when undelivered."""
    h = col(delay_hours)
    return F.when(h > 0, "Late").when(h == 0, "OnTime").when(h < 0, "Early")
