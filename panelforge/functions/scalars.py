"""Column expressions. Every function returns a ``Column`` built from Spark
built-ins, so it stays inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text -> DATE. Text that does not parse raises an error naming it
    (``to_date`` under ANSI mode), instead of turning into NULL."""
    c = col_of(c)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit("unparseable date text: '"), c, F.lit("'"))).cast("date"),
        )
    )


def parse_date_lenient(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text -> DATE, NULL where the text does not parse."""
    return F.try_to_date(col_of(c), fmt)


def to_double(c: str | Column) -> Column:
    """Any value -> DOUBLE; text that is not a number (such as ``'<31'``)
    and NaN become NULL."""
    d = col_of(c).try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def iso_weekday(c: str | Column) -> Column:
    """Monday 1 to Sunday 7 (``weekday`` counts Monday as 0)."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def calendar_columns(date: str | Column) -> dict[str, Column]:
    """Calendar year, ISO week, month, day of month, ISO weekday and quarter."""
    d = col_of(date)
    return {
        "year": F.year(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "weekday": iso_weekday(d),
        "quarter": F.quarter(d).cast("int"),
    }


def bin_values(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Labelled bands, right-closed, the first band also holding its lower
    edge; NULL or a value outside the edges gives NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = col_of(c)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    expr = expr.when((v >= edges[0]) & (v <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((v > lo) & (v <= hi), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def extract_title(name: str | Column) -> Column:
    """First white-space-separated token containing '.', minus its last
    character; NULL when no token has a '.'."""
    found = F.regexp_extract_all(col_of(name), F.lit(r"(?:^|\s)(?=[^\s]*\.)([^\s]*)[^\s]"), F.lit(1))
    return F.get(found, F.lit(0))


def leading_code(c: str | Column, missing: str = "n") -> Column:
    """First character of a code; NULL becomes ``missing``."""
    return F.coalesce(F.substring(col_of(c), 1, 1), F.lit(missing))


def recode(c: str | Column, mapping: Mapping) -> Column:
    """Replace mapped values in one pass; unmapped values pass through."""
    if not mapping:
        return col_of(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(c)), col_of(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
