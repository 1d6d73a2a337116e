"""Scalar column expressions used by the cleaning and panel jobs.

All of them are built from Spark's own functions, so they are evaluated in
the JVM with whole-stage codegen; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Redaction marks of the source extracts: '(b)', '(B)', 'b(<digit>)' and
# 'B(<digit>)', matched anywhere in a value.
REDACTION_PATTERN = r"\(b\)|\(B\)|b\([0-9]\)|B\([0-9]\)"

# Fragments that mark a religion value as unknown, matched anywhere and
# case-insensitively.
UNKNOWN_RELIGION_PATTERN = r"(?i)(un|not|none|relig|known)"

# Two or more white-space characters; (?U) makes \s cover Unicode spaces.
WHITESPACE_RUN = r"(?U)\s{2,}"

# Tokens of a charge text: a parenthesized code, a run of other characters,
# or a lone parenthesis.
CHARGE_TOKENS = r"\([^()]*\)|[^()]+|[()]"

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def timestamp_columns(df: DataFrame) -> list[str]:
    kinds = (T.TimestampType, T.TimestampNTZType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def blank_to_null(df: DataFrame, *untouched: str) -> DataFrame:
    """Turn the empty string into null in every string column but the untouched ones; no trimming."""
    text = set(string_columns(df)) - set(untouched)
    return df.select(
        *[
            F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
            for c in df.columns
        ]
    )


def floor_to_minute(c: str | Column) -> Column:
    """Floor a timestamp to the whole minute, keeping its type.

    Subtracting the seconds (with their fraction) keeps wall-clock values
    unchanged by the session time zone, unlike date_trunc.
    """
    c = col(c)
    return c - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), c)
    )


def minute_text(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' text of a minute-floored timestamp."""
    return F.concat(col(c).cast("string"), F.lit(".000"))


def surrogate_key(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of the parts joined by '_'; null if any part is."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(col(p).cast("string"))
    return F.sha2(F.concat(*pieces), 256)


def lowercase_text(c: str | Column, keep_parenthesized: bool = False) -> Column:
    """Lowercase a text; optionally keep parenthesized codes as written."""
    c = col(c)
    if not keep_parenthesized:
        return F.lower(c)
    tokens = F.regexp_extract_all(c, F.lit(CHARGE_TOKENS), 0)
    kept = F.transform(
        tokens,
        lambda t: F.when(t.startswith("(") & t.endswith(")") & (F.length(t) > 1), t)
        .otherwise(F.lower(t)),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(kept, ""))


def normalize_whitespace_lower(c: str | Column) -> Column:
    """Lowercase and collapse each run of two or more spaces into one; no trim."""
    return F.regexp_replace(F.lower(col(c)), WHITESPACE_RUN, " ")


def null_if_matches(c: str | Column, pattern: str) -> Column:
    """Null when the value contains a match of the pattern."""
    c = col(c)
    return F.when(~c.rlike(pattern), c)


def null_if_equals(c: str | Column, value: str) -> Column:
    return F.nullif(col(c), F.lit(value))


def yes_no_flag(c: str | Column, yes: str = "YES") -> Column:
    """True only for exactly 'YES'; anything else, null included, is false."""
    return col(c).eqNullSafe(F.lit(yes))


def is_redacted(c: str | Column) -> Column:
    """Whether the value contains a redaction mark (REDACTION_PATTERN).

    Plain substring tests decide most values; the regular expression runs
    only on values holding 'b(' or 'B('.
    """
    c = col(c)
    return (
        c.contains("(b)")
        | c.contains("(B)")
        | ((c.contains("b(") | c.contains("B(")) & c.rlike(r"[bB]\([0-9]\)"))
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push a just above 1, where asin is undefined.
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def date_key(c: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """Monday of the week of a date."""
    return F.date_trunc("week", col(c)).cast("date")


def varies(c: str | Column, window) -> Column:
    """More than one distinct value in the window, counting null as a value."""
    s = F.struct(col(c).alias("v"))
    return F.min(s).over(window) != F.max(s).over(window)


def any_true(cond: Column, window) -> Column:
    """Whether the condition holds on any row of the window; null counts false."""
    return F.max(F.coalesce(cond, F.lit(False))).over(window)


__all__ = [
    "REDACTION_PATTERN",
    "UNKNOWN_RELIGION_PATTERN",
    "WHITESPACE_RUN",
    "CHARGE_TOKENS",
    "EARTH_RADIUS_KM",
    "any_true",
    "blank_to_null",
    "date_key",
    "floor_to_minute",
    "haversine_km",
    "is_redacted",
    "lowercase_text",
    "minute_text",
    "month_start",
    "normalize_whitespace_lower",
    "null_if_equals",
    "null_if_matches",
    "string_columns",
    "surrogate_key",
    "timestamp_columns",
    "varies",
    "week_start",
    "yes_no_flag",
]
