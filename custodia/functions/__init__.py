"""Column functions: scalar expressions that run inside whole-stage codegen."""

from custodia.functions.scalars import (
    CHARGE_TOKENS,
    EARTH_RADIUS_KM,
    REDACTION_PATTERN,
    UNKNOWN_RELIGION_PATTERN,
    WHITESPACE_RUN,
    any_true,
    blank_to_null,
    date_key,
    floor_to_minute,
    haversine_km,
    is_redacted,
    lowercase_text,
    minute_text,
    month_start,
    normalize_whitespace_lower,
    null_if_equals,
    null_if_matches,
    string_columns,
    surrogate_key,
    timestamp_columns,
    varies,
    week_start,
    yes_no_flag,
)

__all__ = [
    "CHARGE_TOKENS",
    "EARTH_RADIUS_KM",
    "REDACTION_PATTERN",
    "UNKNOWN_RELIGION_PATTERN",
    "WHITESPACE_RUN",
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
