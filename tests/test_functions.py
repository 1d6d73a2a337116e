"""Edge cases of the column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custodia import functions as cf


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_floor_and_key_ignore_session_time_zone(spark):
    value = dt.datetime(2024, 3, 10, 2, 30, 45)
    results = []
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        df = spark.createDataFrame([("p1", "A", value)], "u string, f string, t timestamp_ntz")
        floored = cf.floor_to_minute("t")
        row = df.select(floored.alias("fl"), cf.surrogate_key("u", "f", cf.minute_text(floored)).alias("k")).first()
        results.append((row["fl"], row["k"]))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
    assert results[0][0] == dt.datetime(2024, 3, 10, 2, 30)


def test_surrogate_key_is_null_with_a_null_part(spark):
    df = spark.createDataFrame([("p1", None)], "u string, f string")
    assert df.select(cf.surrogate_key("u", "f").alias("k")).first()["k"] is None


@pytest.mark.parametrize("text,keep,expected", [
    ("CODE 212(a)(6)(A)", False, "code 212(a)(6)(a)"),
    ("CODE 212(a)(6)(A)", True, "code 212(a)(6)(A)"),
    (None, True, None),
])
def test_lowercase_charge(spark, text, keep, expected):
    assert one(spark, cf.lowercase_text("c", keep), text, "c string") == expected


@pytest.mark.parametrize("text,expected", [
    ("Roman  Catholic", "roman catholic"),
    ("Roman  Catholic", "roman catholic"),
    ("Unknown", None),
    ("Sunni", None),
    (" Baptist", " baptist"),
])
def test_religion_normalization(spark, text, expected):
    expr = cf.null_if_matches(cf.normalize_whitespace_lower("c"), cf.UNKNOWN_RELIGION_PATTERN)
    assert one(spark, expr, text, "c string") == expected


@pytest.mark.parametrize("text,expected", [("YES", True), ("yes", False), (None, False)])
def test_yes_no_flag(spark, text, expected):
    assert one(spark, cf.yes_no_flag("c"), text, "c string") is expected


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)], "a double, b double, c double, d double")
    rows = df.select(cf.haversine_km("a", "b", "c", "d").alias("km")).collect()
    assert rows[0]["km"] == pytest.approx(20015.086796, abs=1e-5)
    assert rows[1]["km"] is None


def test_blank_to_null_keeps_spaces(spark):
    df = spark.createDataFrame([("", " ")], "a string, b string")
    row = cf.blank_to_null(df).first()
    assert row["a"] is None and row["b"] == " "


def test_date_key(spark):
    assert one(spark, cf.date_key("d"), dt.date(2024, 1, 9), "d date") == 20240109


def test_unusable_columns_are_dropped(spark):
    from custodia.operators.stints import drop_unusable_columns

    # Invented rows: one wholly redacted column, one partly redacted column.
    df = spark.createDataFrame(
        [("p1", "(b)(6)", "(b)(6)", 1.0, "x", "Male"), ("p2", None, "ok", None, "y", None), ("p3", "b(7)", None, 2.0, "z", None)],
        "unique_identifier string, case_file_number string, note string, bond_posted_amount double, "
        "eid_subject_id string, gender string",
    )
    assert drop_unusable_columns(df).columns == ["unique_identifier", "note", "gender"]
    empty = df.limit(0)
    assert drop_unusable_columns(empty).columns == ["unique_identifier", "case_file_number", "note", "gender"]
