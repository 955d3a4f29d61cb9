import hashlib
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gatehouse.functions import clean, clock
from gatehouse.functions.names import clean_key, name_problem, reserved_renamed
from gatehouse.operators import shaping


def one(spark, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl)


@pytest.mark.parametrize("text,want", [("$1,234.50", "1234.50"), ("-$5.00", "-5.00"), (None, None), ("", None),
                                       ("abc", None), ("1234.5", "1234.50")])
def test_parse_money(spark, text, want):
    got = one(spark, text).select(clean.parse_money("v")).first()[0]
    assert (None if got is None else str(got)) == want


@pytest.mark.parametrize("text,want", [("2024-02-14T19:00:00.123-05:00", datetime(2024, 2, 14, 19)),
                                       ("2024-01-05", datetime(2024, 1, 5)), ("junk", None), (None, None)])
def test_cut_timestamp(spark, text, want):
    assert one(spark, text).select(clean.cut_timestamp("v")).first()[0] == want


@pytest.mark.parametrize("text,want", [("1899-12-31", None), ("1990-02-30", None), ("1900-01-01", "1900-01-01"),
                                       ("1990-1-5", "1990-1-5"), ("05/14/1988", None), ("0001-01-01", None),
                                       ("", None), (None, None)])
def test_sanitize_birth_date(spark, text, want):
    assert one(spark, text).select(clean.sanitize_birth_date("v")).first()[0] == want


@pytest.mark.parametrize("text,want", [("007", "007"), ("12A", "999"), ("-1", "999"), ("", "999"), (None, "999"),
                                       ("4.0", "999"), ("٣", "999"), ("12\n", "999")])
def test_digits_or_sentinel(spark, text, want):
    assert one(spark, text).select(clean.digits_or_sentinel("v")).first()[0] == want


def test_http_date_to_new_york(spark):
    got = one(spark, "Tue, 05 Mar 2024 19:00:00 GMT").select(clock.http_date_wall_clock("v")).first()[0]
    assert got == datetime(2024, 3, 5, 14, 0)
    assert one(spark, "garbage").select(clock.http_date_wall_clock("v")).first()[0] is None


def test_key_rules():
    assert [clean_key(k) for k in ["_id", "__x", '"a"', '_"b"']] == ["id", "_x", "a", '"b"']
    assert name_problem("Order") == "reserved" and name_problem("first name") == "whitespace"
    assert reserved_renamed("Order") == "Order_column" and reserved_renamed("fan") == "fan"


def test_blank_to_null_modes(spark):
    df = spark.createDataFrame([("",), (" ",), ("a",)], "v string")
    assert [r[0] for r in df.select(clean.blank_to_null("v")).collect()] == [None, " ", "a"]
    assert [r[0] for r in df.select(clean.blank_to_null("v", whitespace=True)).collect()] == [None, None, "a"]


def test_format_mark_and_hash(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 2, 3, 4, 5, 6), datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc), None, "A b")],
        "n timestamp_ntz, z timestamp, s string, t string")
    iso = shaping.format_timestamps(df).first()
    assert iso["n"] == "2024-01-02T03:04:05.000006" and iso["z"] == "2024-01-02T03:04:05.000000+0000"
    us = shaping.format_timestamps(df, style="us").first()
    assert us["n"] == "01/02/2024, 03:04 AM"
    marked = shaping.mark_nulls(shaping.format_timestamps(df)).first()
    assert marked["s"] == "#N/A"
    hashed = shaping.hash_columns(df, ["t", "s"]).first()
    assert hashed["t"] == hashlib.sha256("A b".encode()).hexdigest() and hashed["s"] is None
    with pytest.raises(TypeError):
        shaping.hash_columns(df, ["n"])


def test_stamp_and_nest(spark):
    run = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, "a", None, "p")], "id int, rep_name string, rep_email string, rep_phone string")
    st = shaping.stamp_processed_date(df, run, zone="America/New_York").first()["processed_date"]
    assert st == datetime(2025, 7, 1, 8, 0)
    nested = shaping.nest_fields(df, {"fullName": "rep_name", "emailAddress": "rep_email",
                                      "phoneNumber": "rep_phone"}, "rep")
    assert nested.columns == ["id", "rep"] and nested.first()["rep"].asDict() == {
        "fullName": "a", "emailAddress": None, "phoneNumber": "p"}
