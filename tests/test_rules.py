"""Single-value cases of the address, date and counter rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailpulse.functions import clean_email, counter_value, is_valid_email, parse_text_day
from mailpulse.operators import metrics

VALID = ["a@b.co", "a..b@example.com", ".a@-x..com", "info@example.com", "o'neil+x@mail.example.org",
         "UPPER@EXAMPLE.COM"]
# Made-up malformed addresses.
INVALID = ["a@b.c", "a@b.c0m", "a@@example.com", "a b@example.com", "josé@example.com",
           "a@example.com.", "a@example.com;b@example.com", "a@example.com,", "​a@example.com",
           "﻿a@example.com", "a@example.com\n", "N/A", "-", "sin correo"]


@pytest.mark.parametrize("text,ok", [(v, True) for v in VALID] + [(v, False) for v in INVALID])
def test_format(spark, text, ok):
    row = spark.createDataFrame([(text,)], "e string").select(is_valid_email(F.col("e"))).first()
    assert row[0] is ok


def test_trim_keeps_inner_and_invisible_characters(spark):
    df = spark.createDataFrame(
        [("\t a@b.co　",), ("   ",), (None,), ("​a@b.co",), ("a b@c.de\r\n",)], "e string"
    )
    got = [r[0] for r in df.select(clean_email(F.col("e"))).collect()]
    assert got == ["a@b.co", "", None, "​a@b.co", "a b@c.de"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2025-09-01 10:00:00", dt.date(2025, 9, 1)),
        ("2025-09-01T23:00:00-05:00", dt.date(2025, 9, 1)),
        ("2024-09-03T01:40:00Z", dt.date(2024, 9, 3)),
        (" 2024-08-22 02:11:34 ", dt.date(2024, 8, 22)),
        ("2025-09-17 14:12:22.000000", dt.date(2025, 9, 17)),
        ("2025-03-13", dt.date(2025, 3, 13)),
        ("0000-00-00 00:00:00", None),
        ("0000-01-01", None),
        ("2025-02-30", None),
        ("2025-13-01", None),
        ("01/09/2025", None),
        ("20/12/2024 00:05", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_text_day(spark, text, day):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_text_day(F.col("t"))).first()[0] == day


@pytest.mark.parametrize(
    "text,value",
    [("3", 3.0), ("2.0", 2.0), (" 4 ", 4.0), ("0", 0.0), ("1.5", 1.5), (None, 0.0), ("", 0.0),
     ("n/a", 0.0), ("-", 0.0), ("NaN", 0.0), ("Infinity", 0.0)],
)
def test_counter(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(counter_value(F.col("t"))).first()[0] == value


def test_text_days_need_a_real_clock_and_ignore_any_surrounding_space(spark):
    texts = ["\t2025-03-01\u00a0", "2025-03-01 23:59:59", "2025-03-01 25:99:99", "2025-03-01T12:60:00Z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d is not None for r in df.select("i", parse_text_day(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == [True, True, False, False]


def test_dimension_counts_lower_a_final_sigma_like_any_other(spark):
    row = ("ΝΙΚΟΣ@x.gr", "a", "d", "c", "l", dt.datetime(2025, 1, 1), "1", "0")
    df = spark.createDataFrame(
        [row],
        "Email string, agency string, Destination string, condactivacion string, Localizador string, "
        "Fecha_de_creacion timestamp_ntz, opens string, clicks string",
    )
    assert metrics.occurrences_by_dimension(df).first().email == "νικοσ@x.gr"
