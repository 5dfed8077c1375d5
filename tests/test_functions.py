"""Cleaning, calendar and measure expressions on hand-written rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import calendar as cal
from tessera.functions import cleaning as cl
from tessera.functions import measures as ms


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_missing_text(spark):
    assert _one_col(spark, ["", "N/A", "n/a", None, " x "], cl.null_if_missing) == [None, None, "n/a", None, " x "]


def test_leading_date(spark):
    values = ["3/4/2021", "25/12/2021", "2021-2-3", "2021-02-03 10:00", "0000-00-00", "2/30/2021", "20210203",
              "1/5/25", "", None, "12/31/2024 11:59 PM", "13/13/2020"]
    want = [dt.date(2021, 3, 4), dt.date(2021, 12, 25), dt.date(2021, 2, 3), dt.date(2021, 2, 3), None, None, None,
            None, None, None, dt.date(2024, 12, 31), None]
    assert _one_col(spark, values, cl.parse_leading_date) == want


def test_party_size_and_wait(spark):
    assert _one_col(spark, ["99", None, "4", "0", "", "2.5"], cl.party_size) == [1, 1, 4, 0, 1, 2]
    assert _one_col(spark, ["-3", None, "7", "", "x"], cl.wait_minutes) == [0, 0, 7, 0, 0]


def test_party_gender(spark):
    values = ["mm", "fff", "mfmf", "mu", "uu", "MF", None, ""]
    want = ["all_male", "all_female", "mixed", "all_male", "unknown", "unknown", "unknown", "unknown"]
    assert _one_col(spark, values, cl.party_gender) == want


def test_flags_and_codes(spark):
    assert _one_col(spark, ["TRUE", "1", " true ", "0", "FALSE", None, "yes"], cl.truthy_flag) == [
        True, True, True, False, False, False, False]
    assert _one_col(spark, ["Yes", "YES", "no", None, "y"], cl.yes_flag) == [True, True, False, False, False]
    meals = _one_col(spark, ["Brunch", "lunch", "Lunch", None, "Take-Out"],
                     lambda c: cl.encode_label(c, cl.MEAL_CODES, cl.MEAL_DEFAULT))
    assert meals == [4, 4, 2, 4, 4]
    pays = _one_col(spark, ["Voucher", "Cash", "Mobile Payment", "credit card"],
                    lambda c: cl.encode_label(c, cl.PAYMENT_CODES, cl.PAYMENT_DEFAULT))
    assert pays == [2, 2, 1, 2]


def test_cents_round_half_up(spark):
    got = _one_col(spark, ["2.675", "1.005", "-1.005", "12.3", "abc", "", "99999999.999"], cl.to_cents)
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("-1.01"), Decimal("12.30"), None, None, None]


def test_minutes_truncate(spark):
    assert _one_col(spark, ["12.7", "-12.7", "3", "NA2", None], cl.truncated_int) == [12, -12, 3, None, None]


def test_monday_week(spark):
    days = [dt.date(2019, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 6)]
    assert _one_col(spark, days, cal.monday_week, "date") == [0, 0, 1, 53, 1]


@pytest.mark.parametrize("num,den,places,want", [
    (1, 8, 2, 0.13), (1, 3, 4, 0.3333), (-1, 8, 2, -0.13), (5, 0, 2, None), (2088180, 3600, 2, 580.05),
    (837360, 401 * 3600, 4, 0.5800),
])
def test_ratio_half_up(spark, num, den, places, want):
    df = spark.range(1).select(ms.ratio_half_up(F.lit(num), F.lit(den), places).alias("r"))
    assert df.first().r == want


def test_whole_number_text(spark):
    got = _one_col(spark, [12345.99, 980.0, -1234.5, None], ms.whole_number_text, "double")
    assert got == ["12,345", "980", "-1,234", None]
