"""Cleaning of raw fact values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kaiji.functions.columns import (
    DASHES_AND_HYPHEN,
    clean_date,
    clean_number,
    null_placeholders,
    security_code,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    got = _one(spark, ["1,200,000", "0.1234", "－", "１２", "12.5", "-12.5", None, "abc", "1e3", " 12"], clean_number)
    assert got == [Decimal("1200000"), Decimal("0"), None, None, Decimal("13"), Decimal("-13"), None, None, None, None]


def test_ratio_rounds_half_up_and_overflows_to_null(spark):
    got = _one(spark, ["0.123455", "1234.5", ".5"], lambda c: clean_number(c, "decimal(8,5)"))
    assert got == [Decimal("0.12346"), None, Decimal("0.50000")]


def test_bigint_rounds_through_decimal(spark):
    assert _one(spark, ["12.0", "7.5", "99999999999999999999"], lambda c: clean_number(c, "bigint")) == [12, 8, None]


def test_dates(spark):
    got = _one(spark, ["2025-06-20", "2025/6/5", "2025/06/20", "2025-02-30", "1984年3月8日生", "－", "2025-6-5"], clean_date)
    assert got == [dt.date(2025, 6, 20), dt.date(2025, 6, 5), dt.date(2025, 6, 20), None, None, None, None]


def test_security_code(spark):
    assert _one(spark, ["10010.0", "130A0", "1001", "  64670", None], security_code) == ["10010", "130A0", "1001", "64670", None]


def test_placeholders_keep_other_values_unstripped(spark):
    got = _one(spark, ["－", " - ", "　－", " x ", None], lambda c: null_placeholders(c, DASHES_AND_HYPHEN))
    assert got == [None, None, None, " x ", None]
