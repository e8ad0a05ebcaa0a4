"""Column functions: exact rounding, durations, text joins and decoding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from marthouse.functions.rounding import half_even_quotient
from marthouse.functions.text import decode_utf8, join_array
from marthouse.functions.time import hour_start, micros_between


@pytest.mark.parametrize("total,count", [(5, 2), (7, 2), (-5, 2), (-7, 2), (10, 4), (1, 3), (2, 3),
                                         (0, 5), (1099741 + 572, 2), (10**17 + 1, 2), (10**17 + 3, 2)])
def test_half_even_quotient_matches_decimal_rounding(spark, total, count):
    got = spark.range(1).select(half_even_quotient(F.lit(str(total)).cast("decimal(38,0)"), F.lit(count))).first()[0]
    want = int((Decimal(total) / Decimal(count)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    assert got == want


def test_join_array_and_decoding(spark):
    # Made-up values: markup, commas, an empty list and invalid UTF-8 bytes.
    df = spark.createDataFrame([(["<b>a</b>", "b, c"], bytearray(b"ok")), ([], bytearray(b"\xffx")),
                                (None, None)], "foods array<string>, raw binary")
    rows = df.select(join_array("foods").alias("j"), decode_utf8("raw").alias("d")).collect()
    assert [r.j for r in rows] == ["<b>a</b>, b, c", "", ""]
    assert [r.d for r in rows] == ["ok", "�x", None]


def test_durations_and_hour_start(spark):
    t0 = dt.datetime(2024, 3, 10, 2, 59, 59, 999999)
    df = spark.createDataFrame([(t0, t0 + dt.timedelta(microseconds=1))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(micros_between("a", "b").alias("us"), hour_start("a").alias("h")).first()
    assert row.us == 1 and row.h == dt.datetime(2024, 3, 10, 2, 0)
