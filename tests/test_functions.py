"""Hand-sized cases for the scalar functions and the ranking operator."""

import datetime

from pyspark.sql import functions as F

from homescope.functions.keys import address_key, norm_term, zip5, zip_form
from homescope.functions.numeric import r2, round_whole, truncate
from homescope.functions.text import format_value, rank_caption
from homescope.operators.ranking import average_rank


def test_zip5_forms(spark):
    rows = [("2134",), ("02134",), ("123456",), ("12345-6789",), (" 30301 ",), ("\t7\n",),
            ("1234-5678",), ("abcde",), ("",), (None,)]
    df = spark.createDataFrame(rows, "z string")
    got = [tuple(r) for r in df.select(zip5("z"), zip_form("z")).collect()]
    assert got == [("02134", "short"), ("02134", "five"), (None, "other"), ("12345", "plus4"),
                   ("30301", "padded"), ("00007", "padded"), (None, "other"), (None, "other"),
                   (None, "other"), (None, "null")]


def test_terms_and_addresses(spark):
    df = spark.createDataFrame([(" Food ", "12  Main  St ", "2134"), ("FUN", None, "02134"),
                                ("fun", "12 main st", "02134-0001")], "t string, a string, z string")
    got = df.select(norm_term("t"), address_key("a", "z")).collect()
    assert [r[0] for r in got] == ["food", "fun", "fun"]
    assert got[0][1] == got[2][1] == "12 main st|02134"
    assert got[1][1] is None


def test_display_rounding(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [1.01, 0.13, -0.13, 2.68, None]
    whole = [r[0] for r in df.select(round_whole(F.lit(2.5))).collect()]
    assert whole[0] == 3.0


def test_truncate_and_format(spark):
    df = spark.createDataFrame([(-1.7, 4.5, 0.0456)], "d double, i double, p double")
    row = df.select(truncate("d"), format_value("i", "integer"), format_value("p", "percent"),
                    format_value(F.lit(1234567.0), "grouped")).first()
    assert tuple(row) == (-1, "4", "4.56%", "1,234,567")


def test_average_rank_hand_case(spark):
    vals = [("a", 9.0), ("b", 7.0), ("c", 7.0), ("d", 7.0), ("e", 5.0), ("f", 5.0), ("g", None)]
    df = spark.createDataFrame([("m", z, v) for z, v in vals], "k string, zipcode string, value double")
    got = {r.zipcode: r.rank for r in average_rank(df, ["k"], "value").collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 3.0, "d": 3.0, "e": 5.5, "f": 5.5, "g": None}
    n = sum(1 for _, v in vals if v is not None)
    assert sum(r for r in got.values() if r is not None) == n * (n + 1) / 2


def test_rank_caption_null_when_rank_null(spark):
    df = spark.createDataFrame([("Median Age", "00101", 3, 8, 2020), ("Median Age", "00107", None, 8, 2020)],
                               "l string, z string, r int, n bigint, y int")
    got = [r[0] for r in df.select(rank_caption("l", "z", "r", "n", "y")).collect()]
    assert got == ["Median Age Ranking: your Zip code 00101 ranks 3 out of 8 Zip code in 2020", None]


def test_hour_start_ignores_session_zone(spark):
    from homescope.streaming.requests import hour_start

    ts = datetime.datetime(2022, 3, 1, 10, 59, 59, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    got = df.select(F.unix_micros(hour_start("t"))).first()[0]
    assert got == int(datetime.datetime(2022, 3, 1, 10, tzinfo=datetime.timezone.utc).timestamp()) * 10**6
