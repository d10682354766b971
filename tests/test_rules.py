"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import rules as R
from starmart.sources.jdbc import with_text_dates


# Values below are made up for the test, many deliberately malformed.


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def _apply(spark, values, *exprs):
    df = _one_column(spark, values).select("v", *exprs)
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_time_rule(spark):
    got = _apply(
        spark,
        [
            "2020-01-02 03:04:59.9996", "2020-01-02T03:04:05", " 2020-01-02 03:04:05.1 ",
            "2020-02-30 01:00:00", "2020-01-02 24:00:00", "2020-01-02 03:60:00",
            "2020-01-02 03:04:05.1234567", "2020-1-02 03:04:05", "2020-12-31 23:59:59.9995",
            "junk", "", None,
        ],
        R.parse_time("v").alias("t"),
        R.bad_value("v", R.parse_time("v")).alias("bad"),
    )
    assert got["2020-01-02 03:04:59.9996"] == (dt.datetime(2020, 1, 2, 3, 5, 0), False)
    assert got["2020-01-02T03:04:05"] == (dt.datetime(2020, 1, 2, 3, 4, 5), False)
    assert got[" 2020-01-02 03:04:05.1 "] == (dt.datetime(2020, 1, 2, 3, 4, 5, 100000), False)
    assert got["2020-12-31 23:59:59.9995"] == (dt.datetime(2021, 1, 1, 0, 0, 0), False)
    for bad in ("2020-02-30 01:00:00", "2020-01-02 24:00:00", "2020-01-02 03:60:00",
                "2020-01-02 03:04:05.1234567", "2020-1-02 03:04:05", "junk", ""):
        assert got[bad] == (None, True), bad
    assert got[None] == (None, False)


def test_birth_date_rule(spark):
    got = _apply(
        spark,
        ["3/7/1991", "03/07/1991", "1991/7/3", "1991-07-03", "1900-01-01",
         "19910703", "199/07/03", "unknown", "", None,
         "31/02/1991", "03-07-1991", "3/7/91", "1991.07.03"],
        R.parse_birth_date("v").alias("d"),
        R.birth_date_bad("v").alias("bad"),
    )
    for text in ("3/7/1991", "03/07/1991", "1991/7/3", "1991-07-03"):
        assert got[text] == (dt.date(1991, 7, 3), False), text
    assert got["1900-01-01"] == (dt.date(1900, 1, 1), False)
    for text in ("19910703", "199/07/03", "unknown", "", None, "1991.07.03"):
        assert got[text] == (None, False), text
    for text in ("31/02/1991", "03-07-1991", "3/7/91"):
        assert got[text] == (None, True), text


def test_price_rule(spark):
    got = _apply(
        spark,
        ["350.000.000", "1.000", "1500.50", "350000000", " 7 ", "Rp 1.000", "350,000,000", "", None,
         "99.999.999.999.999.999.999"],
        R.parse_price("v").alias("p"),
        R.bad_value("v", R.parse_price("v")).alias("bad"),
    )
    assert got["350.000.000"] == (350_000_000, False)
    assert got["1.000"] == (1000, False)
    assert got["1500.50"] == (150050, False)
    assert got["350000000"] == (350_000_000, False)
    assert got[" 7 "] == (7, False)
    for bad in ("Rp 1.000", "350,000,000", "", "99.999.999.999.999.999.999"):
        assert got[bad] == (None, True), bad
    assert got[None] == (None, False)


def test_id_rule(spark):
    got = _apply(spark, ["07", " 2", "+5", "-1", "x", "N/A", "12a", "7.0", "", None,
                         "99999999999999999999"], R.parse_id("v").alias("k"))
    assert got["07"] == (7,) and got[" 2"] == (2,) and got["+5"] == (5,) and got["-1"] == (-1,)
    for bad in ("x", "N/A", "12a", "7.0", "", None, "99999999999999999999"):
        assert got[bad] == (None,), bad


def test_iso_date_rule(spark):
    got = _apply(spark, ["2025-2-3", " 2025-02-03 ", "2025-02-30", "03/07/1991", "2025-02-03x"],
                 R.parse_iso_date("v").alias("d"))
    assert got["2025-2-3"] == (dt.date(2025, 2, 3),)
    assert got[" 2025-02-03 "] == (dt.date(2025, 2, 3),)
    assert got["2025-02-30"] == (None,) and got["03/07/1991"] == (None,) and got["2025-02-03x"] == (None,)


def test_address_rule(spark):
    got = _apply(
        spark,
        ["Jalan Melati V, RT 1/RW 2", "JALAN A", "Jalanan 5", "A - B", "Jl. Café\t9", "...", None],
        R.clean_address("v").alias("a"),
    )
    assert got["Jalan Melati V, RT 1/RW 2"] == ("jl melati v rt 1rw 2",)
    assert got["JALAN A"] == ("jalan a",)
    assert got["Jalanan 5"] == ("jlan 5",)
    assert got["A - B"] == ("a  b",)
    assert got["Jl. Café\t9"] == ("jlcaf9",)
    assert got["..."] == ("",)
    assert got[None] == (None,)


def test_region_rule_is_idempotent(spark):
    df = _one_column(spark, ["Jawa Barat ", "dki jakarta", "Bogor", None])
    once = df.select(R.upper_region("v").alias("v"))
    twice = once.select(R.upper_region("v").alias("v"))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert ("JAWA BARAT ",) in [tuple(r) for r in once.collect()]


@pytest.mark.parametrize(
    "price,label",
    [(99_999_999, "UNDEFINED"), (100_000_000, "LOW"), (250_000_000, "LOW"), (250_000_001, "MEDIUM"),
     (400_000_000, "MEDIUM"), (400_000_001, "HIGH"), (None, "UNDEFINED"), (-5, "UNDEFINED")],
)
def test_class_rule(spark, price, label):
    df = spark.createDataFrame([(price,)], "p bigint")
    assert df.select(R.price_class("p")).first()[0] == label


@pytest.mark.parametrize("count,label", [(0, "LOW"), (4, "LOW"), (5, "MED"), (10, "MED"), (11, "HIGH")])
def test_priority_rule(spark, count, label):
    df = spark.createDataFrame([(count,)], "n bigint")
    assert df.select(R.service_priority("n")).first()[0] == label


def test_model_rule_groups_case_and_accents_but_not_blanks(spark):
    df = _one_column(spark, ["RAVONA", "Ravona", "RAVÓNA", "RAVONA ", "ravona"])
    groups = (
        df.groupBy(R.fold_key("v").alias("k"))
        .agg(F.min(R.binary_text("v")).alias("name"), F.count("*").alias("n"))
        .select("name", "n")
        .collect()
    )
    assert sorted(tuple(r) for r in groups) == [("RAVONA", 4), ("RAVONA ", 1)]


def test_sorted_reasons(spark):
    df = spark.createDataFrame([(1,)], "x int")
    got = df.select(
        R.sorted_reasons(("b", F.lit(True)), ("a", F.lit(True)), ("c", F.lit(False)), ("d", F.lit(None).cast("boolean")))
    ).first()[0]
    assert got == ["a", "b"]


def test_dates_as_text(spark):
    df = spark.sql("SELECT DATE'0987-01-02' AS a, CAST(NULL AS DATE) AS b, 1 AS c")
    assert with_text_dates(df).dtypes == [("a", "string"), ("b", "string"), ("c", "int")]
    assert tuple(with_text_dates(df).first()) == ("0987-01-02", None, 1)


def test_white_space_around_a_value_does_not_change_it(spark):
    rules = {"2024-05-01 10:11:12.345": R.parse_time, "2024-05-01 10:11:12.3456": R.parse_time, "2024-5-1": R.parse_iso_date,
             "-07": R.parse_id, "1.500": R.parse_price}
    for text, rule in rules.items():
        rows = spark.createDataFrame([(text,), (f" {text}\t",), (f"{text}\n",), (f"{text}\x01",)], "v string").select(rule("v").alias("v")).collect()
        assert rows[0].v is not None and rows[0] == rows[1] == rows[2], text
        assert rows[3].v is None, text
