import datetime as dt

import pytest
from pyspark.sql import functions as F

from congregate.functions import cells

CASES = [
    # cell, date, UTC timestamp
    ("2026-08-25", dt.date(2026, 8, 25), dt.datetime(2026, 8, 25, 7, 0, 0)),
    ("8/25/2026", dt.date(2026, 8, 25), dt.datetime(2026, 8, 25, 7, 0, 0)),
    ("08/25/26", dt.date(2026, 8, 25), dt.datetime(2026, 8, 25, 7, 0, 0)),
    ("46259", dt.date(2026, 8, 25), dt.datetime(2026, 8, 25, 7, 0, 0)),
    ("8/25/2026 21:56:03", dt.date(2026, 8, 25), dt.datetime(2026, 8, 26, 4, 56, 3)),
    ("2026-08-25T21:56:03", dt.date(2026, 8, 25), dt.datetime(2026, 8, 26, 4, 56, 3)),
    ("46259.914355", dt.date(2026, 8, 25), dt.datetime(2026, 8, 26, 4, 56, 40)),
    ("1/15/2026", dt.date(2026, 1, 15), dt.datetime(2026, 1, 15, 8, 0, 0)),
    ("8/25/2026 21:56", dt.date(2026, 8, 25), None),
    ("08/25/26 21:56:03", dt.date(2026, 8, 25), None),
    ("2026-08-25T21:56:03Z", dt.date(2026, 8, 25), None),
    ("1/15/69", dt.date(1969, 1, 15), dt.datetime(1969, 1, 15, 8, 0, 0)),
    ("2/30/2026", None, None),
    ("soon", None, None),
    ("", None, None),
    (None, None, None),
    ("20260825", None, None),
    ("\t 2026-08-25  ", dt.date(2026, 8, 25), dt.datetime(2026, 8, 25, 7, 0, 0)),
]


@pytest.fixture(scope="module")
def typed(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "i int, c string")
    rows = df.select(
        "i", cells.date("c").alias("d"), F.date_format(cells.timestamp("c"), "yyyy-MM-dd HH:mm:ss").alias("ts")
    ).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_date_and_timestamp_shapes(typed, i):
    cell, want_date, want_ts = CASES[i]
    assert typed[i]["d"] == want_date, cell
    assert typed[i]["ts"] == (want_ts.strftime("%Y-%m-%d %H:%M:%S") if want_ts else None), cell


def test_integers_and_flags(spark):
    values = ["35", "35.0", "35.9", "-1.5", "", None, "n/a", "1", "1.0", "0", "TRUE", " 7 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["n"], r["f"]) for r in df.select("i", cells.integer("v").alias("n"), cells.flag("v").alias("f")).collect()}
    assert [got[i][0] for i in range(len(values))] == [35, 35, 35, -2, None, None, None, 1, 1, 0, None, 7]
    assert [got[i][1] for i in range(len(values))] == [
        False, False, False, False, False, False, False, True, True, False, False, False,
    ]


def test_text_trims_unicode_whitespace_and_blanks_to_null(spark):
    df = spark.createDataFrame([("  Avel \t",), ("   ",), ("x",)], "v string")
    assert [r[0] for r in df.select(cells.text("v")).collect()] == ["Avel", None, "x"]
    assert [r[0] for r in df.select(cells.lower_text("v")).collect()] == ["avel", None, "x"]


def test_cells_are_trimmed_of_every_unicode_blank_without_a_pattern(spark):
    codes = spark.range(1, 0x10000).filter("id < 55296 OR id > 57343")  # without surrogates
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    padded = codes.select(F.concat(char, F.lit(" a"), char, F.lit("b "), char, char).alias("cell"))
    by_pattern = F.regexp_replace("cell", r"(?U)^\s+|\s+$", "")
    assert padded.filter(cells.trim_all("cell") != by_pattern).count() == 0
    assert padded.filter(F.length(cells.trim_all("cell")) < 7).count() == len(cells.WHITESPACE) == 25
    assert "regexp" not in str(cells.trim_all("cell"))
