"""The strict text parsers agree with plain-Python parsers on generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonelytics.functions.parsing import (
    parse_daily_time,
    parse_decimal_number,
    parse_hourly_time,
    parse_whole_number,
)

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=3)
# Near-miss time texts: real layouts, wrong separators, one-digit parts, hour 24, junk.
TIMES = st.one_of(
    st.builds(lambda y, m, d, h, mi: f"{y:04d}/{m:02d}/{d:02d} {h:02d}:{mi:02d}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61)),
    st.builds(lambda y, m, d: f"{y:04d}/{m:02d}/{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d, h: f"{y:04d}-{m:02d}-{d:02d} {h}:00", st.integers(1990, 2030), st.integers(1, 12),
              st.integers(1, 28), st.integers(0, 23)),
    st.text(alphabet="0123456789/: -x", max_size=18),
)
VALUES = st.one_of(
    st.builds(lambda s, a, b, pad: f"{pad}{s}{a}{b}{pad}", st.sampled_from(["", "-", "+"]), DIGITS,
              st.sampled_from(["", ".", ".5", ".25", "e3"]), st.sampled_from(["", " ", "\t"])),
    st.text(alphabet="0123456789.- na/", max_size=8),
)


def ref_hourly(t):
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y/%m/%d %H:%M")
    except ValueError:
        return None


def ref_daily(t):
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y/%m/%d")
    except ValueError:
        return None


def ref_whole(v):
    return int(v) if re.fullmatch(r"-?[0-9]+", v) else None


def ref_decimal(v):
    t = v.strip(" \t\n\r\f\v")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


@settings(max_examples=60, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=40))
def test_time_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_hourly_time(F.col("t")).alias("h"), parse_daily_time(F.col("t")).alias("d")).collect()
    for t, r in zip(texts, got):
        assert r.h == ref_hourly(t), t
        assert r.d == ref_daily(t), t


@settings(max_examples=60, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=40))
def test_value_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_whole_number(F.col("v")).alias("w"), parse_decimal_number(F.col("v")).alias("d")).collect()
    for v, r in zip(values, got):
        assert r.w == ref_whole(v), v
        assert r.d == ref_decimal(v), v
