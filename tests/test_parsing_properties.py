"""Parsers agree with a plain-Python version on generated text."""

import re
from datetime import datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.functions.parsing import coerce_number, parse_game_date

_pad = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def date_texts(draw):
    y = draw(st.integers(1000, 9999))
    mo = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    h, mi, s = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
    form = draw(st.sampled_from(["iso_time", "iso", "us", "junk", "short"]))
    if form == "iso_time":
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
    elif form == "iso":
        text = f"{y:04d}-{mo:02d}-{d:02d}"
    elif form == "us":
        text = f"{mo:02d}/{d:02d}/{y:04d}"
    elif form == "short":
        text = f"{y}-{mo}-{d}"
    else:
        text = draw(st.text(alphabet="0123456789-/: TBDx", max_size=12))
    return draw(_pad) + text + draw(_pad)


def python_date(text):
    t = text.strip()
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, t):
            try:
                return datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def python_number(text):
    t = text.strip()
    # Digits are ASCII 0-9 only; other Unicode digits are not numbers here.
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(date_texts(), min_size=50, max_size=200))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_game_date(F.col("t"))).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?[ ]?\Z"),
    st.from_regex(r"\A\d{1,3}\Z"),
    st.text(alphabet="0123456789.:+- x", max_size=8)), min_size=50, max_size=200))
def test_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_number(F.col("t"))).collect()]
    assert got == [python_number(t) for t in texts]
