"""Text-to-number rules on small, deliberately awkward inputs."""

from ratepanel.functions.parse import null_if_missing_token, parse_number, parse_whole_year


def test_numbers(spark):
    cases = [("123.456", 123.456), ("1.2346e+02", 123.46), ("1,234.5", None), ("123", 123.0),
             ("NaN", None), ("Infinity", None), ("n/a", None), ("", None), (None, None),
             (" 7 ", 7.0), (".5", 0.5), ("5.", 5.0), ("+5", 5.0), ("-2.5", -2.5), ("1d", None),
             ("1e3", 1000.0), ("1e999", None), ("0", 0.0), ("1_000", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [e for _, e in cases]


def test_years(spark):
    cases = [("2016", 2016), (" 2016 ", 2016), ("2016.0", 2016), ("2016.5", None),
             ("n/a", None), ("", None), (None, None), ("2.016e3", 2016), ("9e99", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_whole_year("t")).collect()]
    assert got == [e for _, e in cases]


def test_missing_tokens(spark):
    cases = ["NA", "n/a", "null", "#N/A", "-nan", "", "None", "na", "Na N", "x"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(null_if_missing_token("t")).collect()]
    assert got == [None, None, None, None, None, None, None, "na", "Na N", "x"]


def _python_number(text):
    """The rule in plain Python: match the pattern, read the number, drop overflow."""
    import math
    import re

    from ratepanel.config import NUMERIC_PATTERN

    if text is None:
        return None
    m = re.fullmatch(NUMERIC_PATTERN, text)
    if not m:
        return None
    value = float(m.group(1))
    return None if math.isinf(value) else value


def test_numbers_match_python_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="0123456789.eE+- ,x", max_size=12))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [_python_number(t) for t in texts]
