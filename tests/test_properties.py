"""Property tests: coercion and grid bins agree with plain-Python statements of the rules."""

import math
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridbias.functions.geo import grid_bin
from gridbias.functions.parsing import decimal_or_null, int_or_null

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def py_decimal(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_int(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" +-.0123456789eE,aNIfinty\t", max_size=12),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10 ** 12, max_value=10 ** 12).map(str),
)

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_coercion_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", decimal_or_null("t").alias("d"), int_or_null("t").alias("i")).collect()
    for r in rows:
        assert r.d == py_decimal(r.t), r.t
        assert r.i == py_int(r.t), r.t


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([1, 2, 5, 10]))
def test_grid_bin_is_the_largest_multiple_not_above(spark, values, size):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", grid_bin("x", size).alias("b")).collect():
        want = math.floor(Fraction(r.x) / size) * size
        assert r.b == want, (r.x, size)
