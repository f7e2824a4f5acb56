"""Properties of the number formats and the AQI bands against exact Python statements of them.

Each example is a batch of values checked in one Spark job.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolog.functions import aqi
from aerolog.operators.rollups import round_stored

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

finite = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-200000, max_value=200000).map(lambda i: i / 8),  # exact halves and quarters
    st.floats(min_value=-1e20, max_value=1e20, allow_nan=False),
    st.floats(min_value=-1e-3, max_value=1e-3, allow_nan=False),
)


def to_fixed(x: float, places: int) -> str:
    """A browser's toFixed: the exact binary value, halves away from zero, sign kept."""
    sign = "-" if x < 0 else ""
    q = Decimal(abs(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return sign + format(q, "f")


def number_text(x: float) -> str:
    """A browser's shortest number text (the ECMAScript Number-to-String rule)."""
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    digits_t = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits_t.digits))
    k = len(digits)
    n = digits_t.exponent + k
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        body = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + ("+" if e > 0 else "-") + str(abs(e))
    return sign + body


def stored_round(x: float) -> float:
    return float(Decimal(f"{x:.15g}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


below_2_53 = st.one_of(
    finite.filter(lambda v: abs(v) < 2.0**53),
    st.floats(min_value=-(2.0**53), max_value=2.0**53, allow_nan=False, exclude_max=True, exclude_min=True),
    st.floats(min_value=1e-300, max_value=1e-6),
)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=300))
def test_stored_rounding_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_stored("x")).collect()]
    assert got == [stored_round(v) for v in values]


def sub_index_ref(pollutant: str, c):
    if c is None:
        return None
    if math.isnan(c):
        return -1
    for (cl, ch), (il, ih) in zip(aqi.BREAKPOINTS[pollutant], aqi.INDEX_BANDS):
        if cl <= c <= ch:
            return round((ih - il) / (ch - cl) * (c - cl) + il)
    return -1


concentrations = st.one_of(
    st.none(),
    st.floats(min_value=-5, max_value=2100),
    st.just(math.nan),
    st.integers(min_value=0, max_value=21000).map(lambda i: i / 10),  # one-decimal readings hit band edges
)


@SETTINGS
@given(st.lists(st.tuples(*[concentrations] * 6), min_size=1, max_size=300))
def test_sub_indices_and_score_match_plain_python(spark, rows):
    names = ("pm25", "pm10", "o3", "no2", "so2", "co")
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    got = aqi.band_score(aqi.with_sub_indices(df)).collect()
    for row, out in zip(rows, got):
        subs = [sub_index_ref(n, c) for n, c in zip(names, row)]
        assert [out[f"sub_{n}"] for n in names] == subs
        valid = [s for s in subs if s is not None and s >= 0]
        best = max(valid) if valid else None
        assert out["aqi"] == (best if best is not None else 0)
        dominant = next((n for n, s in zip(names, subs) if best is not None and s == best), "none")
        assert out["dominant_pollutant"] == dominant
