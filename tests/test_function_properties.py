"""Column functions against plain-Python statements of them, on random input
(strings and numbers made up for the test)."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions import PAYMENT_LABELS, file_period_key, payment_label, rounded_ratio

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

segment = st.text(alphabet="abc_ -09/.", min_size=0, max_size=8)


def period_of(path: str) -> str:
    base = path.rsplit("/", 1)[-1]
    key = base.rsplit("_", 1)[-1]
    return key[: -len(".parquet")] if key.endswith(".parquet") else key


@SETTINGS
@given(paths=st.lists(st.builds(lambda a, b: f"{a}/trips_{b}.parquet", segment, segment), min_size=1, max_size=10))
def test_period_key_is_the_base_name_after_the_last_underscore(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(file_period_key("p")).collect()] == [period_of(p) for p in paths]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 40)), min_size=1, max_size=20))
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    expected = []
    for n, d in pairs:
        if d == 0:
            expected.append(None)
        else:
            q = decimal.Decimal(n) / decimal.Decimal(d)
            expected.append(float(q.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)))
    assert got == expected


@SETTINGS
@given(codes=st.lists(st.one_of(st.none(), st.integers(-128, 127)), min_size=1, max_size=20))
def test_payment_label_decodes_listed_codes(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c tinyint")
    got = [r[0] for r in df.select(payment_label("c")).collect()]
    assert got == [None if c is None else PAYMENT_LABELS.get(c, "None") for c in codes]
