"""The cleaning rules against a plain-Python statement of them, on random
rows that favour boundaries, nulls and NaN (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.quality import clean, cleaning_rule_audit
from farebox.schemas import CANONICAL_SCHEMA

T0 = dt.datetime(2021, 6, 5, 11, 30, 0)

distances = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.000001, 0.00001, 0.00005, 100.0, 100.01, -1.0, float("nan"), 350000.0]),
    st.floats(min_value=-5, max_value=150, allow_nan=False),
)
passengers = st.one_of(st.none(), st.integers(min_value=-2, max_value=9))
seconds = st.one_of(
    st.none(),
    st.sampled_from([0, 43199, 43200, 43201, -600, -259200, 259200, 86400]),
    st.integers(min_value=-100000, max_value=100000),
)
rows = st.lists(st.tuples(distances, passengers, seconds), min_size=1, max_size=40)


def keep(distance, passenger, secs) -> bool:
    if distance is None or passenger is None or secs is None:
        return False
    if math.isnan(distance) or not (0.00001 <= distance <= 100):
        return False
    if not (0 < passenger < 5):
        return False
    days = secs / 86400
    rounded = math.floor(days + 0.5) if days >= 0 else -math.floor(-days + 0.5)
    return rounded <= 0


def frame(spark, data):
    full = []
    for i, (d, p, s) in enumerate(data):
        drop = None if s is None else T0 + dt.timedelta(seconds=s)
        values = {"trip_distance": d, "passenger_count": p, "tpep_pickup_datetime": T0,
                  "tpep_dropoff_datetime": drop, "fare_amount": float(i)}
        full.append(tuple(values.get(f.name) for f in CANONICAL_SCHEMA.fields))
    return spark.createDataFrame(full, CANONICAL_SCHEMA)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_clean_keeps_exactly_the_rows_the_rules_allow(spark, data):
    df = frame(spark, data)
    kept = sorted(int(r.fare_amount) for r in clean(df).select("fare_amount").collect())
    assert kept == [i for i, row in enumerate(data) if keep(*row)]
    audit = {r.rule: (r.kept, r.rejected, r.total) for r in cleaning_rule_audit(df).collect()}
    assert audit["all"] == (len(kept), len(data) - len(kept), len(data))
