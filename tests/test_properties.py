"""Property tests of the column operators on generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcast.functions import columns, temporal
from cabcast.operators import prepare as prep

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

times = st.one_of(st.none(), st.floats(min_value=1.7e9, max_value=1.8e9, allow_nan=False).map(lambda x: round(x, 3)))


@SETTINGS
@given(rows=st.lists(times, min_size=1, max_size=40), cuts=st.lists(st.floats(1.7e9, 1.8e9), min_size=1, max_size=5))
def test_consecutive_increments_cover_each_timed_row_once(spark, rows, cuts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id BIGINT, time_stamp DOUBLE")
    bounds = [1.6e9] + sorted(cuts) + [1.9e9]
    seen = []
    for lo, hi in zip(bounds, bounds[1:]):
        seen += [r["id"] for r in prep.time_range_filter(df, "time_stamp", lo, hi).collect()]
    timed = [i for i, t in enumerate(rows) if t is not None]
    assert sorted(seen) == timed


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=30),
       mapping=st.dictionaries(st.integers(0, 9), st.integers(0, 9), max_size=6))
def test_value_replace_maps_once_and_lookup_nulls_the_rest(spark, values, mapping):
    df = spark.createDataFrame([(v,) for v in values], "v INT")
    out = df.select(columns.value_replace("v", mapping).alias("r"), columns.lookup_remap("v", mapping).alias("l")).collect()
    for v, row in zip(values, out):
        assert row["r"] == (mapping.get(v, v) if v is not None else None)
        assert row["l"] == (mapping.get(v) if v is not None else None)


@SETTINGS
@given(ts=st.lists(st.floats(0, 4e9, allow_nan=False), min_size=1, max_size=30))
def test_calendar_parts_agree_with_python_utc(spark, ts):
    import datetime as dt
    df = spark.createDataFrame([(t,) for t in ts], "t DOUBLE")
    out = df.select(temporal.date_key("t").alias("d"), temporal.hour_of_day("t").alias("h"),
                    temporal.day_of_week("t").alias("w")).collect()
    for t, row in zip(ts, out):
        when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(t))
        assert (row["d"], row["h"], row["w"]) == (when.strftime("%Y-%m-%d"), when.hour, when.weekday())
