"""Preparation jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from cabcast.plans import preparation as P
from tests.oracle import assert_same

CASES = [
    (P.hourly_average, P.HOURLY_AVERAGE_SQL),
    (P.hourly_context_join, P.HOURLY_CONTEXT_JOIN_SQL),
    (P.unmatched_rides_by_zone, P.UNMATCHED_RIDES_BY_ZONE_SQL),
    (P.time_range_filter, P.TIME_RANGE_FILTER_SQL),
    (P.cast_columns, P.CAST_COLUMNS_SQL),
    (P.value_replace, P.VALUE_REPLACE_SQL),
    (P.lookup_remap, P.LOOKUP_REMAP_SQL),
    (P.epoch_to_timestamp, P.EPOCH_TO_TIMESTAMP_SQL),
    (P.date_key, P.DATE_KEY_SQL),
    (P.hour_of_day, P.HOUR_OF_DAY_SQL),
    (P.day_of_week, P.DAY_OF_WEEK_SQL),
    (P.cyclic_encode, P.CYCLIC_ENCODE_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.prepare_features, P.PREPARE_FEATURES_SQL),
    (P.feature_projection, P.FEATURE_PROJECTION_SQL),
    (P.label_projection, P.LABEL_PROJECTION_SQL),
    (P.publish_snapshot, P.PUBLISH_SNAPSHOT_SQL),
    (P.validate_ride_records, P.VALIDATE_RIDE_RECORDS_SQL),
    (P.validate_weather_readings, P.VALIDATE_WEATHER_READINGS_SQL),
    (P.weather_coverage_by_zone, P.WEATHER_COVERAGE_BY_ZONE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def test_snapshot_as_csv_reads_back(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "csv-snap")
    out = P.publish_snapshot(spark, tables, 2, root=root, fmt="csv")
    parquet = P.publish_snapshot(spark, tables, 2, root=str(tmp_path / "pq-snap"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, parquet.collect()))
    train = P.read_snapshot(spark, str(tmp_path / "pq-snap"), 2, "train")
    assert train.count() == parquet.where("split = 'train'").count()
