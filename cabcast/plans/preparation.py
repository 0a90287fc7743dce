"""Feature preparation jobs over the ride and weather tables.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame. Jobs whose result can be stated in SQL carry it as a
constant beside them (`*_SQL`), written over views named like the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cabcast.config import FEATURE_COLUMNS, MEANS, MEASURES, PREP_HOUR_PERIOD, PREP_WEEKDAY_PERIOD
from cabcast.functions import columns as colfn
from cabcast.functions import temporal
from cabcast.functions.hashing import md5_uniform
from cabcast.operators import prepare as prep
from cabcast.operators import validate
from cabcast.storage import append_rows, cut_lineage, fresh_path, read_if_exists, read_table, table_path

# Default interval of the range filter: the second week of the data span,
# 2026-03-09 00:00 to 2026-03-16 00:00 UTC, in epoch seconds.
RANGE_LO = 1773014400.0
RANGE_HI = 1773619200.0

# Sunday-first weekday numbers (Sunday 1 ... Saturday 7) to Monday 0 ... Sunday 6.
WEEKDAY_RENUMBER = {1: 6, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5}

# Default reading-time lookup: the first five hour starts of the span, moved
# to five new times ten minutes apart.
TIME_LOOKUP = {
    1772409600.0: 1800000000.0,
    1772413200.0: 1800000600.0,
    1772416800.0: 1800001200.0,
    1772420400.0: 1800001800.0,
    1772424000.0: 1800002400.0,
}

SPLIT_SEED = 42
TRAIN_SHARE = 0.8


def rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_records")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_readings")


def distinct_rides(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """One row per ride_id with the given columns (copies share every value)."""
    return rides(spark, tables_dir).select("ride_id", *cols).distinct()


def features(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return prep.prepare_features(rides(spark, tables_dir), readings(spark, tables_dir), extra=extra)


# Shared SQL pieces: UTC date, hour and weekday of an epoch-seconds column,
# and the prepared features, as DuckDB expressions.
def _sql_date(c: str) -> str:
    return f"strftime(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER), '%Y-%m-%d')"


def _sql_hour(c: str) -> str:
    return f"CAST(((CAST(floor({c} / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER)"


def _sql_weekday(c: str) -> str:
    return f"CAST(isodow(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER)) - 1 AS INTEGER)"


HOURLY_AVERAGE_SQL = f"""
WITH w AS (SELECT DISTINCT reading_id, time_stamp, location, temp, clouds, pressure, rain, humidity
           FROM weather_readings WHERE time_stamp IS NOT NULL)
SELECT location, {_sql_date('time_stamp')} AS date, {_sql_hour('time_stamp')} AS hour,
       avg(CAST(CAST(temp AS FLOAT) AS DOUBLE)) AS avg_temp,
       avg(CAST(CAST(clouds AS FLOAT) AS DOUBLE)) AS avg_clouds,
       avg(CAST(CAST(pressure AS FLOAT) AS DOUBLE)) AS avg_pressure,
       avg(CAST(CAST(rain AS FLOAT) AS DOUBLE)) AS avg_rain,
       avg(CAST(CAST(humidity AS FLOAT) AS DOUBLE)) AS avg_humidity
FROM w GROUP BY 1, 2, 3
"""

PREPARE_FEATURES_SQL = f"""
WITH h AS ({HOURLY_AVERAGE_SQL}),
r AS (SELECT DISTINCT ride_id, time_stamp, destination, source, cab_type, name, distance, price
      FROM ride_records WHERE time_stamp IS NOT NULL AND source IS NOT NULL)
SELECT r.ride_id, r.destination, r.source, r.cab_type, r.name, r.distance,
       {_sql_hour('r.time_stamp')} AS hour, {_sql_weekday('r.time_stamp')} AS dayofweek,
       h.avg_temp, h.avg_clouds, h.avg_pressure, h.avg_rain, h.avg_humidity, r.price
FROM r JOIN h ON r.source = h.location AND {_sql_date('r.time_stamp')} = h.date
              AND {_sql_hour('r.time_stamp')} = h.hour
"""


def hourly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weather per location, UTC date and hour: the context rides join to."""
    return prep.hourly_average(readings(spark, tables_dir))


def hourly_context_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride with the hourly weather means of its pickup zone and hour."""
    hourly = prep.hourly_average(readings(spark, tables_dir))
    r = distinct_rides(spark, tables_dir, "time_stamp", "source")
    joined = prep.hourly_context_join(r, hourly)
    return joined.select("ride_id", "source", "date", "hour", *MEANS)


HOURLY_CONTEXT_JOIN_SQL = f"""
WITH h AS ({HOURLY_AVERAGE_SQL}),
r AS (SELECT DISTINCT ride_id, time_stamp, source FROM ride_records
      WHERE time_stamp IS NOT NULL AND source IS NOT NULL)
SELECT r.ride_id, r.source, h.date, h.hour, h.avg_temp, h.avg_clouds, h.avg_pressure, h.avg_rain, h.avg_humidity
FROM r JOIN h ON r.source = h.location AND {_sql_date('r.time_stamp')} = h.date
              AND {_sql_hour('r.time_stamp')} = h.hour
"""


def unmatched_rides_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: timed rides, how many find hourly weather and how many drop out.

    The hourly context is reduced to its keys and left-joined, so each ride
    is counted once whether or not it matches; the count is a partial
    aggregate per zone.
    """
    keys = prep.hourly_average(readings(spark, tables_dir)).select(
        F.col("location").alias("_zone"), F.col("date").alias("_date"), F.col("hour").alias("_hour"),
        F.lit(True).alias("_hit")).where(F.col("_zone").isNotNull())
    r = prep.with_hour_key(distinct_rides(spark, tables_dir, "time_stamp", "source").where(
        F.col("time_stamp").isNotNull()))
    cond = (r["source"] == keys["_zone"]) & (r["date"] == keys["_date"]) & (r["hour"] == keys["_hour"])
    flagged = r.join(keys, cond, "left")
    out = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rides"), F.count("_hit").alias("matched"))
    return out.select(
        "source", "rides", "matched", (F.col("rides") - F.col("matched")).alias("unmatched"),
        ((F.col("rides") - F.col("matched")) / F.col("rides")).alias("unmatched_share"))


UNMATCHED_RIDES_BY_ZONE_SQL = f"""
WITH j AS ({HOURLY_CONTEXT_JOIN_SQL}),
r AS (SELECT DISTINCT ride_id, source FROM ride_records WHERE time_stamp IS NOT NULL)
SELECT r.source, count(*) AS rides, count(j.ride_id) AS matched,
       count(*) - count(j.ride_id) AS unmatched,
       (count(*) - count(j.ride_id)) / count(*) AS unmatched_share
FROM r LEFT JOIN j ON r.ride_id = j.ride_id GROUP BY r.source
"""


def time_range_filter(spark: SparkSession, tables_dir: str, lo: float = RANGE_LO,
                      hi: float = RANGE_HI) -> DataFrame:
    """Rides with lo < time_stamp <= hi, every column, repeated rows kept."""
    return prep.time_range_filter(rides(spark, tables_dir), "time_stamp", lo, hi)


TIME_RANGE_FILTER_SQL = f"""
SELECT * FROM ride_records WHERE time_stamp > {RANGE_LO} AND time_stamp <= {RANGE_HI}
"""


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading id and the five measures as 32-bit floats, one row per reading row."""
    return prep.cast_columns(readings(spark, tables_dir), MEASURES)


CAST_COLUMNS_SQL = """
SELECT reading_id, CAST(temp AS FLOAT) AS temp, CAST(clouds AS FLOAT) AS clouds,
       CAST(pressure AS FLOAT) AS pressure, CAST(rain AS FLOAT) AS rain, CAST(humidity AS FLOAT) AS humidity
FROM weather_readings
"""


def value_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunday-first weekday numbers of each timed ride, renumbered Monday 0 ... Sunday 6."""
    r = distinct_rides(spark, tables_dir, "time_stamp").where(F.col("time_stamp").isNotNull())
    day = temporal.sunday_first_weekday("time_stamp")
    return r.select("ride_id", day.alias("day_number")).withColumn(
        "dayofweek", colfn.value_replace("day_number", WEEKDAY_RENUMBER).cast("int"))


VALUE_REPLACE_SQL = """
WITH r AS (SELECT DISTINCT ride_id,
                  CAST(dayofweek(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER)) + 1 AS INTEGER) AS day_number
           FROM ride_records WHERE time_stamp IS NOT NULL)
SELECT ride_id, day_number,
       CAST(CASE day_number WHEN 1 THEN 6 WHEN 2 THEN 0 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 5 THEN 3
            WHEN 6 THEN 4 WHEN 7 THEN 5 ELSE day_number END AS INTEGER) AS dayofweek
FROM r
"""


def lookup_remap(spark: SparkSession, tables_dir: str, mapping=None) -> DataFrame:
    """Reading times rewritten through a lookup; times outside it become null."""
    mapping = TIME_LOOKUP if mapping is None else mapping
    w = readings(spark, tables_dir)
    return w.select("reading_id", F.col("time_stamp").alias("old_time_stamp"),
                    colfn.lookup_remap("time_stamp", mapping).cast("double").alias("time_stamp"))


LOOKUP_REMAP_SQL = "SELECT reading_id, time_stamp AS old_time_stamp, CASE time_stamp " + " ".join(
    f"WHEN {k} THEN {v}" for k, v in TIME_LOOKUP.items()) + " END AS time_stamp FROM weather_readings"


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's event time as a timestamp, fraction of a second kept."""
    r = distinct_rides(spark, tables_dir, "time_stamp")
    return r.select("ride_id", temporal.epoch_to_timestamp("time_stamp").alias("event_time"))


EPOCH_TO_TIMESTAMP_SQL = """
SELECT DISTINCT ride_id, make_timestamp(CAST(round(time_stamp * 1000000) AS BIGINT)) AS event_time
FROM ride_records
"""


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's UTC date as 'yyyy-MM-dd'."""
    r = distinct_rides(spark, tables_dir, "time_stamp")
    return r.select("ride_id", temporal.date_key("time_stamp").alias("date"))


DATE_KEY_SQL = f"SELECT DISTINCT ride_id, {_sql_date('time_stamp')} AS date FROM ride_records"


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's UTC hour 0-23."""
    r = distinct_rides(spark, tables_dir, "time_stamp")
    return r.select("ride_id", temporal.hour_of_day("time_stamp").alias("hour"))


HOUR_OF_DAY_SQL = f"SELECT DISTINCT ride_id, {_sql_hour('time_stamp')} AS hour FROM ride_records"


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's UTC weekday, Monday 0 through Sunday 6."""
    r = distinct_rides(spark, tables_dir, "time_stamp")
    return r.select("ride_id", temporal.day_of_week("time_stamp").alias("dayofweek"))


DAY_OF_WEEK_SQL = f"SELECT DISTINCT ride_id, {_sql_weekday('time_stamp')} AS dayofweek FROM ride_records"


def cyclic_encode(spark: SparkSession, tables_dir: str, weekday_period: float = PREP_WEEKDAY_PERIOD,
                  hour_period: float = PREP_HOUR_PERIOD) -> DataFrame:
    """Cosine and sine of each timed ride's weekday and hour on their cycles."""
    r = distinct_rides(spark, tables_dir, "time_stamp").where(F.col("time_stamp").isNotNull())
    dow_cos, dow_sin = temporal.cyclic_pair(temporal.day_of_week("time_stamp"), weekday_period)
    hour_cos, hour_sin = temporal.cyclic_pair(temporal.hour_of_day("time_stamp"), hour_period)
    return r.select("ride_id", dow_cos.alias("dow_cos"), dow_sin.alias("dow_sin"),
                    hour_cos.alias("hour_cos"), hour_sin.alias("hour_sin"))


CYCLIC_ENCODE_SQL = f"""
WITH r AS (SELECT DISTINCT ride_id, {_sql_weekday('time_stamp')} AS d, {_sql_hour('time_stamp')} AS h
           FROM ride_records WHERE time_stamp IS NOT NULL)
SELECT ride_id, cos(d * {2 * math.pi / PREP_WEEKDAY_PERIOD!r}) AS dow_cos, sin(d * {2 * math.pi / PREP_WEEKDAY_PERIOD!r}) AS dow_sin,
       cos(h * {2 * math.pi / PREP_HOUR_PERIOD!r}) AS hour_cos, sin(h * {2 * math.pi / PREP_HOUR_PERIOD!r}) AS hour_sin
FROM r
"""


def split_column(seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE, key: str = "ride_id"):
    """'train' or 'test' from a hash of the key and seed alone."""
    return F.when(md5_uniform("split", seed, key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED,
                     train_share: float = TRAIN_SHARE) -> DataFrame:
    """Each distinct ride in 'train' or 'test', about 80/20, fixed by ride_id and seed."""
    r = rides(spark, tables_dir).select("ride_id").distinct()
    return r.select("ride_id", split_column(seed, train_share).alias("split"))


def _sql_split(key: str, seed: int = SPLIT_SEED) -> str:
    return (f"CASE WHEN CAST(concat('0x', substr(md5(concat('split:{seed}:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT)"
            f" / 4294967296e0 < {TRAIN_SHARE} THEN 'train' ELSE 'test' END")


TRAIN_TEST_SPLIT_SQL = f"SELECT ride_id, {_sql_split('ride_id')} AS split FROM (SELECT DISTINCT ride_id FROM ride_records)"


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature table over the whole time range, written and read back.

    Writing the table once lets every later step (splits, fits, scoring) read
    it instead of recomputing the join.
    """
    path = fresh_path(spark, "features")
    features(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve predictors and the target of the prepared rows, in model input order."""
    return prep.feature_projection(features(spark, tables_dir))


FEATURE_PROJECTION_SQL = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({PREPARE_FEATURES_SQL})"


def label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows as ride_id, the twelve predictors and the target as `label`."""
    return prep.label_projection(features(spark, tables_dir))


LABEL_PROJECTION_SQL = (f"SELECT ride_id, {', '.join(c for c in FEATURE_COLUMNS if c != 'price')}, price AS label "
                        f"FROM ({PREPARE_FEATURES_SQL})")


def write_snapshot(rows: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write rows that carry `batch_id` and `split` under `root`, replacing only the partitions written; read all back.

    The rows are stored first and then written one partition at a time: writing several at once would
    sort all rows by them, in tasks that hold millions of rows. A snapshot has a few partitions only.
    """
    stored = cut_lineage(rows)
    parts = [stored.where((F.col("batch_id") == b) & (F.col("split") == s)).withColumns({"batch_id": F.lit(b).cast("bigint"), "split": F.lit(s)})
             for b, s in stored.select("batch_id", "split").distinct().collect()]
    for part in parts or [stored]:
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "true")
         .partitionBy("batch_id", "split").format(fmt).save(root))
    schema = rows.drop("batch_id", "split").schema.add("batch_id", LongType()).add("split", StringType())
    return rows.sparkSession.read.format(fmt).option("header", "true").schema(schema).load(root)


def publish_snapshot(spark: SparkSession, tables_dir: str, batch_id: int = 1, seed: int = SPLIT_SEED,
                     root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Split the prepared features 80/20 and write both splits under one batch id.

    The features are prepared once, for both splits. Without `root` the snapshot gets a folder of its
    own and becomes the newest published one, which training and scoring
    read; whoever still reads an earlier one is not disturbed.
    """
    snap = features(spark, tables_dir).withColumns(
        {"split": split_column(seed), "batch_id": F.lit(int(batch_id)).cast("bigint")})
    folder = root or fresh_path(spark, "snapshot")
    written = write_snapshot(snap, folder, fmt)
    if root is None and fmt == "parquet":
        entry = spark.createDataFrame([(int(batch_id), folder)], "batch_id BIGINT, folder STRING").withColumn("published_at", F.current_timestamp())
        append_rows(entry, table_path(spark, "snapshots", tables_dir))
    return written.where(F.col("batch_id") == int(batch_id)).select("ride_id", "split", "batch_id")


def newest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feature columns, batch_id and split of the newest published snapshot; publishes one if there is none."""
    published = read_if_exists(spark, table_path(spark, "snapshots", tables_dir))
    if published is None:
        publish_snapshot(spark, tables_dir)
        return newest_snapshot(spark, tables_dir)
    folder = published.agg(F.max_by("folder", "published_at")).first()[0]
    schema = prep.feature_schema(rides(spark, tables_dir)).add("batch_id", LongType()).add("split", StringType())
    return spark.read.schema(schema).parquet(folder)


PUBLISH_SNAPSHOT_SQL = f"SELECT ride_id, {_sql_split('ride_id')} AS split, CAST(1 AS BIGINT) AS batch_id FROM ({PREPARE_FEATURES_SQL})"


def validate_ride_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check each ride for what preparation needs; write clean and quarantined rides."""
    checked = validate.with_reason(rides(spark, tables_dir), validate.ride_checks())
    clean, quarantine = validate.write_checked(checked, root or fresh_path(spark, "ride-checks"))
    return spark.read.schema(checked.schema).parquet(clean.rsplit("/", 1)[0]).select("ride_id", F.col("valid").cast("boolean"), "reason")


VALIDATE_RIDE_RECORDS_SQL = """
SELECT DISTINCT ride_id,
       time_stamp IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL AND coalesce(distance > 0, false) AS valid,
       CASE WHEN time_stamp IS NULL THEN 'time_stamp' WHEN source IS NULL THEN 'source'
            WHEN destination IS NULL THEN 'destination' WHEN NOT coalesce(distance > 0, false) THEN 'distance' END AS reason
FROM ride_records
"""


def validate_weather_readings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check each reading for a time and a place; write clean and quarantined readings."""
    checked = validate.with_reason(readings(spark, tables_dir), validate.reading_checks())
    clean, quarantine = validate.write_checked(checked, root or fresh_path(spark, "reading-checks"))
    return spark.read.schema(checked.schema).parquet(clean.rsplit("/", 1)[0]).select("reading_id", F.col("valid").cast("boolean"), "reason")


VALIDATE_WEATHER_READINGS_SQL = """
SELECT DISTINCT reading_id, time_stamp IS NOT NULL AND location IS NOT NULL AS valid,
       CASE WHEN time_stamp IS NULL THEN 'time_stamp' WHEN location IS NULL THEN 'location' END AS reason
FROM weather_readings
"""



def weather_coverage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: hours with rides, how many of them have weather readings, and the share.

    A ride-hour without a reading is where the feature join drops rides, so
    this explains the loss per zone. Both sides are reduced to distinct
    (zone, hour) keys by partial aggregates before the join.
    """
    ride_hours = prep.with_hour_key(
        rides(spark, tables_dir).where(F.col("time_stamp").isNotNull() & F.col("source").isNotNull())
    ).select(F.col("source").alias("zone"), "date", "hour").distinct()
    reading_hours = prep.with_hour_key(
        readings(spark, tables_dir).where(F.col("time_stamp").isNotNull() & F.col("location").isNotNull())
    ).select(F.col("location").alias("zone"), "date", "hour", F.lit(1).alias("_read")).distinct()
    joined = ride_hours.join(reading_hours, ["zone", "date", "hour"], "left")
    out = joined.groupBy("zone").agg(F.count(F.lit(1)).alias("ride_hours"), F.count("_read").alias("covered_hours"))
    return out.select(F.col("zone").alias("source"), "ride_hours", "covered_hours",
                      (F.col("covered_hours") / F.col("ride_hours")).alias("coverage"))


WEATHER_COVERAGE_BY_ZONE_SQL = f"""
WITH r AS (SELECT DISTINCT source, {_sql_date('time_stamp')} AS d, {_sql_hour('time_stamp')} AS h
           FROM ride_records WHERE time_stamp IS NOT NULL AND source IS NOT NULL),
w AS (SELECT DISTINCT location, {_sql_date('time_stamp')} AS d, {_sql_hour('time_stamp')} AS h
      FROM weather_readings WHERE time_stamp IS NOT NULL AND location IS NOT NULL)
SELECT r.source, count(*) AS ride_hours, count(w.location) AS covered_hours, count(w.location) / count(*) AS coverage
FROM r LEFT JOIN w ON r.source = w.location AND r.d = w.d AND r.h = w.h GROUP BY r.source
"""


def read_snapshot(spark: SparkSession, root: str, batch_id: int, split: str) -> DataFrame:
    """One split of one published batch; both are partition columns, so only those files are read."""
    snap = spark.read.parquet(root)
    return snap.where((F.col("batch_id") == int(batch_id)) & (F.col("split") == split)).drop("batch_id", "split")
