"""Incremental preparation over the batch commit log.

Preparation runs every 15 minutes on the rows of one increment
`lo < time_stamp <= hi`, where lo is the high-water mark: the largest hi of
a committed batch. These jobs summarise the log, size and replay the
increments, find rows the increments missed, and run the next increment
with its commit written only after its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabcast.config import INITIAL_MARK, MEANS
from cabcast.functions.temporal import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cabcast.operators import batches as B
from cabcast.operators import hourly_store
from cabcast.operators import prepare as prep
from cabcast.operators import registry
from cabcast.plans.preparation import PREPARE_FEATURES_SQL, features, readings, rides
from cabcast.snapshots import SnapshotStore
from cabcast.storage import append_rows, fresh_path, read_if_exists, read_table, table_path

FEATURE_OUTPUT = ("ride_id", "destination", "source", "cab_type", "name", "distance", "hour", "dayofweek",
                  *MEANS, "price")


def data_end(spark: SparkSession, tables_dir: str) -> float:
    """End of the last UTC day with a ride: the `now` of incremental jobs that are given none."""
    last = rides(spark, tables_dir).agg(F.max("time_stamp")).first()[0]
    return INITIAL_MARK if last is None else float(-(-last // SECONDS_PER_DAY) * SECONDS_PER_DAY)


_DATA_END_SQL = f"(SELECT ceil(max(time_stamp) / {SECONDS_PER_DAY}) * {SECONDS_PER_DAY} FROM ride_records)"


def batch_log(spark: SparkSession, tables_dir: str, own_log: str | None = None) -> DataFrame:
    """The given batch log plus the commit rows this library appended for the same tables."""
    given = read_table(spark, tables_dir, "batch_log")
    ours = read_if_exists(spark, own_log or table_path(spark, "batch_log", tables_dir))
    return given if ours is None else given.unionByName(ours.select(*given.columns))


_COMMITTED_SQL = """
SELECT batch_id, arg_min(lo, attempt) AS lo, arg_min(hi, attempt) AS hi, arg_min(logged_at, attempt) AS committed_at
FROM batch_log WHERE status = 'committed' GROUP BY batch_id
"""


def batch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: bounds and status of its last attempt, attempts, and its commit."""
    return B.batch_status(read_table(spark, tables_dir, "batch_log"))


BATCH_STATUS_SQL = """
SELECT batch_id, arg_max(lo, attempt) AS lo, arg_max(hi, attempt) AS hi, count(*) AS attempts,
       arg_max(status, attempt) AS final_status, bool_or(status = 'committed') AS committed,
       min(CASE WHEN status = 'committed' THEN logged_at END) AS committed_at
FROM batch_log GROUP BY batch_id
"""


def latest_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently committed batch, or no row when nothing committed."""
    committed = B.committed_batches(read_table(spark, tables_dir, "batch_log"))
    top = committed.agg(F.max("batch_id").alias("top"))
    return committed.join(top, committed["batch_id"] == top["top"], "inner").select("batch_id", "lo", "hi")


LATEST_SNAPSHOT_SCAN_SQL = f"""
WITH c AS ({_COMMITTED_SQL}) SELECT batch_id, lo, hi FROM c WHERE batch_id = (SELECT max(batch_id) FROM c)
"""


def incremental_extract(spark: SparkSession, tables_dir: str, now: float | None = None) -> DataFrame:
    """Rides after the committed high-water mark and up to `now`, as delivered."""
    _, lo = B.high_water_mark(read_table(spark, tables_dir, "batch_log"))
    return prep.time_range_filter(rides(spark, tables_dir), "time_stamp", lo, max(float(data_end(spark, tables_dir) if now is None else now), lo))


INCREMENTAL_EXTRACT_SQL = f"""
SELECT * FROM ride_records
WHERE time_stamp > (SELECT coalesce(max(hi), {INITIAL_MARK}) FROM batch_log WHERE status = 'committed')
  AND time_stamp <= {_DATA_END_SQL}
"""


def resume_after_failure(spark: SparkSession, tables_dir: str, now: float | None = None) -> DataFrame:
    """The batch to run next and its bounds: after the last commit, up to `now`."""
    batch_id, lo, hi = B.next_batch(read_table(spark, tables_dir, "batch_log"), data_end(spark, tables_dir) if now is None else now)
    return spark.createDataFrame([(batch_id, lo, hi)], "batch_id BIGINT, lo DOUBLE, hi DOUBLE")


RESUME_AFTER_FAILURE_SQL = f"""
WITH c AS (SELECT coalesce(max(batch_id), 0) + 1 AS batch_id, coalesce(max(hi), {INITIAL_MARK}) AS lo
           FROM batch_log WHERE status = 'committed')
SELECT batch_id, lo, greatest({_DATA_END_SQL}, lo) AS hi FROM c
"""


def increment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rides and readings whose event time falls in each committed increment."""
    return B.increment_sizes(read_table(spark, tables_dir, "batch_log"), rides(spark, tables_dir),
                             readings(spark, tables_dir))


INCREMENT_SIZES_SQL = f"""
WITH c AS ({_COMMITTED_SQL})
SELECT c.batch_id, c.lo, c.hi,
       (SELECT count(DISTINCT ride_id) FROM ride_records r WHERE r.time_stamp > c.lo AND r.time_stamp <= c.hi) AS rides,
       (SELECT count(DISTINCT reading_id) FROM weather_readings w WHERE w.time_stamp > c.lo AND w.time_stamp <= c.hi) AS readings
FROM c
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that arrived after the increment covering their time had committed."""
    return B.late_rows(rides(spark, tables_dir), read_table(spark, tables_dir, "batch_log"), "ride_id")


def _late_sql(table: str, id_col: str, extra: str = "") -> str:
    return f"""
WITH c AS ({_COMMITTED_SQL}),
x AS (SELECT DISTINCT {id_col}, {extra} time_stamp, ingested_at FROM {table} WHERE time_stamp IS NOT NULL),
m AS (SELECT x.*, c.batch_id, c.committed_at FROM x JOIN c ON x.time_stamp > c.lo AND x.time_stamp <= c.hi
      QUALIFY row_number() OVER (PARTITION BY x.{id_col} ORDER BY c.batch_id) = 1)
SELECT {id_col}, {extra} batch_id, time_stamp, ingested_at, committed_at,
       (epoch_us(ingested_at) - epoch_us(committed_at)) / 1e6 AS delay_seconds
FROM m WHERE ingested_at > committed_at
"""


LATE_ARRIVALS_SQL = _late_sql("ride_records", "ride_id")


def late_weather_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after the increment covering their time had committed."""
    return B.late_rows(readings(spark, tables_dir), read_table(spark, tables_dir, "batch_log"), "reading_id",
                       extra=("location",))


LATE_WEATHER_ARRIVALS_SQL = _late_sql("weather_readings", "reading_id", "location,")


def replay_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features each committed increment produced from the rows that had arrived by its commit."""
    return B.replay_increments(rides(spark, tables_dir), readings(spark, tables_dir),
                               read_table(spark, tables_dir, "batch_log"))


REPLAY_INCREMENTS_SQL = f"""
WITH c AS ({_COMMITTED_SQL}),
w AS (SELECT DISTINCT c.batch_id, x.reading_id, x.time_stamp, x.location, x.temp, x.clouds, x.pressure, x.rain, x.humidity
      FROM weather_readings x JOIN c ON x.time_stamp > c.lo AND x.time_stamp <= c.hi AND x.ingested_at <= c.committed_at),
h AS (SELECT batch_id, location, floor(time_stamp / 3600) AS hk,
             avg(CAST(CAST(temp AS FLOAT) AS DOUBLE)) AS avg_temp, avg(CAST(CAST(clouds AS FLOAT) AS DOUBLE)) AS avg_clouds,
             avg(CAST(CAST(pressure AS FLOAT) AS DOUBLE)) AS avg_pressure, avg(CAST(CAST(rain AS FLOAT) AS DOUBLE)) AS avg_rain,
             avg(CAST(CAST(humidity AS FLOAT) AS DOUBLE)) AS avg_humidity
      FROM w GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT c.batch_id, x.ride_id, x.time_stamp, x.destination, x.source, x.cab_type, x.name, x.distance, x.price
      FROM ride_records x JOIN c ON x.time_stamp > c.lo AND x.time_stamp <= c.hi AND x.ingested_at <= c.committed_at),
j AS (SELECT r.ride_id, r.destination, r.source, r.cab_type, r.name, r.distance,
             CAST(((CAST(floor(r.time_stamp / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
             CAST(isodow(DATE '1970-01-01' + CAST(floor(r.time_stamp / 86400) AS INTEGER)) - 1 AS INTEGER) AS dayofweek,
             h.avg_temp, h.avg_clouds, h.avg_pressure, h.avg_rain, h.avg_humidity, r.price, r.batch_id
      FROM r JOIN h ON r.batch_id = h.batch_id AND r.source = h.location AND floor(r.time_stamp / 3600) = h.hk
      QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY r.batch_id) = 1)
SELECT * FROM j
"""


def increment_join_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed increment: its rides, how many the whole-table join keeps and how many the increment keeps."""
    log = read_table(spark, tables_dir, "batch_log")
    batches = B.committed_batches(log).select("batch_id", "lo", "hi")
    in_range = B.assign_to_batches(rides(spark, tables_dir).select("ride_id", "time_stamp"), batches)
    kept_full = features(spark, tables_dir).select("ride_id", F.lit(1).alias("_full"))
    kept_inc = B.replay_increments(rides(spark, tables_dir), readings(spark, tables_dir), log).select(
        "ride_id", F.col("batch_id").alias("_inc_batch"))
    flagged = (in_range.select("batch_id", "ride_id").distinct()
               .join(kept_full, "ride_id", "left").join(kept_inc, "ride_id", "left"))
    counts = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rides"), F.count("_full").alias("kept_full"),
        F.count(F.when(F.col("_inc_batch") == F.col("batch_id"), F.lit(1))).alias("kept_increment"))
    out = batches.join(counts, "batch_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("batch_id", z("rides").alias("rides"), z("kept_full").alias("kept_full"),
                      z("kept_increment").alias("kept_increment"),
                      (z("kept_full") - z("kept_increment")).alias("lost"))


INCREMENT_JOIN_LOSS_SQL = f"""
WITH c AS ({_COMMITTED_SQL}),
f AS ({PREPARE_FEATURES_SQL}),
ri AS ({REPLAY_INCREMENTS_SQL}),
x AS (SELECT DISTINCT c.batch_id, r.ride_id FROM ride_records r JOIN c ON r.time_stamp > c.lo AND r.time_stamp <= c.hi),
g AS (SELECT x.batch_id, count(*) AS rides, count(f.ride_id) AS kept_full,
             count(CASE WHEN ri.batch_id = x.batch_id THEN 1 END) AS kept_increment
      FROM x LEFT JOIN f ON x.ride_id = f.ride_id LEFT JOIN ri ON x.ride_id = ri.ride_id GROUP BY x.batch_id)
SELECT c.batch_id, CAST(coalesce(g.rides, 0) AS BIGINT) AS rides, CAST(coalesce(g.kept_full, 0) AS BIGINT) AS kept_full,
       CAST(coalesce(g.kept_increment, 0) AS BIGINT) AS kept_increment,
       CAST(coalesce(g.kept_full, 0) - coalesce(g.kept_increment, 0) AS BIGINT) AS lost
FROM c LEFT JOIN g ON c.batch_id = g.batch_id
"""


def prepare_features_increment(spark: SparkSession, tables_dir: str, now: float | None = None,
                               feature_root: str | None = None, own_log: str | None = None) -> DataFrame:
    """Prepare the next increment, write it under a new batch id, then commit the batch.

    The rows are written first, replacing only that batch's partition, and
    the commit row is appended after the write succeeded. A failure before
    the commit leaves the mark where it was, so the rerun takes the same
    batch id and bounds and its write replaces the partial one.
    """
    own_log = own_log or table_path(spark, "batch_log", tables_dir)
    feature_root = feature_root or table_path(spark, "increment_features", tables_dir)
    log = batch_log(spark, tables_dir, own_log)
    batch_id, lo, hi = B.next_batch(log, data_end(spark, tables_dir) if now is None else now)
    cut_rides = prep.time_range_filter(rides(spark, tables_dir), "time_stamp", lo, hi)
    cut_weather = prep.time_range_filter(readings(spark, tables_dir), "time_stamp", lo, hi)
    rows = prep.prepare_features(cut_rides, cut_weather).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(feature_root))
    attempt = log.where(F.col("batch_id") == batch_id).agg(F.max("attempt")).first()[0] or 0
    commit = spark.createDataFrame([(batch_id, lo, hi, "committed", attempt + 1)],
                                   "batch_id BIGINT, lo DOUBLE, hi DOUBLE, status STRING, attempt INT")
    append_rows(commit.withColumn("logged_at", F.current_timestamp()), own_log)
    return increment_features(spark, tables_dir, batch_id, feature_root)


def increment_features(spark: SparkSession, tables_dir: str, batch_id: int, feature_root: str | None = None) -> DataFrame:
    """The stored feature rows of one committed increment; only its partition is read."""
    schema = prep.feature_schema(rides(spark, tables_dir)).add("batch_id", LongType())
    stored = spark.read.schema(schema).parquet(feature_root or table_path(spark, "increment_features", tables_dir))
    return stored.where(F.col("batch_id") == int(batch_id)).select(*FEATURE_OUTPUT, "batch_id")


def load_weather(spark: SparkSession, tables_dir: str, store: str | None = None) -> str:
    """Add every daily load of readings (by UTC date of arrival) to the stored hourly weather; returns its path.

    A reading that arrives again belongs to its first load.
    """
    store = store or table_path(spark, "hourly_weather", tables_dir)
    weather = readings(spark, tables_dir)
    arrived = F.date_format(F.timestamp_seconds(F.floor(F.unix_micros(F.min("ingested_at")) / F.lit(SECONDS_PER_DAY * 1_000_000)) * SECONDS_PER_DAY), "yyyy-MM-dd")
    first = weather.groupBy(*(c for c in weather.columns if c != "ingested_at")).agg(arrived.alias("load"))
    hourly_store.add_loads(first, store)
    return store


def update_hourly_weather(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Hourly weather after all daily loads, with the number of loads that brought readings for each hour and the last one."""
    found = hourly_store.hourly_weather(spark, load_weather(spark, tables_dir, store))
    return found.select("location", "date", "hour", *MEANS, "n_readings", "n_loads", "last_load")


UPDATE_HOURLY_WEATHER_SQL = """
WITH r AS (SELECT reading_id, time_stamp, location, temp, clouds, pressure, rain, humidity,
                  strftime(timezone('UTC', min(ingested_at)), '%Y-%m-%d') AS load
           FROM weather_readings WHERE time_stamp IS NOT NULL GROUP BY ALL)
SELECT location, strftime(make_timestamp(CAST(floor(time_stamp) * 1000000 AS BIGINT)), '%Y-%m-%d') AS date,
       CAST(((CAST(floor(time_stamp / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
       avg(CAST(CAST(temp AS FLOAT) AS DOUBLE)) AS avg_temp, avg(CAST(CAST(clouds AS FLOAT) AS DOUBLE)) AS avg_clouds,
       avg(CAST(CAST(pressure AS FLOAT) AS DOUBLE)) AS avg_pressure, avg(CAST(CAST(rain AS FLOAT) AS DOUBLE)) AS avg_rain,
       avg(CAST(CAST(humidity AS FLOAT) AS DOUBLE)) AS avg_humidity,
       count(DISTINCT reading_id) AS n_readings, count(DISTINCT load) AS n_loads, max(load) AS last_load
FROM r GROUP BY 1, 2, 3
"""


def repaired_features(rides: DataFrame, stored: DataFrame, hourly: DataFrame, batches: DataFrame) -> DataFrame:
    """Features of every ride in a committed increment, from whole hourly means, with the first such increment and its `stored` row.

    Finding the increment and removing copies is one aggregate, and the weather comes last, so no shuffle carries it.
    """
    hour = (F.floor(F.col("time_stamp") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR).cast("double").alias("time_stamp")
    covered = B.assign_to_batches(rides.where(F.col("source").isNotNull()), batches.select("batch_id", "lo", "hi"))
    once = covered.groupBy("ride_id", hour, "destination", "source", "cab_type", "name", "distance", "price").agg(F.min("batch_id").alias("batch_id"))
    known = [c for c in stored.columns if c != "ride_id"]
    return prep.features_of_distinct(once.join(stored, "ride_id", "left"), hourly, extra=("batch_id", *known), count_as="readings")


def repair_increments(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored features of committed increments up to date with rides and readings that came late.

    `store` holds each increment's features in its own partition and is
    filled first when empty. A ride is 'added' if it had no stored row, 'updated'
    if its means had come from fewer readings, else 'same'. Only increments with
    added or updated rides are rewritten, so repairing again changes nothing. The means come from
    the stored hourly weather, to which each load of readings was added once.
    """
    store = store or fresh_path(spark, "increment-store")
    log, batches = read_table(spark, tables_dir, "batch_log"), B.committed_batches(read_table(spark, tables_dir, "batch_log"))

    def replace(rows: DataFrame) -> None:
        (rows.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(store))

    schema = prep.feature_schema(rides(spark, tables_dir)).add("readings", LongType()).add("batch_id", LongType())
    if read_if_exists(spark, store) is None:
        replace(B.replay_increments(rides(spark, tables_dir), readings(spark, tables_dir), log, count_as="readings")
                .select(*schema.names))
    stored = spark.read.schema(schema).parquet(store).where("ride_id is not null").select("ride_id", F.col("readings").alias("had"), F.col("batch_id").alias("was_in"))

    hourly = hourly_store.hourly_weather(spark, load_weather(spark, tables_dir)).withColumnRenamed("n_readings", "readings")
    repaired = repaired_features(rides(spark, tables_dir), stored, hourly, batches)
    change = F.when(F.col("had").isNull(), "added").when(F.col("had") < F.col("readings"), "updated").otherwise("same")
    report = fresh_path(spark, "repaired-increments")
    repaired.withColumn("change", change).write.parquet(report)
    rows = spark.read.parquet(report)
    moved = F.col("was_in") != F.col("batch_id")
    stale = rows.where((F.col("change") != "same") | moved).select(F.explode(F.array("batch_id", "was_in")).alias("batch_id")).distinct()
    # An increment that lost its last ride keeps one row without an id, since its part can only be replaced by rows.
    replace(stale.where("batch_id is not null").join(rows, "batch_id", "left").select(*schema.names))
    return rows.select(*FEATURE_OUTPUT, "batch_id", "change")


def needed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed increments whose snapshots are still needed: the newest, and those behind versions in production."""
    versions = read_table(spark, tables_dir, "model_versions")
    live = registry.promotion_history(versions, read_table(spark, tables_dir, "promotion_events")).where("stage = 'Production'")
    behind = versions.join(live.select("model_name", "version"), ["model_name", "version"], "left_semi").select("batch_id", F.lit("production").alias("kept_for"))
    committed = B.committed_batches(read_table(spark, tables_dir, "batch_log")).select("batch_id")
    newest = committed.agg(F.max("batch_id").alias("batch_id")).select("batch_id", F.lit("newest").alias("kept_for"))
    return committed.join(newest.union(behind), "batch_id").groupBy("batch_id").agg(F.min("kept_for").alias("kept_for"))


def expire_snapshots(spark: SparkSession, tables_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Remove the snapshots of increments that neither training nor the production model needs; tell what became of each.

    A new store is filled first with the features of every committed increment. Snapshots that a reader has open are deleted when it is done.
    """
    if store is None:
        store = SnapshotStore(spark)
        log = read_table(spark, tables_dir, "batch_log")
        store.publish(B.replay_increments(rides(spark, tables_dir), readings(spark, tables_dir), log), B.committed_batches(log))
    needed = needed_snapshots(spark, tables_dir)
    store.keep_only(r["batch_id"] for r in needed.select("batch_id").collect())
    return store.published().join(needed, "batch_id", "left").select("batch_id", "n_rows", "kept_for")


EXPIRE_SNAPSHOTS_SQL = f"""
WITH c AS (SELECT DISTINCT batch_id FROM batch_log WHERE status = 'committed'),
n AS (SELECT batch_id, count(*) AS n_rows FROM ({REPLAY_INCREMENTS_SQL}) GROUP BY batch_id),
p AS (SELECT DISTINCT v.batch_id FROM model_versions v
      JOIN (SELECT model_name, arg_max(challenger_version, seq) AS version FROM promotion_events WHERE promoted GROUP BY 1) USING (model_name, version))
SELECT c.batch_id, CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN c.batch_id = (SELECT max(batch_id) FROM c) THEN 'newest' WHEN p.batch_id IS NOT NULL THEN 'production' END AS kept_for
FROM c LEFT JOIN n USING (batch_id) LEFT JOIN p USING (batch_id)
"""
