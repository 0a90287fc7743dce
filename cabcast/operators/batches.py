"""Incremental preparation bookkeeping over the batch commit log.

Each attempt to prepare a 15-minute increment `lo < time_stamp <= hi` leaves a
log row (batch_id, lo, hi, status, attempt, logged_at). A batch counts once it
has a 'committed' row; the high-water mark is the largest committed hi.

Rows are assigned to increments with an equi-join on hour buckets: each
increment lists the hour buckets it overlaps (increments are few and short),
a row joins the increments of its own bucket and keeps those whose range
contains its time. This avoids a range (nested-loop) join; the increment side
is small, so adaptive execution can broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.config import INITIAL_MARK, MEANS
from cabcast.functions.temporal import SECONDS_PER_HOUR, day_of_week
from cabcast.operators.prepare import hourly_average, with_hour_key
from cabcast.storage import cut_lineage

COMMITTED = "committed"


def committed_batches(batch_log: DataFrame) -> DataFrame:
    """Per committed batch: lo and hi of its earliest committed attempt and its commit time."""
    first = F.min(F.struct("attempt", "logged_at", "lo", "hi")).alias("c")
    return (batch_log.where(F.col("status") == COMMITTED).groupBy("batch_id").agg(first)
            .select("batch_id", "c.lo", "c.hi", F.col("c.logged_at").alias("committed_at")))


def batch_status(batch_log: DataFrame) -> DataFrame:
    """Per batch: lo and hi of its highest attempt, attempts, final status, whether and when it committed."""
    last = F.max(F.struct("attempt", "logged_at", "lo", "hi", "status")).alias("last")
    committed_at = F.min(F.when(F.col("status") == COMMITTED, F.col("logged_at"))).alias("committed_at")
    return batch_log.groupBy("batch_id").agg(
        last, F.count(F.lit(1)).alias("attempts"), committed_at,
    ).select(
        "batch_id", F.col("last.lo").alias("lo"), F.col("last.hi").alias("hi"), "attempts",
        F.col("last.status").alias("final_status"), F.col("committed_at").isNotNull().alias("committed"),
        "committed_at",
    )


def high_water_mark(batch_log: DataFrame) -> tuple[int, float]:
    """(largest committed batch_id or 0, largest committed hi or the initial mark)."""
    row = batch_log.where(F.col("status") == COMMITTED).agg(
        F.max("batch_id").alias("b"), F.max("hi").alias("hi")).first()
    return (int(row["b"]) if row["b"] is not None else 0,
            float(row["hi"]) if row["hi"] is not None else INITIAL_MARK)


def next_batch(batch_log: DataFrame, now: float) -> tuple[int, float, float]:
    """(batch_id, lo, hi) of the increment to run next; hi = max(now, lo)."""
    last_id, lo = high_water_mark(batch_log)
    return last_id + 1, lo, max(float(now), lo)


def assign_to_batches(rows: DataFrame, batches: DataFrame, ts: str = "time_stamp",
                      bucket_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Rows joined to every batch with lo < ts <= hi (equi-join on time buckets)."""
    # a time t in (lo, hi] falls in bucket floor(t / size), which lies between
    # floor(lo / size) and floor(hi / size)
    bucketed = batches.select(
        "*", F.explode(F.sequence(F.floor(F.col("lo") / bucket_seconds).cast("bigint"),
                                  F.floor(F.col("hi") / bucket_seconds).cast("bigint"))).alias("_bucket"))
    timed = rows.where(F.col(ts).isNotNull()).withColumn("_bucket", F.floor(F.col(ts) / bucket_seconds).cast("bigint"))
    # the increments side grows with time (one row per 15 minutes), not with the data
    joined = timed.join(bucketed, "_bucket", "inner")
    return joined.where((F.col(ts) > F.col("lo")) & (F.col(ts) <= F.col("hi"))).drop("_bucket")


def increment_sizes(batch_log: DataFrame, rides: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct rides and readings whose time falls in each committed increment (zeros kept)."""
    batches = committed_batches(batch_log).select("batch_id", "lo", "hi")
    r = assign_to_batches(rides.select("ride_id", "time_stamp"), batches).groupBy("batch_id").agg(
        F.countDistinct("ride_id").alias("rides"))
    w = assign_to_batches(readings.select("reading_id", "time_stamp"), batches).groupBy("batch_id").agg(
        F.countDistinct("reading_id").alias("readings"))
    return batches.join(r, "batch_id", "left").join(w, "batch_id", "left").select(
        "batch_id", "lo", "hi",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"))


def late_rows(rows: DataFrame, batch_log: DataFrame, id_col: str, extra=()) -> DataFrame:
    """Rows that arrived after the earliest committed increment covering their time had committed."""
    batches = committed_batches(batch_log)
    assigned = assign_to_batches(rows.select(id_col, "time_stamp", "ingested_at", *extra), batches)
    first = F.min(F.struct("batch_id", "committed_at")).alias("b")
    per_row = assigned.groupBy(id_col, "time_stamp", "ingested_at", *extra).agg(first)
    out = per_row.select(id_col, *extra, F.col("b.batch_id").alias("batch_id"), "time_stamp", "ingested_at",
                         F.col("b.committed_at").alias("committed_at"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("committed_at")) / F.lit(1e6)
    return out.where(F.col("ingested_at") > F.col("committed_at")).withColumn("delay_seconds", delay)


def replay_increments(rides: DataFrame, readings: DataFrame, batch_log: DataFrame, count_as: str | None = None) -> DataFrame:
    """Features each committed increment produced from the rows that had arrived by its commit.

    Rides and readings are cut to (lo, hi] and to ingested_at <= committed_at
    per batch; hourly means and the join are computed per batch, so readings
    outside an increment never count for it. A ride kept by several
    overlapping increments keeps the smallest batch_id. `count_as` adds the number of readings behind the means.
    """
    batches = committed_batches(batch_log)

    def arrived(df):
        return assign_to_batches(df, batches).where(F.col("ingested_at") <= F.col("committed_at")).drop(
            "lo", "hi", "committed_at")

    w_in = arrived(readings.select("reading_id", "time_stamp", "location", "temp", "clouds", "pressure",
                                   "rain", "humidity", "ingested_at")).drop("ingested_at").distinct()
    hourly = hourly_average(w_in, keys=("batch_id", "location"), id_col=None, count_as=count_as)
    r_in = arrived(rides.select("ride_id", "time_stamp", "destination", "source", "cab_type", "name",
                                "distance", "price", "ingested_at")).drop("ingested_at")
    rk = with_hour_key(r_in.where(F.col("source").isNotNull()))
    hk = cut_lineage(hourly.where(F.col("location").isNotNull()))  # its real size decides how the rides are joined
    joined = rk.join(hk, (rk["batch_id"] == hk["batch_id"]) & (rk["source"] == hk["location"])
                     & (rk["date"] == hk["date"]) & (rk["hour"] == hk["hour"]), "inner").select(
        rk["ride_id"], rk["destination"], rk["source"], rk["cab_type"], rk["name"], rk["distance"],
        rk["hour"], day_of_week(rk["time_stamp"]).alias("dayofweek"), *[hk[m] for m in MEANS], rk["price"],
        rk["batch_id"], *([hk[count_as]] if count_as else []))
    # the smallest batch per ride, as a partial aggregate (no sort): the min of
    # a struct led by batch_id; copies of a ride give equal structs
    cols = [c for c in joined.columns if c != "ride_id"]
    first = F.min(F.struct("batch_id", *[c for c in cols if c != "batch_id"])).alias("_first")
    kept = joined.groupBy("ride_id").agg(first)
    return kept.select("ride_id", *[F.col(f"_first.{c}").alias(c) for c in cols])
