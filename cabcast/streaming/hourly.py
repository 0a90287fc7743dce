"""Streaming preparation: hourly weather windows and rides joined to them as they complete.

Both streams are read in arrival order. Event time is the epoch-seconds
`time_stamp`; a watermark of 48 hours lets rows arrive up to two days late
and bounds the state: duplicate ids, open windows and rides waiting for
their zone-hour are dropped from state once the watermark passes them.

* `hourly_weather` is a windowed aggregate in append mode: each (location,
  hour) is emitted once, when the watermark passes the end of the hour.
* `prepare_features_stream` joins rides to those emitted windows on zone and
  window, a stream-stream inner join whose state is evicted by the same
  watermark. A ride is emitted once, when its zone-hour is final.

Sinks write parquet with a checkpoint, so a restart resumes from the last
committed micro-batch and neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcast.config import MEANS, MEASURES
from cabcast.functions.columns import float32_rounded
from cabcast.functions.temporal import day_of_week, epoch_to_timestamp, hour_of_day

LATENESS = "48 hours"
WINDOW = "1 hour"


def _timed(stream: DataFrame, id_col: str, cols) -> DataFrame:
    """Rows with a time, event_time added, watermarked, each id once."""
    timed = (stream.where(F.col("time_stamp").isNotNull())
             .select(id_col, "time_stamp", *cols, epoch_to_timestamp("time_stamp").alias("event_time"))
             .withWatermark("event_time", LATENESS))
    # copies share the id and the event time, so the pair dedupes within the watermark
    return timed.dropDuplicates([id_col, "event_time"])


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Mean measures per location and one-hour event-time window, one row per completed window."""
    timed = _timed(readings, "reading_id", ["location", *MEASURES])
    return timed.groupBy("location", F.window("event_time", WINDOW).alias("window")).agg(
        *[F.avg(float32_rounded(m)).alias(f"avg_{m}") for m in MEASURES])


def hourly_weather_rows(readings: DataFrame) -> DataFrame:
    """The windows as (location, window_start, means)."""
    return hourly_weather(readings).select("location", F.col("window.start").alias("window_start"), *MEANS)


def prepare_features_stream(rides: DataFrame, readings: DataFrame) -> DataFrame:
    """The feature table as a stream: each ride with its zone-hour's weather once that hour is final."""
    hourly = hourly_weather(readings).where(F.col("location").isNotNull()).select(
        F.col("location").alias("zone"), F.col("window").alias("weather_window"), *MEANS)
    r = _timed(rides, "ride_id", ["destination", "source", "cab_type", "name", "distance", "price"])
    r = r.where(F.col("source").isNotNull()).withColumn("ride_window", F.window("event_time", WINDOW))
    joined = r.join(hourly, (r["source"] == hourly["zone"]) & (r["ride_window"] == hourly["weather_window"]), "inner")
    return joined.select(
        "ride_id", "destination", "source", "cab_type", "name", "distance",
        hour_of_day("time_stamp").alias("hour"), day_of_week("time_stamp").alias("dayofweek"), *MEANS, "price")


def write_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a parquet table with a checkpoint (exactly-once file sink)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


HOURLY_WEATHER_STREAM_SQL = """
WITH w AS (SELECT DISTINCT reading_id, time_stamp, location, temp, clouds, pressure, rain, humidity
           FROM weather_readings WHERE time_stamp IS NOT NULL)
SELECT location, make_timestamp(CAST(floor(time_stamp / 3600) AS BIGINT) * 3600000000) AS window_start,
       avg(CAST(CAST(temp AS FLOAT) AS DOUBLE)) AS avg_temp,
       avg(CAST(CAST(clouds AS FLOAT) AS DOUBLE)) AS avg_clouds,
       avg(CAST(CAST(pressure AS FLOAT) AS DOUBLE)) AS avg_pressure,
       avg(CAST(CAST(rain AS FLOAT) AS DOUBLE)) AS avg_rain,
       avg(CAST(CAST(humidity AS FLOAT) AS DOUBLE)) AS avg_humidity
FROM w GROUP BY 1, 2
"""
