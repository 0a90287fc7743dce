"""Error reports and champion-challenger tests over stored fare predictions.

Pairs are the distinct predictions joined to the distinct priced rides on
ride_id. Every report is a grouped partial aggregate over the pairs; the
bootstrap jobs expand each pair into its replicates inside the task and
aggregate per replicate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.config import MODEL_NAME
from cabcast.functions import temporal
from cabcast.operators import bootstrap as boot
from cabcast.operators import metrics
from cabcast.operators import registry
from cabcast.plans.modeling import registered_versions
from cabcast.storage import append_new, append_rows, claimed_number, cut_lineage, read_if_exists, read_table, table_path

REPLICATES = 500
SEED = 42
LEVEL = 0.05


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fare_predictions")


def pairs(spark: SparkSession, tables_dir: str, ride_cols=("price",),
          prediction_cols=("prediction_id", "model_name", "version", "prediction")) -> DataFrame:
    """Distinct predictions of rides with a known price, with the ride columns asked for."""
    return metrics.scored_pairs(predictions(spark, tables_dir), read_table(spark, tables_dir, "ride_records"),
                                ride_cols, prediction_cols).withColumn("version", F.col("version").cast("int"))


PAIRS_SQL = """
SELECT p.prediction_id, p.ride_id, p.model_name, CAST(p.version AS INTEGER) AS version, p.prediction, p.scored_at,
       r.price, r.source, r.cab_type, r.name, r.time_stamp, (r.price - p.prediction) * (r.price - p.prediction) AS se
FROM (SELECT DISTINCT prediction_id, ride_id, model_name, version, prediction, scored_at FROM fare_predictions) p
JOIN (SELECT DISTINCT ride_id, price, source, cab_type, name, time_stamp FROM ride_records WHERE price IS NOT NULL) r
  ON p.ride_id = r.ride_id
"""


def mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared fare error of each model version."""
    return metrics.mse_by(pairs(spark, tables_dir), ["model_name", "version"])


MSE_SQL = f"SELECT model_name, version, count(*) AS n, avg(se) AS mse FROM ({PAIRS_SQL}) GROUP BY 1, 2"


def mse_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared fare error per model version, operator and product."""
    p = pairs(spark, tables_dir, ride_cols=("price", "cab_type", "name"))
    return metrics.mse_by(p, ["model_name", "version", "cab_type", "name"])


MSE_BY_PRODUCT_SQL = (f"SELECT model_name, version, cab_type, name, count(*) AS n, avg(se) AS mse "
                      f"FROM ({PAIRS_SQL}) GROUP BY 1, 2, 3, 4")

_R2_SQL = ("CASE WHEN var_pop(price) * count(*) > 0 THEN 1 - sum(se) / (var_pop(price) * count(*)) "
           "WHEN sum(se) = 0 THEN 1.0 ELSE 0.0 END")


def r2_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination per model version and pickup zone."""
    p = pairs(spark, tables_dir, ride_cols=("price", "source"))
    return metrics.r2_by(p, ["model_name", "version", "source"])


R2_BY_ZONE_SQL = f"SELECT model_name, version, source, count(*) AS n, {_R2_SQL} AS r2 FROM ({PAIRS_SQL}) GROUP BY 1, 2, 3"


def residual_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual and squared error per model version and UTC hour of the ride."""
    p = pairs(spark, tables_dir, ride_cols=("price", "time_stamp")).where(F.col("time_stamp").isNotNull())
    p = p.withColumn("hour", temporal.hour_of_day("time_stamp"))
    return metrics.residual_stats_by(p, ["model_name", "version", "hour"])


RESIDUAL_BY_HOUR_SQL = f"""
SELECT model_name, version, CAST(((CAST(floor(time_stamp / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
       count(*) AS n, avg(price - prediction) AS mean_residual, avg(se) AS mse
FROM ({PAIRS_SQL}) WHERE time_stamp IS NOT NULL GROUP BY 1, 2, 3
"""


def residual_by_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual and squared error per model version and surge multiplier.

    The fare model has no surge input, so a positive mean residual that grows
    with the multiplier shows how much of the error surge pricing explains.
    """
    p = pairs(spark, tables_dir, ride_cols=("price", "surge_multiplier"))
    return metrics.residual_stats_by(p, ["model_name", "version", "surge_multiplier"])


RESIDUAL_BY_SURGE_SQL = """
SELECT p.model_name, CAST(p.version AS INTEGER) AS version, r.surge_multiplier, count(*) AS n,
       avg(r.price - p.prediction) AS mean_residual, avg((r.price - p.prediction) * (r.price - p.prediction)) AS mse
FROM (SELECT DISTINCT ride_id, prediction_id, model_name, version, prediction FROM fare_predictions) p
JOIN (SELECT DISTINCT ride_id, surge_multiplier, price FROM ride_records WHERE price IS NOT NULL) r
  ON p.ride_id = r.ride_id
GROUP BY 1, 2, 3
"""


def daily_version_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model version's fare error per UTC date of scoring."""
    p = pairs(spark, tables_dir, prediction_cols=("prediction_id", "model_name", "version", "prediction", "scored_at"))
    p = p.withColumn("date", temporal.date_key(F.unix_micros("scored_at") / F.lit(1e6)))
    return p.groupBy("model_name", "version", "date").agg(
        F.count(F.lit(1)).alias("n"), F.avg(metrics.squared_error()).alias("mse"),
        F.avg(F.col("price") - F.col("prediction")).alias("mean_residual"))


DAILY_VERSION_MSE_SQL = f"""
SELECT model_name, version, strftime(timezone('UTC', scored_at), '%Y-%m-%d') AS date, count(*) AS n,
       avg(se) AS mse, avg(price - prediction) AS mean_residual
FROM ({PAIRS_SQL}) GROUP BY 1, 2, 3
"""


def run_metrics_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Best parameters and test metrics of every registered run, appended once per run."""
    versions = read_table(spark, tables_dir, "model_versions")
    rows = registry.run_metrics(versions, pairs(spark, tables_dir))
    path = path or table_path(spark, "run_metrics", tables_dir)
    table = append_new(rows, path, ["run_id"])
    return table.join(versions.select("run_id"), "run_id", "left_semi")


RUN_METRICS_TABLE_SQL = f"""
WITH m AS (SELECT model_name, version, count(*) AS n, {_R2_SQL} AS r2_score, avg(se) AS mse
           FROM ({PAIRS_SQL}) GROUP BY 1, 2)
SELECT v.run_id, v.model_name, CAST(v.version AS INTEGER) AS version, v.batch_id,
       TRY_CAST(map_extract(v.params, 'alpha')[1] AS DOUBLE) AS alpha,
       TRY_CAST(TRY_CAST(map_extract(v.params, 'max_iter')[1] AS DOUBLE) AS INTEGER) AS max_iter,
       map_extract(v.params, 'penalty')[1] AS penalty,
       TRY_CAST(map_extract(v.params, 'l1_ratio')[1] AS DOUBLE) AS l1_ratio,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n, m.r2_score, m.mse
FROM model_versions v LEFT JOIN m ON v.model_name = m.model_name AND v.version = m.version
WHERE v.version IS NOT NULL
"""


def compared_pair(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME) -> tuple[int | None, int | None]:
    """(champion, challenger): the two highest versions with stored predictions.

    Each day the newest version and the production version before it score
    the same rides, so these two are the latest compared pair.
    """
    top = (predictions(spark, tables_dir).where(F.col("model_name") == model_name)
           .select("version").distinct().orderBy(F.desc("version")).limit(2).collect())
    vs = [int(r["version"]) for r in top]
    if not vs:
        return None, None
    return (vs[1] if len(vs) > 1 else None), vs[0]


def champion_before(decisions: DataFrame, model_name: str, challenger: int) -> int | None:
    """The version in production when the challenger was first decided on, or now if it never was."""
    own = decisions.where((F.col("model_name") == model_name))
    first = own.where(F.col("challenger_version") == int(challenger)).agg(F.min("seq")).first()[0]
    earlier = own.where(F.col("promoted") & (F.col("challenger_version") != int(challenger)))
    if first is not None:
        earlier = earlier.where(F.col("seq") < first)
    found = earlier.agg(F.max_by("challenger_version", "seq")).first()[0]
    return None if found is None else int(found)


def _version_pairs(spark, tables_dir, model_name, version):
    if version is None:
        version = compared_pair(spark, tables_dir, model_name)[1]
    if version is None:
        return pairs(spark, tables_dir).limit(0)
    return cut_lineage(pairs(spark, tables_dir).where((F.col("model_name") == model_name) & (F.col("version") == int(version))))


def bootstrap_resample(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME,
                       version: int | None = None, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """Bootstrap draw counts per (replicate, prediction) of one version's pairs."""
    p = _version_pairs(spark, tables_dir, model_name, version)
    w = boot.resample_weights(p.select("prediction_id"), "prediction_id", replicates, seed)
    return w.select(F.col("replicate").cast("int"), "prediction_id", F.col("weight").cast("int"))


def bootstrap_mse(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME,
                  version: int | None = None, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """MSE of each bootstrap resample of one version's predictions."""
    p = _version_pairs(spark, tables_dir, model_name, version)
    out = boot.bootstrap_mse(p, "prediction_id", (), replicates, seed)
    return out.select(F.col("replicate").cast("int"), "mse")


def bootstrap_mse_interval(spark: SparkSession, tables_dir: str, replicates: int = REPLICATES,
                           seed: int = SEED) -> DataFrame:
    """Each version's test mse with the 2.5% and 97.5% percentiles of its bootstrap MSEs.

    All versions are resampled in one pass, independently (salted by version);
    the percentiles are exact over the replicates of each version.
    """
    p = cut_lineage(pairs(spark, tables_dir))
    keys = ["model_name", "version"]
    reps = boot.bootstrap_mse(p, "prediction_id", keys, replicates, seed)
    bounds = reps.groupBy(*keys).agg(F.percentile("mse", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    full = metrics.mse_by(p, keys)
    return full.join(bounds, keys, "left").select(
        *keys, "n", "mse", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))


def two_sample_ttest(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME,
                     version_a: int | None = None, version_b: int | None = None,
                     alternative: str = "less") -> DataFrame:
    """Pooled t-test of whether version a's squared errors are smaller on average than b's.

    By default a is the newest version with predictions and b the one before it.
    """
    if version_a is None or version_b is None:
        champion, challenger = compared_pair(spark, tables_dir, model_name)
        version_a = challenger if version_a is None else version_a
        version_b = champion if version_b is None else version_b
    compared = F.col("version").isin([v for v in (version_a, version_b) if v is not None])
    p = pairs(spark, tables_dir).where((F.col("model_name") == model_name) & compared).withColumn("se", metrics.squared_error())
    stats = boot.two_sample_stats(p, "version", "se", version_a, version_b)
    return boot.pooled_t_test(stats, alternative).select(
        "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value")


def common_rides(spark: SparkSession, tables_dir: str, champion_of, model_name: str | None = None) -> DataFrame:
    """Priced rides scored by two versions of a model, one row per (pair of versions, ride).

    `champion_of` maps each prediction row to the version it is compared
    with: predictions are joined on (model_name, ride_id), which emits the
    version pairs of each ride; a ride is scored by few versions (each day by
    the newest and the production one).
    """
    p = pairs(spark, tables_dir, prediction_cols=("prediction_id", "model_name", "version", "prediction"))
    if model_name is not None:
        p = p.where(F.col("model_name") == model_name)
    a = p.select("model_name", "ride_id", "price", F.col("version").alias("champion"),
                 F.col("prediction").alias("pred_champion"))
    b = p.select("model_name", "ride_id", F.col("version").alias("challenger"),
                 F.col("prediction").alias("pred_challenger"))
    joined = a.join(b, ["model_name", "ride_id"], "inner")
    return joined.where(champion_of(F.col("champion"), F.col("challenger")))


def compare_all_version_pairs(spark: SparkSession, tables_dir: str, replicates: int = REPLICATES,
                              seed: int = SEED, level: float = LEVEL) -> DataFrame:
    """The bootstrap champion-challenger test for every pair of versions with common priced rides."""
    common = common_rides(spark, tables_dir, lambda ch, cl: ch < cl)
    out = boot.compare_versions(common, replicates=replicates, seed=seed, level=level)
    return out.select("model_name", F.col("champion").cast("int"), F.col("challenger").cast("int"),
                      "n_pairs", "champion_mse", "challenger_mse", "p_value", "promoted")


def evaluate_and_promote(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME,
                         champion: int | None = None, challenger: int | None = None,
                         replicates: int = REPLICATES, seed: int = SEED, level: float = LEVEL,
                         decisions_path: str | None = None) -> DataFrame:
    """Bootstrap test of a challenger against the champion; record the decision.

    Defaults: the challenger is the newest version with predictions, the
    champion the version that was in production before it. The decision row is appended
    to the decision table (once per challenger); stages then follow from
    all decisions (see `promotion_history`).
    """
    if challenger is None:
        challenger = compared_pair(spark, tables_dir, model_name)[1]
    if challenger is None:
        raise ValueError(f"model {model_name!r} has no version to evaluate")
    if champion is None:
        champion = champion_before(decisions_table(spark, tables_dir, decisions_path), model_name, challenger)
    if champion is None:
        row = spark.createDataFrame(
            [(model_name, None, int(challenger), None, None, None, True)],
            "model_name STRING, champion INT, challenger INT, champion_mse DOUBLE, challenger_mse DOUBLE, "
            "p_value DOUBLE, promoted BOOLEAN")
    else:
        common = common_rides(spark, tables_dir, lambda ch, cl: (ch == int(champion)) & (cl == int(challenger)),
                              model_name)
        row = boot.compare_versions(common, replicates=replicates, seed=seed, level=level).select(
            "model_name", F.col("champion").cast("int"), F.col("challenger").cast("int"),
            "champion_mse", "challenger_mse", "p_value", "promoted")
    decided = row.collect()
    if not decided:
        raise ValueError(f"versions {champion} and {challenger} scored no common priced ride")
    decision = decided[0]
    record_decision(spark, tables_dir, decision, decisions_path)
    return spark.createDataFrame([decision], row.schema)


def decisions_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Given promotion decisions plus those this library appended, one row per decision."""
    given = registry.distinct_decisions(read_table(spark, tables_dir, "promotion_events")).select(
        "decision_id", "model_name", "seq", F.col("challenger_version").cast("int").alias("challenger_version"),
        "promoted", "decided_at")
    ours = read_if_exists(spark, path or table_path(spark, "decisions", tables_dir))
    return given if ours is None else given.unionByName(ours.select(*given.columns))


def record_decision(spark: SparkSession, tables_dir: str, decision, path: str | None = None) -> None:
    """Append a decision after all earlier ones; each pair of versions is decided only once.

    It promotes the challenger only while the champion it was compared with is in production, so a
    late comparison never archives a version it did not test.
    """
    path = path or table_path(spark, "decisions", tables_dir)
    earlier = decisions_on(spark, path, decision["model_name"], decision["challenger"])
    if any(d["champion"] == decision["champion"] for d in earlier):
        return
    known = decisions_table(spark, tables_dir, path)
    production = registry.production_versions(known).where(F.col("model_name") == decision["model_name"]).first()
    promoted = decision["promoted"] and (production["production_version"] if production else None) == decision["champion"]
    top = known.agg(F.max("seq").alias("s"), F.max("decision_id").alias("d")).first()
    row = spark.createDataFrame(
        [(claimed_number(spark, path, "decision", (top["d"] or 0) + 1), decision["model_name"],
          claimed_number(spark, path, "seq", (top["s"] or 0) + 1), decision["champion"], int(decision["challenger"]),
          bool(promoted), decision["champion_mse"], decision["challenger_mse"], decision["p_value"])],
        "decision_id BIGINT, model_name STRING, seq BIGINT, champion INT, challenger_version INT, promoted BOOLEAN, "
        "champion_mse DOUBLE, challenger_mse DOUBLE, p_value DOUBLE",
    )
    append_rows(row.withColumn("decided_at", F.current_timestamp()), path)


def decisions_on(spark: SparkSession, path: str, model_name: str, challenger: int) -> list[dict]:
    """The decisions appended at `path` on one challenger, in order."""
    ours = read_if_exists(spark, path)
    if ours is None:
        return []
    found = ours.where((F.col("model_name") == model_name) & (F.col("challenger_version") == int(challenger)))
    return [r.asDict() for r in found.withColumnRenamed("challenger_version", "challenger").orderBy("seq").collect()]


def model_stages(spark: SparkSession, tables_dir: str, decisions_path: str | None = None) -> DataFrame:
    """Stage of every version after all decisions, the recorded ones and those appended here.

    A promoted challenger becomes 'Production' and the version before it
    'Archived', as `promotion_history` derives from the decision order.
    """
    return registry.promotion_history(registered_versions(spark, tables_dir),
                                      decisions_table(spark, tables_dir, decisions_path))


def version_drift_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's daily error per pickup zone and its change since the version's previous scoring day there.

    Daily errors are a partial aggregate per (version, zone, date); the change
    is a lag over each (version, zone) series, whose length is the number of
    scoring days, not the number of predictions.
    """
    p = pairs(spark, tables_dir, ride_cols=("price", "source"),
              prediction_cols=("prediction_id", "model_name", "version", "prediction", "scored_at"))
    p = p.withColumn("date", temporal.date_key(F.unix_micros("scored_at") / F.lit(1e6)))
    daily = p.groupBy("model_name", "version", "source", "date").agg(
        F.count(F.lit(1)).alias("n"), F.avg(metrics.squared_error()).alias("mse"))
    w = Window.partitionBy("model_name", "version", "source").orderBy("date")
    return daily.select("model_name", "version", "source", "date", "n", "mse",
                        F.lag("date").over(w).alias("previous_date"),
                        (F.col("mse") - F.lag("mse").over(w)).alias("mse_change"))


VERSION_DRIFT_BY_ZONE_SQL = f"""
WITH d AS (SELECT model_name, version, source, strftime(timezone('UTC', scored_at), '%Y-%m-%d') AS date,
                  count(*) AS n, avg(se) AS mse
           FROM ({PAIRS_SQL}) GROUP BY 1, 2, 3, 4)
SELECT model_name, version, source, date, n, mse,
       lag(date) OVER (PARTITION BY model_name, version, source ORDER BY date) AS previous_date,
       mse - lag(mse) OVER (PARTITION BY model_name, version, source ORDER BY date) AS mse_change
FROM d
"""
