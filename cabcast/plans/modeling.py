"""Model-building jobs: feature stages, fits, cross-validation, search and training runs.

Model rows are the prepared features with distance, price and the five
weather means known. Learned state (levels, means, deviations, moment
matrices, coefficients) is bounded by the number of inputs and levels, not
by the rows, so only it reaches the driver; every pass over rows is a
distributed aggregate or a narrow projection.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.config import CATEGORICAL, FEATURE_COLUMNS, MEANS, MODEL_NAME, NUMERIC, TARGET
from cabcast.operators import features as feat
from cabcast.operators import prepare as prep
from cabcast.operators import regression as reg
from cabcast.operators import tuning
from cabcast.operators.metrics import r2_expr, squared_error
from cabcast.plans.preparation import PREPARE_FEATURES_SQL, features, newest_snapshot, publish_snapshot
from cabcast.storage import append_new, append_rows, claimed_number, cut_lineage, fresh_path, read_if_exists, read_table, table_path

# One-hot fitting cut: rows before 2026-03-23 00:00 UTC learn the levels.
FIT_CUT = 1774224000.0

FIT_ALPHA = 0.01
FIT_PENALTY = "l2"
ONE_FEATURE_ALPHA = 0.5
N_TRIALS = 30
SEARCH_SEED = 42
FOLDS = 5


def model_rows(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return prep.model_rows(features(spark, tables_dir, extra=extra))


MODEL_ROWS_SQL = (f"SELECT * FROM ({PREPARE_FEATURES_SQL}) WHERE distance IS NOT NULL AND price IS NOT NULL AND "
                  + " AND ".join(f"{m} IS NOT NULL" for m in MEANS))


def _sql_cyclic(d: str, h: str, wp: float, hp: float) -> str:
    a, b = 2 * math.pi / wp, 2 * math.pi / hp
    return (f"cos({d} * {a!r}) AS dow_cos, sin({d} * {a!r}) AS dow_sin, "
            f"cos({h} * {b!r}) AS hour_cos, sin({h} * {b!r}) AS hour_sin")


def cyclic_transformer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's calendar stage (periods 6 and 23) applied to the prepared rows."""
    out = feat.cyclic_transform(features(spark, tables_dir))
    return out.select("ride_id", "dow_cos", "dow_sin", "hour_cos", "hour_sin")


CYCLIC_TRANSFORMER_SQL = f"SELECT ride_id, {_sql_cyclic('dayofweek', 'hour', 6, 23)} FROM ({PREPARE_FEATURES_SQL})"


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels of each categorical input over the model rows."""
    return feat.category_levels(model_rows(spark, tables_dir))


CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) AS levels, "
    f"CAST(count(DISTINCT {c}) AS INTEGER) AS n_levels FROM ({MODEL_ROWS_SQL})" for c in CATEGORICAL)


def dummy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of the categorical inputs over levels of the whole training set."""
    rows = cut_lineage(model_rows(spark, tables_dir))
    return feat.dummy_columns(rows, feat.learn_levels(rows))


DUMMY_COLUMNS_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT DISTINCT '{c}' AS col, {c} AS level FROM m WHERE {c} IS NOT NULL" for c in CATEGORICAL)})
SELECT m.ride_id, l.col AS "column", l.level,
       CAST(coalesce(CASE l.col {" ".join(f"WHEN '{c}' THEN m.{c} = l.level" for c in CATEGORICAL)} END, false) AS INTEGER) AS value
FROM m CROSS JOIN l
"""


def one_hot_encode(spark: SparkSession, tables_dir: str, cut: float = FIT_CUT) -> DataFrame:
    """Level positions of the categorical inputs, levels learned on rows before `cut`."""
    rows = cut_lineage(model_rows(spark, tables_dir, extra=("time_stamp",)))
    levels = feat.learn_levels(rows.where(F.col("time_stamp") < F.lit(float(cut))))
    return feat.one_hot_indices(rows, levels)


def _one_hot_sql(cut: float = FIT_CUT) -> str:
    base = MODEL_ROWS_SQL.replace("SELECT r.ride_id,", "SELECT r.time_stamp, r.ride_id,")
    lv = " UNION ALL ".join(
        f"SELECT '{c}' AS col, list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) AS levels "
        f"FROM m WHERE time_stamp < {cut}" for c in CATEGORICAL)
    parts = " UNION ALL ".join(f"SELECT ride_id, '{c}' AS col, {c} AS v FROM m" for c in CATEGORICAL)
    return f"""
WITH m AS ({base}), l AS ({lv}), x AS ({parts})
SELECT x.ride_id, x.col AS "column",
       CAST(CASE WHEN list_position(coalesce(l.levels, []), x.v) > 0 THEN list_position(l.levels, x.v) - 1 END AS INTEGER) AS level_index,
       CAST(coalesce(len(l.levels), 0) AS INTEGER) AS n_levels
FROM x LEFT JOIN l ON x.col = l.col
"""


ONE_HOT_ENCODE_SQL = _one_hot_sql()


def _model_inputs(spark, tables_dir):
    """The model rows with their calendar cycles, stored once: statistics are learned on them before they are transformed."""
    return reg.model_input_frame(cut_lineage(model_rows(spark, tables_dir)))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten numeric inputs centred and scaled by mean and population deviation."""
    rows = _model_inputs(spark, tables_dir)
    return feat.standard_scale(rows, feat.scaling_stats(rows, NUMERIC))


def _scaled_sql() -> str:
    cyc = _sql_cyclic("dayofweek", "hour", 6, 23)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC)
    z = ", ".join(f"CASE WHEN s.s_{c} > 1e-12 * greatest(1.0, abs(s.m_{c})) THEN (x.{c} - s.m_{c}) / s.s_{c} "
                  f"ELSE 0.0 END AS {c}" for c in NUMERIC)
    return f"""
WITH x AS (SELECT *, {cyc} FROM ({MODEL_ROWS_SQL})), s AS (SELECT {stats} FROM x)
SELECT x.ride_id, {z} FROM x CROSS JOIN s
"""


STANDARD_SCALE_SQL = _scaled_sql()


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model row's design vector: scaled numerics, then indicators."""
    rows = _model_inputs(spark, tables_dir)
    return feat.assemble_features(rows, feat.scaling_stats(rows, NUMERIC), feat.learn_levels(rows))


def linear_regression(spark: SparkSession, tables_dir: str, alpha: float = ONE_FEATURE_ALPHA) -> DataFrame:
    """Penalised fit of price on distance for each penalty kind, from one aggregate pass.

    The one-input problem has a closed form in the covariance and variance,
    so all three fits come from a single partial aggregate over the rides.
    """
    r = read_table(spark, tables_dir, "ride_records").select("ride_id", "distance", "price")
    r = r.distinct().where(F.col("distance").isNotNull() & F.col("price").isNotNull())
    m = r.agg(F.covar_pop("distance", "price").alias("cov"), F.var_pop("distance").alias("var"),
              F.avg("distance").alias("mx"), F.avg("price").alias("my"))
    kinds = F.array(*[F.struct(F.lit(p).alias("penalty"), F.lit(rho).alias("l1_ratio"))
                      for p, rho in (("l1", 1.0), ("l2", 0.0), ("elasticnet", 0.5))])
    k = m.select("*", F.inline(kinds))
    soft = F.signum("cov") * F.greatest(F.abs("cov") - F.lit(alpha) * F.col("l1_ratio"), F.lit(0.0))
    denom = F.col("var") + F.lit(alpha) * (F.lit(1.0) - F.col("l1_ratio"))
    w = F.when(denom > 0, soft / denom).otherwise(F.lit(0.0))
    return k.select("penalty", "l1_ratio", w.alias("coefficient"),
                    (F.col("my") - w * F.col("mx")).alias("intercept"))


def _linear_regression_sql(alpha: float = ONE_FEATURE_ALPHA) -> str:
    return f"""
WITH r AS (SELECT DISTINCT ride_id, distance, price FROM ride_records WHERE distance IS NOT NULL AND price IS NOT NULL),
m AS (SELECT covar_pop(distance, price) AS c, var_pop(distance) AS v, avg(distance) AS mx, avg(price) AS my FROM r),
k AS (SELECT * FROM (VALUES ('l1', 1.0), ('l2', 0.0), ('elasticnet', 0.5)) t(penalty, l1_ratio)),
w AS (SELECT k.penalty, CAST(k.l1_ratio AS DOUBLE) AS l1_ratio, m.mx, m.my,
             CASE WHEN m.v + {alpha} * (1 - k.l1_ratio) > 0
                  THEN sign(m.c) * greatest(abs(m.c) - {alpha} * k.l1_ratio, 0) / (m.v + {alpha} * (1 - k.l1_ratio))
                  ELSE 0 END AS coefficient FROM m CROSS JOIN k)
SELECT penalty, l1_ratio, coefficient, my - coefficient * mx AS intercept FROM w
"""


LINEAR_REGRESSION_SQL = _linear_regression_sql()


def fit_model_rows(rows: DataFrame, alpha: float = FIT_ALPHA, penalty: str = FIT_PENALTY,
                   l1_ratio: float = 0.0, max_iter: int | None = None, levels=None) -> reg.FareModel:
    levels = feat.learn_levels(rows) if levels is None else levels
    return reg.fit_fare_model(rows, levels, alpha, penalty, l1_ratio, max_iter)


def fit_fare_model(spark: SparkSession, tables_dir: str, alpha: float = FIT_ALPHA, penalty: str = FIT_PENALTY,
                   l1_ratio: float = 0.0, model_path: str | None = None) -> DataFrame:
    """Fit the whole fare model on the model rows, save it as one unit, report its coefficients."""
    rows = cut_lineage(model_rows(spark, tables_dir))
    model = fit_model_rows(rows, alpha, penalty, l1_ratio)
    path = model_path or fresh_path(spark, "model")
    model.save(spark, path)
    return reg.FareModel.load(spark, path).coefficient_frame(spark)


def batch_predict(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every prepared row with distance and means known using the saved default model."""
    prepared = cut_lineage(features(spark, tables_dir))
    path = model_path or fresh_path(spark, "model")
    fit_model_rows(prep.model_rows(prepared)).save(spark, path)
    model = reg.FareModel.load(spark, path)
    scored = prepared.where(prep.scoring_rows_filter())
    return model.transform(scored).select("ride_id", "prediction")


def cross_validate(spark: SparkSession, tables_dir: str, alpha: float = FIT_ALPHA, penalty: str = FIT_PENALTY,
                   l1_ratio: float = 0.0, k: int = FOLDS) -> DataFrame:
    """Five contiguous folds in ride_id order: per fold, the MSE of a fit on the other four."""
    rows = cut_lineage(model_rows(spark, tables_dir))
    levels = feat.learn_levels(rows)
    moms, shift, sizes = tuning.fold_moments(rows, levels, k)
    errors = tuning.cv_fold_errors(moms, shift, alpha, penalty, l1_ratio, k)
    return spark.createDataFrame([(f, n, e) for f, n, e in errors], "fold INT, n_test BIGINT, mse DOUBLE")


def hyperparameter_search(spark: SparkSession, tables_dir: str, n_trials: int = N_TRIALS, seed: int = SEARCH_SEED,
                          k: int = FOLDS, trials_path: str | None = None) -> DataFrame:
    """Thirty random settings scored by five-fold cross-validation; appended to a trials table."""
    rows = cut_lineage(model_rows(spark, tables_dir))
    levels = feat.learn_levels(rows)
    moms, shift, _ = tuning.fold_moments(rows, levels, k)
    trials = tuning.search(spark, moms, shift, n_trials, seed, k)
    path = trials_path or table_path(spark, "search_trials", tables_dir)
    append_rows(trials.withColumns({"seed": F.lit(seed), "folds": F.lit(k), "searched_at": F.current_timestamp()}), path)
    return trials


# ---------------------------------------------------------------------------
# Training runs and the version registry
# ---------------------------------------------------------------------------

INPUT_TYPES = {"destination": "string", "source": "string", "cab_type": "string", "name": "string",
               "distance": "double", "hour": "integer", "dayofweek": "integer"}


def signature_json(rows: DataFrame) -> str:
    """The model's twelve inputs with their types and whether nulls occurred in the fitted rows."""
    inputs = [c for c in FEATURE_COLUMNS if c != TARGET]
    nulls = rows.agg(*[F.max(F.col(c).isNull()).alias(c) for c in inputs]).first()
    spec = [{"name": c, "type": INPUT_TYPES.get(c, "double"), "required": not bool(nulls[c])} for c in inputs]
    return json.dumps({"inputs": spec, "outputs": [{"type": "tensor", "tensor-spec": {"dtype": "float64", "shape": [-1]}}]})


def input_example_json(rows: DataFrame) -> str | None:
    """The second fitted row in ride_id order as JSON, the example stored with a version.

    Found with two small aggregates (the two lowest ids) rather than a sort.
    """
    low = rows.agg(F.min("ride_id").alias("a")).first()["a"]
    if low is None:
        return None
    nxt = rows.where(F.col("ride_id") > F.lit(low)).agg(F.min("ride_id").alias("b")).first()["b"]
    pick = low if nxt is None else nxt
    inputs = [c for c in FEATURE_COLUMNS if c != TARGET]
    row = rows.where(F.col("ride_id") == F.lit(pick)).select(*inputs).first()
    return json.dumps(row.asDict())


VERSIONS_SCHEMA = ("run_id BIGINT, model_name STRING, version INT, batch_id BIGINT, params MAP<STRING,STRING>, "
                   "signature STRING, input_example STRING, model_path STRING, run_key STRING")


def registered_versions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Given version history plus versions registered by this library (with model paths)."""
    given = read_table(spark, tables_dir, "model_versions").select(
        "run_id", "model_name", F.col("version").cast("int").alias("version"), "batch_id", "params", "signature",
        "input_example", F.lit(None).cast("string").alias("model_path"), "created_at")
    ours = read_if_exists(spark, path or table_path(spark, "model_versions", tables_dir))
    return given if ours is None else given.unionByName(ours.select(*given.columns))


def register_version(spark: SparkSession, tables_dir: str, model: reg.FareModel, fitted_rows: DataFrame,
                     batch_id: int, model_name: str = MODEL_NAME, path: str | None = None,
                     run_key: str | None = None, version: int | None = None) -> dict:
    """Save `model` and append it to the version table, as the model's next version unless `version` names one.

    A run that may be repeated after a failure names itself by `run_key`: it
    registers one version, and a repetition gets that version back. Writers at the same time get different versions.
    """
    path = path or table_path(spark, "model_versions", tables_dir)
    ours = read_if_exists(spark, path)
    if run_key is not None and ours is not None:
        known = ours.where((F.col("model_name") == model_name) & (F.col("run_key") == run_key)).first()
        if known is not None:
            return known.asDict()
    history = registered_versions(spark, tables_dir, path)
    top = history.agg(F.max(F.when(F.col("model_name") == model_name, F.col("version"))).alias("v"),
                      F.max("run_id").alias("r")).first()
    version = version or claimed_number(spark, path, f"version-{model_name}", int(top["v"] or 0) + 1)
    model_path = fresh_path(spark, f"model-{version}")
    model.save(spark, model_path)
    params = {k: str(v) for k, v in model.params.items() if v is not None}
    row = {"run_id": claimed_number(spark, path, "run", int(top["r"] or 0) + 1), "model_name": model_name, "version": version, "batch_id": int(batch_id),
           "params": params, "signature": signature_json(fitted_rows), "input_example": input_example_json(fitted_rows),
           "model_path": model_path, "run_key": run_key}
    frame = spark.createDataFrame([row], VERSIONS_SCHEMA).withColumn("created_at", F.current_timestamp())
    append_rows(frame, path)
    return row


def save_model_version(spark: SparkSession, tables_dir: str, batch_id: int = 1) -> DataFrame:
    """Fit the default fare model on the published train split and register it as the next version."""
    publish_snapshot(spark, tables_dir, batch_id)
    train = prep.model_rows(newest_snapshot(spark, tables_dir)).where(F.col("split") == "train")
    model = fit_model_rows(train)
    row = register_version(spark, tables_dir, model, train, batch_id)
    return spark.createDataFrame([row], VERSIONS_SCHEMA).drop("run_key")


def _score(model: reg.FareModel, rows: DataFrame) -> dict:
    out = model.transform(rows).agg(
        F.count(F.lit(1)).alias("n"), F.avg(squared_error()).alias("mse"), r2_expr().alias("r2")).first()
    return {"n": int(out["n"]), "mse": out["mse"], "r2": out["r2"] if out["n"] else None}


def train_on_snapshot(spark: SparkSession, tables_dir: str, snapshot: DataFrame, batch_id: int,
                      n_trials: int = N_TRIALS, seed: int = SEARCH_SEED, k: int = FOLDS,
                      register: bool = True, run_key: str | None = None) -> dict | None:
    """Tune, refit and score on one snapshot (model rows with a `split` column).

    Returns None when either split is empty, in which case nothing is
    registered. Fewer than k train rows give one fold each; a single row
    leaves nothing to compare, and the first candidate is fitted.
    """
    train = snapshot.where(F.col("split") == "train")
    test = snapshot.where(F.col("split") == "test")
    counts = {r["split"]: r["n"] for r in snapshot.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    if n_train == 0 or n_test == 0:
        return None
    k = min(k, n_train)
    levels = feat.learn_levels(train)
    moms, shift, _ = tuning.fold_moments(train, levels, k)
    trials = tuning.search(spark, moms, shift, n_trials, seed, k)
    best = tuning.best_trial(trials.withColumn("run", F.lit(0)), ("run",)).first() or trials.orderBy("trial").first()
    total = None
    for m in moms.values():
        total = m if total is None else total + m
    fit = reg.fit_moments(total, best["alpha"], reg.penalty_ratio(best["penalty"], best["l1_ratio"]), shift)
    params = {"alpha": best["alpha"], "max_iter": best["max_iter"], "penalty": best["penalty"],
              "l1_ratio": best["l1_ratio"]}
    model = reg.model_from_fit(fit, NUMERIC, levels, params)
    scored = _score(model, test)
    out = dict(params, r2_score=scored["r2"], mse=scored["mse"], n_train=n_train, n_test=n_test, model=model,
               trials=trials)
    if register:
        out["registered"] = register_version(spark, tables_dir, model, train, batch_id, run_key=run_key)
    return out


TRAIN_SCHEMA = ("alpha DOUBLE, max_iter INT, penalty STRING, l1_ratio DOUBLE, r2_score DOUBLE, mse DOUBLE, "
                "n_train BIGINT, n_test BIGINT")


def record_run(spark: SparkSession, tables_dir: str, result: dict, batch_id: int) -> None:
    """Append the run's trials and its run row (parameters and test metrics)."""
    reg_row = result["registered"]
    trials = result["trials"].withColumn("run_id", F.lit(reg_row["run_id"]).cast("bigint"))
    append_new(trials, table_path(spark, "tuning_trials", tables_dir), ["run_id", "trial"])
    run = spark.createDataFrame([(reg_row["run_id"], reg_row["model_name"], reg_row["version"], int(batch_id),
                                  result["alpha"], result["max_iter"], result["penalty"], result["l1_ratio"],
                                  result["n_test"], result["r2_score"], result["mse"])],
                                "run_id BIGINT, model_name STRING, version INT, batch_id BIGINT, alpha DOUBLE, "
                                "max_iter INT, penalty STRING, l1_ratio DOUBLE, n BIGINT, r2_score DOUBLE, mse DOUBLE")
    append_new(run, table_path(spark, "run_metrics", tables_dir), ["run_id"])


def train_fare_model(spark: SparkSession, tables_dir: str, batch_id: int = 1, n_trials: int = N_TRIALS,
                     seed: int = SEARCH_SEED) -> DataFrame:
    """Tune and fit on the published train split, score its test split, record the run and the new version."""
    publish_snapshot(spark, tables_dir, batch_id)
    snapshot = prep.model_rows(newest_snapshot(spark, tables_dir))
    result = train_on_snapshot(spark, tables_dir, snapshot, batch_id, n_trials, seed)
    if result is None:
        return spark.createDataFrame([], TRAIN_SCHEMA)
    record_run(spark, tables_dir, result, batch_id)
    return spark.createDataFrame([(result["alpha"], result["max_iter"], result["penalty"], result["l1_ratio"],
                                   result["r2_score"], result["mse"], result["n_train"], result["n_test"])],
                                 TRAIN_SCHEMA)


def least_squares_test_mse(snapshot: DataFrame) -> float | None:
    """Test MSE of an unpenalised least-squares fit on the same design (for quality checks)."""
    train = snapshot.where(F.col("split") == "train")
    test = snapshot.where(F.col("split") == "test")
    levels = feat.learn_levels(train)
    model = reg.fit_fare_model(train, levels, alpha=0.0, penalty="l2")
    return _score(model, test)["mse"]
