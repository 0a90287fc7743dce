"""Model history jobs: versions, stages, production spans, parameters, best trials and retraining cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.config import MODEL_NAME
from cabcast.operators import batches as B
from cabcast.operators import registry, tuning
from cabcast.storage import read_table


def resolve_model_versions(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME) -> DataFrame:
    """The model's latest registered version and its production version."""
    return registry.resolve_model_versions(read_table(spark, tables_dir, "model_versions"),
                                           read_table(spark, tables_dir, "promotion_events"), model_name)


RESOLVE_MODEL_VERSIONS_SQL = f"""
SELECT '{MODEL_NAME}' AS model_name,
       (SELECT CAST(max(version) AS INTEGER) FROM model_versions WHERE model_name = '{MODEL_NAME}') AS latest_version,
       (SELECT CAST(arg_max(challenger_version, seq) AS INTEGER) FROM (SELECT DISTINCT * FROM promotion_events)
        WHERE promoted AND model_name = '{MODEL_NAME}') AS production_version
"""


def promotion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage of every registered version derived from the promotion decisions."""
    return registry.promotion_history(read_table(spark, tables_dir, "model_versions"),
                                      read_table(spark, tables_dir, "promotion_events"))


PROMOTION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT model_name, seq, challenger_version, decided_at FROM promotion_events WHERE promoted),
s AS (SELECT model_name, challenger_version AS version, seq, decided_at,
             lead(decided_at) OVER (PARTITION BY model_name ORDER BY seq) AS next_at,
             lead(seq) OVER (PARTITION BY model_name ORDER BY seq) IS NULL AS is_last FROM d),
v AS (SELECT model_name, version, arg_min(decided_at, seq) AS promoted_at, arg_min(next_at, seq) AS archived_at,
             bool_or(is_last) AS is_production FROM s GROUP BY 1, 2),
r AS (SELECT DISTINCT model_name, version FROM model_versions WHERE version IS NOT NULL)
SELECT r.model_name, CAST(r.version AS INTEGER) AS version,
       CASE WHEN coalesce(v.is_production, false) THEN 'Production' WHEN v.promoted_at IS NOT NULL THEN 'Archived'
            ELSE 'None' END AS stage,
       v.promoted_at, v.archived_at
FROM r LEFT JOIN v ON r.model_name = v.model_name AND r.version = v.version
"""


def production_version_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored prediction, the version in production when it was scored."""
    return registry.production_version_asof(read_table(spark, tables_dir, "fare_predictions"),
                                            read_table(spark, tables_dir, "promotion_events"))


PRODUCTION_VERSION_ASOF_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, model_name, version, scored_at FROM fare_predictions),
d AS (SELECT DISTINCT model_name, seq, challenger_version, decided_at FROM promotion_events WHERE promoted),
m AS (SELECT p.prediction_id, p.version, d.challenger_version
      FROM p LEFT JOIN d ON p.model_name = d.model_name AND d.decided_at <= p.scored_at
      QUALIFY row_number() OVER (PARTITION BY p.prediction_id ORDER BY d.decided_at DESC NULLS LAST, d.seq DESC NULLS LAST) = 1)
SELECT prediction_id, CAST(version AS INTEGER) AS version, CAST(challenger_version AS INTEGER) AS production_version,
       coalesce(version = challenger_version, false) AS is_production
FROM m
"""


def run_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded best parameters of every run, one row per run and parameter."""
    return registry.run_params(read_table(spark, tables_dir, "model_versions"))


RUN_PARAMS_SQL = """
SELECT run_id, version, k AS key, params[k] AS value
FROM (SELECT run_id, CAST(version AS INTEGER) AS version, params, unnest(map_keys(params)) AS k FROM model_versions)
"""


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training run, the tuning trial with the highest score (lowest trial on ties)."""
    return tuning.best_trial(read_table(spark, tables_dir, "tuning_trials"))


BEST_TRIAL_SQL = """
SELECT run_id, trial, alpha, max_iter, penalty, l1_ratio, score FROM tuning_trials WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score DESC, trial) = 1
"""


def trials_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much higher the tuning error of past runs would be had they stopped after each number of trials."""
    versions = read_table(spark, tables_dir, "model_versions").where("version is not null")
    return tuning.trials_needed(read_table(spark, tables_dir, "tuning_trials"), versions)


TRIALS_NEEDED_SQL = """
WITH t AS (SELECT run_id, trial, score, max(score) OVER (PARTITION BY run_id) AS final FROM tuning_trials
           WHERE score IS NOT NULL AND run_id IN (SELECT run_id FROM model_versions WHERE version IS NOT NULL)),
s AS (SELECT k.trial, t.run_id, max(t.score) AS best, any_value(t.final) AS final
      FROM (SELECT DISTINCT trial FROM t WHERE final <> 0) k JOIN t ON t.trial <= k.trial WHERE t.final <> 0 GROUP BY 1, 2)
SELECT trial, count(*) AS n_runs, avg(best / final - 1) AS mean_excess, avg(CAST(best = final AS DOUBLE)) AS share_final
FROM s GROUP BY trial
"""


def retrain_cycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed increment: its training run, trials, version, decision and how long each step took."""
    return registry.retrain_cycles(B.committed_batches(read_table(spark, tables_dir, "batch_log")),
                                   read_table(spark, tables_dir, "model_versions"),
                                   read_table(spark, tables_dir, "tuning_trials"),
                                   read_table(spark, tables_dir, "promotion_events"))


RETRAIN_CYCLE_REPORT_SQL = """
WITH c AS (SELECT batch_id, arg_min(lo, attempt) AS lo, arg_min(hi, attempt) AS hi,
                  arg_min(logged_at, attempt) AS committed_at
           FROM batch_log WHERE status = 'committed' GROUP BY batch_id),
t AS (SELECT run_id, count(DISTINCT trial) AS trials FROM tuning_trials GROUP BY run_id),
d AS (SELECT model_name, CAST(challenger_version AS INTEGER) AS version, arg_max(decided_at, seq) AS decided_at,
             arg_max(promoted, seq) AS promoted
      FROM (SELECT DISTINCT * FROM promotion_events) GROUP BY 1, 2),
j AS (SELECT c.*, v.run_id, CAST(v.version AS INTEGER) AS version, v.created_at, v.model_name
      FROM c LEFT JOIN model_versions v ON c.batch_id = v.batch_id)
SELECT j.batch_id, j.lo, j.hi, j.committed_at, j.run_id, j.version, CAST(coalesce(t.trials, 0) AS BIGINT) AS trials,
       j.created_at, (epoch_us(j.created_at) - epoch_us(j.committed_at)) / 1e6 AS train_seconds,
       d.decided_at, (epoch_us(d.decided_at) - epoch_us(j.created_at)) / 1e6 AS decide_seconds,
       d.promoted,
       CASE WHEN j.run_id IS NULL THEN 'no run' WHEN j.version IS NULL THEN 'not registered'
            WHEN d.promoted IS NULL THEN 'no decision' WHEN d.promoted THEN 'promoted'
            ELSE 'kept production' END AS outcome
FROM j LEFT JOIN t ON j.run_id = t.run_id
LEFT JOIN d ON j.model_name = d.model_name AND j.version = d.version
"""
