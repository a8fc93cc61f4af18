"""Reports over grid-search specs and the trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators import search as R
from tabspark.sources.tables import read_table


def _specs(spark, d):
    return read_table(spark, d, "search_specs")


def _trials(spark, d):
    return read_table(spark, d, "search_trials")


def expand_search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.expand_grid(_specs(spark, data_dir))


def latest_trial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_trial_results(_trials(spark, data_dir))


def resume_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pending_trials(R.expand_grid(_specs(spark, data_dir)), _trials(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_trial(R.latest_trial_results(_trials(spark, data_dir)))


def checkpoint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.checkpoint_state(_specs(spark, data_dir), _trials(spark, data_dir))


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.search_progress(_specs(spark, data_dir), _trials(spark, data_dir))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trial_leaderboard(R.latest_trial_results(_trials(spark, data_dir)))


def hyperparameter_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hyperparameter_marginals(_specs(spark, data_dir), _trials(spark, data_dir))


def trial_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trial_log_mismatches(_specs(spark, data_dir), _trials(spark, data_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_AXES = [("scaler", "scalers"), ("lr", "learning_rates"), ("decay", "decay_rates"), ("momentum", "momentums"),
         ("arch", "architectures"), ("epochs", "epochs_range")]


def _grid_select() -> str:
    cols, stride = [], "1"
    for name, lst in reversed(_AXES):
        cols.append(f"{lst}[((trial_idx // ({stride})) % len({lst})) + 1] AS {name}")
        stride = f"{stride} * len({lst})"
    return ", ".join(reversed(cols))


_SIZE = " * ".join(f"len({lst})" for _, lst in _AXES)
EXPAND_SEARCH_GRID_SQL = f"""
WITH t AS (SELECT *, unnest(range(CAST({_SIZE} AS BIGINT))) AS trial_idx FROM search_specs)
SELECT search_id, trial_idx, {_grid_select()} FROM t"""
_PARAMS = ["scaler", "lr", "decay", "momentum", "arch", "epochs"]
_VALID = "(test_mse IS NOT NULL AND NOT (lower(CAST(test_mse AS VARCHAR)) IN ('nan', '-nan')))"
LATEST_TRIAL_RESULTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM search_trials),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id, trial_idx ORDER BY finished_at DESC,
        CASE WHEN {_VALID} THEN 0 ELSE 1 END, CASE WHEN {_VALID} THEN test_mse END ASC) AS rn FROM d)
SELECT search_id, trial_idx, trial_id, scaler, lr, decay, momentum, arch, epochs, n_folds, test_mse, test_mae,
  finished_at FROM r WHERE rn = 1"""
_MATCH = " AND ".join(f"l.{c} = g.{c}" for c in ["search_id", "trial_idx", *_PARAMS])
RESUME_GRID_SEARCH_SQL = f"""
WITH g AS ({EXPAND_SEARCH_GRID_SQL})
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM search_trials l WHERE {_MATCH})"""
BEST_TRIAL_SQL = f"""
WITH l AS ({LATEST_TRIAL_RESULTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY test_mse, trial_idx) AS rn
      FROM l WHERE isfinite(test_mse))
SELECT search_id, trial_idx, trial_id, scaler, lr, decay, momentum, arch, epochs, n_folds, test_mse, test_mae
FROM r WHERE rn = 1"""
TRIAL_LEADERBOARD_SQL = f"""
WITH l AS ({LATEST_TRIAL_RESULTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY test_mse, trial_idx) AS rank
      FROM l WHERE isfinite(test_mse))
SELECT search_id, CAST(rank AS INTEGER) AS rank, trial_idx, test_mse, test_mae FROM r WHERE rank <= 10"""
SEARCH_PROGRESS_SQL = f"""
WITH g AS ({EXPAND_SEARCH_GRID_SQL}),
done AS (SELECT g.search_id, g.trial_idx FROM g WHERE EXISTS (SELECT 1 FROM search_trials l WHERE {_MATCH})),
l AS ({LATEST_TRIAL_RESULTS_SQL}),
ds AS (SELECT d.search_id, count(*) AS n_done,
         count(*) FILTER (WHERE l.test_mse IS NULL OR NOT isfinite(l.test_mse)) AS n_failed,
         max(d.trial_idx) AS max_logged_idx
       FROM done d LEFT JOIN l ON d.search_id = l.search_id AND d.trial_idx = l.trial_idx GROUP BY d.search_id),
dup AS (SELECT search_id, count(*) - count(DISTINCT trial_idx) AS n_duplicate_rows FROM search_trials
        GROUP BY search_id)
SELECT s.search_id, CAST({_SIZE} AS BIGINT) AS grid_size, coalesce(n_done, 0) AS n_done,
  coalesce(n_failed, 0) AS n_failed, CAST({_SIZE} AS BIGINT) - coalesce(n_done, 0) AS n_pending, s.current_idx,
  max_logged_idx, coalesce(n_duplicate_rows, 0) AS n_duplicate_rows
FROM search_specs s LEFT JOIN ds ON s.search_id = ds.search_id LEFT JOIN dup ON s.search_id = dup.search_id"""
TRIAL_LOG_MISMATCHES_SQL = f"""
WITH g AS ({EXPAND_SEARCH_GRID_SQL}),
sz AS (SELECT search_id, CAST({_SIZE} AS BIGINT) AS size FROM search_specs),
j AS (SELECT l.trial_id, l.search_id, l.trial_idx,
        CASE WHEN sz.search_id IS NULL THEN 'unknown_search'
             WHEN l.trial_idx < 0 OR l.trial_idx >= sz.size THEN 'index_out_of_range'
             WHEN {' OR '.join(f'l.{c} IS DISTINCT FROM g.{c}' for c in _PARAMS)} THEN 'parameter_mismatch'
        END AS reason
      FROM search_trials l LEFT JOIN sz ON l.search_id = sz.search_id
      LEFT JOIN g ON l.search_id = g.search_id AND l.trial_idx = g.trial_idx)
SELECT * FROM j WHERE reason IS NOT NULL"""
