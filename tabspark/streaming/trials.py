"""Streaming best trial per search over the append-only trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.search import BEST_COLUMNS, LOG_COLUMNS, TRIAL_KEY, best_trial
from tabspark.streaming.sinks import latest_per_key, read_batches, run_to_end, write_batch

TRIAL_DDL = ("trial_id string, search_id bigint, trial_idx bigint, scaler string, lr double, decay double, "
             "momentum double, arch array<int>, epochs int, n_folds int, test_mse double, test_mae double, "
             "finished_at timestamp")
BEST_DDL = ("search_id bigint, trial_idx bigint, trial_id string, scaler string, lr double, decay double, "
            "momentum double, arch array<int>, epochs int, n_folds int, test_mse double, test_mae double")


def trial_stream(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    return spark.readStream.schema(TRIAL_DDL).option("pathGlobFilter", pattern).parquet(path)


def latest_trials_stream(stream: DataFrame) -> DataFrame:
    """Streaming latest row per (search, trial index), with the batch tie rule."""
    valid = F.col("test_mse").isNotNull() & ~F.isnan("test_mse")
    rest = [c for c in LOG_COLUMNS if c not in TRIAL_KEY]
    key = F.struct(F.col("finished_at").alias("_o0"), valid.cast("int").alias("_o1"),
                   F.when(valid, -F.col("test_mse")).alias("_o2"), *[F.col(c) for c in rest])
    agg = stream.groupBy(*TRIAL_KEY).agg(F.max(key).alias("_b"))
    return agg.select(*TRIAL_KEY, *[F.col(f"_b.{c}").alias(c) for c in rest])


def best_trial_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep each search's best trial current as results are appended.

    The streaming aggregation emits the trials whose latest row changed; each
    batch recomputes the best only for the searches it touched, so a re-run
    that makes the current best worse displaces it.  A search left with no
    finite candidate gets a row without a trial.
    """
    latest_table, best_table = f"{out_dir}/latest", f"{out_dir}/best"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*LOG_COLUMNS), latest_table, batch_id)
        touched = batch.select("search_id").distinct()
        log = read_batches(spark, latest_table, TRIAL_DDL)
        latest = latest_per_key(log.join(touched, "search_id", "left_semi"), TRIAL_KEY,
                                [c for c in LOG_COLUMNS if c not in TRIAL_KEY])
        best = best_trial(latest)
        out = touched.join(best, "search_id", "left")
        write_batch(out.select(*BEST_COLUMNS), best_table, batch_id)

    run_to_end(latest_trials_stream(stream), f"{out_dir}/_checkpoint", handle, mode="update")


def current_best_trials(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/best", BEST_DDL)
    cols = [c for c in BEST_COLUMNS if c != "search_id"]
    return latest_per_key(rows, ["search_id"], cols).filter(F.col("trial_idx").isNotNull()).select(*BEST_COLUMNS)
