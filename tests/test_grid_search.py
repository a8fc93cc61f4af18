"""A small grid search: every trial is logged once, and an interrupted search goes on where it stopped."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tabspark.plans.models import LOG_DDL, run_search, train_search_winner

SPEC = ("search_id long, dataset_tag string, seed int, n_folds int, scalers array<string>, learning_rates array<double>, "
        "decay_rates array<double>, momentums array<double>, architectures array<array<int>>, epochs_range array<int>")


def test_search_logs_every_trial_once_and_resumes(spark, sf001, tmp_path):
    specs = spark.createDataFrame([(7, "small", 1, 3, ["standard", "robust"], [0.05], [0.0], [0.5], [[4], [6, 3]], [2, 3])], SPEC)
    log = str(tmp_path / "log")
    spark.createDataFrame([], LOG_DDL).write.parquet(log)
    first = run_search(spark, sf001, specs, log).toPandas().sort_values("trial_idx")
    assert first.trial_idx.tolist() == list(range(8)) and first.trial_id.is_unique
    assert (first.n_folds == 3).all() and (first.test_mse > first.test_mae ** 2).all()
    assert run_search(spark, sf001, specs, log).count() == 0
    # A log that lacks the trials of one shape, as after an interruption.
    part = str(tmp_path / "part")
    spark.read.parquet(log).where(F.size("arch") == 1).write.parquet(part)
    again = run_search(spark, sf001, specs, part).toPandas().sort_values("trial_idx")
    missing = first[first.arch.map(len) == 2]
    assert again.trial_id.tolist() == missing.trial_id.tolist()
    assert ((again.test_mse.to_numpy() / missing.test_mse.to_numpy() - 1) ** 2 < 1e-12).all()


def folder_with_trials(spark, source, folder, trials):
    """The districts of ``source`` beside a made-up trial log."""
    os.symlink(os.path.join(source, "districts.parquet"), os.path.join(folder, "districts.parquet"))
    now = dt.datetime(2025, 1, 1)
    rows = [("t", search, trial, "standard", lr, 0.0, 0.5, [6], 4, 5, mse, 1.0, now) for search, trial, lr, mse in trials]
    spark.createDataFrame(rows, LOG_DDL).write.parquet(f"{folder}/search_trials.parquet")
    spark.createDataFrame([(2, 5)], "search_id bigint, seed int").write.parquet(f"{folder}/search_specs.parquet")
    return str(folder)


def test_the_winner_of_all_searches_is_trained_and_stored(spark, sf001, tmp_path):
    data = folder_with_trials(spark, sf001, tmp_path, [(3, 1, 1e9, 5.0), (2, 4, 0.1, 5.0), (2, 3, 1e9, 6.0), (1, 9, 1e9, float("inf"))])
    out = str(tmp_path / "out")
    found = train_search_winner(spark, data, out).toPandas()
    assert set(found.search_id) == {2} and set(found.trial_idx) == {4} and found.block_id.is_unique
    assert found.predicted_value.between(-1e6, 2e6).all()
    network = spark.read.parquet(f"{out}/network").first()
    assert (network.seed, network.epochs, len(network.layers)) == (5, 4, 2) and network.train_mse < 1
    assert spark.read.parquet(f"{out}/scalers").count() == 9


def test_a_winner_that_diverges_is_an_error(spark, sf001, tmp_path):
    data = folder_with_trials(spark, sf001, tmp_path, [(3, 1, 1e200, 5.0)])
    with pytest.raises(ArithmeticError):
        train_search_winner(spark, data)


def test_no_finished_trial_gives_no_rows(spark, sf001, tmp_path):
    assert train_search_winner(spark, folder_with_trials(spark, sf001, tmp_path, [(1, 1, 0.1, float("nan"))])).count() == 0
