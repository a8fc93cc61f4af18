"""Iterative and kernel model jobs: perceptrons, kernel least squares, networks, grid search."""

from __future__ import annotations

import hashlib
import json
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.operators import datasets as D
from tabspark.operators import folds as FO
from tabspark.operators import kernel as K
from tabspark.operators import mlp as N
from tabspark.operators import search as R
from tabspark.operators.blocks import TrainingRows
from tabspark.operators.linear import array_fold_errors, leave_one_out_models, r_factors
from tabspark.operators.perceptron import train_perceptrons
from tabspark.operators.scaling import fit_scalers, scaler_fit_frame
from tabspark.plans.common import current
from tabspark.plans.preparation import cleaned_table
from tabspark.session import materialize, new_run_dir, store
from tabspark.sources.tables import read_table

SUMMARY_DDL = ("scaler string, split string, units string, mean_mse double, mean_mae double, min_mse double, "
               "min_mae double, n_folds int")


def _summary(errs: list[dict], group: str, scale: float | None, units=("scaled", "original")) -> list[tuple]:
    out = []
    for split in ("train", "test"):
        fs = [e for e in errs if e["split"] == split and e.get("mse") is not None]
        for u in units:
            f2, f1 = ((scale ** 2, scale) if u == "original" and scale is not None else (1.0, 1.0))
            mses, maes = [e["mse"] * f2 for e in fs], [e["mae"] * f1 for e in fs]
            n = len(fs)
            out.append((group, split, u, sum(mses) / n if n else None, sum(maes) / n if n else None,
                        min(mses) if n else None, min(maes) if n else None, n))
    return out


# --- perceptrons -------------------------------------------------------------------

def _classification_sets(cl: DataFrame) -> DataFrame:
    """Classification inputs of all three scalers in one table, with class folds."""
    labels = D.label_by_median(cl)
    fits = fit_scalers(cl, S.SCALERS, S.NUMERIC)
    parts = [D.prepare_classification(fits[k].transform(cl, S.NUMERIC), labels).withColumn("scaler", F.lit(k))
             for k in S.SCALERS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def cv_perceptron(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0, epochs: int = 1000) -> DataFrame:
    """Ten-fold perceptron (rate 0.1, decay 0.01, stop after a clean epoch) under each scaler.

    MSE and MAE are on the -1/+1 labels; ``mean_accuracy`` is beside them.
    """
    cl = cleaned_table(spark, data_dir)
    sets = _classification_sets(cl)
    folded = FO.class_folds(sets.filter(F.col("scaler") == "standard").select(S.KEY, "label"), "label", k, seed)
    data = materialize(sets.join(folded.select(S.KEY, "fold"), S.KEY))
    models = train_perceptrons(data, group="scaler", fold="fold", k=k, rate=0.1, decay=0.01, epochs=epochs,
                               stop_when_clean=True)
    errs = array_fold_errors(data, {gm: (m.weights, m.bias) for gm, m in models.items()}, group="scaler",
                             classify=True)
    rows = []
    for scaler in S.SCALERS:
        es = [e for e in errs if e["group"] == scaler]
        for split in ("train", "test"):
            fs = [e for e in es if e["split"] == split]
            ep = [models[(scaler, e["fold"])].epochs for e in fs]
            rows.append((scaler, split, float(np.mean([e["mse"] for e in fs])), float(np.mean([e["mae"] for e in fs])),
                         float(min(e["mse"] for e in fs)), float(min(e["mae"] for e in fs)),
                         float(np.mean([e["accuracy"] for e in fs])), len(fs), int(max(ep))))
    return spark.createDataFrame(rows, "scaler string, split string, mean_mse double, mean_mae double, "
                                       "min_mse double, min_mae double, mean_accuracy double, n_folds int, "
                                       "max_epochs int")


PERCEPTRON_DDL = ("feature_names array<string>, weights array<double>, bias double, epochs int, "
                  "last_epoch_mistakes bigint, n_rows bigint")
FEATURE_NAMES = S.FEATURES + S.INDICATORS


def _fit_one(data: DataFrame, rate: float, decay: float, epochs: int, stop: bool):
    return train_perceptrons(data, rate=rate, decay=decay, epochs=epochs, stop_when_clean=stop)[("all", 0)]


def _threshold_data(spark: SparkSession, data_dir: str) -> DataFrame:
    cl = cleaned_table(spark, data_dir)
    scaled, _ = D.scale_features(cl, "standard")
    return materialize(D.prepare_classification(scaled, D.label_by_threshold(cl)))


def perceptron_fit(spark: SparkSession, data_dir: str, rate: float = 0.01, epochs: int = 1000) -> DataFrame:
    """Constant-rate perceptron for a fixed number of epochs on the threshold dataset."""
    m = _fit_one(_threshold_data(spark, data_dir), rate, 0.0, epochs, stop=False)
    return spark.createDataFrame([(FEATURE_NAMES, m.weights.tolist(), m.bias, m.epochs, m.last_mistakes, m.n_rows)],
                                 PERCEPTRON_DDL)


def perceptron_fit_decay(spark: SparkSession, data_dir: str, rate: float = 0.1, decay: float = 0.01,
                         epochs: int = 1000) -> DataFrame:
    """Decaying-rate perceptron, stopping after a clean epoch, on the standard-scaled class data."""
    cl = cleaned_table(spark, data_dir)
    scaled, _ = D.scale_features(cl, "standard")
    data = materialize(D.prepare_classification(scaled, D.label_by_median(cl)))
    m = _fit_one(data, rate, decay, epochs, stop=True)
    return spark.createDataFrame([(FEATURE_NAMES, m.weights.tolist(), m.bias, m.epochs, m.last_mistakes, m.n_rows)],
                                 PERCEPTRON_DDL)


def perceptron_threshold_study(spark: SparkSession, data_dir: str, rate: float = 0.01, epochs: int = 1000) -> DataFrame:
    """Training accuracy of the constant-rate perceptron on the 250000-dollar labels."""
    data = _threshold_data(spark, data_dir)
    m = _fit_one(data, rate, 0.0, epochs, stop=False)
    data = data.withColumn("fold", F.lit(-1)).withColumn("_g", F.lit("all"))
    e = array_fold_errors(data, {("all", 0): (m.weights, m.bias)}, group="_g", classify=True)
    tr = [x for x in e if x["split"] == "train"][0]
    return spark.createDataFrame([(tr["n"], int(round(tr["accuracy"] * tr["n"])), tr["accuracy"], tr["mse"],
                                   tr["mae"], m.epochs)],
                                 "n_rows bigint, n_correct bigint, accuracy double, mse double, mae double, epochs int")


# --- kernel least squares ------------------------------------------------------------

def _kernel_model(spark: SparkSession, data_dir: str, n_components: int):
    """The kernel-model input, its target's fit and its components.

    A row has far more components than columns, so they are computed where they are needed and never stored.
    """
    data, target_fit = D.prepare_kernel(store(current(spark, data_dir), "current_districts"))
    return data, target_fit, K.signed(data, K.fit_kernel_pca(data, n_components))


def kernel_pca_scores(spark: SparkSession, data_dir: str, n_components: int = 100) -> DataFrame:
    """Each district's scores on the top RBF kernel components (Nystrom approximation)."""
    data, _, model = _kernel_model(spark, data_dir, n_components)
    return K.component_scores(data, model).select(S.KEY, "components", "label")


def cv_kernel_least_squares(spark: SparkSession, data_dir: str, n_components: int = 100, k: int = 10,
                            bins: int = 10, seed: int = 0) -> DataFrame:
    """Ten-fold least squares on kernel components; ``elapsed_seconds`` times the folds only."""
    data, target_fit, model = _kernel_model(spark, data_dir, n_components)
    binned, _ = FO.quantile_bins(data, "label", bins)
    folded = K.component_scores(store(FO.quantile_folds(binned, "bin", k, seed), "kernel_folds"), model, keep=("fold", "label"))
    # Data with few distinct rows have fewer components than asked for.
    width = model.projection.shape[1]
    cols = [F.col("components")[i].alias(f"c{i}") for i in range(width)]
    start = time.time()
    wide = folded.select("fold", "label", *cols)
    factors = r_factors(wide, [f"c{i}" for i in range(width)], "label", ["fold"])
    models = leave_one_out_models(factors, k)
    errs = array_fold_errors(folded, {("all", i): m for i, m in models.items()}, features="components")
    elapsed = time.time() - start
    rows = [(r[1], r[2], *r[3:], elapsed) for r in _summary(errs, "all", target_fit.scale(S.TARGET))]
    return spark.createDataFrame(rows, "split string, units string, mean_mse double, mean_mae double, "
                                       "min_mse double, min_mae double, n_folds int, elapsed_seconds double")


# --- networks --------------------------------------------------------------------------

def _regression_folds(spark: SparkSession, data_dir: str, kinds, k: int, seed: int):
    cl = cleaned_table(spark, data_dir).select(S.KEY, *S.NUMERIC)
    binned, _ = FO.quantile_bins(cl, S.TARGET)
    folded = FO.quantile_folds(binned, "bin", k, seed).select(S.KEY, "fold")
    prepared = D.prepare_regression(cl, kinds)
    parts, fits = [], {}
    for kind, (df, fit) in prepared.items():
        parts.append(df.withColumn("scaler", F.lit(kind)))
        fits[kind] = fit
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return materialize(u.join(folded, S.KEY)), fits


def _cv_mlp(spark: SparkSession, data_dir: str, preset: N.MlpPreset, kinds, k: int, seed: int) -> DataFrame:
    data, fits = _regression_folds(spark, data_dir, kinds, k, seed)
    table = TrainingRows(data, N.SLICES, seed, fold="fold", group="scaler")
    learners = [N.Learner(kind, i, preset.rate, preset.decay, preset.momentum, 1000 * seed + i) for kind in kinds for i in range(k)]
    stack = N.NetworkStack(table, preset.hidden, learners)
    stack.train(preset.epochs)
    errors = {kind: [] for kind in kinds}
    for learner, found in zip(learners, stack.errors()):
        # One prediction that isn't finite drops the whole fold.
        if all(part["mse"] is not None or not part["n"] for part in found.values()):
            errors[learner.group] += [{"fold": learner.held_out, "split": split, **part} for split, part in found.items()]
    table.close()
    return spark.createDataFrame([row for kind in kinds for row in _summary(errors[kind], kind, fits[kind].scale(S.TARGET))], SUMMARY_DDL)


def cv_mlp_baseline(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold baseline network under each scaler; diverged folds are left out."""
    return _cv_mlp(spark, data_dir, N.BASELINE, S.SCALERS, k, seed)


def cv_mlp_final(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold final network with the standard scaler; diverged folds are left out."""
    return _cv_mlp(spark, data_dir, N.FINAL, ["standard"], k, seed)


def mlp_fit(spark: SparkSession, data_dir: str, preset: N.MlpPreset = N.BASELINE, scaler: str = "standard",
            seed: int = 42) -> DataFrame:
    """Train one network on the whole regression input; returns its layers and training error."""
    cl = cleaned_table(spark, data_dir).select(S.KEY, *S.NUMERIC)
    df, fit = D.prepare_regression(cl, [scaler])[scaler]
    table = TrainingRows(df, N.SLICES, seed)
    stack = N.NetworkStack(table, preset.hidden, [N.Learner("all", -2, preset.rate, preset.decay, preset.momentum, seed)])
    stack.train(preset.epochs)
    tr = stack.errors()[0]["train"]
    table.close()
    s = fit.scale(S.TARGET)
    return spark.createDataFrame(
        [(scaler, list(preset.hidden), preset.rate, preset.decay, preset.momentum, preset.epochs, tr["n"], tr["mse"],
          None if tr["mse"] is None else tr["mse"] * s * s, stack.layers(0))],
        "scaler string, hidden array<int>, lr double, decay double, momentum double, epochs int, n_rows bigint, "
        "train_mse double, train_mse_original double, "
        "layers array<struct<weights:array<double>,bias:array<double>,n_in:int,n_out:int>>")


# --- grid search -------------------------------------------------------------------------

LOG_DDL = ("trial_id string, search_id bigint, trial_idx bigint, scaler string, lr double, decay double, "
           "momentum double, arch array<int>, epochs int, n_folds int, test_mse double, test_mae double, "
           "finished_at timestamp")


def trial_id(search_id: int, tag: str, seed: int, k: int, params: dict) -> str:
    """16-hex digest of a trial's parameters, search, data tag, seed and fold count."""
    blob = json.dumps([search_id, tag, seed, k, params["scaler"], repr(params["lr"]), repr(params["decay"]),
                       repr(params["momentum"]), list(params["arch"]), params["epochs"]])
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


#: Networks that train side by side; a search with more goes through several stacks.
STACKED = 120


def run_search(spark: SparkSession, data_dir: str, specs: DataFrame, log_table: str) -> DataFrame:
    """Run every trial of the grids in ``specs`` that ``log_table`` lacks, append them to it, and return them.

    Trials of one shape train as one stack, each with a network per fold, and those that differ only in
    their epoch count are the same networks scored at each count.  Searches with the same seed and number of
    folds share their prepared rows, and the networks of settings that several of them try.  A stack's trials
    are logged once it is done, so a search that was interrupted resumes with the others.
    """
    log = spark.read.parquet(log_table)
    pending = R.pending_trials(R.expand_grid(specs), log).join(
        specs.select("search_id", "dataset_tag", "seed", "n_folds"), "search_id").orderBy("search_id", "trial_idx").toPandas()
    before = store(log.select("trial_id", "search_id", "trial_idx", "finished_at"), "grid_search/logged")
    for (seed, k), of_seed in pending.groupby(["seed", "n_folds"], sort=False):
        seed, k = int(seed), int(k)
        data, fits = _regression_folds(spark, data_dir, sorted(set(of_seed.scaler)), k, seed)
        table = TrainingRows(data, N.SLICES, seed, fold="fold", group="scaler")
        for arch, of_shape in of_seed.groupby(of_seed.arch.map(tuple), sort=False):
            settings = [((scaler, *map(float, rates)), trials) for (scaler, *rates), trials in
                        of_shape.groupby(["scaler", "lr", "decay", "momentum"], sort=False)]
            for at in range(0, len(settings), max(1, STACKED // k)):
                _run_stack(spark, table, fits, arch, settings[at:at + max(1, STACKED // k)], seed, k, log_table)
        table.close()
    return spark.read.parquet(log_table).join(before, before.columns, "left_anti")


def _run_stack(spark: SparkSession, table: TrainingRows, fits: dict, arch: tuple, settings: list, seed: int, k: int,
               log_table: str) -> None:
    """Train the networks of ``settings`` side by side and log their trials."""
    learners = [N.Learner(*key[:1], fold, *key[1:], 1000 * seed + fold) for key, _ in settings for fold in range(k)]
    stack, results = N.NetworkStack(table, [int(width) for width in arch], learners), []
    for epochs in sorted({int(e) for _, trials in settings for e in trials.epochs}):
        stack.train(epochs)
        errors = stack.errors()
        for i, ((scaler, lr, decay, momentum), trials) in enumerate(settings):
            scale = fits[scaler].scale(S.TARGET)
            # A fold counts where all its predictions are finite, on the rows it learned from too.
            kept = [e["test"] for e in errors[i * k:(i + 1) * k] if e["test"]["mse"] is not None and e["train"]["mse"] is not None]
            mse, mae = (float(np.mean([e[m] for e in kept])) if kept else None for m in ("mse", "mae"))
            for trial in trials[trials.epochs == epochs].itertuples():
                params = {"scaler": scaler, "lr": lr, "decay": decay, "momentum": momentum, "arch": [int(a) for a in arch], "epochs": epochs}
                search_id = int(trial.search_id)
                results.append((trial_id(search_id, trial.dataset_tag, seed, k, params), search_id, int(trial.trial_idx), *params.values(), len(kept),
                                mse if mse is None else mse * scale ** 2, mae if mae is None else mae * scale))
    fields = LOG_DDL.removesuffix(", finished_at timestamp")
    spark.createDataFrame(results, fields).withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(log_table)


def grid_search_mlp(spark: SparkSession, data_dir: str, log_table: str | None = None) -> DataFrame:
    """Finish each checkpointed grid search; return the trials that this logged.

    Without ``log_table`` a log for this run is started from the stored trial log.
    """
    if log_table is None:
        log_table = f"{new_run_dir(spark, 'grid_search_mlp')}/trial_log"
        read_table(spark, data_dir, "search_trials").write.parquet(log_table)
    return run_search(spark, data_dir, read_table(spark, data_dir, "search_specs"), log_table)


WINNER_DDL = "block_id bigint, search_id bigint, trial_idx bigint, predicted_value double"


def train_search_winner(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the best trial of all grid searches on every cleaned district and predict each district's house value.

    The folder ``out`` gets the trained network with its settings (``network``) and the scalers of its inputs and
    target (``scalers``), which is all that scoring needs.  Of trials with equal errors the one of the smallest
    search wins.  Without any finished trial there are no rows; training that diverges is an error.
    """
    winner = R.best_trial(R.latest_trial_results(read_table(spark, data_dir, "search_trials"))).orderBy("test_mse", "search_id").first()
    if winner is None:
        return spark.createDataFrame([], WINNER_DDL)
    spec = read_table(spark, data_dir, "search_specs").where(F.col("search_id") == winner.search_id).select("seed").first()
    seed = spec.seed if spec else 0
    prepared, fit = D.prepare_regression(cleaned_table(spark, data_dir).select(S.KEY, *S.NUMERIC), [winner.scaler])[winner.scaler]
    table = TrainingRows(prepared, N.SLICES, seed)
    stack = N.NetworkStack(table, winner.arch, [N.Learner("all", -2, winner.lr, winner.decay, winner.momentum, seed)])
    stack.train(winner.epochs)
    error = stack.errors()[0]["train"]["mse"]
    table.close()
    if error is None:
        raise ArithmeticError(f"the network of search {winner.search_id}, trial {winner.trial_idx}, diverged on the whole table")

    out = out or new_run_dir(spark, "train_search_winner")
    settings = ["search_id", "trial_idx", "scaler", "lr", "decay", "momentum", "arch", "epochs"]
    spark.createDataFrame([(*[winner[c] for c in settings], seed, S.SORTED_FEATURES, error, stack.layers(0))],
                          "search_id bigint, trial_idx bigint, scaler string, lr double, decay double, momentum double, arch array<int>, "
                          "epochs int, seed int, feature_names array<string>, train_mse double, "
                          "layers array<struct<weights:array<double>,bias:array<double>,n_in:int,n_out:int>>").write.parquet(f"{out}/network")
    scaler_fit_frame(spark, {winner.scaler: fit}).write.parquet(f"{out}/scalers")

    layers, scale, center = N.unstacked(stack.weights, stack.sizes), fit.scale(S.TARGET), fit.center(S.TARGET)

    def predicted(batches):
        for batch in batches:
            if len(batch):
                found = N.predictions(layers, np.stack(batch["features"].to_numpy()))[0][0]
                yield batch[[S.KEY]].assign(predicted_value=found * scale + center)

    return prepared.select(S.KEY, "features").mapInPandas(predicted, "block_id bigint, predicted_value double").select(
        S.KEY, F.lit(winner.search_id).cast("bigint").alias("search_id"), F.lit(winner.trial_idx).cast("bigint").alias("trial_idx"),
        "predicted_value")
