from tabspark.operators import evaluation as E

PRED_DDL = ("prediction_id bigint, run_id string, model string, scaler string, fold int, split string, "
            "block_id bigint, y_true double, y_pred double")


def test_error_metrics_and_accuracy_on_labels(spark):
    rows = [(i, "r", "perceptron", "standard", 0, "test", i, yt, yp)
            for i, (yt, yp) in enumerate([(1.0, 1.0), (1.0, -1.0), (-1.0, -1.0), (-1.0, -1.0)])]
    df = spark.createDataFrame(rows, PRED_DDL)
    m = E.fold_error_metrics(df).first()
    assert (m.mse, m.mae, m.all_finite) == (1.0, 0.5, True)
    assert E.fold_accuracy(df).first().accuracy == 0.75


def test_summary_drops_diverged_folds(spark):
    rows = []
    pid = 0
    for fold, errs in ((0, [2.0, -2.0]), (1, [1.0, 1.0, 3.0])):
        for e in errs:
            rows.append((pid, "r", "mlp_final", "standard", fold, "test", pid, 0.0, e))
            pid += 1
    rows.append((pid, "r", "mlp_final", "standard", 2, "test", pid, 0.0, 1.0))
    rows.append((pid + 1, "r", "mlp_final", "standard", 2, "train", pid + 1, 0.0, float("nan")))
    df = spark.createDataFrame(rows, PRED_DDL)
    assert [(r.fold, r.n_nonfinite) for r in E.diverged_folds(df).collect()] == [(2, 1)]
    s = {r.split: r for r in E.cv_summary(df).collect()}
    t = s["test"]
    assert t.n_folds == 2
    assert abs(t.mean_mse - (4.0 + 11 / 3) / 2) < 1e-12 and abs(t.mean_mae - (2.0 + 5 / 3) / 2) < 1e-12
    assert abs(t.min_mse - 11 / 3) < 1e-12 and abs(t.min_mae - 5 / 3) < 1e-12
    assert s["train"].n_folds == 0 and s["train"].mean_mse is None
