import pytest

from conftest import close
from tabspark.operators.scaling import UnknownScalerError, fit_scalers
from tabspark.operators import profiling as P


def _vals(df, c):
    return [r[c] for r in df.orderBy("row_id").collect()]


@pytest.fixture
def xc(spark):
    return spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 4.0, 7.0), (4, 9.0, 7.0)],
                                 "row_id int, x double, c double")


@pytest.mark.parametrize("kind,expected", [
    ("standard", [-0.973329, -0.648886, 0.0, 1.622214]),
    ("min_max", [0.0, 0.125, 0.375, 1.0]),
    ("robust", [-0.571429, -0.285714, 0.285714, 1.714286]),
])
def test_scalers_on_small_column(xc, kind, expected):
    fit = fit_scalers(xc, [kind], ["x", "c"])[kind]
    out = fit.transform(xc)
    assert all(close(a, b, abs_=1e-6) for a, b in zip(_vals(out, "x"), expected))
    assert _vals(out, "c") == [0.0] * 4
    back = fit.inverse(out)
    assert all(close(a, b) for a, b in zip(_vals(back, "x"), [1.0, 2.0, 4.0, 9.0]))
    assert _vals(back, "c") == [7.0] * 4


def test_unknown_scaler_is_rejected(xc):
    with pytest.raises(UnknownScalerError):
        fit_scalers(xc, ["maxabs"], ["x"])


def test_mean_shift_small_case(xc):
    shifts = dict(P.scaler_mean_shift(xc, ["x", "c"]))
    assert close(shifts["standard"], 32.5)
    assert close(shifts["min_max"], 31.0703125)


def test_missing_values_are_ignored_when_fitting(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 3.0)], "row_id int, x double")
    fit = fit_scalers(df, ["standard"], ["x"])["standard"]
    assert fit.params["x"] == (2.0, 1.0)
    assert _vals(fit.transform(df), "x") == [-1.0, None, None, 1.0]
