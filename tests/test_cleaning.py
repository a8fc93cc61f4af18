import math

import pytest
from pyspark.sql import functions as F

from tabspark.operators import cleaning as C


def test_one_hot_and_repair_with_existing_default(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "row_id int, c string")
    enc = C.one_hot_values(df, "c", ["b", "a"])
    assert enc.columns == ["row_id", "c_a", "c_b"]
    assert [(r.c_a, r.c_b) for r in enc.orderBy("row_id").collect()] == [(False, True), (True, False), (False, False)]
    rep = C.repair_indicators(enc, ["c_a", "c_b"], "c_a", flag="fixed").orderBy("row_id").collect()
    assert [(r.c_a, r.c_b, r.fixed) for r in rep] == [(False, True, False), (True, False, False), (True, False, True)]


def test_repair_creates_missing_default_column(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "row_id int, c string")
    enc = C.one_hot_values(df, "c", ["a", "b"])
    rep = C.repair_indicators(enc, ["c_a", "c_b"], "c_z").orderBy("row_id").collect()
    assert [r.c_z for r in rep] == [False, False, True]


def test_fixed_indicators_follow_exact_spelling(spark):
    # Made-up category spellings, including raw variants with blanks and case.
    df = spark.createDataFrame([(1, "INLAND"), (2, "Inland"), (3, "INLAND "), (4, None), (5, "<1H OCEAN")],
                               "block_id long, ocean_proximity string")
    rows = {r.block_id: r for r in C.one_hot_encode(df).collect()}
    assert rows[1].ocean_proximity_inland and not rows[1].ocean_proximity_other
    assert rows[2].ocean_proximity_other and not rows[2].ocean_proximity_inland
    assert rows[3].ocean_proximity_other
    assert not any(rows[4][c] for c in rows[4].asDict() if c.startswith("ocean_proximity_"))
    assert rows[5].ocean_proximity_1h_ocean
    repaired = {r.block_id: r for r in C.repair_indicators(C.one_hot_encode(df), flag="repaired").collect()}
    assert repaired[4].ocean_proximity_1h_ocean and repaired[4].repaired
    assert not repaired[2].repaired


def test_median_imputation_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,), (float("nan"),)], "x double")
    counts = {r.column_name: r.n_missing for r in C.missing_counts(df, None).collect()}
    assert counts == {"x": 2}
    out = [r.x for r in C.impute_median(df, ["x"]).collect()]
    assert sorted(out) == [1.0, 2.0, 3.0, 3.0, 4.0, 9.0]


def test_all_missing_column_stays_missing_and_check_fails(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    out = C.impute_median(df, ["x"])
    assert [r.x for r in out.collect()] == [None, None]
    with pytest.raises(C.IncompleteDataError):
        C.check_complete(out)


def test_incomplete_rows_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (2.0, None), (3.0, "b")], "x double, c string")
    r = C.incomplete_rows(df, "raw").first()
    assert (r.stage, r.n_rows, r.n_incomplete) == ("raw", 4, 2)


def test_clean_districts_every_row_has_one_indicator(spark, odd):
    from tabspark.plans.common import current
    from tabspark import schema as S

    cleaned, report = C.clean_districts(current(spark, odd))
    bad = cleaned.filter(sum(F.col(c).cast("int") for c in S.INDICATORS) != 1).count()
    assert bad == 0
    C.check_complete(cleaned)
    rep = {r.column_name: r.n_missing for r in report.collect()}
    assert len(rep) == 13
    n_null_cat = current(spark, odd).filter(F.col("ocean_proximity").isNull()).count()
    assert rep["ocean_proximity"] == n_null_cat
    assert not math.isnan(cleaned.agg(F.sum("total_bedrooms")).first()[0])
