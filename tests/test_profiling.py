from conftest import close
from tabspark.operators import profiling as P


def test_box_numbers_small_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    s = P.box_numbers(df, ["x"])["x"]
    assert (s["q1"], s["median"], s["q3"]) == (2.0, 3.0, 4.0)
    assert (s["lw"], s["uw"], s["n_out"]) == (1.0, 4.0, 1)


def test_whisker_never_inside_box(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 100, 100, 100)], "x double")
    s = P.box_numbers(df, ["x"])["x"]
    assert s["q1"] == 75.0 and s["lw"] == 75.0


def test_outlier_rows_match_counts(spark, odd):
    from tabspark.plans.common import current
    from tabspark import schema as S

    cur = current(spark, odd)
    rows = P.box_outlier_rows(cur)
    per_col = {r[0]: r[1] for r in rows.groupBy("column_name").count().collect()}
    stats = P.box_numbers(cur, S.FEATURES)
    for c in S.FEATURES:
        assert per_col.get(c, 0) == stats[c]["n_out"]


def test_grid_cells_put_max_in_last_cell_and_constant_axis_in_one(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (0.5, 5.0), (None, 5.0)], "a double, b double")
    cells = P.relationship_cells(df, [(1, "a", "b", None, None)]).collect()
    got = sorted((r.x_bin, r.y_bin, r.n_rows) for r in cells)
    assert got == [(0, 0, 1), (20, 0, 1), (39, 0, 1)]


def test_scaled_box_numbers_equal_box_numbers_of_scaled_values(spark, sf001):
    from tabspark.plans.common import current
    from tabspark import schema as S

    cur = current(spark, sf001).select(S.KEY, *S.FEATURES)
    fits = P.raw_fits(cur, S.FEATURES)
    mapped = {(r[0], r[1]): r for r in P.box_stats(cur, fits=fits)}
    direct = P.box_stats(fits["robust"].transform(cur, S.FEATURES), versions=["raw"])
    for r in direct:
        m = mapped[("robust", r[1])]
        assert all(close(a, b, rel=1e-9, abs_=1e-9) for a, b in zip(r[2:], m[2:]))


def test_correlation_is_symmetric_with_unit_diagonal(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.1, 3.0), (3.0, 5.9, 3.0)], "a double, b double, c double")
    corr = {(a, b): r for a, b, r in P.correlation_matrix(df, ["a", "b", "c"])}
    assert corr[("a", "a")] == 1.0 and corr[("a", "b")] == corr[("b", "a")]
    assert corr[("a", "c")] is None and corr[("c", "c")] is None
