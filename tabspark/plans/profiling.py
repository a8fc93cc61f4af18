"""Scaler comparison reports, box plots, relationship grids and column summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.operators import profiling as P
from tabspark.plans.common import current
from tabspark.plans.preparation import CLEANED_DISTRICTS_SQL, CURRENT_DISTRICTS_SQL, cleaned_table
from tabspark.session import materialize, new_run_dir


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(current(spark, data_dir).select(S.KEY, *S.FEATURES))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.column_ranges(_features(spark, data_dir))
    return spark.createDataFrame(rows, "scaler string, column_name string, min_value double, max_value double, "
                                       "value_range double")


def scaler_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(P.scaler_mean_shift(_features(spark, data_dir)), "scaler string, mean_shift double")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(P.box_stats(_features(spark, data_dir)), P.BOX_DDL)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.box_stats(_features(spark, data_dir), exact=False, versions=["raw"])
    return spark.createDataFrame(rows, P.BOX_DDL).drop("scaler")


def box_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_outlier_rows(_features(spark, data_dir))


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, box numbers and mean shift per scaler version and feature."""
    feats = _features(spark, data_dir)
    stats = P.box_numbers(feats, S.FEATURES)
    fits = P.raw_fits(feats, S.FEATURES, P.quartiles_of(stats))
    ranges = {(r[0], r[1]): r[4] for r in P.column_ranges(feats, fits=fits)}
    shifts = dict(P.scaler_mean_shift(feats, fits=fits))
    rows = [(b[0], b[1], ranges[(b[0], b[1])], *b[3:9], shifts.get(b[0])) for b in P.box_stats(feats, fits=fits, stats=stats)]
    return spark.createDataFrame(rows, "scaler string, column_name string, value_range double, q1 double, "
                                       "median double, q3 double, lower_whisker double, upper_whisker double, "
                                       "n_outliers bigint, mean_shift double")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.relationship_cells(current(spark, data_dir))


def relationship_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    names = F.create_map(*[x for i, (a, b) in enumerate(P.GRID_PAIRS)
                           for x in (F.lit(i + 1), F.array(F.lit(a), F.lit(b)))])
    plots = [(i + 1, x, y, None, None) for i, (x, y) in enumerate(P.GRID_PAIRS)]
    cells = P.relationship_cells(current(spark, data_dir), plots)
    return cells.select(names[F.col("plot_id")][0].alias("x_col"), names[F.col("plot_id")][1].alias("y_col"),
                        "x_bin", "y_bin", "n_rows")


def relationship_grid_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    plots = [(i + 1, x, y, h, s) for i, (x, y, h, s) in enumerate(P.MEASURE_PLOTS)]
    names = F.create_map(*[v for i, (_, _, h, s) in enumerate(P.MEASURE_PLOTS)
                           for v in (F.lit(i + 1), F.struct(F.lit(h).alias("h"), F.lit(s).cast("string").alias("s")))])
    cells = P.relationship_cells(current(spark, data_dir), plots)
    return cells.select(names[F.col("plot_id")]["h"].alias("hue_col"), names[F.col("plot_id")]["s"].alias("size_col"),
                        "x_bin", "y_bin", "n_rows", "mean_hue", "mean_size")


def relationship_plots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All seven scatter views in one table, also written as one folder per plot."""
    out = out or f"{new_run_dir(spark, 'relationship_plots')}/plots"
    cells = _cells(spark, data_dir)
    cells.write.mode("overwrite").partitionBy("plot_id").parquet(out)
    return spark.read.parquet(out).select(F.col("plot_id").cast("int"), "x_bin", "y_bin", "n_rows",
                                          "mean_hue", "mean_size")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.column_summary(materialize(current(spark, data_dir).select(*S.NUMERIC)))
    return spark.createDataFrame(rows, "column_name string, n bigint, n_missing bigint, mean double, std double, "
                                       "min double, q1 double, median double, q3 double, max double, n_at_max bigint")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(P.correlation_matrix(cleaned_table(spark, data_dir)),
                                 "col_a string, col_b string, corr double")


def county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.county_profile(current(spark, data_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_F = ", ".join(S.FEATURES)
_VERSIONS = f"""
cur AS ({CURRENT_DISTRICTS_SQL}),
long AS (UNPIVOT (SELECT block_id, {_F} FROM cur) ON {_F} INTO NAME column_name VALUE v),
p AS (SELECT column_name, avg(v) AS mean, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY column_name),
f AS (SELECT 'raw' AS scaler, column_name, 0.0 AS center, 1.0 AS scale FROM p
      UNION ALL SELECT 'standard', column_name, mean, CASE WHEN sd = 0 THEN 1 ELSE sd END FROM p
      UNION ALL SELECT 'min_max', column_name, lo, CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END FROM p
      UNION ALL SELECT 'robust', column_name, med, CASE WHEN q3 - q1 = 0 THEN 1 ELSE q3 - q1 END FROM p),
vers AS (SELECT f.scaler, l.column_name, l.block_id, (l.v - f.center) / f.scale AS x
         FROM long l JOIN f ON l.column_name = f.column_name),
q AS (SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM vers WHERE scaler = 'raw' GROUP BY column_name),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
raw_box AS (SELECT fe.column_name, fe.n, fe.q1, fe.median, fe.q3,
          least(min(x) FILTER (WHERE x >= lf), fe.q1) AS lw, greatest(max(x) FILTER (WHERE x <= uf), fe.q3) AS uw,
          count(*) FILTER (WHERE x < lf OR x > uf) AS n_outliers
        FROM fe JOIN vers v ON v.scaler = 'raw' AND fe.column_name = v.column_name
        GROUP BY fe.column_name, fe.n, fe.q1, fe.median, fe.q3),
box AS (SELECT f.scaler, b.column_name, b.n, (b.q1 - f.center) / f.scale AS q1, (b.median - f.center) / f.scale AS median,
          (b.q3 - f.center) / f.scale AS q3, (b.lw - f.center) / f.scale AS lower_whisker,
          (b.uw - f.center) / f.scale AS upper_whisker, b.n_outliers
        FROM raw_box b JOIN f ON b.column_name = f.column_name),
rng AS (SELECT scaler, column_name, min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range
        FROM vers GROUP BY scaler, column_name),
shift AS (SELECT v.scaler, avg((p.mean - v.m) * (p.mean - v.m)) AS mean_shift
          FROM (SELECT scaler, column_name, avg(x) AS m FROM vers WHERE scaler <> 'raw' GROUP BY ALL) v
          JOIN p ON v.column_name = p.column_name GROUP BY v.scaler)"""
COLUMN_RANGES_SQL = f"WITH {_VERSIONS} SELECT * FROM rng"
SCALER_MEAN_SHIFT_SQL = f"WITH {_VERSIONS} SELECT * FROM shift"
BOX_STATS_SQL = f"WITH {_VERSIONS} SELECT * FROM box"
SCALING_REPORT_SQL = f"""WITH {_VERSIONS}
SELECT b.scaler, b.column_name, r.value_range, b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker,
  b.n_outliers, s.mean_shift
FROM box b JOIN rng r ON b.scaler = r.scaler AND b.column_name = r.column_name
LEFT JOIN shift s ON b.scaler = s.scaler"""
BOX_OUTLIER_ROWS_SQL = f"""WITH {_VERSIONS}
SELECT v.block_id, v.column_name, v.x AS value, CASE WHEN v.x < fe.lf THEN 'low' ELSE 'high' END AS side
FROM vers v JOIN fe ON v.column_name = fe.column_name
WHERE v.scaler = 'raw' AND (v.x < fe.lf OR v.x > fe.uf)"""
COLUMN_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL})
{' UNION ALL '.join(f'''SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing,
  avg({c}) AS mean, stddev_pop({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q1,
  quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c}) AS max,
  count(*) FILTER (WHERE {c} = (SELECT max({c}) FROM cur)) AS n_at_max FROM cur''' for c in S.NUMERIC)}"""
CORRELATION_MATRIX_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL})
{' UNION ALL '.join(f'''SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL
       WHEN '{a}' = '{b}' THEN 1.0
       ELSE greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END AS corr
  FROM cl''' for a in S.NUMERIC for b in S.NUMERIC)}"""
COUNTY_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL})
SELECT county_id, count(*) AS n_blocks, count(*) FILTER (WHERE total_bedrooms IS NULL) AS n_missing_bedrooms,
  quantile_cont(median_house_value, 0.5) AS median_value, avg(median_income) AS mean_income,
  count(*) FILTER (WHERE median_house_value = 500001) AS n_at_cap
FROM cur GROUP BY county_id"""


def _grid_sql(x: str, y: str) -> str:
    def cell(c):
        return (f"CAST(CASE WHEN {c}_hi = {c}_lo THEN 0 ELSE least(floor(40.0 * ({c} - {c}_lo) / ({c}_hi - {c}_lo)), 39)"
                f" END AS INTEGER)")
    return f"""SELECT '{x}' AS x_col, '{y}' AS y_col, {cell('x')} AS x_bin, {cell('y')} AS y_bin, count(*) AS n_rows
FROM (SELECT {x} AS x, {y} AS y FROM cur WHERE {x} IS NOT NULL AND {y} IS NOT NULL) k,
     (SELECT min({x}) AS x_lo, max({x}) AS x_hi, min({y}) AS y_lo, max({y}) AS y_hi FROM cur
      WHERE {x} IS NOT NULL AND {y} IS NOT NULL) b
GROUP BY 1, 2, 3, 4"""


RELATIONSHIP_GRID_SQL = (f"WITH cur AS ({CURRENT_DISTRICTS_SQL}) "
                         + " UNION ALL ".join(_grid_sql(x, y) for x, y in P.GRID_PAIRS))
