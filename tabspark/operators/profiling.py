"""Distribution and relationship summaries of numeric columns.

Each summary is one or two global or grouped aggregates; the driver only sees
their few numbers.  Scaled versions of a column are positive affine maps of the
raw one, so their quantiles, whiskers, minima and maxima are the raw ones
mapped through the scaler (monotone maps preserve order statistics and linear
interpolation), and the data is not rescanned per scaler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import is_missing, nan_to_null
from tabspark.operators.quantiles import approx_quantiles, exact_quantiles, group_quantiles
from tabspark.operators.scaling import ScalerFit, fit_scalers

VERSIONS = ["raw", *S.SCALERS]


def _clean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[nan_to_null(c).alias(c) for c in columns])


def _map(fit: ScalerFit | None, column: str, v):
    if v is None or fit is None:
        return v
    c, s = fit.params[column]
    if c is None or s is None:
        return None
    return (v - c) / s


def raw_fits(df: DataFrame, columns: Sequence[str], quartiles: dict[str, list] | None = None) -> dict[str, ScalerFit | None]:
    """The three scalers fitted on non-missing raw values, plus the identity."""
    fits: dict[str, ScalerFit | None] = dict(fit_scalers(df, S.SCALERS, columns, quartiles))
    fits["raw"] = None
    return fits


def column_ranges(df: DataFrame, columns: Sequence[str] = tuple(S.FEATURES),
                  fits: dict | None = None) -> list[tuple]:
    """``(scaler, column, min, max, range)`` for the raw and each scaled version."""
    clean = _clean(df, columns)
    fits = fits or raw_fits(clean, columns)
    row = clean.agg(*[F.min(c).alias(f"{c}_lo") for c in columns], *[F.max(c).alias(f"{c}_hi") for c in columns]).first()
    out = []
    for v in VERSIONS:
        for c in columns:
            lo, hi = _map(fits[v], c, row[f"{c}_lo"]), _map(fits[v], c, row[f"{c}_hi"])
            out.append((v, c, lo, hi, None if lo is None else hi - lo))
    return out


def scaler_mean_shift(df: DataFrame, columns: Sequence[str] = tuple(S.FEATURES),
                      fits: dict | None = None) -> list[tuple]:
    """Per scaler, the mean over columns of (raw mean - scaled mean) squared."""
    clean = _clean(df, columns)
    fits = fits or raw_fits(clean, columns)
    aggs = [F.avg(c).alias(f"raw__{c}") for c in columns]
    for k in S.SCALERS:
        aggs += [F.avg(fits[k].scaled(c)).alias(f"{k}__{c}") for c in columns]
    row = clean.agg(*aggs).first()
    out = []
    for k in S.SCALERS:
        d = [(row[f"raw__{c}"] - row[f"{k}__{c}"]) ** 2 for c in columns
             if row[f"raw__{c}"] is not None and row[f"{k}__{c}"] is not None]
        out.append((k, sum(d) / len(d) if d else None))
    return out


def box_numbers(df: DataFrame, columns: Sequence[str], exact: bool = True) -> dict[str, dict]:
    """Per column: n, quartiles, fences, whiskers and outlier count."""
    clean = _clean(df, columns)
    probs = [0.25, 0.5, 0.75]
    quartiles = (exact_quantiles if exact else approx_quantiles)(clean, columns, probs)
    row = clean.agg(*[F.count(c).alias(c) for c in columns]).first()
    stats = {}
    aggs = []
    for c in columns:
        n, (q1, med, q3) = row[c], quartiles[c]
        if q1 is None:
            stats[c] = dict(n=n, q1=None, median=None, q3=None, lf=None, uf=None)
            continue
        iqr = q3 - q1
        lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        stats[c] = dict(n=n, q1=q1, median=med, q3=q3, lf=lf, uf=uf)
        x = F.col(c)
        aggs += [F.min(F.when(x >= F.lit(lf), x)).alias(f"{c}__lw"), F.max(F.when(x <= F.lit(uf), x)).alias(f"{c}__uw"),
                 F.count_if((x < F.lit(lf)) | (x > F.lit(uf))).alias(f"{c}__out")]
    row2 = clean.agg(*aggs).first() if aggs else None
    for c in columns:
        s = stats[c]
        if s["q1"] is None:
            s.update(lw=None, uw=None, n_out=0)
            continue
        lw, uw = row2[f"{c}__lw"], row2[f"{c}__uw"]
        s.update(lw=min(lw, s["q1"]) if lw is not None else s["q1"],
                 uw=max(uw, s["q3"]) if uw is not None else s["q3"], n_out=row2[f"{c}__out"])
    return stats


def quartiles_of(stats: dict[str, dict]) -> dict[str, list]:
    """The quartiles among the numbers of ``box_numbers``, as scalers take them."""
    return {c: [s["q1"], s["median"], s["q3"]] for c, s in stats.items()}


def box_stats(df: DataFrame, columns: Sequence[str] = tuple(S.FEATURES), fits: dict | None = None,
              exact: bool = True, versions: Sequence[str] = tuple(VERSIONS), stats: dict[str, dict] | None = None) -> list[tuple]:
    """``(scaler, column, n, q1, median, q3, lower_whisker, upper_whisker, n_outliers)``."""
    clean = _clean(df, columns)
    stats = stats or box_numbers(clean, columns, exact=exact)
    if not fits:
        fits = raw_fits(clean, columns, quartiles_of(stats) if exact else None) if set(versions) - {"raw"} else {"raw": None}
    out = []
    for v in versions:
        for c in columns:
            s = stats[c]
            f = fits[v]
            out.append((v, c, s["n"], _map(f, c, s["q1"]), _map(f, c, s["median"]), _map(f, c, s["q3"]),
                        _map(f, c, s["lw"]), _map(f, c, s["uw"]), s["n_out"]))
    return out


BOX_DDL = ("scaler string, column_name string, n bigint, q1 double, median double, q3 double, "
           "lower_whisker double, upper_whisker double, n_outliers bigint")


def box_outlier_rows(df: DataFrame, columns: Sequence[str] = tuple(S.FEATURES), key: str = S.KEY) -> DataFrame:
    """Every value strictly beyond its column's fence, with side ``low`` or ``high``."""
    clean = df.select(key, *[nan_to_null(c).alias(c) for c in columns])
    stats = box_numbers(clean, columns)
    parts = []
    for c in columns:
        s = stats[c]
        if s["q1"] is None:
            continue
        x = F.col(c)
        side = F.when(x < F.lit(s["lf"]), F.lit("low")).when(x > F.lit(s["uf"]), F.lit("high"))
        parts.append(F.struct(F.lit(c).alias("column_name"), x.alias("value"), side.alias("side")))
    exploded = clean.select(key, F.explode(F.array(*parts)).alias("o"))
    return exploded.filter(F.col("o.side").isNotNull()).select(key, "o.column_name", "o.value", "o.side")


# --- relationship grids ------------------------------------------------------

GRID_PAIRS = [
    ("longitude", "latitude"),
    ("housing_median_age", S.TARGET),
    ("median_income", S.TARGET),
    ("total_rooms", "total_bedrooms"),
    ("population", "households"),
]
MEASURE_PLOTS = [
    ("longitude", "latitude", "median_income", None),
    ("longitude", "latitude", "housing_median_age", S.TARGET),
]
GRID_CELLS = 40


def all_plots():
    """Plot specs ``(plot_id, x, y, hue, size)``: five density grids, then two measure grids."""
    plots = [(i + 1, x, y, None, None) for i, (x, y) in enumerate(GRID_PAIRS)]
    plots += [(len(GRID_PAIRS) + i + 1, x, y, h, s) for i, (x, y, h, s) in enumerate(MEASURE_PLOTS)]
    return plots


def _cell(v, lo, hi, cells):
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.lit(0)
    return F.least(F.floor(F.lit(float(cells)) * (v - F.lit(lo)) / F.lit(hi - lo)), F.lit(cells - 1)).cast("int")


def relationship_cells(df: DataFrame, plots=None, cells: int = GRID_CELLS) -> DataFrame:
    """``(plot_id, x_bin, y_bin, n_rows, mean_hue, mean_size)`` for every non-empty cell.

    Axis bounds are one aggregate over each plot's complete rows; then one scan
    emits each row's cell in every plot it belongs to, and a partially
    aggregated ``groupBy`` counts the cells.
    """
    plots = plots or all_plots()
    names = sorted({c for p in plots for c in p[1:] if c})
    clean = df.select(*[nan_to_null(c).alias(c) for c in names])

    def kept(p):
        expr = F.lit(True)
        for c in p[1:]:
            if c:
                expr = expr & F.col(c).isNotNull()
        return expr

    aggs = []
    for p in plots:
        pid, x, y = p[0], p[1], p[2]
        k = kept(p)
        aggs += [F.min(F.when(k, F.col(x))).alias(f"p{pid}_xlo"), F.max(F.when(k, F.col(x))).alias(f"p{pid}_xhi"),
                 F.min(F.when(k, F.col(y))).alias(f"p{pid}_ylo"), F.max(F.when(k, F.col(y))).alias(f"p{pid}_yhi")]
    b = clean.agg(*aggs).first()
    structs = []
    for p in plots:
        pid, x, y, h, s = p
        cell = F.struct(F.lit(pid).alias("plot_id"),
                        _cell(F.col(x), b[f"p{pid}_xlo"], b[f"p{pid}_xhi"], cells).alias("x_bin"),
                        _cell(F.col(y), b[f"p{pid}_ylo"], b[f"p{pid}_yhi"], cells).alias("y_bin"),
                        (F.col(h) if h else F.lit(None).cast("double")).alias("hue"),
                        (F.col(s) if s else F.lit(None).cast("double")).alias("size"))
        structs.append(F.when(kept(p), cell))
    cellrows = clean.select(F.explode(F.array(*structs)).alias("c")).filter(F.col("c").isNotNull()).select("c.*")
    return cellrows.groupBy("plot_id", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("hue").alias("mean_hue"), F.avg("size").alias("mean_size"))


# --- column summaries ----------------------------------------------------------

def column_summary(df: DataFrame, columns: Sequence[str] = tuple(S.NUMERIC)) -> list[tuple]:
    """n, gaps, mean, population std, min, quartiles, max and rows at the max."""
    miss = df.agg(*[F.count_if(is_missing(c)).alias(c) for c in columns]).first()
    clean = _clean(df, columns)
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    quartiles = exact_quantiles(clean, columns, [0.25, 0.5, 0.75])
    row = clean.agg(*aggs).first()
    at_max = clean.agg(*[F.count_if(F.col(c) == F.lit(row[f"{c}__max"])).alias(c) if row[f"{c}__max"] is not None
                         else F.lit(0).alias(c) for c in columns]).first()
    out = []
    for c in columns:
        q = quartiles[c]
        out.append((c, row[f"{c}__n"], miss[c], row[f"{c}__mean"], row[f"{c}__std"], row[f"{c}__min"],
                    q[0], q[1], q[2], row[f"{c}__max"], at_max[c]))
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str] = tuple(S.NUMERIC)) -> list[tuple]:
    """Pearson correlation of every ordered pair; NULL when a column is constant."""
    cols = list(columns)
    aggs = [F.stddev_pop(c).alias(f"sd__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(F.covar_pop(a, b).alias(f"cov__{a}__{b}"))
    row = df.agg(*aggs).first()
    out = []
    for a in cols:
        for b in cols:
            sa, sb = row[f"sd__{a}"], row[f"sd__{b}"]
            if not sa or not sb:
                r = None
            elif a == b:
                r = 1.0
            else:
                cov = row[f"cov__{a}__{b}"] if f"cov__{a}__{b}" in row.asDict() else row[f"cov__{b}__{a}"]
                r = max(-1.0, min(1.0, cov / (sa * sb)))
            out.append((a, b, r))
    return out


def county_profile(current: DataFrame) -> DataFrame:
    """Per county: blocks, bedroom gaps, exact median value, mean income, blocks at the cap."""
    by_county = group_quantiles(current.select(S.COUNTY, nan_to_null(S.TARGET).alias(S.TARGET)), S.COUNTY, [S.TARGET], [0.5])
    medians = current.sparkSession.createDataFrame([(county, found[S.TARGET][0]) for county, found in by_county.items()],
                                                   f"county {current.schema[S.COUNTY].dataType.simpleString()}, median_value double")
    profile = current.groupBy(S.COUNTY).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if(is_missing("total_bedrooms")).alias("n_missing_bedrooms"),
        F.avg(nan_to_null("median_income")).alias("mean_income"),
        F.count_if(F.col(S.TARGET) == F.lit(500001.0)).alias("n_at_cap"))
    return profile.join(medians, F.col(S.COUNTY).eqNullSafe(F.col("county")), "left").select(
        S.COUNTY, "n_blocks", "n_missing_bedrooms", "median_value", "mean_income", "n_at_cap")


def frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


