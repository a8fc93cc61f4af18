"""Loading, validation, snapshots, encoding, cleaning, labels, scaling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.operators import cleaning as C
from tabspark.operators import datasets as D
from tabspark.operators import folds as FO
from tabspark.operators.scaling import SCALER_FIT_DDL, fit_scalers, scaler_fit_frame, stored_fits
from tabspark.plans.common import current
from tabspark.session import discard, new_run_dir, store
from tabspark.sources import districts as SD
from tabspark.sources.tables import read_district_csv, read_feature_columns, read_table, write_csv

AS_OF = "2026-01-01 00:00:00+00:00"


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned districts, over a stored copy of the current ones because most jobs pass over them several times."""
    return C.clean_districts(store(current(spark, data_dir), "current_districts"))[0]


# --- loading and snapshots -----------------------------------------------------

def load_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_columns(spark, data_dir)


def load_district_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """District exports from headered CSV files at ``csv_path``."""
    return read_district_csv(spark, csv_path)


def dedupe_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def preview_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.preview_districts(read_table(spark, data_dir, "districts"))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SD.category_vocabulary(read_table(spark, data_dir, "districts"))


def validate_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows, the quarantine and their counts; return the quarantine."""
    written = SD.write_validated(spark, read_table(spark, data_dir, "districts"))
    return spark.read.parquet(f"{written['dir']}/quarantine")


def apply_district_revisions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the revision feed into the current-districts table in place.

    Without ``table`` a new current table is started from the deduplicated
    exports in a fresh folder of this run.
    """
    table = table or f"{new_run_dir(spark, 'current_districts')}/table"
    initial = SD.as_current_table(current(spark, data_dir))
    return SD.merge_into_table(spark, table, read_table(spark, data_dir, "district_revisions"), initial=initial)


def districts_as_of(spark: SparkSession, data_dir: str, instant: str = AS_OF) -> DataFrame:
    return SD.districts_as_of(read_table(spark, data_dir, "districts"),
                              read_table(spark, data_dir, "district_revisions"), instant)


def late_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions per whole day of delay between revision and arrival."""
    revs = SD.distinct_revisions(read_table(spark, data_dir, "district_revisions"))
    delay = F.unix_micros("received_at") - F.unix_micros("revised_at")
    return revs.select("revision_id", S.KEY, delay.alias("_us")).groupBy(
        F.floor(F.col("_us") / F.lit(86_400_000_000)).cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("n_revisions"), F.countDistinct(S.KEY).alias("n_blocks"),
        F.floor(F.max("_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


def export_encoded_districts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Encode every raw row and overwrite a headered CSV folder; return the rows read back."""
    out = out or f"{new_run_dir(spark, 'export_encoded_districts')}/csv"
    raw = SD.nans_to_nulls(read_table(spark, data_dir, "districts"))
    encoded = raw.select(S.KEY, S.COUNTY, *S.NUMERIC, S.LOADED_AT, *C.indicator_columns())
    write_csv(encoded, out)
    ddl = ("block_id bigint, county_id int, " + ", ".join(f"{c} double" for c in S.NUMERIC)
           + ", loaded_at timestamp, " + ", ".join(f"{c} boolean" for c in S.INDICATORS))
    from tabspark.sources.tables import read_csv

    return read_csv(spark, out, ddl)


# --- encoding and cleaning --------------------------------------------------------

def one_hot_ocean_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(S.KEY, *C.indicator_columns())


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_counts(current(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.impute_median(current(spark, data_dir).select(S.KEY, *S.NUMERIC, S.CATEGORY), S.NUMERIC)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.impute_median(current(spark, data_dir).select(S.KEY, *S.NUMERIC, S.CATEGORY), S.NUMERIC, exact=False)


def repair_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = current(spark, data_dir).select(S.KEY, *C.indicator_columns())
    return C.repair_indicators(encoded, flag="repaired")


def clean_districts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The missing-value job: write the cleaned table and the gap report.

    Fails if a value is still missing after cleaning.
    """
    out = out or new_run_dir(spark, "clean_districts")
    cleaned, report = C.clean_districts(current(spark, data_dir))
    checked = store(cleaned, "clean_districts")
    C.check_complete(checked)
    checked.write.mode("overwrite").parquet(f"{out}/cleaned")
    discard(checked)
    report.write.mode("overwrite").parquet(f"{out}/missing_report")
    return spark.read.parquet(f"{out}/cleaned")


def incomplete_rows_count(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    return C.incomplete_rows(cur, "raw").unionByName(C.incomplete_rows(C.clean_districts(cur)[0], "cleaned"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feature_vectors(C.clean_districts(current(spark, data_dir))[0])


def label_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.label_by_threshold(C.clean_districts(current(spark, data_dir))[0])


def label_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.label_by_median(cleaned_table(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    cl = cleaned_table(spark, data_dir)
    return D.class_distribution({"threshold": D.label_by_threshold(cl), "median": D.label_by_median(cl)})


# --- scaling ----------------------------------------------------------------------

def _scale_features(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    scaled, _ = D.scale_features(cleaned_table(spark, data_dir), kind)
    return scaled


def scale_features_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scale_features(spark, data_dir, "standard")


def scale_features_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scale_features(spark, data_dir, "min_max")


def scale_features_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scale_features(spark, data_dir, "robust")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = fit_scalers(cleaned_table(spark, data_dir), S.SCALERS, S.NUMERIC)
    return scaler_fit_frame(spark, fits).select(*[c.split()[0] for c in SCALER_FIT_DDL.split(", ")])


def _raw_scaled(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    cur = current(spark, data_dir).select(S.KEY, *S.FEATURES)
    fit = fit_scalers(cur, [kind], S.FEATURES)[kind]
    return fit.transform(cur, S.FEATURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scaled(spark, data_dir, "standard")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scaled(spark, data_dir, "min_max")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scaled(spark, data_dir, "robust")


def apply_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned districts transformed by every stored scaler fit."""
    fits = stored_fits(read_table(spark, data_dir, "scaler_fits"))
    cl = C.clean_districts(current(spark, data_dir))[0]
    structs = []
    for fit_id in sorted(fits):
        fit = fits[fit_id]
        cols = []
        for c in S.NUMERIC:
            center, scale = fit.get(c, (None, None))
            v = ((F.col(c) - F.lit(float(center))) / F.lit(float(scale))) if center is not None and scale is not None \
                else F.lit(None).cast("double")
            cols.append(v.alias(c))
        structs.append(F.struct(F.lit(fit_id).cast("bigint").alias("fit_id"), *cols))
    return cl.select(S.KEY, F.explode(F.array(*structs)).alias("f")).select("f.fit_id", S.KEY, *[f"f.{c}" for c in S.NUMERIC])


def inverse_scale_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled house values and their round trip back to dollars, per stored fit."""
    fits = {k: v for k, v in stored_fits(read_table(spark, data_dir, "scaler_fits")).items() if S.TARGET in v}
    cl = C.clean_districts(current(spark, data_dir))[0].select(S.KEY, S.TARGET)
    structs = []
    for fit_id in sorted(fits):
        c, s = fits[fit_id][S.TARGET]
        scaled = (F.col(S.TARGET) - F.lit(float(c))) / F.lit(float(s))
        structs.append(F.struct(F.lit(fit_id).cast("bigint").alias("fit_id"), scaled.alias("scaled_value"),
                                F.lit(float(s)).alias("_s"), F.lit(float(c)).alias("_c")))
    e = cl.select(S.KEY, F.explode(F.array(*structs)).alias("f"))
    return e.select("f.fit_id", S.KEY, "f.scaled_value",
                    (F.col("f.scaled_value") * F.col("f._s") + F.col("f._c")).alias("restored_value"))


# --- model inputs --------------------------------------------------------------------

def prepare_classification_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    cl = cleaned_table(spark, data_dir)
    labels = D.label_by_median(cl)
    fits = fit_scalers(cl, S.SCALERS, S.NUMERIC)
    C.check_complete(cl)
    parts = [D.prepare_classification(fits[k].transform(cl, S.NUMERIC), labels).select(
        F.lit(k).alias("scaler"), S.KEY, "features", "label") for k in S.SCALERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare_threshold_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    cl = cleaned_table(spark, data_dir)
    scaled, _ = D.scale_features(cl, "standard")
    return D.prepare_classification(scaled, D.label_by_threshold(cl))


def prepare_kernel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.prepare_kernel(store(current(spark, data_dir), "current_districts"))[0]


# --- bins and folds -------------------------------------------------------------------

def target_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = FO.quantile_bins(cleaned_table(spark, data_dir), S.TARGET)
    return binned.select(S.KEY, "bin")


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins from approximate inner edges, reported per bin with its bounding edges."""
    cl = cleaned_table(spark, data_dir)
    binned, edges = FO.quantile_bins(cl, S.TARGET, exact=False)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
    rows = [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)]
    if len(edges) == 1:
        rows = [(0, float(edges[0]), float(edges[0]))]
    bounds = spark.createDataFrame(rows, "bin int, edge_low double, edge_high double")
    return bounds.join(counts, "bin", "left").select("bin", "edge_low", "edge_high",
                                                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def _binned(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = FO.quantile_bins(cleaned_table(spark, data_dir), S.TARGET)
    return binned


def seeded_order(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return FO.seeded_order(_binned(spark, data_dir), "bin", seed).select(S.KEY, "bin", "position", "position_in_bin")


def quantile_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    return FO.quantile_folds(_binned(spark, data_dir), "bin", k, seed).select(S.KEY, "bin", "fold")


def class_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    labels = D.label_by_median(cleaned_table(spark, data_dir))
    return FO.class_folds(labels, "label", k, seed).select(S.KEY, "label", "fold")


def fold_split_sizes(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    cl = cleaned_table(spark, data_dir)
    binned, _ = FO.quantile_bins(cl, S.TARGET)
    q = FO.quantile_folds(binned, "bin", k, seed)
    c = FO.class_folds(D.label_by_median(cl), "label", k, seed)
    return FO.fold_split_sizes(q, "quantile", k).unionByName(FO.fold_split_sizes(c, "class", k))



# --- reference SQL (DuckDB) -------------------------------------------------------------
# Plain-SQL statements of what the jobs above return, over views named after the
# tables.  Tests run them in DuckDB and compare with the Spark results.

_REST = [c for c in S.DISTRICT_COLUMNS if c != S.KEY]


def sql_is_nan(c: str) -> str:
    """NaN test by text form: DuckDB's isnan misses NaNs whose sign bit is set."""
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


def sql_nan_to_null(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN {sql_is_nan(c)} THEN NULL ELSE {c} END AS {alias or c.split('.')[-1]}"
RAW_DISTRICTS_SQL = ("SELECT block_id, county_id, "
                     + ", ".join(sql_nan_to_null(c) for c in S.NUMERIC)
                     + ", ocean_proximity, loaded_at FROM districts")
CURRENT_DISTRICTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY loaded_at DESC,
      median_house_value DESC NULLS LAST, total_rooms DESC NULLS LAST,
      {', '.join(f'{c} DESC NULLS LAST' for c in _REST)}) AS _rn
  FROM ({RAW_DISTRICTS_SQL}) r) t
WHERE _rn = 1"""
_STANDARD_LIST = ", ".join(f"'{v}'" for v in S.STANDARD_VALUES)
_INDICATOR_ITEMS = ([f"coalesce(ocean_proximity = '{v}', false) AS {S.CATEGORY}_{s}" for v, s in S.STANDARD_CATEGORIES]
                    + [f"coalesce(ocean_proximity NOT IN ({_STANDARD_LIST}), false) AS {S.OTHER_INDICATOR}"])
_INDICATOR_SQL = ", ".join(_INDICATOR_ITEMS)
CLEANED_DISTRICTS_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL}),
med AS (SELECT {', '.join(f'quantile_cont({c}, 0.5) AS {c}' for c in S.NUMERIC)} FROM cur)
SELECT block_id, county_id, {', '.join(f'coalesce(cur.{c}, med.{c}) AS {c}' for c in S.NUMERIC)},
  coalesce(ocean_proximity = '<1H OCEAN', false) OR ocean_proximity IS NULL AS {S.DEFAULT_INDICATOR},
  {', '.join(_INDICATOR_ITEMS[1:])}
FROM cur, med"""

DEDUPE_DISTRICTS_SQL = CURRENT_DISTRICTS_SQL
LOAD_FEATURE_COLUMNS_SQL = "SELECT " + ", ".join(sql_nan_to_null(c) for c in S.FEATURES) + " FROM districts"
MISSING_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL})
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM cur"
                    for c in S.DISTRICT_COLUMNS)}"""
ONE_HOT_OCEAN_PROXIMITY_SQL = f"WITH cur AS ({CURRENT_DISTRICTS_SQL}) SELECT block_id, {_INDICATOR_SQL} FROM cur"
IMPUTE_MEDIAN_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL}),
med AS (SELECT {', '.join(f'quantile_cont({c}, 0.5) AS {c}' for c in S.NUMERIC)} FROM cur)
SELECT block_id, {', '.join(f'coalesce(cur.{c}, med.{c}) AS {c}' for c in S.NUMERIC)}, ocean_proximity
FROM cur, med"""
REPAIR_INDICATORS_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL})
SELECT block_id, coalesce(ocean_proximity = '<1H OCEAN', false) OR ocean_proximity IS NULL AS {S.DEFAULT_INDICATOR},
  {', '.join(_INDICATOR_ITEMS[1:])}, ocean_proximity IS NULL AS repaired
FROM cur"""
CLEAN_DISTRICTS_SQL = CLEANED_DISTRICTS_SQL
CATEGORY_VOCABULARY_SQL = f"""
SELECT ocean_proximity, count(*) AS n_rows, coalesce(ocean_proximity IN ({_STANDARD_LIST}), false) AS is_standard
FROM districts GROUP BY ocean_proximity"""
PREVIEW_DISTRICTS_SQL = """
SELECT * FROM districts ORDER BY block_id, loaded_at, median_house_value NULLS LAST LIMIT 5"""
LATE_REVISION_COUNTS_SQL = """
WITH revs AS (SELECT DISTINCT ON (revision_id) * FROM district_revisions),
d AS (SELECT block_id, epoch_us(received_at) - epoch_us(revised_at) AS us FROM revs)
SELECT CAST(floor(us / 86400000000) AS INTEGER) AS delay_days, count(*) AS n_revisions,
  count(DISTINCT block_id) AS n_blocks, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1"""
_ALL_DISTRICT_COLS = ", ".join(S.DISTRICT_COLUMNS)
VALIDATE_DISTRICTS_SQL = f"""
WITH raw AS ({RAW_DISTRICTS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY {_ALL_DISTRICT_COLS}) AS rn FROM raw),
j AS (SELECT block_id, ocean_proximity, loaded_at,
        CASE WHEN rn > 1 THEN 'duplicate_row'
             WHEN ocean_proximity IS NOT NULL AND ocean_proximity NOT IN ({_STANDARD_LIST}) THEN 'bad_category'
        END AS reason FROM n)
SELECT * FROM j WHERE reason IS NOT NULL"""


def _merge_sql(district_filter: str, revision_filter: str) -> str:
    study = S.STUDY_COLUMNS
    cur = CURRENT_DISTRICTS_SQL.replace("FROM districts", f"FROM districts {district_filter}")
    picked = ", ".join(
        (f"CASE WHEN w.block_id IS NOT NULL THEN (CASE WHEN {sql_is_nan('w.' + c)} THEN NULL ELSE w.{c} END) ELSE b.{c} END AS {c}"
         if c != S.CATEGORY else f"CASE WHEN w.block_id IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}") for c in study)
    return f"""
WITH cur AS ({cur}),
revs AS (SELECT DISTINCT ON (revision_id) * FROM district_revisions {revision_filter}),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY revised_at DESC,
          revision_id DESC) AS rn FROM revs) t WHERE rn = 1)
SELECT coalesce(b.block_id, w.block_id) AS block_id, b.county_id, {picked},
  CASE WHEN w.block_id IS NOT NULL THEN w.received_at ELSE b.loaded_at END AS updated_at
FROM cur b FULL OUTER JOIN win w ON b.block_id = w.block_id
WHERE w.op IS NULL OR w.op <> 'delete'"""


APPLY_DISTRICT_REVISIONS_SQL = _merge_sql("", "")
DISTRICTS_AS_OF_SQL = _merge_sql(f"WHERE loaded_at <= TIMESTAMPTZ '{AS_OF}'",
                                 f"WHERE received_at <= TIMESTAMPTZ '{AS_OF}'")
INCOMPLETE_ROWS_COUNT_SQL = f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL}), cl AS ({CLEANED_DISTRICTS_SQL})
SELECT 'raw' AS stage, count(*) AS n_rows,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in S.DISTRICT_COLUMNS)}) AS n_incomplete FROM cur
UNION ALL
SELECT 'cleaned', count(*), count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in S.NUMERIC)}) FROM cl"""
LABEL_BY_THRESHOLD_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL})
SELECT block_id, CASE WHEN median_house_value > 250000 THEN 1 ELSE -1 END AS label FROM cl"""
LABEL_BY_MEDIAN_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL}), m AS (SELECT quantile_cont(median_house_value, 0.5) AS t FROM cl)
SELECT block_id, CASE WHEN median_house_value > t THEN 1 ELSE -1 END AS label, t AS threshold FROM cl, m"""
CLASS_DISTRIBUTION_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL}), m AS (SELECT quantile_cont(median_house_value, 0.5) AS t FROM cl),
l AS (SELECT 'threshold' AS labeling, CASE WHEN median_house_value > 250000 THEN 1 ELSE -1 END AS label FROM cl
      UNION ALL
      SELECT 'median', CASE WHEN median_house_value > t THEN 1 ELSE -1 END FROM cl, m)
SELECT labeling, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY labeling) AS share
FROM l GROUP BY labeling, label"""


def _scaler_params_sql(source: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS sd, min({c}) AS lo,
  max({c}) AS hi, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
  quantile_cont({c}, 0.75) AS q3 FROM {source}""")
    return " UNION ALL ".join(parts)


_FIT_ROWS = """
SELECT 'standard' AS scaler, column_name, mean AS center, CASE WHEN sd = 0 THEN 1 ELSE sd END AS scale FROM p
UNION ALL SELECT 'min_max', column_name, lo, CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END FROM p
UNION ALL SELECT 'robust', column_name, med, CASE WHEN q3 - q1 = 0 THEN 1 ELSE q3 - q1 END FROM p"""
SCALER_FIT_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL}), p AS ({_scaler_params_sql('cl', S.NUMERIC)})
{_FIT_ROWS}"""


def _raw_scale_sql(kind: str) -> str:
    return f"""
WITH cur AS ({CURRENT_DISTRICTS_SQL}), p AS ({_scaler_params_sql('cur', S.FEATURES)}),
f AS (SELECT * FROM ({_FIT_ROWS}) x WHERE scaler = '{kind}')
SELECT block_id, {', '.join(
        f"({c} - (SELECT center FROM f WHERE column_name = '{c}')) / (SELECT scale FROM f WHERE column_name = '{c}') AS {c}"
        for c in S.FEATURES)}
FROM cur"""


STANDARD_SCALE_SQL = _raw_scale_sql("standard")
MIN_MAX_SCALE_SQL = _raw_scale_sql("min_max")
ROBUST_SCALE_SQL = _raw_scale_sql("robust")
SCALE_FEATURES_STANDARD_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL}), p AS ({_scaler_params_sql('cl', S.NUMERIC)}),
f AS (SELECT * FROM ({_FIT_ROWS}) x WHERE scaler = 'standard')
SELECT block_id, county_id, {', '.join(
    f"({c} - (SELECT center FROM f WHERE column_name = '{c}')) / (SELECT scale FROM f WHERE column_name = '{c}') AS {c}"
    for c in S.NUMERIC)}, {', '.join(S.INDICATORS)}
FROM cl"""
_BIN_PROBS = ", ".join(repr(i / 10) for i in range(11))
TARGET_QUANTILE_BINS_SQL = f"""
WITH cl AS ({CLEANED_DISTRICTS_SQL}),
e AS (SELECT unnest(list_distinct(quantile_cont(median_house_value, [{_BIN_PROBS}]))) AS edge FROM cl),
b AS (SELECT min(edge) AS lo, max(edge) AS hi FROM e),
inner_edges AS (SELECT edge FROM e, b WHERE edge > lo AND edge < hi)
SELECT block_id, CAST((SELECT count(*) FROM inner_edges WHERE edge < cl.median_house_value) AS INTEGER) AS bin
FROM cl"""
_ORDER_KEY = "md5(concat('0:', CAST(block_id AS VARCHAR))), block_id"
SEEDED_ORDER_SQL = f"""
WITH b AS ({TARGET_QUANTILE_BINS_SQL})
SELECT block_id, bin, row_number() OVER (ORDER BY {_ORDER_KEY}) - 1 AS position,
  row_number() OVER (PARTITION BY bin ORDER BY {_ORDER_KEY}) - 1 AS position_in_bin
FROM b"""
QUANTILE_FOLDS_SQL = f"""
WITH b AS ({TARGET_QUANTILE_BINS_SQL})
SELECT block_id, bin, CAST(ntile(10) OVER (PARTITION BY bin ORDER BY {_ORDER_KEY}) - 1 AS INTEGER) AS fold FROM b"""
CLASS_FOLDS_SQL = f"""
WITH l AS ({LABEL_BY_MEDIAN_SQL})
SELECT block_id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY {_ORDER_KEY}) - 1) % 10 AS INTEGER) AS fold
FROM l"""
FOLD_SPLIT_SIZES_SQL = f"""
WITH q AS ({QUANTILE_FOLDS_SQL}), c AS ({CLASS_FOLDS_SQL}),
u AS (SELECT 'quantile' AS scheme, fold FROM q UNION ALL SELECT 'class', fold FROM c)
SELECT scheme, fold, count(*) AS n_test, sum(count(*)) OVER (PARTITION BY scheme) - count(*) AS n_train
FROM u GROUP BY scheme, fold"""
