"""Current-state views of the district exports and their revision feed.

All reductions to one row per key use ``max`` over a struct whose leading
fields are the ordering rule.  That is a hash aggregate with map-side partial
aggregation, so a block exported many times (or a hot key) is combined on the
executors that read it instead of being gathered into one sorted window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.functions import nan_to_null, nans_to_nulls
from tabspark.session import new_run_dir


def _latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    Remaining columns follow the ordering fields inside the struct, so ties on
    the rule resolve deterministically.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def dedupe_districts(districts: DataFrame) -> DataFrame:
    """One current row per block: greatest ``loaded_at``, then the largest
    house value (NULL last), then the largest ``total_rooms``.

    Exact re-exports collapse because identical rows are interchangeable.
    """
    df = nans_to_nulls(districts.select(*S.DISTRICT_COLUMNS))
    out = _latest_by(df, [S.KEY], [F.col(S.LOADED_AT), F.col(S.TARGET), F.col("total_rooms")])
    return out.select(*S.DISTRICT_COLUMNS)


def current_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tabspark.sources.tables import read_table

    return dedupe_districts(read_table(spark, data_dir, "districts"))


def preview_districts(districts: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` raw rows by block, load time and house value (NULL last).

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of those
    partial results, never a full sort.
    """
    return districts.select(*S.DISTRICT_COLUMNS).orderBy(
        F.col(S.KEY).asc(), F.col(S.LOADED_AT).asc(), F.col(S.TARGET).asc_nulls_last()
    ).limit(n)


def category_vocabulary(districts: DataFrame) -> DataFrame:
    """Every ``ocean_proximity`` spelling as written (NULL included) with its row count."""
    return districts.groupBy(S.CATEGORY).agg(F.count(F.lit(1)).alias("n_rows")).select(
        S.CATEGORY,
        "n_rows",
        F.coalesce(F.col(S.CATEGORY).isin(S.STANDARD_VALUES), F.lit(False)).alias("is_standard"),
    )


def is_bad_category(c: Column) -> Column:
    """True for a non-NULL spelling that is not exactly one of the five standard values."""
    return c.isNotNull() & ~c.isin(S.STANDARD_VALUES)


def validate_districts(districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(accepted, quarantine)``.

    Of ``n`` identical rows (all 13 columns equal, NULLs equal) one is accepted
    and ``n - 1`` are quarantined as ``duplicate_row``; a remaining row whose
    category is not a standard spelling is quarantined as ``bad_category``.

    Identical rows are told apart by ``monotonically_increasing_id`` taken
    straight after the scan, where it is stable on recomputation.  The first
    copy of each distinct row is found by a partially aggregated ``min``, so a
    row repeated millions of times is reduced on the map side, and joined back
    on that unique id.
    """
    rows = nans_to_nulls(districts.select(*S.DISTRICT_COLUMNS)).withColumn(
        "_row", F.monotonically_increasing_id())
    firsts = rows.groupBy(*S.DISTRICT_COLUMNS).agg(F.min("_row").alias("_row")).select(
        "_row", F.lit(True).alias("_first"))
    checked = rows.join(firsts, "_row", "left").withColumn(
        "reason",
        F.when(F.col("_first").isNull(), F.lit("duplicate_row"))
        .when(is_bad_category(F.col(S.CATEGORY)), F.lit("bad_category")),
    )
    accepted = checked.filter(F.col("reason").isNull()).select(*S.DISTRICT_COLUMNS)
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        S.KEY, S.CATEGORY, S.LOADED_AT, "reason")
    return accepted, quarantine


def write_validated(spark: SparkSession, districts: DataFrame, out_dir: str | None = None) -> dict:
    """Write accepted rows, quarantined rows with reasons, and their counts.

    Returns the paths written and the two counts.
    """
    out_dir = out_dir or new_run_dir(spark, "validate_districts")
    accepted, quarantine = validate_districts(districts)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/accepted")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").count()
    n_rejected = spark.read.parquet(f"{out_dir}/quarantine").count()
    n_accepted = spark.read.parquet(f"{out_dir}/accepted").count()
    spark.createDataFrame(
        [("accepted", n_accepted), ("rejected", n_rejected)], "status string, n_rows bigint"
    ).write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts.write.mode("overwrite").parquet(f"{out_dir}/reason_counts")
    return {"dir": out_dir, "accepted": n_accepted, "rejected": n_rejected}


# --- revisions ---------------------------------------------------------------

def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Redelivered revisions (equal ``revision_id``, identical rows) count once."""
    return nans_to_nulls(revisions).dropDuplicates(["revision_id"])


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Per block, the revision with the greatest ``revised_at``, then ``revision_id``.

    Arrival order plays no part.
    """
    revs = distinct_revisions(revisions)
    return _latest_by(revs, [S.KEY], [F.col("revised_at"), F.col("revision_id")])


#: What the current table keeps beside a block's row: the revision that made it, and whether that deleted it.
REVISION_STATE = ["revised_at", "revision_id", "deleted"]


def merge_state(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions to a current-state table that remembers each block's revision.

    ``state`` has one row per block, ``updated_at`` and ``REVISION_STATE``; so has the result.  A block's
    latest revision counts, by ``revised_at`` and then ``revision_id``, whether it comes with ``revisions``
    or came earlier.  A delete marks the block as deleted, an upsert replaces the ten study columns (NULLs
    included), and ``updated_at`` becomes the revision's ``received_at``; ``county_id`` stays and is NULL
    for a new block.  Both sides hold one row per key, so the full outer join shuffles evenly.
    """
    win = winning_revisions(revisions).select(S.KEY, F.struct(
        "revised_at", "revision_id", (F.col("op") == "delete").alias("deleted"), F.col("received_at").alias(S.UPDATED_AT),
        *[nan_to_null(c).alias(c) if c != S.CATEGORY else F.col(c) for c in S.STUDY_COLUMNS]).alias("new"))
    newer = F.col("new").isNotNull() & F.coalesce(
        F.struct("new.revised_at", "new.revision_id") > F.when(F.col("revision_id").isNotNull(), F.struct("revised_at", "revision_id")),
        F.lit(True))
    changed = [*S.STUDY_COLUMNS, S.UPDATED_AT, *REVISION_STATE]
    return state.join(win, S.KEY, "full_outer").select(
        S.KEY, S.COUNTY, *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in changed])


def without_revisions(current: DataFrame) -> DataFrame:
    """A current-state table whose rows come from no revision."""
    return current.select("*", F.lit(None).cast("timestamp").alias("revised_at"), F.lit(None).cast("bigint").alias("revision_id"),
                          F.lit(False).alias("deleted"))


def visible(state: DataFrame) -> DataFrame:
    """The blocks that are not deleted, without the record of their revisions."""
    return state.where(~F.col("deleted")).drop(*REVISION_STATE)


def merge_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the latest revision of each block to ``base``, one row per block with ``updated_at``."""
    return visible(merge_state(without_revisions(base), revisions))


def as_current_table(districts_current: DataFrame) -> DataFrame:
    """Deduplicated districts in current-table shape (``loaded_at`` as ``updated_at``)."""
    return districts_current.select(
        S.KEY, S.COUNTY, *S.STUDY_COLUMNS, F.col(S.LOADED_AT).alias(S.UPDATED_AT))


def apply_district_revisions(districts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Deduplicated districts with the revision feed merged in."""
    return merge_revisions(as_current_table(dedupe_districts(districts)), revisions)


def districts_as_of(districts: DataFrame, revisions: DataFrame, instant) -> DataFrame:
    """Current districts as they stood at ``instant``: only rows loaded and
    revisions received at or before it take part."""
    t = F.lit(instant).cast("timestamp")
    base = dedupe_districts(districts.filter(F.col(S.LOADED_AT) <= t))
    revs = revisions.filter(F.col("received_at") <= t)
    return merge_revisions(as_current_table(base), revs)


def _latest_version(spark: SparkSession, table: str, complete: bool = True) -> int | None:
    """The newest version, or the newest that was written to its end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*" + "/_SUCCESS" * complete)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return max((int(folder.getName().removeprefix("version=")) for folder in folders), default=None)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The blocks of the current table at ``table``."""
    return visible(spark.read.parquet(f"{table}/version={_latest_version(spark, table)}"))


def merge_into_table(spark: SparkSession, table: str, revisions: DataFrame,
                     initial: DataFrame | None = None) -> DataFrame:
    """Merge revisions into the current-state table at ``table`` and return its blocks.

    The table starts from ``initial`` when it does not exist yet.  Each merge writes a new version beside the
    one it reads, and readers take the newest version that is complete, so a merge that fails leaves the
    table as it was.  Older versions stay until whoever runs the table removes them.  The table keeps every
    block's latest revision, deletes included: revisions may come in any order over any number of
    merges, and merging some of them again changes nothing.
    """
    version = _latest_version(spark, table)
    if version is None:
        if initial is None:
            raise ValueError(f"no current table at {table} and no initial rows given")
        state = without_revisions(initial)
    else:
        state = spark.read.parquet(f"{table}/version={version}")
    merge_state(state, revisions).write.parquet(f"{table}/version={(_latest_version(spark, table, complete=False) or 0) + 1}")
    return read_current_table(spark, table)
