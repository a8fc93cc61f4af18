import datetime as dt
import os

from pyspark.sql import functions as F

from tabspark import schema as S
from tabspark.sources import districts as SD
from tabspark.sources.tables import read_district_csv, read_table, write_csv

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def _row(block, county=1, value=100.0, rooms=10.0, cat="INLAND", loaded=T0, bedrooms=1.0):
    return (block, county, -120.0, 35.0, 10.0, rooms, bedrooms, 50.0, 20.0, 3.0, value, cat, loaded)


def _districts(spark, rows):
    return spark.createDataFrame(rows, S.DISTRICTS_DDL)


def test_dedupe_keeps_latest_then_value_then_rooms(spark):
    rows = [_row(1, value=100.0), _row(1, value=90.0, loaded=T1), _row(1, value=90.0, loaded=T1),
            _row(2, value=None, loaded=T1), _row(2, value=50.0, loaded=T1),
            _row(3, rooms=5.0), _row(3, rooms=8.0), _row(4, bedrooms=float("nan"))]
    out = {r.block_id: r for r in SD.dedupe_districts(_districts(spark, rows)).collect()}
    assert len(out) == 4
    assert out[1].median_house_value == 90.0 and out[1].loaded_at == T1
    assert out[2].median_house_value == 50.0
    assert out[3].total_rooms == 8.0
    assert out[4].total_bedrooms is None


def test_validation_quarantines_repeats_then_bad_spellings(spark):
    rows = [_row(1), _row(1), _row(1), _row(2, cat="Inland"), _row(2, cat="Inland"), _row(3, cat=None),
            _row(4, bedrooms=float("nan")), _row(4, bedrooms=None)]
    acc, quar = SD.validate_districts(_districts(spark, rows))
    reasons = sorted((r.block_id, r.reason) for r in quar.collect())
    assert reasons == [(1, "duplicate_row"), (1, "duplicate_row"), (2, "bad_category"), (2, "duplicate_row"),
                       (4, "duplicate_row")]
    assert acc.count() + quar.count() == len(rows)


REV_DDL = ("revision_id bigint, block_id bigint, op string, revised_at timestamp, received_at timestamp, "
           + ", ".join(f"{c} double" for c in S.NUMERIC) + ", ocean_proximity string")


def _rev(rid, block, op="upsert", revised=T1, received=T1, value=200.0, cat="NEAR BAY"):
    vals = [None] * 9 if op == "delete" else [-121.0, 36.0, 5.0, 11.0, float("nan"), 51.0, 21.0, 4.0, value]
    return (rid, block, op, revised, received, *vals, None if op == "delete" else cat)


def test_merge_revisions_latest_revision_wins_and_is_idempotent(spark, tmp_path):
    base = SD.as_current_table(SD.dedupe_districts(_districts(spark, [_row(1), _row(2), _row(3)])))
    later = T1 + dt.timedelta(days=1)
    revs = spark.createDataFrame([
        _rev(10, 1, value=300.0, received=later + dt.timedelta(days=90)),
        _rev(11, 1, value=250.0, revised=T1, received=T1),
        _rev(10, 1, value=300.0, received=later + dt.timedelta(days=90)),
        _rev(12, 2, op="delete", revised=later), _rev(13, 2, revised=T1),
        _rev(14, 9, value=1.0), _rev(15, 3, revised=T1), _rev(16, 3, revised=T1, value=5.0),
    ], REV_DDL)
    revs = revs.withColumn("revised_at", F.when(F.col("revision_id") == 10, F.lit(later)).otherwise(F.col("revised_at")))
    out = {r.block_id: r for r in SD.merge_revisions(base, revs).collect()}
    assert set(out) == {1, 3, 9}
    assert out[1].median_house_value == 300.0 and out[1].county_id == 1 and out[1].total_bedrooms is None
    assert out[3].median_house_value == 5.0
    assert out[9].county_id is None and out[9].updated_at == T1
    table = str(tmp_path / "current")
    first = {r.block_id: r for r in SD.merge_into_table(spark, table, revs, initial=base).collect()}
    again = {r.block_id: r for r in SD.merge_into_table(spark, table, revs).collect()}
    assert first == again == out


def test_an_older_revision_in_a_later_feed_changes_nothing(spark, tmp_path):
    base = SD.as_current_table(SD.dedupe_districts(_districts(spark, [_row(1), _row(2), _row(3)])))
    day = dt.timedelta(days=1)
    newer = [_rev(20, 1, value=999.0, revised=T1 + day), _rev(21, 2, op="delete", revised=T1 + day)]
    older = [_rev(10, 1, value=111.0), _rev(11, 2, value=222.0), _rev(12, 3, value=333.0)]
    tables = []
    for i, feeds in enumerate([[newer, older], [older, newer], [newer + older], [newer, older, older, newer]]):
        for feed in feeds:
            found = SD.merge_into_table(spark, str(tmp_path / str(i)), spark.createDataFrame(feed, REV_DDL), initial=base)
        tables.append({r.block_id: r for r in found.collect()})
    assert all(table == tables[0] for table in tables)
    assert {block: r.median_house_value for block, r in tables[0].items()} == {1: 999.0, 3: 333.0}
    # What an interrupted merge leaves behind is passed over.
    (tmp_path / "0" / "version=3").mkdir()
    # A block that comes back keeps its county.
    back = SD.merge_into_table(spark, str(tmp_path / "0"), spark.createDataFrame([_rev(30, 2, value=5.0, revised=T1 + 2 * day)], REV_DDL))
    assert back.where("block_id = 2").first().county_id == 1


def test_as_of_after_everything_equals_full_merge(spark, sf001):
    d = read_table(spark, sf001, "districts")
    r = read_table(spark, sf001, "district_revisions")
    full = SD.apply_district_revisions(d, r)
    snap = SD.districts_as_of(d, r, "2100-01-01 00:00:00")
    assert full.exceptAll(snap).count() == 0 and snap.exceptAll(full).count() == 0


def test_csv_round_trip_keeps_blanks_nan_and_microseconds(spark, tmp_path):
    ts = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    rows = [_row(1, cat=" NEAR BAY", loaded=ts, bedrooms=float("nan")), _row(2, cat=None), _row(2, cat=None)]
    df = _districts(spark, rows)
    path = os.path.join(str(tmp_path), "csv")
    write_csv(df, path)
    back = read_district_csv(spark, path).orderBy("block_id").collect()
    assert len(back) == 3
    assert back[0].ocean_proximity == " NEAR BAY" and back[0].loaded_at == ts and back[0].total_bedrooms is None
    assert back[1].ocean_proximity is None


def test_preview_counts_repeated_rows_separately(spark):
    rows = [_row(5), _row(1), _row(1), _row(3), _row(2), _row(4)]
    got = [r.block_id for r in SD.preview_districts(_districts(spark, rows)).collect()]
    assert got == [1, 1, 2, 3, 4]
