"""Results follow new input files, and rare inputs give the stated rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hangar.operators import curation
from hangar.plans import common, documents, records, reports
from hangar.sources import stage

UTC = dt.timezone.utc


def test_reports_follow_files_added_in_the_same_session(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path)
    staged = spark.read.parquet(f"{source}/staged_files.parquet")
    for name in ("damage_report_json", "damage_txn_json", "media_listing", "locations", "flights"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    late = F.col("registered_at") >= F.lit(dt.datetime(2025, 2, 15, tzinfo=UTC))
    staged.where(~late).write.parquet(f"{root}/staged_files.parquet")
    before = [r(spark, root).count() for r in (reports.final_report_partitioned, reports.final_report_date_range)]
    staged.where(late).write.mode("append").parquet(f"{root}/staged_files.parquet")
    after = [r(spark, root).count() for r in (reports.final_report_partitioned, reports.final_report_date_range)]
    whole = reports.final_report_partitioned(spark, source).count()
    assert before[0] < after[0] == after[1] == whole
    assert {r["stage"]: r["rows"] for r in reports.stage_validation_counts(spark, root).collect()}["pending_changes"] == 0

    feed = spark.read.parquet(f"{root}/damage_report_json.parquet")
    lines = records.master_records(spark, root).count()
    feed.limit(1).withColumn("src_file", F.lit("added")).withColumn("body", F.lit('{"report_id": "R1"}')) \
        .write.mode("append").parquet(f"{root}/damage_report_json.parquet")
    assert records.master_records(spark, root).count() == lines + 1


def test_validation_counts_versions_missing_from_the_catalog(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    catalog = common.raw_catalog(spark, root)
    lost = catalog.select("file_name", "last_modified").orderBy("file_name", "last_modified").first()
    short = catalog.where((F.col("file_name") != lost.file_name) | (F.col("last_modified") != lost.last_modified))
    monkeypatch.setattr(common, "raw_catalog", lambda *_: short)
    assert {r["stage"]: r["rows"] for r in reports.stage_validation_counts(spark, root).collect()}["pending_changes"] == 1


@pytest.mark.parametrize("body, good", [
    ('{"a":1}', True), ('\t\n {"a":1} ', True), ("{}", True), ('{"a":1} xyz', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}}', False), ('{"a":1}],[{"b":2}', False), ("[1]", False), ("", False), (None, False)])
def test_json_object_is_the_whole_body(spark, body, good):
    row = spark.createDataFrame([(body,)], "body string").select(curation.is_json_object(F.col("body"))).first()
    assert row[0] is good


def test_refresh_sees_fractions_of_a_second(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    listing = spark.createDataFrame(
        [("a.pdf", 1, start, start + dt.timedelta(milliseconds=500), None), ("b.pdf", 1, start, start, None)],
        "relative_path string, size long, last_modified timestamp, registered_at timestamp, removed_at timestamp")
    rows = stage.refresh_changes(listing, start, start + dt.timedelta(days=2)) \
        .select("relative_path", F.date_format("refreshed_at", "dd").alias("day")).collect()
    assert {tuple(r) for r in rows} == {("a.pdf", "02"), ("b.pdf", "01")}


def test_misfiled_row_without_delay_makes_scans_differ(spark, tmp_path, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/flights.parquet")
    right = source.where("fl_date >= '2019-01-01' AND fl_date < '2019-04-01' AND year = 2019 AND quarter = 'Q1'")
    right.write.parquet(f"{tmp_path}/flights.parquet")
    assert reports.pruning_comparison(spark, str(tmp_path)).first().same_rows
    right.limit(1).withColumns({"year": F.lit(2018), "arr_delay": F.lit(None).cast("double")}) \
        .write.mode("append").parquet(f"{tmp_path}/flights.parquet")
    assert not reports.pruning_comparison(spark, str(tmp_path)).first().same_rows


def test_ingest_leaves_other_tables_alone(spark, data_dir):
    spark.sql("CREATE TABLE IF NOT EXISTS raw_file_catalog (own INT) USING parquet")
    try:
        assert documents.ingest_file_metadata(spark, f"{data_dir}/sf0.001").count() > 0
        assert spark.table("raw_file_catalog").columns == ["own"]
    finally:
        spark.sql("DROP TABLE raw_file_catalog")
