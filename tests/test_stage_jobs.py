import datetime as dt
import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hangar.functions import urls
from hangar.plans import common, documents, flights as flight_jobs, reports

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def staged(root):
    return pd.read_parquet(f"{root}/staged_files.parquet").drop_duplicates(["relative_path", "registered_at"])


def test_file_read_digests(spark, root, staged):
    exp = {(r.relative_path, r.last_modified.tz_convert(None)): (len(r.content), hashlib.sha256(r.content).hexdigest())
           for r in staged.itertuples()}
    got = {(r.file_name, r.last_modified): (r.n_bytes, r.sha256)
           for r in documents.stage_file_read(spark, root).collect()}
    assert got == exp


def test_duplicate_content_groups(spark, root, staged):
    cur = staged[staged.removed_at.isna() & (staged["size"] > 0)]
    groups = {}
    for r in cur.itertuples():
        groups.setdefault(hashlib.sha256(r.content).hexdigest(), set()).add(r.relative_path)
    exp = {h: sorted(p) for h, p in groups.items() if len(p) >= 2}
    got = {r.sha256: list(r.paths) for r in documents.duplicate_file_content(spark, root).collect()}
    assert got == exp


def test_only_original_urls_verify(spark, root):
    rows = documents.verify_file_urls(spark, root).collect()
    assert all(r.valid == (r.kind == "original") for r in rows)
    assert {r.kind for r in rows} == {"original", "path_changed", "signature_changed", "expired"}


def test_refreshed_urls_verify_at_check_time(spark, root):
    key = common.url_key(spark)
    out = documents.url_refresh(spark, root)
    at = dt.datetime(2025, 3, 1, tzinfo=UTC)
    bad = out.where(~urls.verify_file_url(F.col("file_url"), key, at)
                    | (urls.url_path(F.col("file_url")) != F.col("file_name")))
    assert bad.count() == 0
    assert out.count() == documents.ingest_file_metadata(spark, root).count()


def test_sample_is_a_current_pdf(spark, root, staged):
    (row,) = documents.sample_pdf_file(spark, root).collect()
    cur = set(staged[staged.removed_at.isna()].relative_path)
    assert row.relative_path in cur and row.relative_path.lower().endswith(".pdf")


def test_reconcile_and_upsert(spark, root, staged):
    cat = documents.parse_documents(spark, root).select("file_name", "last_modified").collect()
    cat = {(r.file_name, r.last_modified) for r in cat}
    cur = staged[staged.removed_at.isna()].sort_values("registered_at").groupby("relative_path").last()
    cur = {p: r.last_modified.tz_convert(None) for p, r in cur.iterrows()}
    exp = {("not_processed", p, lm) for p, lm in cur.items() if (p, lm) not in cat}
    exp |= {("file_removed", p, lm) for p, lm in cat if p not in cur}
    exp |= {("file_replaced", p, lm) for p, lm in cat if p in cur and cur[p] != lm}
    got = {(r.issue, r.file_name, r.last_modified) for r in documents.catalog_stage_reconcile(spark, root).collect()}
    assert got == exp
    upsert = {(r.file_name, r.last_modified) for r in documents.processed_catalog_upsert(spark, root).collect()}
    at_end = {(p, lm) for p, lm in cur.items() if (p, lm) in cat}
    registered_by_last_refresh = set(staged[staged.registered_at <= pd.Timestamp("2025-04-01", tz="UTC")].relative_path)
    assert upsert == {(p, lm) for p, lm in at_end if p in registered_by_last_refresh}


def test_catalog_rules_hold(spark, root):
    assert {r.rule: r.violations for r in documents.catalog_schema_check(spark, root).collect()} == {
        "columns": 0, "size_negative": 0, "pages_zero": 0, "body_too_long": 0,
        "header_too_long": 0, "chars_below_body": 0, "duplicate_version": 0}


def test_written_partitions_agree_with_dates(spark, root):
    out = {(r.year, r.quarter, r.month): r.rows for r in flight_jobs.flights_partitioned_write(spark, root).collect()}
    f = pd.read_parquet(f"{root}/flights.parquet")
    d = pd.to_datetime(f.fl_date)
    exp = pd.DataFrame({"y": d.dt.year, "q": "Q" + d.dt.quarter.astype(str), "m": d.dt.month}).value_counts()
    assert out == {k: v for k, v in exp.items()}


def test_summary_refresh_replaces_only_changed_periods(spark, root):
    f = pd.read_parquet(f"{root}/flights.parquet")
    rows = pd.concat([f[f.year.isin([2018, 2019])], f[(f.year == 2020) | ((f.year == 2019) & (f.quarter == "Q4"))]])
    k = rows[rows.arr_delay.notna()].groupby(["year", "quarter"]).arr_delay.agg(["count", "mean"])
    got = {(r.year, r.quarter): (r.flights_cnt, round(r.avg_arr_delay, 9))
           for r in flight_jobs.summary_refresh(spark, root).collect()}
    assert got == {key: (int(v["count"]), round(v["mean"], 9)) for key, v in k.iterrows()}


def test_pruning_reads_fewer_files_and_flags_misfiled_rows(spark, data_dir):
    rows = {r.scan: r for r in reports.pruning_comparison(spark, f"{data_dir}/sf0.1").collect()}
    assert rows["partition"].files_read < rows["date_range"].files_read
    assert rows["partition"].same_rows is False and rows["date_range"].same_rows is False


def test_refresh_leaves_other_periods_alone(spark, tmp_path):
    def flights(*rows):
        return spark.createDataFrame(rows, "year int, quarter string, month int, arr_delay double")

    def files():
        return {f.parent.name: f.name for f in (tmp_path / "summary").glob("*/*/*.parquet")}

    summary, fact = f"{tmp_path}/summary", f"{tmp_path}/flights"
    flight_jobs._add_flights(summary, fact, flights((2019, "Q1", 1, 5.0), (2019, "Q2", 4, 1.0)))
    first = files()
    flight_jobs._add_flights(summary, fact, flights((2019, "Q2", 5, 3.0), (2019, "Q2", 5, None), (2019, "Q3", 7, 9.0)))
    flight_jobs._add_flights(summary, fact, flights((2019, "Q3", 7, 9.0)).limit(0))
    assert files()["quarter=Q1"] == first["quarter=Q1"] and files()["quarter=Q2"] != first["quarter=Q2"]
    assert sorted((r.quarter, r.flights_cnt, r.avg_arr_delay) for r in spark.read.parquet(summary).collect()) == [
        ("Q1", 1, 5.0), ("Q2", 2, 2.0), ("Q3", 1, 9.0)]


def test_empty_tables_give_empty_results(spark, root, tmp_path):
    for table in ("flights", "staged_files"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (flight_jobs.summary_refresh, flight_jobs.flights_partitioned_write, documents.stage_refresh):
        assert job(spark, str(tmp_path)).collect() == []
