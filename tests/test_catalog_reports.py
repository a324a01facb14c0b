"""Catalog-derived reports against their rules, computed from the processed catalog."""

import pytest
from pyspark.sql import functions as F

from hangar.plans import common, documents, records, reports


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def cat(spark, root):
    return [r.asDict() for r in common.processed_catalog(spark, root).drop("pdf_metadata").collect()]


@pytest.fixture(scope="module")
def curated_ids(spark, root):
    return {r.report_id for r in records.curated_table(spark, root).select("report_id").collect()}


def test_documents_without_curated(spark, root, cat, curated_ids):
    def reason(d):
        if d["report_id"] is None:
            return "no_report_id"
        if "/" in d["file_name"]:
            return "path_prefix"
        if "_" not in d["file_name"]:
            return "no_underscore"
        return "unknown_report"
    exp = {(d["file_name"], d["last_modified"], reason(d)) for d in cat if d["report_id"] not in curated_ids}
    got = {(r.file_name, r.last_modified, r.reason) for r in reports.documents_without_curated(spark, root).collect()}
    assert got == exp


def test_reports_missing_documents(spark, root, cat):
    doc_ids = {d["report_id"] for d in cat}
    latest = {r.report_id for r in records.report_latest_version(spark, root).collect()}
    got = {r.report_id for r in reports.reports_missing_documents(spark, root).collect()}
    assert got == latest - doc_ids


def test_report_period_documents(spark, root, cat):
    ctx = {r.report_id: r for r in records.report_site_delay_context(spark, root).collect()
           if r.year == 2019 and r.quarter == "Q1"}
    exp = {(d["report_id"], d["file_name"], d["last_modified"], d["page_count"], ctx[d["report_id"]].flights_cnt)
           for d in cat if d["report_id"] in ctx}
    got = {(r.report_id, r.file_name, r.last_modified, r.page_count, r.flights_cnt)
           for r in reports.report_period_documents(spark, root).collect()}
    assert got == exp


def test_validation_counts(spark, root, cat):
    got = {r.stage: r.rows for r in reports.stage_validation_counts(spark, root).collect()}
    raw = common.raw_catalog(spark, root).count()
    assert got["processed_catalog"] == len(cat)
    assert got["raw_catalog"] == raw == got["processed_catalog"] + got["quarantined"]
    assert got["pending_changes"] == 0
    assert got["report_partitioned"] == reports.final_report_partitioned(spark, root).count()


def test_parse_payload_matches_shape(spark, root):
    payload = documents.pdf_parse_payload(spark, root).select(
        "file_name", "last_modified",
        F.variant_get("parsed", "$.meta.pages", "bigint").alias("pages"),
        F.variant_get("parsed", "$.meta.chars", "bigint").alias("chars"),
        F.variant_get("parsed", "$.metadata_lines", "array<string>").alias("lines"),
        F.variant_get("parsed", "$.body_text", "string").alias("body"))
    got = {(r.file_name, r.pages, r.chars, tuple(r.lines), r.body) for r in payload.collect()}
    shape = documents.pdf_text_shape(spark, root).collect()
    exp = {(r.relative_path, r.pages, r.chars, tuple(r.metadata_lines), r.body_text) for r in shape}
    assert got == exp


def test_browse_ranks_follow_order(spark, root):
    rows = sorted(documents.catalog_browse_newest(spark, root).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.insert_ts.timestamp(), r.file_name, r.last_modified) for r in rows]
    assert keys == sorted(keys)


def test_media_catalog_kinds_and_urls(spark, root):
    rows = documents.media_catalog(spark, root).collect()
    assert len({(r.stage, r.relative_path) for r in rows}) == len(rows)
    assert len({r.file_url for r in rows}) == len(rows)
    ext = {"jpg": "image", "jpeg": "image", "png": "image", "mp4": "video", "mov": "video", "pdf": "pdf"}
    for r in rows:
        name = r.relative_path.rsplit("/", 1)[-1]
        e = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        assert r.kind == ext.get(e, "other")


def test_report_document_coverage(spark, root, cat):
    doc_ids = {d["report_id"] for d in cat if d["report_id"] is not None}
    exp = {}
    for r in records.latest_reports(spark, root).collect():
        key = (r.reported_at.year, f"Q{(r.reported_at.month - 1) // 3 + 1}") if r.reported_at else (None, None)
        n, w = exp.get(key, (0, 0))
        exp[key] = (n + 1, w + (r.report_id in doc_ids))
    got = {(r.year, r.quarter): (r.reports, r.with_documents) for r in reports.report_document_coverage(spark, root).collect()}
    assert got == exp
