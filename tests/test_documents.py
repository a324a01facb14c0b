import pandas as pd
from pyspark.sql import functions as F
from hangar.plans import documents


def test_quarantine_reasons(spark, data_dir):
    root = f"{data_dir}/odd"
    q = documents.parse_quarantine(spark, root)
    assert q.where(F.col("error").isNull() | (F.col("error") == "")).count() == 0
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"empty", "not_pdf", "truncated"}
    assert q.where((F.col("file_size") == 0) & (F.col("reason") != "empty")).count() == 0


def test_parse_runs_the_python_extractor_once(spark, data_dir):
    import datetime as dt
    from hangar.operators import documents as docs
    from hangar.sources import stage as stage_ops
    from hangar.sources import tables as src
    root = f"{data_dir}/sf0.001"
    versions = stage_ops.file_versions(src.stage_listing(spark, root))
    # Signing key made up for the test.
    raw = stage_ops.raw_catalog_rows(versions, "made-up-key", dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    parsed = docs.processed_rows(docs.parse_catalog_rows(docs.attach_content(raw, src.stage_files(spark, root))))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
