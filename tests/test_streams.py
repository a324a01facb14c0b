from pyspark.sql import functions as F

from hangar import session as sess
from hangar.operators import documents as docs
from hangar.plans import common, streams
from hangar.plans import documents as document_jobs
from hangar.sources import stage as stage_ops
from hangar.sources import tables as src
from hangar.streaming import documents as flow

KEY_COLS = ["file_name", "last_modified"]


def _batch_processed(spark, root):
    versions = stage_ops.file_versions(src.stage_listing(spark, root))
    raw = stage_ops.raw_catalog_rows(versions, common.url_key(spark), common.url_expires(spark))
    parsed = docs.parse_catalog_rows(docs.attach_content(raw, src.stage_files(spark, root)))
    return docs.processed_rows(parsed)


def _comparable(df):
    return sorted(tuple(r) for r in df.select(
        *KEY_COLS, "file_size", "report_id", "pdf_body", "page_count", "char_count",
        F.to_json("pdf_metadata").alias("m")).collect())


def test_ingest_and_parse_once_each_and_idle_rerun(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = flow.DocumentTables(sess.new_workspace(spark, "test-flow"))
    common.run_document_flow(spark, root, tables)
    raw = flow.read_raw_catalog(spark, tables)
    versions = stage_ops.file_versions(src.stage_listing(spark, root))
    assert raw.count() == versions.count()
    assert raw.select(*KEY_COLS).distinct().count() == raw.count()
    first = _comparable(flow.read_processed_catalog(spark, tables))
    assert common.run_document_flow(spark, root, tables) == (0, 0)
    assert _comparable(flow.read_processed_catalog(spark, tables)) == first
    assert first == _comparable(_batch_processed(spark, root))
    quarantined = flow.read_quarantine(spark, tables).count()
    assert quarantined + len(first) == raw.count()


def test_restart_recovery_equals_one_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert _comparable(streams.ingest_restart_recovery(spark, root, versions_per_file=3)) == \
        _comparable(_batch_processed(spark, root))


def test_restart_takes_all_that_is_left_at_once(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sess, "new_workspace", lambda *_: str(tmp_path))
    streams.ingest_restart_recovery(spark, f"{data_dir}/odd", versions_per_file=1)
    assert len(list((tmp_path / "registration_feed").glob("feed_block=*"))) > 5
    assert flow.last_committed(spark, f"{tmp_path}/tables/_checkpoints/ingest") < 5


def test_small_batches_use_a_task_per_core(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sess, "new_workspace", lambda *_: str(tmp_path))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    assert int(before) > cores
    document_jobs.backlog_drain(spark, f"{data_dir}/sf0.001")
    assert len([p for p in (tmp_path / "tables/_checkpoints/ingest/state/0").iterdir() if p.name.isdigit()]) == cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_backlog_batches_are_bounded(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ws = sess.new_workspace(spark, "test-backlog")
    n_files = flow.publish_registrations(src.stage_listing(spark, root), f"{ws}/feed", 5)
    versions = stage_ops.file_versions(src.stage_listing(spark, root)).count()
    assert n_files == -(-versions // 5)
    per_block = spark.read.parquet(f"{ws}/feed").groupBy("feed_block").count().collect()
    assert max(r["count"] for r in per_block) <= 5 and sum(r["count"] for r in per_block) == versions
    tables = flow.DocumentTables(f"{ws}/tables")
    n = flow.run_ingest(spark, f"{ws}/feed", tables, common.url_key(spark), common.url_expires(spark),
                        max_files_per_trigger=1)
    assert n == n_files


def test_cycle_logs_each_step_and_skips_after_failure(spark):
    log = f"{sess.new_workspace(spark, 'test-cycle')}/run_log"
    ran = []

    def failing():
        raise RuntimeError("parse failed: bad stream")
    ok = streams.run_cycle(spark, [("DOCS_T1_INGEST", lambda: ran.append(1)),
                                   ("DOCS_T2_PARSE", failing),
                                   ("DOCS_T3_PUBLISH", lambda: ran.append(3))], log)
    assert ok is False and ran == [1]
    rows = {r.name: r for r in spark.read.parquet(log).collect()}
    assert [rows[n].state for n in ("DOCS_T1_INGEST", "DOCS_T2_PARSE", "DOCS_T3_PUBLISH")] == \
        ["SUCCEEDED", "FAILED", "SKIPPED"]
    assert "parse failed" in rows["DOCS_T2_PARSE"].error_message
    assert rows["DOCS_T3_PUBLISH"].query_start_time is None


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    from hangar.plans import documents, streams
    for name in ("flights", "media_listing", "staged_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job, key in ((streams.stream_quarter_stats, ["year", "quarter", "flights_cnt"]),
                     (streams.stream_media_catalog, ["relative_path"]), (documents.ingest_file_metadata, ["file_name", "file_size"])):
        rows = [sorted(map(tuple, job(spark, str(root)).select(*key).collect())) for root in (f"{data_dir}/sf0.001", tmp_path)]
        assert rows[0] == rows[1] and rows[0]
