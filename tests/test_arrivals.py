import datetime as dt
import glob
import hashlib
import itertools
import json

from pyspark.sql import functions as F

from hangar.functions import urls
from hangar.plans import documents, reports
from hangar.sources import objects
from hangar.sources import tables as src
from hangar.streaming import readiness, records

NOON = dt.datetime(2025, 1, 1, 12)


def test_only_named_objects_are_opened_and_bad_urls_refused(spark, tmp_path):
    later = NOON + dt.timedelta(seconds=1)
    names = ["R1_a.pdf", "in a/folder+_ %.txt", "_hidden"]
    rows = [(n, at, f"{n} {at}".encode()) for n in names for at in (NOON, later)]
    objects.store_objects(spark.createDataFrame(rows + rows[:1], "relative_path string, registered_at timestamp, content binary"), str(tmp_path))
    stored = [f for f in glob.glob(f"{tmp_path}/*/*") if not f.endswith(".crc")]
    assert len(stored) == 6
    hidden = hashlib.sha256(f"_hidden#{int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) * 10 ** 6}".encode()).hexdigest()
    broken = tmp_path / hidden[:2] / hidden
    broken.unlink()
    broken.mkdir()  # reading this one would fail the job
    named = spark.createDataFrame([r[:2] for r in rows if r[:2] != ("_hidden", NOON)] + [("gone", NOON)], "relative_path string, registered_at timestamp")
    name = objects.version_name(F.col("relative_path"), F.col("registered_at"))
    signed = named.withColumn("file_url", urls.build_file_url(name, "k", dt.datetime(2030, 1, 1)))
    bad = signed.limit(1).withColumn("file_url", F.replace("file_url", F.lit("expires=1"), F.lit("expires=2")))
    old = named.limit(1).withColumn("file_url", urls.build_file_url(name, "k", dt.datetime(2020, 1, 1)))
    opened = objects.open_documents(signed.unionAll(bad).unionAll(old), str(tmp_path), "k", F.lit(NOON)).collect()
    want = [hashlib.sha256(data).hexdigest() for n, at, data in rows if (n, at) != ("_hidden", NOON)]
    assert sorted(r.sha256 for r in opened if r.sha256) == sorted(want)
    assert sorted(r.status for r in opened) == ["missing", *["not_pdf"] * 5, "refused", "refused"]


def feeds(spark, folder):
    """Small made-up feeds: R1 is complete, R2 lacks media, R3 has no record."""
    at = [NOON + dt.timedelta(hours=i) for i in range(10)]
    master = [("m", 1, at[3], json.dumps({"report_id": " r1 "})), ("m", 2, at[1], json.dumps({"report_id": "R1", "version": 2})),
              ("m", 3, at[5], json.dumps({"report_id": "R2"})), ("m", 4, at[0], '{"report_id": "R1"'), ("m", 5, at[0], json.dumps({"report_id": " "}))]
    txns = [("t", 1, at[7], json.dumps({"txn_id": 1, "report_id": "R1"})), ("t", 2, at[2], json.dumps({"report_id": "R1"})),
            ("t", 3, at[2], json.dumps({"txn_id": 2, "report_id": "r2"})), ("t", 4, at[2], json.dumps({"txn_id": 3, "report_id": "R3"}))]
    files = [("R1_x.pdf", b"%PDF-1 %%EOF", at[4]), ("R1_y.pdf", b"%PDF-1 cut", at[0]), ("R2_x.pdf", b"%PDF-1 %%EOF", at[6]), ("r1_z.pdf", b"%PDF-1 %%EOF", at[0])]
    media = [("R1_1.JPG", at[6]), ("R1_1.JPG", at[5]), ("R1_2.txt", at[0]), ("misc/R2_1.jpg", at[0])]
    line = "src_file string, line_no int, loaded_at timestamp, body string"
    tables = {
        "damage_report_json": (spark.createDataFrame(master, line), src.JSON_FEED_SCHEMA),
        "damage_txn_json": (spark.createDataFrame(txns, line), src.JSON_FEED_SCHEMA),
        "staged_files": (spark.createDataFrame(files, "relative_path string, content binary, registered_at timestamp"), src.STAGE_SCHEMA),
        "media_listing": (spark.createDataFrame(media, "relative_path string, registered_at timestamp"), src.MEDIA_LISTING_SCHEMA)}
    want = {("R1", at[1], at[7], at[4], at[5], at[7]), ("R2", at[5], at[2], at[6], None, None)}
    return tables, want


def test_readiness_is_the_same_in_any_order_and_batch_size(spark, tmp_path):
    tables, want = feeds(spark, tmp_path)
    empty = {name: df.limit(0) for name, (df, _) in tables.items()}
    for n, (order, files) in enumerate(itertools.product([list(tables), list(tables)[::-1]], [1, 3])):
        root, workspace = f"{tmp_path}/{n}", f"{tmp_path}/{n}/work"
        for name in tables:
            empty[name].write.parquet(f"{root}/{name}.parquet")
        for name in order:  # each feed arrives alone, and the streams restart in between
            tables[name][0].repartition(files).write.mode("append").parquet(f"{root}/{name}.parquet")
            streams = [records.table_stream(spark, schema, root, table, 1) for table, (_, schema) in tables.items()]
            readiness.run_readiness(*streams, workspace)
        assert {tuple(r) for r in readiness.read_readiness(spark, workspace).collect()} == want
        assert [(r.feed, r.line_no) for r in spark.read.parquet(f"{workspace}/quarantine").collect()] == [("master", 4)]
