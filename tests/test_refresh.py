import datetime as dt
import glob
import json
import os

import pytest

from hangar.operators import refresh
from hangar.plans import records

DAY = dt.datetime(2025, 1, 1)
LINE = "src_file string, line_no int, loaded_at timestamp, body string"
MEDIA = "relative_path string, size long, last_modified timestamp, registered_at timestamp, etag string"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refreshed_table_equals_one_built_at_once(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    got = records.curated_refresh(spark, root)
    want = records.curated_table(spark, root)
    assert sorted(map(str, got.drop("change").collect())) == sorted(map(str, want.select(*got.columns[:-1]).collect()))
    assert {r.change for r in got.select("change").distinct().collect()} <= {"new", "changed", "same"}


def test_only_touched_partitions_are_written(spark, tmp_path):
    # Made-up reports: a late photo, a late transaction and a new version each touch one report.
    folder = str(tmp_path / "curated")
    locations = spark.createDataFrame([], "location_id long, name string, region string, country string")
    master = spark.createDataFrame([("m", i, DAY, json.dumps({"report_id": f"R{i}", "version": 1, "status": "OPEN"})) for i in range(40)], LINE)
    none, media = master.limit(0), spark.createDataFrame([], MEDIA)
    assert len(refresh.refresh_curated(folder, master, none, media, locations)) > 10
    before = refresh.read_curated(spark, folder).checkpoint()

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/curated/bucket=*/*.parquet")}

    stored = files()
    photo = spark.createDataFrame([("R3_1.jpg", 1, DAY, DAY, "e")], MEDIA)
    txn = spark.createDataFrame([("t", 1, DAY, json.dumps({"txn_id": 5, "report_id": " r7"})), ("t", 2, DAY, "{cut")], LINE)
    version = spark.createDataFrame([("m", 99, DAY, json.dumps({"report_id": "R9", "version": 2}))], LINE)
    buckets = refresh.refresh_curated(folder, version, txn, photo, locations)
    assert 1 <= len(buckets) <= 3
    kept = {f: at for f, at in stored.items() if int(f.split("bucket=")[1].split("/")[0]) not in buckets}
    assert kept and kept.items() <= files().items() and len(kept) < len(stored)
    after = refresh.with_change(before, refresh.read_curated(spark, folder)).collect()
    assert {(r.report_id, r.version, r.change) for r in after if r.change != "same"} == {("R3", 1, "changed"), ("R7", 1, "changed"), ("R9", 2, "new")}
    assert len(after) == 41 and spark.read.parquet(f"{folder}/quarantine").count() == 1

    stored = files()
    assert refresh.refresh_curated(folder, none, none, media, locations) == set() and files() == stored
    refresh.refresh_curated(folder, version, txn, photo, locations)  # the same rows once more
    assert {r.change for r in refresh.with_change(before, refresh.read_curated(spark, folder)).where("report_id = 'R7'").collect()} == {"changed"}
    assert refresh.read_curated(spark, folder).count() == 41
