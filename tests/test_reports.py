import pytest
from pyspark.sql import functions as F
from hangar.plans import reports


def _docs(spark):
    return spark.createDataFrame(
        [("R1", "R1_a.pdf"), ("R2", "R2_b.pdf"), (None, "_x.pdf")],
        "report_id string, file_name string").select(
        "report_id", "file_name", F.lit("u").alias("file_url"), F.lit(1).cast("bigint").alias("file_size"),
        F.current_timestamp().alias("last_modified"), F.lit(1).cast("bigint").alias("page_count"),
        F.lit(1).cast("bigint").alias("char_count"), F.parse_json(F.lit("{}")).alias("pdf_metadata"),
        F.lit("").alias("pdf_body"))


SUMMARY = "year int, quarter string, flights_cnt bigint, avg_arr_delay double"


def test_empty_summary_keeps_documents_with_null_statistics(spark):
    curated = spark.createDataFrame([("R1", 1), ("R1", 2)], "report_id string, version int")
    out = reports.final_report(_docs(spark), curated, spark.createDataFrame([], SUMMARY)).collect()
    assert len(out) == 3  # R1 twice (two curated rows), R2 once, null report id dropped
    assert all(r.flights_cnt is None and r.ontime_year is None for r in out)


def test_each_summary_row_multiplies_documents(spark):
    curated = spark.createDataFrame([("R1", 1)], "report_id string, version int")
    summary = spark.createDataFrame([(2019, "Q1", 5, 1.0), (2019, "Q2", 1, 2.0)], SUMMARY)
    out = reports.final_report(_docs(spark), curated, summary)
    assert out.count() == 4
    assert out.columns[:9] == reports.DOCUMENT_COLUMNS and out.columns[-4:] == reports.SUMMARY_COLUMNS
    assert out.columns[9] == "version"


def test_colliding_curated_columns_are_rejected(spark):
    curated = spark.createDataFrame([("R1", 1)], "report_id string, file_size int")
    with pytest.raises(ValueError):
        reports.final_report(_docs(spark), curated, spark.createDataFrame([], SUMMARY))
