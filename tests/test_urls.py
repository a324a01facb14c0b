import datetime as dt

from pyspark.sql import functions as F

from hangar.functions import urls

# Signing key made up for the test.
KEY = "made-up-test-key"
UTC = dt.timezone.utc
EXP = dt.datetime(2030, 1, 1, tzinfo=UTC)


def test_round_trip_and_tamper_detection(spark):
    paths = ["R1_a.pdf", "inbox/R2 b+c.PDF", "_x.pdf", "Ünïcode/ä.pdf"]
    df = spark.createDataFrame([(p,) for p in paths], "p string").select(
        "p", urls.build_file_url(F.col("p"), KEY, EXP).alias("u"))
    rows = df.select(
        "p", "u", urls.url_path(F.col("u")).alias("back"),
        urls.verify_file_url(F.col("u"), KEY, dt.datetime(2026, 1, 1, tzinfo=UTC)).alias("ok"),
        urls.verify_file_url(F.col("u"), KEY, dt.datetime(2031, 1, 1, tzinfo=UTC)).alias("late"),
        urls.verify_file_url(F.col("u"), "other-key", dt.datetime(2026, 1, 1, tzinfo=UTC)).alias("wrong_key"),
        urls.verify_file_url(F.regexp_replace("u", "sig=.", "sig=0"), KEY,
                             dt.datetime(2026, 1, 1, tzinfo=UTC)).alias("sig0"),
    ).collect()
    assert len({r.u for r in rows}) == len(paths)
    for r in rows:
        assert r.back == r.p and r.ok and not r.late and not r.wrong_key
    # a changed signature is rejected unless the first hex digit already was 0
    assert sum(r.sig0 for r in rows) <= 1


def test_same_inputs_same_url(spark):
    df = spark.createDataFrame([("a.pdf",), ("a.pdf",)], "p string")
    assert df.select(urls.build_file_url(F.col("p"), KEY, EXP)).distinct().count() == 1
