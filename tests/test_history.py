import datetime as dt

from hangar.operators import history
from hangar.plans import runs

# All records below are made up for the tests.


def at(day, hour=0, month=1):
    return dt.datetime(2019, month, day, hour)


def test_damage_that_came_back(spark):
    zones = [("R1", "T1", "NOSE", at(1)), ("R1", "T1", "NOSE", at(1)), ("R2", "T1", "NOSE", at(1)), ("R3", "T1", "NOSE", at(1, 5)),
             ("R4", "T1", "NOSE", at(9)), ("R4", "T1", "TAIL", at(9)), ("R5", "T2", "NOSE", at(9)), ("R6", None, "NOSE", at(9)),
             ("R7", "T1", None, at(9)), ("R8", "T1", "NOSE", None)]
    repairs = [("R2", at(1)), ("R2", at(1, 5)), ("R2", at(1, 6)), ("R1", at(1)), ("R3", at(4)), ("R3", None), (None, at(4))]
    found = history.recurring_damage(
        spark.createDataFrame(zones, "report_id string, tail_num string, zone string, reported_at timestamp"),
        spark.createDataFrame(repairs, "report_id string, txn_ts timestamp"))
    assert sorted((r.report_id, r.zone, r.previous_id, r.days_between, r.occurrence, r.repairs) for r in found.collect()) == [
        ("R3", "NOSE", "R2", 0, 3, 2), ("R4", "NOSE", "R3", 7, 4, 1)]


def test_features_know_nothing_of_their_month(spark):
    def flight(tail, day, cancelled=0.0, delay=None, origin="AAA", number=1):
        return tail, day, cancelled, delay, origin, number

    day = dt.date
    flights = [flight("T1", day(2018, 12, 31), delay=15.0), flight("T1", day(2018, 12, 31), delay=15.0), flight("T1", day(2019, 1, 1), delay=0.0),
               flight("T1", day(2019, 1, 31), 1.0, origin="BBB"), flight("T1", day(2019, 1, 31), None, origin="CCC"),
               flight(None, day(2019, 1, 1)), flight("T2", day(2019, 3, 1))]
    reports = [("T1", at(31, 23)), ("T1", at(1, month=2)), ("T3", at(1, month=3)), ("T3", None), (None, at(1))]
    found = history.risk_features(
        spark.createDataFrame(flights, "tail_num string, fl_date date, cancelled double, arr_delay double, origin string, number int"),
        spark.createDataFrame(reports, "tail_num string, reported_at timestamp"), day(2019, 1, 1), day(2019, 4, 1))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("T1", day(2019, 1, 1), 1, 0, 1, 15.0, 1, 0, None, True),
        ("T1", day(2019, 2, 1), 3, 1, 1, 7.5, 2, 1, 1, True),
        ("T1", day(2019, 3, 1), 3, 1, 1, 7.5, 2, 2, 28, False),
        ("T1", day(2019, 4, 1), 2, 1, 0, 0.0, 2, 2, 59, False),
        ("T2", day(2019, 4, 1), 1, 0, 0, None, 1, 0, None, False),
        ("T3", day(2019, 4, 1), 0, 0, 0, None, 0, 1, 31, False)]


def test_waits_of_documents(spark):
    log = [("docs_t1_ingest", "FAILED", at(1, 1), at(1, 2)), ("docs_t1_ingest", "SUCCEEDED", at(1, 3), None),
           ("DOCS_T1_INGEST", "SUCCEEDED", at(2, 1), at(2, 2)), ("DOCS_T2_PARSE", "SUCCEEDED", at(2, 1), at(2, 3)),
           ("DOCS_T2_PARSE", "FAILED", at(2, 3), None), ("DOCS_T2_PARSE", "FAILED", at(2, 3), None), ("DOCS_T2_PARSE", "SUCCEEDED", at(5, 1), at(5, 2)),
           ("DOCS_T2_PARSE", "SUCCEEDED", at(5, 1), at(5, 4)), ("DOCS_T1_INGEST", "SUCCEEDED", at(6, 1), at(6, 2)),
           ("DOCS_T2_PARSE", "FAILED", at(7, 1), at(7, 1)), ("OTHER", "FAILED", at(1, 1), at(1, 1))]
    runs_log = spark.createDataFrame(log, "name string, state string, scheduled_time timestamp, completed_time timestamp")
    arrived = [("a", at(1)), ("b", at(1)), ("c", at(2, 1)), ("d", at(2, 4)), ("e", at(8))]
    found = runs.document_waits(spark.createDataFrame(arrived, "name string, registered_at timestamp"), runs_log)
    assert sorted((r.name, r.ingested_at, r.parsed_at, r.wait_seconds, r.failed_runs) for r in found.collect()) == [
        ("a", at(2, 2), at(5, 2), 98 * 3600, 2), ("b", at(2, 2), at(5, 2), 98 * 3600, 2), ("c", at(2, 2), at(5, 2), 73 * 3600, 1),
        ("d", at(6, 2), None, None, 1), ("e", None, None, None, 0)]
    assert runs.document_waits(spark.createDataFrame(arrived, "name string, registered_at timestamp"), runs_log.limit(0)).count() == 5
