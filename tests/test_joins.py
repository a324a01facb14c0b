import datetime as dt
import math
import random

from hangar.operators import asof, geo


def test_last_flight_before_matches_brute_force(spark):
    # Made-up flights and reports covering ties, cancellations, missing tails and no match.
    flights = [
        ("T1", dt.date(2019, 1, 5), 900, "AAA", "BBB", "XX", 10, 1.0, 0.0),
        ("T1", dt.date(2019, 1, 5), 1300, "CCC", "BBB", "XX", 11, 2.0, 0.0),
        ("T1", dt.date(2019, 1, 5), 1300, "AAA", "DDD", "XX", 12, 3.0, 0.0),
        ("T1", dt.date(2019, 1, 7), 800, "AAA", "BBB", "XX", 13, 4.0, 1.0),
        ("T1", dt.date(2019, 1, 9), 800, "AAA", "BBB", "XX", 14, 5.0, 0.0),
        ("T2", dt.date(2019, 2, 1), 700, "EEE", "FFF", "YY", 20, None, 0.0),
        (None, dt.date(2019, 1, 1), 700, "EEE", "FFF", "YY", 21, 0.0, 0.0),
    ]
    fdf = spark.createDataFrame(flights, "tail_num string, fl_date date, crs_dep_time int, origin string, "
                                         "dest string, op_carrier string, op_carrier_fl_num int, "
                                         "arr_delay double, cancelled double")
    reports = [("R1", "T1", dt.datetime(2019, 1, 8, 12, tzinfo=dt.timezone.utc)),
               ("R2", "T1", dt.datetime(2019, 1, 4, tzinfo=dt.timezone.utc)),
               ("R3", "T2", dt.datetime(2019, 2, 1, 23, tzinfo=dt.timezone.utc)),
               ("R4", None, dt.datetime(2019, 2, 1, tzinfo=dt.timezone.utc)),
               ("R5", "T9", dt.datetime(2019, 2, 1, tzinfo=dt.timezone.utc))]
    rdf = spark.createDataFrame(reports, "report_id string, tail_num string, reported_at timestamp")
    got = {r.report_id: (r.op_carrier_fl_num, r.days_before) for r in asof.last_flight_before(rdf, fdf).collect()}

    def brute(rid, tail, ts):
        day = ts.date()
        cands = [f for f in flights if tail is not None and f[0] == tail and f[8] != 1 and f[1] <= day]
        if not cands:
            return (None, None)
        best = sorted(cands, key=lambda f: (-f[1].toordinal(), -f[2], f[3], f[4], f[6]))[0]
        return (best[6], (day - best[1]).days)
    assert got == {rid: brute(rid, tail, ts) for rid, tail, ts in reports}


def _distance(a, b, c, d):
    p = math.pi / 180
    x = math.sin((c - a) * p / 2) ** 2 + math.cos(a * p) * math.cos(c * p) * math.sin((d - b) * p / 2) ** 2
    return 2 * geo.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))


def test_nearest_matches_brute_force(spark):
    # Made-up places: a dense cluster, two at one spot, some beside the date line and a pole, one without coordinates.
    draw = random.Random(5)
    places = [(i, 40 + draw.gauss(0, 0.2), 9 + draw.gauss(0, 0.2)) for i in range(10, 400)]
    places += [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(400, 460)]
    places += [(3, 12.0, 179.9), (2, 12.0, 179.9), (4, 89.9, 10.0), (5, None, None)]
    points = [("date line", 12.0, -179.9), ("pole", 89.8, -170.0), ("pole itself", -90.0, 0.0), ("origin", 0.0, 0.0)]
    points += [(f"near {i}", 40 + draw.gauss(0, 0.3), 9 + draw.gauss(0, 0.3)) for i in range(40)]
    points += [(f"any {i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(40)]
    found = geo.nearest(spark.createDataFrame([*points, ("unknown", None, None)], "report_id string, lat double, lon double"),
                        spark.createDataFrame(places, "id long, lat double, lon double"), "id", [])
    got = {r.report_id: (r.id, r.distance_km) for r in found.collect()}
    assert got.pop("unknown") == (None, None) and len(got) == len(points)
    for name, lat, lon in points:
        distance, place = min((_distance(lat, lon, b, c), a) for a, b, c in places if b is not None)
        assert got[name][0] == place and abs(got[name][1] - distance) < 1e-6


def test_nearest_without_places(spark):
    points = spark.createDataFrame([("R1", 1.0, 2.0)], "report_id string, lat double, lon double")
    places = spark.createDataFrame([], "id long, lat double, lon double")
    assert [tuple(r) for r in geo.nearest(points, places, "id", []).collect()] == [("R1", 1.0, 2.0, None, None)]


def test_nearest_compares_rows_not_arrays(spark):
    # Functions over an array of all cells, for every point, took about 9 ms a point.
    points = spark.createDataFrame([("R1", 1.0, 2.0), ("R2", 50.0, 8.0)], "report_id string, lat double, lon double")
    places = spark.createDataFrame([(i, float(i), float(i)) for i in range(60)], "id long, lat double, lon double")
    found = geo.nearest(points, places, "id", [])
    assert "lambdafunction" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.report_id: r.id for r in found.collect()} == {"R1": 1, "R2": 38}
