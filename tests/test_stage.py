import datetime as dt

from hangar.sources import stage as stage_ops

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def h(hours):
    return T0 + dt.timedelta(hours=hours)


# Made-up stage history: new files, an overwrite, a delete, a file that lives between two
# refreshes, an unchanged re-registration, an exact repeated row and a hidden name.
LISTING = [
    ("a.pdf", 10, h(1), h(2), None),
    ("b.pdf", 20, h(3), h(4), h(30)),          # replaced at h30
    ("b.pdf", 25, h(29), h(30), None),
    ("c.pdf", 30, h(5), h(6), h(50)),          # removed
    ("d.pdf", 40, h(25), h(26), h(27)),        # added and removed between refreshes
    ("e.pdf", 50, h(7), h(8), h(33)),          # re-registered with same size and time
    ("e.pdf", 50, h(7), h(33), None),
    ("_hidden.pdf", 0, h(9), h(10), None),
    ("_hidden.pdf", 0, h(9), h(10), None),
]
SCHEMA = "relative_path string, size bigint, last_modified timestamp, registered_at timestamp, removed_at timestamp"


def brute_force(listing, instants):
    def at(t):
        present = {}
        for p, s, lm, reg, rem in listing:
            if reg <= t and (rem is None or rem > t):
                present[p] = (s, lm)
        return present
    out, prev = set(), {}
    for t in instants:
        cur = at(t)
        for p, v in cur.items():
            if p not in prev or prev[p] != v:
                out.add((t, p, v[0], v[1], "INSERT"))
        for p, v in prev.items():
            if p not in cur or cur[p] != v:
                out.add((t, p, v[0], v[1], "DELETE"))
        prev = cur
    return out


def test_refresh_changes_match_listing_diffs(spark):
    df = spark.createDataFrame(LISTING, SCHEMA)
    first, last = T0, T0 + dt.timedelta(days=3)
    got = {(r.refreshed_at, r.relative_path, r.size, r.last_modified, r.action)
           for r in stage_ops.refresh_changes(df, first, last).collect()}
    instants = [T0 + dt.timedelta(days=k) for k in range(4)]

    def naive(t):
        return t.astimezone(UTC).replace(tzinfo=None)
    expected = {(naive(t), p, s, naive(lm), a) for t, p, s, lm, a in brute_force(LISTING, instants)}
    got = {(t.replace(tzinfo=None), p, s, lm.replace(tzinfo=None), a) for t, p, s, lm, a in got}
    assert got == expected


def test_refresh_once_matches_diff(spark):
    df = spark.createDataFrame(LISTING, SCHEMA)
    old = stage_ops.directory_at(df, T0 + dt.timedelta(days=1))
    new = stage_ops.directory_at(df, T0 + dt.timedelta(days=2))
    got = {(r.relative_path, r.action) for r in stage_ops.refresh_once(old, new, T0).collect()}
    day1, day2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    expected = {(p, a) for t, p, _, _, a in brute_force(LISTING, [day1, day2]) if t == day2}
    assert got == expected == {("b.pdf", "INSERT"), ("b.pdf", "DELETE")}


def test_directory_counts_hidden_and_empty_files(spark):
    df = spark.createDataFrame(LISTING, SCHEMA)
    rows = {r.relative_path: r.size for r in stage_ops.directory_at(df, h(28)).collect()}
    assert rows == {"a.pdf": 10, "b.pdf": 20, "c.pdf": 30, "e.pdf": 50, "_hidden.pdf": 0}


def test_pending_changes_do_not_depend_on_reads(spark):
    df = spark.createDataFrame(LISTING, SCHEMA)
    a = sorted(stage_ops.pending_changes(df, h(26)).collect())
    b = sorted(stage_ops.pending_changes(df, h(26)).collect())
    assert a == b and {r.relative_path for r in a} == {"b.pdf", "d.pdf", "e.pdf"}
    assert all(r.action == "INSERT" for r in a)
