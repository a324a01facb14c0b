import datetime as dt
import hashlib
import os

from hangar.streaming import folder


def put(base, name, content, seconds):
    path = base / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, ns=(seconds * 10 ** 9, seconds * 10 ** 9 + 5_000_000))


def test_every_new_or_changed_file_arrives_once(spark, tmp_path):
    """Made-up files with awkward names; each step changes the folder, looks once, and restarts the stream."""
    base, workspace, seen = tmp_path / "watched", str(tmp_path / "work"), set()
    base.mkdir()

    def arrived(number):
        at = dt.datetime(2025, 1, number, tzinfo=dt.timezone.utc)
        folder.follow_folder(spark, str(base), workspace, at)
        rows = folder.read_arrivals(spark, workspace).collect()
        new = [r for r in rows if r.batch not in seen]
        seen.update(r.batch for r in rows)
        assert {r.taken_at for r in new} <= {at.replace(tzinfo=None)}
        return sorted((r.relative_path, r.size, r.sha256) for r in new)

    def row(name, content):
        return name, len(content), hashlib.sha256(content).hexdigest()

    assert arrived(1) == []
    names = ["_hidden", ".dot", "a/b/with space+%20.txt", "a/_x/y", "empty"]
    for name in names:
        put(base, name, b"" if name == "empty" else name.encode(), 10 ** 9)
    assert arrived(2) == sorted(row(n, b"" if n == "empty" else n.encode()) for n in names)
    assert arrived(3) == []
    put(base, "_hidden", b"_HIDDEN", 10 ** 9 + 1)  # same size, later
    put(base, "late", b"old", 1000)                # older than all others
    (base / ".dot").unlink()
    assert arrived(4) == [row("_hidden", b"_HIDDEN"), row("late", b"old")]
    put(base, ".dot", b".dot", 10 ** 9)            # back as it was
    assert arrived(5) == [row(".dot", b".dot")]
    times = {r.relative_path: r.last_modified for r in folder.read_arrivals(spark, workspace).collect()}
    assert times["late"] == dt.datetime(1970, 1, 1, 0, 16, 40, 5000)
