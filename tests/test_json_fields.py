import json

from hangar.operators import json_fields
from hangar.plans import json_fields as plans
from hangar.sources import tables as src


def values(found, path="", field=""):
    """(path, field, type, text, number, flag) of every single value, by walking the parsed JSON."""
    if isinstance(found, dict) and found:
        dot = "." if path else ""
        return [row for k, v in found.items() for row in values(v, f"{path}{dot}{k}", f"{field}{dot}{k}")]
    if isinstance(found, list) and found:
        return [row for i, v in enumerate(found) for row in values(v, f"{path}[{i}]", f"{field}[]")]
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(found), "number")
    return [(path, field, kind, found if kind == "string" else None, float(found) if kind == "number" else None, found if kind == "boolean" else None)]


def test_any_shape_is_flattened(spark):
    bodies = ['{}', '{"a": [], "b": {}, "c": null, "d": true}', '{"a": [[1, {"x.y": "q\\"{"}], 2.5e3, "[", false, ""], "n": -7}',
              '{"a": {"b": {"c": {"d": [{"e": "ü "}]}}}, "z": 12345678901234567890}', '{"z": 1, "a": "now text"}']
    lines = spark.createDataFrame([*enumerate(bodies), (9, "{cut"), (10, None)], "path_no int, body string")
    got = json_fields.flatten_values(lines).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((n, *row)) for n, b in enumerate(bodies) for row in values(json.loads(b)))
    assert json_fields.flatten_values(lines.limit(0)).count() == 0


def test_both_feeds_match_a_walk(spark, data_dir):
    root = f"{data_dir}/odd"
    want = set()
    for feed, table in (("master", src.master_json), ("transaction", src.txn_json)):
        for r in table(spark, root).collect():
            try:
                found = json.loads(r.body)
            except ValueError:
                continue
            if isinstance(found, dict):
                want |= {str((feed, r.src_file, r.line_no, *row)) for row in values(found)}
    got = plans.json_flatten_any(spark, root).collect()
    assert len(got) == len(want) and {str(tuple(r)) for r in got} == want
