from pyspark.sql import functions as F

from hangar.operators import curation as cur

# Made-up master and transaction lines for the test, including a truncated line, a repeated
# delivery, empty arrays, a missing array and sibling arrays (findings, tags, media).
MASTER = [
    ("m.json", 1, '{"report_id": " r1 ", "version": 1, "findings": [{"zone": "A", "parts": '
                  '[{"part_no": "P1", "damage": {"kind": "DENT", "size_mm": 2.0}}, {"part_no": "P2"}]}, '
                  '{"zone": "B", "parts": []}], "tags": ["x", "y", "z"], "media": [{"file": "a.jpg"}]}'),
    ("m.json", 1, '{"report_id": " r1 ", "version": 1, "findings": [{"zone": "A", "parts": '
                  '[{"part_no": "P1", "damage": {"kind": "DENT", "size_mm": 2.0}}, {"part_no": "P2"}]}, '
                  '{"zone": "B", "parts": []}], "tags": ["x", "y", "z"], "media": [{"file": "a.jpg"}]}'),
    ("m.json", 2, '{"report_id": "R2", "version": 1, "findings": []}'),
    ("m.json", 3, '{"report_id": "R3", "version": 2}'),
    ("m.json", 4, '{"report_id": "R4", "findi'),
    ("m.json", 5, '{"report_id": "   ", "version": 1}'),
    ("m.json", 6, '[1, 2]'),
]
TXN = [
    ("t.json", 1, '{"txn_id": 7, "report_id": "r1", "batches": [{"line": 1, "items": [{"part": "P", '
                  '"measure": {"qty": 2, "unit": "ea"}, "cost": {"amount": 1.5, "currency": "usd"}}]}, '
                  '{"line": 2, "items": []}]}'),
    ("t.json", 2, '{"txn_id": 8, "report_id": "R2"}'),
    ("t.json", 3, '{"txn_id": 9, "rep'),
]
FEED = "src_file string, line_no int, body string"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED).withColumn("loaded_at", F.current_timestamp())


def test_flatten_keeps_empty_arrays_and_avoids_products(spark):
    parsed = cur.parse_master(_feed(spark, MASTER))
    rows = sorted((r.line_no, r.finding_pos, r.part_pos, r.part_no)
                  for r in cur.flatten_findings_parts(parsed).collect())
    assert rows == [(1, 0, 0, "P1"), (1, 0, 1, "P2"), (1, 1, None, None),
                    (2, None, None, None), (3, None, None, None)]
    ids = {r.report_id for r in parsed.collect()}
    assert ids == {"R1", "R2", "R3"}


def test_record_counts_and_quarantine(spark):
    recs = {r.report_id: r for r in cur.master_records(cur.parse_master(_feed(spark, MASTER))).collect()}
    assert (recs["R1"].finding_count, recs["R1"].part_count, recs["R1"].media_files) == (2, 2, ["a.jpg"])
    assert (recs["R2"].finding_count, recs["R3"].finding_count, recs["R3"].part_count) == (0, 0, 0)
    bad = {(r.feed, r.line_no) for r in cur.quarantine_lines(_feed(spark, MASTER), _feed(spark, TXN)).collect()}
    assert bad == {("master", 4), ("master", 6), ("transaction", 3)}


def test_transaction_items(spark):
    txns = cur.parse_txn(_feed(spark, TXN))
    items = sorted((r.txn_id, r.line, r.item_pos, r.unit, r.currency)
                   for r in cur.flatten_txn_items(txns).collect())
    assert items == [(7, 1, 0, "EA", "USD"), (7, 2, None, None, None), (8, None, None, None, None)]
    heads = {r.txn_id: (r.report_id, r.batch_count, r.item_count, r.approval_count)
             for r in cur.txn_records(txns).collect()}
    assert heads == {7: ("R1", 2, 1, 0), 8: ("R2", 0, 0, 0)}
