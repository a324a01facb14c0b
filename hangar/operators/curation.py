"""Nested JSON master and transaction records: typed ingest, quarantine, flattening, curation.

Lines arrive as ``(src_file, line_no, loaded_at, body)``. A line is valid when its body parses
as a JSON object; master lines also need a non-blank ``report_id``. Valid bodies are read
with explicit schemas (``from_json``) so types never depend on the data seen. Arrays are
flattened one level at a time with ``posexplode_outer`` into separate child tables, so
sibling arrays never multiply each other and parents with empty arrays are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.functions import text
from hangar.sources import stage as stage_ops

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


MASTER_SCHEMA = _st(
    ("report_id", S),
    ("version", I),
    ("reported_at", TS),
    ("status", S),
    ("severity", S),
    ("aircraft", _st(("tail_num", S), ("model", _st(("family", S), ("series", S))))),
    ("owner", _st(
        ("name", S),
        ("org", _st(("carrier", S), ("contact", _st(("email", S), ("phone", S))))),
        ("site", _st(
            ("location_id", L),
            ("code", S),
            ("geo", _st(("point", _st(("lat", D), ("lon", D))), ("elevation_ft", I))),
        )),
    )),
    ("findings", T.ArrayType(_st(
        ("zone", S),
        ("observed_at", TS),
        ("parts", T.ArrayType(_st(
            ("part_no", S),
            ("damage", _st(("kind", S), ("size_mm", D), ("depth_mm", D))),
        ))),
    ))),
    ("tags", T.ArrayType(S)),
    ("media", T.ArrayType(_st(("kind", S), ("file", S)))),
    ("narrative", S),
)

TXN_SCHEMA = _st(
    ("txn_id", L),
    ("report_id", S),
    ("txn_ts", TS),
    ("kind", S),
    ("batches", T.ArrayType(_st(
        ("line", I),
        ("items", T.ArrayType(_st(
            ("part", S),
            ("measure", _st(("qty", I), ("unit", S))),
            ("cost", _st(("amount", D), ("currency", S))),
        ))),
    ))),
    ("approvals", T.ArrayType(_st(("by", S), ("role", S), ("at", TS)))),
)

# Paths whose presence is tracked to catch schema drift in the master feed.
COVERAGE_PATHS = [
    "report_id", "version", "reported_at", "status", "severity", "aircraft.tail_num",
    "owner.name", "owner.site.location_id", "owner.site.geo", "owner.site.geo.point.lat",
    "findings", "tags", "media", "narrative",
]


def clean_report_id(c: Column) -> Column:
    """Report ids compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def is_json_object(body: Column) -> Column:
    """Body is one JSON object and nothing else.

    The parser stops after the first value, so the body is parsed inside an array and inside an
    object: text after the object breaks at least one of them.
    """
    inside = [F.concat(F.lit(a), body, F.lit(b)) for a, b in (("[", "]"), ('{"x":', "}"))]
    both = F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull()
    return F.coalesce(both & body.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Collapse exact repeated rows; a (src_file, line_no) pair identifies a row."""
    return feed.dropDuplicates(["src_file", "line_no"])


def quarantine_lines(master_feed: DataFrame, txn_feed: DataFrame) -> DataFrame:
    """Lines of either feed whose body is not a JSON object."""
    def bad(feed: DataFrame, name: str) -> DataFrame:
        return distinct_lines(feed).where(~is_json_object(F.col("body"))).select(
            F.lit(name).alias("feed"), "src_file", "line_no",
            F.length("body").cast("int").alias("body_chars"))
    return bad(master_feed, "master").unionByName(bad(txn_feed, "transaction"))


def parse_master(master_feed: DataFrame) -> DataFrame:
    """Valid master lines with the parsed record in ``r`` and the cleaned ``report_id``."""
    parsed = distinct_lines(master_feed).where(is_json_object(F.col("body"))).select(
        "src_file", "line_no", "loaded_at", F.from_json("body", MASTER_SCHEMA).alias("r"))
    rid = clean_report_id(F.col("r.report_id"))
    return parsed.withColumn("report_id", rid).where(
        F.col("report_id").isNotNull() & (F.col("report_id") != ""))


def _part_count(findings: Column) -> Column:
    sizes = F.transform(F.coalesce(findings, F.array()), lambda f: F.coalesce(F.size(f["parts"]), F.lit(0)))
    return F.aggregate(sizes, F.lit(0), lambda acc, x: acc + F.greatest(x, F.lit(0)))


def master_records(parsed: DataFrame) -> DataFrame:
    """Typed master table: one row per valid line with scalars lifted from their paths."""
    r = F.col("r")
    return parsed.select(
        "src_file",
        "line_no",
        "loaded_at",
        "report_id",
        r["version"].alias("version"),
        F.try_to_timestamp(r["reported_at"]).alias("reported_at"),
        r["status"].alias("status"),
        r["severity"].alias("severity"),
        r["aircraft"]["tail_num"].alias("tail_num"),
        r["aircraft"]["model"]["family"].alias("model_family"),
        r["aircraft"]["model"]["series"].alias("model_series"),
        r["owner"]["name"].alias("owner_name"),
        r["owner"]["org"]["carrier"].alias("carrier"),
        r["owner"]["org"]["contact"]["email"].alias("email"),
        r["owner"]["org"]["contact"]["phone"].alias("phone"),
        r["owner"]["site"]["location_id"].alias("location_id"),
        r["owner"]["site"]["code"].alias("site_code"),
        r["owner"]["site"]["geo"]["point"]["lat"].alias("lat"),
        r["owner"]["site"]["geo"]["point"]["lon"].alias("lon"),
        r["owner"]["site"]["geo"]["elevation_ft"].alias("elevation_ft"),
        F.coalesce(F.greatest(F.size(r["findings"]), F.lit(0)), F.lit(0)).cast("int").alias("finding_count"),
        _part_count(r["findings"]).cast("int").alias("part_count"),
        r["tags"].alias("tags"),
        F.transform(r["media"], lambda m: m["file"]).alias("media_files"),
        r["narrative"].alias("narrative"),
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per report: highest version, then later load, larger file, larger line.

    A single aggregate (partial on the map side) keeps the winning row per report; the
    number of distinct versions is counted alongside.
    """
    order = F.struct("version", "loaded_at", "src_file", "line_no")
    cols = [c for c in records.columns if c != "report_id"]
    return records.groupBy("report_id").agg(
        F.max_by(F.struct(*cols), order).alias("v"),
        F.count_distinct("version").cast("int").alias("versions"),
    ).select("report_id", "v.*", "versions")


def flatten_findings_parts(parsed: DataFrame) -> DataFrame:
    """One row per damaged part, keeping findings without parts and records without findings."""
    f = parsed.select(
        "src_file", "line_no", "report_id",
        F.posexplode_outer("r.findings").alias("finding_pos", "finding"))
    p = f.select(
        "src_file", "line_no", "report_id", "finding_pos",
        F.col("finding.zone").alias("zone"),
        F.posexplode_outer("finding.parts").alias("part_pos", "part"))
    return p.select(
        "src_file", "line_no", "report_id",
        F.col("finding_pos").cast("int").alias("finding_pos"),
        "zone",
        F.col("part_pos").cast("int").alias("part_pos"),
        F.col("part.part_no").alias("part_no"),
        F.col("part.damage.kind").alias("damage_kind"),
        F.col("part.damage.size_mm").alias("size_mm"),
        F.col("part.damage.depth_mm").alias("depth_mm"),
    )


def parse_txn(txn_feed: DataFrame) -> DataFrame:
    """Valid transactions, one per txn_id (repeated deliveries collapse to the latest load)."""
    parsed = distinct_lines(txn_feed).where(is_json_object(F.col("body"))).select(
        "src_file", "line_no", "loaded_at", F.from_json("body", TXN_SCHEMA).alias("t"))
    parsed = parsed.where(F.col("t.txn_id").isNotNull())
    return parsed.groupBy(F.col("t.txn_id").alias("txn_id")).agg(
        F.max_by(F.col("t"), F.struct("loaded_at", "src_file", "line_no")).alias("t"))


def txn_records(txns: DataFrame) -> DataFrame:
    """Typed transaction table: report id, time, kind and batch, item and approval counts."""
    t = F.col("t")
    items = F.transform(F.coalesce(t["batches"], F.array()), lambda b: F.coalesce(F.size(b["items"]), F.lit(0)))
    return txns.select(
        "txn_id",
        clean_report_id(t["report_id"]).alias("report_id"),
        F.try_to_timestamp(t["txn_ts"]).alias("txn_ts"),
        t["kind"].alias("kind"),
        F.coalesce(F.greatest(F.size(t["batches"]), F.lit(0)), F.lit(0)).cast("int").alias("batch_count"),
        F.aggregate(items, F.lit(0), lambda acc, x: acc + F.greatest(x, F.lit(0))).cast("int").alias("item_count"),
        F.coalesce(F.greatest(F.size(t["approvals"]), F.lit(0)), F.lit(0)).cast("int").alias("approval_count"),
    )


def flatten_txn_items(txns: DataFrame) -> DataFrame:
    """One row per batch item, keeping batches without items and transactions without batches."""
    b = txns.select(
        "txn_id", clean_report_id(F.col("t.report_id")).alias("report_id"),
        F.explode_outer("t.batches").alias("batch"))
    i = b.select("txn_id", "report_id", F.col("batch.line").alias("line"),
                 F.posexplode_outer("batch.items").alias("item_pos", "item"))
    return i.select(
        "txn_id", "report_id", "line",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.part").alias("part"),
        F.col("item.measure.qty").alias("qty"),
        F.upper(F.col("item.measure.unit")).alias("unit"),
        F.col("item.cost.amount").alias("amount"),
        F.upper(F.col("item.cost.currency")).alias("currency"),
    )


def geo_points(records: DataFrame) -> DataFrame:
    """Site coordinates per master line and whether they form a valid point."""
    lat, lon = F.col("lat"), F.col("lon")
    has = lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
    return records.select(
        "src_file", "line_no", "report_id", "location_id", "site_code", "lat", "lon",
        "elevation_ft", F.coalesce(has, F.lit(False)).alias("has_point"))


def geo_context(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Location attributes by site location id; the small side is sized by the planner."""
    loc = locations.select(
        "location_id", F.col("code").alias("airport_code"),
        F.trim("name").alias("location_name"), "city", "region", "country")
    j = points.join(loc, "location_id", "left")
    matches = F.when(F.col("site_code").isNull() | F.col("airport_code").isNull(), F.lit(None)) \
        .otherwise(F.col("site_code") == F.col("airport_code"))
    return j.select("src_file", "line_no", "report_id", "location_id", "airport_code",
                    "location_name", "city", "region", "country", matches.alias("site_matches"))


def media_links(media: DataFrame) -> DataFrame:
    """Per report id, sorted distinct current image and video paths and their total bytes."""
    cur = stage_ops.latest_media(media).select(
        "relative_path", "size",
        text.report_id_from_path(F.col("relative_path")).alias("report_id"),
        text.media_kind(F.col("relative_path")).alias("kind"),
    ).where(F.col("kind").isin("image", "video") & F.col("report_id").isNotNull())
    empty = F.array().cast("array<string>")
    return cur.groupBy("report_id").agg(
        F.coalesce(F.array_sort(F.collect_set(F.when(F.col("kind") == "image", F.col("relative_path")))), empty).alias("image_paths"),
        F.coalesce(F.array_sort(F.collect_set(F.when(F.col("kind") == "video", F.col("relative_path")))), empty).alias("video_paths"),
        F.sum("size").cast("bigint").alias("total_bytes"),
    )


def txn_totals(items: DataFrame, latest: DataFrame) -> DataFrame:
    """Per known report and currency: transactions, items, quantity and amount."""
    known = latest.select("report_id")
    kept = items.where(F.col("currency").isNotNull()).join(known, "report_id", "left_semi")
    return kept.groupBy("report_id", "currency").agg(
        F.count_distinct("txn_id").alias("txn_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("amount").alias("total_amount"),
    )


CURATED_COLUMNS = [
    "report_id", "version", "reported_at", "status", "severity", "tail_num", "carrier",
    "owner_name", "location_id", "site_code", "lat", "lon", "location_name", "region",
    "country", "finding_count", "damaged_part_count", "txn_count", "txn_item_count",
    "image_paths", "video_paths",
]


def curated_records(records: DataFrame, txns: DataFrame, media: DataFrame,
                    locations: DataFrame) -> DataFrame:
    """One row per (report_id, version) with transaction counts, media and location context.

    Every side is reduced to one row per report before it is joined (transactions by
    report, media by report), so arrays never multiply and the joins stay one-to-one.
    """
    per_version = records.groupBy("report_id", "version").agg(
        F.max_by(F.struct(*[c for c in records.columns if c not in ("report_id", "version")]),
                 F.struct("loaded_at", "src_file", "line_no")).alias("v")
    ).select("report_id", "version", "v.*")
    txn_counts = txn_records(txns).groupBy("report_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("item_count").cast("bigint").alias("txn_item_count"))
    loc = locations.select("location_id", F.trim("name").alias("location_name"), "region", "country")
    links = media_links(media).drop("total_bytes")
    empty = F.array().cast("array<string>")
    out = (per_version.join(loc, "location_id", "left")
           .join(txn_counts, "report_id", "left")
           .join(links, "report_id", "left"))
    return out.select(
        "report_id", "version", "reported_at", "status", "severity", "tail_num", "carrier",
        "owner_name", "location_id", "site_code", "lat", "lon", "location_name", "region",
        "country", "finding_count",
        F.col("part_count").alias("damaged_part_count"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("txn_item_count", F.lit(0)).cast("bigint").alias("txn_item_count"),
        F.coalesce("image_paths", empty).alias("image_paths"),
        F.coalesce("video_paths", empty).alias("video_paths"),
    )


def field_coverage(parsed: DataFrame) -> DataFrame:
    """Per tracked path: lines where it holds a value, lines where it is an empty array."""
    total = F.count(F.lit(1))
    aggs = []
    for i, path in enumerate(COVERAGE_PATHS):
        c = F.col("r." + path)
        aggs.append(F.count(c).alias(f"p{i}"))
        if path in ("findings", "tags", "media"):
            aggs.append(F.sum(F.when(F.size(c) == 0, 1).otherwise(0)).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).alias(f"e{i}"))
    wide = parsed.agg(total.alias("n"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(f"p{i}").cast("bigint").alias("present"),
                 F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("empty"))
        for i, p in enumerate(COVERAGE_PATHS)])
    return wide.select("n", F.explode(rows).alias("x")).select(
        "x.path", "x.present", "x.empty",
        (F.col("x.present") / F.col("n")).alias("share"))
