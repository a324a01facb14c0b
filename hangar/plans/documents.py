"""Jobs over the PDF stage and the document catalogs. Each takes (spark, root) and returns a
DataFrame; ``root`` is the folder holding the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text, urls
from hangar.operators import documents as docs
from hangar.operators import ordering, search
from hangar.plans import common
from hangar.sources import stage as stage_ops
from hangar.sources import tables as src
from hangar.streaming import documents as flow

UTC = dt.timezone.utc
DIRECTORY_INSTANT = dt.datetime(2025, 4, 1, tzinfo=UTC)
FIRST_REFRESH = dt.datetime(2025, 1, 7, tzinfo=UTC)
LAST_REFRESH = dt.datetime(2025, 4, 1, tzinfo=UTC)
INGEST_POSITION = dt.datetime(2025, 3, 1, tzinfo=UTC)


# ---------------------------------------------------------------- streaming steps

def ingest_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stage's registered versions into a new append-only raw file catalog."""
    tables = flow.DocumentTables(sess.new_workspace(spark, "ingest"))
    flow.declare_raw_catalog(spark, tables)
    flow.run_ingest(spark, root, tables, common.url_key(spark), common.url_expires(spark),
                    glob="staged_files.parquet")
    return flow.read_raw_catalog(spark, tables)


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest then parse as streams into new tables; return the processed catalog."""
    tables = flow.DocumentTables(sess.new_workspace(spark, "parse"))
    common.run_document_flow(spark, root, tables)
    return flow.read_processed_catalog(spark, tables)


def backlog_drain(spark: SparkSession, root: str, batch_versions: int = 500) -> DataFrame:
    """Drain a whole stage backlog in micro-batches of at most ``batch_versions`` versions.

    The registration feed is written in blocks of at most that many versions, and both
    streams take one feed file per trigger until nothing is waiting.
    """
    ws = sess.new_workspace(spark, "backlog")
    feed = f"{ws}/registration_feed"
    flow.publish_registrations(src.stage_listing(spark, root), feed, batch_versions)
    tables = flow.DocumentTables(f"{ws}/tables")
    flow.run_ingest(spark, feed, tables, common.url_key(spark), common.url_expires(spark),
                    max_files_per_trigger=1)
    flow.run_parse(spark, src.stage_files(spark, root), tables, max_files_per_trigger=1)
    return flow.read_processed_catalog(spark, tables)


def parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalog versions that are not readable PDFs (empty, not a PDF, truncated), with the parser's message."""
    return common.quarantine(spark, root)


# ---------------------------------------------------------------- extraction and shaping

def _distinct_versions_with_bytes(spark: SparkSession, root: str) -> DataFrame:
    files = src.stage_files(spark, root).select("relative_path", "registered_at", "content")
    return docs.spread_on(files, stage_ops.VERSION_KEY).dropDuplicates(stage_ops.VERSION_KEY)


def pdf_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page texts of every distinct file version as a distributed job; non-PDFs get an error instead of text."""
    return docs.extract_pages(_distinct_versions_with_bytes(spark, root), stage_ops.VERSION_KEY)


def pdf_text_shape(spark: SparkSession, root: str) -> DataFrame:
    """Page and character counts, ten header lines and the capped body of every PDF version."""
    shaped = docs.shape_text(pdf_extract_pages(spark, root).where(F.col("error").isNull()))
    return shaped.select(
        "relative_path", "registered_at",
        F.col("page_count").alias("pages"), F.col("char_count").alias("chars"),
        "metadata_lines", "body_text")


def register_parse_function(spark: SparkSession, name: str = "pdf_parse") -> None:
    """Register ``name(content BINARY) RETURNS VARIANT`` in SQL: the whole parse of one file.

    Extraction is the Arrow-batched Python step; shaping is a SQL expression over its pages.
    Files are opened by URL with an equi-join on the path the URL names (see
    :func:`pdf_parse_payload`): a lookup written inside the function would be planned as a
    nested-loop join that broadcasts every stage byte.
    """
    spark.udf.register(f"{name}_pages", docs._extract_udf)
    ws = _sql_escape(text.WHITESPACE)
    brk = _sql_escape(text.LINE_BREAK_PATTERN)
    full = f"btrim(array_join(filter(p, x -> x IS NOT NULL AND x != ''), '\\n'), '{ws}')"
    lines = f"filter(transform(split({full}, '{brk}'), l -> btrim(l, '{ws}')), l -> l != '')"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_shape(p ARRAY<STRING>)
        RETURNS VARIANT
        RETURN CASE WHEN p IS NULL THEN NULL ELSE to_variant_object(named_struct(
            'meta', named_struct('pages', CAST(size(p) AS BIGINT),
                                 'chars', CAST(length({full}) AS BIGINT)),
            'metadata_lines', slice({lines}, 1, {text.HEADER_LINES}),
            'body_text', substring(array_join(slice({lines}, {text.HEADER_LINES + 1},
                                   greatest(size({lines}) - {text.HEADER_LINES}, 0)), '\\n'),
                                   1, {text.BODY_CHAR_CAP}))) END
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(content BINARY)
        RETURNS VARIANT
        RETURN {name}_shape({name}_pages(content).pages)
    """)


def _sql_escape(s: str) -> str:
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 32 or ord(ch) > 126:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def pdf_parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """The parse as a SQL function, applied to every PDF the raw catalog's URLs name."""
    common.raw_catalog(spark, root).createOrReplaceTempView("hangar_raw_catalog")
    files = src.stage_files(spark, root).select("relative_path", "last_modified", "content")
    docs.spread_on(files, ["relative_path", "last_modified"]) \
        .dropDuplicates(["relative_path", "last_modified"]) \
        .createOrReplaceTempView("hangar_stage_bytes")
    register_parse_function(spark)
    return spark.sql("""
        SELECT file_name, last_modified, parsed FROM (
            SELECT r.file_name, r.last_modified, pdf_parse(s.content) AS parsed
            FROM hangar_raw_catalog r
            JOIN hangar_stage_bytes s
              ON s.relative_path = try_url_decode(regexp_extract(r.file_url, '^stage://[^/?]+/([^?]*)', 1))
             AND s.last_modified = r.last_modified)
        WHERE parsed IS NOT NULL
    """)


# ---------------------------------------------------------------- stage listings

def report_id_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Report id of each staged path: the text before the first underscore (null for hidden names)."""
    paths = src.stage_listing(spark, root).select("relative_path").distinct()
    return paths.select("relative_path", text.report_id_from_path(F.col("relative_path")).alias("report_id"))


def stage_directory(spark: SparkSession, root: str, at: dt.datetime = DIRECTORY_INSTANT) -> DataFrame:
    """Files present in the PDF stage at an instant (default 2025-04-01), with size and modified time."""
    return stage_ops.directory_at(src.stage_listing(spark, root), at)


def stage_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of the daily refreshes, stored by refresh, then the final snapshot.

    Changes are written with dynamic partition overwrite keyed by refresh instant, so a
    retried refresh replaces its own rows; the listing snapshot is stored only afterwards.
    """
    ws = sess.new_workspace(spark, "stage-refresh")
    listing = src.stage_listing(spark, root)
    changes = stage_ops.refresh_changes(listing, FIRST_REFRESH, LAST_REFRESH)
    (changes.hint("rebalance", "refreshed_at").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("refreshed_at").parquet(f"{ws}/changes"))
    stage_ops.directory_at(listing, LAST_REFRESH).write.mode("overwrite").parquet(f"{ws}/snapshot")
    stored = spark.read.schema(changes.schema).parquet(f"{ws}/changes")
    return stored.select("refreshed_at", "relative_path", "size", "last_modified", "action")


def pending_stage_changes(spark: SparkSession, root: str,
                          consumed_until: dt.datetime = INGEST_POSITION) -> DataFrame:
    """Versions registered since the ingest step's position, as INSERT rows; moves nothing."""
    return stage_ops.pending_changes(src.stage_listing(spark, root), consumed_until)


def changes_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Number of refresh change rows per action."""
    changes = stage_ops.refresh_changes(src.stage_listing(spark, root), FIRST_REFRESH, LAST_REFRESH)
    return changes.groupBy("action").agg(F.count(F.lit(1)).alias("file_count"))


def scoped_file_url(spark: SparkSession, root: str) -> DataFrame:
    """A signed, expiring URL for every staged path."""
    paths = src.stage_listing(spark, root).select("relative_path").distinct()
    return paths.select("relative_path", urls.build_file_url(
        F.col("relative_path"), common.url_key(spark), common.url_expires(spark)).alias("file_url"))


def verify_file_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each path's URL and three altered copies (one character of the path, one character of
    the signature, an expiry in the past), checked before any file is opened."""
    key, expires = common.url_key(spark), common.url_expires(spark)
    p, u = F.col("relative_path"), F.col("u")
    altered_path = F.concat(F.expr("substring(relative_path, 1, length(relative_path) - 1)"),
                            F.when(F.substring(p, -1, 1) == "x", F.lit("y")).otherwise(F.lit("x")))
    path_changed = F.concat(F.regexp_extract(u, r"^(stage://[^/?]+/)", 1), F.url_encode(altered_path),
                            F.regexp_extract(u, r"(\?expires=.*)$", 1))
    signature_changed = F.concat(F.expr("substring(u, 1, length(u) - 1)"),
                                 F.when(F.substring(u, -1, 1) == "0", F.lit("1")).otherwise(F.lit("0")))
    expired = urls.build_file_url(p, key, dt.datetime(2000, 1, 1, tzinfo=UTC))
    paths = src.stage_listing(spark, root).select("relative_path").distinct()
    cands = paths.select(p, urls.build_file_url(p, key, expires).alias("u")).select(
        "relative_path",
        F.explode(F.array(
            F.struct(F.lit("original").alias("kind"), u.alias("url")),
            F.struct(F.lit("path_changed").alias("kind"), path_changed.alias("url")),
            F.struct(F.lit("signature_changed").alias("kind"), signature_changed.alias("url")),
            F.struct(F.lit("expired").alias("kind"), expired.alias("url")),
        )).alias("t"))
    return cands.select("relative_path", F.col("t.kind").alias("kind"),
                        urls.verify_file_url(F.col("t.url"), key, F.current_timestamp()).alias("valid"))


def stage_file_read(spark: SparkSession, root: str) -> DataFrame:
    """Byte count and SHA-256 of each raw catalog file opened through its URL; bad URLs are refused."""
    return stage_ops.read_file_bytes(common.raw_catalog(spark, root), src.stage_files(spark, root),
                                     common.url_key(spark), F.current_timestamp())


def url_refresh(spark: SparkSession, root: str,
                built_to_expire: dt.datetime = dt.datetime(2025, 2, 1, tzinfo=UTC),
                check_at: dt.datetime = dt.datetime(2025, 3, 1, tzinfo=UTC),
                lifetime: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Rewrite expired URLs of a stored raw catalog in place, keeping every other column.

    The catalog is read, its expired URLs re-signed with a new expiry, and the result is
    checkpointed before it overwrites the same folder, so the write never reads itself.
    """
    key = common.url_key(spark)
    path = f"{sess.new_workspace(spark, 'url-refresh')}/raw_file_catalog"
    versions = stage_ops.file_versions(src.stage_listing(spark, root))
    stage_ops.raw_catalog_rows(versions, key, built_to_expire).write.mode("overwrite").parquet(path)
    catalog = spark.read.parquet(path)
    ok = urls.verify_file_url(F.col("file_url"), key, check_at)
    renewed = catalog.withColumn(
        "file_url",
        F.when(ok, F.col("file_url")).otherwise(
            urls.build_file_url(F.col("file_name"), key, check_at + lifetime)),
    ).checkpoint(eager=True)
    renewed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_name", "file_url", "file_size", "last_modified")


def media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current files of both stages with kind, report id, size, modified time and signed URL."""
    return stage_ops.catalog_files(src.stage_listing(spark, root), src.media_listing(spark, root),
                                   common.url_key(spark), common.url_expires(spark))


def sample_pdf_file(spark: SparkSession, root: str) -> DataFrame:
    """Any one current PDF path (the smallest name, so repeated calls agree)."""
    cur = stage_ops.current_files(src.stage_listing(spark, root))
    return cur.where(F.col("relative_path").ilike("%.pdf")).select("relative_path") \
        .orderBy("relative_path").limit(1)


def hourly_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Versions, bytes and late arrivals registered per stage and hour."""
    def per_hour(df: DataFrame, stage: str) -> DataFrame:
        late = F.col("registered_at") > F.col("last_modified") + F.expr("INTERVAL 7 DAYS")
        return df.select(F.lit(stage).alias("stage"),
                         F.date_trunc("hour", "registered_at").alias("hour"), "size",
                         late.alias("late"))
    pdf = src.stage_listing(spark, root).select("relative_path", "size", "last_modified", "registered_at") \
        .dropDuplicates(stage_ops.VERSION_KEY)
    media = src.media_listing(spark, root).select("relative_path", "size", "last_modified", "registered_at") \
        .dropDuplicates(stage_ops.VERSION_KEY)
    both = per_hour(pdf, "pdf").unionByName(per_hour(media, "media"))
    return both.groupBy("stage", "hour").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late_files"))


def stage_storage_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Current files, bytes and largest file per stage and file kind."""
    cat = media_catalog(spark, root)
    return cat.groupBy("stage", "kind").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        F.max("size").alias("largest"))


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current paths with identical bytes, keyed by SHA-256.

    Digests are computed where the bytes are read; only (digest, path, size) is shuffled.
    """
    files = src.stage_files(spark, root).where(F.col("removed_at").isNull() & (F.col("size") > 0))
    digests = files.select("relative_path", "size", F.sha2("content", 256).alias("sha256")).distinct()
    groups = digests.groupBy("sha256").agg(
        F.array_sort(F.collect_set("relative_path")).alias("paths"), F.max("size").alias("size"))
    return groups.where(F.size("paths") >= 2)


def late_arriving_files(spark: SparkSession, root: str) -> DataFrame:
    """Versions registered more than seven days after their modified time; time-based file discovery would skip them."""
    v = stage_ops.file_versions(src.stage_listing(spark, root))
    lag_seconds = F.unix_micros("registered_at") - F.unix_micros("last_modified")
    return v.where(F.col("registered_at") > F.col("last_modified") + F.expr("INTERVAL 7 DAYS")).select(
        "relative_path", "last_modified", "registered_at",
        F.floor(lag_seconds / F.lit(86_400_000_000)).cast("int").alias("lag_days"))


def media_reupload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Media paths uploaded again with different content: versions, first and last registration, size change."""
    m = src.media_listing(spark, root).distinct()
    g = m.groupBy("relative_path").agg(
        F.count_distinct("etag").alias("etags"),
        F.count_distinct("etag", "registered_at").alias("versions"),
        F.min("registered_at").alias("first_registered"),
        F.max("registered_at").alias("last_registered"),
        (F.max_by("size", "registered_at") - F.min_by("size", "registered_at")).alias("size_change"))
    return g.where(F.col("etags") >= 2).select(
        "relative_path", "versions", "first_registered", "last_registered",
        F.col("size_change").cast("bigint").alias("size_change"))


# ---------------------------------------------------------------- catalog views and audits

def catalog_browse_newest(spark: SparkSession, root: str) -> DataFrame:
    """Processed catalog newest load first (still running, i.e. null, first), with positions
    from a distributed sort rather than a window over one partition."""
    cat = common.processed_catalog(spark, root).select(
        "file_name", "last_modified", "insert_ts", "report_id", "page_count")
    ranked = ordering.with_positions(
        cat, [F.desc_nulls_first("insert_ts"), "file_name", "last_modified"], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("bigint").alias("rank"),
                         "file_name", "last_modified", "insert_ts", "report_id", "page_count")


def document_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per 'label: value' header line of each parsed document."""
    return docs.header_fields(common.processed_catalog(spark, root))


def document_report_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Whether the report number in each document's header matches the report id of its file name."""
    cat = common.processed_catalog(spark, root)
    lines = F.variant_get(F.col("pdf_metadata"), "$.metadata_lines", "array<string>")
    first = F.element_at(F.filter(lines, lambda l: l.startswith("Report: ")), 1)
    header = F.expr("substr(_first, 9)")
    out = cat.select("file_name", "last_modified", "report_id", first.alias("_first")) \
        .withColumn("header_report", header)
    status = (F.when(F.col("header_report").isNull(), F.lit("no_header"))
              .when(F.col("report_id").isNull(), F.lit("no_file_id"))
              .when(F.col("header_report") == F.col("report_id"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return out.select("file_name", "last_modified", "report_id", "header_report", status.alias("status"))


def document_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive versions of one path (by registration) where both are PDFs.

    Only the small per-version summary (counts and a body digest) is windowed per path.
    """
    extracted = pdf_extract_pages(spark, root)
    shaped = docs.shape_text(extracted.where(F.col("error").isNull()))
    summary = shaped.select("relative_path", "registered_at", "page_count", "char_count",
                            F.sha2(F.col("body_text"), 256).alias("body_sha"))
    versions = stage_ops.file_versions(src.stage_listing(spark, root)).select(
        "relative_path", "registered_at", "last_modified", "size")
    v = versions.join(summary, stage_ops.VERSION_KEY, "left") \
        .withColumn("is_pdf", F.col("page_count").isNotNull())
    w = Window.partitionBy("relative_path").orderBy("registered_at")
    prev = {c: F.lag(c).over(w) for c in ("last_modified", "size", "page_count", "char_count", "body_sha", "is_pdf")}
    pairs = v.select(
        "relative_path",
        prev["last_modified"].alias("old_last_modified"), F.col("last_modified").alias("new_last_modified"),
        prev["size"].alias("old_size"), F.col("size").alias("new_size"),
        prev["page_count"].alias("old_pages"), F.col("page_count").alias("new_pages"),
        prev["char_count"].alias("old_chars"), F.col("char_count").alias("new_chars"),
        (~prev["body_sha"].eqNullSafe(F.col("body_sha"))).alias("body_changed"),
        prev["is_pdf"].alias("_old_pdf"), F.col("is_pdf").alias("_new_pdf"))
    return pairs.where(F.col("_old_pdf") & F.col("_new_pdf")).drop("_old_pdf", "_new_pdf")


def truncated_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose body was cut at the cap, with the length before the cut."""
    raw = common.raw_catalog(spark, root)
    parsed = docs.parse_catalog_rows(docs.attach_content(raw, src.stage_files(spark, root)))
    return parsed.where(F.col("error").isNull() & (F.col("full_body_chars") > text.BODY_CHAR_CAP)).select(
        "file_name", "last_modified", "full_body_chars",
        F.length("body_text").cast("bigint").alias("stored_chars"), "char_count")


def documents_per_report(spark: SparkSession, root: str) -> DataFrame:
    """Per report id: processed documents, distinct files, pages, characters and latest modified time."""
    cat = common.processed_catalog(spark, root).where(F.col("report_id").isNotNull())
    return cat.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("file_name").alias("files"),
        F.sum("page_count").cast("bigint").alias("pages"), F.sum("char_count").cast("bigint").alias("chars"),
        F.max("last_modified").alias("latest_modified"))


DECLARED_PROCESSED = [
    ("file_name", "string"), ("file_url", "string"), ("file_size", "bigint"),
    ("last_modified", "timestamp"), ("raw_insert_ts", "timestamp"), ("insert_ts", "timestamp"),
    ("report_id", "string"), ("pdf_metadata", "variant"), ("pdf_body", "string"),
    ("page_count", "bigint"), ("char_count", "bigint"),
]


def check_catalog(cat: DataFrame) -> DataFrame:
    """Violations per rule for a processed catalog (all zero for a correct one)."""
    declared_ok = [(f.name, f.dataType.simpleString()) for f in cat.schema.fields] == DECLARED_PROCESSED
    lines = F.variant_get(F.col("pdf_metadata"), "$.metadata_lines", "array<string>")
    per_key = cat.groupBy("file_name", "last_modified").agg(F.count(F.lit(1)).alias("n"))
    dup = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_version"))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    counts = cat.agg(
        flag(F.col("file_size") < 0).alias("size_negative"),
        flag(F.col("page_count") < 1).alias("pages_zero"),
        flag(F.length("pdf_body") > text.BODY_CHAR_CAP).alias("body_too_long"),
        flag(F.size(lines) > text.HEADER_LINES).alias("header_too_long"),
        flag(F.col("char_count") < F.length("pdf_body")).alias("chars_below_body"),
    )
    rules = ["size_negative", "pages_zero", "body_too_long", "header_too_long", "chars_below_body"]
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).alias("violations")) for r in rules
    ])).alias("x")).select("x.rule", "x.violations")
    spark = cat.sparkSession
    cols = spark.createDataFrame([("columns", 0 if declared_ok else 1)], "rule string, violations bigint")
    dups = dup.select(F.lit("duplicate_version").alias("rule"), F.col("duplicate_version").alias("violations"))
    return cols.unionByName(rows).unionByName(dups)


class CatalogCheckError(RuntimeError):
    pass


def catalog_schema_check(spark: SparkSession, root: str, fail: bool = True) -> DataFrame:
    """Validate the processed catalog; raise when any rule is violated."""
    result = check_catalog(common.processed_catalog(spark, root)).checkpoint(eager=True)
    if fail:
        bad = result.where(F.col("violations") > 0).collect()
        if bad:
            raise CatalogCheckError("catalog rules violated: " + ", ".join(
                f"{r['rule']}={r['violations']}" for r in bad))
    return result


def catalog_stage_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stage files never processed, and catalog rows whose file is gone or was replaced."""
    current = stage_ops.current_files(src.stage_listing(spark, root)).select(
        F.col("relative_path").alias("file_name"), "last_modified")
    cat = common.processed_catalog(spark, root).select("file_name", "last_modified").distinct()
    not_processed = current.join(cat, ["file_name", "last_modified"], "left_anti").select(
        F.lit("not_processed").alias("issue"), "file_name", "last_modified")
    cur_paths = current.select("file_name", F.col("last_modified").alias("cur_lm"))
    j = cat.join(cur_paths, "file_name", "left")
    removed = j.where(F.col("cur_lm").isNull()).select(
        F.lit("file_removed").alias("issue"), "file_name", "last_modified")
    replaced = j.where(F.col("cur_lm").isNotNull() & (F.col("cur_lm") != F.col("last_modified"))).select(
        F.lit("file_replaced").alias("issue"), "file_name", "last_modified")
    return not_processed.unionByName(removed).unionByName(replaced)


def processed_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stage's change rows into a keyed catalog: one current row per path.

    The merge keeps each path's last change in refresh order (DELETE before INSERT within a
    refresh); catalog rows of changed paths are replaced, others kept. Applying the same
    changes again gives the same table. The result is stored, replacing the previous one.
    """
    listing = src.stage_listing(spark, root)
    changes = stage_ops.refresh_changes(listing, FIRST_REFRESH, LAST_REFRESH)
    path = f"{sess.new_workspace(spark, 'upsert')}/processed_current"
    empty = spark.createDataFrame([], "file_name string, file_size bigint, last_modified timestamp, "
                                      "report_id string, pdf_body string, page_count bigint, char_count bigint")
    merged = merge_changes(empty, changes, common.processed_catalog(spark, root))
    merged.write.mode("overwrite").parquet(path)
    again = merge_changes(spark.read.parquet(path), changes, common.processed_catalog(spark, root))
    return again.checkpoint(eager=True)


def merge_changes(catalog: DataFrame, changes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Apply stage change rows to a keyed catalog: each path's last change wins (DELETE before INSERT within a refresh)."""
    order = F.struct("refreshed_at", F.when(F.col("action") == "INSERT", 1).otherwise(0))
    last = changes.groupBy("relative_path").agg(
        F.max_by(F.struct("action", "size", "last_modified"), order).alias("c")
    ).select(F.col("relative_path").alias("file_name"), "c.action", "c.last_modified")
    kept = catalog.join(last.select("file_name"), "file_name", "left_anti")
    rows = parsed.select("file_name", "file_size", "last_modified", "report_id", "pdf_body",
                         "page_count", "char_count").dropDuplicates(["file_name", "last_modified"])
    inserted = last.where(F.col("action") == "INSERT").drop("action").join(
        rows, ["file_name", "last_modified"], "inner").select(*catalog.columns)
    return kept.unionByName(inserted)


SEARCHED = ["bird strike", "hail dent radome", "corrosion beyond limits", "naïve façade", "lightning"]


def document_search(spark: SparkSession, root: str, phrases: list[str] | None = None) -> DataFrame:
    """Index the text of all current documents and return the ten best matches of each phrase."""
    index = f"{sess.new_workspace(spark, 'search')}/index"
    search.write_index(processed_catalog_upsert(spark, root), index, text="pdf_body")
    return search.search(spark, index, phrases or SEARCHED).withColumnRenamed("key", "file_name")
