"""File stages as directory tables: listings, change rows, catalogs and file URLs.

A stage's history is a table with one row per registered file version (path, size,
modified time, registration time, removal time) and, for the PDF stage, the file bytes.
Exact repeated rows of that history are one version. Everything here works on the narrow
listing columns; only :func:`read_file_bytes` touches the bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import text, urls

VERSION_KEY = ["relative_path", "registered_at"]
LISTING_COLUMNS = ["relative_path", "size", "last_modified", "registered_at", "removed_at"]


def _ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def file_versions(listing: DataFrame) -> DataFrame:
    """One row per registered version; exact copies collapse (partial aggregate first)."""
    return listing.select(*LISTING_COLUMNS).dropDuplicates(VERSION_KEY)


def directory_at(listing: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Files present at instant ``at``: registered by then and not yet removed.

    Every name counts, including hidden names, zero-byte files and any extension. Should
    two versions of a path overlap, the latest registered one is the file.
    """
    t = _ts(at)
    present = listing.where(
        (F.col("registered_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t))
    )
    return present.groupBy("relative_path").agg(
        F.max_by(F.struct("size", "last_modified"), "registered_at").alias("v")
    ).select("relative_path", "v.size", "v.last_modified")


def current_files(listing: DataFrame) -> DataFrame:
    """Files present at the end of the history (never removed)."""
    return listing.where(F.col("removed_at").isNull()).groupBy("relative_path").agg(
        F.max_by(F.struct("size", "last_modified", "registered_at"), "registered_at").alias("v")
    ).select("relative_path", "v.size", "v.last_modified", "v.registered_at")


def refresh_changes(
    listing: DataFrame,
    first_refresh: dt.datetime | str,
    last_refresh: dt.datetime | str,
    every: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Change rows of a regular refresh schedule, computed for all refreshes in one pass.

    Each refresh compares the listing at its instant with the previous refresh's listing.
    Rather than materialising every listing, each version's presence is an interval of
    refresh numbers: it appears (INSERT) at the first refresh at or after its registration
    and disappears (DELETE) at the first refresh at or after its removal. Consecutive
    versions of one path with the same size and modified time cancel out, as an unchanged
    file does. The work is one scan plus a per-path window, so it grows with the number of
    versions, not versions times refreshes.
    """
    start = _ts(first_refresh)
    end = _ts(last_refresh)
    step = every // dt.timedelta(microseconds=1)
    last_k = F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(step))

    def first_at_or_after(ts: Column) -> Column:
        k = F.ceil((F.unix_micros(ts) - F.unix_micros(start)) / F.lit(step))
        return F.greatest(k, F.lit(0))

    v = file_versions(listing).select(
        "relative_path",
        "size",
        "last_modified",
        first_at_or_after(F.col("registered_at")).alias("k_in"),
        F.when(F.col("removed_at").isNull(), last_k + 1)
        .otherwise(first_at_or_after(F.col("removed_at"))).alias("k_out"),
        "registered_at",
    ).where((F.col("k_in") < F.col("k_out")) & (F.col("k_in") <= last_k))

    w = Window.partitionBy("relative_path").orderBy("k_in", "registered_at")
    same_prev = (
        (F.lag("k_out").over(w) == F.col("k_in"))
        & (F.lag("size").over(w) == F.col("size"))
        & (F.lag("last_modified").over(w) == F.col("last_modified"))
    )
    same_next = (
        (F.lead("k_in").over(w) == F.col("k_out"))
        & (F.lead("size").over(w) == F.col("size"))
        & (F.lead("last_modified").over(w) == F.col("last_modified"))
    )
    flagged = v.select(
        "*",
        F.coalesce(same_prev, F.lit(False)).alias("skip_insert"),
        F.coalesce(same_next, F.lit(False)).alias("skip_delete"),
    )

    def at_k(k: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(start) + k * F.lit(step))

    inserts = flagged.where(~F.col("skip_insert")).select(
        at_k(F.col("k_in")).alias("refreshed_at"), "relative_path", "size", "last_modified",
        F.lit("INSERT").alias("action"),
    )
    deletes = flagged.where(~F.col("skip_delete") & (F.col("k_out") <= last_k)).select(
        at_k(F.col("k_out")).alias("refreshed_at"), "relative_path", "size", "last_modified",
        F.lit("DELETE").alias("action"),
    )
    return inserts.unionByName(deletes)


def refresh_once(snapshot: DataFrame | None, listing_now: DataFrame,
                 refreshed_at: dt.datetime | str) -> DataFrame:
    """Change rows between a stored snapshot and the current listing (full outer join)."""
    new = listing_now.select("relative_path", "size", "last_modified")
    if snapshot is None:
        old = new.limit(0)
    else:
        old = snapshot.select("relative_path", "size", "last_modified")
    j = old.alias("o").join(new.alias("n"), "relative_path", "full_outer")
    changed = (
        F.col("o.size").isNull() | F.col("n.size").isNull()
        | ~F.col("o.size").eqNullSafe(F.col("n.size"))
        | ~F.col("o.last_modified").eqNullSafe(F.col("n.last_modified"))
    )
    in_new = F.col("n.last_modified").isNotNull()
    in_old = F.col("o.last_modified").isNotNull()
    ins = j.where(in_new & (~in_old | changed)).select(
        _ts(refreshed_at).alias("refreshed_at"), "relative_path",
        F.col("n.size").alias("size"), F.col("n.last_modified").alias("last_modified"),
        F.lit("INSERT").alias("action"))
    dels = j.where(in_old & (~in_new | changed)).select(
        _ts(refreshed_at).alias("refreshed_at"), "relative_path",
        F.col("o.size").alias("size"), F.col("o.last_modified").alias("last_modified"),
        F.lit("DELETE").alias("action"))
    return ins.unionByName(dels)


def pending_changes(listing: DataFrame, consumed_until: dt.datetime | str) -> DataFrame:
    """Versions registered at or after the ingest step's position, as INSERT rows.

    Read-only: it looks at the listing and the given position and moves nothing.
    """
    return (
        file_versions(listing)
        .where(F.col("registered_at") >= _ts(consumed_until))
        .select(F.lit("INSERT").alias("action"), "relative_path", "registered_at")
    )


def raw_catalog_rows(versions: DataFrame, url_key: str, url_expires: dt.datetime | Column,
                     insert_ts: Column | None = None, stage: str = "pdf") -> DataFrame:
    """Raw file catalog rows for registered versions: name, signed URL, size, times."""
    ts = insert_ts if insert_ts is not None else F.current_timestamp()
    return versions.select(
        F.col("relative_path").alias("file_name"),
        urls.build_file_url(F.col("relative_path"), url_key, url_expires, stage).alias("file_url"),
        F.col("size").alias("file_size"),
        "last_modified",
        ts.alias("insert_ts"),
    )


def read_file_bytes(catalog: DataFrame, stage: DataFrame, url_key: str,
                    at: dt.datetime | Column) -> DataFrame:
    """Open catalog rows by URL: byte count and SHA-256 of verified files, else an error.

    Every staged file is hashed where its bytes are, so only 64 characters per file move on; rows without a
    verified URL learn nothing of them. To open a few files only, see :mod:`hangar.sources.objects`.
    """
    checked = catalog.select(
        "file_name", "last_modified", "file_url",
        urls.verify_file_url(F.col("file_url"), url_key, at).alias("ok"),
        urls.url_path(F.col("file_url")).alias("url_path"),
    )
    digests = (
        stage.select(F.col("relative_path").alias("url_path"), "last_modified",
                     F.length("content").cast("bigint").alias("n_bytes"),
                     F.sha2(F.col("content"), 256).alias("sha256"))
        .dropDuplicates(["url_path", "last_modified"])
    )
    joined = checked.join(digests, ["url_path", "last_modified"], "left")
    ok = F.col("ok") & (F.col("url_path") == F.col("file_name"))
    return joined.select(
        "file_name",
        "last_modified",
        F.when(ok, F.col("n_bytes")).alias("n_bytes"),
        F.when(ok, F.col("sha256")).alias("sha256"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("invalid url")).alias("error"),
    )


def latest_media(media: DataFrame) -> DataFrame:
    """Each media path's latest registered version."""
    return media.groupBy("relative_path").agg(
        F.max_by(F.struct("size", "last_modified", "etag", "registered_at"), "registered_at").alias("v")
    ).select("relative_path", "v.size", "v.last_modified", "v.etag", "v.registered_at")


def catalog_files(pdf_listing: DataFrame, media: DataFrame, url_key: str,
                  url_expires: dt.datetime | Column) -> DataFrame:
    """Files present at the end in both stages with kind, report id and signed URL."""
    pdf = current_files(pdf_listing).select(
        "relative_path", F.lit("pdf").alias("stage"), "size", "last_modified")
    med = latest_media(media).select(
        "relative_path", F.lit("media").alias("stage"), "size", "last_modified")
    both = pdf.unionByName(med)
    return both.select(
        "relative_path",
        "stage",
        text.media_kind(F.col("relative_path")).alias("kind"),
        text.report_id_from_path(F.col("relative_path")).alias("report_id"),
        "size",
        "last_modified",
        urls.build_file_url(F.col("relative_path"), url_key, url_expires, F.col("stage")).alias("file_url"),
    )


def table_glob(root: str, name: str) -> str:
    """A path pattern that matches one table only. Streams take a pattern where they refuse a file,
    and read what it matches whether that is a file or a folder of part files."""
    return f"{root}/{name[:-1]}[{name[-1]}]"
