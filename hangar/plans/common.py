"""Helpers shared by the jobs: URL settings, materialised intermediate tables, the document flow.

Intermediate tables are stored below ``spark.checkpoint.dir`` and read back, which cuts lineage
and lets later jobs reuse them the way the scheduled pipeline's downstream steps read the tables
its upstream steps wrote. They are made anew when the files of their input tables change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hangar import session as sess
from hangar.sources import tables as src
from hangar.streaming import documents as flow

URL_KEY_CONF = "spark.hangar.url.key"
URL_EXPIRES_CONF = "spark.hangar.url.expires"
DEFAULT_URL_EXPIRES = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def url_key(spark: SparkSession) -> str:
    """The URL signing key from the session; a random per-session key when none is set."""
    key = spark.conf.get(URL_KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(URL_KEY_CONF, key)
    return key


def url_expires(spark: SparkSession) -> dt.datetime:
    """Expiry of newly built URLs from the session, or the default."""
    value = spark.conf.get(URL_EXPIRES_CONF, None)
    if not value:
        return DEFAULT_URL_EXPIRES
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def _tag(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


def stored_name(spark: SparkSession, name: str, root: str, inputs: list[str]) -> str:
    """A name for a table made from ``inputs`` that changes when their files change."""
    version = sess.files_version(spark, *[f"{root}/{table}.parquet" for table in inputs])
    return f"{name}-{_tag(root, version)}"


def stored_folder(spark: SparkSession, name: str, root: str, inputs: list[str],
                  build: Callable[[], DataFrame]) -> str:
    """Where the result of ``build()`` is stored, which reads the tables ``inputs`` below ``root``.

    It is written when there is none yet for the files that those tables have now.
    """
    path = sess.shared_path(spark, stored_name(spark, name, root, inputs))
    if not sess.path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return path


def materialized(spark: SparkSession, name: str, root: str, inputs: list[str],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build()``, as :func:`stored_folder` keeps it."""
    return spark.read.parquet(stored_folder(spark, name, root, inputs, build))


def document_flow(spark: SparkSession, root: str) -> flow.DocumentTables:
    """The tables of the document flow over the stage at ``root``, brought up to date.

    When the stage's files have changed since the last call, their listing is appended to a
    registration feed and both streams run to completion. They take up the versions they have
    not seen, whether those came in a new file or in one that replaced another.
    """
    tables = flow.DocumentTables(sess.shared_path(spark, f"documents-{_tag(root)}"))
    marker = f"{tables.root}/_complete/{stored_name(spark, 'stage', root, ['staged_files'])}"
    if not sess.path_exists(spark, f"{marker}/_SUCCESS"):
        feed = f"{tables.root}/registration_feed"
        flow.append_registrations(src.stage_listing(spark, root), feed)
        flow.run_ingest(spark, feed, tables, url_key(spark), url_expires(spark))
        flow.run_parse(spark, src.stage_files(spark, root), tables)
        spark.range(1).write.mode("overwrite").parquet(marker)
    return tables


def run_document_flow(spark: SparkSession, root: str, tables: flow.DocumentTables,
                      max_files_per_trigger: int | None = None) -> tuple[int, int]:
    """Ingest then parse whatever the stage table at ``root`` holds that is new."""
    n_ingest = flow.run_ingest(spark, root, tables, url_key(spark), url_expires(spark),
                               glob="staged_files.parquet",
                               max_files_per_trigger=max_files_per_trigger)
    n_parse = flow.run_parse(spark, src.stage_files(spark, root), tables)
    return n_ingest, n_parse


def processed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The processed catalog of the shared document flow."""
    return flow.read_processed_catalog(spark, document_flow(spark, root))


def raw_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The raw file catalog of the shared document flow."""
    return flow.read_raw_catalog(spark, document_flow(spark, root))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The parse quarantine of the shared document flow."""
    return flow.read_quarantine(spark, document_flow(spark, root))
