"""Restricted, expiring, tamper-evident file URLs as column expressions.

A URL has the form ``stage://<stage>/<url-encoded path>?expires=<epoch seconds>&sig=<hex>``.
The signature is a keyed double SHA-256 over stage, path and expiry: the inner hash binds
the key to the message and the outer hash to the inner digest, so the signature cannot be
extended or forged without the key. Building and checking both stay inside the JVM.

The key is a job parameter; passed as a literal it shows up in query plans, so keep plans
of jobs that sign URLs out of shared logs. The signature detects tampering; it does not
replace storage permissions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PREFIX = "stage://"


def _epoch(expires: dt.datetime | Column) -> Column:
    if isinstance(expires, Column):
        return F.unix_seconds(expires)
    if expires.tzinfo is None:
        expires = expires.replace(tzinfo=dt.timezone.utc)
    return F.lit(int(expires.timestamp())).cast("bigint")


def _signature(stage: Column, path: Column, expires_epoch: Column, key: str) -> Column:
    message = F.concat_ws("\n", stage, path, expires_epoch.cast("string"))
    inner = F.sha2(F.concat(F.lit(key), F.lit("\x00"), message), 256)
    return F.sha2(F.concat(F.lit(key), F.lit("\x01"), inner), 256)


def build_file_url(path: Column, key: str, expires: dt.datetime | Column,
                   stage: str | Column = "pdf") -> Column:
    """Signed URL naming ``path`` in ``stage``, valid until ``expires``."""
    stage_col = stage if isinstance(stage, Column) else F.lit(stage)
    exp = _epoch(expires)
    return F.concat(
        F.lit(URL_PREFIX),
        stage_col,
        F.lit("/"),
        F.url_encode(path),
        F.lit("?expires="),
        exp.cast("string"),
        F.lit("&sig="),
        _signature(stage_col, path, exp, key),
    )


def url_parts(url: Column) -> Column:
    """Struct of stage, path, expires (epoch seconds) and sig parsed out of a URL."""
    pattern = r"^stage://([^/?]+)/([^?]*)\?expires=(-?[0-9]+)&sig=([0-9a-f]{64})$"
    matched = F.regexp_like(url, F.lit(pattern))
    return F.when(
        matched,
        F.struct(
            F.regexp_extract(url, pattern, 1).alias("stage"),
            F.try_url_decode(F.regexp_extract(url, pattern, 2)).alias("path"),
            F.regexp_extract(url, pattern, 3).cast("bigint").alias("expires"),
            F.regexp_extract(url, pattern, 4).alias("sig"),
        ),
    )


def url_path(url: Column) -> Column:
    """The path a URL names (null for a malformed URL)."""
    return url_parts(url)["path"]


def verify_file_url(url: Column, key: str, at: dt.datetime | Column) -> Column:
    """True when the URL is well formed, its signature matches and it has not expired."""
    parts = url_parts(url)
    expected = _signature(parts["stage"], parts["path"], parts["expires"], key)
    ok = (
        parts.isNotNull()
        & parts["path"].isNotNull()
        & (parts["sig"] == expected)
        & (parts["expires"] > _epoch(at))
    )
    return F.coalesce(ok, F.lit(False))
