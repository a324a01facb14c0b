"""Staged files as objects in storage: written once by version, opened by URL inside the tasks that need them.

An object's name binds path and version, so a URL never gives another version's bytes. Where an object
lies follows from a digest of its name: folders, spaces or a leading underscore in a path make no
difference. Only objects that a row names are opened, one at a time, and their bytes stay in the task.
"""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions import pdf, urls

# Ship both modules by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(pdf)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPENED = ("status string, n_bytes bigint, sha256 string, pages array<string>")


def version_name(path: Column, registered_at: Column) -> Column:
    """What the URL of one version of a file names."""
    return F.concat(path, F.lit("#"), F.unix_micros(registered_at).cast("string"))


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^([a-z][a-z0-9+.-]*):/(?!/)", r"\1:///", folder))


def _place(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and where the object ``name`` lies in it."""
    digest = hashlib.sha256(name.encode()).hexdigest()
    system, base = locate(folder)
    return system, f"{base}/{digest[:2]}/{digest}"


def store_objects(versions: DataFrame, folder: str) -> None:
    """Write the content of every row (relative_path, registered_at, content) as an object below ``folder``.

    An object appears whole or not at all, so repeated rows and retried tasks do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                system, path = _place(folder, name)
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                written = f"{path}.{uuid.uuid4().hex}"
                with system.open_output_stream(written) as stream:
                    stream.write(content.as_buffer())
                system.move(written, path)
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["name"])

    named = versions.select(version_name(F.col("relative_path"), F.col("registered_at")).alias("name"), "content")
    named.where("content IS NOT NULL").mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()


def open_documents(rows: DataFrame, folder: str, url_key: str, at: Column) -> DataFrame:
    """Open the object that each row's ``file_url`` names and read it as a document.

    Added columns: status, n_bytes, sha256 and pages. Status is ``refused`` for an altered or expired URL,
    ``missing`` where there is no object, ``parsed`` for a PDF and ``not_pdf`` for anything else; pages are
    null unless parsed, and nothing is known of files that were not opened. Work grows with the rows given.
    """
    kept = rows.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name in batch.column(batch.num_columns - 1).to_pylist():
                if name is None:
                    found.append(("refused", None, None, None))
                    continue
                system, path = _place(folder, name)
                try:
                    with system.open_input_stream(path) as stream:
                        content = stream.read()
                except FileNotFoundError:
                    found.append(("missing", None, None, None))
                    continue
                is_pdf = content.startswith(b"%PDF-") and b"%%EOF" in content
                pages = pdf.extract_batch(pd.Series([content]))["pages"][0] if is_pdf else None
                found.append(("parsed" if is_pdf else "not_pdf", len(content), hashlib.sha256(content).hexdigest(), pages))
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             [*kept, "status", "n_bytes", "sha256", "pages"])

    checked = F.when(urls.verify_file_url(F.col("file_url"), url_key, at), urls.url_path(F.col("file_url")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.withColumn("_object", checked).mapInArrow(read, f"{schema}, {OPENED}")
