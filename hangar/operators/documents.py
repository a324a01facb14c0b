"""Document parsing as a distributed job: extract pages, shape text, build catalog rows.

Page extraction is the only step that needs Python. It runs as an Arrow-batched pandas UDF
over the file bytes, after the rows are spread over the cluster by a shuffle on the file
key, so that parallelism follows the number of files rather than the layout of the small
catalog rows. Everything after extraction is native column expressions.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.functions import pdf as pdf_mod
from hangar.functions import text

# Ship the extractor by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(pdf_mod)

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("pages", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

PROCESSED_COLUMNS = [
    "file_name",
    "file_url",
    "file_size",
    "last_modified",
    "raw_insert_ts",
    "insert_ts",
    "report_id",
    "pdf_metadata",
    "pdf_body",
    "page_count",
    "char_count",
]


_extract_udf = F.pandas_udf(pdf_mod.extract_batch, EXTRACT_SCHEMA).asNondeterministic()


def spread_on(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Hash-partition rows that carry file bytes on their key into the configured number of
    shuffle partitions.

    PDF extraction is CPU work in Python, so its parallelism should follow the cluster's
    partition count rather than bytes: adaptive execution would otherwise merge a few
    hundred megabytes of PDFs into one task. An explicit count is left as it is, and the
    de-duplication and join on the same key that follow reuse this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key_cols)


def extract_column(content: Column) -> Column:
    """Struct of ``pages`` (null for non-PDFs) and ``error`` (null for PDFs)."""
    return _extract_udf(content)


def extract_pages(files: DataFrame, key_cols: list[str], content_col: str = "content",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``pages`` and ``error`` to ``files`` by parsing ``content``.

    With ``num_partitions`` the rows are hash-partitioned on their key first so the Python
    work spreads evenly; callers whose rows already come out of a shuffle on the key leave
    it unset. The UDF is marked non-deterministic, so the optimizer evaluates it exactly once
    even when later filters read its fields.
    """
    spread = files.repartition(num_partitions, *key_cols) if num_partitions else files
    parsed = spread.withColumn("_extract", extract_column(F.col(content_col)))
    return parsed.select(
        *[c for c in files.columns if c != content_col],
        F.col("_extract.pages").alias("pages"),
        F.col("_extract.error").alias("error"),
    )


def shape_text(pages_df: DataFrame, pages_col: str = "pages") -> DataFrame:
    """Add page_count, char_count, metadata_lines, body_text and full_body_chars.

    The joined text, its clean lines and the uncapped body are each computed once in their
    own projection and then reused, rather than re-derived for every output column.
    """
    staged = (pages_df
              .withColumn("_text", text.full_text(F.col(pages_col)))
              .withColumn("_lines", text.clean_lines(F.col("_text")))
              .withColumn("_body", text.uncapped_body(F.col("_lines"))))
    return staged.select(
        *pages_df.columns,
        F.size(pages_col).cast("bigint").alias("page_count"),
        F.length("_text").cast("bigint").alias("char_count"),
        text.header_lines(F.col("_lines")).alias("metadata_lines"),
        F.substring("_body", 1, text.BODY_CHAR_CAP).alias("body_text"),
        F.length("_body").cast("bigint").alias("full_body_chars"),
    )


def with_payload(shaped: DataFrame) -> DataFrame:
    """Add ``pdf_metadata``: the nested parse result as a variant."""
    return shaped.withColumn(
        "pdf_metadata",
        text.parse_payload(F.col("page_count"), F.col("char_count"),
                           F.col("metadata_lines"), F.col("body_text")),
    )


def attach_content(raw_catalog: DataFrame, stage: DataFrame) -> DataFrame:
    """Join each raw catalog row to the bytes of the same file version.

    A version is identified by path and modified time. One small aggregate measures the range
    of the catalog rows' modified times, which becomes a literal filter that the Parquet scan
    uses to skip row groups outside it; a semi join then keeps only those files' bytes. The
    bytes are hash-partitioned once on the version key (see :func:`spread_on`); collapsing exact
    copies and the final join reuse that partitioning, so the bytes cross the network once.
    """
    version = ["file_name", "last_modified"]
    keys = raw_catalog.select(*version)
    lo, hi = keys.agg(F.min("last_modified"), F.max("last_modified")).first()
    content = stage.select(F.col("relative_path").alias("file_name"), "last_modified", "content") \
        .where(F.col("last_modified").between(F.lit(lo), F.lit(hi))).join(keys.distinct(), version, "left_semi")
    content = spread_on(content, version).dropDuplicates(version)
    # A sort-merge join keeps the output on the bytes' partitioning; a broadcast of the bytes
    # would leave the parse work on the catalog side's few partitions.
    return raw_catalog.hint("merge").join(content, version, "left")


def parse_catalog_rows(raw_with_content: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Extract and shape every raw catalog row; keeps ``error`` for quarantine routing."""
    extracted = extract_pages(raw_with_content, ["file_name", "last_modified"],
                              num_partitions=num_partitions)
    return with_payload(shape_text(extracted))


def processed_rows(parsed: DataFrame, insert_ts: Column | None = None) -> DataFrame:
    """Processed catalog rows (PDFs only) in the catalog's column order."""
    ts = insert_ts if insert_ts is not None else F.current_timestamp()
    return parsed.where(F.col("error").isNull()).select(
        "file_name",
        "file_url",
        "file_size",
        "last_modified",
        F.col("insert_ts").alias("raw_insert_ts"),
        ts.alias("insert_ts"),
        text.report_id_from_path(F.col("file_name")).alias("report_id"),
        "pdf_metadata",
        F.col("body_text").alias("pdf_body"),
        "page_count",
        "char_count",
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Raw rows that are not readable PDFs, with a reason and the parser's message."""
    return parsed.where(F.col("error").isNotNull()).select(
        "file_name",
        "last_modified",
        "file_size",
        F.when(F.col("file_size") == 0, F.lit("empty"))
        .when(F.col("error").startswith("not a PDF"), F.lit("not_pdf"))
        .when(F.col("error").startswith("empty"), F.lit("empty"))
        .otherwise(F.lit("truncated"))
        .alias("reason"),
        "error",
    )


def header_fields(processed: DataFrame) -> DataFrame:
    """One row per 'label: value' header line of each parsed document."""
    lines = F.variant_get(F.col("pdf_metadata"), "$.metadata_lines", "array<string>")
    exploded = processed.select(
        "file_name", "last_modified", F.posexplode(lines).alias("pos", "line")
    ).where(F.col("line").contains(": "))
    return exploded.select(
        "file_name",
        "last_modified",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.lower(text.strip_ws(F.substring_index("line", ": ", 1))).alias("field"),
        text.strip_ws(F.expr("substr(line, instr(line, ': ') + 2)")).alias("value"),
    )
