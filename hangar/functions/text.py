"""Column expressions that shape extracted page texts into counts, header lines and a body.

All of it runs as native Spark expressions inside whole-stage code generation; only the
page extraction itself leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as stripped at both ends of the text and of each line: U+0009..U+000D,
# U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Line breaks the text is split at: CRLF, LF, VT, FF, CR, FS, GS, RS, NEL, LS, PS.
LINE_BREAK_PATTERN = "\r\n|[\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029]"

HEADER_LINES = 10
BODY_CHAR_CAP = 150_000


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def full_text(pages: Column) -> Column:
    """Non-empty page texts joined by newline, stripped at both ends."""
    kept = F.filter(pages, lambda p: p.isNotNull() & (p != F.lit("")))
    return strip_ws(F.array_join(F.coalesce(kept, F.array().cast("array<string>")), "\n"))


def clean_lines(text: Column) -> Column:
    """Split at line breaks, strip each line, drop the blank ones."""
    parts = F.split(text, LINE_BREAK_PATTERN)
    stripped = F.transform(parts, strip_ws)
    return F.filter(stripped, lambda line: line != F.lit(""))


def header_lines(lines: Column, n: int = HEADER_LINES) -> Column:
    """The first ``n`` clean lines."""
    return F.slice(lines, 1, n)


def uncapped_body(lines: Column, n: int = HEADER_LINES) -> Column:
    """Lines after the header joined by newline; empty when there are none."""
    rest = F.slice(lines, n + 1, F.greatest(F.size(lines) - F.lit(n), F.lit(0)))
    return F.array_join(rest, "\n")


def capped_body(lines: Column, n: int = HEADER_LINES, cap: int = BODY_CHAR_CAP) -> Column:
    """The body cut to its first ``cap`` characters."""
    return F.substring(uncapped_body(lines, n), 1, cap)


def shape_pages(pages: Column) -> Column:
    """Struct of page_count, char_count, metadata_lines and body_text for one document."""
    text = full_text(pages)
    lines = clean_lines(text)
    return F.struct(
        F.size(pages).cast("bigint").alias("page_count"),
        F.length(text).cast("bigint").alias("char_count"),
        header_lines(lines).alias("metadata_lines"),
        capped_body(lines).alias("body_text"),
        F.length(uncapped_body(lines)).cast("bigint").alias("full_body_chars"),
    )


def parse_payload(page_count: Column, char_count: Column, metadata_lines: Column, body: Column) -> Column:
    """The nested parse result as one semi-structured value."""
    return F.to_variant_object(
        F.struct(
            F.struct(page_count.alias("pages"), char_count.alias("chars")).alias("meta"),
            metadata_lines.alias("metadata_lines"),
            body.alias("body_text"),
        )
    )


def report_id_from_path(path: Column) -> Column:
    """Text before the first underscore of the whole path; the whole path without one;
    null when the path starts with an underscore."""
    return F.regexp_substr(path, F.lit("^[^_]+"))


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, '' when there is none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def media_kind(path: Column) -> Column:
    """'image', 'video', 'pdf' or 'other' by the file extension, any case."""
    ext = file_extension(path)
    return (
        F.when(ext.isin("jpg", "jpeg", "png"), F.lit("image"))
        .when(ext.isin("mp4", "mov"), F.lit("video"))
        .when(ext == F.lit("pdf"), F.lit("pdf"))
        .otherwise(F.lit("other"))
    )


def quarter_label(d: Column) -> Column:
    """'Q1'..'Q4' for a date or timestamp."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))
