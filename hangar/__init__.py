"""Spark-native pipeline for aircraft damage documents, nested JSON records and flight data.

The package turns a stage of PDF damage reports into an append-only file catalog and a
processed catalog of extracted text, flattens the nested JSON master and transaction feeds
into a curated record table, lays the on-time flight table out in year/quarter/month
partitions, and joins them into report-ready datasets. Every job is a DataFrame plan or a
Structured Streaming query; only PDF page extraction runs Python, in Arrow batches.
"""

__all__ = ["session"]
