"""Flatten JSON of any shape: no schema is declared, and each level is opened where a line has one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar import session as sess

VALUE_COLUMNS = ["path", "field", "type", "text", "number", "flag"]


def flatten_values(lines: DataFrame, body: str = "body") -> DataFrame:
    """A row for every value at any depth of the JSON text ``body`` that is not a filled object or array.

    Added columns: path (names joined by dots, positions in brackets), field (the path without positions),
    type (string, number, boolean, null, or object and array for empty ones), and the value as text, number or
    flag. Lines whose body is not JSON have no rows. The number of passes is the depth of the deepest line; a
    pass carries only what is still nested.
    """
    spark = lines.sparkSession
    sess.checkpoint_root(spark)
    kept = [c for c in lines.columns if c != body]
    level = lines.select(*kept, F.lit("").alias("path"), F.lit("").alias("field"), F.try_parse_json(body).alias("value")).where("value IS NOT NULL")
    flat = []
    while True:
        start = F.substring(F.to_json("value"), 1, 2)
        kind = (F.when(start == "{}", "object").when(start == "[]", "array").when(start.startswith("{"), "{").when(start.startswith("["), "[")
                .when(start.startswith('"'), "string").when(start.startswith("n"), "null").when(start.rlike("^[tf]"), "boolean").otherwise("number"))
        level = level.withColumn("type", kind).checkpoint()
        single = level.where("type NOT IN ('{', '[')")
        flat.append(single.select(
            *kept, "path", "field", "type", F.when(F.col("type") == "string", F.try_variant_get("value", "$", "string")).alias("text"),
            F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double")).alias("number"),
            F.when(F.col("type") == "boolean", F.try_variant_get("value", "$", "boolean")).alias("flag")))
        nested = level.where("type IN ('{', '[')")
        if nested.isEmpty():
            return reduce(DataFrame.unionAll, flat)
        opened = nested.withColumnRenamed("value", "outer").lateralJoin(spark.tvf.variant_explode(F.col("outer").outer()))
        in_array, dot = F.col("type") == "[", F.when(F.col("path") == "", "").otherwise(".")
        level = opened.select(
            *kept, F.when(in_array, F.concat("path", F.lit("["), F.col("pos").cast("string"), F.lit("]"))).otherwise(F.concat("path", dot, "key")).alias("path"),
            F.when(in_array, F.concat("field", F.lit("[]"))).otherwise(F.concat("field", dot, "key")).alias("field"), "value")


def merged_schema(values: DataFrame, keys: list[str]) -> DataFrame:
    """Every field of flattened values with each type it has, and how many values have it."""
    return values.groupBy(*keys, "field", "type").agg(F.count("*").alias("values"))
