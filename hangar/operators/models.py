"""Models trained with Spark ML on the curated data: arrival delay and damage severity."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.flights import flights_dedup


def arrival_delay_model(flights: DataFrame, workspace: str) -> DataFrame:
    """Linear model of arrival delay; trains on 2018-2019, tests on 2020.

    Saves the fitted pipeline and the test predictions under ``workspace`` and returns one
    row per split with the model's and the training-mean baseline's mean absolute error. An unknown
    departure time or distance counts as 0. The prepared rows are stored once for all fitting passes.
    """
    rows = flights_dedup(flights).where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()) \
        .withColumn("fl_month", F.month("fl_date").cast("double")) \
        .withColumn("yr", F.year("fl_date")).fillna(0, ["crs_dep_time", "distance"])
    rows.write.parquet(f"{workspace}/rows")
    rows = flights.sparkSession.read.parquet(f"{workspace}/rows")
    train = rows.where(F.col("yr").isin(2018, 2019))
    test = rows.where(F.col("yr") == 2020)
    cats = ["op_carrier", "origin", "dest"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["dep_delay", "fl_month", "crs_dep_time", "distance"]
                          + [f"{c}_v" for c in cats], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="arr_delay", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*idx, ohe, vec, lr]).fit(train)
    model.write().overwrite().save(f"{workspace}/model")
    mean = train.agg(F.avg("arr_delay")).first()[0]
    scored_test = model.transform(test).select("fl_date", "op_carrier", "op_carrier_fl_num", "origin",
                                               "dest", "arr_delay", "prediction")
    scored_test.write.mode("overwrite").parquet(f"{workspace}/test_predictions")

    def summary(df: DataFrame, split: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(F.col("prediction") - F.col("arr_delay"))).alias("mae_model"),
            F.avg(F.abs(F.lit(mean) - F.col("arr_delay"))).alias("mae_baseline"),
        ).select(F.lit(split).alias("split"), "rows", "mae_model", "mae_baseline")

    stored_test = flights.sparkSession.read.parquet(f"{workspace}/test_predictions")
    return summary(model.transform(train), "train").unionByName(summary(stored_test, "test"))


def severity_features(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """Per report, numeric features from its chosen line's findings only."""
    p = parts.join(chosen.select("report_id", "src_file", "line_no"), ["report_id", "src_file", "line_no"])
    per_report = p.groupBy("report_id").agg(
        F.count_distinct("finding_pos").alias("findings"),
        F.count("part_no").alias("parts"),
        F.count_distinct("zone").alias("zones"),
        F.coalesce(F.avg("size_mm"), F.lit(0.0)).alias("avg_size"),
        F.coalesce(F.max("size_mm"), F.lit(0.0)).alias("max_size"),
        F.coalesce(F.sum("size_mm"), F.lit(0.0)).alias("sum_size"),
        F.coalesce(F.avg("depth_mm"), F.lit(0.0)).alias("avg_depth"),
        F.coalesce(F.max("depth_mm"), F.lit(0.0)).alias("max_depth"),
        F.coalesce(F.sum("depth_mm"), F.lit(0.0)).alias("sum_depth"),
    )
    kinds = p.where(F.col("damage_kind").isNotNull()).groupBy("report_id").pivot("damage_kind").count()
    zone_counts = p.where(F.col("zone").isNotNull()).groupBy("report_id").pivot("zone").agg(
        F.count_distinct("finding_pos"))
    zone_counts = zone_counts.select("report_id", *[F.col(c).alias(f"zone_{c}") for c in zone_counts.columns if c != "report_id"])
    kinds = kinds.select("report_id", *[F.col(c).alias(f"kind_{c}") for c in kinds.columns if c != "report_id"])
    out = chosen.select("report_id", "severity").join(per_report, "report_id", "left") \
        .join(kinds, "report_id", "left").join(zone_counts, "report_id", "left")
    return out.fillna(0)


def severity_model(chosen: DataFrame, parts: DataFrame, workspace: str) -> DataFrame:
    """Random forest over findings features; tests on reports whose number is a multiple of 5."""
    feats = severity_features(chosen, parts)
    num = F.regexp_extract("report_id", r"^R(\d+)", 1)
    feats = feats.withColumn("is_test", (num != "") & (num.try_cast("long") % 5 == 0))
    feats.write.parquet(f"{workspace}/features")
    feats = chosen.sparkSession.read.parquet(f"{workspace}/features")
    feature_cols = [c for c in feats.columns if c not in ("report_id", "severity", "is_test")]
    label = StringIndexer(inputCol="severity", outputCol="label", handleInvalid="keep").fit(feats)
    vec = VectorAssembler(inputCols=feature_cols, outputCol="features")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=7)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels)
    model = Pipeline(stages=[label, vec, rf, back]).fit(feats.where(~F.col("is_test")))
    model.write().overwrite().save(f"{workspace}/model")
    pred = model.transform(feats.where(F.col("is_test")))
    return pred.select("report_id", "severity", "predicted")
