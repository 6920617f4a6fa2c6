"""Click propensity job: fit the model and report held-out quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.propensity import EVENT_COLUMNS, fit_and_score, labelled_impressions
from adlens.session import run_dir
from adlens.sources.tables import AD_EVENTS, read_table


def click_propensity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Fit the click propensity model, save it, and return held-out metrics.

    One row: training and held-out impressions, held-out clicks, the
    held-out click rate, the mean predicted probability and the area under
    the ROC curve.
    """
    out_dir = out_dir or run_dir(spark, "click_propensity_model")
    impressions = labelled_impressions(
        read_table(spark, data_dir, AD_EVENTS).select(*EVENT_COLUMNS))
    impressions.write.mode("overwrite").parquet(f"{out_dir}/impressions")
    impressions = spark.read.parquet(f"{out_dir}/impressions")
    model, scored, auc = fit_and_score(impressions)
    model.write().overwrite().save(f"{out_dir}/model")
    scored.select("sessionid", "user_id", "label", "click_probability").write.mode(
        "overwrite").parquet(f"{out_dir}/holdout_scores")
    held = spark.read.parquet(f"{out_dir}/holdout_scores")
    total = impressions.count()
    return held.agg(
        (F.lit(total) - F.count(F.lit(1))).alias("train_impressions"),
        F.count(F.lit(1)).alias("holdout_impressions"),
        F.sum("label").cast("long").alias("holdout_clicks"),
        F.avg("label").alias("holdout_click_rate"),
        F.avg("click_probability").alias("mean_predicted_probability"),
        F.lit(auc).alias("holdout_auc"))
