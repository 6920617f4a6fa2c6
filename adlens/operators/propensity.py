"""Click propensity: the chance that an effective impression is followed by a click.

Label: an effective impression (``iseffective = 1``, ``requestmode = 2``)
is positive when the same primary user clicks (``requestmode = 3``) the same
ad (``adorderid``) at or after the impression time.  Impressions without a valid time are left
out.  The latest click time
per (user, ad) is an aggregate, so the label is one equi-join, never a scan
of a user's events.

Features: ad slot type and name, app, device type, operating system,
network, carrier, province, city and the keyword tokens, hashed into one
sparse vector; a logistic regression is fitted with Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import is_identified, primary_user_id

CATEGORICAL = ["adspacetype", "adspacetypename", "appid", "devicetype", "client",
               "networkmannername", "ispname", "provincename", "cityname"]
HASH_FEATURES = 1 << 16
KEYWORD_FEATURES = 1 << 12


# Columns that labels and features are made of.
EVENT_COLUMNS = ["sessionid", "requestdate", "iseffective", "requestmode", "adorderid", "imei",
                 "mac", "idfa", "openudid", "androidid", "keywords", *CATEGORICAL]


def event_time() -> Column:
    """``requestdate`` as a time, with ``-`` or ``/`` in the date; NULL if it is neither."""
    return F.try_to_timestamp(F.translate("requestdate", "/", "-"), F.lit("yyyy-MM-dd HH:mm:ss"))


def labelled_impressions(events: DataFrame) -> DataFrame:
    """Effective impressions of identified users with ``label`` 1.0 or 0.0."""
    identified = events.where(is_identified() & (F.col("iseffective") == 1)).withColumns(
        {"user_id": primary_user_id(), "_time": event_time()}).where(F.col("_time").isNotNull())
    key = ["user_id", "adorderid"]
    last_click = (identified.where(F.col("requestmode") == 3).groupBy(*key)
                  .agg(F.max("_time").alias("_last_click")))
    impressions = identified.where(F.col("requestmode") == 2)
    joined = impressions.join(last_click, key, "left")
    label = F.when(F.col("_last_click") >= F.col("_time"), 1.0).otherwise(0.0)
    return joined.withColumn("label", label).drop("_last_click", "_time")


def with_feature_inputs(impressions: DataFrame) -> DataFrame:
    tokens = F.filter(F.split(F.col("keywords"), r"\|", -1), lambda t: t != "")
    return impressions.withColumns({
        **{f"f_{c}": F.col(c).cast("string") for c in CATEGORICAL},
        "f_tokens": tokens})


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    hasher = FeatureHasher(inputCols=[f"f_{c}" for c in CATEGORICAL], outputCol="f_cat",
                           numFeatures=HASH_FEATURES, categoricalCols=[f"f_{c}" for c in CATEGORICAL])
    words = HashingTF(inputCol="f_tokens", outputCol="f_words", numFeatures=KEYWORD_FEATURES)
    assembler = VectorAssembler(inputCols=["f_cat", "f_words"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=max_iter)
    return Pipeline(stages=[hasher, words, assembler, model])


def holdout_split(df: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """A deterministic split by a hash of the event, stable across runs and partitionings."""
    bucket = F.pmod(F.xxhash64("sessionid", "requestdate", "user_id"), F.lit(1000))
    test = bucket < int(test_share * 1000)
    return df.where(~test), df.where(test)


def fit_and_score(impressions: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on the training share; return the model, the scored held-out rows and
    the held-out area under the ROC curve (NaN when the held-out rows have one class)."""
    prepared = with_feature_inputs(impressions)
    train, test = holdout_split(prepared)
    model = propensity_pipeline().fit(train)
    scored = model.transform(test).withColumn(
        "click_probability", vector_to_array(F.col("probability")).getItem(1))
    classes = scored.agg(F.count_distinct("label")).first()[0]
    auc = float("nan")
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
    return model, scored, auc
