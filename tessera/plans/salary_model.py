"""Salary prediction: a regression of the posting's salary midpoint on its categorical features.

The model is a Spark ML pipeline — string indexing and one-hot encoding of education,
experience, city, company size, industry and trimmed title (NULL is a category of its own),
then a ridge linear regression — trained on the latest crawl of labelled postings. With up to
4096 one-hot features Spark solves the normal equations in a single distributed pass. Training and
scoring run as distributed Spark jobs; the fitted pipeline is saved so later runs can score
new postings with :func:`score_postings`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import range_midpoint
from tessera.functions.text import city_of, trim_ws
from tessera.plans.postings import latest_crawl_by_salary, postings
from tessera.sources.workspace import checkpoint_root, job_dir

FEATURES = ["education", "experience", "city", "company_size", "industry", "title"]
NULL_CATEGORY = "\u0000null"  # stands for a NULL feature value, sorting before any real text
EMPTY_CATEGORY = "\u0000empty"  # stands for an empty text value (ML attributes need a name)


def feature_columns(df: DataFrame) -> DataFrame:
    """``post_id``, the label and the six text features with NULL made a category."""
    raw: dict[str, Column] = {
        "education": F.col("education"),
        "experience": F.col("experience"),
        "city": city_of("location", keep_empty_city=True),
        "company_size": F.col("company_size"),
        "industry": F.col("industry"),
        "title": trim_ws("title"),
    }
    return df.select(
        "post_id", range_midpoint("salary").alias("label"),
        *[F.when(c.isNull(), F.lit(NULL_CATEGORY)).when(c == "", F.lit(EMPTY_CATEGORY))
          .otherwise(c).alias(n) for n, c in raw.items()])


def build_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [f"{c}_idx" for c in FEATURES]
    encoded = [f"{c}_vec" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                         elasticNetParam=0.0, solver="l-bfgs"),
    ])


def train(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fits the pipeline on labelled examples (rows with a non-NULL ``label``)."""
    return build_pipeline(reg_param).fit(examples.where(F.col("label").isNotNull()))


def score_postings(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(post_id, predicted_salary)`` for every row of ``features``."""
    return model.transform(features).select(
        "post_id", F.col("prediction").cast("double").alias("predicted_salary"))


def salary_prediction(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Trains on the labelled postings with an odd ``post_id`` (the even ones stay held out for
    measuring accuracy), saves the model, and predicts a salary for every distinct posting.

    The deduplicated feature table is checkpointed once: fitting makes several passes over it
    (indexing, then the regression), and scoring reads it again.
    """
    checkpoint_root(spark)
    used = postings(spark, data_dir).drop("company", "benefits", "description")
    latest = feature_columns(latest_crawl_by_salary(used)).checkpoint()
    training = latest.where((F.col("post_id") % 2 == 1) & F.col("label").isNotNull())
    model = train(training)
    path = model_dir or job_dir(spark, "salary_prediction", data_dir) + "/model"
    model.write().overwrite().save(path)
    return score_postings(PipelineModel.load(path), latest)
