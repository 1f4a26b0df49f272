"""Predict a missing listing type instead of using the constant default.

A multinomial naive Bayes model (Spark ML) is trained on accepted rows that
state a type, from hashed word features of the name and address plus the
cleaned limits. Training is one distributed aggregation, so it scales with
the data; the model is small (classes x hashed features).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.numbers import digits_to_int
from sluice.operators.rules import REASON, tag_reject_reasons
from sluice.presets import LISTINGS


def type_label(listing_type) -> F.Column:
    """Listing types compared without case or padding ('BED AND BREAKFAST' = 'Bed and Breakfast')."""
    return F.initcap(F.lower(F.trim(listing_type)))


def classifier_features(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Accepted rows with text and limit features and the normalised type label (NULL when missing)."""
    def col(h: str):
        return F.col(contract.column(h))

    (bedroom, _), (guest, _) = contract.digit_checks
    text = F.concat_ws(" ", F.coalesce(col(contract.name_header), F.lit("")),
                       F.coalesce(col(contract.address_header), F.lit("")))

    def limit(h: str):
        return F.coalesce(digits_to_int(col(h), contract.limit_default), F.lit(0)).cast("double")

    return (tag_reject_reasons(records, contract).filter(F.col(REASON).isNull())
            .select("source_file", col(contract.name_header).alias("Name"),
                    col(contract.address_header).alias("Address"),
                    type_label(col(contract.type_header)).alias("label_text"),
                    text.alias("text"), limit(bedroom).alias("bedrooms"), limit(guest).alias("guests")))


@dataclass(frozen=True)
class TypeModel:
    """A fitted feature pipeline and classifier, and the type text of each class index."""

    pipeline: PipelineModel
    labels: tuple[str, ...]


def fit_type_model(features: DataFrame, num_features: int = 1 << 14) -> TypeModel:
    labeled = features.filter(F.col("label_text").isNotNull())
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(labeled)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        VectorAssembler(inputCols=["tf", "bedrooms", "guests"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    pipeline = Pipeline(stages=stages).fit(indexer.transform(labeled))
    return TypeModel(pipeline, tuple(indexer.labels))


def predict_types(model: TypeModel, features: DataFrame) -> DataFrame:
    """Rows with ``predicted_type`` and its probability ``confidence`` (label not needed)."""
    scored = model.pipeline.transform(features)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=list(model.labels))
    return (to_text.transform(scored)
            .withColumn("confidence", F.array_max(vector_to_array(F.col("probability")))))


def listing_type_classifier(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Predicted type (and its probability) for accepted rows whose type is missing."""
    features = classifier_features(records, contract)
    model = fit_type_model(features)
    missing = features.filter(F.col("label_text").isNull())
    return predict_types(model, missing).select("source_file", "Name", "Address", "predicted_type", "confidence")
