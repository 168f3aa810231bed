"""Lightweight wrappers for MLlib tree ensembles.

PySpark's classes eagerly wrap every tree when a model is fitted or loaded, at about a hundred Py4J calls per tree. For
thousands of small trees, that takes longer than training them. These classes wrap the trees lazily, on access.
"""

from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession


class _LazyTreesMixin:
    java_class: str

    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(getattr(SparkSession.active()._jvm, cls.java_class).load(path))


class MergedTreesModel(_LazyTreesMixin, GBTRegressionModel):
    java_class = "org.apache.spark.ml.regression.GBTRegressionModel"


class ForestClassificationModel(_LazyTreesMixin, RandomForestClassificationModel):
    java_class = "org.apache.spark.ml.classification.RandomForestClassificationModel"


class ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> ForestClassificationModel:
        return ForestClassificationModel(java_model)
