"""Passenger queries over the ``passengers`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.passengers import features, survival
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def passenger_title_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's title, title group and age, with missing ages imputed."""
    passengers = features.with_title_and_age(read_table(spark, data_dir, "passengers"))
    return passengers.select("passengerid", "title", "title_group", "age")


def passenger_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's scaled numeric features and encoded categorical features."""
    return features.encode_features(
        read_table(spark, data_dir, "passengers"), OutputStore.scratch(spark)
    )


def passenger_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all encoded passenger features by their importance in a random forest that predicts survival."""
    dataset = survival.build_passenger_dataset(
        read_table(spark, data_dir, "passengers")
    )
    return survival.rank_predictors_by_importance(dataset).predictors


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival using the best of 40 random forest configurations."""
    return survival.predict_survival(
        read_table(spark, data_dir, "passengers"), OutputStore.scratch(spark)
    )
