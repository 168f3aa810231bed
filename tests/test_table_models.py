"""End-to-end tests from CSV files to predictions, on small synthetic datasets with a known signal and edge cases.

Each job must recover the signal on held-out rows.
"""

import subprocess
import sys
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from modelyard.cli import COMMANDS, build_parser, main
from modelyard.learning.features import select_features_by_index
from modelyard.plans.clicks.ingest import ingest_clicks
from modelyard.plans.passengers import survival
from modelyard.plans.passengers.features import PASSENGER_SCHEMA
from modelyard.sources.delimited import read_train_test
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows

NUM_TEST_ROWS = 60


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(0)


@pytest.fixture
def as_files(tmp_path) -> Callable[[pd.DataFrame, str], tuple[str, str]]:
    """Write the last rows of a DataFrame to an unlabeled test CSV and the rest to a training CSV."""

    def write_splits(pdf: pd.DataFrame, label_col: str) -> tuple[str, str]:
        pdf[:-NUM_TEST_ROWS].to_csv(tmp_path / "train.csv", index=False)
        pdf[-NUM_TEST_ROWS:].drop(columns=label_col).to_csv(
            tmp_path / "test.csv", index=False
        )
        return str(tmp_path / "train.csv"), str(tmp_path / "test.csv")

    return write_splits


def load_predictions_and_labels(
    output: OutputStore, pdf: pd.DataFrame, key_col: str, label_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the saved test predictions and the held-out labels, aligned by key."""
    predictions_pdf = pd.concat(
        map(pd.read_csv, Path(output.latest("predictions")).glob("*.csv"))
    )
    assert (
        list(predictions_pdf.columns) == [key_col, label_col]
        and len(predictions_pdf) == NUM_TEST_ROWS
    )
    holdout_pdf = pdf[-NUM_TEST_ROWS:]
    return predictions_pdf.set_index(key_col).loc[
        holdout_pdf[key_col], label_col
    ].to_numpy(float), holdout_pdf[label_col].to_numpy(float)


def compute_normalized_rmse(predictions: np.ndarray, labels: np.ndarray) -> float:
    return np.sqrt(np.mean((predictions - labels) ** 2)) / labels.std()


@pytest.fixture
def clicks(random) -> pd.DataFrame:
    num_rows = 1_500
    pdf = pd.DataFrame(
        {name: random.integers(8, size=num_rows) for name in ("app", "device", "os")}
    )
    return pdf.assign(
        row_no=3 * pdf.index,
        click_id=pdf.index,
        channel=random.integers(400, size=num_rows),
        ip=np.where(
            random.random(num_rows) < 0.4, 1, random.integers(100, size=num_rows)
        ),
        click_time=pd.Timestamp("2024-01-31")
        + pd.to_timedelta(random.integers(200_000, size=num_rows), "s"),
        is_attributed=pdf.app.isin([1, 4, 6]).astype(int),
    )


def test_click_ingestion_is_idempotent(spark, clicks, as_files, output):
    clicks.loc[1, "os"] = 65_536
    for _ in range(2):
        ingest_clicks(spark, *as_files(clicks, "is_attributed"), output.root)
    assert output.read_table("clicks").count() == len(clicks) - 1
    (rejected,) = output.read_table("quarantine").collect()
    assert rejected.row_no == 3 and "65536" in rejected.raw_line


@pytest.fixture
def ads(random) -> pd.DataFrame:
    num_rows = 700
    is_new, is_cheap = random.random((2, num_rows)) < 0.5
    pdf = pd.DataFrame(
        {
            "item_id": [f"ad{i}" for i in range(num_rows)],
            "user_id": "one seller",
            "city": random.choice(["Тверь", "тверь ", None], num_rows),
            "title": random.choice(["Стол", "Стул и стол", "!!!"], num_rows),
            "description": np.where(
                is_new, 'Совсем "новый",\nв коробке', "Старый, с трещиной"
            ),
            "price": np.where(is_cheap, 100.0, 9e9),
            "activation_date": "2017-04-01",
            "deal_probability": 0.5 * is_new + 0.5 * is_cheap,
        }
    )
    pdf.loc[[0, num_rows - 1], ["title", "description", "price", "activation_date"]] = (
        None
    )
    pdf.loc[1, ["price", "deal_probability"]] = -1.0, 2.0
    return pdf


def test_baseline_deal_model_runs_from_cli(spark, ads, as_files, output):
    main(
        [
            "listings-baseline",
            *as_files(ads, "deal_probability"),
            output.root,
            "--patience",
            "2",
        ]
    )
    assert (
        0.5
        < compute_normalized_rmse(
            *load_predictions_and_labels(output, ads, "item_id", "deal_probability")
        )
        < 0.9
    )
    assert (
        output.read_table("importances").orderBy("position").first().feature == "price"
    )


def test_every_command_has_help():
    assert all(name in build_parser().format_help() for name in COMMANDS)


def test_survival_model(spark, random, as_files, output):
    num_rows = 300
    pdf = pd.DataFrame(
        {
            "passengerid": range(num_rows),
            "pclass": random.integers(1, 4, num_rows),
            "name": random.choice(["Doe, Dr. Sam", "No comma"], num_rows),
            "sex": random.choice(["male", "female"], num_rows),
            "sibsp": 0,
            "parch": 0,
            "ticket": random.choice(["A/5. 100", "a5 7", "12"], num_rows),
            "cabin": random.choice([None, ".", "`"], num_rows),
        }
    )
    pdf["survived"] = ((pdf.sex == "female") | (pdf.pclass == 1)).astype(int)
    passengers_df = read_train_test(spark, *as_files(pdf, "survived"), PASSENGER_SCHEMA)
    predictions_df = survival.predict_survival(
        passengers_df, output, depths=(1, 4), sizes=(9,)
    )
    scored_pdf = predictions_df.toPandas().merge(pdf)
    assert np.array_equal(
        *load_predictions_and_labels(output, pdf, "passengerid", "survived")
    )
    is_correct = scored_pdf.prediction == scored_pdf.survived
    assert set(scored_pdf.max_depth) == {4} and scored_pdf.cv_accuracy[
        0
    ] == pytest.approx(is_correct.groupby(scored_pdf.fold).mean().mean())

    dataset = survival.build_passenger_dataset(passengers_df)
    features_df = select_features_by_index(
        dataset.rows, survival.rank_predictors_by_importance(dataset).selected
    )
    expected_df = (
        survival.forest(scored_pdf.criterion[0], 4, 9)
        .fit(features_df.where("fold != 2"))
        .transform(features_df.where("fold = 2"))
    )
    output_cols = ["passengerid", "prediction"]
    assert_same_rows(
        predictions_df.where("fold = 2").select(output_cols),
        collect_rows(expected_df.select(output_cols)),
    )


def test_feature_ranking_handles_high_cardinality_tickets(spark):
    passengers_df = spark.range(20_100).selectExpr(
        *[
            "id AS passengerid",
            "'train' AS split",
            "int(id >= 20000) AS survived",
            "1 AS pclass",
            "'Doe' AS name",
        ],
        *[
            "'male' AS sex",
            "30D AS age",
            "0 AS sibsp",
            "0 AS parch",
            "'T' || least(id, 20000) AS ticket",
        ],
        *["1D AS fare", "'A1' AS cabin", "'S' AS embarked"],
    )
    ranked_df = survival.rank_predictors_by_importance(
        survival.build_passenger_dataset(passengers_df)
    ).predictors
    assert (
        collect_rows(ranked_df.where("position = 1"))
        == [("ticket_T20000", pytest.approx(1), 1)]
        and ranked_df.count() > 20_000
    )


@pytest.fixture
def customers(random) -> pd.DataFrame:
    num_rows = 600
    amount = np.round(random.lognormal(8, 1, num_rows))
    pdf = pd.DataFrame(
        {
            "ID": [f"c{i}" for i in range(num_rows)],
            "target": 2 * amount,
            "noise": random.random(num_rows) * (random.random(num_rows) < 0.2),
            "amount": amount,
            "copy": amount,
            "zero": 0.0,
        }
    )
    pdf.loc[0, ["noise", "amount", "copy"]] = 0.0
    pdf.loc[1, "target"] = np.nan
    return pdf.rename(columns=str.lower)


class FitReached(Exception):
    """Raised to stop a job at its first fit. Holds the number of tasks that would each send statistics for all nodes."""
