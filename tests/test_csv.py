"""Test parallel CSV reads and schema inference on synthetic files."""

import csv
import random

import pytest

from modelyard.plans.files.ingest import ingest_csv
from modelyard.sources import delimited
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = "first string, id int, last string"


@pytest.fixture
def tiny_ranges(spark):
    """Configure 300-byte input splits and Arrow batches of three records."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    settings |= {"spark.sql.files.maxPartitionNum": "8"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_of_multiline_file_preserves_rows(
    spark, tmp_path, tiny_ranges, caplog, line_end
):
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        '",7,"',
        "я",
        "😀",
        "first,id,last\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)]
    texts[100] = "a field, of many ranges\n" * 60
    rows = [(text, i, texts[-i]) for i, text in enumerate(texts)]
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("first", "id", "last"), *rows[:9], (), *rows[9:]]
        )

    df = delimited.read_csv(spark, str(tmp_path), SCHEMA, multi_line=True, origin=True)
    assert collect_rows(df.orderBy("origin").drop("origin")) == rows
    assert df.select("origin.block").distinct().count() > 30 and not caplog.text


@pytest.mark.parametrize(
    "stray", [['5" disk'], ['5" disk', '3" disk'], ["not a character: \uffff!"]]
)
def test_irregular_files_fall_back_to_single_task_without_data_loss(
    spark, tmp_path, caplog, stray
):
    (tmp_path / "a.csv").write_text(
        'first,id,last\n"a\nb",0,c\n' + "".join(f"{text},1,d\n" for text in stray)
    )
    df = delimited.read_csv(spark, str(tmp_path), SCHEMA, multi_line=True)
    assert_same_rows(df, [("a\nb", 0, "c"), *[(text, 1, "d") for text in stray]])
    assert "one task" in caplog.text


def test_multiline_read_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first,id,last\na,1,b\n")
    (tmp_path / "b.csv").write_text("last,id,first\nb,2,a\n")
    with pytest.raises(ValueError, match="column order"):
        delimited.read_csv(spark, str(tmp_path), SCHEMA, multi_line=True)


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path, output):
    large_int = 2**53
    columns = {
        "a.b `c`": (
            [f"+{large_int}", str(large_int + 1), "007", "7"],
            "bigint",
            0,
            3,
            7.0,
            float(large_int),
        ),
        "beyond": (["1", "1", "", str(2**63)], "double", 1, 2, 1.0, 2.0**63),
        "real": (["-0.0", "0", ".5e1", "5."], "double", 0, 2, 0.0, 5.0),
        "flag": (["true", "TRUE", "False", ""], "boolean", 1, 2, None, None),
        "mixed": (["1", "2", "yes", "Yes"], "string", 0, 4, None, None),
        "spaced": (["1", "1 ", "1\n", "1"], "string", 0, 3, None, None),
        "words": (["NaN", "NULL", "1.0", "١"], "string", 0, 4, None, None),
        "blank": (["", "", "", ""], None, 4, 0, None, None),
    }
    with open(tmp_path / "any.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *zip(*[values for values, *_ in columns.values()])]
        )

    report = ingest_csv(spark, str(tmp_path / "any.csv"), output.root)
    assert_same_rows(
        report,
        [
            (name, i, *expected_profile)
            for i, (name, (_, *expected_profile)) in enumerate(columns.items())
        ],
    )
    ingested_df = output.read_table("table")
    assert ingested_df.dtypes == [
        (name, dtype or "string") for name, (_, dtype, *_) in columns.items()
    ]
    assert sorted(row[0] for row in collect_rows(ingested_df)) == [
        7,
        7,
        large_int,
        large_int + 1,
    ]


def test_header_only_file_produces_empty_table(spark, tmp_path, output):
    (tmp_path / "empty.csv").write_text("a,b\n")
    report = ingest_csv(spark, str(tmp_path / "empty.csv"), output.root)
    assert_same_rows(
        report, [("a", 0, None, 0, 0, None, None), ("b", 1, None, 0, 0, None, None)]
    )
