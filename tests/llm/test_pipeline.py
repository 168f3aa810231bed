"""Tests for the corpus pipeline and CLI. The credentials and edge-case rows are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from modelyard.cli import build_parser, main
from modelyard.llm.__main__ import COMMANDS
from modelyard.llm.secret_scan import find_secrets
from modelyard.runtime import stash
from modelyard.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import cluster_texts


def collect_texts_by_id(docs: DataFrame) -> dict[int, str]:
    return dict(collect_rows(docs.select("doc_id", "text")))


@pytest.fixture(scope="module")
def stages(spark, data_dir) -> list[DataFrame]:
    """Return the input corpus, with edge-case rows and colliding column names, followed by each stage's output."""
    docs = read_table(spark, data_dir, "documents")
    blank_df = spark.range(-2, 0).selectExpr(
        "id AS doc_id", "if(id = -1, '', NULL) AS text"
    )
    input_df = docs.union(docs.filter("doc_id < 20")).unionByName(
        blank_df, allowMissingColumns=True
    )
    colliding_columns = {
        name: lit("own") for name in ("id", "kept", "cluster", "n_tokens", "secrets")
    }
    stage_dfs = [
        input_df.withColumns(
            colliding_columns | {"source": nullif("source", lit("src3"))}
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stash(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_stages_before_packing_preserve_input_columns(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[1:-1])
    assert set(collect_rows(stages[-2].select("id", "kept", "secrets"))) == {
        ("own",) * 3
    }


def test_filters_out_low_quality_and_toxic_documents(spark, data_dir, stages):
    retained_texts = collect_texts_by_id(stages[1])
    labels = collect_rows(read_table(spark, data_dir, "labels"))
    misclassified = [
        doc_id
        for doc_id, quality, toxic in labels
        if (doc_id in retained_texts) != (quality == 1 and toxic == 0)
    ]
    assert len(misclassified) <= 0.01 * len(labels) and min(retained_texts) >= 0


def test_retains_one_row_per_near_duplicate_cluster(stages):
    expected = [
        (doc_id,)
        for doc_id, *_, kept in cluster_texts(collect_texts_by_id(stages[1]), 5)
        if kept
    ]
    assert sorted(collect_rows(stages[2].select("doc_id"))) == sorted(expected)


def test_redacts_all_secrets_and_leaves_other_texts_unchanged(stages):
    before = collect_texts_by_id(stages[2])
    after = collect_texts_by_id(stages[3])
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert (
        changed_ids
        == {doc_id for doc_id, text in before.items() if find_secrets(text)}
        != set()
    )
    assert (
        not any(map(find_secrets, after.values()))
        and stages[3].filter("n_chars != length(text)").isEmpty()
    )


def test_every_remaining_token_is_packed(stages, library_tokenizer):
    token_counts = dict(collect_rows(stages[4].groupBy("doc_id").sum("n_tokens")))
    assert token_counts == {
        doc_id: len(library_tokenizer.encode(text))
        for doc_id, text in collect_texts_by_id(stages[3]).items()
    }


def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, data_dir, table, library_tokenizer
):
    long_text = " ".join(f"word{i % 9_973}" for i in range(100_000))
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, long_text, "a"),
        (3, long_text, "a"),
        (None, "token = made-up-value", None),
    ]
    docs = table(rows, "doc_id bigint, text string, source string")
    assert_same_rows(
        corpus_pipeline.deduplicate(spark, docs, data_dir), rows[:3] + rows[4:]
    )
    assert_same_rows(
        corpus_pipeline.redact(spark, docs, data_dir),
        [*rows[:4], (None, "token = [SECRET]", None)],
    )
    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert_same_rows(
        packed_df.filter("bin_id IS NULL").select("doc_id"), [(1,), (2,), (None,)]
    )
    assert collect_rows(packed_df.dropna().groupBy("doc_id").sum("n_tokens")) == [
        (3, 2 * len(library_tokenizer.encode(long_text)))
    ]


def test_pipeline_handles_empty_input_tables(spark, data_dir, tmp_path, output):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path), output.root).collect() == []
    assert (
        output.read_table("secrets").columns
        == read_table(spark, data_dir, "documents").columns
    )


def test_cli_redacts_secrets_and_lists_commands(spark, table, tmp_path):
    table([(1, "token = made-up-value")], "doc_id int, text string").write.parquet(
        f"{tmp_path}/in"
    )
    main(["scan-secrets", f"{tmp_path}/in", f"{tmp_path}/out", "--redact"], COMMANDS)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "token = [SECRET]")
    ]
    assert all(name in build_parser(COMMANDS).format_help() for name in COMMANDS)
