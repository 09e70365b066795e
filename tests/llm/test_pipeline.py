"""Tests for the built-in queries and the pipeline on a small synthetic corpus with edge cases."""

import zlib

import duckdb
import pytest

import corpus_pipeline
from stationlake.llm import queries
from stationlake.session import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_DOCUMENTS = [
    (generate_text(seed, 120, lang), lang) for lang in SYLLABLES for seed in range(20)
]
INJECTED_DOCUMENTS = {
    100: None,
    101: "",
    102: "12345 !!!",
    103: CLEAN_DOCUMENTS[0][0],
    104: replace_random_words(CLEAN_DOCUMENTS[1][0], 1, 0),
    105: f"{generate_text(70, 80)} {BENCHMARK_ITEM}",
    106: f"{generate_text(71, 80)} made.up@mail.example.com",
    107: generate_text(72, 30_000),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        (n, text, lang, f"source {n % 3}")
        for n, (text, lang) in enumerate(CLEAN_DOCUMENTS)
    ]
    rows += [(n, text, None, None) for n, text in INJECTED_DOCUMENTS.items()] + rows[
        5:6
    ]
    pages = [
        (n, None, html)
        for n, html in enumerate(["é" * 500] * 3 + ["small"] * 2 + [None])
    ]
    tables = {
        "documents": add_conflicting_columns(
            spark.createDataFrame(
                [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
            )
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir):
    docs, dropped_ids = queries.read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            n
            for (n,) in set(collect_sorted_tuples(docs, "doc_id"))
            - set(collect_sorted_tuples(output_df, "doc_id"))
        }
        docs = output_df
    assert list(dropped_ids.values()) == [{100, 101, 102}, {103, 104}, {105}, set()]
    rows = collect_records(docs)
    assert len(rows) == len(CLEAN_DOCUMENTS) + 3
    assert all(
        row["n_chars"] == len(row["text"]) and "made.up" not in row["text"]
        for row in rows
    )
    mixed_rows = collect_records(corpus_pipeline.run(spark, corpus_dir))
    assert {row["text"] for row in mixed_rows} < {row["text"] for row in rows}
    assert max(row["copy"] for row in mixed_rows) > 0 and preserves_conflicting_columns(
        mixed_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_accepts_all_null_row(spark, corpus_dir, name, stage):
    docs = spark.createDataFrame([(None,) * 5], DOCUMENTS_SCHEMA)
    assert len(stage(spark, docs, corpus_dir).collect()) == (
        name not in ("language_id", "mixing")
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/pages.parquet/*.parquet").create_view(
        "pages"
    )
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_held_out_language_accuracy_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = queries.document_languages(spark, data_dir)
    rows = collect_records(
        result.join(queries.read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_toxicity_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = queries.toxicity_scores(spark, data_dir).filter("held_out")
    label_pairs = collect_sorted_tuples(
        result.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert label_pairs.count((1, 1)) >= 9 * max(
        label_pairs.count((1, 0)), label_pairs.count((0, 1)), 1
    )
