import pytest

from stationlake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    preserves_conflicting_columns,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        (None, "aa"),
        ("", "zz"),
        ("123", "zz"),
        (generate_text(0, 9), None),
        *rows[:5],
    ]
    return train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), steps=120
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = [lang for lang in SYLLABLES for _ in range(40)]
    docs = create_texts_df(
        spark,
        [generate_text(100 + seed, 6, lang) for seed, lang in enumerate(languages)],
    )
    result = identify_languages(docs, model)
    assert "Exchange" not in get_physical_plan(result)
    assert [row["lang_pred"] for row in collect_records(result)] == languages


def test_long_text_is_scored_without_truncation(spark, model):
    text = generate_text(1, 60_000, "aa") + " " + generate_text(2, 140_000, "bb")
    [row] = collect_records(identify_languages(create_texts_df(spark, [text]), model))
    assert row["lang_pred"] == "bb"
    assert 0.7 < row["score"] < 0.85


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = add_conflicting_columns(
        create_texts_df(
            spark, [None, "", "12 — ☃", generate_text(1, 9), generate_text(1, 9)]
        )
    )
    rows = collect_records(
        identify_languages(docs.selectExpr("*", "'old' AS score"), model)
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3]["score"] == pytest.approx(rows[4]["score"])
    assert preserves_conflicting_columns(rows)
    assert collect_sorted_tuples(filter_by_language_score(docs, model), "doc_id") == [
        (3,),
        (4,),
    ]


def test_text_with_evenly_mixed_languages_is_filtered_out(spark, model):
    mixed_text = " ".join(
        [
            generate_text(1, 300, "aa"),
            generate_text(1, 220, "bb"),
            generate_text(1, 160, "cc"),
        ]
    )
    assert filter_by_language_score(
        create_texts_df(spark, [mixed_text]), model
    ).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], "text string, lang string")
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(create_texts_df(spark, ["word"]), empty_model), "lang_pred"
    ) == [("und",)]
