"""Tests for language identification, using synthetic languages."""

import random

import pytest

from haulbook.llm.language import fit_languages, identify_language
from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ta su ne".split(),
    "bb": "ver ung sch ein keit ör".split(),
    "cc": "да ни ко ст ов".split(),
}


def random_language_text(language, seed, words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )


def create_labelled_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def lessons():
    return [
        (language, random_language_text(language, seed))
        for language in SYLLABLES
        for seed in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return fit_languages(create_labelled_df(spark, lessons), passages=30)


def test_model_is_size_bounded_and_ignores_order_duplicates_and_invalid_rows(
    spark, lessons, model
):
    noisy_rows = [
        *reversed(lessons),
        *lessons,
        (None, "unlabelled"),
        ("dd", None),
        ("dd", "123"),
    ]
    assert fit_languages(create_labelled_df(spark, noisy_rows), passages=30) == model
    assert (
        max(len(dictionary.decode()) for dictionary in model.dictionaries) <= 30 * 241
    )


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rows = [
        (1, random_language_text("aa", 99)),
        (1, random_language_text("aa", 99)),
        (None, random_language_text("cc", 99)),
    ]
    rows += [(2, random_language_text("bb", 99).upper().replace(" ", "!! "))]
    rows += [
        (
            3,
            f"{random_language_text('aa', 98, 20)} {random_language_text('bb', 98, 30_000)}",
        )
    ]
    rows += [(4, None), (5, ""), (6, "12 + 3 😀 \u0301")]
    predictions_df = identify_language(create_documents_df(spark, rows), model)
    expected = {
        (1, "aa"): 2,
        (None, "cc"): 1,
        (2, "bb"): 1,
        (3, "bb"): 1,
        (4, "und"): 1,
        (5, "und"): 1,
        (6, "und"): 1,
    }
    assert collect_row_counts(predictions_df, "doc_id", "closest") == expected
    assert all(
        0.9 < row.score <= 1 if row.closest != "und" else row.score == 0
        for row in predictions_df.collect()
    )


def test_long_text_is_not_classified_by_its_prefix(spark, model):
    pairs = [
        (prefix_lang, body_lang)
        for prefix_lang in SYLLABLES
        for body_lang in SYLLABLES
        if prefix_lang != body_lang
    ]
    rows = [
        (
            body_lang,
            f"{random_language_text(prefix_lang, 97, 20_000)} {random_language_text(body_lang, 98, 200_000)}",
        )
        for prefix_lang, body_lang in pairs
    ]
    predictions_df = identify_language(create_labelled_df(spark, rows), model)
    assert collect_row_counts(predictions_df, "lang", "closest", "language") == {
        (language,) * 3: 2 for language in SYLLABLES
    }


def test_margin_does_not_shrink_with_text_length(spark, model):
    rows = [(words, random_language_text("aa", 99, words)) for words in (600, 400_000)]
    short_doc, long_doc = (
        identify_language(create_documents_df(spark, rows), model)
        .select("language", "margin")
        .collect()
    )
    assert (short_doc.language, long_doc.language) == ("aa", "aa")
    assert long_doc.margin == pytest.approx(short_doc.margin, rel=0.25)


def test_classifies_short_phrases_accurately(spark, model):
    phrases = [
        (language, random_language_text(language, seed, words=4))
        for language in SYLLABLES
        for seed in range(100, 140)
    ]
    predictions_df = identify_language(create_labelled_df(spark, phrases), model)
    assert predictions_df.where("closest = lang").count() >= 0.95 * len(phrases)


def test_low_margin_prediction_is_undetermined(spark, model):
    known, unknown = identify_language(
        create_documents_df(
            spark, [(1, random_language_text("bb", 7)), (2, "中文的句子")]
        ),
        model,
    ).collect()
    assert (known.language, unknown.language) == ("bb", "und")
    assert (unknown.closest, unknown.margin, unknown.score) == (
        "aa",
        0,
        pytest.approx(1 / 3),
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(create_documents_df(spark, []), model).isEmpty()
    empty_model = fit_languages(create_labelled_df(spark, []))
    assert collect_row_counts(
        identify_language(create_documents_df(spark, [(1, "text")]), empty_model),
        "language",
        "score",
    ) == {("und", 0): 1}
