"""Test language identification on held-out data."""

import random
from collections import Counter

import pytest

from tests.llm.support import DOCUMENT_SCHEMA, generate_text, read_table_rows, table
from tradesift.llm.frames import sample_per_class
from tradesift.llm.jobs import document_languages
from tradesift.llm.language import LanguageModel, filter_by_language_score

# Syllables for three synthetic languages.
SYLLABLES = {"ka": "ka lo mi nu pe", "st": "str ock ung sch pe", "ж": "жу ки по ля не"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["ka"] * 30 + ["st"] * 20 + ["ж"] * 10
    rows = [
        (i, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (100, None, "ka"),
        (101, "", "st"),
        (102, "λόγος", None),
        (None, "x", "xx"),
    ]
    return LanguageModel.fit(table(spark, rows, DOCUMENT_SCHEMA), max_documents=15)


def predict_languages(spark, model, texts, **kwargs):
    df = table(spark, enumerate(texts)).select(
        "doc_id", model.identify("text", **kwargs)
    )
    return [prediction for _, prediction in sorted(df.collect())]


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    predictions = document_languages(spark, medium_data).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_segments_multilingual_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    n_words = {"st": 9, "ж": 1, "ka": 40}
    segments = [
        (lang, generate_text(rng, n, SYLLABLES[lang])) for lang, n in n_words.items()
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    [prediction] = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    n_letters = [sum(map(str.isalpha, segment)) for _, segment in segments]
    assert (prediction.lang, prediction.score) == (
        "ka",
        pytest.approx(n_letters[2] / sum(n_letters)),
    )


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    texts = ["kalo minu kami loka strock nunu kalo milo kaka"]
    assert len(predict_languages(spark, model, texts)[0].spans) == 1
    assert len(predict_languages(spark, model, texts, switch_penalty=0.5)[0].spans) == 3


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text(random.Random(3), 60_000, SYLLABLES["st"]) + " жуки"
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 😀", "λόγος", "ЩЩЩ", "qqq", long_text]
    )
    assert [tuple(prediction) for prediction in predictions[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert predictions[3] == ("ka", 0.0, [(0, 5, "und")])
    assert predictions[4][:2] == ("ж", 1.0)
    assert predictions[5].lang in ("ka", "st") and predictions[5].score < 0.7
    assert [span.lang for span in predictions[6].spans] == ["st", "ж"]


def test_filter_leaves_retained_rows_unchanged(spark, model):
    df = table(
        spark, [(1, "kalo"), (1, "kalo"), (None, "ungsch"), (2, None), (3, "λόγος")]
    )
    filtered_df = filter_by_language_score(df, model)
    assert filtered_df.columns == df.columns
    assert sorted(row.text for row in filtered_df.collect()) == [
        "kalo",
        "kalo",
        "ungsch",
    ]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = LanguageModel.fit(table(spark, [], DOCUMENT_SCHEMA))
    assert predict_languages(spark, empty_model, ["word"])[0][:2] == ("und", 0.0)
    assert predict_languages(spark, empty_model, []) == []


def test_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    texts = ["kalo", "12 λόγος", None, "", "12 + 3 😀"]
    df = table(spark, enumerate(texts), DOCUMENT_SCHEMA)
    filtered_df = filter_by_language_score(df, LanguageModel.fit(df))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_sample_per_class_caps_large_class_at_exact_limit(spark):
    df = table(
        spark,
        [(i, "", "rare" if i < 7 else "usual") for i in range(900)],
        DOCUMENT_SCHEMA,
    )
    sample_df, classes = sample_per_class(df, "lang", "doc_id", 40, 2)
    assert classes == ["usual", "rare"]
    assert Counter(row.lang for row in sample_df.collect()) == {"usual": 40, "rare": 7}
    with pytest.raises(ValueError, match="more than 1"):
        sample_per_class(df, "lang", "doc_id", 40, 1)
