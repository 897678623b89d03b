"""Tests for the toxicity classifier on held-out data."""

import os
import random

import numpy as np

from tests.llm.support import generate_text, read_table_rows, table
from tradesift.llm.jobs import toxicity_scores
from tradesift.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_class_text(rng, toxic):
    """Generate text with two marker words, one word apart, whose order alone determines the class."""
    markers = ["zork", "blarg"] if toxic else ["blarg", "zork"]
    return " ".join(
        [
            generate_text(rng, 8),
            markers[0],
            generate_text(rng, 1),
            markers[1],
            generate_text(rng, 8),
        ]
    )


def create_labelled_corpus(spark, n_rows):
    rng = random.Random(1)
    documents_df = table(
        spark, [(i, generate_class_text(rng, i % 2)) for i in range(n_rows)]
    )
    return documents_df, table(spark, [(i, i % 2) for i in range(n_rows)], LABEL_SCHEMA)


def collect_scores(model, df):
    return [row.score for row in model.score(df).orderBy("doc_id").collect()]


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_data(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(folder, "labels")
    }
    predictions = toxicity_scores(spark, folder).collect()
    assert len(predictions) == len(read_table_rows(folder, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    positive_rates = {
        label: np.mean(
            [
                r.predicted
                for r in predictions
                if r.held_out and true_labels.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    }
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_learns_skip_grams_with_sparse_weights(spark):
    model = ToxicityModel.fit(*create_labelled_corpus(spark, 400))
    rng = random.Random(2)
    scores = collect_scores(
        model, table(spark, [(i, generate_class_text(rng, i % 2)) for i in range(40)])
    )
    assert max(scores[::2]) < 0.3 and min(scores[1::2]) > 0.7
    assert len(model.weights) < 200


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df, labels_df = create_labelled_corpus(spark, 300)
    model = ToxicityModel.fit(documents_df, labels_df, max_per_class=50)
    repartitioned_model = ToxicityModel.fit(
        documents_df.repartition(5), labels_df.repartition(2), max_per_class=50
    )
    assert (
        len(model.weights)
        and model.weights.tolist() == repartitioned_model.weights.tolist()
    )
    assert len(ToxicityModel.fit(documents_df, labels_df, max_bytes=10).weights) == 0


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 300_000)
    rows = [
        (None, "zork"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "zork"),
        (4, "zork"),
        (5, "fine"),
    ]
    labels = [(1, 0), (2, None), (4, 0), (4, 1), (5, 0), (None, 1), (99, 1)]
    model = ToxicityModel.fit(table(spark, rows), table(spark, labels, LABEL_SCHEMA))
    scores = collect_scores(
        model, table(spark, [*rows, (6, long_text), (7, long_text + " zork" * 5000)])
    )
    assert (
        scores[1] == scores[2] == scores[3] < 0.5 < scores[0] == scores[4] == scores[5]
    )
    assert scores[-1] > scores[-2]


def test_model_fit_without_labels_scores_one_half(spark):
    model = ToxicityModel.fit(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert collect_scores(model, table(spark, [(1, "anything")])) == [0.5]
    assert collect_scores(model, table(spark, [])) == []
