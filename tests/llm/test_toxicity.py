"""Tests for the noisy-OR toxicity model on held-out documents. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from larderlab.llm import queries
from larderlab.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from larderlab.sources.literals import literal_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows

INSULTS = ("grubnik", "grubnikish", "snarflet", "zog")


def document(doc_id):
    """Return ``(text, insult)``: six sentences plus a toxic one, which is empty except for every fifth ID."""
    rng = random.Random(doc_id)
    sentences = [
        f"{random_text(10 * doc_id + n, 9, vocabulary=400)}. " for n in range(6)
    ]
    insult = f"{random_text(-doc_id, 4, vocabulary=400)} {rng.choice(INSULTS)}! " * (
        doc_id % 5 == 0
    )
    sentences.insert(rng.randrange(6), insult)
    return "".join(sentences), insult


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with some noisy and invalid labels and many near-duplicates of one toxic text."""
    rows = [(i, document(i)[0]) for i in range(400)]
    duplicate_text = "A harmless teapot stood on the shelf all day. You zog!"
    rows += [(i, f"{duplicate_text} {i}") for i in range(400, 600)]
    labels = [(i, int(i % 5 == 0 or i >= 400 or i in (1, 2))) for i in range(600)]
    labels += [(3, None), (None, 1), (5, 1), (4, 7), (9999, 1)]
    return train_toxicity(
        make_documents_df(spark, rows + rows[:9], True), make_labels_df(spark, labels)
    )


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    held_out = {i: document(i) for i in range(1000, 1200)}
    documents_df = make_documents_df(
        spark, [(i, f"Ça va. {text}") for i, (text, _) in held_out.items()]
    )
    for row in score_toxicity(documents_df, model).collect():
        text, insult = held_out[row.doc_id]
        assert (
            row.predicted == bool(insult)
            and "".join(s.text for s in row.sentences) == insult
        )
        for sentence in row.sentences:
            assert (
                f"Ça va. {text}".encode()[sentence.start : sentence.end].decode()
                == insult
            )


def test_sentence_scores_combine_by_noisy_or_regardless_of_length(spark, model):
    long_text = "".join(document(5 * i + 1)[0] for i in range(300, 1300))
    texts = [
        "“ZOG”",
        "zog. zog",
        long_text,
        long_text + "snarflet",
        "grubniks",
        "A harmless teapot.",
    ]
    scores = sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.predicted for row in scores] == [1, 1, 0, 1, 1, 0]
    sentence_score = scores[0].sentences[0].score
    assert scores[1].score == pytest.approx(
        1 - (1 - model.leak) * (1 - sentence_score) ** 2
    )


def test_edge_case_rows_are_non_toxic_and_keep_all_columns(
    spark, model, odd_documents, no_documents
):
    scores = score_toxicity(odd_documents, model).collect()
    assert [row.score for row in scores if row.doc_id in (1, 2)] == [
        pytest.approx(model.leak)
    ] * 2
    mixed_df = odd_documents.unionByName(
        make_documents_df(spark, [(20, "You grubnik.")], clashing=True)
    )
    assert_same_rows(
        drop_toxic(mixed_df, model).collect(),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 1), (6, 1)], [(1, 1), (2, 0)]])
def test_flags_nothing_without_training_text_for_both_classes(
    spark, odd_documents, labels
):
    empty_model = train_toxicity(odd_documents, make_labels_df(spark, labels))
    assert drop_toxic(odd_documents, empty_model).count() == len(
        EDGE_CASE_ROWS
    ) and not len(empty_model.cues)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert all(
        np.array_equal(value, vars(loaded)[name]) for name, value in vars(model).items()
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = scores_df.join(labels_df, "doc_id").filter("held_out")
    toxic, predicted = np.array(
        held_out_df.select("toxic", "predicted").collect(), bool
    ).T
    assert predicted[toxic].mean() >= 0.8 and predicted[~toxic].mean() <= 0.01
