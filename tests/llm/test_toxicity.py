"""Test the label model on simulated labeling functions, and the classifier on held-out documents.

The insults and slang in these tests are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from growth_metrics.llm import queries
from growth_metrics.llm.label_model import (
    ABSTAIN,
    NEGATIVE,
    POSITIVE,
    UNKNOWN,
    fit_label_model,
)
from growth_metrics.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from growth_metrics.llm.toxicity_lexicons import learn_lexicons
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

INSULTS = "idiot moron stupid loser pathetic scum vile bastard".split()
SLANG = "zörk blarg grunk snerv vlitz quorm drax yubb".split()


def make_labeled_corpus(count, vocabularies, seed):
    """Yield (doc_id, text, label) rows. Every fifth text has toxic words from one vocabulary."""
    rng = random.Random(seed)
    for doc_id in range(count):
        toxic_words = (
            rng.choices(rng.choice(vocabularies), k=4) if doc_id % 5 == 0 else []
        )
        yield doc_id, " ".join(
            random_words(rng, 60) + toxic_words + random_words(rng, 60)
        ), int(bool(toxic_words))


@pytest.fixture(scope="module")
def labels(frame):
    return lambda rows: frame(rows, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def model(documents, labels):
    rows = list(make_labeled_corpus(600, [INSULTS, SLANG], seed=1))
    known_labels = [(doc_id, toxic) for doc_id, _, toxic in rows[100:400]]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (2, 1), (101, 0), (10**9, 1)]
    docs = with_conflicting_columns(
        documents([row[:2] for row in rows] + EDGE_CASE_ROWS), "label votes key"
    )
    return fit_toxicity_model(docs, labels(known_labels + edge_case_labels))


def test_accuracies_and_correlations_are_estimated_without_labels():
    rng = np.random.default_rng(0)
    accuracies = [0.9, 0.85, 0.8, 0.75, 0.9, 0.8, 0.65]
    true_labels = rng.random(30_000) < 0.3
    is_correct = rng.random((len(true_labels), len(accuracies))) < accuracies
    votes = np.where(is_correct == true_labels[:, None], POSITIVE, NEGATIVE)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes = np.column_stack([votes, votes[:, -1], votes[:, -1]])

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fitted = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))
    assert fitted.prior == pytest.approx(0.3, abs=0.02)
    assert fitted.accuracies() == pytest.approx([*accuracies, 0.65, 0.65], abs=0.02)
    assert (
        fitted.correlations()[6, 8] > 0.99 and abs(fitted.correlations()[0, 6]) < 0.05
    )
    assert np.mean((fitted.posterior(votes) > 0.5) == true_labels) > 0.96


@pytest.mark.parametrize("copies", [100, 10**8])
def test_large_unlabeled_corpus_does_not_bias_label_model_toward_topic(copies):
    rng = np.random.default_rng(0)
    true_labels, topic = rng.random((2, 3000, 1)) < 0.2
    vote_probs = np.hstack(
        [np.where(true_labels, 0.9, 0.01)] * 2 + [np.where(topic, 0.7, 0.01)] * 8
    )
    votes = np.where(rng.random(vote_probs.shape) < vote_probs, POSITIVE, ABSTAIN)

    known_labels = np.where(np.arange(3000) < 1000, true_labels[:, 0], UNKNOWN)
    fitted = fit_label_model(
        votes, np.where(known_labels == UNKNOWN, copies, 1), known_labels
    )
    assert (
        np.mean((fitted.posterior(votes[1000:]) > 0.5) == true_labels[1000:, 0]) > 0.96
    )


def test_learns_out_of_lexicon_slang_from_labels(documents, model):
    rows = list(make_labeled_corpus(300, [INSULTS, SLANG], seed=2))
    scored_df = score_toxicity(documents(rows, toxic="int32"), model)
    assert scored_df.filter("predicted != toxic").isEmpty()


def test_learns_stem_by_density_when_present_in_both_classes(documents):
    rng, rows = random.Random(4), []
    for doc_id in range(200):
        is_toxic = doc_id % 20 == 0
        variants = [
            f"quormig{suffix}" for suffix in random_words(rng, 4 if is_toxic else 1)
        ]
        rows.append(
            (doc_id, " ".join(random_words(rng, 120) + variants), int(is_toxic))
        )
    docs = documents(rows, label="int32")
    lexicons = learn_lexicons(
        docs.drop("label"), docs.drop("text"), lexicons=1, max_entries=100
    )
    assert sorted(lexicons["learned_0"]) == ["quor*", "quormi*"]


def test_training_without_labels_is_accurate_and_order_independent(documents, labels):
    docs = documents(make_labeled_corpus(500, [INSULTS], seed=3), toxic="int32")
    fitted = fit_toxicity_model(docs, labels([]))
    assert score_toxicity(docs, fitted).filter("predicted != toxic").isEmpty()
    assert (
        fit_toxicity_model(docs.repartition(2), labels([])).weights == fitted.weights
    ).all()


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    texts = pa.array(
        [text for _, text, _ in make_labeled_corpus(50, [INSULTS, SLANG], seed=5)]
    )
    assert (loaded.score(texts) == model.score(texts)).all()
    votes = loaded.panel.votes(loaded.panel.read(texts))
    assert (
        loaded.label_model.posterior(votes) == model.label_model.posterior(votes)
    ).all()


def test_edge_case_rows_are_scored_and_retained(documents, model):
    docs = with_conflicting_columns(
        documents([*EDGE_CASE_ROWS, (20, "ZÖRK, blarg!")]), "score Predicted"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, [(*row, *["mine"] * 3) for row in EDGE_CASE_ROWS])
    assert (
        score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no-words"])
def test_model_without_training_data_flags_nothing(documents, labels, rows):
    empty_model = fit_toxicity_model(documents(rows), labels([]))
    assert_rows(
        drop_toxic(documents([*rows, (2, "text")]), empty_model), [*rows, (2, "text")]
    )


def test_toxicity_scores_query_meets_holdout_recall_and_precision(spark):
    true_labels = dict(sample_rows("labels", ["doc_id", "toxic"], "sf0.1"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, sample_data_dir("sf0.1")))
    assert len(scored_rows) == 10_000
    pairs = np.array(
        [
            (true_labels[n], predicted)
            for n, held_out, _, predicted in scored_rows
            if held_out and n in true_labels
        ]
    )
    true_positives = pairs.all(axis=1).sum()
    assert (
        true_positives / pairs[:, 0].sum() > 0.88
        and true_positives / pairs[:, 1].sum() > 0.98
    )
