"""A toxicity classifier trained with weak supervision.

1. Lexicons learned from the labelled documents are combined with the built-in lexicons and
   patterns to form the voters (labelling functions).
2. The voters are applied to every document, and a label model is fitted to the vote pattern counts.
3. A logistic regression on word features is trained on the label model's posterior labels.

A document's score depends only on its text.
"""

import functools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.llm.arrays import from_binary, to_binary, to_lists
from growth_metrics.llm.frames import (
    get_consistent_labels,
    read_parameters,
    filter_by_derived_columns,
    write_parameters,
)
from growth_metrics.llm.label_model import UNKNOWN, LabelModel, fit_label_model, sigmoid
from growth_metrics.llm.tasks import Batches, Columns, map_batches, map_texts
from growth_metrics.llm.toxicity_lexicons import learn_lexicons
from growth_metrics.llm.toxicity_voters import PATTERNS, SEED_LEXICONS, VoterEnsemble
from growth_metrics.operators.joins import look_up
from growth_metrics.schemas import BINARY, DOUBLE, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize

# Limit the number of distinct vote patterns, since the label model holds a count for each.
MAX_VOTERS = 20
EXAMPLES_PER_TASK = 250_000


@dataclass(frozen=True)
class TrainingConfig:
    """Seed voters and training hyperparameters.

    Counts cover all documents. The classifier is fitted on a row-level sample of about
    ``max_examples`` documents, and uses the ``max_entries`` highest-scoring learned words and stems.
    Its solver stops after ``max_steps`` iterations, even if it has not fully converged.
    """

    lexicons: Mapping[str, str] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    learned_lexicons: int = 6
    max_entries: int = 20_000
    max_examples: int = 1_000_000
    max_steps: int = 100
    penalty: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the voter ensemble, its label model and the classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.panel.features(self.panel.read(texts))
        weighted_sums = np.bincount(rows, self.weights[columns] * values, len(texts))
        return sigmoid(self.intercept + weighted_sums)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new ``path`` so that later crawls are scored consistently."""
        write_parameters(
            spark,
            path,
            lexicons=self.panel.lexicons,
            patterns=self.panel.patterns,
            label_model=asdict(self.label_model),
            weights=self.weights,
            intercept=self.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        params = read_parameters(spark, path)
        ensemble = VoterEnsemble(params["lexicons"], params["patterns"])
        label_model_params = {
            name: np.array(values) for name, values in params["label_model"].items()
        }
        label_model = LabelModel(
            float(label_model_params.pop("prior")), **label_model_params
        )
        return cls(
            ensemble, label_model, np.array(params["weights"]), params["intercept"]
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout set, which covers a third of ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


@discarding_scratch()
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on all ``docs``. ``labels`` holds ``toxic`` (0 or 1) for a possibly empty subset.

    Null and conflicting labels are ignored, and rows with a null id are treated as unlabelled. If
    ``docs`` is empty, the model scores every text with the label model's prior.
    """
    docs = docs.select("doc_id", "text")
    labels = materialize(get_consistent_labels(labels, "toxic"), "labels")
    lexicons = {name: terms.split() for name, terms in training.lexicons.items()}
    lexicons |= learn_lexicons(
        docs, labels, training.learned_lexicons, training.max_entries
    )
    ensemble = VoterEnsemble(lexicons, training.patterns)
    if len(ensemble.voters) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS} voters are supported")

    votes_df = _compute_votes_and_features(docs, ensemble).withColumn(
        "row", F.monotonically_increasing_id()
    )
    votes_df = materialize(look_up(votes_df, labels, "doc_id"), "ballots").fillna(
        UNKNOWN, ["label"]
    )
    vote_patterns = votes_df.groupBy("votes", "label").count().toArrow()
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = _unpack_votes(vote_patterns["votes"].combine_chunks(), len(ensemble.voters))
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(votes, counts, vote_patterns["label"].to_numpy())

    if not (total := int(counts.sum())):
        prior_odds = label_model.prior / (1 - label_model.prior)
        return ToxicityModel(
            ensemble, label_model, np.zeros(ensemble.n_features), np.log(prior_odds)
        )
    sample_size = min(total, training.max_examples)
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=training.penalty / sample_size,
        standardization=False,
        maxIter=training.max_steps,
        tol=1e-5,
    ).fit(
        _build_weighted_examples(
            training_sample(votes_df, sample_size, total), label_model
        )
    )
    return ToxicityModel(
        ensemble, label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) with ``score`` and ``predicted`` appended.

    ``predicted`` is 1 when ``score >= threshold``. Every row is scored, without a shuffle. Null and
    empty texts get the same score as texts with no lexicon matches.
    """
    scored_df = map_texts(
        docs, lambda texts: [model.score(texts)], build_schema(score=DOUBLE), keep
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    score_fn = functools.partial(score_toxicity, model=model, threshold=threshold)
    return filter_by_derived_columns(docs, score_fn, "predicted = 0", ["text"])


def training_sample(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Sample about ``size`` of the ``total`` rows, which need a ``doc_id`` and a unique ``row`` id.

    Sampling and partitioning use ``row``, so a null or heavily duplicated ``doc_id`` skews neither
    the sample nor a partition. Sorting keeps the solver's floating-point rounding independent of
    the order in which rows arrive.
    """
    sampled_df = rows.filter(F.pmod(F.xxhash64("row"), F.lit(total)) < size)
    partitioned_df = sampled_df.repartitionById(
        math.ceil(size / EXAMPLES_PER_TASK), F.hash("row")
    )
    return partitioned_df.sortWithinPartitions("doc_id", "row")


def _compute_votes_and_features(docs: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    """Compute each document's ``votes`` (one byte per voter) and sparse ``features`` vector."""
    vector_fields = VectorUDT.sqlType().names

    def featurize(texts: pa.Array) -> Columns:
        evidence = ensemble.read(texts)
        num_texts = len(texts)
        votes = ensemble.votes(evidence)
        rows, columns, values = ensemble.features(evidence)
        offsets = np.searchsorted(rows, np.arange(num_texts + 1))
        sparse_arrays = (
            np.zeros(num_texts, np.int8),
            np.full(num_texts, ensemble.n_features, np.int32),
            to_lists(columns.astype(np.int32), offsets),
            to_lists(values.astype(float), offsets),
        )
        vectors = pa.StructArray.from_arrays(sparse_arrays, vector_fields)
        return (
            to_binary(votes.ravel(), np.arange(num_texts + 1) * votes.shape[1]),
            vectors,
        )

    return map_texts(
        docs, featurize, build_schema(votes=BINARY, features=VectorUDT()), ["doc_id"]
    )


def _build_weighted_examples(votes_df: DataFrame, label_model: LabelModel) -> DataFrame:
    """Expand each soft label into one weighted example per class, clipped away from 0 and 1."""

    def expand_soft_labels(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            posterior = label_model.posterior(
                _unpack_votes(batch["votes"], len(label_model.parents))
            )
            toxic_prob = np.where(labels == UNKNOWN, posterior, labels).clip(
                1e-3, 1 - 1e-3
            )
            yield batch["features"], np.ones(len(toxic_prob)), toxic_prob
            yield batch["features"], np.zeros(len(toxic_prob)), 1 - toxic_prob

    schema = build_schema(features=VectorUDT(), label=DOUBLE, weight=DOUBLE)
    return map_batches(
        votes_df.select("votes", "label", "features"), expand_soft_labels, schema
    )


def _unpack_votes(votes: pa.Array, num_voters: int) -> np.ndarray:
    return from_binary(votes)[0].reshape(-1, num_voters)
