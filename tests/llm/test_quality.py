"""Test quality signals against a Python reference, and the false rejection bound by simulation.

The low-quality texts are synthetic.
"""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from growth_metrics.llm import binomial, quality, queries
from growth_metrics.llm.quality_signals import RATIOS, measure_quality
from growth_metrics.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    sample_rows,
    random_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_signals(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeats = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    sizes = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * repeats > len(words)
    return *sizes, len(lines) - len(set(lines)), repeats, failed


@pytest.fixture(scope="module")
def labels(frame):
    return lambda rows: frame(rows, doc_id="int64", quality="int32")


def test_signals_match_reference(documents):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], k=90)) for _ in range(200)
    ]
    numbers = [str(n) for n in range(60)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        numbers[:45] + numbers[:15],
        numbers[:44] + numbers[:15],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*repetitive, *random_edge_case_texts(500), *map(" ".join, boundary_cases)]
        ),
    ]
    signals_df = measure_quality(
        with_conflicting_columns(documents(rows), "N_words base_failed")
    )
    assert_rows(
        signals_df.select("doc_id", *BASE_SIGNAL_COLUMNS),
        [(n, *expected_base_signals(text)) for n, text in rows],
    )
    assert [expected_base_signals(text)[-1] for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("errors", "trials"), [(0, 1), (0, 59), (3, 200), (30, 200), (80, 2000)]
)
def test_binomial_cdf_and_upper_bound_are_exact(errors, trials):
    def reference_cdf(rate):
        error_counts = range(errors + 1)
        return float(
            sum(
                math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
                for k in error_counts
            )
        )

    assert binomial.binomial_cdf(errors, trials, 0.05) == pytest.approx(
        reference_cdf(Fraction(1, 20))
    )
    assert reference_cdf(
        binomial.clopper_pearson_upper_bound(errors, trials, 0.01)
    ) == pytest.approx(0.01, rel=1e-6)


def test_bound_violation_rate_is_within_significance_level():
    rng = np.random.default_rng(0)
    holdouts = (Counter((rng.geometric(0.1, 300) - 1).tolist()) for _ in range(1000))
    true_rates = np.array(
        [0.9 ** (quality.find_min_safe_slack(h, 0.05, 0.1) + 1) for h in holdouts]
    )
    assert 0.01 < np.mean(true_rates > 0.05) <= 0.1
    assert quality.find_min_safe_slack({0: 58}, 0.05, 0.05) is None
    assert quality.find_min_safe_slack({0: 59}, 0.05, 0.05) == 0


def test_cutoffs_are_calibrated_per_stratum(documents, labels):
    rng = random.Random(1)

    def make_text(symbol_count):
        return f"{random_text(rng, 50)} {'a#' * symbol_count} {random_text(rng, 49)}"

    # Good texts in the "code" stratum have as many symbols as low-quality texts in other strata.
    rows = [(make_text(0), None, 1) for _ in range(900)] + [
        (make_text(15), None, 0) for _ in range(900)
    ]
    rows += [(make_text(rng.randrange(25)), "code", 1) for _ in range(250)]
    rows += [(make_text(0), "rare", 1) for _ in range(20)] + [
        (make_text(15), "rare", 0)
    ]
    rows += [(make_text(15), "unlabelled", None)]
    docs = documents(
        [(n, *row) for n, row in enumerate(rows)], lang="string", good="int32"
    )
    labels_df = labels(
        [*((n, row[-1]) for n, row in enumerate(rows)), (None, 1), (0, 1), (1, 0)]
    )
    thresholds = quality.calibrate_thresholds(
        with_conflicting_columns(docs, "label stratum"), labels_df
    )

    verdicts_df = quality.apply_quality_rules(docs, thresholds).selectExpr(
        "lang", "good", "int(kept) kept"
    )
    rate_rows = verdicts_df.groupBy("lang", "good").avg("kept").collect()
    pass_rates = {(lang, good): rate for lang, good, rate in rate_rows}
    assert pass_rates.pop((None, 0)) == 0 and min(pass_rates.values()) >= 0.95
    cutoffs = {
        row.stratum: row
        for row in thresholds.cutoffs().filter("rule = 'symbols'").collect()
    }
    assert cutoffs["[null]"].cutoff < 0.15 < cutoffs['["code"]'].cutoff
    assert cutoffs['["rare"]'].cutoff is None
    assert all(row.false_rejection_bound <= 0.05 for row in cutoffs.values())


def test_thresholds_save_and_load_round_trip(spark, documents, tmp_path):
    strata = local_table(spark, [('["en"]', 200, 0, 1, 0.03)], quality.STRATA_SCHEMA)
    thresholds = quality.Thresholds({RATIOS[0]: 40}, ("lang",), strata)
    thresholds.save(f"{tmp_path}/thresholds")
    loaded = quality.Thresholds.load(spark, f"{tmp_path}/thresholds")
    assert_rows(loaded.cutoffs(), collect_rows(thresholds.cutoffs()))

    text = random_text(random.Random(0), 80)
    rows = [(1, text, "en"), (2, text + "#" * 20, "en"), (3, text + "#" * 20, "de")]
    filtered_df = quality.drop_low_quality(documents(rows, lang="string"), loaded)
    assert_rows(filtered_df, [rows[0], rows[2]])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_only_base_checks_apply_without_labels(documents, labels, rows):
    good_rows = [
        (doc_id, random_text(random.Random(0), 80)) for doc_id, _ in rows[-12:]
    ]
    docs = with_conflicting_columns(documents(rows + good_rows), "kept slack n_words")
    filtered_df = quality.drop_low_quality(
        docs, quality.calibrate_thresholds(docs, labels([]), ())
    )
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, [(*row, *["mine"] * 4) for row in good_rows])


def test_quality_verdicts_query_agrees_with_labels(spark):
    actual = collect_rows(queries.quality_verdicts(spark, sample_data_dir("sf0.1")))
    texts = sample_rows("documents", ["doc_id", "text"], "sf0.1")
    assert_rows(
        [row[:7] for row in actual],
        [(n, *expected_base_signals(text)) for n, text in texts],
    )
    true_labels = dict(sample_rows("labels", ["doc_id", "quality"], "sf0.1"))
    is_correct = [
        kept == true_labels[n]
        for n, *_, failed, kept, _ in actual
        if n in true_labels and not failed
    ]
    assert np.mean(is_correct) > 0.99 and not any(
        failed and kept for *_, failed, kept, _ in actual
    )
