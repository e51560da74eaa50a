"""Tests for the logistic models, using a NumPy reference and synthetic data with a known effect."""

import math
import random
from datetime import date, timedelta
from functools import partial
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from growth_metrics.models import churn, features, stability
from growth_metrics.models.fitting import ConvergenceError, FitSettings
from growth_metrics.models.logistic import AdoptionModel
from growth_metrics.plans.study import retention_study
from tests import brute_force
from tests.brute_force import CANCELLED
from tests.support import (
    assert_rows,
    customer,
    collect_single_row,
    sample_data_dir,
    read_table_rows,
    write_csv,
)
from tests.worked_example import CUSTOMERS, USAGE

TOLERANCE = 1e-4


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    subscribers = brute_force.subscribers(read_table_rows(folder, "customers_raw"))
    return brute_force.fit(subscribers, read_table_rows(folder, "usage_raw"))


def evaluate_model(model, rows):
    return len(rows), int(model.labels(rows).sum()), model.auc(rows)


def test_single_class_study_still_counts_adopters(spark, tmp_path):
    retained_customers = [row for row in CUSTOMERS if not row[CANCELLED]]
    study = retention_study(
        spark,
        write_csv(tmp_path / "customers.csv", "header", retained_customers),
        write_csv(
            tmp_path / "usage.csv", "customerid,action_type_id,total_usage", USAGE
        ),
    )
    assert (study.subscribers, study.churned, study.not_churned) == (5, 0, 5)
    assert study.actions_observed == [1, 2, 3]
    nulls = [None] * 3
    assert_rows(
        study.findings, [(1, 0, 3, *nulls), (2, 0, 0, *nulls), (3, 0, 2, *nulls)]
    )


def test_constant_features_have_zero_coefficients(table):
    rows = [customer(n, subscribed="2025-01-02") for n in range(1, 5)]
    rows += [
        customer(n, subscribed="2025-01-02", cancelled="2025-02-01") for n in (5, 6, 7)
    ]
    usage = [(n, 1, 1) for n in range(1, 8)] + [
        (1, 2, 0),
        (1, 3, 1),
        (2, 3, 1),
        (5, 3, 1),
    ]
    labelled_df = features.churn_rows(
        table("customers_raw", rows), table("usage_raw", usage)
    )
    model = churn.fit_churn_model(
        labelled_df, settings=FitSettings(inverse_penalty=0.3)
    )

    reference_model = brute_force.fit(rows, usage, inverse_penalty=0.3)
    assert model.coefficients == pytest.approx(
        reference_model.coefficients, abs=TOLERANCE
    )
    assert {name for name, c in model.coefficients.items() if c} == {
        "action_adopt_3",
        "intercept",
    }


def test_fit_raises_on_non_convergence(customers_raw, usage_raw):
    labelled_df = features.churn_rows(customers_raw, usage_raw)
    with pytest.raises(ConvergenceError):
        churn.fit_churn_model(labelled_df, settings=FitSettings(max_iterations=1))


def test_standardize_handles_high_cardinality_channels(table):
    rows = [
        customer(n, channel=f"c{n}", subscribed="2025-01-02") for n in range(100_005)
    ]
    usage = [(n, 1, 1) for n in range(0, 100_005, 5)]
    labelled_df = features.churn_rows(
        table("customers_raw", rows), table("usage_raw", usage)
    )
    assert_rows(
        features.standardize(labelled_df)
        .groupBy("feature", "raw_value", "z_score")
        .count(),
        [
            ("action_adopt_1", 1, 2.0, 20_001),
            ("action_adopt_1", 0, -0.5, 80_004),
            ("tenure_days_since_signup", 465, 0.0, 100_005),
        ],
    )


def test_model_save_load_round_trip(spark, tmp_path, customers_raw, usage_raw):
    snapshot = date(2024, 6, 1)
    model = churn.fit_churn_model(
        features.churn_rows(customers_raw, usage_raw, snapshot), snapshot
    )
    model.save(spark, str(tmp_path / "model"))
    assert AdoptionModel.load(spark, str(tmp_path / "model")) == model


def test_unseen_channel_is_one_hot_encoded_as_all_zeros(table):
    def make_customers(*channels):
        return table(
            "customers_raw", [customer(1, channel=channel) for channel in channels]
        )

    categories = features.channel_categories(make_customers("ppc", "PPC", "Seo", "PPC"))
    encoded_df = features.one_hot_channel(
        make_customers("PPC", "ppc", "Radio"), categories
    )
    assert_rows(
        encoded_df.select("channel", "channel_indicators"),
        [("PPC", [1, 0, 0]), ("ppc", [0, 0, 1]), ("Radio", [0, 0, 0])],
    )


@pytest.fixture(scope="module")
def planted(table):
    """Build synthetic data where action 1 cuts churn from 60% to 15% and action 2 has no effect."""
    rng = random.Random(3)
    customers, usage = [], []
    for customerid in range(1200):
        signup = date(2025, 6, 1) + timedelta(rng.randrange(270))
        is_adopter = rng.random() < 0.5
        cancelled = signup if rng.random() < (0.15 if is_adopter else 0.6) else None
        customers.append(
            (customerid, signup, rng.choice(["PPC", "SEO"]), signup, cancelled)
        )
        usage += [(customerid, 1, int(is_adopter)), (customerid, 2, rng.randrange(2))]
    return features.churn_rows(
        table("customers_raw", customers), table("usage_raw", usage)
    )


def test_known_effect_predicts_churn_on_holdout_set(planted):
    assert (
        collect_single_row(churn.holdout_quality(planted).filter("split = 'test'"))[
            "auc"
        ]
        > 0.68
    )


def test_bootstrap_distinguishes_signal_from_noise(planted):
    signal, noise = stability.odds_ratio_stability(planted, resamples=24).collect()
    assert (signal.action_type_id, signal.resamples, signal.worst_rank) == (1, 24, 1)
    assert signal.share_below_one == signal.share_same_rank == 1
    assert (
        signal.odds_ratio_low
        < signal.adjusted_or_churn_proxy
        < signal.odds_ratio_high
        < 0.5
    )
    assert noise.odds_ratio_low < 1 < noise.odds_ratio_high
    # The theoretical standard error of a standardized feature's coefficient is
    # 1 / sqrt(n * p * (1 - p)), about 0.07.
    assert 0.04 < noise.log_odds_standard_error < 0.1


def test_bootstrap_standard_error_matches_reference_fits_on_same_resamples(table, odd):
    inputs = table("customers_raw", odd["customers_raw"]), table(
        "usage_raw", odd["usage_raw"]
    )
    labelled_df = features.churn_rows(*inputs)
    profiles = features.filter_trainable(
        stability.resampled_profiles(labelled_df, resamples=3)
    ).collect()
    usage = [
        (n, action, 1)
        for n, profile in enumerate(profiles)
        for action in profile.adopted
    ]

    def build_resample(resample_id):
        rows = []
        for n, profile in enumerate(profiles):
            signup = brute_force.SNAPSHOT - timedelta(profile.tenure_days_since_signup)
            row = (
                n,
                signup,
                profile.channel,
                signup,
                signup if profile.label else None,
            )
            rows += [row] * profile[f"rows_{resample_id}"]
        return rows

    full_model = brute_force.fit(
        brute_force.subscribers(odd["customers_raw"]), odd["usage_raw"]
    )
    refits = [
        brute_force.fit(build_resample(n), usage, scaled_like=build_resample(0))
        for n in (1, 2, 3)
    ]
    expected = [
        (
            action,
            ratio,
            stdev(math.log(fit.odds_ratios.get(action, 1)) for fit in refits),
        )
        for action, ratio in full_model.odds_ratios.items()
    ]
    stability_df = stability.odds_ratio_stability(labelled_df, resamples=3)
    actual_df = stability_df.select(
        "action_type_id", churn.CHURN_ODDS, "log_odds_standard_error"
    )
    assert_rows(actual_df, expected, tolerance=0.02)


def test_resamples_have_poisson_size_variance_and_are_partition_independent(planted):
    profiles_df = stability.resampled_profiles(planted, resamples=30)
    assert_rows(
        stability.resampled_profiles(planted.repartition(5), resamples=30), profiles_df
    )
    sizes = profiles_df.agg(*(F.sum(f"rows_{n}") for n in range(1, 31))).first()
    size_stddev = math.sqrt(sum((size - 1200) ** 2 for size in sizes) / 30)
    assert 0.6 < size_stddev / math.sqrt(1200) < 1.4


def test_bootstrap_returns_no_rows_for_empty_input(planted):
    assert stability.odds_ratio_stability(planted.limit(0), resamples=2).isEmpty()
