"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return ``P(X <= errors)`` for ``X ~ Binomial(trials, rate)``, where ``0 < rate < 1``."""
    if errors >= trials:
        return 1.0
    if errors > trials * rate:
        return 1 - binomial_cdf(trials - errors - 1, trials, 1 - rate)
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(errors + 1)
        - math.lgamma(trials - errors + 1)
    )
    pmf = math.exp(
        log_comb + errors * math.log(rate) + (trials - errors) * math.log1p(-rate)
    )
    # Terms decay away from the mean, so the truncated ones are negligible at double precision.
    counts = np.arange(errors, max(errors - 40 * math.isqrt(errors) - 40, 0), -1)
    term_ratios = counts / (trials - counts + 1) * (1 - rate) / rate
    return pmf * (1 + float(np.cumprod(term_ratios).sum()))


def clopper_pearson_upper_bound(errors: int, trials: int, significance: float) -> float:
    """Compute the one-sided Clopper-Pearson upper bound on the error rate by bisection."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        if binomial_cdf(errors, trials, mid) <= significance:
            high = mid
        else:
            low = mid
    return high
