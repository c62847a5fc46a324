"""Hash-based random sampling that depends only on row values, so it is reproducible across runs."""

import math
from collections.abc import Sequence
from itertools import accumulate

from rowcast.functions.sqltext import lookup_by_interval

# At or above this mean, the series expansion is within about a thousandth of the true quantile.
_SERIES_MIN_MEAN = 10
# Smaller means use a CDF lookup table, truncated once the tail probability falls below this value.
_TAIL_PROBABILITY = 1e-9


def sample_poisson(mean: str, keys: Sequence[str], n_draws: int) -> str:
    """Build SQL for an array of independent Poisson samples. ``mean`` must be a positive integer.

    Each sample is the Poisson quantile of a hash of ``keys``. Small means use a lookup table;
    larger means use the Cornish-Fisher expansion of a standard normal sample.
    """
    u1, u2 = (_hash_to_uniform([*keys, "_draw_no", stream]) for stream in "01")
    normal = f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})"
    lookup_cases = " ".join(
        f"WHEN {mu} THEN {_poisson_quantile(mu)}" for mu in range(1, _SERIES_MIN_MEAN)
    )
    series = (
        f"{mean} + sqrt({mean}) * _x + (_x * _x + 2) * (1 / 6 - _x / 72 / sqrt({mean}))"
    )
    variate_fn = f"_draw_no -> if({mean} < {_SERIES_MIN_MEAN}, {u1}, {normal})"
    quantile_fn = (
        f"_x -> CASE {mean} {lookup_cases} ELSE greatest(floor({series}), 0) END"
    )
    return f"transform(transform(sequence(1, {n_draws}), {variate_fn}), {quantile_fn})"


def _hash_to_uniform(keys: Sequence[str]) -> str:
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D"


def _poisson_quantile(mean: int) -> str:
    pmf = (
        math.exp(-mean) * mean**k / math.factorial(k)
        for k in range(5 * _SERIES_MIN_MEAN)
    )
    cdf = [total for total in accumulate(pmf) if total < 1 - _TAIL_PROBABILITY]
    return lookup_by_interval("_x", cdf, range(len(cdf) + 1))
