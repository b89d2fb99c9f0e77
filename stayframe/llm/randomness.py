"""Statistical randomness tests for a token's symbols, implemented as Spark column expressions.

Each test takes the token as an array of indices into an alphabet of even ``size`` and returns the
p-value under the null hypothesis that the symbols are independent and uniformly distributed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    ceil,
    exp,
    floor,
    greatest,
    least,
    lit,
    pi,
    sequence,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

_EXPECTED_PER_CELL = 4


def uniformity(symbols: Column, size: Column) -> Column:
    """Run Pearson's chi-squared test. Short tokens pool adjacent symbols to avoid sparse bins."""
    num_bins = greatest(
        lit(2), least(size, floor(F.size(symbols) / _EXPECTED_PER_CELL))
    )
    edges = transform(
        sequence(lit(0), num_bins), lambda bin_idx: ceil(bin_idx * size / num_bins)
    )
    return _evaluate_once(
        edges, lambda bin_edges: chi_squared_uniformity(symbols, bin_edges)
    )


def chi_squared_uniformity(symbols: Column, edges: Column) -> Column:
    """Run the chi-squared test with the given bin ``edges``, from 0 to the alphabet size."""
    num_bins = F.size(edges) - 1

    def chi_squared_term(bin_idx: Column) -> Column:
        low, high = edges[bin_idx], edges[bin_idx + 1]
        observed = F.size(
            F.filter(symbols, lambda symbol: (symbol >= low) & (symbol < high))
        )
        expected = F.size(symbols) / edges[num_bins] * (high - low)
        return F.pow(observed - expected, 2) / expected

    statistic = _array_sum(transform(sequence(lit(0), num_bins - 1), chi_squared_term))
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (num_bins - 1))
    return _normal_upper_tail(
        (cbrt(statistic / (num_bins - 1)) - 1 + variance) / sqrt(variance)
    )


def runs(symbols: Column, size: Column) -> Column:
    """Apply the runs test: random symbols switch between alphabet halves with probability 0.5."""
    signs = transform(
        symbols, lambda symbol: when(2 * symbol < size, -1.0).otherwise(1.0)
    )
    return _serial_correlation_test(signs)


def serial_correlation(symbols: Column, size: Column) -> Column:
    """Test the symbol values for lag-1 autocorrelation."""
    mean = (size - 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return _serial_correlation_test(
        transform(symbols, lambda symbol: (symbol - mean) / stddev)
    )


def combine_p_values(*p_values: Column) -> Column:
    """Combine p-values using the Simes method, which allows for positive dependence."""
    sorted_p_values = sort_array(array(*p_values))
    return array_min(
        transform(sorted_p_values, lambda p, i: len(p_values) * p / (i + 1))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than at every reference."""
    return transform(array(value), func)[0]


def _serial_correlation_test(values: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation of standardized values.

    Under independence, the sum of the products of adjacent values is approximately normal.
    """
    num_pairs = F.size(values) - 1
    products = zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )
    return least(
        lit(1.0), 2 * _normal_upper_tail(F.abs(_array_sum(products)) / sqrt(num_pairs))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = sum(
            coef * F.pow(t, power) for power, coef in enumerate(_TAIL_TERMS, 1)
        )
        tail_prob = polynomial * exp(-z * z / 2) / sqrt(2 * pi())
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return _evaluate_once(z_score, approximate_tail)
