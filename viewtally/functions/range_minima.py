"""Compute, for each position in a block, the minimum value among the ranges that cover it."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def range_minima(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the minimum value of the half-open ranges covering each position.

    Uses a reverse sparse table: each range is covered by two power-of-two spans, whose values are pushed down
    to half-width spans until they reach single positions.
    """
    minima = np.full(size, np.iinfo(np.int64).max)
    lengths = ends - starts
    for width in 2 ** np.arange(size.bit_length())[::-1]:
        minima[width:] = np.minimum(minima[width:], minima[:-width])
        level_mask = lengths // width == 1
        for span_starts in (starts[level_mask], ends[level_mask] - width):
            np.minimum.at(minima, span_starts, values[level_mask])
    return minima
