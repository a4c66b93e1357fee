"""Keep each query's best results inside one task."""

from __future__ import annotations

import numpy as np


def best_rows(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each query in ``found`` (rows: query, score, id), and their places from 0.

    Highest scores first, equal ones by id; the result is in that order, query by query.
    """
    found = found[:, np.lexsort([found[2], -found[1], found[0]])]
    nth = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, nth < k], nth[nth < k]
