"""Ranked search, benchmark passages and token alignment against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import re
from itertools import accumulate

import pytest
import sentencepiece

from marthouse.llm import ranked_search

#: Column names that the operators use inside.
CLASHING = "doc_id long, text string, id string, row string, words string, block long, score long, window string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ordered(found) -> list:
    return sorted(map(tuple, found), key=repr)


def test_no_accumulators_once_the_mark_is_out_of_reach():
    import numpy as np

    gains = {0: (np.array([0]), np.array([50])), 1: (np.array([0, 1, 2]), np.array([5, 9, 9]))}
    assert ranked_search.search_block([(0, 1), (1, 2)], gains, 3, 1, 0).tolist() == [60, 0, 0]
    assert ranked_search.search_block([(0, 1), (1, 2)], gains, 3, 2, 18).tolist() == [60, 18, 18]  # may still tie
