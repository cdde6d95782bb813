"""Learned summaries on made-up traffic with a known structure."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from skytrace.operators.graph import connected_components


def test_components_that_do_not_settle_raise(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=1)
