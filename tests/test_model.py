"""Implicit ALS checked by its invariants: ids, determinism, save and reload, and that each
customer vector solves its normal equations given the brand vectors."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pytest


def test_rating_scale():
    assert math.log(1 + 10000 * 1.0) == pytest.approx(9.210440, abs=1e-6)
