import random

import pytest


@pytest.fixture(autouse=True)
def small_shuffles(few_tasks):
    """Reduce shuffle partitions for every test in this directory, since the inputs are small."""


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)
