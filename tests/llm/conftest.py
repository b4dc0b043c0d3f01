import random

import pytest

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ri", "tu") for b in ("la", "ne", "so") for c in ("m", "nd", "st", "x", "é")]


@pytest.fixture()
def prose():
    """Makes up a text of so many words for a test; equal seeds give equal texts."""

    def make(seed, n):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    return make


@pytest.fixture()
def table(spark):
    """Documents with extra columns, of which one is named like a result."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, source string, n_words int")

    return make
