import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans int"


@pytest.fixture
def documents(spark):
    """Make a documents table from texts or (doc_id, text, source) rows, with extra columns that operators use inside."""
    def make(rows):
        full = []
        for number, row in enumerate(rows):
            doc_id, text, source = row if isinstance(row, tuple) else (number, row, "a")
            full.append((doc_id, text, "en", source, None if text is None else len(text), "extra", 7))
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


@pytest.fixture
def prose():
    """Random words that are made up for the tests; the same seed gives the same text."""
    def make(seed, words=60, letters="abcdeimnorstüß"):
        chance = random.Random(seed)
        return " ".join("".join(chance.choices(letters, k=chance.randint(2, 9))) for _ in range(words))
    return make


@pytest.fixture
def awkward(prose):
    """Texts that every operator has to survive: missing, empty, blank, non-ASCII, repeated and very long ones."""
    return [None, "", " \t\n", "x", "Ünïcödé 漢字 \U0001F600", prose(1), prose(1), "a" * 5000, prose(2, 30_000), "\x00\x01 \x0b"]
