"""Small document tables with the odd rows that real collections hold. All texts are made up for the tests."""

import random

import pytest

WORDS = "river stone lamp Über café 東京 a of the under-way, market. 12 'tis end; Ends x|y #tag plum".split(" ")


def _prose(rng: random.Random, size: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", "\t", "  "]) for _ in range(size))


def make_documents() -> list[tuple]:
    """Rows (doc_id, text, source, key, size): repeated rows and ids, nulls, empty, tiny and long texts, shared passages."""
    rng = random.Random(7)
    shared = _prose(rng, 90)
    rows = [(n, _prose(rng, rng.choice([1, 2, 8, 40, 120])), f"s{n % 3}") for n in range(24)]
    rows += [(30 + n, _prose(rng, 30) + shared + _prose(rng, n), "s0") for n in range(4)]
    rows += [(40, rows[5][1], "s1"), (41, "", "s1"), (42, None, "s2"), (43, " \n\t ", None), (None, "no id here", "s0"), (44, "ab " * 400, "s0")]
    rows += [(45, _prose(rng, 6000), "s2"), rows[3], rows[3], (3, "another text with a known id", None), (46, shared, None)]
    return [(*row, "a column of the caller", None) for row in rows]


@pytest.fixture(scope="session")
def document_rows():
    return make_documents()


@pytest.fixture(scope="session")
def document_table(spark, document_rows):
    from feedbackforge.session import ship_package

    ship_package(spark)
    return spark.createDataFrame(document_rows, "doc_id long, text string, source string, key string, size int").repartition(3)


def ordered(rows) -> list[tuple]:
    """Rows as tuples in an order that also holds for nulls."""
    return sorted((tuple(row) for row in rows), key=repr)
