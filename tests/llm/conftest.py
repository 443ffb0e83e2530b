"""Small document tables for the corpus operators, odd rows included."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(*rows):
        filled = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(filled, SCHEMA)

    return build


def passage(start: int, count: int, stem: str = "word") -> str:
    """Invented text of ``count`` different words."""
    return " ".join(f"{stem}{i}" for i in range(start, start + count))
