import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) with columns whose names the operators use too."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "extra", 1) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, part string, score int")
    return build
