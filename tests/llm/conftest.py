import pytest


@pytest.fixture
def docs(spark):
    """Made-up documents: a null, an empty and a blank text, repeated rows, a repeated and a null id, and extra columns."""
    base = [f"word{k} " * 3 + f"tail{k % 5}" for k in range(40)]
    long = " ".join(base)
    rows = [
        (1, long, "en", "a"), (2, long.upper(), "en", "a"), (3, long + " more", "en", "b"), (4, "Shared line here\nown line of four", "en", "b"),
        (5, "  shared LINE here\t\nshort\nshort", "de", None), (5, "another text with the id five", "de", None), (6, None, None, "a"), (7, "", "en", "c"),
        (8, " \n\t ", "en", "c"), (9, "one two", "en", "a"), (9, "one two", "en", "a"), (None, "no id but a shared line here", "en", "a"), (10, "x" * 50_000, "en", "a"),
    ]
    return spark.createDataFrame([(*r, 0, "n") for r in rows], "doc_id long, text string, lang string, source string, n_words int, id string")
