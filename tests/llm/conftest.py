import pytest

TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: nulls, blanks, repeats, near copies, a long text and columns named like the operators' own."""
    long = " ".join(f"w{i % 997}x{i}" for i in range(20_000))
    rows = [(1, TEXT), (2, TEXT), (3, TEXT + " more"), (4, None), (5, ""), (6, " \t\n"), (7, long), (8, long + " end"),
            (9, "ab"), (10, "AB"), (11, "日本語 テスト ▁x  é"), (12, "All rights reserved. CC BY"), (13, "one two"), (13, "one two")]
    return spark.createDataFrame([(i, t, None if i == 3 else "s", "en", 0, "x", 1.5, 7) for i, t in rows],
                                 "doc_id long, text string, source string, lang string, component long, id string, score double, n_words int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id < 0")
