import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Return a corpus directory with edge-case documents, labels and benchmark items."""
    languages = ["aa", None, "bb"]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(*row, languages[i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)],
        labels=[
            (1, 1, 0),
            (4, None, 1),
            (5, 0, None),
            (5, 1, 0),
            (None, 1, 1),
            (10, 1, 0),
            (99,),
        ],
        benchmark=[
            (1, None),
            (2, ""),
            (10, "two words"),
            (9, generate_text(30, "shared id")),
            (9, "one"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["data_dir", "odd_corpus"])
def corpus(request):
    """Return each corpus directory used to check queries against a brute-force reference."""
    return request.getfixturevalue(request.param)
