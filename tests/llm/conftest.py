import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_texts(tmp_path_factory) -> str:
    labels = [
        {"doc_id": 4, "quality": 1},
        {"doc_id": 4, "quality": 0},
        {"doc_id": 5},
        {},
    ]
    return corpora.write_corpus(
        tmp_path_factory.mktemp("texts"), corpora.edge_case_documents(), labels
    )


@pytest.fixture(params=["small_corpus", "odd_texts"])
def texts(request) -> str:
    return request.getfixturevalue(request.param)
