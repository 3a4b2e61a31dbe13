"""Corpus fixtures for comparing each report with its reference implementation."""

from __future__ import annotations

import pytest

from tests.llm.making import edge_case_documents, read_table_rows, write_corpus


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, larger_dir) -> str:
    """The sample tables with edge-case rows added."""
    edge_cases = [
        (doc_id and doc_id * 100_000, text) for doc_id, text in edge_case_documents()
    ]
    urls = [
        None,
        "",
        "no scheme.net/",
        "HTTP://A.NET/En/",
        "x://net",
        "http://example.net?/en/",
        "a://b://c.net/#/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        documents=read_table_rows(larger_dir) + edge_cases,
        labels=read_table_rows(larger_dir, "labels")
        + [(None, 1, 1), (100_000, None, None), (-1, 0, 1)],
        pages=read_table_rows(larger_dir, "pages")
        + [(None, url, None) for url in urls * 2],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> str:
    """A corpus whose texts are all null, empty or whitespace-only."""
    blank_rows = [(1, None), (2, ""), (3, " \n"), (3, " \n"), (None, None)]
    return write_corpus(
        tmp_path_factory.mktemp("blank"),
        documents=blank_rows,
        pages=blank_rows,
        labels=[(1, 0, 1), (3, 1, 0)],
    )


@pytest.fixture(params=["mixed_corpus", "blank_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
