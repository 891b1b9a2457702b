import pytest

from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(table, odd):
    return table(odd, DOCS_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(table):
    return table([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def odd_folder(table, odd_docs, tmp_path_factory) -> str:
    """Return a directory with edge-case documents and duplicate, conflicting and null labels."""
    tables_dir = tmp_path_factory.mktemp("odd")
    labels = [(doc_id, 1, 0) for doc_id in range(12, 30)]
    labels += [
        (12, 1, 0),
        (13, 0, 1),
        (30, None, None),
        (None, 1, 1),
        (999, 1, 1),
        (0, 0, 1),
    ]
    odd_docs.write.parquet(f"{tables_dir}/documents.parquet")
    table(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
