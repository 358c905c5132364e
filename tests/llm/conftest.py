"""Shared data directory fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import unruly_rows, write_corpus

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id row run score size count copies target shard slot draw version _salt".split()
)


@pytest.fixture(scope="session")
def unruly_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unruly")
    labels = [(500, 1), (500, 1), (501, 1), (13, 1), (10, 0), (1, None), (None, 1)]
    write_corpus(data_dir, unruly_rows(), labels)
    table = pq.read_table(data_dir / "documents.parquet")
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table)))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
