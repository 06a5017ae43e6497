import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_BENCHMARK, EDGE_CASE_TEXTS, write_table


@pytest.fixture(scope="session")
def texts(sample_dir):
    """Return sample and edge-case texts keyed by document ID. Edge-case IDs are negative or very large."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    edge_cases = {
        (i + 1) * (-7 if i % 2 else 2**55): text
        for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    return dict(zip(sample["doc_id"], sample["text"])) | edge_cases


@pytest.fixture(scope="session")
def benchmark_items(sample_dir):
    sample = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict()
    return [*zip(sample["item_id"], sample["text"]), *EDGE_CASE_BENCHMARK]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, texts, benchmark_items):
    """Write the test documents and benchmark items to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    write_table(data_dir, "documents", texts.items())
    write_table(data_dir, "benchmark", benchmark_items)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "benchmark", "pages", "labels"):
        write_table(data_dir, table_name, [])
    return str(data_dir)
