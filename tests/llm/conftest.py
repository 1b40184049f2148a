import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(small_lake, tmp_path_factory) -> str:
    """Return a directory of empty tables with the corpus schemas."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "pages", "benchmark"):
        schema = pq.read_schema(f"{small_lake}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)
