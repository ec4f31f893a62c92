import pyarrow.parquet as pq
import pytest

from shelfsignal.llm.tables import SCHEMAS
from shelfsignal.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    """Documents at the smallest scale factor, sorted by doc_id."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """EDGE_CASE_DOCUMENTS, with extra columns whose names collide with the operators' internal columns."""
    colliding_columns = "key row size copies kept score fingerprint block start length ids names n_words anchors".split()
    docs_df = create_small_df(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in colliding_columns)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_small_df(spark, [], SCHEMAS["documents"])
