import pyarrow.parquet as pq
import pytest

from tests.support import set_codegen


@pytest.fixture(scope="package", autouse=True)
def compiled_plans(spark):
    """Enable codegen as in production: columnar scans and generated code use different paths than interpreted plans."""
    set_codegen(spark, True)
    yield
    set_codegen(spark, False)


@pytest.fixture(scope="session")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(folder):
    """Map each document id in `folder` to its text."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def quality(folder):
    """Map each labelled document id in `folder` to its quality label."""
    table = pq.read_table(f"{folder}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
