import pyarrow.parquet as pq
import pytest

from spendscope.llm.tables import BROADCAST_THRESHOLD_KEY
from tests.support import settings


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """The sample documents as a list of dictionaries."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def shuffled_joins(spark, without_broadcasts):
    """Disable broadcasts to force shuffle joins for all side tables."""
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        yield


@pytest.fixture(params=["1000000", "32"], ids=["broadcast", "sifted"])
def either_join(spark, request):
    """Run with side tables broadcast, then with room to broadcast only a one-block Bloom filter."""
    with settings(spark, {BROADCAST_THRESHOLD_KEY: request.param}):
        yield
