import os

import pytest
from pyspark.sql import DataFrameWriter

from stormledger.llm import corpus


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def broadcasts(request, monkeypatch, settings):
    """Run a test twice: once with lookup tables within the broadcast limit, and once with them over it."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not request.param:
        monkeypatch.setattr(corpus, "MAX_LOOKUP_ROWS", 0)
    return request.param


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
