from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.tables import get_physical_plan


@pytest.fixture
def without_python(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Fail the test if the plan of any checkpointed DataFrame runs Python on the executors."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    yield
    assert plans and not re.search("EvalPython|InPandas|InArrow", "".join(plans))
