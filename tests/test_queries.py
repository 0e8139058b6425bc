"""Check each registered query against its reference SQL, row-by-row implementation or guaranteed error bounds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtrove.plans.registry import QUERIES
from tests.support.expectations import check
from tests.support.tables import LARGE_DATASET_CONF, settings

# The edge-case dataset also exercises the hot-key code paths, in a time zone where some of its timestamps fall in a DST gap.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "odd": {**LARGE_DATASET_CONF, "spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def checks(request, spark):
    """Yield a future for each selected query check on one dataset. They run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]

    def run_check(query_name):
        check(query_name, QUERIES[query_name](spark, data_dir), data_dir)

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]):
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            case["name"]: pool.submit(run_check, case["name"])
            for case in cases
            if case["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
