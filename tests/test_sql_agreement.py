"""Check that every job with a reference SQL query matches its results and has a scalable physical plan."""

import re

import pytest

from tests.compare import assert_matches_sql
from tests.watch import watching
from viewtally.catalog import JOBS
from viewtally.sql import has_sql

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|collect_list|collect_set"
)
# This collect_set is bounded: it only holds the commits for one short interval of one partition.
ALLOWED_BOUNDED_OPERATORS = {"commit_lag": {"collect_set"}}


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    with watching(spark) as metrics:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)
    assert metrics.plans()
    assert set(
        re.findall(UNSCALABLE_OPERATOR_PATTERN, "".join(metrics.plans()))
    ) <= ALLOWED_BOUNDED_OPERATORS.get(name, set())
