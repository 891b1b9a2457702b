"""Check that every exact query matches its reference SQL and has a scalable physical plan."""

import importlib
import re

import pytest

from tests.support import assert_matches_sql
from tonemill.plans.catalog import QUERIES


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql_and_has_scalable_plan(spark, tables, name, capsys):
    result_df = QUERIES[name](spark, tables)
    assert_matches_sql(result_df, get_reference_sql(name), tables)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
