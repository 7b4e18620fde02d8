"""Check that every query with an `_SQL` constant returns the same rows as that reference SQL."""

import importlib
import pkgutil

import pytest

from cohortkit import plans
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
    disable_broadcast_joins,
)

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(plans.__path__)
]
CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_generated_data(spark, tiny_folder, query, sql):
    result_df = query(spark, tiny_folder)
    plan = get_physical_plan(result_df)
    assert not any(
        slow_operator in plan
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        )
    )
    assert_same_rows(result_df, run_sql(tiny_folder, sql))


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_edge_cases_with_salted_joins_and_dst(
    spark, awkward_folder, query, sql
):
    with disable_broadcast_joins(spark), session_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        assert_same_rows(query(spark, awkward_folder), run_sql(awkward_folder, sql))
