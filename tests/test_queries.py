"""Test every query with an exact result against its DuckDB reference SQL, on the sample and edge-case datasets."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from bankloom.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_reference_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling ``sql`` module, or None if there is none."""
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in DISALLOWED_OPERATORS if operator in plan]


def write_if_scalable(
    writer: DataFrameWriter, *arguments, write=DataFrameWriter.parquet, **options
) -> None:
    assert_scalable_plan(writer._df)
    write(writer, *arguments, **options)


def compare(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    assert_scalable_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle.

    The plan of every table they write is also checked, because a job's result is often just a scan of such a table.
    """
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_if_scalable)
        yield {
            (p["name"], p["data"]): pool.submit(
                compare, spark, p["name"], data_dirs[p["data"]]
            )
            for p in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
