"""Test that query plans apply pushdowns and avoid operators that scale poorly."""

import contextlib
import inspect
import io
import re
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from matinee.cli import JOBS
from matinee.definitions import PACKAGE_DIR
from matinee.reports.categories import category_top_films
from matinee.storage.scratch import materialize
from tests.compare import rows
from tests.routes import routes_for_large_tables

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
SQL_DEFINITION_NAMES = {path.stem for path in PACKAGE_DIR.rglob("*.sql")}

# Exclude global aggregates: they end in a single task, but it reads only one row from each upstream task.
SINGLE_PARTITION_PATTERN = r"SinglePartition.*\n(?!.*Aggregate\(keys?=\[\]).*"


def needs_only_raw_tables(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source_dir",
    ]


BATCH_JOBS = [name for name, job in JOBS_BY_NAME.items() if needs_only_raw_tables(job)]


def explain_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_date_filter_and_top_n_limit_are_pushed_down(spark, awkward_dir):
    plan = explain_plan(category_top_films(spark, awkward_dir), "formatted")
    assert "GreaterThanOrEqual(rental_date,2005-01-01T00:00)" in plan
    assert "ReadSchema: struct<inventory_id:bigint,rental_date:timestamp_ntz>" in plan
    assert "row_number(), 10, Partial" in plan


@pytest.fixture(scope="module")
def large_runs(request, spark, awkward_dir) -> dict[str, Future]:
    """Run each selected job on the large-table code paths, capturing its result and the plan of every write."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans[spark.sparkContext.getLocalProperty("job")].append(
            explain_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    def run_job(name: str):
        spark.sparkContext.setLocalProperty("job", name)
        return materialize(JOBS_BY_NAME[name](spark, awkward_dir)), "".join(plans[name])

    selected = [
        test for test in request.session.items if "large_runs" in test.fixturenames
    ]
    with routes_for_large_tables(
        spark
    ), pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        return {
            name: pool.submit(run_job, name)
            for name in {test.callspec.params["name"]: None for test in selected}
        }


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(large_runs, name):
    _, plans = large_runs[name].result()
    assert (
        re.findall(
            f"CartesianProduct|NestedLoopJoin|Python|{SINGLE_PARTITION_PATTERN}", plans
        )
        == []
    )
