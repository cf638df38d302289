"""Shared fixtures: a session-scoped SparkSession and test input tables."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.session import build_session
from matinee.sources.tables import Sources
from matinee.storage.warehouse import Warehouse
from tests.routes import routes_for_large_tables, shuffled_joins
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # On tiny tables, code generation and memory allocation dominate the runtime.
            "spark.sql.codegen.wholeStage": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> dict[str, str]:
    """Return the sample data directories, keyed by scale."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(root / "sf0.001"),
        "small": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory taking tuples and a DDL schema. Uses Arrow to avoid starting Python workers."""

    def create_df(rows: list[tuple], schema_ddl: str):
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes rows as raw tables and returns their directory. Omitted tables are empty."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def sources(spark, tables):
    """Like ``tables``, but the factory loads the written tables as ``Sources``."""
    return lambda **rows: Sources.read(spark, tables(**rows))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    with shuffled_joins(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with routes_for_large_tables(spark):
        yield
