"""Resumable builds of the warehouse models, one dependency level at a time."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.joins import union_all
from matinee.plans.models import MODELS, Model
from matinee.session import run_concurrently
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope
from matinee.storage.warehouse import Warehouse


def resolve_dependencies(names: Iterable[str]) -> list[Model]:
    """Return the named models and their transitive dependencies in topological order."""
    selected = set(names)
    if unknown := selected - set(MODELS):
        raise ValueError(
            f"Unknown models {sorted(unknown)}; choose from {list(MODELS)}."
        )
    for model in reversed(MODELS.values()):
        if model.name in selected:
            selected.update(model.needs)
    return [model for model in MODELS.values() if model.name in selected]


def build(
    sources: Sources, warehouse: Warehouse, models: list[Model], build_id: str
) -> None:
    """Write the ``models`` still pending for this build. Models at the same level run concurrently.

    Each table is committed with ``build_id``. Rerunning with the same id, such as the date of a
    nightly build, resumes an interrupted build and skips completed models.
    """
    table_props = {
        name: warehouse.table(model.spec).properties() for name, model in MODELS.items()
    }
    completed = {
        name: props["attempt"]
        for name, props in table_props.items()
        if props.get("build_id") == build_id
    }
    properties = {
        "build_id": build_id,
        "attempt": max(completed.values(), default=0) + 1,
    }

    def write_model(model: Model) -> None:
        warehouse.table(model.spec).replace(
            model.compute(sources, *map(warehouse.read, model.needs)), properties
        )

    pending = [model for model in models if model.name not in completed]
    for level in sorted({model.level for model in pending}):
        run_concurrently(
            sources.spark,
            *(partial(write_model, model) for model in pending if model.level == level),
        )


def build_report(warehouse: Warehouse, models: list[Model]) -> DataFrame:
    """Return one row per ``model`` with its ``level``, the ``attempt`` that wrote it, and its ``row_count``."""
    return union_all(
        warehouse.read(model.name).agg(
            F.lit(model.name).alias("model"),
            F.lit(model.level).alias("level"),
            F.lit(warehouse.table(model.spec).properties()["attempt"]).alias("attempt"),
            F.count("*").alias("row_count"),
        )
        for model in models
    )


@in_scratch_scope
def build_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
    build_id: str | None = None,
) -> DataFrame:
    """Build all models, or one model and its dependencies. Reuse a ``build_id`` to resume an interrupted build."""
    warehouse = Warehouse(spark, warehouse_dir)
    models = resolve_dependencies([model] if model else MODELS)
    build(Sources.read(spark, source_dir), warehouse, models, build_id or uuid4().hex)
    return build_report(warehouse, models)


@in_scratch_scope
def build_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pause_after_level: int = 1,
) -> DataFrame:
    """Build all models in two attempts: the first stops after ``pause_after_level``, and the second resumes."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_id = uuid4().hex
    first_attempt_models = [
        model for model in MODELS.values() if model.level <= pause_after_level
    ]
    build(Sources.read(spark, source_dir), warehouse, first_attempt_models, build_id)
    return build_models(spark, source_dir, warehouse.path, build_id=build_id)
