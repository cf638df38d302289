"""Declarative data quality checks that run on any DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import union_all

WHOLE_ROW = "*"


class CheckFailed(Exception):
    """Raised when a table fails at least one data quality check."""


class Check(ABC):
    """Base class for checks on ``columns`` or whole rows. Checks with the same grouping share one aggregation."""

    name: str

    def __init__(self, *columns: str):
        self.columns = columns

    def grouping(self, df: DataFrame) -> tuple[str, ...]:
        """Return the grouping columns used to pre-aggregate row counts into ``_rows``."""
        return ()

    def prepare(self, row_counts: DataFrame) -> DataFrame:
        """Add any helper columns that :meth:`failures` needs, without changing the row count."""
        return row_counts

    @abstractmethod
    def failures(self, df: DataFrame) -> Column:
        """Return an aggregate expression that counts violations."""

    def applies_to(self, df: DataFrame) -> bool:
        return set(self.columns) <= set(df.columns)


class ColumnSet(Check):
    """Counts missing or unexpected columns, ignoring column order."""

    name = "column_set"

    def __init__(self, *expected: str):
        super().__init__()
        self.expected = set(expected)

    def failures(self, df: DataFrame) -> Column:
        return F.lit(len(self.expected ^ set(df.columns)))


class NotNull(Check):
    """Counts the rows with a null in any of the columns."""

    name = "not_null"

    def failures(self, df: DataFrame) -> Column:
        return F.sum(F.when(~_all_not_null(self.columns), F.col("_rows")))


class Unique(Check):
    """Counts the single or composite keys that occur more than once, ignoring keys that contain a null."""

    name = "unique"

    def grouping(self, df: DataFrame) -> tuple[str, ...]:
        return self.columns

    def failures(self, df: DataFrame) -> Column:
        return F.count_if(_all_not_null(self.columns) & (F.col("_rows") > 1))


class Relationship(Check):
    """Counts the rows whose non-null foreign key is missing from the same-named column in ``parent``."""

    name = "relationship"

    def __init__(self, column: str, parent: DataFrame):
        super().__init__(column)
        self._is_known = f"_known_{uuid4().hex}"
        self._known = (
            parent.select(column).distinct().withColumn(self._is_known, F.lit(True))
        )

    def grouping(self, df: DataFrame) -> tuple[str, ...]:
        return self.columns

    def prepare(self, row_counts: DataFrame) -> DataFrame:
        return row_counts.join(self._known, list(self.columns), "left")

    def failures(self, df: DataFrame) -> Column:
        return F.sum(
            F.when(
                _all_not_null(self.columns) & F.col(self._is_known).isNull(),
                F.col("_rows"),
            )
        )


class NoDuplicateRows(Check):
    """Counts duplicate rows, excluding the first occurrence of each. Nulls compare equal."""

    name = "repeated_rows"

    def grouping(self, df: DataFrame) -> tuple[str, ...]:
        return tuple(df.columns)

    def failures(self, df: DataFrame) -> Column:
        return F.sum(F.col("_rows") - 1)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, passed or failed: ``check_name``, ``column_name``, ``rows_checked``, ``failures``.

    A check on a missing column fails for every row and does not stop the other checks.
    """
    groupings = {
        check: check.grouping(df) if check.applies_to(df) else () for check in checks
    }
    checks_by_grouping: dict[tuple[str, ...], list[Check]] = {}
    for check, required_grouping in groupings.items():
        # A check that needs no grouping can share any aggregation that retains its columns.
        compatible = (
            grouping
            for grouping in groupings.values()
            if grouping and set(check.columns) <= set(grouping)
        )
        checks_by_grouping.setdefault(
            required_grouping or next(compatible, ()), []
        ).append(check)
    return union_all(
        _run_check_group(df, grouping, group_checks)
        for grouping, group_checks in checks_by_grouping.items()
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check], dataset_name: str) -> None:
    """Raise :class:`CheckFailed`, listing every failed check, unless ``df`` passes all checks."""
    if not checks:
        return
    violations = [
        f"{result.check_name}({result.column_name}) x {result.failures}"
        for result in run_checks(df, checks).collect()
        if result.failures
    ]
    if violations:
        raise CheckFailed(f"{dataset_name} failed its checks: {', '.join(violations)}")


def _run_check_group(
    df: DataFrame, grouping: tuple[str, ...], checks: Sequence[Check]
) -> DataFrame:
    row_counts = df.withColumn("_rows", F.lit(1))
    if grouping:
        row_counts = df.groupBy(*grouping).agg(F.count("*").alias("_rows"))
    result_structs = []
    for check in checks:
        failures = F.sum("_rows")
        if check.applies_to(df):
            row_counts = check.prepare(row_counts)
            failures = check.failures(df)
        result_structs.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(",".join(check.columns) or WHOLE_ROW).alias("column_name"),
                F.zeroifnull(F.sum("_rows")).alias("rows_checked"),
                F.zeroifnull(failures).cast("long").alias("failures"),
            )
        )
    return row_counts.agg(F.array(*result_structs).alias("findings")).select(
        F.inline("findings")
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, columns))
