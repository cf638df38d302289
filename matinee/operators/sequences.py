"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in one task. This module first range-partitions by the group and
sort keys, splitting a large group into consecutive slices. The window runs per slice, and a one-row
summary of each slice propagates counts and neighbouring values across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize

# Number of consecutive list entries that share one join key.
PAGE_SIZE = 32

# A partial aggregate over one slice, and the aggregate function that merges the partial results.
TotalSpec = tuple[Column, Callable[[str], Column]]


def with_sequence_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    following: str | None = None,
    totals: Mapping[str, TotalSpec] | None = None,
    highest: str | None = None,
) -> DataFrame:
    """Add ``sequence_number``, the 1-based row number within each group.

    ``order`` lists plain expressions, which sort ascending and must have no ties. If ``following``
    names a column, its value in the group's next row is added as ``next_<name>``. Each entry in
    ``totals`` adds a column with an aggregate over the whole group. If ``highest`` names a column,
    its running maximum within the group is added as ``highest_<name>``.
    """
    totals = totals or {}
    # Range boundaries may differ between evaluations, so materialize the slices before reading them twice.
    sliced = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*group)
    cross_slice_window = group_window.orderBy("_slice")

    slice_aggs = [
        F.count("*").alias("_rows"),
        *[partial.alias(name) for name, (partial, _) in totals.items()],
    ]
    window_columns = [
        (F.sum("_rows").over(cross_slice_window) - F.col("_rows")).alias(
            "_rows_before"
        ),
        *[
            combine(name).over(group_window).alias(name)
            for name, (_, combine) in totals.items()
        ],
    ]
    slice_row_number = F.row_number().over(slice_window)
    new_columns = {"sequence_number": F.col("_rows_before") + slice_row_number}
    if following:
        slice_aggs.append(F.min_by(following, F.struct(*order)).alias("_first"))
        window_columns.append(
            F.lead("_first").over(cross_slice_window).alias("_first_after")
        )
        next_in_slice = F.when(
            slice_row_number < F.col("_rows"), F.lead(following).over(slice_window)
        )
        new_columns[f"next_{following}"] = next_in_slice.otherwise(
            F.col("_first_after")
        )
    if highest:
        slice_aggs.append(F.max(highest).alias("_highest"))
        preceding_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        window_columns.append(
            F.max("_highest").over(preceding_window).alias("_highest_before")
        )
        new_columns[f"highest_{highest}"] = F.greatest(
            F.max(highest).over(slice_window), "_highest_before"
        )

    summaries = (
        sliced.groupBy(*group, "_slice")
        .agg(*slice_aggs)
        .select(*group, "_slice", "_rows", *window_columns)
    )
    numbered = sliced.join(summaries, [*group, "_slice"]).withColumns(new_columns)
    return numbered.drop(
        "_slice", "_rows", "_rows_before", "_first_after", "_highest_before"
    )


def join_list_heads(
    requests: DataFrame, lists: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``depth`` entries of the list with the same ``key``.

    ``lists`` comes from :func:`with_sequence_number` and ``requests`` has a ``depth`` column. The join key
    includes the page, so the cost of a request scales with its depth rather than the length of the list.
    """
    entries = _join_pages(requests, _with_page(lists), key)
    return entries.where(F.col("sequence_number") <= F.col("depth")).drop(
        "_page", "depth"
    )


def join_list_pages(
    requests: DataFrame, lists: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like :func:`join_list_heads`, but return one row per request and page, with all of that page's ``entries``."""
    entries = F.sort_array(
        F.collect_list(
            F.struct("sequence_number", *lists.drop("sequence_number", *key).columns)
        )
    )
    pages = _with_page(lists).groupBy(*key, "_page").agg(entries.alias("entries"))
    return _join_pages(requests, pages, key).drop("_page")


def _with_page(lists: DataFrame) -> DataFrame:
    return lists.withColumn(
        "_page", F.floor((F.col("sequence_number") - 1) / PAGE_SIZE)
    )


def _join_pages(
    requests: DataFrame, paged_lists: DataFrame, key: Sequence[str]
) -> DataFrame:
    pages = F.sequence(F.lit(0).cast("long"), F.floor((F.col("depth") - 1) / PAGE_SIZE))
    paged_requests = requests.withColumn("_page", F.explode(pages))
    return salted_join(
        paged_requests,
        paged_lists,
        [*key, "_page"],
        spread_by=F.struct(*requests.columns),
    )
