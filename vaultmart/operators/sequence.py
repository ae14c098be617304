"""Numbering rows within a group and finding each row's predecessor, safe for hot groups.

``row_number`` and ``lag`` over a window put a whole group into one task, which
is what most groups need: one shuffle, and nothing is stored.  Order streams are
skewed, though: one customer may own a large share of all rows, and exact copies
may pile up.  Groups above a size are therefore counted first, and their rows
take another way.  Exact copies become one row with a count, rows are cut into
slices of the order by bounds from a sample, each slice is numbered by itself,
and a small table of slices carries positions and last rows from one to the next.

Whatever decides a row's slice and place depends on the row's values alone, so a
task that is repeated after the loss of an executor gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a single task may number.
TASK_ROWS = 1_000_000
#: Most groups that are cut into slices, and most slices of all of them (more rows make larger slices): bounds of broadcast tables.
HOT_GROUPS, SLICES = 10_000, 2_000
#: Rows looked at for the bounds of slices, for each slice.
SAMPLED_PER_SLICE = 20
#: Copies of one row that are written together.
COPIES_AT_ONCE = 100_000


def _sort_fields(cols: Sequence[str]) -> list[Column]:
    """Struct fields that order like ``asc_nulls_last`` under Spark's struct ordering."""
    return [field for c in cols for field in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]


def _renamed(groups: Sequence[str]) -> list[Column]:
    return [F.col(g).alias(f"_g_{g}") for g in groups]


def _same(left: DataFrame, right: DataFrame, groups: Sequence[str]) -> list[Column]:
    """Equality of the groups, which have other names on the right; null equals null."""
    return [left[g].eqNullSafe(right[f"_g_{g}"]) for g in groups]


def hot_groups(df: DataFrame, groups: Sequence[str], task_rows: int) -> tuple[DataFrame | None, int]:
    """The groups with more rows than a task may number (None if there are none), and how many rows they have."""
    sizes = df.groupBy(*_renamed(groups)).agg(F.count(F.lit(1)).alias("_rows"))
    largest = sizes.orderBy(F.desc("_rows")).limit(HOT_GROUPS).where(F.col("_rows") > task_rows)
    found = largest.collect()  # at most HOT_GROUPS rows
    return (df.sparkSession.createDataFrame(found, sizes.schema) if found else None), sum(r["_rows"] for r in found)


def _distinct_rows_in_slices(df: DataFrame, hot: DataFrame, groups: list[str], order: list[str], slice_rows: int) -> DataFrame:
    """(groups, _place, _copies, _slice): each distinct row of hot groups, its place in the order, and its slice."""
    own = df.join(F.broadcast(hot), _same(df, hot, groups), "left_semi")
    own = own.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    place = F.struct(*_sort_fields(order), F.struct(*df.columns).alias("_row"))
    own = own.select(*groups, place.alias("_place"), "_copies")
    # Chosen by hash, in proportion to a group's rows.
    chosen = F.pmod(F.xxhash64("_place"), F.lit(max(1, slice_rows // SAMPLED_PER_SLICE))) == 0
    ranked = own.where(chosen).withColumn("_n", F.row_number().over(Window.partitionBy(*groups).orderBy("_place")))
    bounds = ranked.where(F.col("_n") % SAMPLED_PER_SLICE == 0).groupBy(*_renamed(groups)).agg(F.collect_list("_place").alias("_bounds"))
    sliced = own.join(F.broadcast(bounds), _same(own, bounds, groups), "left")
    behind = F.size(F.filter("_bounds", lambda bound: bound <= F.col("_place")))
    return sliced.select(*groups, "_place", "_copies", F.when(F.col("_bounds").isNull(), 0).otherwise(behind).alias("_slice"))


def _number_slices(df: DataFrame, hot: DataFrame, groups: list[str], order: list[str], previous: list[str], slice_rows: int) -> DataFrame:
    """The rows of hot groups with their number ``_seq`` and the row before them, ``_previous``."""
    own = _distinct_rows_in_slices(df, hot, groups, order, slice_rows)
    row = F.col("_place").getField("_row")
    own = own.withColumn("_carried", F.struct(F.lit(0).alias("_none"), *[row.getField(c).alias(c) for c in previous]))

    by_slice = Window.partitionBy(*groups).orderBy("_slice")  # a row for each slice
    slices = own.groupBy(*groups, "_slice").agg(F.sum("_copies").alias("_size"), F.max_by("_carried", "_place").alias("_last"))
    slices = slices.select(
        *_renamed(groups), F.col("_slice").alias("_s"), F.lag("_last").over(by_slice).alias("_before"),
        F.coalesce(F.sum("_size").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(*groups, "_slice").orderBy("_place")
    earlier = F.coalesce(F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = own.select("*", earlier.alias("_earlier"), F.lag("_carried").over(within).alias("_prior"))
    own = own.join(F.broadcast(slices), [*_same(own, slices, groups), own["_slice"] == slices["_s"]])

    # Many copies of a row are written by several tasks; all but the first follow one like themselves.
    step = F.lit(COPIES_AT_ONCE).cast("bigint")
    own = own.select(
        row.alias("_row"), "_copies", "_carried", F.coalesce("_prior", "_before").alias("_prior"), (F.col("_start") + F.col("_earlier")).alias("_earlier"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, step)).alias("_from"),
    ).repartition("_from", "_row")
    copies = F.sequence("_from", F.least(F.col("_from") + step, F.col("_copies")) - 1)
    return own.select("*", F.explode(copies).alias("_copy")).select(
        "_row.*", (F.col("_earlier") + F.col("_copy") + 1).alias("_seq"),
        F.when(F.col("_copy") == 0, F.col("_prior")).otherwise(F.col("_carried")).alias("_previous"),
    )


def ordered_sequence(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    previous_cols: Sequence[str] = (),
    seq_col: str = "seq",
    previous_prefix: str = "previous_",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``seq_col`` (1, 2, ... within each group, bigint) and the previous row's ``previous_cols``.

    Rows are ordered by ``order_cols``, each ascending with nulls last; null
    group values form a group of their own.  Rows equal in all order columns
    are interchangeable and numbered in an arbitrary but fixed order.  The
    previous values of a group's first row are null.  Groups with more than
    ``task_rows`` rows are spread over several tasks.
    """
    groups, order, previous = list(group_cols), list(order_cols), list(previous_cols)
    hot, hot_rows = hot_groups(df, groups, task_rows)
    rest = df if hot is None else df.join(F.broadcast(hot), _same(df, hot, groups), "left_anti")
    # Sorting by every column keeps rows apart that share the order columns, so repeated tasks agree.
    others = [c for c in df.columns if c not in groups and c not in order]
    window = Window.partitionBy(*groups).orderBy(*[F.col(c).asc_nulls_last() for c in order + others])
    numbered = rest.select(
        *df.columns, F.row_number().over(window).cast("bigint").alias(seq_col),
        *[F.lag(c).over(window).alias(f"{previous_prefix}{c}") for c in previous],
    )
    if hot is None:
        return numbered
    sliced = _number_slices(df, hot, groups, order, previous, max(task_rows, hot_rows // SLICES))
    return numbered.unionByName(sliced.select(
        *df.columns, F.col("_seq").cast("bigint").alias(seq_col),
        *[F.col("_previous").getField(c).alias(f"{previous_prefix}{c}") for c in previous],
    ))
