"""Incremental refresh of the daily aggregates with a look-back window.

A refresh reads the stored table's high-water mark, sets
``cutoff = mark - 48 hours`` (optionally floored to midnight), aggregates only
rows at or after the cutoff and upserts the result by ``report_date``.  An
empty table (null mark) gets a full build.

``replay_refreshes`` evaluates a whole sequence of such refreshes - one per
load - in one set-based job instead of a loop of jobs.  It relies on two
facts: the mark before the run at load ``L`` is the greatest event time loaded
before ``L`` (the stored mark only grows and every row above the cutoff is
re-read), and cutoffs never decrease.  So each date's final value comes from
the last run that produced it, which is found with a lookup of the date's
latest reachable event time against the run cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.casting import greatest_time, wall_clock

LOOKBACK_HOURS = 48


def cutoff_from_mark(mark: Column, hours: int = LOOKBACK_HOURS, align: str = "none") -> Column:
    """mark - hours; with align='day' floored to midnight of that date."""
    cut = mark - F.make_dt_interval(hours=F.lit(hours))
    if align == "day":
        cut = F.to_date(cut).cast("timestamp_ntz")
    elif align != "none":
        raise ValueError(f"align must be 'none' or 'day', not {align!r}")
    return cut


def high_water_mark(existing: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame with the greatest ``column`` of the stored table as ``mark``."""
    return existing.agg(F.max(column).alias("mark"))


def lookback_filter(
    rows: DataFrame,
    event_col: str,
    existing: DataFrame | None,
    mark_col: str,
    hours: int = LOOKBACK_HOURS,
    align: str = "none",
) -> tuple[DataFrame, bool]:
    """Rows at or after ``max(existing.mark_col) - hours`` (inclusive), and whether a cutoff applied.

    With no stored table or a null mark every row is kept (a full build).
    The stored mark is fetched once and used as a literal, so the filter can
    reach a stored event-time column's statistics.
    """
    if existing is None:
        return rows, False
    mark = greatest_time(existing, mark_col)
    if mark is None:
        return rows, False
    return rows.where(F.col(event_col) >= cutoff_from_mark(mark, hours, align)), True


def upsert_by_key(existing: DataFrame, delta: DataFrame, key: str = "report_date") -> DataFrame:
    """Replace stored rows whose key the delta produced, insert the others, delete none (null keys match)."""
    keys = delta.select(F.col(key).alias("_k")).distinct()
    kept = existing.join(keys, existing[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.unionByName(delta.select(*existing.columns))


def refresh(
    existing: DataFrame | None,
    rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    event_col: str,
    mark_col: str,
    hours: int = LOOKBACK_HOURS,
    align: str = "none",
    filtered_build: Callable[[Column], DataFrame] | None = None,
    merge: Callable[[DataFrame, DataFrame], DataFrame] = upsert_by_key,
) -> DataFrame:
    """One refresh: full build when there is no stored mark, else look-back build and upsert.

    ``build(rows)`` aggregates a set of rows.  Aggregates whose rows need
    context from the whole history (order positions, previous orders) pass
    ``filtered_build(cutoff)`` instead, which filters after that context is
    attached.  ``merge(existing, delta)`` puts stored and refreshed rows together.
    """
    if filtered_build is None:
        kept, applied = lookback_filter(rows, event_col, existing, mark_col, hours, align)
        return merge(existing, build(kept)) if applied else build(rows)
    mark = None if existing is None else greatest_time(existing, mark_col)
    if mark is None:
        return build(rows)
    return merge(existing, filtered_build(cutoff_from_mark(mark, hours, align)))


def load_runs(
    rows: DataFrame,
    event_col: str,
    load_col: str,
    hours: int = LOOKBACK_HOURS,
    align: str = "none",
    start_mark: Column | None = None,
    run_filter: Column | None = None,
) -> DataFrame:
    """One row per load (a refresh run): ``run_at``, ``mark`` before the run and its ``cutoff``.

    The mark before the run at load L is the greatest non-null event time of
    rows loaded before L (and ``start_mark``, a stored mark to start from);
    a null mark means the run is a full build (null cutoff).
    """
    per_load = rows.groupBy(F.col(load_col).alias("run_at")).agg(F.max(event_col).alias("_m"))
    # One row per load: a running max over the (small) table of loads.  Marks are
    # taken over every load before filtering runs, as earlier loads set the mark.
    before = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("_m").over(before)
    if start_mark is not None:
        mark = F.greatest(mark, start_mark)
    runs = per_load.select("run_at", mark.alias("mark"))
    if run_filter is not None:
        runs = runs.where(run_filter)
    return runs.select("run_at", "mark", cutoff_from_mark(F.col("mark"), hours, align).alias("cutoff"))


def replay_refreshes(
    rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    event_col: str,
    date_col: str,
    load_col: str,
    runs: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """The table after refreshing once per run in ``runs`` (ascending ``run_at``), set-based.

    ``rows`` are all rows received so far (older rows belong to runs already
    applied to ``existing``).  ``build`` must be a per-date aggregate of
    independent rows.  A row first seen by run L is missed for good when its
    event time is below L's cutoff.
    """
    # Two numbers about the (small) table of runs.
    stats = runs.agg(F.count(F.lit(1)).alias("n"), F.min("run_at").alias("first")).first()
    if stats["n"] == 0:
        return existing if existing is not None else build(rows.where(F.lit(False)))
    # Each row's first run: its own load, or the first run for rows loaded earlier.
    placed = rows.withColumn(
        "_run", F.greatest(F.col(load_col), wall_clock(stats["first"]))
    )
    r = runs.select(F.col("run_at").alias("_run"), F.col("cutoff").alias("_c0"))
    placed = placed.join(r, "_run", "inner")
    reached = placed.where(F.col("_c0").isNull() | (F.col(event_col) >= F.col("_c0")))

    # Per date, the latest event time that some run reached; null dates only in full builds.
    per_date = reached.where(F.col("_c0").isNull() | F.col(event_col).isNotNull()).groupBy(
        F.col(date_col).alias("_d")
    ).agg(F.max(event_col).alias("_t"))
    # The last run whose cutoff is at or below that time.  Cutoffs never decrease and full builds (null) come
    # first, so runs and dates are put in one order of time and the latest run is carried forward to each date.
    run = F.struct("run_at", "cutoff")
    points = runs.select(F.col("cutoff").alias("_t"), F.lit(0).alias("_kind"), run.alias("_r"), F.lit(None).cast("date").alias("_d"))
    points = points.union(per_date.select("_t", F.lit(1), F.lit(None).cast(points.schema["_r"].dataType), F.col("_d").cast("date")))
    # One row per run and per date.
    so_far = Window.orderBy(F.col("_t").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last = points.withColumn("_r", F.max("_r").over(so_far)).where("_kind = 1 and _r is not null")
    last = last.select("_d", F.col("_r.run_at").alias("_last"), F.col("_r.cutoff").alias("_c"))
    chosen = rows.join(last, rows[date_col].eqNullSafe(F.col("_d")), "inner").where(
        (F.col(load_col) <= F.col("_last"))
        & (F.col("_c").isNull() | (F.col(event_col) >= F.col("_c")))
    )
    delta = build(chosen.drop("_d", "_last", "_c"))
    if existing is None:
        return delta
    return upsert_by_key(existing, delta)
