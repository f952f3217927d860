"""Skew-aware window functions for keys that may have too many rows for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import Materialized, materialize

HOT_KEY_ROWS_SETTING = "spark.tiffin.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 40


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a key across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `keys` and sorted ascending by `order`, which must be a total order within each key.

    A standard window sends all rows of a key to one task. Here that only applies to non-skewed keys (`ordinary`).
    Rows of hot keys are range-partitioned into slices (`sliced`). Each slice is windowed independently, then combined
    with one aggregate carried over from the preceding slices. The result does not depend on which keys are
    classified as hot.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Build a window over `df`. If `keys` is empty, all rows form one global window that is split into slices."""
        if not keys:
            return cls(keys, order, None, _slice(df, order))
        hot_keys = _find_hot_keys(df, keys)
        if not hot_keys.count:
            return cls(keys, order, df, None)
        skewed_df = lookup(df, hot_keys.rows, keys, "left_semi")
        return cls(
            keys,
            order,
            lookup(df, hot_keys.rows, keys, "left_anti"),
            _slice(skewed_df, [*keys, *order]),
        )

    @property
    def rows(self) -> DataFrame:
        dfs = (
            df.drop("_slice") for df in (self.ordinary, self.sliced) if df is not None
        )
        return reduce(DataFrame.unionByName, dfs)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareWindow:
        """Apply a row-wise transformation that filters rows or adds columns."""
        ordinary, sliced = (
            None if df is None else func(df) for df in (self.ordinary, self.sliced)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def where(self, condition: Column) -> SkewAwareWindow:
        return self.transform(lambda df: df.where(condition))

    def previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add column `name` with the last non-null `value` in the key's preceding rows."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._fold(name, value, _last_non_null, last_in_slice, F.coalesce)

    def following(self, name: str, value: Column) -> SkewAwareWindow:
        """Add column `name` with the first non-null `value` in the key's following rows."""
        first_in_slice = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._fold(
            name, value, _last_non_null, first_in_slice, F.coalesce, direction=F.desc
        )

    def earlier_max(self, name: str, value: Column) -> SkewAwareWindow:
        """Add column `name` with the maximum `value` in the key's preceding rows."""
        return self._fold(name, value, F.max, F.max(value), F.greatest)

    def running_total(self, name: str, value: Column) -> SkewAwareWindow:
        """Add column `name` with the per-key cumulative sum of the non-null `value`, including the current row."""
        return self._fold(
            name,
            value,
            F.sum,
            F.sum(value),
            lambda subtotal, carry: subtotal + F.zeroifnull(carry),
            Window.currentRow,
        )

    def _fold(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        slice_summary: Column,
        combine: Callable[[Column, Column], Column],
        frame_end: int = -1,
        direction: Callable[[str], Column] = F.asc,
    ) -> SkewAwareWindow:
        def build_window(
            partition_by: Sequence[str], order_by: Sequence[str], end: int
        ):
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, end)

        ordinary, sliced = self.ordinary, self.sliced
        if ordinary is not None:
            ordinary = ordinary.withColumn(
                name,
                aggregate(value).over(build_window(self.keys, self.order, frame_end)),
            )
        if sliced is not None:
            slice_keys = [*self.keys, "_slice"]
            summary_df = sliced.groupBy(*slice_keys).agg(
                slice_summary.alias("_summary")
            )
            prior_slices_agg = aggregate(F.col("_summary")).over(
                build_window(self.keys, ["_slice"], -1)
            )
            carry_df = summary_df.select(
                *slice_keys, prior_slices_agg.alias("_carried")
            ).where("_carried IS NOT NULL")
            within_slice_agg = aggregate(value).over(
                build_window(slice_keys, self.order, frame_end)
            )
            # Safe to broadcast: at most one key spans each slice boundary, so `carry_df` has fewer rows than slices.
            joined_df = sliced.join(F.broadcast(carry_df), slice_keys, "left")
            combined_df = joined_df.withColumn(
                name, combine(within_slice_agg, F.col("_carried"))
            )
            sliced = materialize(combined_df.drop("_carried")).rows
        return replace(self, ordinary=ordinary, sliced=sliced)


def as_of_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key where `since` <= `at`.

    `versions_df` must be unique on `keys` and `since`. Rows that precede every version get nulls. Both sides are
    unioned and the versions are forward-filled, which avoids the fan-out of a range join.
    """
    version_columns = [name for name in versions_df.columns if name not in keys]
    left_df = df.select(
        *keys,
        F.col(at).alias("_at"),
        # Tiebreaker: sorts a row after a version with the same timestamp and lets tied rows be split across slices.
        F.shiftrightunsigned(F.xxhash64(*df.columns), 1).alias("_tie"),
        F.struct(*df.columns).alias("_row"),
    )
    right_df = versions_df.select(
        *keys,
        F.col(since).alias("_at"),
        F.lit(-1).alias("_tie"),
        F.struct(*version_columns).alias("_version"),
    )
    window = SkewAwareWindow.of(
        left_df.unionByName(right_df, allowMissingColumns=True), keys, ["_at", "_tie"]
    )
    filled_df = window.previous("_in_force", F.col("_version")).rows
    return filled_df.where(F.col("_tie") >= 0).select("_row.*", "_in_force.*")


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Materialized:
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return materialize(
        counts_df.where(F.col("count") >= threshold * fraction).drop("count")
    )


def _slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    ).rows
