"""Lag, lead and running sums within ordered groups, with handling for data skew.

A window function sends each group to one task. That is the cheapest plan for normal-sized groups,
so they use it. Groups with hot keys are range-partitioned by their sort order instead: each slice
is windowed independently and then adjusted using one summary row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import ScratchSpace, materialize

# A group with more rows than this is hot, and is split into slices of about this size.
HOT_GROUP_ROWS_SETTING = "spark.threadmart.hotGroupRows"
HOT_GROUP_ROWS = 200_000

# Each slice is a shuffle partition. Once this cap is reached, slices get larger instead.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class OrderedWindowSpec:
    """Window columns to compute for each group in ascending ``order``, which must have no ties.

    A column ``c`` in ``previous`` produces ``previous_c`` (lag) and one in ``following`` produces
    ``next_c`` (lead); both are null at the group boundary. One in ``sums``, which must have no nulls,
    produces ``running_c`` up to and including the current row and ``total_c`` over the whole group.
    One in ``final`` produces ``final_c``, its value in the group's last row.
    """

    order: Sequence[str]
    previous: Sequence[str] = ()
    following: Sequence[str] = ()
    sums: Sequence[str] = ()
    final: Sequence[str] = ()


Annotate = Callable[[DataFrame, OrderedWindowSpec], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, with the hot keys and slice count determined by ``of``."""

    rows: DataFrame
    keys: tuple[str, ...]
    hot_keys: DataFrame | None = None
    slices: int = 1

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "OrderedGroups":
        """Detect hot keys. ``df`` is evaluated more than once, so it should be little more than a scan."""
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(HOT_GROUP_ROWS)))
        hot_group_sizes = df.groupBy(*keys).count().filter(F.col("count") > threshold)
        hot_groups, metrics = ScratchSpace().keep_measured(
            hot_group_sizes, rows=F.sum("count")
        )
        if not metrics["rows"]:
            return cls(df, keys)
        num_slices = max(
            math.ceil(metrics["rows"] / threshold),
            spark.sparkContext.defaultParallelism,
        )
        return cls(df, keys, hot_groups.select(*keys), min(num_slices, MAX_SLICES))

    def annotate(self, spec: OrderedWindowSpec) -> DataFrame:
        """Add the window columns defined by ``spec``."""
        return self.apply(lambda df, annotate: annotate(df, spec))

    def apply(self, transform: Callable[[DataFrame, Annotate], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each group independently, to the normal and hot groups.

        Normal groups are shuffled only once, no matter how many times the transform annotates them.
        """
        if self.hot_keys is None:
            return transform(self.rows.repartition(*self.keys), self._whole)
        normal_df, hot_df = (
            lookup_join(self.rows, self.hot_keys, self.keys, how, match_nulls=True)
            for how in ("anti", "semi")
        )
        return transform(normal_df.repartition(*self.keys), self._whole).unionByName(
            transform(hot_df, self._in_slices)
        )

    def _whole(self, df: DataFrame, spec: OrderedWindowSpec) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*spec.order)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                f"previous_{name}": F.lag(name).over(group_window)
                for name in spec.previous
            }
            | {
                f"next_{name}": F.lead(name).over(group_window)
                for name in spec.following
            }
            | {
                f"running_{name}": F.sum(name).over(running_window)
                for name in spec.sums
            }
            | {f"total_{name}": F.sum(name).over(full_window) for name in spec.sums}
            | {f"final_{name}": F.last(name).over(full_window) for name in spec.final}
        )

    def _in_slices(self, df: DataFrame, spec: OrderedWindowSpec) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
        partitioned_df = df.repartitionByRange(self.slices, *self.keys, *spec.order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*spec.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        previous_row = F.coalesce(
            F.lag(_pack_columns(spec.previous)).over(slice_window), "_before"
        )
        next_row = F.coalesce(
            F.lead(_pack_columns(spec.following)).over(slice_window), "_after"
        )
        return lookup_join(
            sliced_df, self._carried(sliced_df, spec), slice_keys, match_nulls=True
        ).select(
            *df.columns,
            *[previous_row[name].alias(f"previous_{name}") for name in spec.previous],
            *[next_row[name].alias(f"next_{name}") for name in spec.following],
            *[
                (F.col(f"_earlier_{name}") + F.sum(name).over(running_window)).alias(
                    f"running_{name}"
                )
                for name in spec.sums
            ],
            *[f"total_{name}" for name in spec.sums],
            *[F.col("_final")[name].alias(f"final_{name}") for name in spec.final],
        )

    def _carried(self, sliced_df: DataFrame, spec: OrderedWindowSpec) -> DataFrame:
        """Compute cross-slice boundary values, running-sum offsets and totals, one row per hot key and slice."""
        sort_key = F.struct(*spec.order)
        summaries = sliced_df.groupBy(*self.keys, "_slice").agg(
            F.max_by(_pack_columns(spec.previous), sort_key).alias("_last"),
            F.min_by(_pack_columns(spec.following), sort_key).alias("_first"),
            F.max_by(_pack_columns(spec.final), sort_key).alias("_final"),
            *[F.sum(name).alias(name) for name in spec.sums],
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return summaries.select(
            *self.keys,
            "_slice",
            F.lag("_last").over(group_window).alias("_before"),
            F.lead("_first").over(group_window).alias("_after"),
            F.last("_final").over(full_window).alias("_final"),
            *[
                (F.sum(name).over(group_window) - F.col(name)).alias(f"_earlier_{name}")
                for name in spec.sums
            ],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in spec.sums
            ],
        )


def _pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a struct, so that a missing row (null struct) is distinct from null values."""
    return F.struct(F.lit(True).alias("_exists"), *names)
