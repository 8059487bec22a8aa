"""Sharding by minimax contiguous partitioning, using only DataFrame functions.

Groups of rows that must stay together are sorted, and each shard is a contiguous range of groups. A binary search
finds the smallest shard capacity at which greedy packing fits every group.

The search avoids collecting all group boundaries. It starts from evenly spaced ones and assumes it can split anywhere
between them. Where it relies on that assumption, it fetches finer boundaries and retries, until every split point is
an actual group boundary.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.llm.frames import (
    with_passthrough_columns,
    restore_columns,
    with_prefix_sums,
)
from duebook.operators.ordering import running_totals_by_range
from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize, materialize_and_measure

Result = TypeVar("Result")

# Maximum number of subintervals that an interval between known boundaries is split into per fetch.
FANOUT = 1024


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    fanout: int = FANOUT,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Rows with the same `group`, including null, share a shard. Groups are sorted by their minimum `order`, and rows
    within a group by their own; nulls sort last, and ties are broken by group. The split points minimize the largest
    shard's total `size` for that ordering, and shards are balanced within that limit. Some shards are empty if there
    are too few groups.

    A null or negative size counts as 0. Duplicate rows each get a slot. Other columns pass through unless they share a
    name with an output column. They are shuffled too, so drop unneeded wide columns and group by a digest instead of
    the full text. A group is never split, however large, and empty input returns no rows.
    """
    if num_shards < 1 or fanout < 2:
        raise ValueError("there must be at least one shard, and a fanout of at least 2")
    keyed = with_passthrough_columns(
        rows,
        group=F.struct(group.alias("key")),
        place=order,
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    keyed = materialize(keyed, "keyed")
    groups = keyed.groupBy("group").agg(
        F.min("place").alias("first"), F.sum("size").alias("size")
    )
    groups = with_prefix_sums(
        groups, ["first", "group"], {"ordinal": F.lit(1), "end": F.col("size")}
    )
    groups, stats = materialize_and_measure(
        groups.select("group", "ordinal", "end"),
        "groups",
        {"count": F.count("*"), "total": F.max("end")},
    )
    split_points = find_minimax_cuts(
        GroupBoundaries(groups, stats["count"], stats["total"] or 0, fanout), num_shards
    )
    assigned = lookup_join(
        keyed,
        groups.select(
            "group", "ordinal", _count_cuts_below(split_points, "end").alias("shard")
        ),
        "group",
    )
    numbered = running_totals_by_range(
        assigned, "shard", ["ordinal", "place"], {"number": F.lit(1)}
    )
    return restore_columns(
        numbered, rows, shard=F.col("shard"), slot=F.col("number") - 1
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class GroupBoundaries:
    """Group end offsets, fetched lazily from a DataFrame with `ordinal` and `end` columns."""

    def __init__(self, groups: DataFrame, count: int, total: int, fanout: int):
        self.total = total
        self._groups, self._fanout = groups, fanout
        self._ordinals = [0, count]
        self._offsets = [0, total]
        self._assumed: set[tuple[int, int]] = set()

    def floor(self, offset: int) -> int:
        """Return the last boundary at or before `offset`, or `offset` itself if that boundary has not been fetched."""
        if offset >= self.total:
            return self.total
        index = bisect_right(self._offsets, offset) - 1
        return offset if self._assume(index, offset) else self._offsets[index]

    def ceiling(self, offset: int) -> int:
        """Return the first boundary at or after `offset`, or `offset` itself if that boundary has not been fetched."""
        if offset <= 0:
            return 0
        index = bisect_left(self._offsets, offset)
        return offset if self._assume(index - 1, offset) else self._offsets[index]

    def forget_assumptions(self) -> None:
        """Clear the recorded assumptions. Call this when the current result does not depend on earlier lookups."""
        self._assumed.clear()

    def settle(self, search_fn: Callable[[], Result]) -> Result:
        """Rerun `search_fn`, fetching finer boundaries where it made assumptions, until it uses only known boundaries."""
        while True:
            self.forget_assumptions()
            result = search_fn()
            if not self._assumed:
                return result
            self._fetch()

    def _assume(self, index: int, offset: int) -> bool:
        low, high = self._ordinals[index : index + 2]
        is_unknown = (
            high - low > 1 and self._offsets[index] < offset < self._offsets[index + 1]
        )
        if is_unknown:
            self._assumed.add((low, high))
        return is_unknown

    def _fetch(self) -> None:
        """Subdivide the assumed intervals in one scan. Each is a cell of a grid whose step is a power of the fanout."""
        cells_by_step = defaultdict(list)
        for low, high in self._assumed:
            step = 1
            while step * self._fanout < high - low:
                step *= self._fanout
            cells_by_step[step].append(low // (step * self._fanout))
        predicates = (
            (F.col("ordinal") % step == 0)
            & integer_divide("ordinal", step * self._fanout).isin(cell_ids)
            for step, cell_ids in cells_by_step.items()
        )
        fetched = (
            self._groups.filter(reduce(or_, predicates))
            .select("ordinal", "end")
            .collect()
        )
        boundaries = sorted(
            {*zip(self._ordinals, self._offsets, strict=True), *map(tuple, fetched)}
        )
        self._ordinals, self._offsets = map(list, zip(*boundaries, strict=True))


def find_minimax_cuts(boundaries: GroupBoundaries, num_shards: int) -> list[int]:
    """Return the shard end offsets that minimize the size of the largest shard."""
    total = boundaries.total

    def is_feasible(capacity: int) -> bool:
        boundaries.forget_assumptions()
        offset = 0
        for _ in range(num_shards):
            offset = boundaries.floor(offset + capacity)
        return offset == total

    def find_min_capacity() -> int:
        # Assumptions can only make a capacity look feasible, so only those of the smallest feasible one need checking.
        capacity = bisect_left(range(total + 1), True, key=is_feasible)
        is_feasible(capacity)
        return capacity

    def find_balanced_split_points() -> list[int]:
        # Packing the shards in reverse gives a lower bound for each split point.
        lower_bounds = [total]
        for _ in range(num_shards - 1):
            lower_bounds.append(boundaries.ceiling(lower_bounds[-1] - capacity))
        split_points = [0]
        for remaining in range(num_shards, 0, -1):
            target = boundaries.ceiling(
                split_points[-1] - (split_points[-1] - total) // remaining
            )
            split_points.append(
                max(
                    lower_bounds[remaining - 1],
                    min(target, boundaries.floor(split_points[-1] + capacity)),
                )
            )
        return split_points[1:]

    capacity = boundaries.settle(find_min_capacity)
    return boundaries.settle(find_balanced_split_points)


def _count_cuts_below(split_points: list[int], offset_col: str) -> Column:
    """Count the split points below `offset_col` by binary search. `split_points` must be in ascending order."""
    split_array = F.lit(split_points)
    strides = [1 << power for power in reversed(range(len(split_points).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(split_array, acc + stride - 1) < F.col(offset_col), acc + stride
        ).otherwise(acc)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
