"""A job's output folder: Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place exposes a partial table if the job fails. Instead, every write goes
to a new folder, and a numbered release manifest, written last, lists the folders that make up each table:

    <output>/<table>/data-<random>/part-*.parquet
    <output>/<table>/data-<random>/key_range=<lowest key>/part-*.parquet
    <output>/_releases/00000007.json

The listed folders can be read as plain Parquet. A table that is updated by key has one folder per key range, and an
update rewrites only the affected ranges.

The manifest also holds the journal of completed work. Data and its journal entry are therefore committed
atomically, which makes restarts safe. An output folder supports one writer at a time.
Published folders are never deleted; `Warehouse.superseded` lists those that are no longer referenced.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from math import isqrt
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.errors import ConcurrentPublishError, Refusal, ValueTooWideError
from duebook.functions.rules import any_of
from duebook.operators.constraints import checksum, width_violation_exprs
from duebook.operators.mutations import (
    align_by_name,
    delete_by_key,
    union_all,
    update_by_key,
    upsert_by_key,
)
from duebook.operators.ranges import (
    HIGHEST,
    LOWEST,
    compute_split_points,
    build_pushdown_in_filter,
    with_range_lower_bound,
)
from duebook.operators.skew import (
    estimate_row_count,
    find_hot_keys,
    lookup_join,
    estimate_partition_count,
    with_salt,
)
from duebook.sources.files import Folder, TempFolder
from duebook.sources.named_tables import Database, ManagedView, quote_identifier
from duebook.sources.schemas import Table
from duebook.sources.scratch import materialize, materialize_if_large, new_scratch_path
from duebook.sources.tables import create_literal_df

KEY_RANGE_COLUMN = "key_range"

# Minimum target row count per key range. Above it, both the size and the number of ranges grow with the square
# root of the table's row count: 16,000 rows per range for a million rows, and 16 million for a trillion.
MIN_RANGE_ROWS_SETTING = "spark.duebook.leastRangeRows"
MIN_RANGE_ROWS = 8192
RANGE_ROWS_SQRT_FACTOR = 16

# Up to this many keys are pushed down to the Parquet reader as literals, so it reads one page per key.
MAX_LISTED_KEYS = 512
PAGE_ROWS = 1024

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Journal key that records which catalog database holds the tables' views.
CATALOG_VIEWS_KEY = "catalog/views"

Metrics = dict[str, Any]


@dataclass
class TableSegment:
    """One data folder of a table.

    `low` is the lower bound of its key range. `partitions` lists the values of `partition_by` whose
    subfolders are still current.
    """

    path: str
    rows: int
    low: int = LOWEST
    partition_by: str | None = None
    partitions: list[int | None] = field(default_factory=list)

    @classmethod
    def of(cls, entry: Mapping[str, Any]) -> TableSegment:
        """Build a segment from its entry in a release manifest."""
        if entry.get("merge_key"):
            raise Refusal(
                f"{entry['path']} holds changes that an older version left unmerged; use a new output folder"
            )
        return cls(
            **{name: value for name, value in entry.items() if name != "merge_key"}
        )


class Snapshot:
    """The tables and the journal as of one release."""

    def __init__(
        self, spark: SparkSession, folder: str, version: int, content: Mapping[str, Any]
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.journal: dict[str, Metrics] = dict(content.get("journal", {}))
        self._schemas: dict[str, dict] = dict(content.get("schemas", {}))
        self._widths: dict[str, dict[str, int]] = dict(content.get("widths", {}))
        self._parts = {
            name: list(map(TableSegment.of, entries))
            for name, entries in content.get("parts", {}).items()
        }

    @property
    def tables(self) -> dict[str, Table]:
        """The stored tables by name, with the schemas they were written with."""
        return {
            name: Table.of(name, StructType.fromJson(schema))
            for name, schema in list(self._schemas.items())
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts

    def row_bound(self, table: Table) -> int:
        """Return an upper bound on the row count without a scan. It is exact unless partitions have been replaced."""
        return sum(segment.rows for segment in self._parts.get(table.name, []))

    def locations(self, table: Table) -> list[str]:
        """Return the table's data folders, readable by any Parquet reader."""
        return [
            location
            for segment in self._parts.get(table.name, [])
            for location in self._locations(segment)
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return self._scan(table, self._parts.get(table.name, []))

    def seek(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose `range_key` is in `keys_df`, pruning key ranges and, for small key sets, pages."""
        if not self.has(table):
            return self.read(table)
        key = table.range_key
        distinct_keys_df = keys_df.select(table.range_key).dropna().distinct()
        key_values = sorted(
            value for (value,) in distinct_keys_df.limit(MAX_LISTED_KEYS + 1).collect()
        )
        if len(key_values) > MAX_LISTED_KEYS:
            candidates_df = self._scan(
                table, self._in_ranges(table, self._keys_per_range(table, keys_df))
            )
            return lookup_join(
                candidates_df, distinct_keys_df, key, "left_semi"
            ).select(*table.columns)
        lower_bounds = self._lows(table)
        matched_bounds = {
            lower_bounds[bisect_right(lower_bounds, value) - 1] for value in key_values
        }
        return self._scan(table, self._in_ranges(table, matched_bounds)).filter(
            build_pushdown_in_filter(key, key_values)
        )

    def as_sql(self, table: Table) -> str:
        """Build a Spark SQL query over the table's folders, for sessions that do not have this library."""
        root = Folder(self.spark, self.folder).qualified()

        def build_select(constants: Mapping[str, int | None], source: str) -> str:
            values = {
                name: "NULL" if value is None else value
                for name, value in constants.items()
            }
            columns = (
                f"CAST({values.get(name, quote_identifier(name))} AS {data_type.simpleString()}) AS {quote_identifier(name)}"
                for name, data_type in table.columns.items()
            )
            return f"SELECT {', '.join(columns)} {source}"

        def build_from_clause(*locations: str) -> str:
            relative_paths = ",".join(
                location.removeprefix(f"{self.folder}/") for location in locations
            )
            return "FROM parquet." + quote_identifier(f"{root}/{{{relative_paths}}}")

        segments = [
            segment for segment in self._parts.get(table.name, []) if segment.rows
        ]
        unpartitioned_paths = [
            self._root(segment) for segment in segments if not segment.partition_by
        ]
        branches = (
            [build_select({}, build_from_clause(*unpartitioned_paths))]
            if unpartitioned_paths
            else []
        )
        # The partition value is a literal in each UNION branch, so filtering on it prunes the other branches.
        for segment in segments:
            partition_paths = zip(segment.partitions, self._locations(segment))
            branches += [
                build_select({segment.partition_by: value}, build_from_clause(location))
                for value, location in partition_paths
            ]
        return " UNION ALL ".join(branches) or build_select(
            dict.fromkeys(table.columns), "WHERE false"
        )

    def _lows(self, table: Table) -> list[int]:
        return sorted(
            {LOWEST, *(segment.low for segment in self._parts.get(table.name, []))}
        )

    def _in_ranges(
        self, table: Table, lower_bounds: Iterable[int]
    ) -> list[TableSegment]:
        lower_bounds = set(lower_bounds)
        return [
            segment
            for segment in self._parts.get(table.name, [])
            if segment.low in lower_bounds
        ]

    def _keys_per_range(
        self, table: Table, keys_df: DataFrame, weight_column: str | None = None
    ) -> dict[int, int]:
        ranged_df = with_range_lower_bound(
            keys_df, table.range_key, self._lows(table), KEY_RANGE_COLUMN
        )
        return dict(
            ranged_df.groupBy(KEY_RANGE_COLUMN)
            .agg(F.sum(weight_column) if weight_column else F.count("*"))
            .collect()
        )

    def _scan(self, table: Table, segments: Sequence[TableSegment]) -> DataFrame:
        def read_parquet(paths: Sequence[str], **options: str) -> DataFrame:
            return (
                self.spark.read.schema(table.schema)
                .options(**options)
                .parquet(*paths)
                .select(*table.columns)
            )

        unpartitioned_paths = [
            self._root(segment) for segment in segments if not segment.partition_by
        ]
        dfs = [read_parquet(unpartitioned_paths)] if unpartitioned_paths else []
        dfs += [
            read_parquet(self._locations(segment), basePath=self._root(segment))
            for segment in segments
            if segment.partition_by
        ]
        return (
            union_all(dfs) if dfs else create_literal_df(self.spark, [], table.schema)
        )

    def _root(self, segment: TableSegment) -> str:
        return f"{self.folder}/{segment.path}"

    def _locations(self, segment: TableSegment) -> list[str]:
        values = (
            NULL_PARTITION if value is None else value for value in segment.partitions
        )
        return [
            f"{self._root(segment)}/{segment.partition_by}={value}" for value in values
        ] or [self._root(segment)]


class Release(Snapshot):
    """Staged changes, visible only through this object until they are published.

    Methods that return write metrics report the row count as `rows`, along with any requested `metric_exprs`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int, content: Mapping[str, Any]
    ):
        super().__init__(spark, folder, version, content)
        self.abandoned = False
        self._published = Snapshot(spark, folder, version - 1, content)
        self._written: dict[str, list[TempFolder]] = {}

    def replace(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: Mapping[str, Column] | None = None,
    ) -> Metrics:
        """Create the table, or overwrite its data and schema."""
        segment, metrics = self._write(table, df, metric_exprs)
        self._set(table, [segment])
        return metrics

    def reload(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: Mapping[str, Column] | None = None,
    ) -> Metrics:
        """Like `replace`, but keep an existing schema. Columns are matched by name, and unknown ones are rejected."""
        target_table = self.tables.get(table.name, table)
        return self.replace(target_table, align_by_name(df, target_table), metric_exprs)

    def append(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: Mapping[str, Column] | None = None,
    ) -> Metrics:
        """Append rows as a new segment."""
        existing_segments = self._extendable(table)
        if any(
            segment.low != LOWEST or segment.partition_by
            for segment in existing_segments
        ):
            raise ValueError(
                f"{table.name} is maintained by key or by partition, and cannot be appended to"
            )
        segment, metrics = self._write(table, df, metric_exprs)
        self._set(
            table, [*existing_segments, segment] if segment.rows else existing_segments
        )
        return metrics

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows into their key ranges, so the folder count grows with table size rather than with each call.

        The initial load is written as a single segment, which the next change splits into ranges.
        """
        if not self._extendable(table):
            self.replace(table, df)
            return
        table.require(df.schema)
        df = materialize(df.select(*table.columns), "additions")
        self.rewrite(table, df, df.union)

    def replace_ranges(
        self, table: Table, df: DataFrame, *, census: DataFrame | None = None
    ) -> Metrics:
        """Like `replace`, but range-partition the rows on `range_key` for later lookups and updates by key.

        The rows are first staged as a single segment to compute split points. A large `census`, which must contain
        every key at least as often as `df` does, avoids that extra write.
        """
        estimated_rows = (
            0 if census is None else estimate_row_count(census, table.range_key)
        )
        if estimated_rows > 2 * self._range_rows(estimated_rows):
            return {"rows": self._cut(table, df, census, estimated_rows)}
        metrics = self.replace(table, df)
        if metrics["rows"] > 2 * self._range_rows(metrics["rows"]):
            staging_folder = self._written[table.name][-1]
            staged_df = self.read(table)
            self._cut(table, staged_df, staged_df, metrics["rows"])
            staging_folder.remove()
        return metrics

    def refresh(self, table: Table, df: DataFrame) -> Metrics:
        """Like `replace_ranges`, but rewrite only the ranges whose contents changed.

        Ranges are compared by checksum, so only the rewritten rows, reported as `written`, are shuffled.
        """
        if not self.has(table):
            metrics = self.replace_ranges(table, df)
            return {**metrics, "written": metrics["rows"]}
        table.require(df.schema)
        key = table.range_key
        lower_bounds = self._lows(table)
        existing_df = self._scan(table, self._extendable(table))
        old_checksums, new_checksums = (
            _compute_partition_checksums(
                with_range_lower_bound(side_df, key, lower_bounds, KEY_RANGE_COLUMN),
                table,
                KEY_RANGE_COLUMN,
            )
            for side_df in (existing_df, df)
        )
        total_rows = sum(count for _, count, _ in new_checksums)
        range_sizes = {low: 0 for low, *_ in old_checksums - new_checksums} | {
            low: count for low, count, _ in new_checksums - old_checksums
        }
        if range_sizes:
            self._exchange_ranges(
                table,
                range_sizes,
                self._rows_in(df, key, lower_bounds, range_sizes),
                df,
                total_rows,
            )
        return {"rows": total_rows, "written": sum(range_sizes.values())}

    def merge(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> None:
        """Upsert by key: replace all existing rows for each key in `df`, and keep the rest."""
        if not self.has(table):
            self.replace_ranges(table, df)
            return
        df = materialize_if_large(df.select(*table.columns), "changes")
        self.rewrite(
            table,
            df,
            lambda existing_df: upsert_by_key(existing_df, df, key or table.key),
        )

    def update(
        self, table: Table, keys_df: DataFrame, assignments: Mapping[str, Column]
    ) -> None:
        """Apply `assignments` to the rows that match `keys_df` on all of its columns."""
        if table.range_key in assignments:
            raise ValueError(
                f"to change {table.range_key}, delete the rows and merge them in again"
            )
        self.rewrite(
            table,
            keys_df,
            lambda existing_df: update_by_key(
                existing_df, keys_df, keys_df.columns, assignments
            ),
        )

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df` on all of its columns."""
        self.rewrite(
            table,
            keys_df,
            lambda existing_df: delete_by_key(existing_df, keys_df, keys_df.columns),
        )

    def rewrite(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        gain: str | None = None,
    ) -> None:
        """Rewrite the ranges affected by `keys_df` by applying `transform` to their rows. Other files are untouched.

        `transform` may add rows only for those keys. A range that could exceed twice the target size is split.
        `gain` names a column of `keys_df` that sums, per key, to the net change in row count. Providing it avoids
        reading the new ranges back to count them.
        """
        segments = self._extendable(table)
        key = table.range_key
        range_sizes = self._keys_per_range(table, keys_df, gain)
        if not range_sizes:
            return
        total_rows = sum(segment.rows for segment in segments) + sum(
            range_sizes.values()
        )
        affected_segments = self._in_ranges(table, range_sizes)
        for segment in affected_segments:
            range_sizes[segment.low] += segment.rows
        existing_df = self._scan(table, affected_segments)
        census = existing_df.select(key).union(keys_df.select(key))
        self._exchange_ranges(
            table,
            range_sizes,
            transform(existing_df),
            census,
            total_rows,
            exact=gain is not None,
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        column: str,
        values: Iterable[int | None] | None = None,
    ) -> Metrics:
        """Write rows partitioned by a year-like column, overwriting the listed partitions or, by default, all.

        A listed partition with no incoming rows ends up empty. Other partitions keep their files.
        """
        existing_segments = [] if values is None else self._extendable(table)
        if any(segment.partition_by != column for segment in existing_segments):
            raise ValueError(f"{table.name} is not split by {column}")
        metric_exprs = {
            "partitions": F.sort_array(F.collect_set(column)),
            "placed": F.count(column),
        }
        segment, metrics = self._write(table, df, metric_exprs, partition_by=column)
        segment.partition_by = column
        segment.partitions = [
            *metrics["partitions"],
            *([None] if metrics["placed"] < segment.rows else []),
        ]
        replaced_values = set(segment.partitions if values is None else values)
        if not replaced_values.issuperset(segment.partitions):
            raise ValueError(
                f"{table.name}: some rows lie outside the {column} partitions being replaced"
            )
        for old_segment in existing_segments:
            old_segment.partitions = [
                value
                for value in old_segment.partitions
                if value not in replaced_values
            ]
        self._set(
            table,
            [
                candidate
                for candidate in [*existing_segments, segment]
                if candidate.partitions
            ],
        )
        return {"rows": segment.rows, "partitions": segment.partitions}

    def refresh_partitions(self, table: Table, df: DataFrame, column: str) -> Metrics:
        """Like `replace_partitions` for all values, but rewrite only the partitions whose contents changed.

        Partitions are compared by checksum. Added, modified and removed partitions are reported as `changed`.
        """
        if not self._extendable(table):
            metrics = self.replace_partitions(table, df, column)
            return {**metrics, "changed": metrics["partitions"]}
        table.require(df.schema)
        old_checksums, new_checksums = (
            _compute_partition_checksums(side_df, table, column)
            for side_df in (self.read(table), df)
        )
        if changed := _sort_nulls_last(
            {value for value, *_ in old_checksums ^ new_checksums}
        ):
            is_changed = F.col(column).isin(changed) | (
                F.isnull(column) & F.lit(None in changed)
            )
            self.replace_partitions(table, df.filter(is_changed), column, changed)
        partitions = _sort_nulls_last(value for value, *_ in new_checksums)
        return {
            "rows": sum(count for _, count, _ in new_checksums),
            "partitions": partitions,
            "changed": changed,
        }

    def enforce_widths(self, table: Table) -> None:
        """Store the table's declared column widths as constraints. Later writes of wider values fail."""
        self._widths[table.name] = dict(table.widths)

    def record(self, entry: str, metrics: Metrics) -> None:
        """Record completed work in the journal."""
        self.journal[entry] = metrics

    def forget(self, entry: str) -> None:
        """Remove a journal entry if it exists."""
        self.journal.pop(entry, None)

    def revert(self, table: Table) -> None:
        """Roll one table back to its published state and delete its staged files."""
        self._revert(table.name)

    def abandon(self) -> None:
        """Abort the release and delete all of its staged files."""
        self.abandoned = True
        for name in list(self._written):
            self._revert(name)

    def to_json(self) -> str:
        """Serialize the release manifest to JSON."""
        segments = {
            name: [asdict(segment) for segment in segments]
            for name, segments in self._parts.items()
        }
        content = {
            "journal": self.journal,
            "parts": segments,
            "schemas": self._schemas,
            "widths": self._widths,
        }
        return json.dumps(content, indent=1)

    def _revert(self, name: str) -> None:
        for folder in self._written.pop(name, []):
            folder.remove()
        for entries, published in (
            (self._schemas, self._published._schemas),
            (self._parts, self._published._parts),
        ):
            entries.pop(name, None)
            if name in published:
                entries[name] = published[name]

    def _extendable(self, table: Table) -> list[TableSegment]:
        if self.has(table):
            existing_table = self.tables[table.name]
            existing_table.require(table.schema)
            table.require(existing_table.schema)
        return self._parts.get(table.name, [])

    def _set(self, table: Table, segments: list[TableSegment]) -> None:
        self._schemas[table.name] = table.schema.jsonValue()
        self._parts[table.name] = segments

    def _range_rows(self, table_rows: int) -> int:
        min_rows = int(self.spark.conf.get(MIN_RANGE_ROWS_SETTING, str(MIN_RANGE_ROWS)))
        return max(min_rows, RANGE_ROWS_SQRT_FACTOR * isqrt(table_rows))

    def _rows_in(
        self,
        df: DataFrame,
        key: str,
        lower_bounds: Sequence[int],
        selected_bounds: Collection[int],
    ) -> DataFrame:
        first = min(selected_bounds)
        last = max(selected_bounds)
        # Literal bounds are pushed down to the Parquet reader, which skips files outside them.
        bounds_filter = F.isnull(key) | F.col(key).between(
            first, next((low - 1 for low in lower_bounds if low > last), HIGHEST)
        )
        selected_ranges_df = F.broadcast(
            create_literal_df(
                self.spark, zip(selected_bounds), f"{KEY_RANGE_COLUMN} long"
            )
        )
        return (
            with_range_lower_bound(
                df.filter(bounds_filter), key, lower_bounds, KEY_RANGE_COLUMN
            )
            .join(selected_ranges_df, KEY_RANGE_COLUMN)
            .drop(KEY_RANGE_COLUMN)
        )

    def _cut(
        self, table: Table, df: DataFrame, census: DataFrame, estimated_rows: int
    ) -> int:
        """Overwrite the table with `df`, range-partitioned by the key distribution of `census`. Return the row count."""
        lower_bounds = {
            LOWEST,
            *compute_split_points(
                census, table.range_key, self._range_rows(estimated_rows)
            ),
        }
        segments = self._write_ranges(
            table, df, lower_bounds, census, estimated_rows, known={}
        )
        self._set(table, segments)
        return sum(segment.rows for segment in segments)

    def _exchange_ranges(
        self,
        table: Table,
        range_sizes: Mapping[int, int],
        df: DataFrame,
        census: DataFrame,
        table_rows: int,
        exact: bool = False,
    ) -> None:
        """Overwrite the ranges in `range_sizes` with `df`. The new sizes are upper bounds unless `exact` is set.

        Oversized ranges are split using the keys in `census`. Only those ranges are checked for hot keys, since any
        other fits in a single task.
        """
        key = table.range_key
        target_size = self._range_rows(table_rows)
        lower_bounds = set(range_sizes)
        oversized_df = None
        if oversized_bounds := [
            low for low, count in range_sizes.items() if count > 2 * target_size
        ]:
            oversized_df = self._rows_in(
                census, key, self._lows(table), oversized_bounds
            )
            lower_bounds.update(compute_split_points(oversized_df, key, target_size))
        unchanged_segments = [
            segment
            for segment in self._parts.get(table.name, [])
            if segment.low not in range_sizes
        ]
        known = {
            low: count
            for low, count in range_sizes.items()
            if exact and count <= 2 * target_size
        }
        new_segments = self._write_ranges(
            table, df, lower_bounds, oversized_df, sum(range_sizes.values()), known
        )
        self._set(
            table,
            sorted(unchanged_segments + new_segments, key=lambda segment: segment.low),
        )

    def _write_ranges(
        self,
        table: Table,
        df: DataFrame,
        lower_bounds: set[int],
        census: DataFrame | None,
        estimated_rows: int,
        known: Mapping[int, int],
    ) -> list[TableSegment]:
        """Write one folder per key range. Ranges without a row count in `known` are read back and counted."""
        if len(lower_bounds) == 1:
            segment, _ = self._write(table, df.hint("rebalance"))
            return (
                [TableSegment(segment.path, segment.rows, *lower_bounds)]
                if segment.rows
                else []
            )
        # Both shuffle strategies write one file per range, but can spread a range with a hot key across tasks.
        key = table.range_key
        ranged_df = with_range_lower_bound(
            df, key, sorted(lower_bounds), KEY_RANGE_COLUMN
        )
        if num_partitions := estimate_partition_count(df, estimated_rows):
            hot_keys = [] if census is None else find_hot_keys(census, key)
            ranged_df = with_salt(ranged_df, key, hot_keys, num_partitions).repartition(
                num_partitions, KEY_RANGE_COLUMN, "_salt"
            )
        else:
            ranged_df = ranged_df.hint("rebalance", KEY_RANGE_COLUMN)
        parent_segment, _ = self._write(
            table, ranged_df.drop("_salt"), partition_by=KEY_RANGE_COLUMN
        )
        range_sizes = dict(known)
        if lower_bounds != set(known):
            written_df = self.spark.read.schema(
                table.schema.add(KEY_RANGE_COLUMN, "long")
            ).parquet(self._root(parent_segment))
            range_sizes.update(
                written_df.filter(~F.col(KEY_RANGE_COLUMN).isin(list(known)))
                .groupBy(KEY_RANGE_COLUMN)
                .count()
                .collect()
            )
        if known and sum(range_sizes.values()) != parent_segment.rows:
            raise ValueError(
                f"{table.name}: the gain does not account for the {parent_segment.rows} rows written"
            )
        return [
            TableSegment(
                f"{parent_segment.path}/{KEY_RANGE_COLUMN}={low}", row_count, low
            )
            for low, row_count in sorted(range_sizes.items())
            if row_count
        ]

    def _write(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: Mapping[str, Column] | None = None,
        partition_by: str | None = None,
    ) -> tuple[TableSegment, Metrics]:
        table.require(df.schema)
        target = TempFolder(self.spark, f"{self.folder}/{table.name}", "data")
        self._written.setdefault(table.name, []).append(target)
        violation_exprs = width_violation_exprs(table, self._widths.get(table.name, {}))
        observed_exprs = {"rows": F.count("*"), **(metric_exprs or {})}
        if violation_exprs:
            observed_exprs["oversized"] = F.array(
                *map(
                    F.count_if,
                    [any_of(violation_exprs.values()), *violation_exprs.values()],
                )
            )
        observation = Observation()
        partition_columns = [partition_by] if partition_by else []
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in observed_exprs.items())
        )
        df = df.select(*dict.fromkeys([*table.columns, *partition_columns]))
        df = (
            df.sortWithinPartitions(*partition_columns, table.sought_by)
            if table.sought_by
            else df
        )
        df.write.options(**_get_lookup_write_options(table)).parquet(
            target.path, partitionBy=partition_by
        )
        metrics = observation.get
        oversized_count, *counts_by_column = metrics.pop("oversized", [0])
        if oversized_count:
            raise ValueTooWideError(
                table.name,
                [
                    name
                    for name, count in zip(violation_exprs, counts_by_column)
                    if count
                ],
                oversized_count,
            )
        return TableSegment(f"{table.name}/{target.name}", metrics["rows"]), metrics


class Warehouse:
    """A versioned output folder. If no folder is given, results go to session-scoped scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        self._releases = Folder(spark, f"{self.folder}/_releases")

    @property
    def version(self) -> int:
        """The latest release version, or 0 if nothing has been published.

        Versions are contiguous, so an exponential search finds it in a few probes, even for a long-running stream.
        """

        def is_missing(version: int) -> bool:
            return not self._releases.exists(_format_release_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @property
    def journal(self) -> dict[str, Metrics]:
        """The metrics of all completed work, keyed by journal entry name."""
        return self.snapshot().journal

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest release."""
        version = self.version if version is None else version
        return Snapshot(self.spark, self.folder, version, self._content(version))

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot. Later releases do not affect the returned DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and publish them on exit, unless the block raises or abandons the release."""
        version = self.version
        release = Release(self.spark, self.folder, version + 1, self._content(version))
        try:
            yield release
            views = {} if release.abandoned else self._views(release)
        except Exception:
            release.abandon()
            raise
        if not release.abandoned:
            self._publish(release)
        for view, query in views.items():
            view.define(query)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own release and return the published rows."""
        with self.release() as release:
            release.replace(table, df)
        return release.read(table)

    def reload(self, table: Table, df: DataFrame) -> DataFrame:
        """Like `publish`, but keep an existing schema. Columns are matched by name, and unknown ones are rejected."""
        with self.release() as release:
            release.reload(table, df)
        return release.read(release.tables[table.name])

    def expose(self, database: str) -> None:
        """Register each table as a view of the same name in a catalog database. Later releases update the views.

        No data is copied. Views are replaced after the release is published, so a job that fails in between leaves them
        stale until the next release. A name already used by another catalog object is rejected.
        """
        with self.release() as release:
            release.record(CATALOG_VIEWS_KEY, {"database": database})

    def superseded(self, keep: int = 1) -> list[str]:
        """List the data folders not referenced by the latest `keep` releases, for manual cleanup.

        Call this only while no job is writing, because staged folders also appear unreferenced.
        """
        if keep < 1:
            raise ValueError("the latest release is always kept")
        latest = self.version
        retained_snapshots = [
            self.snapshot(version)
            for version in range(max(latest - keep, 0) + 1, latest + 1)
        ]
        referenced_paths = {
            path
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
            for path in snapshot.locations(table)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

        def list_subfolders(parent: str, substring: str) -> list[str]:
            return [
                f"{parent}/{name}"
                for name in Folder(self.spark, parent).names()
                if substring in name
            ]

        data_paths = (
            path
            for name in self.snapshot(latest).tables
            for path in list_subfolders(f"{self.folder}/{name}", "data-")
        )
        candidates = (
            candidate
            for path in data_paths
            for candidate in (
                list_subfolders(path, "=") if path in referenced_parents else [path]
            )
        )
        return [
            candidate for candidate in candidates if candidate not in referenced_paths
        ]

    def _views(self, release: Release) -> dict[ManagedView, str]:
        """Return the query for each view to update after a release. View names are validated before publishing."""
        if CATALOG_VIEWS_KEY not in release.journal:
            return {}
        database = Database(
            self.spark,
            release.journal[CATALOG_VIEWS_KEY]["database"],
            f"{self.folder}/named",
        )
        return {
            database.view(name): release.as_sql(table)
            for name, table in release.tables.items()
        }

    def _publish(self, release: Release) -> None:
        try:
            self._releases.create_text(
                _format_release_filename(release.version), release.to_json()
            )
        except FileExistsError as exc:
            release.abandon()
            raise ConcurrentPublishError(
                f"release {release.version} of {self.folder} already exists"
            ) from exc

    def _content(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {}
        if not self._releases.exists(_format_release_filename(version)):
            raise Refusal(f"{self.folder} has no release {version}")
        return json.loads(self._releases.read_text(_format_release_filename(version)))


def _compute_partition_checksums(
    df: DataFrame, table: Table, group_column: str
) -> set[tuple[int | None, int, str]]:
    """Return the row count and checksum of each key range or partition."""
    return set(
        df.groupBy(group_column).agg(F.count("*"), checksum(table.columns)).collect()
    )


def _sort_nulls_last(values: Iterable[int | None]) -> list[int | None]:
    return sorted(values, key=lambda value: (value is None, value))


def _get_lookup_write_options(table: Table) -> dict[str, Any]:
    """Return Parquet options for a table with a lookup key: small pages and a Bloom filter to rule out absent keys."""
    if not table.sought_by:
        return {}
    return {
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{table.sought_by}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{table.sought_by}": 12,
        f"parquet.enable.dictionary#{table.sought_by}": False,
    }


def _format_release_filename(version: int) -> str:
    return f"{version:08d}.json"
