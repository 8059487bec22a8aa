"""Helpers for building small extracts and comparing results."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any, ClassVar
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.catalog import Job
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.session import build_session
from duebook.sources.files import Folder
from duebook.sources.schemas import PERCENT, SOURCE_TABLES, TIME, Table
from duebook.sources.warehouse import MIN_RANGE_ROWS_SETTING

Rows = Iterable[Sequence[Any]]


def start_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Generated code runs for milliseconds in tests, so the optimising JIT compiler would only waste CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_large_scale_session(
    spark: SparkSession, partitions: int = 3
) -> SparkSession:
    """Create a session that forces large-table code paths: no auto-broadcast and a hot key threshold of 12 rows.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    session.conf.set(MIN_RANGE_ROWS_SETTING, "1")
    return session


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[Job], Any]
) -> Iterator[dict[Job, Future]]:
    """Submit `run_job` for the `job` parameter of each selected test in the class, and yield the futures.

    Intended for class-scoped fixtures. On small tables, single-threaded query planning dominates the run time,
    so running the jobs concurrently is much faster.
    """
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[Job, Future]]:
    """Use `submit_selected_jobs` to run each job on a folder, check its plan and collect its rows."""

    def run_job(job: Job) -> pa.Table:
        result_df = job(spark, folder)
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    return submit_selected_jobs(request, run_job)


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def build_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows. Timestamps may be ISO strings, and trailing nulls may be omitted."""

    def coerce_value(value: Any, dtype: Any) -> Any:
        if dtype == TIME and isinstance(value, str):
            return at(value)
        return Decimal(str(value)) if dtype == PERCENT and value is not None else value

    records = [
        {
            name: coerce_value(value, dtype)
            for (name, dtype), value in zip(table.columns.items(), row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def append_extract_file(folder: Path | str, table: Table, rows: Rows) -> None:
    """Append the rows to a table's extract as a new Parquet part file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_extracts(
    folder: Path, rows_by_table: Mapping[str, Rows], files: int = 1
) -> str:
    """Write all source tables, each split round-robin across `files` files. Omitted tables are written empty."""
    assert set(rows_by_table) <= {table.name for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        table_rows = list(rows_by_table.get(table.name, []))
        for file_index in range(files):
            append_extract_file(folder, table, table_rows[file_index::files])
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's extracts registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_nulls_last(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def plan_of(frame: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(frame: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products, nested loop joins or unpartitioned windows."""
    plan = plan_of(frame)
    assert not re.findall(
        r"\w*(?:EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin)", plan
    )
    for exchange_id in re.findall(
        r"Window \(\d+\)\n(?:.* Sort \(\d+\)\n)?.* Exchange \((\d+)\)", plan
    ):
        assert not re.search(
            rf"\({exchange_id}\) Exchange\n.*\nArguments: SinglePartition", plan
        )


@contextmanager
def checking_written_plans() -> Iterator[None]:
    """Run `assert_scalable_plan` on every DataFrame written to Parquet within the block."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def read_exported_rows(output: str, table_name: str) -> list[dict]:
    """Read a table's rows in file name order, without Spark. The table must have been written only once."""
    files = sorted(Path(output, table_name).glob("*/*.parquet"))
    return [row for path in files for row in pq.read_table(path).to_pylist()]


class Stopped(Exception):
    """Raised to simulate a process crash."""


class FaultInjectingReleaseFolder(Folder):
    """Release folder that can simulate a crash in the job publishing to it. Used by all tests."""

    stops: ClassVar[dict[str, bool]] = {}

    def create_text(self, name: str, text: str) -> None:
        crash_after_publish = self.stops.get(str(Path(self.path).parent))
        if crash_after_publish is not False:
            super().create_text(name, text)
        if crash_after_publish is not None:
            raise Stopped


@contextmanager
def stopping(output: str, published: bool = False) -> Iterator[None]:
    """Simulate a crash once a job has written its next release's files, just before or just after publishing them."""
    FaultInjectingReleaseFolder.stops[output] = published
    try:
        yield
    finally:
        del FaultInjectingReleaseFolder.stops[output]


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that column names, column types and rows (including duplicates) match the DuckDB query result."""
    connection = connect_duckdb(folder)
    connection.register(
        "produced", result.toArrow() if isinstance(result, DataFrame) else result
    )
    connection.execute(f"CREATE TEMP TABLE stated AS {sql}")
    actual = connection.table("produced")
    expected = connection.table("stated")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    extra_rows = connection.sql(
        "FROM produced EXCEPT ALL FROM stated ORDER BY ALL LIMIT 5"
    ).fetchall()
    missing_rows = connection.sql(
        "FROM stated EXCEPT ALL FROM produced ORDER BY ALL LIMIT 5"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows: {extra_rows}\nmissing rows: {missing_rows}"


def collect_scan_metrics(frame: DataFrame, metric: str) -> list[int]:
    """Execute a DataFrame and return the given metric for each file scan. Requires adaptive execution to be off."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    ]


def count_file_scans(
    spark: SparkSession, action: Callable[[], Any], folder: str
) -> int:
    """Run an action and count the file scans under `folder` across all plans that it collects, counts or writes."""
    df_class = type(spark.range(0))
    targets = [
        (df_class, "collect"),
        (df_class, "count"),
        (df_class, "toArrow"),
        (DataFrameWriter, "parquet"),
    ]
    with ExitStack() as stack:
        spies = [
            stack.enter_context(
                patch.object(*target, autospec=True, side_effect=getattr(*target))
            )
            for target in targets
        ]
        action()
    instances = (call.args[0] for spy in spies for call in spy.call_args_list)
    scanned_paths = []
    for df in (
        instance if isinstance(instance, DataFrame) else instance._df
        for instance in instances
    ):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "LogicalRelation"
        )
        scanned_paths += [
            scan.relation().location().rootPaths().head().toString() for scan in scans
        ]
    return sum(folder in path for path in scanned_paths)


def read_raw_rows(folders: Iterable[str]) -> list[tuple]:
    """Read the folders' Parquet files directly, as an external reader would, and return the sorted rows."""
    files = (path for folder in folders for path in Path(folder).glob("*.parquet"))
    return sort_nulls_last(
        tuple(row.values())
        for path in files
        for row in pq.ParquetFile(path).read().to_pylist()
    )
