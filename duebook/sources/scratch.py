"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duebook.sources.files import TempFolder
from duebook.sources.sizes import has_small_input

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[TempFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_codec: ContextVar[str | None] = ContextVar("scratch_codec", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder, which is deleted when the application exits."""
    return f"{_get_session_folder(spark, get_checkpoint_dir(spark)).path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate during a long run."""
    folder = TempFolder(spark, _get_current_folder(spark).path, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


@contextmanager
def compact_scratch() -> Iterator[None]:
    """Compress the block's intermediate results with zstd, for jobs that write a lot of scratch data."""
    token = _scratch_codec.set("zstd")
    try:
        yield
    finally:
        _scratch_codec.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, so they are computed once and have accurate size statistics."""
    return _write(rows, _get_current_folder(rows.sparkSession), label)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn`, and delete the intermediate tables and shuffle files it produced."""
    folder = _get_current_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return _write(build_fn(), folder, label)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def materialize_and_measure(
    rows: DataFrame, label: str, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        ),
        label,
    )
    return materialized_df, observation.get


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame only if its input is large; small ones are cheaper to recompute."""
    return rows if has_small_input(rows) else materialize(rows, label)


def _write(rows: DataFrame, folder: TempFolder, label: str) -> DataFrame:
    path = f"{folder.path}/{label}-{uuid4().hex}"
    rows.write.parquet(path, compression=_scratch_codec.get())
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> TempFolder:
    return _scratch_scope.get() or _get_session_folder(spark, get_checkpoint_dir(spark))


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> TempFolder:
    folder = TempFolder(spark, parent, "duebook")
    folder.remove_at_exit()
    return folder
