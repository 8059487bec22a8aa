"""Shared helpers for request-driven jobs, which accept each request or reject it with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.lookups import ACCEPTED, prefilter_by_keys
from duebook.operators.mutations import union_all
from duebook.operators.skew import lookup_join
from duebook.session import run_concurrently
from duebook.sources.schemas import TEXT, Table
from duebook.sources.scratch import materialize_if_large
from duebook.sources.warehouse import Release, Snapshot


@dataclass(frozen=True)
class DecisionLog:
    """Range-partitioned decision tables for a stream. A batch reads and rewrites only the ranges its requests fall in.

    Redelivered requests are identical, so each table can be partitioned by any integer column of the request.
    """

    granted: Table
    refused: Table

    def undecided(self, requests: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the requests that are in neither decision table."""
        decisions = [
            snapshot.seek(table, requests)
            for table in (self.granted, self.refused)
            if snapshot.has(table)
        ]
        return (
            _exclude_decided_requests(requests, _ids(decisions))
            if decisions
            else requests
        )

    def record(self, release: Release, outcomes: DataFrame) -> None:
        """Merge accepted requests into `granted` and rejected requests, with their reason, into `refused`."""
        run_concurrently(
            release.spark,
            partial(release.merge, self.granted, accepted(outcomes)),
            partial(release.merge, self.refused, rejected(outcomes)),
        )


def define_rejects_table(
    name: str, requests_table: Table, lookup_column: str | None = None
) -> Table:
    """Define a table for rejected requests, with the original request columns plus `reason`."""
    return Table(
        name,
        {**requests_table.columns, "reason": TEXT},
        requests_table.key,
        sought_by=lookup_column,
    )


def undecided(
    requests: DataFrame, snapshot: Snapshot, *decision_tables: Table
) -> DataFrame:
    """Return the requests whose ID is not in any of the existing decision tables."""
    decisions = [
        snapshot.read(table) for table in decision_tables if snapshot.has(table)
    ]
    return (
        _exclude_decided_requests(
            requests, prefilter_by_keys(_ids(decisions), requests, "request_id")
        )
        if decisions
        else requests
    )


def record_decisions(
    release: Release, outcomes: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Append accepted requests to `accepted_table` and rejected requests, with their reason, to `rejected_table`."""
    run_concurrently(
        release.spark,
        partial(release.append, accepted_table, accepted(outcomes)),
        partial(release.append, rejected_table, rejected(outcomes)),
    )


def accepted(outcomes: DataFrame) -> DataFrame:
    """Return the accepted requests."""
    return outcomes.filter(F.col("outcome") == ACCEPTED)


def rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rejected requests, with `outcome` renamed to `reason`."""
    return outcomes.filter(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def outcome_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that count accepted and rejected requests."""
    is_accepted = F.col("outcome") == ACCEPTED
    return {"accepted": F.count_if(is_accepted), "rejected": F.count_if(~is_accepted)}


def _ids(decisions: Sequence[DataFrame]) -> DataFrame:
    return union_all(df.select("request_id") for df in decisions)


def _exclude_decided_requests(requests: DataFrame, decided_ids: DataFrame) -> DataFrame:
    # Materialize so the result size is known: a few new requests from a large log can then prefilter other tables.
    return materialize_if_large(
        lookup_join(requests, decided_ids, "request_id", "left_anti"), "requests"
    )
