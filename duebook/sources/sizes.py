"""DataFrame size estimation without triggering a Spark job.

Sizes come from the plan statistics that `explain("cost")` prints and are compared with the session's broadcast
threshold. Inputs of unknown size are treated as large.
"""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Logical plan operator names, as printed by `explain`.
PLAN_OPERATOR_PATTERN = re.compile(
    r"^[ :+|-]*(Join Left(?:Semi|Anti)|\w+)", re.MULTILINE
)
NON_EXPANDING_OPERATORS = {
    *(
        "Relation",
        "LocalRelation",
        "Range",
        "Project",
        "Filter",
        "Sample",
        "Union",
        "Aggregate",
        "Window",
        "Sort",
    ),
    *(
        "Join LeftSemi",
        "Join LeftAnti",
        "GlobalLimit",
        "LocalLimit",
        "Repartition",
        "RepartitionByExpression",
    ),
}
SAFELY_ESTIMATED_OPERATORS = {"Join", "Expand"}
SCAN_OPERATORS = {
    "Relation",
    "RelationV2",
    "HiveTableRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Union",
}


def get_input_bytes(df: DataFrame) -> int:
    """Return the estimated total size in bytes of the DataFrame's inputs."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the broadcast threshold."""
    return get_input_bytes(df) <= _get_broadcast_threshold(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is known to be small enough to broadcast.

    A small input is sufficient only if no operator can multiply rows. After a join, Spark's own estimate is used,
    which assumes a Cartesian product. After an explode or a Python operator, the size is unknown until materialized.
    """
    if _get_broadcast_threshold(df) < 0:
        return False
    plan = df._jdf.queryExecution().optimizedPlan()
    operators = set(PLAN_OPERATOR_PATTERN.findall(plan.treeString()))
    if operators <= NON_EXPANDING_OPERATORS and has_small_input(df):
        return True
    return (
        operators <= NON_EXPANDING_OPERATORS | SAFELY_ESTIMATED_OPERATORS
        and _estimate_plan_bytes(plan) <= _get_broadcast_threshold(df)
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, projects, filters or unions, so materializing would not speed up rereads."""
    return (
        set(
            PLAN_OPERATOR_PATTERN.findall(
                df._jdf.queryExecution().optimizedPlan().treeString()
            )
        )
        <= SCAN_OPERATORS
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
