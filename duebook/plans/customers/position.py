"""Point-in-time borrowing and overdue totals per customer, for a single lookup or a table of arguments.

The query is exposed to SQL users as a table function:

    SELECT * FROM customer_position(17, TIMESTAMP_NTZ '2024-03-01', look_back_days => 90)
    SELECT * FROM requests r, LATERAL customer_position(r.nro_cliente, r.requested_at)

Spark rewrites the second form as a join on customer, which pairs each lookup with the customer's entire history.
That is quadratic for a group account, so `CustomerPositionQuery` uses running totals for these hot customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import MICROS_PER_DAY, microseconds
from duebook.functions.money import or_zero
from duebook.operators.ordering import running_totals
from duebook.operators.skew import lookup_join, estimate_partition_count
from duebook.plans.loans.instalments import deduplicate_instalments
from duebook.sources.named_tables import quote_identifier
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize, materialize_and_measure
from duebook.sources.tables import Source, Sources

FUNCTION = "customer_position"
LOOK_BACK_DAYS = 365

ARGUMENTS = ["customer", "instant", "look_back_days"]
ANSWER = [
    "loans",
    "recent_amount",
    "latest_loan",
    "overdue_instalments",
    "overdue_amount",
]

# Customers whose lookup count or history row count exceeds these thresholds are computed from running totals.
FEW_QUESTIONS = 16
FEW_DEALINGS = 10_000

# Comparing an expression of the customer ID, rather than the bare column, keeps the predicate in the join with the
# arguments. Spark would otherwise pull it above the aggregate and join every timestamp to all customers' history.
DEFINITION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(customer BIGINT, instant TIMESTAMP_NTZ, look_back_days INT DEFAULT {days})
RETURNS TABLE (
    loans BIGINT, recent_amount BIGINT, latest_loan BIGINT, overdue_instalments BIGINT, overdue_amount BIGINT
)
COMMENT 'What a customer had borrowed, and left overdue, before an instant'
RETURN SELECT count(loan), coalesce(sum(recent), 0), max(granted).loan, count(owed), coalesce(sum(owed), 0)
FROM (
    SELECT loan, owed,
           if(instant - since <= make_dt_interval(look_back_days), amount, NULL) AS recent,
           if(loan IS NULL, NULL, struct(since, loan)) AS granted
    FROM {dealings}
    WHERE ~nro_cliente = ~customer AND since < instant AND (until IS NULL OR instant <= until)
)
"""


class CustomerPositionQuery:
    """Customer position query over one extract. Creating an instance registers SQL function `name` in the session."""

    def __init__(self, sources: Sources, name: str = FUNCTION):
        self._dealings, metrics = materialize_and_measure(
            dealings(sources), "dealings", {"rows": F.count("*")}
        )
        self._name, self._count, self._function = (
            name,
            metrics["rows"],
            _register_sql_function(name, self._dealings),
        )

    def answer(self, arguments: DataFrame) -> DataFrame:
        """Add the function's five result columns to rows with `customer`, `instant` and `look_back_days`.

        Each row gets the same result as an individual function call. A null argument matches nothing.
        """
        lookups = (
            arguments.select(ARGUMENTS)
            .dropna(subset=["customer", "instant"])
            .distinct()
        )
        lookups = materialize(lookups, "questions")
        history = self._dealings.withColumnRenamed("nro_cliente", "customer")
        hot_keys = _find_customers_above_count(FEW_QUESTIONS, lookups).union(
            _find_customers_above_count(FEW_DEALINGS, history)
        )
        hot_keys, metrics = materialize_and_measure(
            hot_keys.distinct(), "busy", {"customers": F.count("*")}
        )
        lateral_sql = f"SELECT * FROM {{asked}}, LATERAL {self._function_without(hot_keys)}({', '.join(ARGUMENTS)})"
        positions = lookups.sparkSession.sql(
            lateral_sql, asked=lookup_join(lookups, hot_keys, "customer", "left_anti")
        )
        if metrics["customers"]:
            hot_inputs = (
                lookup_join(df, hot_keys, "customer", "left_semi")
                for df in (lookups, history)
            )
            positions = positions.unionByName(
                _positions_from_running_totals(*hot_inputs)
            )
        join_key = F.struct(*ARGUMENTS).alias("_question")
        joined = lookup_join(
            arguments.select("*", join_key),
            positions.select(join_key, *ANSWER),
            "_question",
            "left",
        )
        return joined.drop("_question").fillna(
            0, [name for name in ANSWER if name != "latest_loan"]
        )

    def _function_without(self, hot_keys: DataFrame) -> str:
        """Return the SQL function name for non-hot customers, splitting a large history into small partitions."""
        num_partitions = estimate_partition_count(self._dealings, self._count)
        if not num_partitions:
            return self._function
        non_hot_history = lookup_join(
            self._dealings, hot_keys.toDF("nro_cliente"), "nro_cliente", "left_anti"
        )
        # Materialize because a lateral call cannot contain a salted join. Partition by the join key in DEFINITION.
        non_hot_history = materialize(non_hot_history, "ordinary").repartition(
            num_partitions, F.bitwise_not("nro_cliente")
        )
        return _register_sql_function(f"{self._name}_ordinary", non_hot_history)


def dealings(sources: Sources) -> DataFrame:
    """Build customer history rows, each valid from `since` (exclusive) to `until` (inclusive, open-ended if null).

    Each row is either a `loan` with its `amount`, or an instalment that was ever overdue, with the value `owed`.
    """
    loans = sources.loans.dropna(subset=["nro_cliente", "fecha_otorga_cred"])
    due_at = F.col("fecha_venc_cuota")
    paid_at = F.col("fecha_pago_cuota")
    granted_at = F.col("fecha_otorga_cred")
    late = deduplicate_instalments(sources.instalments).filter(
        due_at.isNotNull() & (paid_at.isNull() | (paid_at > due_at))
    )
    late = lookup_join(
        late,
        loans.select(LOAN_ID_COLUMN, "nro_cliente", granted_at),
        LOAN_ID_COLUMN,
        census=sources.instalments,
    )
    overdue_since = F.greatest(due_at, granted_at)
    overdue = late.filter(paid_at.isNull() | (paid_at > overdue_since)).select(
        "nro_cliente",
        overdue_since.alias("since"),
        paid_at.alias("until"),
        or_zero("valor_cuota").alias("owed"),
    )
    loan_history = loans.select(
        "nro_cliente", granted_at, LOAN_ID_COLUMN, "monto_solicitado"
    )
    return loan_history.toDF("nro_cliente", "since", "loan", "amount").unionByName(
        overdue, allowMissingColumns=True
    )


def customer_position_at_request(
    spark: SparkSession, source: Source, *, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return the customer's borrowing and overdue totals at the time of each deferral request.

    The SQL table function `customer_position(customer, instant, look_back_days)` stays registered in the session.
    """
    sources = Sources.of(spark, source)
    requests = sources.deferral_requests.select(
        "request_id", "nro_cliente", "requested_at", F.lit(look_back_days)
    )
    positions = CustomerPositionQuery(sources).answer(
        requests.distinct().toDF("request_id", *ARGUMENTS)
    )
    return positions.selectExpr(
        "request_id", "customer AS nro_cliente", "instant AS requested_at", *ANSWER
    )


def _register_sql_function(name: str, rows: DataFrame) -> str:
    """Register the SQL function over the given history rows and return its quoted name."""
    function_name = quote_identifier(name)
    view_name = quote_identifier(f"{name}_dealings")
    rows.createOrReplaceTempView(view_name)
    rows.sparkSession.sql(
        DEFINITION.format(name=function_name, dealings=view_name, days=LOOK_BACK_DAYS)
    )
    return function_name


def _find_customers_above_count(threshold: int, rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("customer")
        .count()
        .filter(F.col("count") > threshold)
        .drop("count")
    )


def _positions_from_running_totals(asked: DataFrame, history: DataFrame) -> DataFrame:
    """Merge lookups and history into one timeline and read running totals at both ends of each look-back window."""

    def build_deltas(rows: DataFrame, timestamp_col: str, sign: int) -> DataFrame:
        delta_exprs = {
            "loan_step": F.isnotnull("loan").cast("long"),
            "amount_step": or_zero("amount"),
            "overdue_step": F.isnotnull("owed").cast("long") * sign,
            "owed_step": or_zero("owed") * sign,
        }
        return rows.withColumns(delta_exprs).select(
            "customer", "loan", microseconds(timestamp_col).alias("at"), *delta_exprs
        )

    window_end = microseconds("instant")
    lookup_key = F.struct(*ARGUMENTS).alias("question")
    window_start = window_end - F.greatest("look_back_days", F.lit(0)) * MICROS_PER_DAY
    boundaries = asked.select(
        "customer",
        lookup_key,
        F.posexplode(F.array(window_start, window_end)).alias("closing", "at"),
    )
    events = build_deltas(history, "since", 1).unionByName(
        build_deltas(history.dropna(subset="until"), "until", -1)
    )
    # Window boundaries sort before change events with the same timestamp.
    timeline = events.unionByName(boundaries, allowMissingColumns=True).withColumn(
        "is_change", F.isnull("closing")
    )
    delta_cols = {
        "loans": "loan_step",
        "borrowed": "amount_step",
        "overdue": "overdue_step",
        "owed": "owed_step",
    }
    sum_exprs = {name: or_zero(delta_col) for name, delta_col in delta_cols.items()}
    totals = running_totals(
        materialize(timeline, "timeline"),
        "customer",
        ["at", "is_change", "loan"],
        sum_exprs,
    )
    totals = materialize(
        totals.filter(~F.col("is_change") | F.isnotnull("loan")), "totals"
    )

    positions = (
        totals.filter(~F.col("is_change"))
        .groupBy("question")
        .agg(
            F.max("loans").alias("loans"),
            (F.max_by("borrowed", "closing") - F.min_by("borrowed", "closing")).alias(
                "recent_amount"
            ),
            F.max_by("overdue", "closing").alias("overdue_instalments"),
            F.max_by("owed", "closing").alias("overdue_amount"),
        )
        .select("question.*", "*")
    )
    # The latest of n loans is the one whose running loan count is n.
    ranked_loans = totals.filter("is_change").select(
        "customer", "loans", F.col("loan").alias("latest_loan")
    )
    return lookup_join(
        positions, ranked_loans, ["customer", "loans"], "left", census=totals
    ).select(*ARGUMENTS, *ANSWER)
