"""Point lookups of closing instalments in the bank's history store, by formatted national id or loan number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import Refusal
from duebook.functions.rules import first_match
from duebook.operators.lookups import (
    ACCEPTED,
    NOT_FOUND,
    get_last_row_per_key,
    lookup_unique_match,
)
from duebook.operators.skew import lookup_join
from duebook.plans.customers.history import (
    CUSTOMERS_BY_ID,
    INSTALMENTS_BY_LOAN,
    LOANS_BY_CUSTOMER,
    LOANS_BY_NUMBER,
    is_history_store_complete,
    write_history_store,
    with_id_hash,
)
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources, create_literal_df
from duebook.sources.warehouse import Snapshot, Warehouse

CLOSING_INSTALMENT_COLUMNS = ("fecha_venc_cuota", "valor_cuota")
RESULT_COLUMNS = (
    "outcome",
    "nro_cliente",
    LOAN_ID_COLUMN,
    "nro_cuota",
    *CLOSING_INSTALMENT_COLUMNS,
)


def find_by_national_id(snapshot: Snapshot, national_ids_df: DataFrame) -> DataFrame:
    """Look up each distinct, non-empty `run_cliente` by exact match.

    An id that matches one customer returns a row per loan, as in `find_by_loan`, or a single `no_loans` row.
    Any other id returns one row with the outcome `not_found` or `ambiguous`.
    """
    requests_df = materialize(
        with_id_hash(
            national_ids_df.select("run_cliente")
            .filter(F.col("run_cliente") != "")
            .distinct()
        ),
        "asked",
    )
    matches_df = lookup_unique_match(
        requests_df,
        snapshot.seek(CUSTOMERS_BY_ID, requests_df),
        "run_cliente",
        ["nro_cliente"],
    )
    matches_df = materialize(
        matches_df.select("run_cliente", "outcome", "nro_cliente"), "matched"
    )
    accepted_df = matches_df.filter(F.col("outcome") == ACCEPTED).drop("outcome")
    loans = snapshot.seek(LOANS_BY_CUSTOMER, accepted_df).select(
        "nro_cliente", LOAN_ID_COLUMN
    )
    loans = materialize(lookup_join(loans, accepted_df, "nro_cliente"), "loans")
    no_loans_df = matches_df.join(
        loans.select("run_cliente").distinct(), "run_cliente", "left_anti"
    )
    no_loans_df = no_loans_df.replace(ACCEPTED, "no_loans", "outcome")
    result_df = _with_closing_instalment(snapshot, loans).unionByName(
        no_loans_df, allowMissingColumns=True
    )
    return result_df.select("run_cliente", *RESULT_COLUMNS)


def find_by_loan(snapshot: Snapshot, loan_ids_df: DataFrame) -> DataFrame:
    """Return one row per distinct loan number, with the loan's customer and highest-numbered instalment.

    The outcome is `found`, `not_found`, `no_instalments`, or `ambiguous_instalment` if instalments tie for highest.
    """
    requests_df = materialize(
        loan_ids_df.select(LOAN_ID_COLUMN).dropna().distinct(), "asked"
    )
    loans = materialize(
        snapshot.seek(LOANS_BY_NUMBER, requests_df).select(
            LOAN_ID_COLUMN, "nro_cliente"
        ),
        "loans",
    )
    unmatched_df = requests_df.join(loans, LOAN_ID_COLUMN, "left_anti").withColumn(
        "outcome", F.lit(NOT_FOUND)
    )
    return (
        _with_closing_instalment(snapshot, loans)
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select(*RESULT_COLUMNS)
    )


def customer_loan_lookup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    national_ids: Sequence[str] | None = None,
    loans: Sequence[int] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Look up loans and their closing instalments by formatted national id or by loan number.

    If neither list is given, every id in the loyalty requests is looked up. The history store is built on the first
    call, or when `rebuild` is set; all results are read from that store only.
    """
    if national_ids is not None and loans is not None:
        raise Refusal("ask for national ids or for loans, not for both")
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    if rebuild or not is_history_store_complete(warehouse.snapshot()):
        write_history_store(sources, warehouse)
    if loans is not None:
        return find_by_loan(
            warehouse.snapshot(),
            create_literal_df(spark, zip(loans), f"{LOAN_ID_COLUMN} long"),
        )
    if national_ids is not None:
        return find_by_national_id(
            warehouse.snapshot(),
            create_literal_df(spark, zip(national_ids), "run_cliente string"),
        )
    return find_by_national_id(warehouse.snapshot(), sources.loyalty_requests)


def _with_closing_instalment(snapshot: Snapshot, loans: DataFrame) -> DataFrame:
    closing_df = get_last_row_per_key(
        snapshot.seek(INSTALMENTS_BY_LOAN, loans),
        LOAN_ID_COLUMN,
        "nro_cuota",
        CLOSING_INSTALMENT_COLUMNS,
    )
    match_count = F.col("holders")
    outcome = first_match(
        [(match_count == 1, "found"), (match_count > 1, "ambiguous_instalment")],
        "no_instalments",
    )
    return loans.join(closing_df, LOAN_ID_COLUMN, "left").withColumn("outcome", outcome)
