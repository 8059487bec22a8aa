"""Steps that read, modify and write tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import start_of_day
from duebook.functions.money import amount_owed
from duebook.operators import mutations
from duebook.operators.constraints import compare_row_counts
from duebook.operators.lookups import join_aggregates
from duebook.plans.credentials.derivation import (
    derive_credentials,
    build_initial_password,
    login,
)
from duebook.plans.deferral.reports import get_accepted_deferrals
from duebook.plans.deferral.schedule import new_instalments
from duebook.plans.fines.pricing import bills
from duebook.plans.loans.archive import find_settled_loans
from duebook.plans.loyalty.scoring import (
    filter_loans_by_year,
    members,
    yearly_borrowing,
)
from duebook.plans.workload.assignment import filter_visits_by_year
from duebook.sources.schemas import BIGINT, INSTALMENTS, PAYMENTS, Table
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OPEN_BILLS = Table(
    "open_bills",
    {"ate_id": BIGINT, "fecha_venc_pago": PAYMENTS.columns["fecha_venc_pago"]},
)
BILLS = Table("bills", PAYMENTS.columns, PAYMENTS.key)
INSTALMENTS_COPY = Table("instalments_copy", INSTALMENTS.columns, INSTALMENTS.key)
LATEST_BORROWING = Table(
    "latest_borrowing",
    dict.fromkeys(["nro_cliente", "loan_year", "loans", "amount"], BIGINT),
    ("nro_cliente",),
)
VISITS_PER_DOCTOR = Table(
    "visits_per_doctor",
    dict.fromkeys(["med_run", "uni_id", "visits"], BIGINT),
    ("med_run",),
)


def table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the customers table with its declared schema, converting empty strings to null."""
    return Sources.of(spark, source).customers


TABLE_SCAN_SQL = """
SELECT nro_cliente, numrun, nullif(dvrun, '') AS dvrun, nullif(pnombre, '') AS pnombre, nullif(snombre, '') AS snombre,
       nullif(appaterno, '') AS appaterno, nullif(apmaterno, '') AS apmaterno, cod_tipo_cliente
FROM cliente
"""


def parameterised_query(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    large_from: int = 3_000_000,
) -> DataFrame:
    """Count total and large loans per product using a parameterised Spark SQL query."""
    return Sources.of(spark, source).sql(
        """
        SELECT cod_credito, count(*) AS loans, count_if(monto_solicitado >= :large_from) AS large_loans
        FROM {credito_cliente}
        WHERE fecha_otorga_cred < :as_of
        GROUP BY cod_credito
        """,
        as_of=as_of,
        large_from=large_from,
    )


PARAMETERISED_QUERY_SQL = """
SELECT cod_credito, count(*) AS loans, count(*) FILTER (monto_solicitado >= 3000000) AS large_loans
FROM credito_cliente
WHERE fecha_otorga_cred < TIMESTAMP '2024-06-15'
GROUP BY ALL
"""


def insert_by_name(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Insert deferred instalments by column name, filling the missing payment columns with null."""
    sources = Sources.of(spark, source)
    return mutations.insert_by_name(
        sources.instalments, new_instalments(get_accepted_deferrals(sources, as_of))
    )


INSERT_BY_NAME_SQL = "SELECT * FROM cuota_credito_cliente UNION ALL BY NAME SELECT * FROM {{appended_instalments}}"


def insert_by_position(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    first_issue: date = date(2023, 6, 15),
) -> DataFrame:
    """Append new hires' credentials to those issued on `first_issue`, matching columns by position."""
    employees = Sources.of(spark, source).employees
    hired_earlier = F.coalesce(
        F.col("fecha_contrato") < start_of_day(first_issue), F.lit(False)
    )
    existing_credentials = derive_credentials(
        employees.filter(hired_earlier), first_issue
    )
    new_credentials = employees.filter(~hired_earlier).select(
        *existing_credentials.columns[:4], login(as_of), build_initial_password(as_of)
    )
    return mutations.insert_by_position(existing_credentials, new_credentials)


INSERT_BY_POSITION_SQL = "SELECT * FROM {{credentials_append_new_hires}}"


def delete_by_key(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Write a copy of the instalments, then delete the rows of loans settled as of the process date."""
    with Warehouse(spark, output).release() as release:
        release.replace_ranges(INSTALMENTS_COPY, Sources.of(spark, source).instalments)
        release.delete(
            INSTALMENTS_COPY,
            materialize(
                find_settled_loans(release.read(INSTALMENTS_COPY), as_of), "settled"
            ),
        )
    return release.read(INSTALMENTS_COPY)


DELETE_BY_KEY_SQL = """
SELECT * FROM cuota_credito_cliente
WHERE nro_solic_credito IN (SELECT nro_solic_credito FROM cuota_credito_cliente
                            WHERE (fecha_pago_cuota < TIMESTAMP '2024-06-15' AND saldo_por_pagar = 0) IS NOT TRUE)
"""


def upsert_by_key(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Upsert last year's borrowing totals into the prior year's, keeping the latest record per customer."""
    loans = Sources.of(spark, source).loans
    baseline, updates = (
        yearly_borrowing(filter_loans_by_year(loans, as_of.year - years_ago))
        for years_ago in (2, 1)
    )
    with Warehouse(spark, output).release() as release:
        release.replace_ranges(LATEST_BORROWING, baseline)
        release.merge(LATEST_BORROWING, updates)
    return release.read(LATEST_BORROWING)


UPSERT_BY_KEY_SQL = """
SELECT * FROM {{yearly_borrowing}}
WHERE loan_year IN (2022, 2023) AND nro_cliente IS NOT NULL
QUALIFY loan_year = max(loan_year) OVER (PARTITION BY nro_cliente)
"""


def update_by_key(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a copy of the instalments, then recompute the balance for every key with a balance/payment mismatch."""
    instalments = Sources.of(spark, source).instalments
    expected_balance = amount_owed("valor_cuota", "monto_pagado")
    mismatched = instalments.dropna(subset=["valor_cuota", "monto_pagado"]).filter(
        F.col("saldo_por_pagar") != expected_balance
    )
    with Warehouse(spark, output).release() as release:
        release.replace_ranges(INSTALMENTS_COPY, instalments)
        release.update(
            INSTALMENTS_COPY,
            mismatched.select(*INSTALMENTS.key),
            {"saldo_por_pagar": expected_balance},
        )
    return release.read(INSTALMENTS_COPY)


UPDATE_BY_KEY_SQL = """
SELECT * EXCLUDE (owed) REPLACE (
           CASE WHEN bool_or(valor_cuota - monto_pagado IS NOT NULL AND saldo_por_pagar <> owed)
                     OVER (PARTITION BY nro_solic_credito, nro_cuota)
                THEN owed ELSE saldo_por_pagar END AS saldo_por_pagar)
FROM (SELECT *, greatest(coalesce(valor_cuota, 0) - coalesce(monto_pagado, 0), 0) AS owed FROM cuota_credito_cliente)
"""


def truncate_reload(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fully reload the open bills table, preserving its stored schema. Readers see the old rows until it commits."""
    unpaid = bills(Sources.of(spark, source).payments).filter(F.isnull("fecha_pago"))
    return Warehouse(spark, output).reload(OPEN_BILLS, unpaid.drop("fecha_pago"))


TRUNCATE_RELOAD_SQL = (
    "SELECT ate_id, fecha_venc_pago FROM {{bills}} WHERE fecha_pago IS NULL"
)


def recreate_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Recreate the table of last year's visits per doctor, overwriting any stored schema with the declared one."""
    sources = Sources.of(spark, source)
    visits = filter_visits_by_year(sources.visits, as_of.year - 1)
    visit_counts = join_aggregates(
        sources.doctors, visits, "med_run", {"visits": F.count("*")}, unique=True
    )
    return Warehouse(spark, output).publish(VISITS_PER_DOCTOR, visit_counts)


RECREATE_TABLE_SQL = """
SELECT med_run, uni_id, coalesce(visits, 0) AS visits
FROM medico
LEFT JOIN (SELECT * FROM {{yearly_workloads}} WHERE visit_year = 2023) USING (med_run)
"""


def gated_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    max_undated_percent: int = 10,
) -> DataFrame:
    """Publish the bills only if at most `max_undated_percent` percent lack a due date. Return the stored table."""
    warehouse = Warehouse(spark, output)
    with warehouse.release() as release:
        metric_exprs = {"undated": F.count_if(F.isnull("fecha_venc_pago"))}
        write_metrics = release.replace(
            BILLS, bills(Sources.of(spark, source).payments), metric_exprs
        )
        if 100 * write_metrics["undated"] > max_undated_percent * write_metrics["rows"]:
            release.abandon()
            log.warning(
                "bills not published: %(undated)d of %(rows)d lack a due date",
                write_metrics,
            )
    return warehouse.read(BILLS)


GATED_PUBLISH_SQL = "SELECT * FROM {{bills}} QUALIFY 10 * count(fecha_venc_pago) OVER () >= 9 * count(*) OVER ()"


def check_row_count(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the customer row count with the number of customers the loyalty points job would score."""
    sources = Sources.of(spark, source)
    return compare_row_counts(sources.customers, members(sources))


CHECK_ROW_COUNT_SQL = """
SELECT *, expected_rows = actual_rows AS passed
FROM (SELECT (SELECT count(*) FROM cliente) AS expected_rows, count(*) AS actual_rows FROM {{loyalty_points}})
"""
