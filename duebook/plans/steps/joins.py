"""Join and lookup steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.operators.lookups import (
    join_code_list,
    lookup_unique_match,
    global_aggregate,
    join_aggregates,
)
from duebook.plans.fines.pricing import (
    get_visits_with_age,
    with_age_discount_strict,
    join_visits_and_patients,
)
from duebook.plans.loyalty.scoring import filter_loans_by_year
from duebook.plans.workload.assignment import (
    unit_doctors,
    filter_visits_by_year,
    workloads,
)
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def join_inner(spark: SparkSession, source: Source) -> DataFrame:
    """Join each loan to its product name, dropping loans with an unknown product."""
    sources = Sources.of(spark, source)
    return join_code_list(sources.loans, sources.products, "cod_credito").select(
        LOAN_ID_COLUMN, "nro_cliente", "nombre_credito"
    )


JOIN_INNER_SQL = """
SELECT nro_solic_credito, nro_cliente, nullif(nombre, '') AS nombre_credito
FROM credito_cliente
JOIN catalogo ON lista = 'credito' AND codigo = cod_credito
"""


def join_multiway(spark: SparkSession, source: Source) -> DataFrame:
    """Join each payment row to its visit, specialty and patient."""
    sources = Sources.of(spark, source)
    patients = sources.patients.select("pac_run", "fecha_nacimiento")
    joined = join_code_list(
        join_visits_and_patients(sources.payments, sources.visits, patients),
        sources.specialties,
        "esp_id",
    )
    return joined.select(
        "ate_id",
        "fecha_pago",
        "fecha_atencion",
        "especialidad_atencion",
        "pac_run",
        "fecha_nacimiento",
    )


JOIN_MULTIWAY_SQL = """
SELECT ate_id, fecha_pago, fecha_atencion, especialidad_atencion, pac_run, fecha_nacimiento
FROM pago_atencion
JOIN atencion USING (ate_id)
JOIN {{specialty_rates}} USING (esp_id)
JOIN paciente USING (pac_run)
"""


def join_left_aggregate(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Left join each doctor in a known unit to last year's visit count, defaulting to 0."""
    sources = Sources.of(spark, source)
    doctors = unit_doctors(sources).select("med_run", "unidad")
    visits = filter_visits_by_year(sources.visits, as_of.year - 1)
    return join_aggregates(
        doctors, visits, "med_run", {"visits": F.count("*")}, unique=True
    )


JOIN_LEFT_AGGREGATE_SQL = (
    "SELECT med_run, unidad, visits FROM {{doctor_years}} WHERE visit_year = 2023"
)


def join_scalar(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Add last year's maximum visit count to every workload row."""
    visit_counts = workloads(Sources.of(spark, source).visits, as_of.year - 1)
    return visit_counts.withColumn(
        "peak", global_aggregate(visit_counts, F.max("visits"))
    )


JOIN_SCALAR_SQL = (
    "SELECT med_run, visits, peak FROM {{yearly_workloads}} WHERE visit_year = 2023"
)


def join_range_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the discount for the patient's age at each visit. Use 0 if no age band matches; fail if several do."""
    sources = Sources.of(spark, source)
    return with_age_discount_strict(
        get_visits_with_age(sources), sources.age_bands
    ).select("ate_id", "age", "porcentaje_descto")


JOIN_RANGE_LOOKUP_SQL = """
WITH ages AS (
    SELECT ate_id, fecha_nacimiento AS since, fecha_atencion AS until, {{completed_years}} AS age
    FROM atencion JOIN paciente USING (pac_run)
)
SELECT ate_id, age,
       CASE count(anno_ini) WHEN 0 THEN 0 WHEN 1 THEN max(b.porcentaje_descto)
            ELSE error('an age lies in more than one band') END::DECIMAL(5, 2) AS porcentaje_descto
FROM ages
LEFT JOIN porc_descto_3ra_edad b ON age BETWEEN anno_ini AND anno_ter
GROUP BY ate_id, age
"""


def join_exactly_one(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the unique payment row for each visit, flagging visits with zero or multiple matches."""
    sources = Sources.of(spark, source)
    joined = lookup_unique_match(
        sources.visits.select("ate_id"), sources.payments, "ate_id", ["fecha_pago"]
    )
    return joined.select("ate_id", "matches", "outcome", "fecha_pago")


JOIN_EXACTLY_ONE_SQL = """
SELECT a.ate_id, count(p.ate_id) AS matches,
       CASE matches WHEN 0 THEN 'not_found' WHEN 1 THEN 'accepted' ELSE 'ambiguous' END AS outcome,
       CASE matches WHEN 1 THEN max(p.fecha_pago) END AS fecha_pago
FROM atencion a
LEFT JOIN pago_atencion p ON p.ate_id = a.ate_id
GROUP BY a.ate_id
"""


def join_correlated_aggregate(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Join each deferral request to its customer's loan count and total loan amount for last year."""
    sources = Sources.of(spark, source)
    requests = sources.deferral_requests.select("nro_cliente", "request_id").distinct()
    agg_exprs = {"loans": F.count("*"), "amount": F.sum("monto_solicitado")}
    return join_aggregates(
        requests,
        filter_loans_by_year(sources.loans, as_of.year - 1),
        "nro_cliente",
        agg_exprs,
    )


JOIN_CORRELATED_AGGREGATE_SQL = """
SELECT DISTINCT r.nro_cliente, request_id, coalesce(loans, 0) AS loans, coalesce(amount, 0) AS amount
FROM deferral_requests r
LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = r.nro_cliente AND b.loan_year = 2023
"""
