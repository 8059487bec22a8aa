"""Assign every doctor below last year's peak workload to a public health service."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import Refusal
from duebook.functions.dates import in_calendar_year
from duebook.functions.money import or_zero, total
from duebook.functions.national_id import format_national_id
from duebook.functions.rules import DecisionRule, decide
from duebook.functions.text import full_name, concat_text, slice_text
from duebook.operators.constraints import count_duplicate_ids, violation_count_exprs
from duebook.operators.lookups import join_code_list
from duebook.operators.ordering import sort_for_output, number_rows
from duebook.sources.schemas import BIGINT, TEXT, VISITS, Table
from duebook.sources.scratch import materialize_and_measure
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Warehouse

log = logging.getLogger(__name__)

# Journal key for the report year and policy checksum of the published assignments.
ACTIVE_ASSIGNMENTS_KEY = "assignments/in-force"

ASSIGNMENTS = Table(
    "medico_servicio_comunidad",
    {
        "id_med_scomun": BIGINT,
        "unidad": TEXT,
        "run_medico": TEXT,
        "nombre_medico": TEXT,
        "correo_institucional": TEXT,
        "total_aten_medicas": BIGINT,
        "destinacion": TEXT,
    },
    key=("id_med_scomun",),
    widths={
        "unidad": 50,
        "run_medico": 15,
        "nombre_medico": 50,
        "correo_institucional": 25,
        "total_aten_medicas": 5,
        "destinacion": 50,
    },
)

# Display names of the public health services that doctors can be assigned to.
EMERGENCY_CARE = "Servicio de Atención Primaria de Urgencia (SAPU)"
PUBLIC_HOSPITALS = "Hospitales del área de la Salud Pública"
FAMILY_HEALTH = "Centros de Salud Familiar (CESFAM)"

# Destination by clinical unit; `up_to` is the maximum yearly visit count for which a rule applies.
DESTINATION_RULES = (
    DecisionRule(("Atención Adulto", "Atención Ambulatoria"), EMERGENCY_CARE),
    DecisionRule(
        ("Atención Urgencia", "Cirugía", "Cirugía Plástica", "Traumatología Adulto"),
        EMERGENCY_CARE,
        up_to=3,
    ),
    DecisionRule(("Cardiología", "Oncológica", "Paciente Crítico"), PUBLIC_HOSPITALS),
    DecisionRule(("Psiquiatría y Salud Mental",), FAMILY_HEALTH),
)

PHONE_DIGITS = 7


@dataclass(frozen=True)
class ServicePolicy:
    """Assignment settings: destination rules, the default when no rule matches, and the email domain."""

    destinations: Sequence[DecisionRule] = DESTINATION_RULES
    default: str = PUBLIC_HOSPITALS
    mail_domain: str = "medicocktk.cl"

    def destination(self, visits: Column) -> Column:
        """Return the destination service for the row's `unidad` and the given visit count."""
        return decide("unidad", visits, self.destinations, self.default)

    def mail_address(self) -> Column:
        """Build the doctor's email address.

        The local part is the first two letters of the unit, the two letters before the last one of the
        surname (or the whole surname if it is too short), and the last digits of the phone number.
        """
        phone = F.coalesce(F.col("telefono").cast("string"), F.lit("0" * PHONE_DIGITS))
        return concat_text(
            F.upper(slice_text("unidad", 1, 2)),
            F.lower(F.coalesce(slice_text("apaterno", -3, 2), "apaterno")),
            slice_text(phone, -PHONE_DIGITS, PHONE_DIGITS),
            F.lit(f"@{self.mail_domain}"),
        )


CURRENT_POLICY = ServicePolicy()


def filter_visits_by_year(visits: DataFrame, year: int) -> DataFrame:
    """Return the visits in the given calendar year."""
    return visits.filter(in_calendar_year(F.col("fecha_atencion"), year))


def workloads(visits: DataFrame, year: int) -> DataFrame:
    """Count a year's `visits` per doctor id. Null and unknown ids are included and can determine the peak."""
    return (
        filter_visits_by_year(visits, year)
        .groupBy("med_run")
        .agg(F.count("*").alias("visits"))
    )


def unit_doctors(sources: Sources) -> DataFrame:
    """Return the doctors who belong to a known unit, joined with the unit name."""
    return join_code_list(sources.doctors, sources.units, "uni_id")


def assign_doctors(
    sources: Sources, year: int, policy: ServicePolicy = CURRENT_POLICY
) -> tuple[DataFrame, int]:
    """Return a year's unnumbered assignments and its peak workload. Scans the visits once."""
    visit_counts = workloads(sources.around_year(VISITS, year), year)
    visit_counts, metrics = materialize_and_measure(
        visit_counts, "workloads", {"peak": F.max("visits")}
    )
    peak = metrics["peak"] or 0
    visits = or_zero("visits")
    doctors_below_peak = (
        unit_doctors(sources)
        .join(visit_counts, "med_run", "left")
        .filter(visits < peak)
    )
    assignments = doctors_below_peak.select(
        "med_run",
        "apaterno",
        "unidad",
        format_national_id("med_run", "dv_run").alias("run_medico"),
        full_name("pnombre", "snombre", "apaterno", "amaterno").alias("nombre_medico"),
        policy.mail_address().alias("correo_institucional"),
        visits.alias("total_aten_medicas"),
        policy.destination(visits).alias("destinacion"),
    )
    return assignments, peak


def build_numbered_assignments(
    sources: Sources, year: int, policy: ServicePolicy = CURRENT_POLICY
) -> tuple[DataFrame, int]:
    """Return the assignment table rows, numbered by unit and first surname, and the year's peak workload."""
    assignments, peak = assign_doctors(sources, year, policy)
    numbered = number_rows(
        assignments, ["unidad", "apaterno", "med_run"], "id_med_scomun"
    )
    return numbered.select(*ASSIGNMENTS.columns), peak


def recreate_assignments(
    sources: Sources,
    warehouse: Warehouse,
    year: int,
    policy: ServicePolicy,
    run_key: str,
    enforce_widths: bool = False,
) -> tuple[DataFrame, Metrics]:
    """Number a year's assignments and publish them if they meet the table's constraints.

    Otherwise the previous table is kept. In both cases, metrics and any violations are recorded under `run_key`.
    """
    assignments, peak = build_numbered_assignments(sources, year, policy)
    checks = violation_count_exprs(ASSIGNMENTS)
    with warehouse.release() as release:
        if enforce_widths:
            release.enforce_widths(ASSIGNMENTS)
        write_metrics = release.replace(
            ASSIGNMENTS, assignments, {"total": total("total_aten_medicas"), **checks}
        )
        violation_counts = {check: write_metrics.pop(check) for check in checks}
        stored = release.read(ASSIGNMENTS)
        violation_counts["id_med_scomun is repeated"] = count_duplicate_ids(
            stored, "id_med_scomun"
        )
        violations = {
            check: count for check, count in violation_counts.items() if count
        }
        if violations:
            release.revert(ASSIGNMENTS)
            log.warning("assignments not published: %s", violations)
        else:
            release.record(ACTIVE_ASSIGNMENTS_KEY, _build_run_metadata(year, policy))
        metrics = {
            "report_year": year,
            "peak": peak,
            **write_metrics,
            "published": not violations,
            "violations": violations,
        }
        release.record(run_key, metrics)
    log.info(
        "assignments for %(report_year)d: %(rows)d doctors below the peak of %(peak)d visits",
        metrics,
    )
    return assignments if violations else stored, metrics


def community_service(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    policy: ServicePolicy = CURRENT_POLICY,
    enforce_widths: bool = False,
) -> DataFrame:
    """Assign every doctor below last year's peak workload to a public health service, and recreate the table.

    Returns the numbered assignments even if a null or an oversized value prevented publishing them.
    With `enforce_widths`, an oversized value fails this run and all later ones instead.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    year = as_of.year - 1
    assignments, _ = recreate_assignments(
        sources, warehouse, year, policy, f"assignments/{year}", enforce_widths
    )
    return assignments


def community_service_listing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    policy: ServicePolicy = CURRENT_POLICY,
) -> DataFrame:
    """List the published assignments by unit and doctor name, running the job first if the table does not exist.

    Raises `Refusal` if the assignments were published for a different year or policy.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.snapshot().has(ASSIGNMENTS):
        community_service(spark, source, warehouse.folder, as_of=as_of, policy=policy)
    if (
        metadata := warehouse.journal.get(ACTIVE_ASSIGNMENTS_KEY, {})
    ) != _build_run_metadata(as_of.year - 1, policy):
        raise Refusal(
            f"the published assignments, for {metadata.get('report_year')}, were made under other terms"
        )
    return sort_for_output(
        warehouse.read(ASSIGNMENTS).drop("id_med_scomun"), ["unidad", "nombre_medico"]
    )


def _build_run_metadata(year: int, policy: ServicePolicy) -> Metrics:
    return {"report_year": year, "policy": f"{crc32(repr(policy).encode()):08x}"}
