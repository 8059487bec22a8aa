"""Pseudonymized copies of the clinic tables for analysis and testing, without national ids, names or phone numbers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import ACCREDITATION_YEAR
from duebook.errors import IncompleteRunError, Refusal
from duebook.functions.money import total
from duebook.operators.aliases import with_aliases
from duebook.operators.lookups import join_aggregates
from duebook.operators.mutations import union_all
from duebook.operators.skew import lookup_join, cache_key_counts
from duebook.plans.fines.pricing import compute_fines_for_year
from duebook.session import run_concurrently
from duebook.sources.schemas import (
    AGE_BANDS,
    CODE_LISTS,
    DOCTORS,
    PATIENTS,
    PAYMENTS,
    VISITS,
    Table,
)
from duebook.sources.scratch import materialize_and_measure
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Release, Warehouse

CLINIC_TABLES = (PATIENTS, DOCTORS, VISITS, PAYMENTS, CODE_LISTS, AGE_BANDS)
NATIONAL_IDS = ("pac_run", "med_run")
PEOPLE = (PATIENTS, DOCTORS)
PERSONAL_COLUMNS = ("dv_run", "pnombre", "snombre", "apaterno", "amaterno", "telefono")

NOTICE = "pseudonymous, not anonymous: dates of birth, visits and payments remain and can single a person out"


def pseudonymize_clinic_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    secret: str = "",
    accreditation_year: int = ACCREDITATION_YEAR,
) -> DataFrame:
    """Copy the six clinic tables, replacing national ids with aliases and nulling names, check digits and phones.

    The copies are pseudonymous, not anonymous, because all dates are retained. Aliases are deterministic for a given
    secret, so copies of different extracts can be joined. Neither the secret nor any mapping is stored. Nothing is
    published unless the row counts and distinct id counts match the source.

    Returns each copied visit with columns for verifying referential integrity: whether its patient and doctor exist,
    the patient's visit count, and the visit's fines.
    """
    if not secret:
        raise Refusal("give a secret: without one, anybody could work out the aliases")
    sources = Sources.of(spark, source)
    with Warehouse(spark, output).release() as release:
        run_concurrently(
            spark,
            *(
                partial(_copy_with_row_count_check, release, table, sources, secret)
                for table in CLINIC_TABLES
            ),
        )
        copies = Sources(release.read)
        source_counts, (visit_counts, alias_counts) = run_concurrently(
            spark,
            partial(_count_visits_and_ids, sources),
            partial(
                materialize_and_measure,
                _count_visits_per_id(copies),
                "aliases",
                _distinct_id_count_exprs(),
            ),
        )
        for column in NATIONAL_IDS:
            if alias_counts[column] != source_counts[column]:
                raise IncompleteRunError(f"two values of {column} share an alias")
        release.record("clinic-copy", {"notice": NOTICE})
    return _build_linked_visits(
        copies, visit_counts, source_counts["visits"], accreditation_year - 1
    )


def _copy_with_row_count_check(
    release: Release, table: Table, sources: Sources, secret: str
) -> None:
    """Write a pseudonymized copy of a table, and raise if the input and output row counts differ."""
    observation = Observation()
    rows_written = _copy(
        release,
        table,
        sources.raw(table).observe(observation, F.count("*").alias("rows")),
        secret,
    )
    if rows_written != observation.get["rows"]:
        raise IncompleteRunError(f"the copy of {table.name} has lost rows")


def _copy(release: Release, table: Table, rows: DataFrame, secret: str) -> int:
    null_exprs = {
        name: F.lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name in PERSONAL_COLUMNS
    }
    masked = rows.withColumns(null_exprs)
    for column in NATIONAL_IDS:
        if column in table.columns:
            masked = with_aliases(masked, column, secret)
    return release.replace(table, masked)["rows"]


def _count_visits_per_id(tables: Sources) -> DataFrame:
    """Count the `visits` for every patient and doctor `id`, including null. `kind` is an index into `PEOPLE`."""
    visits = tables.raw(VISITS).select(F.posexplode(F.array(*NATIONAL_IDS)), F.lit(1))
    people = (
        tables.raw(table).select(F.lit(kind), NATIONAL_IDS[kind], F.lit(0))
        for kind, table in enumerate(PEOPLE)
    )
    ids = union_all(df.toDF("kind", "id", "visits") for df in (visits, *people))
    return ids.groupBy("kind", "id").agg(F.sum("visits").alias("visits"))


def _distinct_id_count_exprs() -> dict[str, Column]:
    return {
        name: F.count_if((F.col("kind") == kind) & F.isnotnull("id"))
        for kind, name in enumerate(NATIONAL_IDS)
    }


def _is_patient() -> Column:
    return F.col("kind") == PEOPLE.index(PATIENTS)


def _count_visits_and_ids(tables: Sources) -> dict[str, int]:
    """Return total `visits` and the distinct count of each id column, keyed by name. Scans the visits once."""
    agg_exprs = {
        **_distinct_id_count_exprs(),
        "visits": total(F.when(_is_patient(), F.col("visits"))),
    }
    (counts,) = (
        _count_visits_per_id(tables)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .collect()
    )
    return counts.asDict()


def _build_linked_visits(
    copies: Sources, visit_counts: DataFrame, count: int, year: int
) -> DataFrame:
    visits = copies.visits
    cache_key_counts(visits, NATIONAL_IDS, visit_counts, count)
    joined = join_aggregates(
        visits,
        compute_fines_for_year(copies, year),
        "ate_id",
        {"fines": F.sum("monto_multa")},
        unique=True,
    )
    patients = (
        visit_counts.filter(_is_patient() & (F.col("visits") > 0))
        .drop("kind")
        .toDF("pac_run", "patient_visits")
    )
    patients = patients.join(
        copies.patients.select("pac_run", F.lit(True).alias("patient_known")),
        "pac_run",
        "left",
    )
    doctors = copies.doctors.select("med_run", F.lit(True).alias("doctor_known"))
    for lookup, join_key in ((patients, "pac_run"), (doctors, "med_run")):
        joined = lookup_join(joined, lookup, join_key, "left", census=visits)
    joined = joined.fillna(
        {"patient_known": False, "doctor_known": False, "patient_visits": 0}
    )
    alias_cols = F.col("pac_run").alias("pac_alias"), F.col("med_run").alias(
        "med_alias"
    )
    return joined.select(
        "ate_id",
        *alias_cols,
        "patient_known",
        "doctor_known",
        "patient_visits",
        "fines",
    )
