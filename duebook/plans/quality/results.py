"""Preflight checks that validate the output the jobs would produce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.rules import first_match
from duebook.functions.text import (
    is_in_ignore_case,
    contains_ignore_case,
    normalize_text,
)
from duebook.operators.constraints import find_oversized_values
from duebook.operators.lookups import join_aggregates
from duebook.operators.mutations import union_all
from duebook.operators.ordering import running_totals
from duebook.plans.credentials.derivation import CREDENTIALS, derive_credentials
from duebook.plans.deferral.assessment import DEFERRAL_RATES, ProductRate
from duebook.plans.fines.pricing import DAILY_RATES
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    POINTS,
    PointsRule,
    score_all_customers,
)
from duebook.plans.quality.tables import CODE_LIST_REFERENCES
from duebook.plans.workload.assignment import (
    ASSIGNMENTS,
    CURRENT_POLICY,
    ServicePolicy,
    assign_doctors,
)
from duebook.sources.tables import Source, Sources


def check_width(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """List output values that would exceed their declared column widths, either in characters or only in bytes."""
    sources = Sources.of(spark, source)
    year = as_of.year - 1
    assignments, _ = assign_doctors(sources, year)
    job_outputs = (
        ("loyalty_points", score_all_customers(sources, year), "nro_cliente", POINTS),
        (
            "employee_credentials",
            derive_credentials(sources.employees, as_of),
            "id_emp",
            CREDENTIALS,
        ),
        ("community_service", assignments, "med_run", ASSIGNMENTS),
    )
    return union_all(
        find_oversized_values(
            df.withColumns({"job": F.lit(job), "row_id": F.col(key)}),
            table.widths,
            ["job", "row_id"],
        )
        for job, df, key, table in job_outputs
    )


def check_identifier_collisions(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Find logins and email addresses that would be issued to more than one person."""
    sources = Sources.of(spark, source)
    assignments, _ = assign_doctors(sources, as_of.year - 1)
    logins = derive_credentials(sources.employees, as_of).select(
        F.lit("login"), "id_emp", "nombre_usuario"
    )
    emails = assignments.select(F.lit("email"), "med_run", "correo_institucional")
    identifiers = logins.union(emails).toDF("kind", "holder_id", "identifier")
    ranked = running_totals(
        identifiers,
        ["kind", "identifier"],
        ["holder_id"],
        {"holder_no": F.lit(1)},
        size="holders",
        census=identifiers,
    )
    return ranked.filter(F.col("holders") > 1).select(
        *identifiers.columns, "holders", "holder_no"
    )


def check_rule_coverage(
    spark: SparkSession,
    source: Source,
    *,
    rule: PointsRule = CURRENT_RULE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
    daily_rates: Mapping[str, int] = DAILY_RATES,
    policy: ServicePolicy = CURRENT_POLICY,
) -> DataFrame:
    """Report which codes fall back to a rule's default, whether they would match once normalized, and their row counts."""
    sources = Sources.of(spark, source)
    units = [
        unit for destination in policy.destinations for unit in destination.categories
    ]
    match_conditions = {
        "tipo_cliente": _equals_any([rule.bonus_type]),
        "credito": _contains_any([product.fragment for product in rates]),
        "especialidad": _equals_any(list(daily_rates)),
        "unidad": _equals_any(units),
    }

    def compute_coverage(code_list: str) -> DataFrame:
        (rule_match, normalized_match), (table, column) = (
            match_conditions[code_list],
            CODE_LIST_REFERENCES[code_list],
        )
        references = sources.raw(table).select(column).toDF("codigo")
        code_usage = join_aggregates(
            sources.code_list(code_list),
            references,
            "codigo",
            {"rows_using": F.count("*")},
            unique=True,
        )
        match_flags = rule_match.alias("has_rule"), (
            ~rule_match & normalized_match
        ).alias("near_miss")
        return code_usage.select(
            "codigo", F.lit(code_list).alias("lista"), *match_flags, "rows_using"
        )

    return union_all(map(compute_coverage, match_conditions))


def _equals_any(names: Sequence[str]) -> tuple[Column, Column]:
    """Return two predicates for `nombre` equalling any name: case-insensitive (as in the jobs) and normalized."""
    normalized_matches = (
        normalize_text("nombre") == normalize_text(F.lit(name)) for name in names
    )
    return _any_true([is_in_ignore_case("nombre", names)]), _any_true(
        normalized_matches
    )


def _contains_any(substrings: Sequence[str]) -> tuple[Column, Column]:
    """Return two predicates for `nombre` containing any substring: case-insensitive (as in the jobs) and normalized."""
    normalized_matches = (
        normalize_text("nombre").contains(normalize_text(F.lit(substring)))
        for substring in substrings
    )
    return _any_true(
        contains_ignore_case("nombre", substring) for substring in substrings
    ), _any_true(normalized_matches)


def _any_true(conditions: Iterable[Column]) -> Column:
    return first_match(((condition, True) for condition in conditions), False)
