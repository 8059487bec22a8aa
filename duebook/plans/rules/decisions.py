"""Determine deferral rates, daily fines and doctor destinations from a single business-maintained rule table."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import or_zero
from duebook.operators.lookups import join_code_list
from duebook.operators.mutations import union_all
from duebook.operators.rule_tables import RULES, RuleTable
from duebook.operators.skew import lookup_join
from duebook.plans.workload.assignment import unit_doctors, workloads
from duebook.session import run_concurrently
from duebook.sources.schemas import BIGINT, BOOLEAN, LOAN_ID_COLUMN, TEXT, VISITS, Table
from duebook.sources.scratch import materialize_if_large, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DECISIONS = Table(
    "rule_decisions",
    {"book": TEXT, "subject_id": BIGINT, "rule_no": BIGINT, "result": TEXT},
)
RULE_COUNTS = Table(
    "rule_tallies",
    {
        "book": TEXT,
        "rule_no": BIGINT,
        "matched": BIGINT,
        "decided": BIGINT,
        "dead": BOOLEAN,
    },
)


def subjects(sources: Sources, year: int) -> DataFrame:
    """Build the input rows (subjects) for each rule set (`book`), dropping rows whose code is not in its code list.

    - `rate`: deferral requests, by loan product and number of instalments requested;
    - `fine`: visits, by specialty;
    - `destination`: doctors, by unit and visit count for the year.
    """
    requests = sources.deferral_requests.select(
        "request_id", LOAN_ID_COLUMN, "cant_postergar"
    ).distinct()
    requests = lookup_join(
        requests,
        sources.loans.select(LOAN_ID_COLUMN, "cod_credito"),
        LOAN_ID_COLUMN,
        census=sources.deferral_requests,
    )
    requests = join_code_list(requests, sources.products, "cod_credito")
    visits = join_code_list(sources.visits, sources.specialties, "esp_id")
    doctors = unit_doctors(sources).join(
        workloads(sources.around_year(VISITS, year), year), "med_run", "left"
    )
    rule_inputs = [
        requests.select(
            F.lit("rate"), "request_id", "nombre_credito", "cant_postergar"
        ),
        visits.select(
            F.lit("fine"), "ate_id", "especialidad_atencion", F.lit(None).cast("long")
        ),
        doctors.select(F.lit("destination"), "med_run", "unidad", or_zero("visits")),
    ]
    return union_all(
        df.toDF("book", "subject_id", "name", "count") for df in rule_inputs
    )


def apply_rule_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Evaluate the `decision_rules` table against every request, visit and doctor, and report per-rule counts.

    Writes the applied rule and its result for each subject. Returns how many subjects each rule matched and was
    applied to, and whether it is unreachable (`dead`): fully shadowed by earlier rules, regardless of the data.
    """
    sources = Sources.of(spark, source)
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        rules = RuleTable(sources.raw(RULES))
        decisions, rule_counts = rules.decide(
            materialize_if_large(subjects(sources, as_of.year - 1), "subjects")
        )
        decision_metrics, rule_metrics = run_concurrently(
            spark,
            partial(release.replace, DECISIONS, decisions),
            partial(
                release.replace, RULE_COUNTS, rule_counts, {"dead": F.count_if("dead")}
            ),
        )
        release.record(
            f"rules/{as_of}",
            {"subjects": decision_metrics["rows"], "dead_rules": rule_metrics["dead"]},
        )
    log.log(
        logging.WARNING if rule_metrics["dead"] else logging.INFO,
        "rules that can never decide: %(dead)d",
        rule_metrics,
    )
    return release.read(RULE_COUNTS)
