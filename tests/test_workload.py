"""Test doctor assignments against hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from duebook.functions.rules import DecisionRule
from duebook.plans.visits.episodes import patient_care_episodes
from duebook.plans.workload.assignment import (
    ASSIGNMENTS,
    ServicePolicy,
    community_service,
    community_service_listing,
)
from duebook.sources.warehouse import Warehouse
from tests.support import at, collect_sorted_rows
from tests.worked_examples import CLINIC_TABLES, with_extra_rows


def test_assigns_destinations_emails_and_sequential_ids(spark, extracts, output):
    input_dir = extracts(**CLINIC_TABLES)
    assignments_df = community_service(spark, input_dir, output)
    assert collect_sorted_rows(assignments_df.drop("unidad", "nombre_medico")) == [
        (
            1,
            "40-4",
            "ATay0000000@medicocktk.cl",
            3,
            "Servicio de Atención Primaria de Urgencia (SAPU)",
        ),
        (
            2,
            "20-2",
            "ATre7654321@medicocktk.cl",
            4,
            "Hospitales del área de la Salud Pública",
        ),
        (3, "30-3", "PSli@medicocktk.cl", 0, "Centros de Salud Familiar (CESFAM)"),
        (
            4,
            "50-K",
            "RAot2223334@medicocktk.cl",
            0,
            "Hospitales del área de la Salud Pública",
        ),
    ]
    warehouse = Warehouse(spark, output)
    assert collect_sorted_rows(warehouse.read(ASSIGNMENTS)) == collect_sorted_rows(
        assignments_df
    )
    assert warehouse.journal["assignments/2023"]["peak"] == 5
    listing = community_service_listing(spark, input_dir, output).collect()
    assert [row.run_medico for row in listing] == ["20-2", "40-4", "30-3", "50-K"]


def test_visits_with_null_doctor_can_set_peak_count(spark, extracts):
    null_doctor_visits = [(100 + index, 1, 1, None, "2023-05-01") for index in range(6)]
    assert (
        community_service(
            spark,
            extracts(**with_extra_rows(CLINIC_TABLES, atencion=null_doctor_visits)),
        ).count()
        == 5
    )


def test_year_without_visits_has_no_assignments(spark, extracts):
    assert community_service(
        spark, extracts(**CLINIC_TABLES), as_of=date(2030, 6, 15)
    ).isEmpty()


def test_destinations_and_mail_domain_are_configurable(spark, extracts):
    policy = ServicePolicy(
        [DecisionRule(["RADIOLOGÍA"], "Posta", up_to=0)],
        default="Hospital",
        mail_domain="example.org",
    )
    assignments_df = community_service(
        spark, extracts(**CLINIC_TABLES), policy=policy
    ).filter("destinacion != 'Hospital'")
    assert collect_sorted_rows(
        assignments_df, "destinacion", "correo_institucional"
    ) == [("Posta", "RAot2223334@example.org")]


@pytest.mark.parametrize(
    ("first_name", "unit", "violations"),
    [
        ("ñ" * 47, "x", {}),
        ("n" * 48, "x", {"nombre_medico is wider than 50": 1}),
        ("n", "", {"unidad is null": 1}),
    ],
    ids=["fits in characters", "too wide", "null"],
)
def test_constraint_violation_is_reported_and_preserves_previous_table(
    spark, extracts, output, first_name, unit, violations
):
    community_service(spark, extracts(**CLINIC_TABLES), output)
    extended_tables = with_extra_rows(
        CLINIC_TABLES,
        medico=[(60, "6", first_name, None, None, None, None, 9)],
        catalogo=[(9, "unidad", unit)],
    )
    assert community_service(spark, extracts(**extended_tables), output).count() == 5
    warehouse = Warehouse(spark, output)
    assert warehouse.journal["assignments/2023"]["violations"] == violations
    assert warehouse.read(ASSIGNMENTS).count() == (4 if violations else 5)


def test_duplicate_ids_are_counted_and_block_publishing(
    spark, extracts, output, monkeypatch
):
    def assign_duplicate_ids(df, order, name):
        return df.withColumn(name, F.least("med_run", F.lit(30)))

    monkeypatch.setattr(
        "duebook.plans.workload.assignment.number_rows", assign_duplicate_ids
    )
    community_service(spark, extracts(**CLINIC_TABLES), output)
    snapshot = Warehouse(spark, output).snapshot()
    assert snapshot.journal["assignments/2023"]["violations"] == {
        "id_med_scomun is repeated": 1
    }
    assert not snapshot.has(ASSIGNMENTS)


def test_gap_over_thirty_days_starts_new_episode(either, extracts):
    timestamps = ["2023-01-01", "2023-01-01", "2023-01-31", "2023-03-02 00:00:01"]
    visits = [
        (index, 1, 1, [7, None, 8, None][index % 4], timestamps[index % 4])
        for index in range(16)
    ]
    assert collect_sorted_rows(
        patient_care_episodes(either, extracts(atencion=visits))
    ) == [
        (1, 1, at(timestamps[0]), at(timestamps[2]), 12, 2),
        (1, 2, at(timestamps[3]), at(timestamps[3]), 4, 0),
    ]
