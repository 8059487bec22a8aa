"""Test the clinic's late payment fines against hand-calculated examples."""

from collections import Counter, defaultdict
from math import ceil
from statistics import median

import pytest
from pyspark.errors import PySparkException

from duebook.plans.fines.backlog import accrued_fines_unpaid
from duebook.plans.fines.corrections import fines_lost_to_spelling, repeated_fines
from duebook.plans.fines.late_payers import (
    LATE_PAYERS,
    fines_backfill,
    late_payment_fines,
    late_payment_listing,
)
from duebook.plans.fines.pricing import compute_fines_for_year
from duebook.plans.fines.reports import fines_audit_sample, patient_discount_bands
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Warehouse
from tests.support import get_data_folder, read_exported_rows, collect_sorted_rows
from tests.worked_examples import CLINIC_TABLES, with_extra_rows


def test_fines_for_birthdays_partial_days_and_missing_accent(spark, extracts, output):
    fines_df = late_payment_fines(spark, extracts(**CLINIC_TABLES), output)
    assert collect_sorted_rows(
        fines_df, "ate_id", "pac_nombre", "dias_morosidad", "monto_multa"
    ) == [
        (1, "Ana Luz Rojas Vera", 10, 11_760),
        (2, "Ana Luz Rojas Vera", 9, 10_800),
        (3, "Beto  Soto ", 0, 0),
        (4, "Beto  Soto ", 5, 0),
        (10, "Beto  Soto ", 3, 3300),
    ]
    expected_metrics = {
        "report_year": 2023,
        "rows": 5,
        "total": 25_860,
        "published": True,
    }
    assert Warehouse(spark, output).journal == {"fines/2023": expected_metrics}


def test_reload_with_different_parameters_overwrites_table(spark, extracts, output):
    folder = extracts(**CLINIC_TABLES)
    late_payment_fines(spark, folder, output)
    reloaded_df = late_payment_fines(
        spark,
        folder,
        output,
        accreditation_year=2025,
        daily_rates={"medicina general": 10},
    )
    assert collect_sorted_rows(reloaded_df, "ate_id", "monto_multa") == [(7, 160)]


def test_overlapping_bands_fail_only_when_patient_age_is_in_overlap(
    spark, extracts, output
):
    published_rows = collect_sorted_rows(
        late_payment_fines(
            spark,
            extracts(
                **with_extra_rows(CLINIC_TABLES, porc_descto_3ra_edad=[(75, 90, 1)])
            ),
            output,
        )
    )
    overlap_folder = extracts(
        **with_extra_rows(
            CLINIC_TABLES, porc_descto_3ra_edad=[(30, 66, 1), (34, 34, 1)]
        )
    )
    with pytest.raises(
        PySparkException, match="age 65 lies in more than one discount band"
    ):
        late_payment_fines(spark, overlap_folder, output)
    with pytest.raises(
        PySparkException, match="age 34 lies in more than one discount band"
    ):
        accrued_fines_unpaid(spark, overlap_folder).count()
    assert (
        collect_sorted_rows(Warehouse(spark, output).read(LATE_PAYERS))
        == published_rows
    )
    assert collect_sorted_rows(patient_discount_bands(spark, overlap_folder)) == [
        (1, 66, 2, None, None),
        (2, 34, 2, None, None),
    ]


def test_reprocessing_one_year_leaves_other_years_unchanged(spark, extracts, output):
    folder = extracts(**CLINIC_TABLES)
    fines_backfill(spark, folder, output)
    reprocessed_df = fines_backfill(spark, folder, output, daily_rates={})
    assert collect_sorted_rows(reprocessed_df, "report_year", "monto_multa") == [
        (2023, 0)
    ] * 5 + [(2024, 17_600)]


def test_export_preserves_line_order_across_files(large, output):
    listing_df = late_payment_listing(large, get_data_folder("sf0.001"), output)
    line_numbers = [
        row["line_no"] for row in read_exported_rows(output, "late_payment_listing")
    ]
    assert len(listing_df.inputFiles()) > 1
    assert line_numbers == list(range(1, listing_df.count() + 1))


def test_audit_sample_is_unbiased_two_percent_of_each_specialty(spark, folder):
    population = defaultdict(Counter)
    fines_df = compute_fines_for_year(Sources.of(spark, folder), 2023)
    for specialty, visit_id, fine in collect_sorted_rows(
        fines_df, "esp_id", "ate_id", "monto_multa"
    ):
        population[specialty][visit_id] += fine or 0
    sample_sizes = {
        specialty: ceil(len(visits) / 50) for specialty, visits in population.items()
    }
    median_visit_ids = {
        specialty: median(visits) for specialty, visits in population.items()
    }

    sampled_rows = fines_audit_sample(spark, folder).collect()
    assert (
        Counter(specialty for _, specialty in {row[:2] for row in sampled_rows})
        == sample_sizes
    )
    for row in sampled_rows:
        stratum_size = len(population[row.esp_id])
        assert row[2:] == (
            population[row.esp_id][row.ate_id],
            stratum_size,
            stratum_size / sample_sizes[row.esp_id],
        )
    if len(sampled_rows) >= 200:
        assert (
            0.4
            < sum(row.ate_id < median_visit_ids[row.esp_id] for row in sampled_rows)
            / len(sampled_rows)
            < 0.6
        )


def test_reports_duplicate_fine_refunds_and_losses_from_misspellings(spark, extracts):
    duplicate_payments = [
        (10, "2022-12-30", "2023-01-02"),
        (10, "2022-12-30", "2023-01-09"),
        (7, "2023-12-20", "2023-12-22"),
    ]
    folder = extracts(
        **with_extra_rows(CLINIC_TABLES, pago_atencion=duplicate_payments)
    )
    assert collect_sorted_rows(repeated_fines(spark, folder)) == [
        (7, 2, 2, 19_800, 17_600),
        (10, 2, 3, 17_600, 14_300),
    ]
    assert collect_sorted_rows(fines_lost_to_spelling(spark, folder)) == [
        (2023, 3, "Dermatologia", 1200, 1, 5, 6000)
    ]
    next_year_folder = extracts(
        **CLINIC_TABLES | {"pago_atencion": [(4, "2023-12-31", "2024-01-02")]}
    )
    assert collect_sorted_rows(
        fines_lost_to_spelling(spark, next_year_folder), "report_year", "lost"
    ) == [(2024, 2400)]
