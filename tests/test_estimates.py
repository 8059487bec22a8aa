"""Compare estimates with exact results: groups and counts must match, and errors must stay within bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from duebook.catalog import get_job_sql
from duebook.plans.fines.backlog import approx_days_late_percentiles, bill_payment_curve
from duebook.plans.loyalty.points import loyalty_points_backfill
from duebook.plans.loyalty.reports import approx_borrowing_percentiles
from duebook.plans.visits.sketches import (
    approx_distinct_patients,
    approx_frequent_visit_keys,
)
from tests.support import connect_duckdb, collect_sorted_rows

RANK_ERROR = 0.005


def query_duckdb(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_is_percentile(estimate, quantile, sorted_values):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) <= quantile + RANK_ERROR
        and upper_rank / len(sorted_values) >= quantile - RANK_ERROR
    )


def test_distinct_patient_counts_are_within_tolerance(spark, folder):
    exact_counts = query_duckdb(
        folder,
        """
        SELECT ['detail', 'specialty', 'year', 'total'][grouping(esp_id, seen) + 1], esp_id, seen,
               count(*), count(DISTINCT pac_run)
        FROM (SELECT esp_id, pac_run, year(fecha_atencion) AS seen FROM atencion)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY CUBE (esp_id, seen) HAVING count(*) > 0 ORDER BY ALL
        """,
    )
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert collect_sorted_rows(approx_distinct_patients(spark, folder)) == expected


def test_frequent_visit_keys_are_within_tolerance(spark, folder):
    visits = query_duckdb(
        folder,
        "SELECT year(fecha_atencion) AS seen, pac_run, med_run FROM atencion WHERE seen IS NOT NULL",
    )
    visits_per_year = Counter(year for year, *_ in visits)
    exact_counts = Counter(
        (year, *column_and_id)
        for year, *ids in visits
        for column_and_id in zip(("pac_run", "med_run"), ids)
    )
    frequencies = {
        key: count / visits_per_year[key[0]]
        for key, count in exact_counts.items()
        if key[2] is not None
    }

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_frequent_visit_keys(spark, folder))
    }
    assert set(actual) >= {
        key for key, frequency in frequencies.items() if frequency >= 0.01
    }
    for key, (year_visits, estimate) in actual.items():
        assert frequencies[key] >= 0.005 and year_visits == visits_per_year[key[0]]
        assert abs(estimate - exact_counts[key]) <= 0.0025 * year_visits


def test_days_late_percentiles_are_within_rank_error(spark, folder):
    groups = query_duckdb(
        folder,
        """
        SELECT esp_id, year(fecha_pago), list_sort(list(date_sub('day', fecha_venc_pago, fecha_pago)))
        FROM pago_atencion JOIN atencion USING (ate_id)
        WHERE fecha_pago > fecha_venc_pago AND esp_id IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, (*key, delays) in zip(
        collect_sorted_rows(approx_days_late_percentiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:4] == (*key, len(delays), delays[-1])
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert_is_percentile(estimate, quantile, delays)


def test_borrowing_tertiles_are_within_rank_error(spark, folder):
    groups = query_duckdb(
        folder,
        f"""
        SELECT cod_tipo_cliente, loan_year, list_sort(list(amount))
        FROM ({get_job_sql(loyalty_points_backfill)}) JOIN cliente USING (nro_cliente)
        WHERE amount > 0 GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, (*key, amounts) in zip(
        collect_sorted_rows(approx_borrowing_percentiles(spark, folder)),
        groups,
        strict=True,
    ):
        tail_counts = sum(amount < 1_000_000 for amount in amounts), sum(
            amount > 3_000_000 for amount in amounts
        )
        assert row[:5] == (*key, len(amounts), *tail_counts)
        for estimate, quantile in zip(row[5:], (1 / 3, 2 / 3), strict=True):
            assert_is_percentile(estimate, quantile, amounts)


def test_payment_curve_matches_kaplan_meier_reference(spark, folder):
    groups = query_duckdb(
        folder,
        """
        SELECT esp_id, list((greatest(date_sub('day', due, least(paid, cut)), 0), coalesce(paid < cut, false)))
        FROM (SELECT ate_id, min(fecha_venc_pago) AS due, min(fecha_pago) AS paid, TIMESTAMP '2024-06-15' AS cut
              FROM pago_atencion GROUP BY ate_id)
        JOIN atencion USING (ate_id)
        WHERE due < cut AND esp_id IS NOT NULL GROUP BY esp_id ORDER BY esp_id
        """,
    )
    expected = []
    for specialty, bills in groups:
        exit_counts, open_bills, survival_probability = Counter(bills), len(bills), 1.0
        for day in sorted({day for day, _ in exit_counts}):
            survival_probability *= 1 - exit_counts[day, True] / open_bills
            expected.append(
                (
                    specialty,
                    day,
                    open_bills,
                    exit_counts[day, True],
                    pytest.approx(survival_probability),
                )
            )
            open_bills -= exit_counts[day, True] + exit_counts[day, False]
    assert collect_sorted_rows(bill_payment_curve(spark, folder)) == expected
