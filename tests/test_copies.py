"""Tests for year-partitioned and pseudonymized copies of the source tables. All secrets are dummy test values."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.catalog import get_job_sql
from duebook.cli import main
from duebook.errors import IncompleteRunError, Refusal
from duebook.operators.aliases import with_aliases
from duebook.operators.ranges import HIGHEST, LOWEST
from duebook.operators.skew import estimate_row_count, find_hot_keys, cache_key_counts
from duebook.plans.batches.yearly import yearly_fact_store
from duebook.plans.fines.late_payers import late_payment_fines
from duebook.plans.loyalty.points import loyalty_points
from duebook.plans.loyalty.scoring import filter_loans_by_year
from duebook.plans.visits import pseudonyms
from duebook.plans.visits.pseudonyms import (
    CLINIC_TABLES,
    PERSONAL_COLUMNS,
    pseudonymize_clinic_tables,
)
from duebook.plans.workload.assignment import community_service
from duebook.sources.schemas import DOCTORS, LOANS, PATIENTS, PAYMENTS, VISITS
from duebook.sources.tables import Sources, create_literal_df
from duebook.sources.warehouse import Warehouse
from duebook.sources.yearly import (
    YearlySources,
    with_year_partitioning,
    sync_yearly_partitions,
)
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    get_data_folder,
    collect_sorted_rows,
    collect_scan_metrics,
    count_file_scans,
)


@pytest.fixture(scope="module")
def facts(metered, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("facts"))
    for _ in range(2):
        yearly_fact_store(metered, get_data_folder("sf0.01"), output)
    return output


@pytest.fixture(scope="module")
def store(metered, facts):
    return YearlySources(
        Warehouse(metered, facts).snapshot(),
        Sources.of(metered, get_data_folder("sf0.01")),
    )


def test_calendar_and_bank_year_filters_prune_to_one_partition(store):
    calendar_year_df = store.around_year(LOANS, 2023)
    bank_year_df = filter_loans_by_year(calendar_year_df, 2023)
    assert (
        collect_scan_metrics(calendar_year_df, "numPartitions")
        == collect_scan_metrics(bank_year_df, "numPartitions")
        == [1]
    )
    excluded_timestamps = [
        ts
        for (ts,) in collect_sorted_rows(
            calendar_year_df.exceptAll(bank_year_df), "fecha_otorga_cred"
        )
    ]
    assert excluded_timestamps and all(
        (ts.month, ts.day) == (12, 31) for ts in excluded_timestamps
    )


def test_filtering_by_years_from_another_table_prunes_partitions(
    metered, store, tmp_path
):
    create_literal_df(
        metered, zip([2021, 2023, 2023, 1800, None]), "fact_year int"
    ).write.parquet(f"{tmp_path}/years")
    visits_df = store.in_years(VISITS, metered.read.parquet(f"{tmp_path}/years"))
    assert collect_scan_metrics(visits_df, "numPartitions")[0] == 2
    assert (
        visits_df.count()
        == store.visits.filter(F.year("fecha_atencion").isin(2021, 2023)).count()
        > 0
    )


@pytest.mark.parametrize("job", [loyalty_points, late_payment_fines, community_service])
def test_yearly_jobs_request_only_their_year_and_match_sql(
    metered, store, job, monkeypatch
):
    requested_years = []
    around_year = store.around_year
    monkeypatch.setattr(
        store,
        "around_year",
        lambda table, year: requested_years.append(year) or around_year(table, year),
    )
    assert_matches_sql(job(metered, store), get_job_sql(job), get_data_folder("sf0.01"))
    assert requested_years == [2023]


def test_sync_rewrites_only_changed_year_partitions(spark, extracts, output):
    warehouse = Warehouse(spark, output)
    unchanged_visits = [(1, 1, 1, 1, "2020-05-01")] * 2

    def sync_visits(*visits):
        sources = Sources.of(spark, extracts(atencion=visits))
        sync_yearly_partitions(sources, warehouse)
        snapshot = warehouse.snapshot()
        assert collect_sorted_rows(
            YearlySources(snapshot, sources).visits
        ) == collect_sorted_rows(sources.visits)
        return snapshot.journal[f"facts/{VISITS.name}"]["changed"], set(
            snapshot.locations(with_year_partitioning(VISITS))
        )

    # The only change in 2021 is a value moving to an adjacent column.
    _, paths_before = sync_visits(
        *unchanged_visits,
        (2, None, 1, 1, "2021-12-31 23:59"),
        (3, 1, 1, 1, "2022-01-01"),
        (4, 1, 1, 1),
    )
    updated_visits = [
        (2, 1, None, 1, "2021-12-31 23:59"),
        (3, 1, 1, 1, "2023-01-01"),
        (5, 1, 1, 1),
        *unchanged_visits,
    ]
    changed_years, paths_after = sync_visits(*updated_visits)
    assert changed_years == [2021, 2022, 2023, None] and [
        Path(path).name for path in paths_before & paths_after
    ] == ["fact_year=2020"]
    assert sync_visits(*updated_visits[::-1]) == ([], paths_after)


def test_cli_accepts_fact_store_and_rejects_folder_without_one(facts, output):
    command = [
        "run",
        "loyalty_points",
        "--source",
        get_data_folder("sf0.01"),
        "--output",
        output,
        "--facts",
    ]
    assert (main([*command, output]), main([*command, facts])) == (1, 0)


def test_aliases_are_one_to_one_unordered_and_depend_only_on_id_and_secret(spark):
    def get_aliases(ids, secret):
        return dict(
            with_aliases(
                create_literal_df(spark, zip(ids, ids), "id long, run long"),
                "run",
                secret,
            ).collect()
        )

    ids = [LOWEST, HIGHEST, *range(-5, 3000)]
    aliases = get_aliases(ids, "one")
    other_aliases = get_aliases(ids, "other")
    assert len({*ids, *aliases.values(), *other_aliases.values()}) == 3 * len(ids)
    assert get_aliases([7, None], "one") == {7: aliases[7], None: None}
    assert (
        abs(
            np.corrcoef(range(3000), np.argsort([aliases[key] for key in range(3000)]))[
                0, 1
            ]
        )
        < 0.1
    )


def test_pseudonymization_preserves_relationships_and_fines_and_removes_pii(
    large, awkward, output
):
    visits_df = pseudonymize_clinic_tables(large, awkward, output, secret="swordfish")
    assert_scalable_plan(visits_df)
    expected_sql = f"""
        SELECT ate_id, EXISTS (FROM paciente p WHERE p.pac_run = a.pac_run) AS patient_known,
               EXISTS (FROM medico m WHERE m.med_run = a.med_run) AS doctor_known,
               count(pac_run) OVER (PARTITION BY pac_run) AS patient_visits,
               (SELECT coalesce(sum(monto_multa), 0) FROM ({get_job_sql(late_payment_fines)}) f
                WHERE f.ate_id = a.ate_id)::BIGINT AS fines
        FROM atencion a
    """
    assert_matches_sql(visits_df.drop("pac_alias", "med_alias"), expected_sql, awkward)
    snapshot = Warehouse(large, output).snapshot()
    sources = Sources.of(large, awkward)
    assert {name: table.columns for name, table in snapshot.tables.items()} == {
        t.name: t.columns for t in CLINIC_TABLES
    }
    assert set(collect_sorted_rows(snapshot.read(DOCTORS), *PERSONAL_COLUMNS)) == {
        (None,) * len(PERSONAL_COLUMNS)
    }
    assert set(collect_sorted_rows(snapshot.read(VISITS), "pac_run")) & set(
        collect_sorted_rows(sources.visits, "pac_run")
    ) <= {(None,)}
    assert not any(
        b"swordfish" in path.read_bytes()
        for path in Path(output).rglob("*")
        if path.is_file()
    )


def test_nothing_is_published_on_missing_secret_or_alias_collision(
    spark, awkward, output, monkeypatch
):
    with pytest.raises(Refusal, match="give a secret"):
        pseudonymize_clinic_tables(spark, awkward, output)
    monkeypatch.setattr(
        pseudonyms,
        "with_aliases",
        lambda df, column, _: df.withColumn(column, F.col(column) % 2),
    )
    with pytest.raises(IncompleteRunError, match="share an alias"):
        pseudonymize_clinic_tables(spark, awkward, output, secret="swordfish")
    assert Warehouse(spark, output).version == 0


def test_validation_adds_one_scan_each_of_source_and_copied_visits(
    large, awkward, output
):
    def run_job():
        pseudonymize_clinic_tables(large, awkward, output, secret="swordfish").collect()

    assert count_file_scans(large, run_job, f"{awkward}/{VISITS.name}.parquet") == 2
    assert count_file_scans(large, run_job, f"{output}/{VISITS.name}/") == 3


@pytest.mark.parametrize(("table", "scans"), [(PAYMENTS.name, 1), (PATIENTS.name, 2)])
def test_row_counts_need_no_extra_source_scan(spark, awkward, table, scans):
    def run_job():
        pseudonymize_clinic_tables(spark, awkward, secret="swordfish")

    assert count_file_scans(spark, run_job, f"{awkward}/{table}.parquet") == scans


def test_hot_keys_from_cached_counts_match_full_sample_including_null(large, extracts):
    rows = [
        (visit_id, 7 if visit_id % 2 else None, None, 8 if visit_id < 40 else visit_id)
        for visit_id in range(60)
    ]
    folder = extracts(atencion=rows)
    sampled_df, precounted_df = (Sources.of(large, folder).visits for _ in range(2))
    cache_key_counts(
        precounted_df,
        pseudonyms.NATIONAL_IDS,
        pseudonyms._count_visits_per_id(Sources.of(large, folder)),
        len(rows),
    )
    assert (
        count_file_scans(large, lambda: find_hot_keys(precounted_df, "med_run"), folder)
        == 0
    )
    for column, hot_key_count in (("pac_run", 2), ("med_run", 1)):
        assert (
            find_hot_keys(precounted_df, column) == find_hot_keys(sampled_df, column)
            and len(find_hot_keys(precounted_df, column)) == hot_key_count
        )
        assert estimate_row_count(precounted_df, column) == estimate_row_count(
            sampled_df, column
        )


@pytest.mark.parametrize("table", CLINIC_TABLES, ids=lambda table: table.name)
def test_nothing_is_published_on_row_count_mismatch(
    spark, awkward, output, monkeypatch, table
):
    original_copy = pseudonyms._copy

    def copy_with_missing_row(release, target_table, df, secret):
        return original_copy(
            release, target_table, df.offset(1) if target_table is table else df, secret
        )

    monkeypatch.setattr(pseudonyms, "_copy", copy_with_missing_row)
    with pytest.raises(IncompleteRunError, match=f"copy of {table.name} has lost rows"):
        pseudonymize_clinic_tables(spark, awkward, output, secret="swordfish")
    assert Warehouse(spark, output).version == 0


def test_visit_joins_handle_null_unmatched_shared_and_duplicate_ids(
    either, extracts, empty
):
    visits = [
        (1, 7, None, 7),
        (2, 7, None, 9),
        (3, 8, None, None),
        (4, 9, None, 7),
        (5, None, None, 7),
        (6,),
    ]
    folder = extracts(
        paciente=[(6,), (7,), (8,), (8,), (None,)],
        medico=[(7,), (None,)],
        atencion=visits,
    )
    joined_df = pseudonymize_clinic_tables(either, folder, secret="swordfish")
    assert collect_sorted_rows(
        joined_df, "ate_id", "patient_known", "doctor_known", "patient_visits"
    ) == [
        (1, True, True, 2),
        (2, True, False, 2),
        *[(3, True, False, 1)] * 2,
        (4, False, True, 1),
        (5, False, True, 0),
        (6, False, False, 0),
    ]
    assert (
        collect_sorted_rows(
            pseudonymize_clinic_tables(either, empty, secret="swordfish")
        )
        == []
    )
