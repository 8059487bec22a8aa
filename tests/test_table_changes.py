"""Tests for reloads, revisions, merges and history loads on stored tables. All personal data is synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException

from duebook.errors import OverlappingBandsError, Refusal, SchemaMismatchError
from duebook.plans.credentials.derivation import CREDENTIALS
from duebook.plans.credentials.issuing import employee_credentials
from duebook.plans.customers.merging import MERGED_RECORDS, customer_records_merge
from duebook.plans.fines.late_payers import LATE_PAYERS, late_payment_fines
from duebook.plans.fines.revisions import (
    VISIT_DISCOUNTS,
    DiscountBand,
    fines_table_migration,
    revise_discount_bands,
)
from duebook.plans.loans.history import (
    CURRENT_VERSIONS,
    CLOSED_VERSIONS,
    read_instalments_as_of,
    load_instalment_history,
)
from duebook.plans.steps.joins import join_range_lookup
from duebook.plans.steps.tables import (
    OPEN_BILLS,
    VISITS_PER_DOCTOR,
    gated_publish,
    recreate_table,
    truncate_reload,
)
from duebook.sources.schemas import (
    BIGINT,
    CUSTOMERS,
    INSTALMENTS,
    LOAN_ID_COLUMN,
    LOANS,
    Table,
)
from duebook.sources.tables import Sources, create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import Stopped, at, collect_sorted_rows, count_file_scans, stopping
from tests.worked_examples import (
    BANK_TABLES,
    CLINIC_TABLES,
    STAFF_TABLES,
    with_extra_rows,
)


def publish_row(warehouse, table_name, row, schema):
    df = create_literal_df(warehouse.spark, [row], schema)
    warehouse.publish(Table.of(table_name, df.schema), df)


def test_schema_change_requires_recreating_table(spark, extracts, output):
    extract_dir = extracts(**CLINIC_TABLES)
    warehouse = Warehouse(spark, output)
    for table in (OPEN_BILLS, VISITS_PER_DOCTOR):
        publish_row(warehouse, table.name, (1, "old"), "ate_id long, note string")
    with pytest.raises(SchemaMismatchError, match="fecha_venc_pago"):
        truncate_reload(spark, extract_dir, output)
    assert collect_sorted_rows(
        warehouse.read(warehouse.snapshot().tables[OPEN_BILLS.name])
    ) == [(1, "old")]
    assert collect_sorted_rows(recreate_table(spark, extract_dir, output))[0] == (
        10,
        1,
        5,
    )
    assert list(warehouse.snapshot().tables[VISITS_PER_DOCTOR.name].columns) == [
        "med_run",
        "uni_id",
        "visits",
    ]


def test_truncate_reload_replaces_rows_and_preserves_schema(spark, extracts, output):
    schema = "note string, fecha_venc_pago timestamp_ntz, ate_id long"
    publish_row(Warehouse(spark, output), OPEN_BILLS.name, ("old", None, 1), schema)
    assert collect_sorted_rows(
        truncate_reload(spark, extracts(**CLINIC_TABLES), output)
    ) == [(None, at("2023-03-01"), 5)]


def test_failed_quality_gate_keeps_previous_table_and_logs_reason(
    spark, extracts, output, caplog
):
    published_rows = collect_sorted_rows(
        gated_publish(spark, extracts(**CLINIC_TABLES), output)
    )
    assert (
        collect_sorted_rows(
            gated_publish(
                spark,
                extracts(**with_extra_rows(CLINIC_TABLES, pago_atencion=[(8,)])),
                output,
            )
        )
        == published_rows
    )
    assert len(published_rows) == 8 and "1 of 9 lack a due date" in caplog.text


def test_load_before_migration_is_rejected_and_logs_missing_column(
    spark, extracts, caplog
):
    assert collect_sorted_rows(
        fines_table_migration(spark, extracts(**CLINIC_TABLES)).drop("table_columns")
    ) == [
        (1, True, 0, 0, 0),
        (2, True, 0, 0, 0),
        (3, False, 0, 0, 0),
        (4, True, 5, 5, 25_860),
        (5, True, 1, 0, 17_600),
    ]
    assert "has no column report_year" in caplog.text


def test_range_lookup_fails_on_overlapping_bands(spark, extracts):
    with pytest.raises(PySparkException, match="age 64 lies in more than one"):
        join_range_lookup(
            spark,
            extracts(
                **CLINIC_TABLES | {"porc_descto_3ra_edad": [(60, 70, 2), (64, 80, 5)]}
            ),
        ).collect()


def test_discount_revision_fails_only_if_visit_matches_multiple_bands(
    spark, extracts, output
):
    extract_dir = extracts(**CLINIC_TABLES)
    added_band = DiscountBand(60, 70, Decimal(3))
    revised_rows = collect_sorted_rows(
        revise_discount_bands(spark, extract_dir, output, added=[added_band])
    )
    assert revised_rows[:3] == [(1, 64, 3), (2, 64, 3), (3, 33, 0)]
    with pytest.raises(OverlappingBandsError, match=r"ages \[64\] of 2 visits"):
        revise_discount_bands(
            spark, extract_dir, output, added=[added_band, added_band]
        )
    assert (
        collect_sorted_rows(Warehouse(spark, output).read(VISIT_DISCOUNTS))
        == revised_rows
    )


def test_merge_prefers_known_customer_type_and_valid_id_over_oldest_record(
    either, extracts, output
):
    variants = [(1, "5", 9), (2, "K", 1), (3, "5", 1)]
    duplicate_customers = [
        (customer_id, 12345678, check_digit, "Ana", None, "Vera", None, customer_type)
        for customer_id, check_digit, customer_type in variants
    ]
    bank_tables = BANK_TABLES | {
        "cliente": [*duplicate_customers, BANK_TABLES["cliente"][3]]
    }
    merged_df = customer_records_merge(either, extracts(**bank_tables), output)
    assert collect_sorted_rows(merged_df) == [
        (3, 12345678, 3, 5, 3_149_999, 5),
        (4, 10000004, 1, 1, 3_000_000, 1),
    ]
    assert collect_sorted_rows(
        Warehouse(either, output).read(MERGED_RECORDS), "nro_cliente", "survivor"
    ) == [(1, 3), (2, 3)]


def test_subsequent_merges_retain_deleted_records_and_update_survivor_id(
    spark, extracts, output
):
    def make_customer_row(customer_id, customer_type):
        return customer_id, 12345678, "5", "Ana", None, "Vera", None, customer_type

    def rerun_merge(*new_records):
        snapshot = warehouse.snapshot()
        customers_df = snapshot.read(CUSTOMERS).union(
            create_literal_df(spark, new_records, CUSTOMERS.schema)
        )
        sources = (
            Sources.of(spark, extract_dir)
            .replacing(CUSTOMERS, customers_df)
            .replacing(LOANS, snapshot.read(LOANS))
        )
        return collect_sorted_rows(
            customer_records_merge(spark, sources, output),
            "nro_cliente",
            "records",
            "loans",
        )

    warehouse = Warehouse(spark, output)
    extract_dir = extracts(
        catalogo=BANK_TABLES["catalogo"],
        cliente=[make_customer_row(1, 9), make_customer_row(2, 9)],
        credito_cliente=[(7, 2)],
    )
    with pytest.raises(Stopped), stopping(output):
        customer_records_merge(spark, extract_dir, output)
    assert warehouse.snapshot().tables == {}
    customer_records_merge(spark, extract_dir, output)
    assert rerun_merge() == [(1, 2, 1)]
    assert collect_sorted_rows(
        warehouse.read(MERGED_RECORDS), "nro_cliente", "survivor"
    ) == [(2, 1)]
    assert rerun_merge(make_customer_row(3, 1)) == [(3, 3, 1)]
    assert collect_sorted_rows(
        warehouse.read(MERGED_RECORDS), "nro_cliente", "survivor"
    ) == [(1, 3), (2, 3)]


@pytest.mark.parametrize(
    ("job", "table"),
    [(late_payment_fines, LATE_PAYERS), (employee_credentials, CREDENTIALS)],
)
def test_jobs_preserve_stored_schema_on_reload(spark, extracts, output, job, table):
    warehouse = Warehouse(spark, output)
    extended_table = Table(table.name, {**table.columns, "report_year": BIGINT})
    warehouse.publish(
        extended_table, create_literal_df(spark, [], extended_table.schema)
    )
    assert job(spark, extracts(**CLINIC_TABLES, **STAFF_TABLES), output).count() > 0
    assert warehouse.snapshot().tables[table.name].columns == extended_table.columns


def test_history_tracks_inserts_updates_and_deletes(spark, extracts, output):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    warehouse = Warehouse(spark, output)
    january_dir = extracts(
        cuota_credito_cliente=[(1, 1, None, 5), (1, 2, None, 5), (2, 1, None, None)]
    )
    february_dir = extracts(
        cuota_credito_cliente=[
            (1, 2, None, 5),
            (1, 2, None, 6),
            (2, 1, None, None),
            (3, 1, None, 7),
        ]
    )
    load_instalment_history(spark, january_dir, output, as_of=january)
    with pytest.raises(Stopped), stopping(output):
        load_instalment_history(spark, february_dir, output, as_of=february)
    for _ in range(2):
        history_df = load_instalment_history(
            spark, february_dir, output, as_of=february
        )
        assert collect_sorted_rows(
            history_df,
            "nro_solic_credito",
            "nro_cuota",
            "valor_cuota",
            "valid_from",
            "ended_by",
        ) == [
            (1, 1, 5, at("2024-01-01"), "delete"),
            (1, 2, 5, at("2024-01-01"), "update"),
            (1, 2, 6, at("2024-02-01"), None),
            (2, 1, None, at("2024-01-01"), None),
            (3, 1, 7, at("2024-02-01"), None),
        ]
    assert set(warehouse.journal["instalment-history/2024-02-01"].values()) == {1}
    assert collect_sorted_rows(
        read_instalments_as_of(warehouse.snapshot(), date(2024, 1, 31)), "valor_cuota"
    ) == [(5,), (5,), (None,)]
    with pytest.raises(Refusal, match="later than"):
        load_instalment_history(spark, january_dir, output, as_of=date(2024, 1, 15))


def test_history_load_scans_joined_extract_and_history_once_each(
    large, extracts, output
):
    sources = Sources.of(
        large,
        extracts(
            cuota_credito_cliente=[(1, 1), (1, 2), (2, 1)], credito_cliente=[(1,)]
        ),
    )
    joined_sources = sources.replacing(
        INSTALMENTS,
        sources.instalments.join(sources.loans, LOAN_ID_COLUMN, "left_semi"),
    )
    load_history = partial(load_instalment_history, large, joined_sources, output)
    assert (
        count_file_scans(
            large,
            partial(load_history, as_of=date(2024, 1, 1)),
            f"/{LOANS.name}.parquet",
        )
        == 1
    )
    assert (
        count_file_scans(large, partial(load_history, as_of=date(2024, 2, 1)), output)
        == 1
    )


def test_initial_history_load_from_files_scans_only_the_extract(
    large, extracts, output
):
    extract_dir = extracts(cuota_credito_cliente=[(1, 1), (1, 2), (2, 1)])
    assert (
        count_file_scans(
            large, lambda: load_instalment_history(large, extract_dir, output), "/"
        )
        == 2
    )
    assert set(Warehouse(large, output).snapshot().tables) == {
        CURRENT_VERSIONS.name,
        CLOSED_VERSIONS.name,
    }


def test_history_handles_null_keys_duplicates_and_empty_extracts(
    either, extracts, output
):
    edge_case_dir = extracts(
        cuota_credito_cliente=[(1, 1), (1, 1), (1, None), (1, None), (None, 1)]
    )
    empty_dir = extracts()
    for day, extract_dir in enumerate(
        [empty_dir, edge_case_dir, edge_case_dir, empty_dir, edge_case_dir], 1
    ):
        history_df = load_instalment_history(
            either, extract_dir, output, as_of=date(2024, 1, day)
        )
    # Null keys never match, so each load records those rows as deleted and reinserted.
    null_key_versions = [(2, 3, "delete"), (3, 4, "delete"), (5, None, None)]
    assert collect_sorted_rows(
        history_df.selectExpr(
            *INSTALMENTS.key, "day(valid_from)", "day(valid_to)", "ended_by"
        )
    ) == [
        (1, 1, 2, 4, "delete"),
        (1, 1, 5, None, None),
        *(
            (*key, *version)
            for key in [(1, None), (None, 1)]
            for version in null_key_versions
        ),
    ]
    expected_counts = [
        (0, 0, 0, 0),
        (3, 0, 0, 0),
        (2, 0, 2, 1),
        (0, 0, 3, 0),
        (3, 0, 0, 0),
    ]
    metric_names = ("inserted", "updated", "deleted", "unchanged")
    assert list(Warehouse(either, output).journal.values()) == [
        dict(zip(metric_names, load_counts)) for load_counts in expected_counts
    ]
