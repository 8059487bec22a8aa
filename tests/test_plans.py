"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from duebook.catalog import jobs, get_job_sql
from duebook.operators import skew
from duebook.operators.lookups import prefilter_by_keys
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.sources.buckets import create_bucketed_copy
from duebook.sources.schemas import PAYMENTS, VISITS
from duebook.sources.tables import Sources
from tests.support import (
    create_large_scale_session,
    assert_matches_sql,
    assert_scalable_plan,
    get_data_folder,
    plan_of,
)
from tests.worked_examples import CLINIC_TABLES


@pytest.fixture(scope="module")
def even(spark):
    """Return a session that simulates large tables without hot keys."""
    session = create_large_scale_session(spark)
    session.conf.unset(HOT_KEY_ROWS_SETTING)
    return session


@pytest.fixture(scope="module")
def plan(even):
    """Return a function that collects the physical plans of a job's Parquet writes and its result."""

    def collect_job_plans(job_name):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            result_df = jobs()[job_name](even, get_data_folder("sf0.001"))
        return "\n".join(
            map(
                plan_of,
                [*(call.args[0]._df for call in write_spy.call_args_list), result_df],
            )
        )

    return collect_job_plans


def scans(plan, table):
    """Return the pushed filters and projected columns for each scan of a table."""
    matches = re.findall(
        rf"/{table}\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: struct<(.*)>",
        plan,
    )
    return [
        (filters, set(re.findall(r"(\w+):", schema))) for filters, schema in matches
    ]


def count_operators(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "table", "time", "others"),
    [
        (
            "loyalty_rule_scenarios",
            "credito_cliente",
            "fecha_otorga_cred",
            {"nro_cliente", "monto_solicitado"},
        ),
        (
            "fines_by_specialty_month",
            "pago_atencion",
            "fecha_pago",
            {"ate_id", "fecha_venc_pago"},
        ),
        ("agg_group_count", "atencion", "fecha_atencion", {"med_run"}),
    ],
)
def test_year_filter_is_pushed_down_and_columns_are_pruned(
    plan, job, table, time, others
):
    [(filters, columns)] = scans(plan(job), table)
    assert f"GreaterThanOrEqual({time},2023-01-01T00:00)" in filters
    assert columns == {time, *others}


def test_unused_patient_name_columns_are_pruned(plan):
    [(_, columns)] = scans(plan("fines_by_specialty_month"), "paciente")
    assert columns == {"pac_run", "fecha_nacimiento"}


def test_batch_id_range_is_pushed_down(even):
    visits_df = prefilter_by_keys(
        Sources.of(even, get_data_folder("sf0.001")).visits,
        even.range(50, 60).toDF("ate_id"),
        "ate_id",
    )
    [(filters, _)] = scans(plan_of(visits_df), "atencion")
    assert "GreaterThanOrEqual(ate_id,50), LessThanOrEqual(ate_id,59)" in filters


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("derive_password", 0),
        ("check_national_ids", 0),
        ("late_instalment_streaks", 1),
        ("patient_care_episodes", 1),
        ("loan_arrears_aging", 2),
        ("loan_implied_rate", 2),
        ("check_schedule_integrity", 2),
        ("customer_statement", 3),
    ],
)
def test_operations_on_same_key_share_one_shuffle(plan, job, shuffles):
    assert count_operators(plan(job), "Exchange") == shuffles


@pytest.mark.parametrize(
    ("job", "table"),
    [("customer_statement", "instalments"), ("deferral_replay", "deferral_requests")],
)
def test_hot_key_detection_samples_table_once(even, job, table):
    sources = Sources.of(even, get_data_folder("sf0.001"))
    with patch.object(
        skew, "_sample_hot_keys", side_effect=skew._sample_hot_keys
    ) as sample_spy:
        jobs()[job](even, sources)
    assert (
        sum(
            call.args[0] is getattr(sources, table)
            for call in sample_spy.call_args_list
        )
        == 1
    )


def test_listing_is_numbered_and_written_from_one_materialized_copy(even):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        jobs()["late_payment_listing"](even, get_data_folder("sf0.001"))
    listing_df = write_spy.call_args.args[0]._df
    assert all("/unnumbered-" in path for path in listing_df.inputFiles())
    operator_patterns = ("Scan parquet ?", "Exchange", "Sort", r"\w*Join")
    assert [
        count_operators(plan_of(listing_df), pattern) for pattern in operator_patterns
    ] == [1, 1, 1, 0]


def test_last_instalments_are_found_without_sorting(plan):
    assert count_operators(plan("last_instalment_per_loan"), "Sort(Aggregate)?") == 0


def test_top_ten_applies_partial_window_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_fined_patients"))


def test_only_code_lists_age_bands_and_bitmaps_are_broadcast_at_scale(plan):
    def get_broadcast_columns(job):
        return sorted(
            re.findall(
                r"^\(\d+\) BroadcastExchange\nInput \[\d+\]: \[(\w+)",
                plan(job),
                re.MULTILINE,
            )
        )

    assert get_broadcast_columns("deferral_replay") == ["_word"] * 3 + ["cod_credito"]
    assert get_broadcast_columns("top_fined_patients") == ["_word"] * 2 + [
        "age",
        "esp_id",
    ]


def test_primary_key_check_compares_only_duplicate_candidates(even):
    input_files = jobs()["check_primary_key"](
        even, get_data_folder("sf0.01")
    ).inputFiles()
    assert all("/suspects-" in path for path in input_files)
    assert (
        even.read.parquet(*input_files).count()
        < Sources.of(even, get_data_folder("sf0.01")).instalments.count() / 3
    )


def test_prefilter_with_sparse_keys_skips_most_rows_at_scan(even, tmp_path):
    session = even.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.range(0, 4_000_000, numPartitions=20).write.parquet(f"{tmp_path}/history")
    filtered_df = prefilter_by_keys(
        session.read.parquet(f"{tmp_path}/history"),
        session.range(5, 4_000_000, 999_000),
        "id",
    )
    assert len(filtered_df.collect()) == 5
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 4_000_000 / 20


def test_patient_key_skewed_by_single_visit_is_salted(large, extracts):
    payments = [(1, "2023-03-01", "2023-03-11")] * 200
    input_dir = extracts(
        **CLINIC_TABLES
        | {"atencion": CLINIC_TABLES["atencion"][:3], "pago_atencion": payments}
    )
    assert re.search(
        r"hashpartitioning\(pac_run#\d+L, _salt",
        plan_of(jobs()["join_multiway"](large, input_dir)),
    )


def test_bucketed_tables_avoid_shuffle_on_loan_or_visit_key(even, plan, tmp_path):
    input_dir = get_data_folder("sf0.001")
    even.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    bucketed_sources = create_bucketed_copy(Sources.of(even, input_dir), "bucketed")
    for job_name, shuffles_avoided in {
        "loan_arrears_aging": 2,
        "last_instalment_per_loan": 2,
        "overdue_bills_daily": 2,
    }.items():
        result_df = jobs()[job_name](even, bucketed_sources)
        assert (
            count_operators(plan_of(result_df), "Exchange")
            == count_operators(plan(job_name), "Exchange") - shuffles_avoided
        )
        assert_matches_sql(result_df, get_job_sql(jobs()[job_name]), input_dir)


def test_table_with_hot_key_is_not_bucketed(large, awkward, tmp_path):
    large.sql(f"CREATE DATABASE skewed LOCATION '{tmp_path}'")
    bucketed_sources = create_bucketed_copy(
        Sources.of(large, awkward), "skewed", [VISITS, PAYMENTS]
    )
    assert (
        count_operators(
            plan_of(bucketed_sources.visits.groupBy("ate_id").count()), "Exchange"
        )
        == 0
    )
    assert (
        count_operators(
            plan_of(bucketed_sources.payments.groupBy("ate_id").count()), "Exchange"
        )
        == 1
    )


def test_scalability_check_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(100)
    for unscalable_df in (
        df.crossJoin(df),
        df.selectExpr("row_number() OVER (ORDER BY -id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)
