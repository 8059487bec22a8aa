"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.models.demand import visit_demand_forecast
from duebook.models.late_payment import (
    build_labeled_bills,
    late_payment_risk,
    score_bills,
)
from duebook.models.loan_default import loan_default_risk
from duebook.models.segments import Segmentation, borrower_segments
from duebook.sources import schemas
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_data_folder,
    collect_sorted_rows,
    submit_selected_jobs,
)

# Reference SQL for each model's output, excluding the last column (the prediction).
LABEL_QUERIES = {
    late_payment_risk: """
        SELECT ate_id, coalesce(min(fecha_pago) > min(fecha_venc_pago), true) AS is_late
        FROM pago_atencion JOIN atencion USING (ate_id)
        GROUP BY ate_id
        HAVING min(fecha_venc_pago) >= '2024-01-01' AND min(fecha_venc_pago) < '2024-06-15'
    """,
    loan_default_risk: """
        SELECT nro_solic_credito, bool_or(paid IS NULL OR paid > due + INTERVAL 30 DAY) AS defaulted
        FROM (SELECT nro_solic_credito, max(fecha_venc_cuota) AS due, max(fecha_pago_cuota) AS paid
              FROM cuota_credito_cliente GROUP BY nro_solic_credito, nro_cuota)
        JOIN credito_cliente USING (nro_solic_credito)
        WHERE fecha_otorga_cred < '2024-01-01' AND due >= '2024-01-01' AND due < '2024-05-01'
        GROUP BY ALL
    """,
    visit_demand_forecast: """
        SELECT c.esp_id, visit_date, count(ate_id) AS actual
        FROM (SELECT codigo AS esp_id, DATE '2024-05-18' + unnest(range(28))::INTEGER AS visit_date
              FROM catalogo WHERE lista = 'especialidad') c
        LEFT JOIN atencion a ON a.esp_id = c.esp_id AND fecha_atencion::DATE = visit_date
        GROUP BY ALL
    """,
    borrower_segments: """
        SELECT nro_cliente, count(*) AS loans, sum(monto_solicitado)::BIGINT AS amount,
               date_sub('day', max(fecha_otorga_cred), TIMESTAMP '2024-06-15') AS idle_days
        FROM credito_cliente JOIN cliente USING (nro_cliente)
        WHERE monto_solicitado > 0 AND fecha_otorga_cred < '2024-06-15'
        GROUP BY ALL
    """,
}
MAX_PREDICTIONS = {"risk": 1, "segment": 4, "forecast": 1000}


class TestOnAwkwardAndOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, large, awkward, empty):
        yield from submit_selected_jobs(
            request,
            lambda job: {
                input_dir: job(large, input_dir) for input_dir in (awkward, empty)
            },
        )

    @pytest.mark.parametrize("job", LABEL_QUERIES, ids=lambda job: job.__name__)
    def test_every_row_has_prediction_in_range(self, results, job):
        for input_dir, result_df in results[job].result().items():
            prediction_column = result_df.columns[-1]
            assert_matches_sql(
                result_df.drop(prediction_column), LABEL_QUERIES[job], input_dir
            )
            assert all(
                0 <= value <= MAX_PREDICTIONS[prediction_column]
                for (value,) in collect_sorted_rows(result_df, prediction_column)
            )


def compute_roc_auc(scores, label_column):
    positives = scores[label_column].sum()
    negatives = (~scores[label_column]).sum()
    return (
        scores.risk.rank()[scores[label_column]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def blanked(df, condition, *columns):
    return df.withColumns(
        {
            name: F.when(F.expr(condition), None).otherwise(F.col(name))
            for name in columns
        }
    )


def test_late_payment_model_is_accurate_without_data_leakage(spark, output):
    sources = Sources.of(spark, get_data_folder("sf0.01"))
    scored_df = late_payment_risk(spark, sources, output)
    scores = scored_df.toPandas()
    snapshot = Warehouse(spark, output).snapshot()
    assert compute_roc_auc(scores, "is_late") >= 0.72
    assert scores.risk.mean() == pytest.approx(scores.is_late.mean(), abs=0.03)
    reported_auc = snapshot.journal["quality/late_payment_risk"]["roc_auc"]
    assert reported_auc == pytest.approx(compute_roc_auc(scores, "is_late"), abs=0.001)

    expected_risks = collect_sorted_rows(scored_df, "ate_id", "risk")
    holdout_df = build_labeled_bills(sources, PROCESS_DATE).where(
        "year(fecha_venc_pago) = 2024"
    )
    assert (
        collect_sorted_rows(
            score_bills(holdout_df, sources, snapshot), "ate_id", "risk"
        )
        == expected_risks
    )
    masked_payments_df = blanked(
        sources.payments, "year(fecha_venc_pago) >= 2024", "fecha_pago"
    )
    assert (
        collect_sorted_rows(
            late_payment_risk(
                spark, sources.replacing(schemas.PAYMENTS, masked_payments_df)
            ),
            "ate_id",
            "risk",
        )
        == expected_risks
    )


def test_loan_default_model_is_accurate_without_data_leakage(spark):
    sources = Sources.of(spark, get_data_folder("sf0.01"))
    columns = (schemas.LOAN_ID_COLUMN, "risk")
    scored_df = loan_default_risk(spark, sources)
    assert compute_roc_auc(scored_df.toPandas(), "defaulted") >= 0.75

    masked_instalments_df = blanked(
        sources.instalments,
        "year(fecha_pago_cuota) >= 2024",
        *list(schemas.INSTALMENTS.columns)[4:],
    )
    prior_loans_df = sources.loans.where("year(fecha_otorga_cred) < 2024")
    sources_at_cutoff = sources.replacing(
        schemas.INSTALMENTS, masked_instalments_df
    ).replacing(schemas.LOANS, prior_loans_df)
    assert collect_sorted_rows(
        loan_default_risk(spark, sources_at_cutoff), *columns
    ) == collect_sorted_rows(scored_df, *columns)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, output):
    input_dir = get_data_folder("sf0.1")
    columns = ("esp_id", "visit_date", "forecast")
    forecast_df = visit_demand_forecast(spark, input_dir, output)
    recent_visits_sql = "FROM atencion WHERE fecha_atencion >= '2024-04-20' AND fecha_atencion < '2024-05-18'"
    daily_means = dict(
        connect_duckdb(input_dir)
        .sql(f"SELECT esp_id, count(*) / 28 {recent_visits_sql} GROUP BY ALL")
        .fetchall()
    )
    forecast_sse = sum(
        (row.actual - row.forecast) ** 2 for row in forecast_df.collect()
    )
    baseline_sse = sum(
        (row.actual - daily_means.get(row.esp_id, 0)) ** 2
        for row in forecast_df.collect()
    )
    assert forecast_sse <= baseline_sse / 4
    metrics = Warehouse(spark, output).journal["quality/visit_forecast"]
    assert (metrics["forecast"], metrics["plain_mean"]) == pytest.approx(
        (forecast_sse, baseline_sse)
    )

    sources = Sources.of(spark, input_dir)
    sources_at_cutoff = sources.replacing(
        schemas.VISITS, sources.visits.where("fecha_atencion < '2024-05-18'")
    )
    assert collect_sorted_rows(
        visit_demand_forecast(spark, sources_at_cutoff), *columns
    ) == collect_sorted_rows(forecast_df, *columns)


def test_forecast_is_zero_for_specialty_without_history(spark, extracts):
    input_dir = extracts(
        catalogo=[(1, "especialidad", "Nueva")], atencion=[(1, 1, 1, 1, "2024-05-18")]
    )
    assert set(
        collect_sorted_rows(visit_demand_forecast(spark, input_dir), "forecast")
    ) == {(0.0,)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, output, scale
):
    segmented_df = borrower_segments(spark, get_data_folder(scale), output)
    borrowers = segmented_df.toPandas()
    features = np.column_stack(
        [np.log(borrowers.loans), np.log(borrowers.amount), borrowers.idle_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(borrowers.segment) == set(range(5))
    centroids = np.array(
        [features[borrowers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == borrowers.segment).mean() >= 0.98
    assert ((features - centroids[borrowers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()

    saved_model = Segmentation.saved_in(Warehouse(spark, output))
    assert collect_sorted_rows(
        saved_model.place(segmented_df.drop("segment"))
    ) == collect_sorted_rows(segmented_df)


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_borrowers_with_identical_features_share_segment(spark, extracts, amounts):
    loans = [(key, key, 1, "2023-01-01", amount) for key, amount in enumerate(amounts)]
    segmented_df = borrower_segments(
        spark, extracts(cliente=[loan[:1] for loan in loans], credito_cliente=loans)
    )
    assert (
        len(set(collect_sorted_rows(segmented_df, "segment")))
        == len(set(collect_sorted_rows(segmented_df, "amount", "segment")))
        == len(set(amounts))
    )
