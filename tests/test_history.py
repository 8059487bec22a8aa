"""The keyed store follows the extracts range by range, and the bank's streams answer from it."""

from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.catalog import get_job_sql
from duebook.errors import Refusal
from duebook.plans.customers.history import HistoryStoreSources, bank_history_refresh
from duebook.plans.deferral.assessment import deferral_request_outcomes
from duebook.plans.loyalty.points import loyalty_request_outcomes
from duebook.sources import schemas
from duebook.sources.schemas import BIGINT, Table
from duebook.sources.tables import Sources, create_literal_df
from duebook.sources.warehouse import Snapshot, Warehouse
from duebook.streaming import bank
from duebook.streaming.feeds import Pace
from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    append_extract_file,
    read_raw_rows,
    collect_sorted_rows,
    collect_scan_metrics,
    submit_selected_jobs,
)
from tests.worked_examples import BANK_TABLES, with_extra_rows

ENTRIES = Table("entries", {"key": BIGINT, "value": BIGINT}, sought_by="key")

STREAM_SOURCES = {
    bank.stream_loyalty_points: schemas.LOANS,
    bank.stream_loyalty_requests: schemas.LOYALTY_REQUESTS,
    bank.stream_instalment_deferral: schemas.DEFERRAL_REQUESTS,
}


def test_a_refresh_rewrites_just_the_ranges_that_differ(large, output):
    warehouse = Warehouse(large, output)

    def refreshed(rows):
        """The rows written, and the numbers of folders that went and came."""
        before = set(warehouse.snapshot().locations(ENTRIES))
        with warehouse.release() as release:
            figures = release.refresh(ENTRIES, rows)
        after = set(release.locations(ENTRIES))
        assert read_raw_rows(after) == collect_sorted_rows(rows) and figures[
            "rows"
        ] == len(read_raw_rows(after))
        assert figures["written"] == len(read_raw_rows(after - before))
        return figures["written"], len(before - after), len(after - before)

    rows = large.range(12_000).selectExpr("id AS key", "0L AS value")
    written, _, ranges = refreshed(rows)
    assert written == 12_000 and ranges > 4
    assert refreshed(rows.orderBy(F.desc("key"))) == (0, 0, 0)

    # An updated value, a second copy of a row and a null key each touch one range.
    rows = rows.withColumn("value", F.when(F.col("key") != 6000, F.col("value")))
    rows = rows.union(
        create_literal_df(large, [(11_999, 0), (None, 5)], ENTRIES.schema)
    )
    assert refreshed(rows)[1:] == (3, 3)

    rows = rows.filter("key IS NULL OR key NOT BETWEEN 3000 AND 9000")
    _, gone, come = refreshed(rows)
    assert gone > come == 2

    _, gone, come = refreshed(
        rows.union(large.range(20_000, 30_000).selectExpr("id", "1L"))
    )
    assert gone == 1 and come > 3
    assert refreshed(rows.limit(0))[::2] == (0, 0)


class TestStreamsWithNothingButTheirFeedAndTheStore:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward, tmp_path_factory):
        place = tmp_path_factory.mktemp("keyed")
        tables = generate_edge_case_rows(seed=1)
        bank_history_refresh(spark, awkward, str(place / "history"))

        def run(job):
            feed = STREAM_SOURCES[job]
            folder = str(place / job.__name__)
            for part in range(2):
                append_extract_file(folder, feed, tables[feed.name][part::2])
            return job(
                spark,
                folder,
                history=str(place / "history"),
                pace=Pace(files_per_batch=1),
            ).toArrow()

        yield from submit_selected_jobs(request, run)

    @pytest.mark.parametrize("job", STREAM_SOURCES, ids=lambda job: job.__name__)
    def test_the_result_is_that_of_the_extracts(self, results, job, awkward):
        assert_matches_sql(results[job].result(), get_job_sql(job), awkward)


def test_the_next_batch_sees_a_refresh_and_adds_no_folder_of_decisions(
    spark, extracts, output, tmp_path
):
    feed = str(tmp_path / "feed")
    history = str(tmp_path / "history")
    requests = [(1, "2024-06-01", 2, 21, 1), (2, "2024-06-01", 6, 61, 1)]
    bank_history_refresh(spark, extracts(**BANK_TABLES), history)
    append_extract_file(feed, schemas.DEFERRAL_REQUESTS, requests)
    bank.stream_instalment_deferral(spark, feed, output, history=history)

    later = extracts(
        **with_extra_rows(
            BANK_TABLES, cuota_credito_cliente=[(61, 1, "2024-05-15", 500)]
        )
    )
    changed = bank_history_refresh(spark, later, history).filter("written_rows > 0")
    assert collect_sorted_rows(changed) == [("instalments_by_loan", 8, 8)]
    append_extract_file(
        feed,
        schemas.DEFERRAL_REQUESTS,
        [*requests, (3, "2024-06-02", 6, 61, 1), (4, "2024-06-02", 6, None, 1)],
    )
    endings = bank.stream_instalment_deferral(spark, feed, output, history=history)
    assert collect_sorted_rows(
        endings, "nro_solic_credito", "requests", "last_nro_cuota"
    ) == [(21, 1, 2), (61, 1, 2)]

    stored = Warehouse(spark, output).snapshot()
    reasons = collect_sorted_rows(
        stored.read(bank.DEFERRALS_REJECTED), "request_id", "reason"
    )
    assert reasons == [(2, "no_instalments"), (4, "not_found")]
    assert (
        len(stored.locations(bank.DEFERRALS_GRANTED))
        == len(stored.locations(bank.DEFERRALS_REJECTED))
        == 1
    )


def test_ten_requests_of_each_kind_read_under_a_tenth_of_the_instalments(
    metered, output, tmp_path, monkeypatch
):
    extract = Sources.of(metered, get_data_folder("sf0.1"))
    read = {}
    seek = Snapshot.seek
    sizes = dict(
        collect_sorted_rows(
            bank_history_refresh(metered, extract, output), "table_name", "stored_rows"
        )
    )

    def metered_seek(store, table, keys):
        read[table.name] = sum(
            collect_scan_metrics(seek(store, table, keys), "numOutputRows")
        )
        return seek(store, table, keys)

    monkeypatch.setattr(Snapshot, "seek", metered_seek)
    jobs = {
        loyalty_request_outcomes: schemas.LOYALTY_REQUESTS,
        deferral_request_outcomes: schemas.DEFERRAL_REQUESTS,
    }
    for job, feed in jobs.items():
        append_extract_file(
            tmp_path, feed, Random(0).sample(collect_sorted_rows(extract.raw(feed)), 10)
        )
        history = HistoryStoreSources(
            Warehouse(metered, output).snapshot(), Sources.of(metered, str(tmp_path))
        )
        assert collect_sorted_rows(job(metered, history)) == collect_sorted_rows(
            job(metered, extract.replacing(feed, history.raw(feed)))
        )
    assert set(read) == set(sizes) - {"names_by_code"}
    assert read["instalments_by_loan"] < sizes["instalments_by_loan"] / 10
    # About a page for each request, whatever the size of the table.
    assert all(0 < rows <= 13 * 1024 for rows in read.values()), read


def test_a_folder_without_the_store_is_refused(spark, empty, output):
    with pytest.raises(Refusal, match="holds no history"):
        HistoryStoreSources(
            Warehouse(spark, output).snapshot(), Sources.of(spark, empty)
        )
