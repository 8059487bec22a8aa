"""Tests for reading extracts, delimited exports and database tables, and loading them into keyed tables."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from duebook.errors import SchemaMismatchError
from duebook.plans.batches.loading import (
    QUARANTINE,
    load_delimited_extract,
    get_loaded_sources,
    malformed,
    source_tables_load,
)
from duebook.plans.loyalty.points import loyalty_points
from duebook.sources.database import DatabaseSources, conform_to_schema
from duebook.sources.delimited import write_delimited
from duebook.sources.schemas import BIGINT, CODE_LISTS, PATIENTS, PAYMENTS, Table
from duebook.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from duebook.sources.sizes import is_broadcastable
from duebook.sources.tables import Sources, create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import at, collect_sorted_rows

PATIENT_HEADER = ",".join(PATIENTS.columns)


def test_empty_strings_become_null_and_whitespace_is_preserved(spark, extracts):
    sources = Sources.of(spark, extracts(paciente=[(1, "", " ")]))
    assert collect_sorted_rows(sources.patients, "dv_run", "pnombre") == [(None, " ")]
    assert collect_sorted_rows(sources.raw(PATIENTS), "dv_run") == [("",)]


def test_sql_parameters_are_bound_not_interpolated(spark, extracts):
    sources = Sources.of(
        spark, extracts(paciente=[(1, "1", "O'Hara"), (2, "2", "Ana")])
    )
    query = "SELECT pac_run FROM {paciente} WHERE pnombre = :name"
    assert collect_sorted_rows(sources.sql(query, name="O'Hara")) == [(1,)]
    assert collect_sorted_rows(sources.sql(query, name="' OR '' = '")) == []


def test_dataframes_and_catalog_tables_must_match_declared_schema(spark):
    session = spark.newSession()
    payments_df = create_literal_df(session, [(1, None, None)], PAYMENTS.schema)
    payments_df.createTempView("pago_atencion")
    assert collect_sorted_rows(Sources.from_catalog(session).payments) == [
        (1, None, None)
    ]
    with pytest.raises(
        SchemaMismatchError, match="fecha_pago must be timestamp_ntz but is missing"
    ):
        Sources.from_frames({"pago_atencion": payments_df.drop("fecha_pago")}).table(
            PAYMENTS
        )


def test_is_broadcastable_respects_broadcast_threshold(spark, large):
    assert is_broadcastable(spark.range(1000)) and is_broadcastable(
        spark.range(10**9).groupBy().count()
    )
    assert not is_broadcastable(spark.range(10**9)) and not is_broadcastable(
        large.range(1)
    )


class TestDatabaseTables:
    @pytest.fixture
    def bank(self, spark):
        customer_id = Decimal(1)
        decimal_type = "decimal(38,10)"
        string_columns_ddl = "DVRUN string, PNOMBRE string, SNOMBRE string, APPATERNO string, APMATERNO string"
        return {
            "tipo_cliente": create_literal_df(
                spark,
                [(1, "Otros")],
                "COD_TIPO_CLIENTE int, NOMBRE_TIPO_CLIENTE string",
            ),
            "cliente": create_literal_df(
                spark,
                [(customer_id, Decimal(12), "K", "Ana", "", "Paz", None, 1)],
                f"NRO_CLIENTE {decimal_type}, NUMRUN {decimal_type}, {string_columns_ddl}, COD_TIPO_CLIENTE int",
            ),
            "credito_cliente": create_literal_df(
                spark,
                [(5, customer_id, 1, date(2023, 12, 31), 250_000)],
                f"NRO_SOLIC_CREDITO int, NRO_CLIENTE {decimal_type}, COD_CREDITO int, FECHA_OTORGA_CRED date, "
                "MONTO_SOLICITADO int",
            ),
        }

    def test_job_requires_only_the_tables_it_reads(self, spark, bank):
        points_df = loyalty_points(spark, DatabaseSources(bank.__getitem__))
        assert collect_sorted_rows(points_df) == [
            (1, "12-K", "Ana  Paz", "Otros", 250_000, 2400)
        ]

    def test_code_tables_are_unioned(self, spark, bank):
        tables = bank | {
            "credito": create_literal_df(
                spark, [(2, "b")], "cod_credito int, nombre_credito string"
            ),
            "especialidad": create_literal_df(
                spark, [(3, "c")], "esp_id int, nombre string"
            ),
            "unidad": create_literal_df(spark, [(4, "d")], "uni_id int, nombre string"),
        }
        code_lists_df = DatabaseSources(tables.__getitem__).raw(CODE_LISTS)
        assert [row[1] for row in collect_sorted_rows(code_lists_df)] == [
            "tipo_cliente",
            "credito",
            "especialidad",
            "unidad",
        ]

    def test_rejects_lossy_casts_and_schema_mismatches(self, spark):
        table = Table("amounts", {"amount": BIGINT})
        with pytest.raises(PySparkException, match="amounts.amount cannot hold 1.5"):
            conform_to_schema(
                create_literal_df(spark, [(Decimal("1.5"),)], "amount decimal(3,1)"),
                table,
            ).collect()
        for schema in ("amount string", "other long"):
            with pytest.raises(SchemaMismatchError):
                conform_to_schema(create_literal_df(spark, [], schema), table)


class TestScratch:
    def test_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
        self, spark, tmp_path
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
        unscoped_df = materialize(session.range(3), "kept")
        with scratch_scope(session):
            materialize(session.range(3), "passing")
            assert list(tmp_path.rglob("passing-*"))
        assert list(tmp_path.rglob("kept-*")) and not list(tmp_path.rglob("passing-*"))
        assert unscoped_df.count() == 3

    def test_cluster_requires_shared_checkpoint_dir(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(cluster_session)


class TestTextExports:
    def test_edge_case_names_and_timestamps_round_trip(self, large, extracts, tmp_path):
        # Synthetic names that exercise quoting, escaping and encoding in the reader and writer.
        names = [
            "a,b",
            '"',
            '""',
            "a\\",
            '\\"',
            "x\ny",
            "x\r\ny",
            "x\r",
            "\n",
            " ",
            " a ",
            "\t",
            "#a",
            "null",
            "𠮷",
        ]
        names += ["\ufeffa", "a\x00b", "\x00", "a\u2028b", PATIENT_HEADER]
        birth_dates = [
            "2023-09-03 00:30:00",
            "1900-01-01",
            "1950-12-31 17:05:59.999",
            "1582-10-10",
            "0001-01-01",
            None,
        ]
        patients = [
            (patient_id, "", name, None, name, name, birth_dates[patient_id % 6])
            for patient_id, name in enumerate(names)
        ]
        write_delimited(
            Sources.of(large, extracts(paciente=patients)).raw(PATIENTS),
            str(tmp_path / "export"),
        )
        assert collect_sorted_rows(
            load_delimited_extract(large, str(tmp_path / "export"))
        ) == [
            (
                patient_id,
                None,
                *name_parts,
                birth_date and at(birth_date).replace(microsecond=0),
            )
            for patient_id, _, *name_parts, birth_date in patients
        ]

    def test_malformed_records_are_quarantined_with_raw_text(
        self, spark, tmp_path, output
    ):
        # Deliberately malformed test records.
        malformed_lines = [
            "x,1,a,b,c,d,",
            "2,1,a,b,c,d,31/02/1950 00:00:00",
            "3,1,a",
            "4,1,a,b,c,d,,extra",
        ]
        lines = [PATIENT_HEADER, "1,9,Ana,,Paz,,31/12/1950 17:05:00", *malformed_lines]
        (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
        loaded_df = load_delimited_extract(spark, str(tmp_path), output)
        assert collect_sorted_rows(loaded_df) == [
            (1, "9", "Ana", None, "Paz", None, at("1950-12-31 17:05"))
        ]
        quarantined_rows = collect_sorted_rows(
            Warehouse(spark, output).read(malformed(PATIENTS)), "record"
        )
        assert sorted(record.strip() for (record,) in quarantined_rows) == sorted(
            malformed_lines
        )


class TestLoading:
    def test_key_conflicts_are_quarantined_and_rerun_overwrites_previous_load(
        self, spark, extracts, output
    ):
        payments = [
            (1, "2023-01-01"),
            (1, "2023-01-01"),
            (2, "2023-01-01"),
            (2, "2023-01-01", "2023-01-05"),
            (3,),
        ]
        summary_df = source_tables_load(spark, extracts(pago_atencion=payments), output)
        assert collect_sorted_rows(summary_df.filter("rows_read > 0")) == [
            ("pago_atencion", 5, 1, 2, 2, 0)
        ]
        assert collect_sorted_rows(
            get_loaded_sources(spark, output).payments, "ate_id"
        ) == [(1,), (3,)]
        quarantined_rows = collect_sorted_rows(
            Warehouse(spark, output).read(QUARANTINE)
        )
        assert {row[:2] for row in quarantined_rows} == {
            ("pago_atencion", "conflicting_key")
        }
        assert {json.loads(row[2])["fecha_pago"] for row in quarantined_rows} == {
            None,
            "2023-01-05T00:00:00.000000",
        }

        source_tables_load(spark, extracts(pago_atencion=[(9,)]), output)
        assert collect_sorted_rows(
            get_loaded_sources(spark, output).payments, "ate_id"
        ) == [(9,)]
        assert collect_sorted_rows(Warehouse(spark, output).read(QUARANTINE)) == []

    @pytest.mark.parametrize(
        "columns",
        [{"ate_id": [1]}, {"ate_id": ["1"], "fecha_venc_pago": [1], "fecha_pago": [1]}],
    )
    def test_rejects_extract_with_missing_columns_or_wrong_types(
        self, spark, extracts, output, columns
    ):
        extract_dir = extracts()
        pq.write_table(
            pa.table(columns),
            next((Path(extract_dir) / "pago_atencion.parquet").iterdir()),
        )
        with pytest.raises(SchemaMismatchError, match="pago_atencion"):
            source_tables_load(spark, extract_dir, output)
        assert Warehouse(spark, output).version == 0
