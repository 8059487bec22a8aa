"""Tests for catalog tables and column width constraints. All personal data and credentials are synthetic."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from duebook.errors import SchemaMismatchError, ValueTooWideError
from duebook.plans.batches.publishing import named_tables_publish
from duebook.plans.batches.widths import reload_with_width_constraints
from duebook.plans.credentials.issuing import employee_credentials
from duebook.plans.loyalty.points import loyalty_points
from duebook.plans.workload.assignment import community_service
from duebook.sources.named_tables import Database
from duebook.sources.schemas import BIGINT, TEXT, Table
from duebook.sources.tables import create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows
from tests.worked_examples import BANK_TABLES, STAFF_TABLES

NOTES = Table(
    "notes", {"key": BIGINT, "note": TEXT}, key=("key",), widths={"note": 3, "key": 2}
)


@pytest.fixture
def database(spark, output):
    return Database(spark, f"test_{uuid4().hex}", f"{output}/it's here")


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, rows, NOTES.schema)


def test_inserts_by_name_or_position_and_rejects_schema_mismatches(
    spark, database, notes
):
    with database.recreating(NOTES) as new_table:
        new_table.insert_by_name(notes((1, "a")).select("note", "key"))
    table = database.table("notes")
    table.insert_by_name(notes((2, "b")).select("key"))
    table.insert_by_position(notes((3, "c")).toDF("note", "key"))
    with pytest.raises(SchemaMismatchError, match="has 2 columns, not 1"):
        table.insert_by_position(notes().select("key"))
    with pytest.raises(SchemaMismatchError, match="key must be bigint"):
        table.insert_by_position(notes((4, "4")).select("note", "key"))
    with pytest.raises(SchemaMismatchError, match="no column other"):
        table.insert_by_name(notes((5, "e")).toDF("key", "other"))
    assert collect_sorted_rows(
        spark.newSession().sql(f"SELECT * FROM {database.name}.notes")
    ) == [(1, "a"), (2, None), (3, "c")]


def test_recreating_replaces_table_or_view_only_on_success_and_preserves_files(
    spark, database, output
):
    spark.range(2).write.saveAsTable(f"{database.name}.notes")
    original_files = set(Path(output).rglob("*.parquet"))
    with pytest.raises(SchemaMismatchError), database.recreating(NOTES) as new_table:
        new_table.insert_by_name(spark.range(1))
    assert collect_sorted_rows(database.table("notes").read()) == [(0,), (1,)]
    spark.sql(f"CREATE VIEW {database.name}.shown AS SELECT 1")
    for name in ("notes", "shown"):
        with database.recreating(Table(name, NOTES.columns)):
            pass
        assert (
            database.table(name).read().columns,
            database.table(name).read().count(),
        ) == (["key", "note"], 0)
    assert original_files == set(Path(output).rglob("*.parquet")) != set()
    assert (
        spark.sql(f"SHOW TABLES IN {database.name}").filter("NOT isTemporary").count()
        == 2
    )


def test_publishing_named_tables_is_idempotent(spark, database, extracts, output):
    input_dir = extracts(**BANK_TABLES, **STAFF_TABLES)
    first_run, second_run = (
        collect_sorted_rows(
            named_tables_publish(spark, input_dir, output, database=database.name)
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert collect_sorted_rows(
        spark.table(f"{database.name}.usuario_clave")
    ) == collect_sorted_rows(employee_credentials(spark, input_dir))


def test_width_constraints_persist_and_apply_to_all_write_modes(spark, output, notes):
    valid_rows = [(-99, "ñ😀 "), (99, None)]
    reload_with_width_constraints(Warehouse(spark, output), NOTES, notes(*valid_rows))
    warehouse = Warehouse(spark.newSession(), output)
    table_without_widths = Table("notes", NOTES.columns, NOTES.key)
    for write_mode, rows, columns in [
        ("replace", [(1, "abc "), (2, "abñ")], ["note"]),
        ("reload", [(100, "a")], ["key"]),
        ("append", [(-100, "abcd")], ["key", "note"]),
        ("merge", [(99, "abcd")], ["note"]),
    ]:
        with pytest.raises(
            ValueTooWideError, match=columns[-1]
        ) as exc_info, warehouse.release() as release:
            getattr(release, write_mode)(
                table_without_widths,
                create_literal_df(warehouse.spark, rows, NOTES.schema),
            )
        assert (exc_info.value.columns, exc_info.value.rows) == (columns, len(rows))
    with pytest.raises(ValueTooWideError), warehouse.release() as release:
        release.update(
            table_without_widths,
            release.read(NOTES).select("key"),
            {"note": F.lit("long")},
        )
    assert (
        collect_sorted_rows(warehouse.read(NOTES)),
        warehouse.version,
        warehouse.superseded(),
    ) == (valid_rows, 1, [])


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (loyalty_points, "nombre_cliente"),
        (employee_credentials, "clave_usuario"),
        (community_service, "nombre_medico"),
    ],
)
def test_jobs_enforce_widths_only_when_enabled(spark, extracts, output, job, column):
    input_dir = extracts(
        catalogo=[(1, "tipo_cliente", "Any"), (1, "unidad", "Any")],
        cliente=[(1, 1, "9", "A" * 101, None, None, None, 1)],
        empleado=[(10**17,)],
        medico=[(1, "9", "A" * 51, *[None] * 4, 1)],
        atencion=[(1, None, None, 2, "2023-01-01")],
    )
    with pytest.raises(ValueTooWideError, match=column):
        job(spark, input_dir, output, enforce_widths=True)
    assert job(spark, input_dir, output).count() == 1
