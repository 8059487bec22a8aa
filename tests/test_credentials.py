"""Tests for the credentials jobs. All usernames and passwords are dummy test values that grant no access."""

from datetime import date

import pytest

from duebook.errors import IncompleteRunError
from duebook.plans.credentials.derivation import CREDENTIALS
from duebook.plans.credentials.issuing import (
    credentials_append_new_hires,
    employee_credentials,
    employee_credentials_gate,
)
from duebook.sources.schemas import EMPLOYEES
from duebook.sources.warehouse import Warehouse
from tests.support import Stopped, append_extract_file, collect_sorted_rows, stopping
from tests.worked_examples import STAFF_TABLES, with_extra_rows

CREDENTIAL_COLUMNS = ("id_emp", "nombre_usuario", "clave_usuario")


def test_credentials_follow_surname_rules_and_ten_year_tenure_boundary(spark, extracts):
    edge_case_rows = [
        (330,),
        (340, 12, "", "", "O", "SOLTERO", -12, None, "2026-06-15"),
    ]
    assert collect_sorted_rows(
        employee_credentials(
            spark, extracts(**with_extra_rows(STAFF_TABLES, empleado=edge_case_rows))
        ),
        *CREDENTIAL_COLUMNS
    ) == [
        (100, "cmar7*0510", "31982999ro100062024"),
        (110, "slui4*6K9X", "71992345pz110062024"),
        (120, "veva3*1924", "21977000re120062024"),
        (130, "vjo2*010X", "51987009130062024"),
        (320, "spab5*52", "01972104ya320062024"),
        (330, "*", "330062024"),
        (340, "s*-2-2X", "-13oo340062024"),
    ]


def test_incomplete_or_crashed_run_preserves_previous_table(spark, extracts, output):
    folder = extracts(**STAFF_TABLES)
    published_rows = collect_sorted_rows(
        employee_credentials(spark, folder, output, as_of=date(2024, 5, 15))
    )
    with pytest.raises(IncompleteRunError, match="4 credentials for 5 employees"):
        employee_credentials(spark, folder, output, id_range=(100, 319))
    with pytest.raises(Stopped), stopping(output):
        employee_credentials(spark, folder, output)
    assert (
        collect_sorted_rows(Warehouse(spark, output).read(CREDENTIALS))
        == published_rows
    )


@pytest.mark.parametrize(
    ("outsiders", "second_run"),
    [([], (2, 5, 5, True, 5, "062024")), ([(321,)], (2, 6, 5, False, 6, "052024"))],
)
def test_completeness_check_passes_only_if_id_range_covers_all_employees(
    spark, extracts, outsiders, second_run
):
    assert (
        collect_sorted_rows(
            employee_credentials_gate(
                spark, extracts(**with_extra_rows(STAFF_TABLES, empleado=outsiders))
            )
        )[1]
        == second_run
    )


def test_issued_credentials_never_change(spark, extracts, output):
    folder = extracts(**STAFF_TABLES)
    issued_rows = collect_sorted_rows(
        credentials_append_new_hires(spark, folder, output), *CREDENTIAL_COLUMNS
    )
    assert [password[-6:] for *_, password in issued_rows] == ["062023"] * 3 + [
        "062024"
    ] * 2
    assert (
        collect_sorted_rows(
            credentials_append_new_hires(spark, folder, output), *CREDENTIAL_COLUMNS
        )
        == issued_rows
    )
    append_extract_file(folder, EMPLOYEES, [(400,)])
    updated_df = credentials_append_new_hires(
        spark, folder, output, as_of=date(2025, 1, 2)
    )
    assert collect_sorted_rows(updated_df, *CREDENTIAL_COLUMNS) == [
        *issued_rows,
        (400, "*", "400012025"),
    ]
