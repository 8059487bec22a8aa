"""Derive logins and initial passwords from employee records.

These passwords are predictable from personal data and are stored as plain text. They are not
secure: use them for the first sign-in only, and force a password change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import start_of_day, full_years_between
from duebook.functions.rules import first_match
from duebook.functions.text import concat_text, slice_text
from duebook.sources.schemas import BIGINT, TEXT, Table

CREDENTIALS = Table(
    "usuario_clave",
    {
        "id_emp": BIGINT,
        "numrun_emp": BIGINT,
        "dvrun_emp": TEXT,
        "nombre_empleado": TEXT,
        "nombre_usuario": TEXT,
        "clave_usuario": TEXT,
    },
    key=("id_emp",),
    widths={"nombre_usuario": 20, "clave_usuario": 20},
)

# Surname substrings used in the password, as (start, length), by marital status.
SURNAME_SLICES = {
    ("CASADO", "ACUERDO"): [(1, 2)],
    ("SOLTERO", "DIVORCIADO"): [(1, 1), (-1, 1)],
    ("VIUDO",): [(-3, 2)],
}
OTHER_SURNAME_SLICES = [(-2, 2)]

# Employees with fewer years of service than this get an X suffix on their login.
SENIORITY_THRESHOLD_YEARS = 10


def login(as_of: date) -> Column:
    """Build the login expression.

    Concatenates the marital status initial, name prefix, name length, `*`, last salary digit, check character
    and years of service, followed by `X` for employees below the seniority threshold.
    """
    years_of_service = full_years_between(F.col("fecha_contrato"), start_of_day(as_of))
    return concat_text(
        F.lower(slice_text("estado_civil", 1, 1)),
        F.lower(slice_text("nombre_empleado", 1, 3)),
        F.length("nombre_empleado"),
        F.lit("*"),
        F.col("sueldo_base") % 10,
        "dvrun_emp",
        years_of_service,
        F.when(years_of_service < SENIORITY_THRESHOLD_YEARS, "X"),
    )


def password_letters() -> Column:
    """Return two surname letters, chosen by exact match on marital status; empty if the surname is too short."""

    def extract_letters(slices: list[tuple[int, int]]) -> Column:
        return concat_text(
            *(slice_text("appaterno", start, length) for start, length in slices)
        )

    marital_status = F.col("estado_civil")
    cases = (
        (marital_status.isin(*statuses), extract_letters(slices))
        for statuses, slices in SURNAME_SLICES.items()
    )
    return F.lower(first_match(cases, extract_letters(OTHER_SURNAME_SLICES)))


def build_initial_password(as_of: date) -> Column:
    """Build the initial password expression.

    Concatenates the third national id digit, birth year plus 2, last three digits of (salary - 1), surname
    letters, employee id, and the month and year of `as_of`.
    """
    return concat_text(
        slice_text(F.col("numrun_emp").cast("string"), 3, 1),
        F.year("fecha_nacimiento") + 2,
        F.lpad(((F.col("sueldo_base") - 1) % 1000).cast("string"), 3, "0"),
        password_letters(),
        "id_emp",
        F.lit(f"{as_of:%m%Y}"),
    )


def derive_credentials(employees_df: DataFrame, as_of: date) -> DataFrame:
    """Derive credentials for the given employees in one pass, without a shuffle."""
    credential_exprs = {
        "nombre_usuario": login(as_of),
        "clave_usuario": build_initial_password(as_of),
    }
    return employees_df.withColumns(credential_exprs).select(*CREDENTIALS.columns)
