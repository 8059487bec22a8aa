"""Small synthetic extracts dominated by edge cases.

Values are drawn from short lists of boundary cases, so nulls, ties, duplicates and orphaned foreign keys are common.
Keys are skewed: one customer, loan, patient, doctor and visit each account for about a third of the referencing rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random
from typing import Any

from tests.support import at

BONUS_TYPE = "Trabajadores independientes"
CODE_LISTS = {
    "tipo_cliente": [
        "Asalariados",
        BONUS_TYPE.upper(),
        BONUS_TYPE.lower(),
        f" {BONUS_TYPE}",
        "",
    ],
    "credito": ["Consumo hipotecario", "de CONSUMO", "Automotriz", "automóvil", None],
    "especialidad": [
        "DERMATOLOGÍA",
        "Dermatologi\u0301a",
        "Medicina General",
        "Reumatología",
        None,
    ],
    "unidad": [
        "cirugía",
        "Atención Adulto",
        "PSIQUIATRÍA Y SALUD MENTAL",
        "ó",
        "Cardiologia ",
    ],
}
NAMES = [
    "Ana",
    "ANA ",
    "Aná",
    "Ana\u0301",
    "Li",
    "O",
    "",
    " ",
    "Muñoz",
    'a,"b"\\',
    "dos\nlíneas",
    "𠮷森田",
    "ñ" * 14,
]
TIMES = [
    "2019-12-31 12:00",
    "2020-02-29",
    "2022-01-01",
    "2022-12-31",
    "2022-12-31 23:59:59.999999",
    "2023-01-01",
    "2023-01-28",
    "2023-01-30 08:15",
    "2023-01-31",
    "2023-02-28 23:00",
    "2023-03-01 01:00",
    "2023-04-01",
    "2023-06-15",
    "2023-12-31",
    "2023-12-31 00:00:01",
    "2024-01-01",
    "2024-01-29",
    "2024-03-17",
    "2024-06-14 23:59:59",
    "2024-06-15",
    "2025-08-30",
]
BIRTHS = [
    "1900-01-01",
    "1938-03-01 18:00",
    "1956-02-29",
    "1958-03-01",
    "1959-06-15 23:00",
    "1959-06-16",
    "2030-06-15",
]
AMOUNTS = [
    -250_000,
    -1,
    0,
    1,
    50,
    100,
    1025,
    99_999,
    999_999,
    1_000_000,
    3_000_000,
    3_000_001,
]
AGE_BAND_ROWS = [
    (-10, -1, 50),
    (60, 64, 1.25),
    (65, 66, 33.33),
    (67, 70, None),
    (80, None, 5),
    (90, 85, 7),
    (100, 2**62, 100),
]
ID_NUMBERS = [*range(95, 135), -5, 0, 15, 10**17]
COUNTS = [-1, 0, 1, 1, 2, 13]
CHECK_DIGITS = ["1", "5", "K", "k", " 5", ""]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def choice_or_null(values: list[Any] | range) -> Any:
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_foreign_key(parent_count: int) -> int | None:
        return 1 if rng.random() < 1 / 3 else choice_or_null(range(1, parent_count + 3))

    def random_timestamp() -> datetime | None:
        text = choice_or_null(TIMES)
        return text and at(text) + timedelta(
            days=rng.choice([0, 0, 0, 30, 90, rng.randrange(-200, 200)])
        )

    def random_name_parts() -> list[str | None]:
        return (
            ["Eva", None, "Soto", choice_or_null(["", "Paz"])]
            if rng.random() < 0.4
            else [choice_or_null(NAMES) for _ in range(4)]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 12) + rows[:1] * (len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_instalment(
        loan_id: int, number: int, due_date: datetime | None, is_settled: bool
    ) -> tuple:
        amount = choice_or_null(AMOUNTS)
        if is_settled:
            return (
                loan_id,
                number,
                due_date,
                amount,
                choice_or_null(TIMES[:6]),
                amount,
                0,
                1,
            )
        if rng.random() < 0.5:
            return loan_id, number, due_date, amount
        return (
            loan_id,
            number,
            due_date,
            amount,
            rng.choice([due_date, random_timestamp()]),
            choice_or_null([amount, 50]),
            choice_or_null([0, 0, 50]),
            choice_or_null([1, 2]),
        )

    codes = range(1, 7)
    customers = [
        (
            key,
            choice_or_null(ID_NUMBERS),
            choice_or_null(CHECK_DIGITS),
            *random_name_parts(),
            choice_or_null(codes),
        )
        for key in range(1, 61)
    ]
    loans = [
        (
            key,
            random_foreign_key(60),
            choice_or_null(codes),
            random_timestamp(),
            choice_or_null(AMOUNTS),
        )
        for key in range(2, 161)
    ]
    loans.append((1, 1, 1, "2023-02-01", 2_000_000))
    instalments = [
        make_instalment(1, number, random_timestamp(), False)
        for number in range(1, 260)
        if number % 37
    ]
    instalments.append((1, 260, "2024-01-29 10:30", 1025))
    for loan_id in range(2, 166):
        is_settled, numbers = rng.random() < 0.15, range(
            rng.choice([-1, 1, 1, 1, 2]), rng.randrange(8)
        )
        instalments += [
            make_instalment(loan_id, number, random_timestamp(), is_settled)
            for number in numbers
            if rng.random() < 0.9
        ]
    instalments += [
        make_instalment(row[0], row[1], random_timestamp(), False)
        for row in rng.sample(instalments[260:], 25)
    ]

    def make_deferral_request(request_id: int) -> tuple:
        loan_id, customer_id, *_ = (
            loans[-1] if rng.random() < 1 / 3 else rng.choice(loans)
        )
        return (
            request_id,
            rng.choice(TIMES),
            choice_or_null([customer_id] * 9 + [2]),
            choice_or_null([loan_id] * 19 + [999]),
            choice_or_null(COUNTS),
        )

    def random_id_input() -> str | None:
        _, number, check_digit, *_ = (
            customers[0] if rng.random() < 1 / 3 else rng.choice(customers)
        )
        formatted = f"{'' if number is None else number}-{check_digit or ''}"
        return choice_or_null(
            [formatted] * 6
            + [
                "",
                "-",
                f" {formatted}",
                f"0{formatted}",
                formatted.lower(),
                formatted.replace("-", ""),
            ]
        )

    def make_employee(key: int) -> tuple:
        marital_status = choice_or_null(
            [
                "CASADO",
                "ACUERDO",
                "SOLTERO",
                "DIVORCIADO",
                "VIUDO",
                "viudo",
                " CASADO",
                "",
            ]
        )
        hire_date = choice_or_null(
            [
                "2014-06-15 23:00",
                "2014-06-16",
                "2023-06-14 23:59",
                "2023-06-15",
                "2024-12-01",
                "2026-06-15",
            ]
        )
        fields = (
            choice_or_null([-12, 7, 12345678]),
            choice_or_null(CHECK_DIGITS),
            choice_or_null(NAMES),
            choice_or_null(NAMES),
            marital_status,
            choice_or_null(AMOUNTS),
            choice_or_null(BIRTHS),
        )
        return (key, *fields, hire_date) if rng.random() < 2 / 3 else (key,)

    visits = [
        (
            key,
            random_foreign_key(40),
            choice_or_null(codes),
            random_foreign_key(30),
            random_timestamp(),
        )
        for key in range(1, 501)
    ]
    visits += [
        (501 + offset, *row[1:])
        for offset, row in enumerate(rng.choices(visits[:15], k=60))
    ]
    phones = [0, 123456, 1234567, 912345678, -123456]
    return {
        "catalogo": [
            (code, kind, label)
            for kind, labels in CODE_LISTS.items()
            for code, label in enumerate(labels, 1)
        ]
        + [(6, "otra", "Consumo")],
        "porc_descto_3ra_edad": AGE_BAND_ROWS,
        "cliente": customers,
        "credito_cliente": loans,
        "cuota_credito_cliente": add_duplicates(instalments),
        "loyalty_requests": add_duplicates(
            [(key, rng.choice(TIMES), random_id_input()) for key in range(1, 151)]
        ),
        "deferral_requests": add_duplicates(
            [make_deferral_request(key) for key in range(1, 221)]
        ),
        "empleado": [make_employee(100 + 10 * key) for key in range(90)],
        "paciente": [
            (
                key,
                choice_or_null(CHECK_DIGITS),
                *random_name_parts(),
                choice_or_null(BIRTHS),
            )
            for key in range(1, 41)
        ],
        "medico": [
            (
                key,
                choice_or_null(CHECK_DIGITS),
                *random_name_parts(),
                choice_or_null(phones),
                choice_or_null(codes),
            )
            for key in range(1, 46)
        ],
        "atencion": visits,
        "pago_atencion": add_duplicates(
            [
                (random_foreign_key(560) or 1, random_timestamp(), random_timestamp())
                for _ in range(800)
            ]
        ),
    }
