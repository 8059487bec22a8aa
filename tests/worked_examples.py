"""Bank, staff and clinic test datasets small enough to verify by hand. All personal data is fictional."""

BANK_TABLES = {
    "catalogo": [
        (1, "tipo_cliente", "Trabajadores dependientes"),
        (2, "tipo_cliente", "Trabajadores Independientes"),
        (1, "credito", "Crédito Hipotecario"),
        (2, "credito", "Crédito de Consumo"),
        (3, "credito", "Crédito Automotriz"),
        (4, "credito", "Crédito de Emergencia"),
    ],
    "cliente": [
        (1, 10000001, "1", "Ana", "Luz", "Rojas", "Vera", 1),
        (2, 10000002, "K", "Beto", None, "Soto", None, 2),
        (3, 10000003, "3", "Eva", "Sol", "Torres", "Mora", 2),
        (4, 10000004, "4", "Luis", "Ivo", "Perez", "Mora", 2),
        (5, 10000005, "5", "Pablo", "Ivo", "Araya", "Vera", 2),
        (6, 10000006, "6", "Jo", "Luz", "Li", "Vera", 2),
    ],
    "credito_cliente": [
        (11, 1, 1, "2023-01-01", 150_000),
        (12, 1, 2, "2023-12-31", 100_000),
        (13, 1, 3, "2023-12-31 10:00", 900_000),
        (21, 2, 1, "2023-05-01", 999_999),
        (31, 3, 3, "2023-05-01", 1_000_000),
        (41, 4, 4, "2023-05-01", 3_000_000),
        (51, 5, 2, "2023-05-01", 3_000_001),
        (61, 6, 2, "2022-12-31", 500_000),
    ],
    "cuota_credito_cliente": [
        (11, 1, "2024-01-31", 100),
        (11, 2, "2024-02-29", 100),
        (12, 1, "2024-03-10", 5000, "2024-03-01", 2000, 3000, 7),
        (21, 1, "2024-01-30", 1000),
        (31, 1, "2024-01-30", 1025),
        (41, 1, "2024-04-30", 700),
        (51, 1, "2024-05-15", 1050),
    ],
    "loyalty_requests": [
        (1, "2024-02-01", "10000002-K"),
        (1, "2024-02-01", "10000002-K"),
        (2, "2023-02-01", "10000006-6"),
        (3, "2023-03-01", "10000002-K"),
        (4, "2024-03-01", "99999999-9"),
    ],
    "deferral_requests": [
        (1, "2024-06-01", 1, 11, 2),
        (2, "2024-06-01", 1, 12, 0),
        (3, "2024-06-01", 2, 21, 1),
        (4, "2024-06-01", 3, 31, 2),
        (5, "2024-06-01", 4, 41, 1),
        (6, "2024-06-01", 5, 51, 1),
        (7, "2024-06-01", 6, 61, 1),
        (8, "2024-06-01", 2, 13, 1),
    ],
}

STAFF_TABLES = {
    "empleado": [
        (
            100,
            12345678,
            "5",
            "Marcela",
            "Rojas",
            "CASADO",
            450_000,
            "1980-03-10",
            "2014-06-15",
        ),
        (
            110,
            9876543,
            "K",
            "Luis",
            "Perez",
            "SOLTERO",
            512_346,
            "1990-12-31",
            "2014-06-16",
        ),
        (
            120,
            11222333,
            "9",
            "Eva",
            "Torres",
            "VIUDO",
            300_001,
            "1975-01-01",
            "2000-02-29",
        ),
        (130, 14555666, "1", "Jo", "Li", "VIUDO", 300_010, "1985-07-07", "2023-07-01"),
        (320, 15000111, "2", "Pablo", "Araya", "SEPARADO", 800_105, "1970-05-05"),
    ]
}

CLINIC_TABLES = {
    "catalogo": [
        (1, "especialidad", "Dermatología"),
        (2, "especialidad", "MEDICINA GENERAL"),
        (3, "especialidad", "Dermatologia"),
        (1, "unidad", "Atención Urgencia"),
        (2, "unidad", "Psiquiatría y Salud Mental"),
        (3, "unidad", "Radiología"),
    ],
    "porc_descto_3ra_edad": [(65, 70, 2), (71, 80, 5)],
    "paciente": [
        (1, "9", "Ana", "Luz", "Rojas", "Vera", "1958-03-11"),
        (2, "K", "Beto", None, "Soto", None, "1990-01-01"),
    ],
    "medico": [
        (10, "1", "Ana", "Luz", "Rojas", "Vera", 911111111, 1),
        (20, "2", "Eva", "Sol", "Torres", "Mora", 987654321, 1),
        (30, "3", "Jo", None, "Li", "Vera", 123456, 2),
        (40, "4", "Pablo", "Ivo", "Araya", "Vera", None, 1),
        (50, "K", "Beto", "Ivo", "Soto", "Mora", 2223334, 3),
    ],
    "atencion": [
        (1, 1, 1, 10, "2023-02-01"),
        (2, 1, 1, 10, "2023-02-02"),
        (3, 2, 2, 10, "2023-02-03"),
        (4, 2, 3, 10, "2023-02-04"),
        (5, 2, 2, 10, "2023-02-05"),
        (6, 2, 2, 20, "2023-02-06"),
        (7, 2, 2, 20, "2023-02-07"),
        (8, 2, 2, 20, "2023-02-08"),
        (9, 2, 2, 20, "2023-12-31 10:00"),
        (10, 2, 2, 30, "2022-12-01"),
        (11, 2, 2, 40, "2023-04-01"),
        (12, 2, 2, 40, "2023-04-02"),
        (13, 2, 2, 40, "2023-04-03"),
    ],
    "pago_atencion": [
        (1, "2023-03-01", "2023-03-11"),
        (2, "2023-03-01", "2023-03-10"),
        (3, "2023-03-01 23:00", "2023-03-02 01:00"),
        (4, "2023-03-01", "2023-03-06"),
        (5, "2023-03-01"),
        (6, "2023-03-01", "2023-03-01"),
        (7, "2023-12-20", "2024-01-05"),
        (10, "2022-12-30", "2023-01-02"),
    ],
}


def with_extra_rows(tables: dict[str, list], **extra_rows: list) -> dict[str, list]:
    """Return a copy of the dataset with extra rows appended to the named tables."""
    return {
        name: tables.get(name, []) + extra_rows.get(name, [])
        for name in tables | extra_rows
    }
