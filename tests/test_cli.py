"""Tests for the CLI and job parameter parsing."""

import json
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.catalog import jobs
from duebook.cli import main
from duebook.functions.rules import DecisionRule
from duebook.parameters import BadParameter, parse_parameters
from duebook.plans.deferral.assessment import ProductRate
from duebook.plans.loyalty.scoring import PointsRule
from duebook.plans.workload.assignment import ServicePolicy
from tests.support import collect_sorted_rows
from tests.worked_examples import BANK_TABLES, CLINIC_TABLES, STAFF_TABLES


def test_parameters_parse_to_declared_types_and_later_values_override():
    toml_snippets = [
        "as_of = 2023-01-02\n[rule]\nbase = 1\nextras = [1, 2, 3]\n[[rates]]\nfragment = 'Auto'\nrate = 0.025",
        "rule.base = 7",
    ]
    assert parse_parameters(jobs()["bank_batch_run"], toml_snippets) == {
        "as_of": date(2023, 1, 2),
        "rule": PointsRule(base=7, extras=(1, 2, 3)),
        "rates": (ProductRate("Auto", Decimal("0.025")),),
    }
    policy_toml = (
        "policy.destinations = [{categories = ['Cirugía'], label = 'Posta', up_to = 2}]"
    )
    expected = ServicePolicy((DecisionRule(("Cirugía",), "Posta", 2),))
    assert parse_parameters(jobs()["community_service"], [policy_toml]) == {
        "policy": expected
    }


@pytest.mark.parametrize(
    "text",
    [
        "colour = 1",
        "as_of = 'today'",
        "rule.base = 1.5",
        "rule.extras = [1]",
        "rule.unit = 0",
        "not toml",
    ],
)
def test_rejects_invalid_parameters(text):
    with pytest.raises(BadParameter):
        parse_parameters(jobs()["loyalty_points"], [text])


def test_every_job_is_listed_and_described(capsys):
    assert main(["list"]) == 0
    assert set(jobs()) <= set(capsys.readouterr().out.split())
    for name, job in jobs().items():
        assert (main(["describe", name]), parse_parameters(job, [])) == (0, {})


def test_every_job_except_steps_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert set(documented_jobs) == {
        name for name, job in jobs().items() if ".steps." not in job.__module__
    }


def test_run_output_can_be_inspected_with_show_and_status(
    spark, extracts, output, capsys
):
    options = [
        "--source",
        extracts(**BANK_TABLES),
        "--output",
        output,
        "--as-of",
        "2023-06-15",
        "--set",
        "rule.base=4221",
    ]
    assert main(["run", "loyalty_points", *options]) == 0
    assert "21605" in capsys.readouterr().out
    assert main(["show", output, "cliente_todosuma"]) == 0
    assert "21605" in capsys.readouterr().out
    assert main(["status", output]) == 0
    status = json.loads(capsys.readouterr().out)
    assert (status["release"], list(status["tables"]), status["superseded"]) == (
        1,
        ["cliente_todosuma"],
        [],
    )
    assert main(["show", output, "cliente_todosuma", "--release", "9"]) == 1


def test_save_writes_report_and_as_of_sets_accreditation_year(
    spark, extracts, tmp_path
):
    report_path = str(tmp_path / "report")
    options = [
        "--source",
        extracts(**CLINIC_TABLES),
        "--as-of",
        "2025-03-01",
        "--save",
        report_path,
    ]
    assert main(["run", "top_fined_patients", *options]) == 0
    assert collect_sorted_rows(spark.read.parquet(report_path), "pac_run", "fines") == [
        (2, 17_600)
    ]


def test_reads_source_tables_from_catalog_database(spark, extracts, tmp_path, capsys):
    spark.sql(f"CREATE DATABASE staff LOCATION '{tmp_path}'")
    spark.read.parquet(
        f"{extracts(**STAFF_TABLES)}/empleado.parquet"
    ).write.saveAsTable("staff.empleado")
    assert main(["run", "date_format_month", "--database", "staff"]) == 0
    assert "022000" in capsys.readouterr().out


def test_aborted_job_returns_nonzero_exit_code(spark, extracts, output, capsys):
    options = [
        "--source",
        extracts(**STAFF_TABLES),
        "--output",
        output,
        "--set",
        "id_range=[100, 110]",
    ]
    assert main(["run", "employee_credentials", *options]) == 1
    assert "2 credentials for 5 employees" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "run nothing --source x",
        "run loyalty_points --source x",
        "run check_not_null --source x --output y",
        "run check_not_null --source x --as-of 2024-01-01",
        "run stream_doctor_workload --database x --output y",
    ],
)
def test_invalid_command_exits_with_usage_error(spark, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
