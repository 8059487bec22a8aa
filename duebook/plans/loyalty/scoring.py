"""The points rule and the transformations shared by all loyalty jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import in_any_bank_year, in_bank_year, year_of
from duebook.functions.money import or_zero, total, integer_divide
from duebook.functions.national_id import format_national_id
from duebook.functions.rules import first_match, lookup_by_position
from duebook.functions.text import full_name, is_in_ignore_case, null_if_empty
from duebook.operators.lookups import (
    join_code_list,
    lookup_unique_match,
    join_aggregates,
)
from duebook.sources.schemas import BIGINT, CUSTOMERS, LOANS, TEXT, Table
from duebook.sources.tables import Sources

POINTS = Table(
    "cliente_todosuma",
    {
        "nro_cliente": BIGINT,
        "run_cliente": TEXT,
        "nombre_cliente": TEXT,
        "tipo_cliente": TEXT,
        "monto_solic_creditos": BIGINT,
        "monto_pesos_todosuma": BIGINT,
    },
    key=("nro_cliente",),
    widths={"run_cliente": 15, "nombre_cliente": 100, "tipo_cliente": 100},
)


@dataclass(frozen=True)
class PointsRule:
    """Points awarded per whole `unit` borrowed in a year. The defaults are the bank's current terms.

    All customers earn the `base` rate. Customers of `bonus_type` also earn one of three `extras`, selected
    by their annual total. Tiers are not marginal: the same rate applies to all units.
    """

    lower_bound: int = 1_000_000
    upper_bound: int = 3_000_000
    base: int = 1200
    extras: tuple[int, int, int] = (100, 300, 550)
    unit: int = 100_000
    bonus_type: str = "Trabajadores independientes"

    def __post_init__(self) -> None:
        if (
            self.unit <= 0
            or len(self.extras) != 3
            or self.lower_bound > self.upper_bound
        ):
            raise ValueError(
                "a points rule needs a positive unit, three extras and bounds in ascending order"
            )

    def tier(self, amount: Column) -> Column:
        """Return tier 1 below the lower bound, 2 up to and including the upper bound, and 3 otherwise."""
        return first_match(
            [(amount < self.lower_bound, 1), (amount <= self.upper_bound, 2)], 3
        )

    def earns_extra(self) -> Column:
        """Return whether the row's `tipo_cliente` matches the bonus type, ignoring case."""
        return is_in_ignore_case("tipo_cliente", [self.bonus_type])

    def points(self, amount: Column, earns_extra: Column | None = None) -> Column:
        """Compute the points for an annual amount. `earns_extra` defaults to checking the row's customer type."""
        is_eligible = self.earns_extra() if earns_extra is None else earns_extra
        extra_rate = F.when(
            is_eligible, lookup_by_position(self.extras, self.tier(amount))
        ).otherwise(0)
        return integer_divide(amount, self.unit) * (extra_rate + self.base)


CURRENT_RULE = PointsRule()


def members(sources: Sources, customer_subset: DataFrame | None = None) -> DataFrame:
    """Return loyalty members (customers of a known type) with formatted ID and name, from `customer_subset` if given."""
    customers = sources.customers if customer_subset is None else customer_subset
    name = full_name("pnombre", "snombre", "appaterno", "apmaterno")
    return join_code_list(customers, sources.customer_types, "cod_tipo_cliente").select(
        "nro_cliente",
        "numrun",
        format_national_id("numrun", "dvrun").alias("run_cliente"),
        null_if_empty(F.rtrim(name)).alias("nombre_cliente"),
        "cod_tipo_cliente",
        "tipo_cliente",
    )


def filter_loans_by_year(loans: DataFrame, year: int) -> DataFrame:
    """Return the loans granted in the given bank year."""
    return loans.filter(in_bank_year(F.col("fecha_otorga_cred"), year))


def yearly_borrowing(loans: DataFrame) -> DataFrame:
    """Aggregate the number of `loans` and their total `amount` per customer and `loan_year`. Supports streaming input."""
    eligible_loans = loans.filter(
        in_any_bank_year(F.col("fecha_otorga_cred")) & F.isnotnull("nro_cliente")
    )
    return eligible_loans.groupBy(
        "nro_cliente", year_of("fecha_otorga_cred").alias("loan_year")
    ).agg(F.count("*").alias("loans"), total("monto_solicitado").alias("amount"))


def score_all_customers(
    sources: Sources, year: int, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Compute the points table for one borrowing year. Customers without loans get a row with 0 points."""
    loans = filter_loans_by_year(sources.around_year(LOANS, year), year)
    amount_exprs = {"amount": F.sum("monto_solicitado")}
    loan_totals = join_aggregates(
        members(sources), loans, "nro_cliente", amount_exprs, unique=True
    )
    return _with_points(loan_totals, rule).select(*POINTS.columns)


def score_customer_years(
    customer_years: DataFrame, sources: Sources, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Add the points table columns to distinct (`nro_cliente`, `loan_year`) pairs."""
    loans, customers = (
        sources.around_keys(table, customer_years, "nro_cliente")
        for table in (LOANS, CUSTOMERS)
    )
    loan_totals = customer_years.join(
        yearly_borrowing(loans).drop("loans"), ["nro_cliente", "loan_year"], "left"
    )
    return _with_points(
        loan_totals.join(members(sources, customers), "nro_cliente"), rule
    )


def resolve_requests(requests: DataFrame, sources: Sources) -> DataFrame:
    """Deduplicate requests and match them to customers, adding `matches`, `outcome` and `nro_cliente`.

    The submitted national ID must match the formatted ID exactly; no normalization is applied.
    """
    candidates = members(sources, sources.around_national_ids(requests))
    return lookup_unique_match(
        requests.distinct(), candidates, "run_cliente", ["nro_cliente"], census=requests
    )


def _with_points(loan_totals: DataFrame, rule: PointsRule) -> DataFrame:
    amount = or_zero("amount")
    return loan_totals.withColumns(
        {"monto_solic_creditos": amount, "monto_pesos_todosuma": rule.points(amount)}
    )
