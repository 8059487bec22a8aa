"""First-match evaluation of a rule table, using joins instead of a compiled chain of conditions.

Each rule belongs to a rule set (`book`). It tests whether a name `equals` or `contains` its `pattern`, ignoring only
case, and whether a count is between `min_count` and `max_count`, both of which are optional. A null name or count
fails its test. The matching rule with the lowest `rule_no` applies, and rule 0 provides the default result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.errors import InvalidRulesError
from duebook.functions.money import or_zero
from duebook.functions.rules import first_match
from duebook.operators.intervals import RangeDimension, range_join
from duebook.operators.ranges import HIGHEST, LOWEST
from duebook.operators.skew import lookup_join
from duebook.sources.schemas import BIGINT, TEXT, Table
from duebook.sources.scratch import materialize

RULES = Table(
    "decision_rules",
    {
        "book": TEXT,
        "rule_no": BIGINT,
        "test": TEXT,
        "pattern": TEXT,
        "min_count": BIGINT,
        "max_count": BIGINT,
        "result": TEXT,
    },
    key=("book", "rule_no"),
)
RULE_KEY_COLUMNS = list(RULES.key)
CASE = ["book", "_name", "_count"]

EQUALS, CONTAINS = "equals", "contains"
DEFAULT_RULE_NO = 0

# Substring patterns are joined on a prefix of this length, and then compared in full.
ANCHOR_LENGTH = 12
MAX_REPORTED_ERRORS = 5


class RuleTable:
    """A validated rule table. Rejects duplicate rule numbers within a book and unknown test types."""

    def __init__(self, rules_df: DataFrame):
        _validate_rules(rules_df)
        # The minimum bigint is the sentinel for a null count, which only matches rules with no count bounds.
        default_low = F.when(F.isnull("max_count"), LOWEST).otherwise(LOWEST + 1)
        bounds = {
            "_low": F.coalesce("min_count", default_low),
            "_high": F.coalesce("max_count", F.lit(HIGHEST)),
        }
        self._rules = materialize(
            rules_df.withColumns({"pattern": _fold_case("pattern"), **bounds}), "rules"
        )
        self._tests = self._rules.filter(F.col("rule_no") != DEFAULT_RULE_NO)

    def decide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Evaluate the rules against rows with `book`, `name` and `count` columns.

        Returns the rows with `rule_no` and `result` added, and per-rule statistics: how many rows each rule
        `matched` and `decided`, and whether it is unreachable (`dead`).
        Rules are joined only to distinct input combinations, so the input rows do not fan out per rule.
        """
        keyed_df = rows.withColumns(
            {"_name": _fold_case("name"), "_count": F.coalesce("count", F.lit(LOWEST))}
        )
        cases_df = materialize(
            keyed_df.groupBy(CASE).agg(F.count("*").alias("subjects")), "cases"
        )
        name_matches_df = self._passing(cases_df.select("book", "_name").distinct())
        matches_df = range_join(
            cases_df,
            name_matches_df,
            [RangeDimension("_count", "_low", "_high")],
            on=["book", "_name"],
        )
        matches_df = materialize(
            matches_df.select(*CASE, "subjects", "rule_no"), "matches"
        )
        first_matches_df = matches_df.groupBy(*CASE, "subjects").agg(
            F.min("rule_no").alias("rule_no")
        )

        decisions_df = lookup_join(
            keyed_df, first_matches_df.drop("subjects"), CASE, "left"
        ).fillna(DEFAULT_RULE_NO, "rule_no")
        results_df = self._rules.select(*RULE_KEY_COLUMNS, "result")
        decisions_df = lookup_join(
            decisions_df, results_df, RULE_KEY_COLUMNS, "left"
        ).select(*rows.columns, "rule_no", "result")
        return decisions_df, self._tallies(cases_df, matches_df, first_matches_df)

    def dead_rules(self) -> DataFrame:
        """Return the `book` and `rule_no` of rules that are unreachable for any input.

        Each rule is probed with the name least likely to match an earlier rule: its own pattern or, for a `contains`
        rule, that pattern surrounded by characters no rule uses. The rule is unreachable if the earlier rules
        matching this name cover its entire count range.
        """
        low, high = F.col("_low"), F.col("_high")
        satisfiable_df = self._tests.filter(F.isnotnull("pattern") & (low <= high))
        probes_df = satisfiable_df.select(
            "book", "pattern", "rule_no", "test", "_low", "_high"
        )
        probes_df = probes_df.toDF(
            "book", "_name", "later", "later_test", "first", "last"
        )
        overlaps_df = probes_df.join(
            self._passing(probes_df.select("book", "_name").distinct()),
            ["book", "_name"],
        ).filter(
            (F.col("rule_no") < F.col("later"))
            & ((F.col("test") == CONTAINS) | (F.col("later_test") == EQUALS))
            & (F.greatest(low, "first") <= F.least(high, "last"))
        )
        preceding_window = (
            Window.partitionBy("book", "later")
            .orderBy("_low")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        next_uncovered = F.coalesce(
            F.max(high.cast("decimal(20,0)")).over(preceding_window) + 1, "first"
        )
        coverage_df = (
            overlaps_df.withColumn("gap", low > next_uncovered)
            .groupBy("book", F.col("later").alias("rule_no"))
            .agg(
                (~F.bool_or("gap") & F.bool_or(high >= F.col("last"))).alias("covered")
            )
        )
        reachable_df = satisfiable_df.join(
            coverage_df.filter("covered"), RULE_KEY_COLUMNS, "left_anti"
        )
        return self._tests.select(RULE_KEY_COLUMNS).join(
            reachable_df, RULE_KEY_COLUMNS, "left_anti"
        )

    def _passing(self, names_df: DataFrame) -> DataFrame:
        """Join each `_name` to every rule in its `book` whose pattern it matches."""
        name = F.col("_name")
        is_exact_match = F.col("test") == EQUALS
        substrings_df = (
            names_df.withColumn(
                "_start", F.explode(F.sequence(F.lit(1), F.length(name) + 1))
            )
            .withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_LENGTH))))
            .select(
                "book",
                "_name",
                F.lit(CONTAINS).alias("test"),
                F.substring(name, "_start", "_size").alias("_key"),
            )
            .distinct()
        )
        keys_df = substrings_df.union(
            names_df.select("book", "_name", F.lit(EQUALS), "_name")
        )
        join_key = F.when(is_exact_match, F.col("pattern")).otherwise(
            F.substring("pattern", 1, ANCHOR_LENGTH)
        )
        rules_df = self._tests.select(
            *RULE_KEY_COLUMNS,
            "test",
            "pattern",
            "_low",
            "_high",
            join_key.alias("_key"),
        )
        return (
            keys_df.join(rules_df, ["book", "test", "_key"])
            .filter(name.contains(F.col("pattern")))
            .drop("_key", "pattern")
        )

    def _tallies(
        self, cases_df: DataFrame, matches_df: DataFrame, first_matches_df: DataFrame
    ) -> DataFrame:
        default_rule_no = F.lit(DEFAULT_RULE_NO)
        row_count = F.col("subjects")
        zero = F.lit(0)
        counts_df = (
            self._rules.select(
                *RULE_KEY_COLUMNS, zero.alias("matched"), zero.alias("decided")
            )
            .union(self._rules.select("book", default_rule_no, zero, zero))
            .union(matches_df.select(*RULE_KEY_COLUMNS, row_count, zero))
            .union(first_matches_df.select(*RULE_KEY_COLUMNS, zero, row_count))
            # The default rule matches every row, but applies only to rows that no other rule matched.
            .union(cases_df.select("book", default_rule_no, row_count, row_count))
            .union(first_matches_df.select("book", default_rule_no, zero, -row_count))
        )
        stats_df = counts_df.groupBy(RULE_KEY_COLUMNS).agg(
            *(or_zero(F.sum(name)).alias(name) for name in ("matched", "decided"))
        )
        return stats_df.join(
            self.dead_rules().withColumn("dead", F.lit(True)), RULE_KEY_COLUMNS, "left"
        ).fillna(False, "dead")


def _fold_case(column: str) -> Column:
    return F.upper(F.lower(column))


def _validate_rules(rules_df: DataFrame) -> None:
    has_valid_test = (F.col("rule_no") == DEFAULT_RULE_NO) | F.col("test").isin(
        EQUALS, CONTAINS
    )
    error_message = first_match(
        [
            (
                F.isnull("book") | F.isnull("rule_no") | (F.col("rule_no") < 0),
                "needs a book and a number from 0",
            ),
            (F.count("*") > 1, "occurs more than once"),
            (
                F.count_if(has_valid_test) == 0,
                f"must test by '{EQUALS}' or '{CONTAINS}'",
            ),
        ]
    )
    errors = (
        rules_df.groupBy(RULE_KEY_COLUMNS)
        .agg(error_message.alias("fault"))
        .dropna(subset="fault")
        .orderBy(RULE_KEY_COLUMNS)
        .take(MAX_REPORTED_ERRORS)
    )
    if errors:
        raise InvalidRulesError(
            "; ".join(
                f"rule {rule_no} of {book} {message}"
                for book, rule_no, message in errors
            )
        )
