"""Exceptions that abort a job before it publishes. The stored tables are always left unchanged."""


class Refusal(Exception):
    """A job aborted deliberately to avoid writing incorrect data."""


class SchemaMismatchError(Refusal):
    """The data's columns or types do not match the table's declared schema."""


class IncompleteRunError(Refusal):
    """A run that must process every input row skipped some."""


class ConcurrentPublishError(Refusal):
    """Another writer published to the same output directory first."""


class StaleCheckpointError(Refusal):
    """A streaming checkpoint does not match the tables in the output directory."""


class OverlappingBandsError(Refusal):
    """Some visits have an age that lies in more than one discount band."""

    def __init__(self, visits: int, ages: list[int]):
        super().__init__(
            f"the ages {ages} of {visits} visits lie in more than one discount band"
        )
        self.visits, self.ages = visits, ages


class OverlappingTariffError(Refusal):
    """Some loans match more than one band of a tariff."""


class InvalidRulesError(Refusal):
    """A rule table has ambiguous rule precedence or references an unknown check."""


class ValueTooWideError(Refusal):
    """Some rows contain a value that exceeds its column's maximum width."""

    def __init__(self, table: str, columns: list[str], rows: int):
        super().__init__(f"{table}: {rows} rows are too wide for {', '.join(columns)}")
        self.columns, self.rows = columns, rows
