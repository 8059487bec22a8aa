"""Default dates. Jobs never read the system clock, so reruns are reproducible on any day."""

from datetime import date

PROCESS_DATE = date(2024, 6, 15)
HISTORY_START = date(2020, 1, 1)

# Clinic reports cover the year before the accreditation year.
ACCREDITATION_YEAR = PROCESS_DATE.year
