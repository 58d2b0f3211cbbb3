"""Default dates for the query entry points."""

from datetime import date

# Inclusive date range covered by the stored tables.
OPENING_DAY = date(2022, 1, 1)
CLOSING_DAY = date(2025, 6, 30)
# Latest date for which files have landed.
LANDING_DAY = date(2025, 7, 10)
# Dates for a series of runs: three within the landed period, and one after its holdings have gone stale.
RUN_DAYS = (date(2025, 7, 1), date(2025, 7, 3), LANDING_DAY, date(2025, 7, 18))
