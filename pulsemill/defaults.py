"""Default dates for job parameters.

Jobs never read the system clock, so every run is reproducible. A scheduler passes its own
`run_date` or `now`, and the CLI passes the current date and time.
"""

from datetime import UTC, date, datetime

NOW = datetime(2025, 9, 9, 19, 20, tzinfo=UTC)
RUN_DATE = NOW.date()

# Start dates of the daily time series and the date dimension, respectively.
LAUNCH_DATE = date(2025, 7, 1)
CALENDAR_START = date(2025, 1, 1)

# The advertising campaign and the audience drop being analyzed.
CAMPAIGN_SOURCE = "ads"
CAMPAIGN_DATE = date(2025, 8, 15)
DROP_DATE = date(2025, 8, 24)

# The last day before any experiment started.
BASELINE_END = date(2025, 7, 25)
