"""Default reporting period for the built-in queries."""

from datetime import date

# As-of date for freshness checks and recent-demand metrics.
REPORT_DATE = date(2025, 6, 30)

# Load date of the previous quarter's close, used as the baseline for merges and restatements.
PREVIOUS_CLOSE = date(2025, 3, 31)

# Start dates of the reporting half-year and the previous one. Models are trained on the data available
# at the start of the half-year and evaluated on later data.
HALF_YEAR_START = date(2025, 1, 1)
PREVIOUS_HALF_YEAR_START = date(2024, 7, 1)
