"""Run settings shared by the jobs.

All of them are parameters of the jobs; these are only the defaults.
"""

import datetime as dt

# Zone whose wall-clock date is "today" for a refresh run.
DEFAULT_ZONE = "America/Argentina/Buenos_Aires"
# High-water mark of an empty serving table; the first pending day is the next one.
DEFAULT_MARK = dt.date(2018, 11, 1)
# Largest catch-up gap, in days, that a refresh run still loads (five years).
DEFAULT_MAX_DAYS = 1825
# Trailing averages of the close: maN covers the current row and N before it.
AVERAGE_SPANS = (3, 5, 15, 30)
# Longest symbol and category the serving table accepts.
MAX_SYMBOL_LENGTH = 10
MAX_CATEGORY_LENGTH = 64
# Row limit of the charting tool fed by chart_series.
CHART_ROW_LIMIT = 5000
# Vendor request parameters for the daily series.
VENDOR_FUNCTION = "TIME_SERIES_DAILY"
VENDOR_OUTPUT_SIZE = "full"
