"""Run parameters shared by the ready-to-run jobs."""

import datetime as dt

from feedstatus.functions.keys import DEFAULT_ALLOWED_PREFIXES

# The table-fed daily run: run date (a Monday) and its status date.
TABLE_RUN_DATE = dt.date(2024, 6, 17)
TABLE_STATUS_DATE = dt.date(2024, 6, 14)
# The next day's run, used to show replacement and merging of run outputs.
NEXT_RUN_DATE = dt.date(2024, 6, 18)

# The mail-fed daily run: run date (a Monday), its status date, which is also
# the start of the mail search window.
MAIL_RUN_DATE = dt.date(2024, 12, 30)
MAIL_STATUS_DATE = dt.date(2024, 12, 27)

# Start of the whole-year mail window used by scans, validation and streams.
YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)

# Subject phrase that marks feed mail (matched case-insensitively).
FEED_SUBJECT = "Item Feed Adds/Updates"

# Routing configuration in force, and the older one it replaced.
CURRENT_CONFIG_ID = 102
PREVIOUS_CONFIG_ID = 101

# Name under which successive versions of the stores' routing are saved.
ROUTING_CONFIG = "stores"

PREFIXES = DEFAULT_ALLOWED_PREFIXES

# How the file names of the vendors begin whose deliveries were recalled.
RECALLED_FILES = ("dunmore_", "fallowmere_")
