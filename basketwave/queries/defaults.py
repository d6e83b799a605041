"""Default parameters for the standard reports."""

from datetime import date

from basketwave.operators.periods import Calendar, Period, month_range

MAIN_PANEL = 1

REPORT_YEAR = Period.year(2023)
YEAR_CALENDAR = Calendar.of(REPORT_YEAR)
MONTH_CALENDAR = Calendar.of(Period(date(2024, 3, 1), 1))
QUARTER_ENDS = month_range(date(2021, 3, 1), date(2024, 9, 1), step=3)
DURATIONS = (1, 3, 6, 12)

REPORTED_POSITIONS = range(1, 1001)

# Default market definition: packaged goods in three product groups.
PACKED_CODES = (1, 2, 3)
PRODUCT_GROUPS = ("dairy", "snacks", "soft drinks")

# Default household filters.
RURAL_CONDITION = "community_size = 'village'"
URBAN_CONDITION = "community_size <> 'village'"

# Clients allowed to own household filters.
CLIENTS = ("acct_food", "acct_home", "acct_retail")
