"""Month arithmetic on date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def quarter_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(date_col, "quarter")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def months_spanned(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of month start dates, from the month of ``start_date`` through the month of ``end_date``."""
    offsets = F.sequence(F.lit(0), month_number(end_date) - month_number(start_date))
    return F.transform(
        offsets, lambda offset: F.add_months(month_of(start_date), offset)
    )
