"""Helpers for parsing numbers and names from free text, and for SQL quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allows a sign, decimal point, exponent and surrounding spaces. A plain cast would also accept 'NaN', '1d' or '0x1p3'.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Infant age format in the household questionnaire: a number zero-padded to two digits, then ' monthes' (sic).
_AGE_IN_MONTHS_PATTERN = r"^([0-9]{2}|[1-9][0-9]{2,}|-[1-9][0-9]*) monthes\z"

# Spaces, signs, the decimal point and digits all sort before ':', so one comparison skips the regexes above for words.
_CHAR_AFTER_DIGITS_SQL = "':'"


def parse_number(text: Column) -> Column:
    """Parse text as a decimal number, returning null for invalid input such as 'N/A', '' or '1,5'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_number_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`parse_number`, for use in views."""
    cast_sql = f"try_cast({column} AS double)"
    return f"if({column} < {_CHAR_AFTER_DIGITS_SQL} AND {column} RLIKE {quote_sql_string(_DECIMAL_PATTERN)}, {cast_sql}, NULL)"


def parse_age_in_months_sql(column: str) -> str:
    """Return SQL that parses an age such as '07 monthes' to 7, and any other format to null."""
    cast_sql = f"try_cast(substring_index({column}, ' ', 1) AS double)"
    return f"if({column} < {_CHAR_AFTER_DIGITS_SQL} AND {column} RLIKE {quote_sql_string(_AGE_IN_MONTHS_PATTERN)}, {cast_sql}, NULL)"


def normalize_filter_name(label: Column | str) -> Column:
    """Convert a household filter label to its catalog name, e.g. 'Town & city' to 'flth_town_city'."""
    return F.concat(
        F.lit("flth_"), F.regexp_replace(F.lower(label), "[^0-9a-zA-Z]+", "_")
    )


def extract_export_filter(file_name: Column | str) -> Column:
    """Extract the household filter name, which follows the last '__', from an export file name."""
    return F.substring_index(file_name, "__", -1)


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
