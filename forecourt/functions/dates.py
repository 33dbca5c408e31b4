"""Date parsing and calendar arithmetic. Ages use an explicit reference date, never the system clock."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql import ColumnOrName

SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``7-Feb-2019``, case-insensitively. Return null for other formats and invalid dates."""
    is_well_formed = F.rlike(
        text, F.lit(r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z")
    )
    return F.when(is_well_formed, F.try_to_date(text, "d-MMM-yyyy"))


def months_since(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the number of calendar months from ``start_date`` to ``as_of``, ignoring the day of the month."""
    return (12 * as_of.year + as_of.month) - (
        12 * F.year(start_date) + F.month(start_date)
    )


def add_years(start_date: ColumnOrName, years: int) -> Column:
    """Add ``years`` to ``start_date``. 29 February becomes 28 February in non-leap years."""
    return F.add_months(start_date, 12 * years)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
