"""Date helpers. Dates are local calendar days, and no time zone conversion is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def period_start(date_col: Column | str, period: str) -> Column:
    """Truncate a date to the start of its 'day', 'week', 'month', 'quarter' or 'year'. Weeks start on Monday."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period: {period!r}")
    date_col = (F.col(date_col) if isinstance(date_col, str) else date_col).cast("date")
    return date_col if period == "day" else F.trunc(date_col, period)


def explode_periods(date_col: Column | str, periods: tuple[str, ...]) -> Column:
    """Explode a date into one ``(period, period_start)`` row for each of the given periods."""
    starts = [
        F.struct(
            F.lit(p).alias("period"), period_start(date_col, p).alias("period_start")
        )
        for p in periods
    ]
    return F.inline(F.array(*starts))
