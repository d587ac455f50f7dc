"""Date expressions for local timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"
LATE_AFTER_HOURS = 168

_DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"


def parse_day_month_year(text: Column) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date, returning null for other formats or invalid dates."""
    iso_text = F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_text.try_cast("date"))


def month_label(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``undated`` if it is null."""
    return F.coalesce(F.date_format(moment.cast("date"), "yyyy-MM"), F.lit(UNDATED))


def week_start(moment: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def is_late_arrival(event_time: Column, arrival_time: Column) -> Column:
    """Return whether a record arrived more than a week after its event time."""
    return arrival_time > event_time + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
