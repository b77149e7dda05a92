"""Day-first date text to DateType.

Exports write dates as day/month/four-digit-year with or without zero padding
(``13/09/2017``, ``5/6/2016``). Anything else - ISO text, impossible days such
as 30 February, surrounding spaces, empty strings - becomes null rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a day-first date: one or two digit day and month, four digit year.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def parse_day_first(text: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text; malformed or impossible dates give null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_FIRST_SHAPE), F.try_to_date(col, DAY_FIRST_FORMAT))


def iso_date_text(date: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    col = F.col(date) if isinstance(date, str) else date
    return F.date_format(col, "yyyy-MM-dd")


def year_month(date: Column | str) -> Column:
    col = F.col(date) if isinstance(date, str) else date
    return F.date_format(col, "yyyy-MM")


def full_month_name(date: Column | str) -> Column:
    """English full month name ('January'); ``monthname`` would abbreviate."""
    col = F.col(date) if isinstance(date, str) else date
    return F.date_format(col, "MMMM")


def quarter_label(date: Column | str) -> Column:
    col = F.col(date) if isinstance(date, str) else date
    return F.concat(F.lit("Q"), F.quarter(col).cast("string"))
