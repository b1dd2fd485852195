"""Scalar column functions: date parsing, calendar parts, day counts and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates arrive as text, either "YYYY-MM-DD HH:MM:SS" or "YYYY-MM-DD".
ORDER_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"

# Characters kept in a normalised state code: letters and digits of any script, and "_".
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]"

# Income groups carry the income in thousands as their first run of digits.
FIRST_DIGITS_PATTERN = r"[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text) -> Column:
    """Text -> TIMESTAMP_NTZ, null unless it is an exact, real date and time.

    Only the two layouts above are accepted, without padding. Once the layout
    matches, the fields sit at fixed positions; ``try_make_timestamp_ntz``
    assembles them and rejects impossible dates such as February 30. Seconds
    must also be below 60.
    """
    t = _col(text)

    def field(start, length):
        return F.substring(t, start, length).try_cast("int")

    has_time = F.length(t) == 19
    hour = F.when(has_time, field(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, field(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, field(18, 2)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), hour, minute,
                                  second.cast("decimal(8,6)"))
    return F.when(t.rlike(ORDER_DATE_PATTERN) & (second < 60), ts).cast("timestamp_ntz")


def calendar_columns(ts) -> dict[str, Column]:
    """Calendar year, quarter, month number, English month abbreviation and ISO week.

    The ISO week is paired with the calendar year, so 2016-01-01 is week 53
    of 2016 and 2018-12-31 is week 1 of 2018.
    """
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "quarter": F.quarter(t).cast("int"),
        "month_num": F.month(t).cast("int"),
        "month": F.date_format(t, "MMM"),
        "week": F.weekofyear(t).cast("int"),
    }


def ntz_epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, read as UTC."""
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def whole_days_between(earlier, later) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, floored."""
    return F.timestamp_diff("DAY", _col(earlier), _col(later)).cast("int")


def normalize_state(text) -> Column:
    """Trim, lower-case (full Unicode) and drop every non-word character."""
    return F.regexp_replace(F.lower(F.trim(_col(text))), NON_WORD_PATTERN, "")


def extract_income(text) -> Column:
    """First run of digits as an integer, null when there is none."""
    digits = F.regexp_extract(_col(text), FIRST_DIGITS_PATTERN, 0)
    return F.when(digits != "", digits.try_cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP (instant), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
