"""Scalar billing rules as Column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.schemas import MONEY

# Usage types and the catalogue column holding each type's unit rate.
RATE_COLUMNS = {"call": "cost_for_call", "sms": "cost_for_sms", "data": "cost_for_data"}

# Marketing age bands: upper bound of completed years (inclusive) and label.
AGE_BANDS = [(25, "<=25"), (35, "26-35"), (45, "36-45"), (55, "46-55")]
OLDEST_BAND = ">=56"

# Reference date of the age bands used by the sales-channel rule.
AGE_REFERENCE_DATE = dt.date(2022, 1, 1)

# A message of up to this many characters is one SMS segment.
SMS_SEGMENT_CHARS = 150


def billed_minutes(duration: Column) -> Column:
    """Whole minutes plus one (not a ceiling): 59 s -> 1, 60 s -> 2."""
    whole = F.when(duration >= 0, F.floor(duration / 60)).otherwise(F.ceil(duration / 60))
    return (whole + 1).cast("int")


def sms_segments(length: Column) -> Column:
    """1 segment up to 150 characters, otherwise ``length div 150 + 1``."""
    return (F.when(length <= SMS_SEGMENT_CHARS, F.lit(1))
            .when(length.isNotNull(), F.floor(length / SMS_SEGMENT_CHARS) + 1)
            ).cast("int")


def usage_cost(event_type: Column, duration: Column, number_of_sms: Column,
               number_of_data: Column, cost_for_call: Column, cost_for_sms: Column,
               cost_for_data: Column) -> Column:
    """Rated cost of one usage record, exact in decimal.

    Calls bill ``cost_for_call`` per billed minute, SMS ``cost_for_sms`` per
    message and data ``cost_for_data`` per MB.  Any other type, or a missing
    rate or measure, gives NULL.
    """
    return (F.when(event_type == "call", cost_for_call * billed_minutes(duration))
            .when(event_type == "sms", cost_for_sms * number_of_sms)
            .when(event_type == "data", cost_for_data * number_of_data)
            ).cast(MONEY)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Completed years from ``birth`` to ``as_of``; the birthday counts on the day."""
    return F.timestamp_diff("YEAR", birth, as_of).cast("int")


def age_band(years: Column) -> Column:
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(years <= upper, label) if expr is None else expr.when(years <= upper, label)
    return expr.when(years.isNotNull(), OLDEST_BAND)


def birth_year(birth: Column) -> Column:
    """The four-digit birth year as text, which the clean layer keeps in ``age``."""
    return F.lpad(F.year(birth).cast("string"), 4, "0")


def whole_number(text: Column, to_type: str) -> Column:
    """Parse trimmed text holding a whole decimal number (sign allowed, no exponent)."""
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(to_type))


def parse_date(text: Column) -> Column:
    """Parse ISO ``yyyy-MM-dd`` or day-first ``dd/MM/yyyy`` text; invalid dates give NULL."""
    trimmed = F.btrim(text, F.lit(" "))
    return (F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date(trimmed, "yyyy-MM-dd"))
            .when(trimmed.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                  F.try_to_date(trimmed, "dd/MM/yyyy")))


def parse_iso_date(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(trimmed, "yyyy-MM-dd"))


def parse_clock_timestamp(text: Column) -> Column:
    """Parse the delivery format ``yyyy-MM-dd hh:mm AM/PM`` into a timestamp without zone."""
    return F.try_to_timestamp(F.btrim(text, F.lit(" ")), F.lit("yyyy-MM-dd hh:mm a")).cast("timestamp_ntz")


def format_clock_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd hh:mm AM/PM``, dropping seconds."""
    return F.date_format(ts, "yyyy-MM-dd hh:mm a")


def round_half_even(amount: Column) -> Column:
    """Round money to whole units, ties to the even neighbour (2.5 -> 2)."""
    return F.bround(amount, 0).cast(MONEY)


def add_term(start: Column, months: int) -> Column:
    """Start plus whole calendar months, clamped to the end of a short month."""
    return F.add_months(start, months)


def uniform_draw(seed: int, salt: str, key: Column) -> Column:
    """Seeded uniform draw in [0, 1) that depends only on (seed, salt, key).

    The first eight hex digits of ``md5('seed:salt:key')`` read as an
    unsigned 32-bit integer, divided by 2^32.  It needs no shuffle and gives
    the same value whatever the partitioning, retry or engine.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def pick_by_weight(u: Column, categories: list[tuple[str, float]]) -> Column:
    """The first category whose cumulative (normalised) weight exceeds ``u`` in [0, 1).

    The last category with a positive weight closes at exactly 1, so
    rounding in the running sum can never leave a draw unassigned.
    """
    total = float(sum(w for _, w in categories))
    last = max(i for i, (_, w) in enumerate(categories) if w > 0)
    cumulative = 0.0
    expr = None
    for i, (name, weight) in enumerate(categories):
        cumulative += weight / total
        bound = 1.0 if i == last else cumulative
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        if i == last:
            break
    return expr
