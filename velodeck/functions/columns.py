"""Derived columns shared by the jobs and reports.

Names follow the feed: ``available_bikes`` (bikes), ``available_bike_stands`` (free docks),
``bike_stands`` (capacity), ``last_update`` (station time, epoch ms) and ``collected_at``
(poll time, epoch s). Every function returns a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.rounding import round_binary



def col_bikes() -> Column:
    return F.col("available_bikes")


def col_free() -> Column:
    return F.col("available_bike_stands")


def col_cap() -> Column:
    return F.col("bike_stands")


def col_status() -> Column:
    return F.col("status")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def int_div(x: Column, n: int) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", x, F.lit(n))


def load_factor(bikes: Column | None = None, free: Column | None = None) -> Column:
    """bikes / (bikes + free) as a double; null when the denominator is 0 or null.

    The denominator is what the station reports, not its nominal capacity.
    """
    bikes = col_bikes() if bikes is None else bikes
    free = col_free() if free is None else free
    return F.try_divide(bikes.cast("double"), (bikes + free).cast("double"))


def load_factor_3(bikes: Column | None = None, free: Column | None = None) -> Column:
    """Load factor rounded to three digits, half to even on the binary value."""
    return round_binary(load_factor(bikes, free), 3)


def epoch_seconds(ms: Column | None = None) -> Column:
    """Epoch milliseconds to whole seconds, truncating toward zero."""
    ms = F.col("last_update") if ms is None else ms
    return int_div(ms, 1000)


def wall_clock(t: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as a zone-less wall-clock timestamp in ``tz``.

    Computed from the epoch rather than through the session time zone, so results do
    not depend on where the job runs.
    """
    utc = F.timestamp_add("SECOND", t, F.expr(_EPOCH_NTZ))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def hour_of_day(t: Column, tz: str = "UTC") -> Column:
    """Hour of day of epoch seconds, ``00`` to ``23``.

    In UTC this is integer arithmetic on the epoch; other zones go through the calendar.
    """
    if tz.upper() == "UTC":
        return F.lpad(F.pmod(F.floor(t / F.lit(3600)), F.lit(24)).cast("string"), 2, "0")
    return F.date_format(wall_clock(t, tz), "HH")


def calendar_day(t: Column, tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds."""
    if tz.upper() == "UTC":
        return F.date_from_unix_date(F.floor(t / F.lit(86400)).cast("int"))
    return F.to_date(wall_clock(t, tz))


def format_update_time(t: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(wall_clock(t, tz), "yyyy-MM-dd HH:mm:ss")


def update_age(t: Column, as_of: int) -> tuple[Column, Column]:
    """Age of an update at ``as_of`` (epoch seconds): whole seconds, and unrounded hours."""
    seconds = F.lit(int(as_of)).cast("long") - t
    return seconds, seconds.cast("double") / F.lit(3600.0)


def is_open(status: Column | None = None) -> Column:
    """Status equals ``OPEN`` exactly; case and blanks matter."""
    status = col_status() if status is None else status
    return status == F.lit(settings.OPEN)


def valid_sample(status: Column | None = None, bikes: Column | None = None, cap: Column | None = None) -> Column:
    """An open station whose bike count lies within its capacity."""
    status = col_status() if status is None else status
    bikes = col_bikes() if bikes is None else bikes
    cap = col_cap() if cap is None else cap
    return is_open(status) & (bikes >= 0) & (bikes <= cap)


def no_update(t: Column, reference: Column, limit: int = settings.NO_UPDATE_SECONDS) -> Column:
    """Age ``reference - t`` strictly above ``limit`` seconds, whatever the status."""
    return (reference - t) > F.lit(limit)


def zero_bikes(status: Column | None = None, bikes: Column | None = None) -> Column:
    """An open station with no bike."""
    status = col_status() if status is None else status
    bikes = col_bikes() if bikes is None else bikes
    return is_open(status) & (bikes == 0)


def full_stands(free: Column | None = None, cap: Column | None = None) -> Column:
    """Every dock free on a station that has docks, whatever the status."""
    free = col_free() if free is None else free
    cap = col_cap() if cap is None else cap
    return (free == cap) & (cap > 0)


def utilisation_pct(lf: Column) -> Column:
    """Load factor as a whole percentage, truncated."""
    return (lf * F.lit(100.0)).cast("int")


def revenue_potential(
    lf: Column,
    cap: Column | None = None,
    rate: float = settings.RATE_PER_DAY,
    days: float = settings.DAYS_PER_YEAR,
) -> Column:
    """Yearly revenue of the occupied docks, truncated: ((lf * cap) * rate) * days in doubles."""
    cap = col_cap() if cap is None else cap
    return (((lf * cap.cast("double")) * F.lit(float(rate))) * F.lit(float(days))).cast("long")


def implied_capacity(
    revenue: Column,
    pct: Column,
    rate: float = settings.RATE_PER_DAY,
    days: float = settings.DAYS_PER_YEAR,
) -> Column:
    """Capacity rebuilt from a revenue and a whole percentage; 0 when the percentage is 0."""
    per_dock = (pct.cast("double") / F.lit(100.0)) * F.lit(float(rate) * float(days))
    return F.when(pct > 0, (revenue.cast("double") / per_dock).cast("long")).otherwise(F.lit(0).cast("long"))


def investment_priority(revenue: Column, threshold: int = settings.PRIORITY_REVENUE) -> Column:
    """1 when the revenue is strictly above the threshold, else 0."""
    return (revenue > F.lit(threshold)).cast("int")


def reliability_pct(total: Column, bad: Column) -> Column:
    """Whole percentage of good samples followed by ``%``."""
    pct = F.try_divide((total - bad).cast("double"), total.cast("double")) * F.lit(100.0)
    return F.concat(pct.cast("int").cast("string"), F.lit("%"))


def coverage_pct(part: Column, total: Column) -> Column:
    """part * 100 / total, rounded half away from zero to one digit; null for an empty total."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double")), 1)


def station_label(name: Column | None = None, unknown: str = settings.UNKNOWN_LABEL) -> Column:
    """Text after the first `` - `` of a station name, the whole name without one.

    Nothing is trimmed; a missing name becomes ``unknown``.
    """
    name = F.col("name") if name is None else name
    pos = F.instr(name, " - ")
    return (
        F.when(name.isNull(), F.lit(unknown))
        .when(pos > 0, F.substr(name, pos + F.lit(3)))
        .otherwise(name)
    )


def compact_amount(amount: Column) -> Column:
    """Amount as a short label: ``1.2M`` from a million, ``12k`` from a thousand, else digits."""
    millions = round_binary(amount.cast("double") / F.lit(1e6), 1)
    return (
        F.when(amount >= F.lit(1000000), F.concat(F.format_string("%.1f", millions), F.lit("M")))
        .when(amount >= F.lit(1000), F.concat(int_div(amount, 1000).cast("string"), F.lit("k")))
        .otherwise(amount.cast("string"))
    )


def sample_ratio(valid: Column, total: Column) -> Column:
    """``<valid>/<total>``."""
    return F.concat_ws("/", valid.cast("string"), total.cast("string"))


def known_position() -> Column:
    """The position; one that holds neither coordinate is null."""
    return F.when(F.col("position.lat").isNotNull() | F.col("position.lng").isNotNull(), F.col("position"))
