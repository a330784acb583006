"""Scalar column expressions shared by every job.

Everything here returns a native Spark ``Column``: no Python UDFs, so the
expressions stay inside whole-stage code generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit factors.
METERS_PER_MILE = 1609.344
MPS_TO_MPH = 2.23694
SEMICIRCLES_TO_DEGREES = 180.0 / 2**31

# Sport aliases folded to one discipline name (input is lower-cased first).
SPORT_ALIASES = {
    "run": "running",
    "running": "running",
    "ride": "cycling",
    "cycling": "cycling",
    "swim": "swimming",
    "swimming": "swimming",
    "walk": "walking",
    "walking": "walking",
    "hike": "hiking",
    "hiking": "hiking",
    "strength": "strength",
    "strength training": "strength",
}

# English weekday names accepted in plan requests.
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Triathlon disciplines accepted in plan requests.
TRIATHLON_DISCIPLINES = ["swim", "bike", "run"]

# Workout intensities allowed by the plan contract.
PLAN_INTENSITIES = ["rest", "recovery", "easy", "steady", "moderate", "hard", "race"]

# Placeholder shown for a missing display value (an em dash).
MISSING_LABEL = "—"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)"
_ZONE_OFFSET = r"([+-])(\d{2}):?(\d{2})$"
# White space of any kind, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled first so that the rounding acts on the binary double,
    e.g. 1.005 (stored as 1.00499...) rounds to 1.0 at two places.
    """
    scale = float(10**places)
    return F.round(col_of(c) * F.lit(scale)) / F.lit(scale)


def round_decimal(c: Column | str, places: int) -> Column:
    """Round an exact decimal value half away from zero and return a double."""
    return F.round(col_of(c), places).cast("double")


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def canonical_sport(c: Column | str) -> Column:
    """Lower-case a sport and fold its aliases; NULL becomes 'other'. No trimming."""
    low = F.lower(col_of(c))
    expr = F.when(low.isNull(), F.lit("other"))
    for canon in dict.fromkeys(SPORT_ALIASES.values()):
        names = [k for k, v in SPORT_ALIASES.items() if v == canon]
        expr = expr.when(low.isin(names), F.lit(canon))
    return expr.otherwise(low)


def plan_discipline(c: Column | str) -> Column:
    """Discipline of a plan workout: trimmed, lower-cased, blank or NULL -> 'other', aliases folded."""
    t = F.lower(trim_space(c))
    return F.when(t.isNull() | (t == ""), F.lit("other")).otherwise(canonical_sport(t))


def strict_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; anything else (or an invalid day) gives NULL."""
    s = col_of(c)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def date_prefix(c: Column | str) -> Column:
    """Date part (first ten characters) of an ISO text, NULL when invalid."""
    return strict_date(F.substring(col_of(c), 1, 10))


def text_to_wall_clock(c: Column | str) -> Column:
    """Parse ISO text written without a zone into ``timestamp_ntz`` exactly as written.

    A fraction of a second is allowed; a bare date reads as midnight. Other
    text, or an impossible date or time, gives NULL.
    """
    s = col_of(c)
    ok = s.rlike(_ISO_TIMESTAMP) | s.rlike(_ISO_DATE)
    return F.when(ok, s.try_cast("timestamp_ntz"))


def wall_clock_digits(c: Column | str) -> Column:
    """The wall-clock part of ISO text as ``timestamp_ntz``; a ``Z`` or offset is ignored."""
    digits = F.regexp_extract(col_of(c), WALL_CLOCK, 1)
    return F.when(digits != "", digits.try_cast("timestamp_ntz"))


def wall_epoch_seconds(ntz: Column | str) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz`` read as UTC (independent of the session zone)."""
    t = col_of(ntz)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86400)
        + F.hour(t) * F.lit(3600)
        + F.minute(t) * F.lit(60)
        + F.second(t)
    ).cast("long")


def zone_offset_seconds(c: Column | str) -> Column:
    """Offset east of UTC written at the end of ISO text, in seconds; ``Z`` or none gives 0."""
    s = col_of(c)
    sign = F.regexp_extract(s, _ZONE_OFFSET, 1)
    hh = F.regexp_extract(s, _ZONE_OFFSET, 2)
    mm = F.regexp_extract(s, _ZONE_OFFSET, 3)
    secs = hh.cast("long") * 3600 + mm.cast("long") * 60
    return F.when(sign == "-", -secs).when(sign == "+", secs).otherwise(F.lit(0).cast("long"))


def iso_instant_epoch(c: Column | str) -> Column:
    """Whole epoch seconds of ISO text; ``Z`` and offsets honoured, no zone means UTC."""
    return wall_epoch_seconds(wall_clock_digits(c)) - zone_offset_seconds(c)


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant as ``timestamp_ntz``, computed from epoch microseconds.

    Arithmetic on ``unix_micros`` does not depend on the session time zone,
    unlike a cast from ``timestamp`` to ``timestamp_ntz``.
    """
    micros = F.unix_micros(col_of(ts))
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us)
    rest = micros - days * day_us
    d = F.date_from_unix_date(days.cast("int"))
    seconds = (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        seconds,
    )


def instant_to_wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time of an instant (``timestamp``) in zone ``tz``, as ``timestamp_ntz``."""
    utc = utc_wall_clock(ts)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    return F.trunc(col_of(d), "week")


def calendar_parts(ts: Column | str) -> Column:
    """Date, Monday week start, year, month, full weekday name, ISO text and month label of a time."""
    d = F.to_date(col_of(ts))
    return F.struct(
        d.alias("date"),
        week_start(d).alias("week_start"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.date_format(d, "yyyy-MM-dd").alias("iso_date"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
    )


def file_name(path: Column | str) -> Column:
    """Last segment of a path (string functions only: no regular expression per row)."""
    return F.substring_index(col_of(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """File name without its last extension; a name whose only dot leads it is kept whole."""
    name = file_name(path)
    ext = F.substring_index(name, ".", -1)
    has_ext = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    return F.when(has_ext, name.substr(F.lit(1), F.length(name) - F.length(ext) - 1)).otherwise(name)


def filename_date_range(path: Column | str) -> tuple[Column, Column]:
    """First two date tokens (``yyyy-MM-dd`` or eight digits) of a file stem, as dates.

    Fewer than two tokens gives two NULLs; an impossible date gives NULL.
    """
    tokens = F.regexp_extract_all(file_stem(path), F.lit(r"(\d{4}-\d{2}-\d{2}|\d{8})"), 1)

    def token_date(i: int) -> Column:
        tok = F.regexp_replace(F.try_element_at(tokens, F.lit(i)), "-", "")
        return F.when(F.size(tokens) >= 2, F.try_to_date(tok, "yyyyMMdd"))

    return token_date(1), token_date(2)


def activity_id_from_path(path: Column | str) -> Column:
    """Digits after the last underscore of the file stem, else the whole stem."""
    stem = file_stem(path)
    tail = F.substring_index(stem, "_", -1)
    is_id = (F.instr(stem, "_") > 0) & tail.rlike(r"^[0-9]+$")
    return F.when(is_id, tail).otherwise(stem)


def semicircles_to_degrees(c: Column | str) -> Column:
    """Position in semicircles to degrees; NULL stays NULL."""
    return col_of(c).cast("double") * F.lit(SEMICIRCLES_TO_DEGREES)


def feed_run_folder(path: Column | str) -> Column:
    """The ``sync-<time>-<run>`` folder of a landed feed page path ('' when absent)."""
    return F.regexp_extract(col_of(path), r"(sync-[^/]+)", 1)


def feed_run_time(path: Column | str) -> Column:
    """UTC start time of a sync run, from its folder name ``sync-yyyy-MM-ddTHHmmss-...``."""
    stamp = F.regexp_extract(col_of(path), r"sync-(\d{4}-\d{2}-\d{2}T\d{6})", 1)
    return F.when(stamp != "", F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd'T'HHmmss")))


def detail_file_activity_id(path: Column | str) -> Column:
    """Parent activity id named by an ``activity_details/<id>.json`` path."""
    digits = F.regexp_extract(col_of(path), r"activity_details/(\d+)\.json$", 1)
    return F.when(digits != "", digits.cast("long"))


def since_midnight(ts: Column | str, as_of: Column | str, days: int) -> Column:
    """True when a wall-clock time is at or after midnight of ``as_of`` minus ``days`` days."""
    start = F.date_sub(col_of(as_of), days).cast("timestamp_ntz")
    return col_of(ts) >= start


def duration_label(seconds: Column | str) -> Column:
    """Seconds as 'Hh Mm Ss' (hours left out when 0); NULL gives a dash."""
    s = round_half_away(seconds, 0).cast("long")
    h = F.floor(s / 3600)
    m = F.floor(F.pmod(s, F.lit(3600)) / 60)
    sec = F.pmod(s, F.lit(60))
    with_hours = F.format_string("%dh %dm %ds", h, m, sec)
    without = F.format_string("%dm %ds", m, sec)
    return F.when(s.isNull(), F.lit(MISSING_LABEL)).when(h > 0, with_hours).otherwise(without)


def pace_per_mile_label(speed_ms: Column | str) -> Column:
    """Minutes per mile as 'm:ss /mi' from metres per second; NULL or zero speed gives a dash."""
    v = col_of(speed_ms)
    t = round_half_away(F.lit(METERS_PER_MILE) / v, 0).cast("long")
    label = F.format_string("%d:%02d /mi", F.floor(t / 60), F.pmod(t, F.lit(60)))
    return F.when(v.isNull() | (v == 0), F.lit(MISSING_LABEL)).otherwise(label)


def fixed_places(c: Column | str, places: int, suffix: str) -> Column:
    """A number rounded half away from zero and shown with ``places`` decimals and a suffix."""
    v = round_half_away(c, places)
    return F.when(v.isNull(), F.lit(MISSING_LABEL)).otherwise(
        F.concat(F.format_string(f"%.{places}f", v), F.lit(suffix))
    )


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case."""
    s = col_of(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def clean_choice_list(c: Column | str) -> Column:
    """Trim and lower-case each element, drop repeats keeping the first; NULL list gives []."""
    arr = F.coalesce(col_of(c), F.array().cast("array<string>"))
    return F.array_distinct(F.transform(arr, lambda x: F.lower(trim_space(x))))


def has_outside(c: Column, allowed: list[str]) -> Column:
    """True when a cleaned list holds a value (or NULL) outside ``allowed``."""
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.exists(c, lambda x: x.isNull() | ~F.array_contains(allowed_arr, x))
