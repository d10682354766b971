"""Column rules that turn staged text into typed warehouse values.

Every function here maps ``Column -> Column`` and compiles to built-in Spark
expressions, so the rules run inside whole-stage code generation on the
executors and never leave the JVM. The rules are strict: text that does not
fit gives NULL, and each ``*_bad`` companion says whether a non-NULL input was
rejected, which is what the quarantine and constraint checks key on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a value: ASCII white space and the
# no-break space U+00A0.
WHITE_SPACE = " \t\n\r\f\u000b\u00a0"

# Times that a cast reads exactly: no white space around them, whole milliseconds.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,3})?\z"
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"

# Birth date shapes: day/month/year, year/month/day and year-month-day.
DMY_SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
YMD_SLASH_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
YMD_DASH_PATTERN = ISO_DATE_PATTERN

# Price band limits in rupiah: [100M, 250M] is LOW, (250M, 400M] MEDIUM, above HIGH.
PRICE_LOW_MIN = 100_000_000
PRICE_LOW_MAX = 250_000_000
PRICE_MEDIUM_MAX = 400_000_000
PRICE_CLASSES = ("LOW", "MEDIUM", "HIGH")
UNDEFINED_CLASS = "UNDEFINED"

# Service priority: above 10 tickets HIGH, 5 to 10 MED, else LOW.
PRIORITY_HIGH_ABOVE = 10
PRIORITY_MED_FROM = 5
PRIORITIES = ("HIGH", "MED", "LOW")

# Street word shortened by the address rule, and what it becomes.
STREET_WORD = "Jalan"
STREET_ABBREVIATION = "Jl"

# Collation under which model names and VINs are grouped: case and accents
# are ignored, white space is significant.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (including no-break spaces) around a text."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _date_of(c: Column) -> Column:
    """Text of the shape ``yyyy-M-d`` as a date. A cast is faster than parsing by
    a format, above all for days that do not exist."""
    return c.try_cast("date")


def _read_clean(c: Column, pattern: str, type_name: str) -> Column:
    """``c`` cast to ``type_name`` where it fits ``pattern``, after removing white
    space around it. Most texts have none, and looking for it costs more than the
    cast, so it is only removed from texts that do not fit as they are."""
    t = strip_ws(c)
    return F.when(c.rlike(pattern), c.try_cast(type_name)).when(t.rlike(pattern), t.try_cast(type_name))


def parse_time(c: Column | str) -> Column:
    """The time rule: ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` (``T`` allowed) to a
    timestamp without time zone, rounded half up to whole milliseconds.

    Surrounding white space is ignored; anything else, or a date or time that
    does not exist, gives NULL. Plain times are cast as they are; of others the pattern
    validates the shape, and the fraction then sits at a fixed position.
    """
    t = strip_ws(c)
    base = F.substring(t, 1, 19).try_cast("timestamp_ntz")
    frac = F.rpad(F.substring(t, 21, 6), 6, "0").try_cast("int")
    millis = F.floor((frac + F.lit(500)) / F.lit(1000)).cast("int")
    rounded = F.timestamp_add("MILLISECOND", millis, base)
    plain = _col(c).rlike(PLAIN_TIME_PATTERN)
    return F.when(plain, _col(c).try_cast("timestamp_ntz")).when(t.rlike(TIME_PATTERN), rounded)


def bad_value(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL text gave no typed value."""
    return _col(raw).isNotNull() & parsed.isNull()


def parse_iso_date(c: Column | str) -> Column:
    """The date rule: ``yyyy-M-d`` (one or two digit month and day) naming a
    real day, surrounding white space ignored; else NULL."""
    return _read_clean(_col(c), ISO_DATE_PATTERN, "date")


def parse_birth_date(c: Column | str) -> Column:
    """Mixed-shape birth date text to a date, checked on the text as stored.

    In order: two or more slashes and at most two bytes before the first is
    day/month/year; two or more slashes and four bytes is year/month/day; two
    or more dashes is year-month-day; anything else is NULL. Under the first
    three shapes a text that does not fit exactly, or names no real day,
    gives NULL and counts as bad (see :func:`birth_date_bad`).
    """
    s = _col(c)
    slashes = s.like("%/%/%")
    first = F.octet_length(F.substring_index(s, "/", 1))
    dmy = _date_of(F.regexp_replace(s, DMY_SLASH_PATTERN, "$3-$2-$1"))
    ymd_slash = _date_of(F.replace(s, F.lit("/"), F.lit("-")))
    return (
        F.when(slashes & (first <= 2), F.when(s.rlike(DMY_SLASH_PATTERN), dmy))
        .when(slashes & (first == 4), F.when(s.rlike(YMD_SLASH_PATTERN), ymd_slash))
        .when(s.like("%-%-%"), F.when(s.rlike(YMD_DASH_PATTERN), _date_of(s)))
    )


def birth_date_shaped(c: Column | str) -> Column:
    """True when the text has one of the three recognised birth date shapes."""
    s = _col(c)
    slashes = s.like("%/%/%")
    first = F.octet_length(F.substring_index(s, "/", 1))
    return F.coalesce((slashes & ((first <= 2) | (first == 4))) | s.like("%-%-%"), F.lit(False))


def birth_date_bad(c: Column | str, parsed: Column | None = None) -> Column:
    """True when a recognised birth date shape names no real day."""
    parsed = parse_birth_date(c) if parsed is None else parsed
    return birth_date_shaped(c) & parsed.isNull()


def parse_id(c: Column | str) -> Column:
    """The id rule: a base-10 integer with optional sign and leading zeros that
    fits 64 bits, surrounding white space ignored; else NULL. ``'07'`` is 7."""
    return _read_clean(_col(c), INTEGER_PATTERN, "bigint")


def parse_price(c: Column | str, thousands_mark: str = ".") -> Column:
    """The price rule: delete every thousands mark, then read a 64-bit
    integer (white space around it ignored); else NULL. A dot always counts
    as a thousands mark, so ``1500.50`` is 150050."""
    return _read_clean(F.replace(_col(c), F.lit(thousands_mark), F.lit("")), INTEGER_PATTERN, "bigint")


def abbreviate_street(c: Column | str) -> Column:
    """Replace each ``Jalan`` (exact case, also inside longer words) by ``Jl``."""
    return F.replace(_col(c), F.lit(STREET_WORD), F.lit(STREET_ABBREVIATION))


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character but ASCII letters, digits and the space."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9 ]", "")


def clean_address(c: Column | str) -> Column:
    """The address rule: ``Jalan`` (exact case, also inside words) becomes
    ``Jl``, every character but ASCII letters, digits and the space is
    deleted, and letters are lower-cased. No trimming."""
    return F.lower(strip_punctuation(abbreviate_street(c)))


def iso_date_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, for exports that want text dates."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def upper_region(c: Column | str) -> Column:
    """City and province in upper case by Unicode rules; nothing else changes."""
    return F.upper(_col(c))


def strip_trailing_blanks(c: Column | str) -> Column:
    """Remove trailing spaces, as a fixed-width ``CHAR`` column reads back."""
    return F.rtrim(_col(c))


def price_class(price: Column | str) -> Column:
    """The class rule: LOW, MEDIUM, HIGH, or UNDEFINED for anything else
    (below 100M, negative or NULL). The first matching band wins."""
    p = _col(price)
    return (
        F.when(p.between(PRICE_LOW_MIN, PRICE_LOW_MAX), "LOW")
        .when((p > PRICE_LOW_MAX) & (p <= PRICE_MEDIUM_MAX), "MEDIUM")
        .when(p > PRICE_MEDIUM_MAX, "HIGH")
        .otherwise(UNDEFINED_CLASS)
    )


def service_priority(count: Column | str) -> Column:
    """The priority rule: HIGH above 10, MED from 5 to 10, else LOW."""
    n = _col(count)
    return (
        F.when(n > PRIORITY_HIGH_ABOVE, "HIGH")
        .when(n >= PRIORITY_MED_FROM, "MED")
        .otherwise("LOW")
    )


def fold_key(c: Column | str) -> Column:
    """Grouping key that ignores letter case and accents but not blanks.

    Spark groups, joins and compares a collated string by its collation key,
    so ``RAVONA``, ``Ravona`` and ``RAVÓNA`` share one key.
    """
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def binary_text(c: Column | str) -> Column:
    """The same text compared byte by byte (code-point order)."""
    return F.collate(_col(c), "UTF8_BINARY")


def width_over(c: Column | str, limit: int) -> Column:
    """True when a text is longer than ``limit`` Unicode code points."""
    return F.coalesce(F.char_length(_col(c)) > limit, F.lit(False))


def sorted_reasons(*flags: tuple[str, Column]) -> Column:
    """Sorted array of the reason names whose flag is true."""
    names = [F.when(flag, F.lit(name)).otherwise("") for name, flag in sorted(flags, key=lambda f: f[0])]
    return F.array_remove(F.array(*names), "")
