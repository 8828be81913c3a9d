"""Column -> Column functions.  All are native Spark expressions, so they stay
inside whole-stage code generation and stay in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Quantity bucket edges for bids, smallest first.
BUCKET_EDGES: tuple[float, ...] = (100, 500, 1e3, 5e3, 1e4, 5e4, 1e5, 5e5, 1e6, 5e6, 1e7, 5e7)

# Absolute price error bands: (upper bound inclusive, label), then the label above all bounds.
ERROR_BANDS: tuple[tuple[float, str], ...] = ((0.10, "Pennies"), (0.50, "Cents"), (1.10, "Near Dollar"))
ERROR_BAND_ABOVE = "Dollars"

# Three-letter English month abbreviations, January first.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years at or above this pivot are 19xx, below it 20xx.
CENTURY_PIVOT = 69

MM_TO_INCH = 0.0394


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(col: ColumnOrName, edges: Sequence[float] = BUCKET_EDGES, overflow: str = "first") -> Column:
    """Right-closed bucket ``(e[j], e[j+1]]`` labelled by its upper edge.

    Values at or below the first edge get the first edge.  Values above the
    last edge get the first edge (``overflow="first"``) or the last edge
    (``overflow="top"``).
    """
    c = _c(col)
    expr = F.when(c <= edges[0], F.lit(edges[0]))
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when((c > lo) & (c <= hi), F.lit(hi))
    expr = expr.otherwise(F.lit(edges[0] if overflow == "first" else edges[-1]))
    return F.when(c.isNotNull(), expr).cast("long")


def error_band(error: ColumnOrName) -> Column:
    """Label an absolute price error."""
    e = _c(error)
    expr = None
    for bound, label in ERROR_BANDS:
        expr = (F.when(e <= bound, label) if expr is None else expr.when(e <= bound, label))
    return F.when(e.isNotNull(), expr.otherwise(ERROR_BAND_ABOVE))


def pad_code(col: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values stay whole."""
    c = _c(col)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def month_number(abbrev: ColumnOrName) -> Column:
    """Case-blind three-letter month name to 1..12 (null if unknown)."""
    at = F.array_position(F.array(*[F.lit(name) for name in MONTHS]), F.upper(_c(abbrev)))
    return F.when(at > 0, at.cast("int"))


def full_year(yy: ColumnOrName, pivot: int = CENTURY_PIVOT) -> Column:
    y = _c(yy).cast("int")
    return F.when(y >= pivot, y + 1900).otherwise(y + 2000)


def parse_day_month_year(col: ColumnOrName) -> Column:
    """``d-Mon-yy`` (month case-blind, two-digit year pivoted) to a date; null if invalid."""
    c = F.trim(_c(col))
    pattern = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
    # The pattern is matched once; its parts then stand between hyphens.
    day, rest = F.substring_index(c, "-", 1).try_cast("int"), F.substring_index(c, "-", -2)
    date = F.try_make_timestamp_ntz(full_year(F.substring(rest, 5, 2)), month_number(F.substring(rest, 1, 3)), day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(pattern), date.cast("date"))


def parse_report_time(col: ColumnOrName) -> Column:
    """Report times such as ``1/5/2024 3:04:05 PM`` or ``01/05/24 03:04:05 PM``.

    Two-digit years are pivoted like bid dates; anything else is null.
    """
    c = F.trim(_c(col))
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})\s*([AaPp][Mm])$"
    mon = F.regexp_extract(c, pattern, 1).try_cast("int")
    day = F.regexp_extract(c, pattern, 2).try_cast("int")
    yr_text = F.regexp_extract(c, pattern, 3)
    year = F.when(F.length(yr_text) == 2, full_year(yr_text)).otherwise(yr_text.try_cast("int"))
    hour12 = F.regexp_extract(c, pattern, 4).try_cast("int")
    minute = F.regexp_extract(c, pattern, 5).try_cast("int")
    second = F.regexp_extract(c, pattern, 6).try_cast("int")
    pm = F.upper(F.regexp_extract(c, pattern, 7)) == "PM"
    hour = F.when(hour12 == 12, F.when(pm, 12).otherwise(0)).otherwise(F.when(pm, hour12 + 12).otherwise(hour12))
    ok = c.rlike(pattern) & hour12.between(1, 12)
    return F.when(ok, F.try_make_timestamp(year, mon, day, hour, minute, second))


def parse_compact_date(col: ColumnOrName) -> Column:
    """``yyyyMMdd`` text to a date."""
    return F.try_to_date(_c(col), "yyyyMMdd")


def elapsed_days(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whole days in ``a - b``, floored (minus one hour is minus one day)."""
    ua = F.unix_micros(_c(a).cast("timestamp"))
    ub = F.unix_micros(_c(b).cast("timestamp"))
    return F.floor((ua - ub) / F.lit(86_400_000_000)).cast("long")


def kelvin_to_fahrenheit(col: ColumnOrName) -> Column:
    return (_c(col) - 273.15) * 1.8 + 32


def mm_to_inch(col: ColumnOrName) -> Column:
    """Millimetres to inches with the working factor 0.0394."""
    return _c(col) * MM_TO_INCH


def host_label(col: ColumnOrName) -> Column:
    """Upper-cased first DNS label of a host name."""
    return F.upper(F.substring_index(F.trim(_c(col)), ".", 1))


def clean_text(col: ColumnOrName, strip_quotes: bool = True, upper: bool = False,
               collapse: bool = True, empty_as: str | None = "NULL") -> Column:
    """Tidy free text: drop quotes, optionally upper-case, collapse white space.

    Empty results become ``empty_as`` (text ``NULL`` by default).
    """
    c = _c(col)
    if strip_quotes:
        c = F.translate(c, '"', "")
    if upper:
        c = F.upper(c)
    if collapse:
        c = F.trim(F.regexp_replace(c, r"\s+", " "))
    if empty_as is not None:
        c = F.when(c.isNull() | (c == ""), F.lit(empty_as)).otherwise(c)
    return c


def coerce_number(col: ColumnOrName, markers: Sequence[str] = ("?",)) -> Column:
    """Text to double: markers and junk to null, thousands separators removed, NaN to null."""
    c = F.trim(_c(col).cast("string"))
    c = F.regexp_replace(c, r"[,\s]", "")
    bad = (c == "") if not markers else (c.isin(*markers) | (c == ""))
    c = F.when(bad, None).otherwise(c)
    d = c.try_cast("double")
    return F.when(F.isnan(d), None).otherwise(d)


def nan_to_null(col: ColumnOrName) -> Column:
    c = _c(col)
    return F.when(F.isnan(c), None).otherwise(c)


def csv_fields(col: ColumnOrName) -> Column:
    """Split one CSV record on commas outside double quotes.

    Quotes that delimit a field are removed and doubled quotes inside a quoted
    field become one quote.  Newlines inside a quoted field are kept.
    """
    c = _c(col)
    # Each field starts at a comma and is read forward once; an unclosed quote takes the rest.
    parts = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'), 1)
    unquote = lambda x: F.when(x.rlike(r'(?s)^".*"$'),
                               F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')
                               ).otherwise(x)
    return F.transform(parts, unquote)


def mercator_x(lon: ColumnOrName, radius: float = 6378137.0) -> Column:
    return F.radians(_c(lon)) * radius


def mercator_y(lat: ColumnOrName, radius: float = 6378137.0) -> Column:
    return F.log(F.tan(F.lit(3.141592653589793) / 4 + F.radians(_c(lat)) / 2)) * radius
