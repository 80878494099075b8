"""Scalar column expressions built only from Spark's built-in functions.

Every function here takes and returns a ``Column``, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells equal to one of these tokens mean "no value" in a delivery.
# The match is exact: no trimming and no case folding.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "#NA", "#N/A",
)

# Unicode white space: ASCII controls \t \n \v \f \r, NEL, and every
# space, line and paragraph separator (no-break spaces included).
_WHITESPACE = r"[\t\n\u000B\f\r\u0085\p{Z}]"

_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_US_DATE = r"^\d{2}/\d{2}/\d{4}\z"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_US_TIMESTAMP = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"
_INTEGRAL_NUMBER = r"^[+-]?\d+(\.0*)?\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """Text cell, or null when it holds a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def nan_to_null(c: Column | str) -> Column:
    """Floating value, or null when it is not-a-number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, data_type: str) -> Column:
    """True when a cell counts as missing: null, not-a-number, or a token."""
    c = _col(c)
    if data_type == "string":
        return c.isNull() | c.isin(*MISSING_TOKENS)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{_WHITESPACE}+|{_WHITESPACE}+$", "")


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Characters that are not letters stay as they are and end a run, so
    ``o'neil-SMITH`` becomes ``O'Neil-Smith``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def normalize_name(c: Column | str) -> Column:
    """Tidy a person's name: strip Unicode white space, then title-case letter runs."""
    return title_case_runs(strip_unicode(c))


def parse_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy``; else null.

    Each accepted layout is matched exactly before conversion, and impossible
    calendar dates give null.
    """
    c = _col(c)
    us_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2),
                         F.lit("-"), F.substring(c, 4, 2))
    return (
        F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_ISO_DATE_TIME), c.try_cast("timestamp_ntz").cast("date"))
        .when(c.rlike(_US_DATE), F.try_to_date(us_as_iso, "yyyy-MM-dd"))
    )


def parse_timestamp(c: Column | str) -> Column:
    """Naive timestamp from the delivery's layouts; anything else is null.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, each with an
    optional fraction of up to six digits, and ``MM/dd/yyyy HH:mm``.
    """
    c = _col(c)
    us_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2),
                         F.lit("-"), F.substring(c, 4, 2), F.lit(" "),
                         F.substring(c, 12, 5), F.lit(":00"))
    return (
        F.when(c.rlike(_ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))
        .when(c.rlike(_US_TIMESTAMP), us_as_iso.try_cast("timestamp_ntz"))
    )


def nullable_id(c: Column | str) -> Column:
    """Integer id from text such as ``12`` or ``12.0``; fractions and text give null."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^([+-]?\d+)", 1)
    return F.when(c.rlike(_INTEGRAL_NUMBER), digits.try_cast("bigint"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed minutes from start to end at microsecond precision; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(60_000_000.0)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start_date(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(_col(ts), "MM")


def month_start(ts: Column | str) -> Column:
    """First instant of the month of a timestamp, as a naive timestamp."""
    return month_start_date(ts).cast("timestamp_ntz")


def patient_age(dob: Column | str, as_of: Column | str) -> Column:
    """Completed years between ``dob`` and ``as_of``; null when dob is null.

    The year difference drops by one when the as-of (month, day) comes
    before the birthday's, so 2000-02-29 is 0 on 2001-02-28.
    """
    dob, as_of = _col(dob), _col(as_of)
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def naive_timestamp(value) -> Column:
    """A naive (no time zone) timestamp literal, independent of any session or process zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Double to decimal, rounded half away from zero on its shortest decimal text."""
    return _col(c).cast(f"decimal({precision},{scale})")


def ratio_rounded(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    Both inputs are integral (longs, or decimals already scaled to integers).
    Integer arithmetic avoids the double rounding of ``round(a / b, 2)`` on a
    decimal quotient that was itself rounded to six places.
    """
    scale = 10 ** digits
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    # floor(a / b) for positive integers as (a - a mod b) / b, an exact quotient.
    a = F.abs(num) * F.lit(2 * scale) + den
    b = den * F.lit(2)
    units = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)") * F.signum(num).cast("decimal(1,0)")
    return F.when(den != 0, units.cast("double") / F.lit(float(scale)))
