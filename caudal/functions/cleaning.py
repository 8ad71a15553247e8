"""Column expressions that clean and type the raw feed values.

Every function here returns a native Spark ``Column``: the work stays inside
the JVM and whole-stage code generation, with no Python per row.  Bad values
become NULL through ``try_*`` functions, so the results do not depend on the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal numeral: optional sign, digits, optional point and digits,
# with surrounding white space allowed.  Group 1 is the numeral itself.
PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
# The same shape, but group 1 is only the integer part (truncation).
INTEGER_PART = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
# Strict day-first date: two-digit day and month, four-digit year, nothing else.
DMY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Billing month written as MM/yyyy.
MONTH_SHAPE = r"^(0[1-9]|1[0-2])/([0-9]{4})\z"

# The separator between city and neighbourhood in a cutoff locality.
LOCALITY_SEPARATOR = " - "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then strip leading and trailing spaces; inner text stays."""
    return F.trim(F.lower(_col(c)))


def normalize_upper(c: Column | str) -> Column:
    """Strip leading and trailing spaces, then upper-case."""
    return F.upper(F.trim(_col(c)))


def remove_spaces(c: Column | str) -> Column:
    """Remove every space character, inner ones too."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Read a plain decimal numeral, rounded half up to ``scale`` places.

    Decimal commas, currency signs, ``n/d``, empty text and values too wide
    for the precision give NULL.
    """
    numeral = F.regexp_extract(_col(c), PLAIN_DECIMAL, 1)
    return F.when(numeral != "", numeral).try_cast(DecimalType(precision, scale))


def parse_double(c: Column | str) -> Column:
    """Read a plain decimal numeral as a double; anything else is NULL."""
    numeral = F.regexp_extract(_col(c), PLAIN_DECIMAL, 1)
    return F.when(numeral != "", numeral).try_cast("double")


def parse_int_truncated(c: Column | str) -> Column:
    """Integer part of a plain numeral when it fits 32 bits, else NULL.

    ``'45.7'`` gives 45, ``' 30 '`` gives 30; ``'n/d'``, ``'60 dias'`` and
    values beyond the 32-bit range give NULL.
    """
    digits = F.regexp_extract(_col(c), INTEGER_PART, 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_date_dmy(c: Column | str) -> Column:
    """Strict ``dd/MM/yyyy`` date; padded, short or impossible dates are NULL."""
    text = _col(c)
    return F.when(text.rlike(DMY_SHAPE), F.try_to_date(text, "dd/MM/yyyy"))


def parse_date_iso(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` date; day-first text is NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def strip_date_suffix(c: Column | str) -> Column:
    """Remove one literal lower-case ``dd`` from the end of a due date."""
    return F.regexp_replace(_col(c), "dd$", "")


def parse_due_date(c: Column | str) -> Column:
    """Due date: drop a trailing ``dd``, then read strictly as ``dd/MM/yyyy``."""
    return parse_date_dmy(strip_date_suffix(c))


def billing_month(c: Column | str) -> Column:
    """First day of the month named by ``MM/yyyy`` text, else NULL."""
    text = _col(c)
    return F.when(
        text.rlike(MONTH_SHAPE),
        F.make_date(
            F.regexp_extract(text, MONTH_SHAPE, 2).cast("int"),
            F.regexp_extract(text, MONTH_SHAPE, 1).cast("int"),
            F.lit(1),
        ),
    )


def locality_parts(c: Column | str) -> Column:
    """Normalized locality split on space-hyphen-space into an array."""
    return F.split(normalize_text(c), LOCALITY_SEPARATOR)


def locality_city(c: Column | str) -> Column:
    """First locality part with every space removed."""
    return remove_spaces(F.get(locality_parts(c), 0))


def locality_neighbourhood(c: Column | str) -> Column:
    """Second locality part with every space removed; NULL without one."""
    return remove_spaces(F.get(locality_parts(c), 1))


def safe_percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; NULL when either is NULL or whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
