"""Column expressions that type the text feeds.

Every feed column arrives as text. These helpers state, once, which text is
accepted for each kind of value and how it becomes a typed value. All of them
are native Spark expressions (``try_cast``, ``rlike``, JSON functions), so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time of day (00:00:00 to
# 23:59:59), optional 1-6 digit fraction, optional 'Z'. The text is read as
# UTC wall-clock time; an impossible date is rejected by the cast.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?\z"
# Accepted calendar-day text.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Accepted whole-number text: optional minus, digits.
INTEGER_PATTERN = r"^-?\d+\z"
# Accepted money text: optional minus, digits, optional dot and 1-2 digits.
MONEY_PATTERN = r"^-?\d+(\.\d{1,2})?\z"

# The parser's own defaults accept text that is not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(c: str | Column) -> Column:
    """Accepted time text as ``timestamp_ntz``; NULL for NULL or rejected text.

    A text that matches the pattern but names no real instant (30 February,
    hour 24) is rejected by ``try_cast``.
    """
    c = _col(c)
    normal = F.replace(F.replace(c, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit(""))
    return F.when(c.rlike(TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def parse_day(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text naming a real day as ``date``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_int(c: str | Column) -> Column:
    """Whole-number text within ``int`` range as ``int``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_money(c: str | Column) -> Column:
    """Money text with at most two decimals as ``decimal(10,2)``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast("decimal(10,2)"))


def text_rejected(c: str | Column, parsed: Column) -> Column:
    """True when a non-NULL text did not parse. NULL text is always accepted."""
    return _col(c).isNotNull() & parsed.isNull()


def round_number_text(c: str | Column, scale: int, to_type: str) -> Column:
    """Numeric text (a JSON number or quoted number) rounded half away from zero.

    The text is read as an exact decimal, so ``2.675`` rounds to ``2.68``. Text
    that is not a number, or does not fit ``to_type``, gives NULL.
    """
    exact = _col(c).try_cast("decimal(38,12)")
    return F.round(exact, scale).try_cast(to_type)


def is_json_object(c: str | Column) -> Column:
    """True when the text is one complete JSON object; NULL text gives NULL."""
    c = _col(c)
    return _one_value(c, "{") & F.from_json(c, "map<string,string>", STRICT_JSON).isNotNull()


def _one_value(c: Column, opening: str) -> Column:
    """True when the text is a single JSON value that begins with ``opening``.

    The parser stops after the first value; as the only element of an array, a value
    cannot have anything after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.when(c.isNotNull(), F.coalesce(alone, F.lit(False)) & F.ltrim(c).startswith(opening))


def json_array_of(c: str | Column, element_schema: str) -> Column:
    """Parse a JSON array of objects with one ``from_json`` call.

    Returns the parsed array, or NULL when the text is not an array whose
    elements are all objects. ``from_json`` alone would accept a lone object
    (wrapping it in an array) or text after the closing bracket.
    """
    c = _col(c)
    parsed = F.from_json(c, f"array<{element_schema}>", STRICT_JSON)
    return F.when(_one_value(c, "[") & F.forall(parsed, lambda e: e.isNotNull()), parsed)


def is_json_object_array(c: str | Column, element_schema: str = "struct<>") -> Column:
    """True when the text is a JSON array whose elements are all objects."""
    return json_array_of(c, element_schema).isNotNull()


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
