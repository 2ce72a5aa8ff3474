"""Column functions that turn text fields of JSON row images into typed values.

Change events carry their row images as JSON text. Every field is read as a
string first (one ``from_json`` with an all-string schema), so a number, a
quoted number and a number inside a snapshot line all arrive the same way; the
functions below then apply one typing rule per column kind. All of them are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Canonical lower-case UUID text, 8-4-4-4-12 hex digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
INTEGER_PATTERN = r"^-?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def string_schema(fields: list[str] | tuple[str, ...]) -> StructType:
    """A struct schema reading every named JSON member as text."""
    return StructType([StructField(name, StringType(), True) for name in fields])


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or white-space-only text; otherwise the trimmed text."""
    t = F.trim(c)
    return F.when(t != "", t)


def uuid_text(c: Column) -> Column:
    """Trimmed, lower-cased UUID text, or NULL when empty or not UUID-shaped."""
    t = F.lower(F.trim(c))
    return F.when(t.rlike(UUID_PATTERN), t)


def text_or_empty(c: Column) -> Column:
    """Text as stored; '' when NULL or absent."""
    return F.coalesce(c, F.lit(""))


def long_or_zero(c: Column) -> Column:
    """A long from a number or quoted number; 0 when missing or not numeric.

    Integral values written with a fraction (``12.0``) are accepted too.
    """
    t = F.trim(c)
    as_double = t.try_cast("double")
    integral = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(t.try_cast("bigint"), integral, F.lit(0).cast("bigint"))


def double_or_zero(c: Column) -> Column:
    """A double from a number or quoted number; 0.0 when missing or not numeric."""
    return F.coalesce(F.trim(c).try_cast("double"), F.lit(0.0))


def bool_or_false(c: Column) -> Column:
    """A boolean from ``true``/``false`` (also quoted); false when missing."""
    return F.coalesce(F.trim(c).try_cast("boolean"), F.lit(False))


def epoch_day_or_iso_date(c: Column) -> Column:
    """A date from epoch days (number or quoted number) or ISO ``yyyy-MM-dd`` text.

    Change events write dates as days since 1970-01-01 while snapshot exports
    write ISO text; both give the same date. Anything else gives NULL.
    """
    t = F.trim(c)
    return (
        F.when(t.rlike(INTEGER_PATTERN), F.date_from_unix_date(t.try_cast("int")))
        .when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))
    )


def iso_timestamp_seconds(c: Column) -> Column:
    """An ISO 8601 timestamp (``Z`` or an offset) in UTC, truncated to the second.

    Text without a zone is read in the session zone, which the library keeps
    at UTC. NULL when missing or unparseable.
    """
    t = F.trim(c)
    parsed = F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp"))
    return F.date_trunc("second", parsed)


def json_text(c: Column, path: str) -> Column:
    """One member of a JSON text column, as text (``get_json_object``)."""
    return F.get_json_object(c, path)
