"""Strict parsing of individual JSON objects, preserving the JSON type of each field."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse JSON into a struct of ``record`` (the given top-level fields as variants) and ``corrupt``.

    Validate the result with ``is_single_json_object`` before using the record. Duplicate keys keep the last value.
    """
    record_schema = ", ".join(f"{field}: variant" for field in fields)
    wrapped = concat(lit('{"record":'), text, lit("}"))
    return from_json(
        wrapped, f"record struct<{record_schema}>, corrupt string", STRICT_JSON_OPTIONS
    )


def is_single_json_object(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object with no trailing content.

    Spark stops parsing after the first value. To detect trailing content, the text is parsed wrapped in both an object
    and an array, since no suffix can validly close both.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))).eqNullSafe(1)
    return parsed["corrupt"].isNull() & parsed["record"].isNotNull() & is_single_value


def is_absent(field: Column) -> Column:
    """Check whether a field is missing or is JSON null."""
    return field.isNull() | is_variant_null(field)


def as_text(field: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def as_whole_number(field: Column) -> Column:
    """Return the field as a bigint if it is an integral JSON number (7 or 7.0) that fits in 64 bits, otherwise null."""
    is_number = schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_integral = (field.try_cast("decimal(38,18)") % 1 == 0) & (
        field.try_cast("double") % 1 == 0
    )
    return when(
        is_number & is_integral, field.try_cast("decimal(38,0)").try_cast("bigint")
    )
