"""Strict JSON parsing: fields that are missing or have the wrong type become null.

With a regular schema, ``from_json`` coerces numbers to strings, accepts an object in place of an
array and ignores trailing text. Schemas here therefore declare leaf fields as ``variant``, which
are then type-checked and cast. Undeclared fields are skipped, and document size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_OR_NUMBER = "text or number"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
_END_SENTINEL = "end of the JSON document"


def parse_json_document(text: Column | str, value_schema: str = "variant") -> Column:
    """Parse ``text`` as exactly one JSON value matching ``value_schema``; null otherwise.

    The parser stops after the first complete value, so a sentinel key is appended to verify that
    the value consumed the entire input.
    """
    wrapped = F.concat(
        F.lit('{"parts":{"value":'), text, F.lit(f',"{_END_SENTINEL}":null}}}}')
    )
    schema = f"parts map<string, {value_schema}>, _unreadable string"

    def unwrap_if_valid(parsed: Column) -> Column:
        is_complete = F.map_keys(parsed["parts"]) == F.lit(["value", _END_SENTINEL])
        return F.when(
            parsed["_unreadable"].isNull() & is_complete, parsed["parts"]["value"]
        )

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
        ),
        0,
    )


def parse_json_object(text: Column | str, field_names: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of the named variant fields; null for other input."""
    return parse_json_document(text, _build_struct_ddl(field_names))


def parse_json_objects(text: Column | str, field_names: Iterable[str]) -> Column:
    """Parse a JSON array of objects and nulls into an array of structs; null for other input."""
    return parse_json_document(text, f"array<{_build_struct_ddl(field_names)}>")


def parse_json_objects_lenient(
    text: Column | str, field_names: Iterable[str]
) -> Column:
    """Like :func:`parse_json_objects`, but allow non-object elements, whose fields read as null."""
    per_element = F.transform(
        parse_json_array_as_strings(text),
        lambda element: parse_json_object(element, field_names),
    )
    return F.coalesce(parse_json_objects(text, field_names), per_element)


def parse_json_array_as_strings(text: Column | str) -> Column:
    """Parse a JSON array into strings, keeping all fields of its objects; null for other input."""
    return parse_json_document(text, "array<string>")


def _build_struct_ddl(field_names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def variant_to_struct(value: Column, field_names: Iterable[str]) -> Column:
    """Cast a variant object to a struct of the named variant fields; null for other values."""
    return value.try_cast(_build_struct_ddl(field_names))


def variant_to_structs(value: Column, field_names: Iterable[str]) -> Column:
    """Apply :func:`variant_to_struct` to each element of a variant array; null for other values."""
    return value.try_cast(f"array<{_build_struct_ddl(field_names)}>")


def cast_variant(value: Column, target_type: str) -> Column:
    """Cast a variant to ``string``, ``double``, an integer type or :data:`TEXT_OR_NUMBER`."""
    actual_type = F.schema_of_variant(value)
    if target_type == "string":
        return F.when(actual_type == "STRING", value.try_cast("string"))
    if target_type == TEXT_OR_NUMBER:
        return F.when(
            actual_type.rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"),
            value.try_cast("string"),
        )
    if target_type == "double":
        return F.when(
            actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
        )
    return F.when(actual_type == "BIGINT", value.try_cast(target_type))


def cast_variant_fields(
    struct_col: Column, field_types: Mapping[str, str]
) -> list[Column]:
    """Return one typed column per declared field of a struct from :func:`variant_to_struct`."""
    return [
        cast_variant(struct_col[name], data_type).alias(name)
        for name, data_type in field_types.items()
    ]
