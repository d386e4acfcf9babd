"""Parsing of JSON text that may be truncated, have trailing content or not be JSON at all.

`from_json` ignores anything after the first value and treats a malformed string like a field type
mismatch. To detect both, the text is wrapped in an object ending in a sentinel field, which the parser
only reaches by consuming the whole input. Most records are parsed in one pass; only those flagged as
corrupt, or that might close the wrapper early, are parsed a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.schemas import BOOLEAN, STRING, schema

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "faulty",
}


def parse_wrapped(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse `text` as `data_type` inside a wrapper. Select the result, then `unwrap` that column."""
    text = as_column(text)
    wrapped_text = F.when(
        _stays_in_wrapper(text),
        F.concat(F.lit('{"framed":['), text, F.lit('],"closed":true}')),
    )
    return F.from_json(
        wrapped_text,
        schema(framed=ArrayType(data_type), closed=BOOLEAN, faulty=STRING),
        _OPTIONS,
    )


def _stays_in_wrapper(text: Column) -> Column:
    """Return false or null if the text closes the wrapper's array and injects its own fields.

    The check uses a wrapper without the array, where the same closing bracket is a syntax error.
    """
    wrapped_without_array = F.concat(
        F.lit('{"framed":'), text, F.lit(',"closed":true}')
    )
    return ~text.rlike(r'\]\s*+,\s*+"') | _is_well_formed(wrapped_without_array)


def _is_single_object(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A\s*+\{")


def _extract_single_value(wrapper: Column) -> Column:
    return F.when(
        wrapper["closed"] & (F.array_size(wrapper["framed"]) == 1), wrapper["framed"][0]
    )


def _is_well_formed(wrapped_text: Column) -> Column:
    """Validate syntax only. With no payload field to convert, the parser skips it without error recovery."""
    return F.from_json(wrapped_text, schema(closed=BOOLEAN), _OPTIONS)["closed"]


def unwrap(wrapper: ColumnOrName) -> Column:
    """Return the parsed value, or null unless the text was one complete value of the expected type."""
    wrapper = as_column(wrapper)
    return F.when(
        wrapper["faulty"].isNull() | _is_well_formed(wrapper["faulty"]),
        _extract_single_value(wrapper),
    )


def parse_wrapped_objects(text: ColumnOrName, object_schema: StructType) -> Column:
    """Parse an array of objects or a single object. Select the result, then pass it to `unwrap_objects`."""
    text = as_column(text)
    array_text = F.when(
        _is_single_object(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    return parse_wrapped(array_text, ArrayType(object_schema))


def unwrap_objects(
    wrapper: ColumnOrName, text: ColumnOrName, object_schema: StructType
) -> Column:
    """Return the parsed array with nulls for non-object elements, or null if no array could be parsed."""
    wrapper = as_column(wrapper)
    corrupt_record = wrapper["faulty"]

    def parse_object(element: Column) -> Column:
        return F.when(
            element.startswith("{"), F.from_json(element, object_schema, _OPTIONS)
        )

    def extract_elements(parsed: Column) -> Column:
        """Extract the array, rejecting input that had multiple objects without enclosing brackets."""
        return F.when(
            (F.array_size(_extract_single_value(parsed)) == 1)
            | ~_is_single_object(text),
            _extract_single_value(parsed),
        )

    # One mistyped element fails the whole typed array, so reparse corrupt records as arrays of strings.
    # First prefix a space to strings that start with "{" so they are not mistaken for objects.
    escaped_record = F.regexp_replace(corrupt_record, r'"(?=\{|\\u007[bB])', '" ')
    parsed_strings = F.from_json(
        escaped_record,
        schema(framed=ArrayType(ArrayType(STRING)), closed=BOOLEAN),
        _OPTIONS,
    )
    return F.when(corrupt_record.isNull(), extract_elements(wrapper)).when(
        _is_well_formed(corrupt_record),
        F.transform(extract_elements(parsed_strings), parse_object),
    )
