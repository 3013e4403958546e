"""String and JSON parsers that return null for malformed input instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Types that Spark infers for JSON numbers with an all-zero fractional part, and for nested values.
_INTEGRAL_DECIMAL_TYPE_PATTERN = r"\ADECIMAL\(([1-9]|1[0-8]),0\)"
_NESTED_TYPE_PATTERN = r"\A(OBJECT|ARRAY)"


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_finite(text: ColumnOrName) -> Column:
    """Parse a finite double. Returns null for 'NaN', 'Infinity' and exponents that overflow."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_boolean(text: ColumnOrName, true: Sequence[str], false: Sequence[str]) -> Column:
    """Parse a boolean by exact match against the ``true`` and ``false`` strings."""
    text = as_column(text)
    return F.when(text.isin(*true), True).when(text.isin(*false), False)


def json_document(text: ColumnOrName, fields: Sequence[str] = ()) -> Column:
    """Parse JSON into a struct of ``fields``; null unless it is exactly one well-formed object.

    The document is parsed once into VARIANT fields that preserve their JSON type, so a string
    containing JSON is never mistaken for an object or an array. Extract the values with
    ``json_text``, ``json_object`` or ``json_list``. With ``SESSION_DEFAULTS`` applied, duplicate
    keys resolve to the last value.

    Spark's parser ignores trailing content after the first value. To detect it, the document is
    wrapped in an array ending in a sentinel, which is reached only if there is no trailing content.
    The sentinel is a hash of the document, so the document cannot spoof it.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    parsed = F.try_parse_json(wrapped).try_cast(
        f"array<{_variant_struct_schema([*fields, '_end'])}>"
    )

    def unwrap_document(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            F.get(items, 1)["_end"].try_cast("string") == sentinel
        )
        return F.when(is_valid, F.get(items, 0))

    return F.transform(F.array(parsed), unwrap_document)[0]


def json_text(value: ColumnOrName) -> Column:
    """Return a JSON string unchanged, a number or boolean cast to string, or null otherwise.

    Decimal points are preserved, so ``20.0`` is not mistaken for an integer.
    """
    value = as_column(value)
    variant_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    return (
        F.when(variant_type.isin("STRING", "BIGINT"), text)
        .when(
            variant_type.rlike(_INTEGRAL_DECIMAL_TYPE_PATTERN),
            F.concat(text, F.lit(".0")),
        )
        .when(~variant_type.rlike(_NESTED_TYPE_PATTERN), text)
    )


def json_object(value: ColumnOrName, fields: Sequence[str]) -> Column:
    """Cast a JSON object to a struct of ``fields``. Returns null for any other type."""
    return as_column(value).try_cast(_variant_struct_schema(fields))


def is_json_object(value: ColumnOrName) -> Column:
    """Return true for a JSON object, and false for an array, scalar or null."""
    return json_object(value, ["_"]).isNotNull()


def json_list(value: ColumnOrName, fields: Sequence[str]) -> Column:
    """Cast a JSON array of objects to an array of structs with the given ``fields``.

    The feed sends a single-element array as a bare object and omits empty arrays; both are
    normalized to arrays. Non-object elements keep their position and have no field values.
    """
    entries = as_column(value).try_cast(f"array<{_variant_struct_schema(fields)}>")
    return F.coalesce(entries, F.array_compact(F.array(json_object(value, fields))))


def _variant_struct_schema(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"
