"""JSON serialization and deserialization for message and line payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column, bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode UTF-8 bytes to a string, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(as_column(payload).cast("string"))


def parse_json_object(json_text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one JSON object into a struct, returning null for any other input.

    A field of the wrong type becomes null without affecting the others. On its own, ``from_json``
    ignores trailing content and cannot distinguish ``{}`` from malformed input. To detect both, the
    text is parsed as the first element of a two-element array, followed by a sentinel holding the
    text's hash. The sentinel check passes only if the text is exactly one complete object.
    """
    array_type = f"ARRAY<STRUCT<{schema}, {_SENTINEL_FIELD} BIGINT>>"

    def parse(text: Column) -> Column:
        sentinel = F.xxhash64(text)
        suffix = F.lit(f',{{"{_SENTINEL_FIELD}":'), sentinel.cast("string"), F.lit("}]")
        wrapped_json = F.concat(F.lit("["), text, *suffix)

        def unwrap(values: Column) -> Column:
            is_valid = (F.size(values) == 2) & (
                F.get(values, 1)[_SENTINEL_FIELD] == sentinel
            )
            return F.when(is_valid, F.get(values, 0).dropFields(_SENTINEL_FIELD))

        return bind(F.from_json(wrapped_json, array_type, _STRICT_JSON_OPTIONS), unwrap)

    return bind(json_text, parse)


def encode_json_object(*columns: ColumnOrName) -> Column:
    """Serialize columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
