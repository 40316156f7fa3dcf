"""JSON message expressions: strict parsing, top-level keys, record ids.

Messages are parsed once into a VARIANT; everything else reads that value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# A valid object id: exactly 24 hex digits, either case.
OBJECT_ID = r"^[0-9a-fA-F]{24}\z"


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8 text, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def strict_json(text: Column) -> Column:
    """The JSON value of a text as a VARIANT, NULL unless the whole text is exactly
    one strict JSON value (no single quotes, bare NaN or trailing text).

    ``try_parse_json`` already refuses the first two; trailing text is refused by
    also parsing the text as the only element of an array and as the value of an
    object: text after the value would have to start with both ']' and '}'.
    """
    parsed = F.try_parse_json(text)
    alone_in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.when(parsed.isNotNull() & F.coalesce(alone_in_array, F.lit(False)) & in_object, parsed)


# A number outside of strings, after everything since the last one. Possessive, so that long texts need no stack.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Marks text that was a number; Unicode keeps this character for internal use, so no feed sends it.
_MARK = "\ufdd0"


def mark_numbers(text: Column) -> Column:
    """Valid JSON with every number as a marked string, so that parsing keeps its digits as they are written."""
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """Text with the marked numbers written as they were."""
    return F.when(text.contains(_MARK), F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")).otherwise(text)


def text_fields(text: Column, schema: StructType) -> Column:
    """The fields of a JSON object by a schema whose leaves are all text; a number becomes its literal text."""

    def plain(value: Column, kind: DataType) -> Column:
        if isinstance(kind, StructType):
            fields = F.struct(*[plain(value.getField(f.name), f.dataType).alias(f.name) for f in kind])
            return F.when(value.isNotNull(), fields)
        return F.transform(value, lambda x: plain(x, kind.elementType)) if isinstance(kind, ArrayType) else unmark_numbers(value)

    return plain(F.from_json(mark_numbers(text), schema), schema)


def as_object(v: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other JSON type."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let parsing keep the last value of a repeated JSON key instead of refusing the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def has_key(obj: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit("null"))
             .when(schema.startswith("OBJECT"), F.lit("object"))
             .when(schema.startswith("ARRAY"), F.lit("array"))
             .when(schema == "STRING", F.lit("string"))
             .when(schema == "BOOLEAN", F.lit("boolean"))
             .otherwise(F.lit("number")))


def oid_of(id_value: Column) -> tuple[Column, Column]:
    """For an ``_id`` VARIANT: (is it an object holding '$oid', that '$oid' as text)."""
    obj = as_object(id_value)
    holds = has_key(obj, "$oid")
    oid = F.when(F.schema_of_variant(obj["$oid"]) == "STRING", F.try_variant_get(obj["$oid"], "$", "string"))
    return holds, oid
