"""Strict parsing of JSON objects from string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from filmmart.schemas import BIGINT, INT, TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_JSON_TYPES = {INT: "BIGINT", BIGINT: "BIGINT", TEXT: "STRING"}


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse the top-level integer and string fields in ``schema`` into the struct column ``name``.

    The struct is null unless ``text`` is exactly one valid JSON object. A field that is missing,
    has the wrong JSON type or overflows its column becomes null without affecting other fields.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel (``_seal``) containing its hash. The sentinel
    is parsed as the second element only if the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    parsed_df = df.withColumn(name, _parse_json(wrapped_json, schema.names))

    def has_sentinel(envelope: Column) -> Column:
        return F.get(envelope["items"], 1)["_seal"] == sentinel

    # Spark keeps parsing after an error inside a requested field, so revalidate those records.
    envelope = F.col(name)
    is_valid = F.when(envelope["_error"].isNull(), has_sentinel(envelope)).otherwise(
        has_sentinel(envelope) & has_sentinel(_parse_json(wrapped_json, []))
    )
    payload = F.get(envelope["items"], 0)
    typed_fields = [
        _strict_cast(payload[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return parsed_df.withColumn(
        name, F.when(payload.isNotNull() & is_valid, F.struct(*typed_fields))
    )


def _parse_json(wrapped_json: Column, field_names: list[str]) -> Column:
    item_schema = struct_of(**dict.fromkeys(field_names, VariantType()), _seal=TEXT)
    return F.from_json(
        wrapped_json,
        struct_of(items=ArrayType(item_schema), _error=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _strict_cast(variant: Column, dtype: DataType) -> Column:
    """Cast only if the JSON type matches ``dtype``; a plain cast coerces "12" or true to numbers."""
    return F.when(
        F.schema_of_variant(variant) == _JSON_TYPES[dtype], variant.try_cast(dtype)
    )
