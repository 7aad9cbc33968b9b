"""Strict JSON decoding for batch and streaming DataFrames.

``from_json`` is lenient: it ignores anything after the first value, and accepts a single object where an array is
expected. The input is therefore parsed as the first element of ``[<text>,null]``, which yields two elements only if
the input is one complete value of the expected type, or if it closes the wrapper array itself. To rule out the latter,
input containing a closing bracket must also parse when wrapped in an object, where an unmatched bracket is invalid.

``from_json`` also treats some malformed strings as type mismatches. These leave a null field, so the few records
with a null field get a second syntax check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.operators.findings import any_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_decoded_json(
    df: DataFrame, output_col: str, json_col: str, schema: DataType
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is one complete value of type ``schema``.

    A type mismatch nulls only the affected field, and fields not in ``schema`` are ignored.

    The value is emitted through a generator to block predicate pushdown. With a plain projection, the optimiser
    would duplicate the parsing in every downstream filter on a field.
    """
    array_json = concat(lit("["), json_col, lit(",null]"))
    parsed = df.withColumn(
        "_parsed", from_json(array_json, ArrayType(schema), _STRICT_JSON_OPTIONS)
    )
    is_complete = (array_size("_parsed") == 2) & get("_parsed", 1).isNull()
    is_well_formed = (
        ~_may_have_null_field(get("_parsed", 0), schema)
        | json_array_length(array_json).isNotNull()
    )
    object_json = concat(lit('{"value":'), json_col, lit("}"))
    has_balanced_brackets = (
        ~col(json_col).contains("]") | json_object_keys(object_json).isNotNull()
    )
    value = explode_outer(
        when(
            is_complete & is_well_formed & has_balanced_brackets,
            F.slice("_parsed", 1, 1),
        )
    )
    return parsed.withColumn(output_col, value).drop("_parsed")


def _may_have_null_field(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return any_of(value[name].isNull() for name in schema.fieldNames())
    return lit(True)
