"""JSON text columns: validity and typed field access, on the JVM.

``try_parse_json`` rejects malformed text (single quotes, truncation, bad
numbers, control characters) but, like most streaming parsers, stops after
the first value.  The text must therefore also be the only element of an array
and the value of an object's member; trailing text breaks one or the other.
Objects with a repeated member name are valid where the session sets
``spark.sql.variant.allowDuplicateKeys``, as the recommended settings do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowkeeper.functions.money import col_of


def is_valid_json(c: str | Column) -> Column:
    """NULL for NULL text, else whether the whole text is exactly one JSON value."""
    text = col_of(c)
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    whole = F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.try_parse_json(text).isNotNull() & member.isNotNull() & whole)


def member_of_type(c: str | Column, name: str, json_type: str, spark_type: str) -> Column:
    """Top-level member ``name`` of a valid JSON object, when its value has ``json_type``
    ('STRING' or 'BIGINT' for an integer), else NULL."""
    v = F.try_parse_json(col_of(c))
    member = F.variant_get(v, f"$.{name}", "variant")
    return F.when(is_valid_json(c) & (F.schema_of_variant(member) == json_type),
                  F.try_variant_get(v, f"$.{name}", spark_type))
