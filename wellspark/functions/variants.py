"""Extract typed values from JSON parsed into variant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType


def strict_variant_cast(variant: Column, dtype: DataType) -> Column:
    """Cast a variant to ``dtype``, returning null if its JSON type does not match.

    A plain cast is too lenient for validating a feed: it coerces ``"12"`` and ``true`` to numbers,
    and objects to strings. Serializing to JSON distinguishes them, as only strings are quoted.
    """
    json_text = F.to_json(variant)
    if isinstance(dtype, DecimalType) and dtype.scale == 0:
        return F.when(~json_text.contains("."), json_text.try_cast(dtype))
    if isinstance(dtype, NumericType):
        return json_text.try_cast(dtype)
    if isinstance(dtype, StringType):
        return F.when(json_text.startswith('"'), variant.try_cast(dtype))
    return variant.try_cast(dtype)
