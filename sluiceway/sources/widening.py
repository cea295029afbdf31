"""Lossless type widening supported by Spark's Parquet reader."""

from pyspark.sql.types import DataType, DecimalType

_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}
# Parquet stores tinyint and smallint as INT32, so they need the same decimal precision as int.
_DECIMAL_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}


def is_readable_as(stored: DataType, target: DataType) -> bool:
    """Return whether a Parquet column of type ``stored`` can be read as ``target``."""
    type_name = stored.simpleString()
    if isinstance(target, DecimalType) and type_name in _DECIMAL_PRECISION:
        stored = DecimalType(_DECIMAL_PRECISION[type_name])
    if isinstance(target, DecimalType) and isinstance(stored, DecimalType):
        return target.precision - stored.precision >= target.scale - stored.scale >= 0
    return target.simpleString() in (type_name, *_WIDER_TYPES.get(type_name, ()))
