"""Row hashes, for comparing rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tallyard.schema import quoted

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_digest(schema: StructType) -> Column:
    """Hash the columns with SHA-256. JSON keys and quoting keep the serialisation unambiguous."""
    values = (
        _normalize_for_hash(field).alias(str(index))
        for index, field in enumerate(schema)
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values), _LOSSLESS_JSON_OPTIONS), 256))


def _normalize_for_hash(field: StructField) -> Column:
    """Add 0.0 to floating-point columns so that -0.0 and 0.0 hash identically."""
    value = F.col(quoted(field.name))
    return value + 0.0 if isinstance(field.dataType, DoubleType | FloatType) else value
