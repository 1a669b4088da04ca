"""Generic delimited-record ingest and binding a table to a declared record type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def ingest_delimited(
    lines: DataFrame, schema: str | StructType, sep: str = ",", trim_fields: Sequence[int] = (2,)
) -> DataFrame:
    """Split ``value`` on a literal ``sep`` (no quoting) into the fields of ``schema``.

    Fields at the 1-based positions in ``trim_fields`` are trimmed; values that
    do not convert to their declared type become NULL instead of failing.
    """
    struct = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    cols = []
    for i, f in enumerate(struct.fields, start=1):
        text = F.split_part(F.col("value"), F.lit(sep), F.lit(i))
        text = F.when(F.col("value").isNotNull(), text)
        if i in trim_fields:
            text = F.trim(text)
        cols.append(text.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def conform_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Bind ``df`` to a record type by column name; a missing column is an error, not NULLs."""
    struct = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    missing = [f.name for f in struct.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.to(struct)
