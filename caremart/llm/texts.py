"""Helpers shared by the text operators.

Every text operator hands only its text column to Python, in Arrow batches,
and gets one struct per row back; Spark keeps all other columns on the JVM
side. Result columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# The ASCII white space that separates words in plain text.
SPACES = b" \t\n\v\f\r"


def per_text(function: Callable, result: pa.DataType) -> Callable[..., Column]:
    """A column function that applies ``function`` to each text of a column (null counts as empty).

    ``result`` is the Arrow type of what it returns.
    """

    @arrow_udf(from_arrow_type(result))
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array((function(text or "") for text in texts.to_pylist()), result)

    return apply


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, result: Column, fields: dict[str, str]) -> DataFrame:
    """Add fields of the struct ``result`` to ``df``; ``fields`` maps each new column to its field."""
    holder = free_name(df, "_result")
    held = df.withColumn(holder, result)
    return held.withColumns({name: F.col(f"{holder}.{field}") for name, field in fields.items()}).drop(holder)


def hex_digest(items: Column) -> Column:
    """Lowercase SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)
