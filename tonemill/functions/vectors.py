"""Feature vectors for ``pyspark.ml``."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructField, StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A sparse vector from ascending indices and their values, made without leaving the JVM."""
    # SQL has no constructor for sparse vectors, but it reads them from their stored fields.
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(fields.alias("vector"))), schema)["vector"]
