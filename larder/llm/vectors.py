"""Blocks of vectors that fit into a task, for joins that compare vectors in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, about.
BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def packed(rows: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """One row per value of ``keys`` (blocks of bounded size) with the rows' ``columns`` as an array ``name``."""
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias(name))


def unpack(cell: pa.Scalar, vector: str) -> tuple[pa.StructArray, np.ndarray]:
    """The structs of a packed block and its vectors as the rows of a matrix."""
    structs = cell.values
    lists = structs.field(vector)
    return structs, lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(structs), -1)


def column_sums(rows: DataFrame, column: str) -> np.ndarray:
    """Sums over all rows of each place of an array column of whole numbers; only as many numbers as one array holds reach the driver."""
    sums = rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total")).collect()
    return np.array([total for _, total in sorted(sums)], dtype=np.int64)
