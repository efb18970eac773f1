"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_size(vectors: DataFrame, name: str) -> int:
    """The most frequent number of components; vectors of other sizes cannot
    be compared with most others.  0 for an empty table."""
    row = vectors.groupBy(F.size(name).alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 0


def matrix(table: pa.Table, name: str) -> np.ndarray:
    """A list column as a matrix in double precision, one row per list."""
    if table.num_rows == 0:
        return np.zeros((0, 0))
    flat = pa.concat_arrays([c.flatten() for c in table.column(name).chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)
