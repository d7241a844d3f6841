"""Vector columns: distances evaluated in the JVM, and vectors of Python workers as Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def l2_distance(a, b) -> Column:
    """Euclidean distance in double precision; null when either side is null or widths differ."""
    a, b = _col(a), _col(b)
    sq = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2))
    total = F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)), F.sqrt(total))


def vector_array(vectors: np.ndarray, valid: np.ndarray) -> pa.ListArray:
    """An Arrow column with a null where ``valid`` is false, and the lines of ``vectors`` in the other places."""
    ends = np.append(0, np.cumsum(valid) * vectors.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()), mask=pa.array(~valid))
