"""Embedding columns as arrays of whole numbers, which add up to the same in every order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 8_192  # vectors handled at once


def dimensions(vectors: DataFrame) -> int:
    """The number of entries of the longest ``embedding``, 0 if there is none."""
    return max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 0)


def in_steps(batches: Iterable[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose ``embedding`` has ``size`` finite entries, and those vectors rounded down to steps of 1 / ``scale``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            lengths = part.column("embedding").value_lengths().fill_null(-1)
            part = part.filter(pa.array(np.asarray(lengths) == size))
            if part.num_rows:
                entries = part.column("embedding").flatten().cast(pa.float64()).fill_null(np.nan)
                vectors = np.asarray(entries).reshape(-1, size)
                whole = np.isfinite(vectors).all(axis=1)
                yield part.filter(pa.array(whole)), np.floor(scale * vectors[whole])
