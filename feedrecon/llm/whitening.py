"""Whitening of embeddings with eigenvectors found by spectrum slicing.

The covariance is summed exactly, in whole numbers, by all tasks; only that matrix, as large as the number of dimensions
squared, goes to the driver. There the signs in an LDLᵀ factorisation of the covariance minus a shift tell how many
eigenvalues lie above the shift (Sylvester's law of inertia). Halving intervals by these counts isolates each leading
eigenvalue, Rayleigh quotient iteration then closes in on it, and a count on either side of the result proves its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common
from feedrecon.llm.vectors import dimensions, in_steps

COMPONENTS = 32
SCALE = 64  # steps per unit to which vectors are rounded down
PIVOT = (1 + 17**0.5) / 8  # the share of the largest entry from which a single pivot is stable


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from an LDLᵀ factorisation with full pivoting.

    D has single entries, which count by their sign, and blocks of two, which have one eigenvalue of either sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        at = int(np.argmax(diagonal))
        size = np.abs(rest)
        np.fill_diagonal(size, 0)
        i, j = divmod(int(np.argmax(size)), len(rest))
        if diagonal[at] == 0 and size[i, j] == 0:
            break
        if diagonal[at] >= PIVOT * size[i, j]:
            count += rest[at, at] > 0
            pivots = [at]
        else:
            count += 1
            pivots = [i, j]
        sides = np.delete(rest[:, pivots], pivots, axis=0)
        block = rest[np.ix_(pivots, pivots)]
        rest = np.delete(np.delete(rest, pivots, axis=0), pivots, axis=1) - sides @ np.linalg.solve(block, sides.T)
        rest = (rest + rest.T) / 2
    return int(count)


def _closed_in(matrix: np.ndarray, low: float, high: float, found: np.ndarray, exact: float) -> tuple[float, np.ndarray]:
    """The best eigenpair that Rayleigh quotient iteration finds in (low, high), at right angles to those ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    shift, best = (low + high) / 2, (np.inf, 0.0, vector)
    for _ in range(40):
        for _ in range(2):  # once more, as the first time leaves rounding errors where eigenvalues are equal
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = error, value, vector
        elif best[0] <= exact:
            break
        shift = value if low < value < high else shift
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + exact) * np.eye(len(matrix)), vector)
    return best[1:]


def leading_eigenpairs(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    exact = 4 * size * np.finfo(float).eps * bound
    counts = {-bound - exact: size, bound + exact: 0}  # eigenvalues above each shift tried so far

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((0, size))
    most = min(most, count(exact)) if bound else 0
    while len(values) < most:
        number = len(values)  # of the wanted eigenvalue, from 0: more than that many lie above low, no more above high
        while True:
            low = max(s for s, c in counts.items() if c > number)
            high = min(s for s, c in counts.items() if c <= number and s > low)
            alone = counts[low] == number + 1 and counts[high] == number
            if high - low <= 4 * exact or alone:
                value, vector = _closed_in(matrix, low, high, vectors, exact)
                if high - low <= 4 * exact or (count(value - 2 * exact) > number >= count(value + 2 * exact)):
                    break
            count((low + high) / 2)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _moments(vectors: DataFrame, size: int, centre: np.ndarray | None = None, projection: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sum and sum of squares and products of the rounded vectors, less ``centre`` and after ``projection``.

    Whole numbers stay exact: a block's sums fit a double, and Spark adds them up as whole numbers.
    """
    width = size if projection is None else projection.shape[1]
    kind = pa.int64() if projection is None else pa.float64()
    upper = np.triu_indices(width)

    def work(batches):
        n, total, square = 0, 0, 0
        for _, x in in_steps(batches, size, SCALE):
            y = x if centre is None else x - centre
            y = y if projection is None else y @ projection
            n += len(y)
            sums, squares = y.sum(axis=0), (y.T @ y)[upper] if centre is not None else np.zeros(0)
            total, square = total + sums.astype(kind.to_pandas_dtype()), square + squares.astype(kind.to_pandas_dtype())
        if n:
            values = np.concatenate([[n], total, square])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values.astype(kind.to_pandas_dtype()))], ["place", "value"])

    sums = vectors.select("embedding").mapInArrow(work, f"place int, value {'long' if projection is None else 'double'}")
    rows = sums.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].tolist()
    if not rows:
        return 0, np.zeros(width), np.zeros((width, width))
    square = np.zeros((width, width), dtype=object if projection is None else float)
    if centre is not None:
        square[upper] = rows[1 + width :]
        square = np.where(np.tri(width, k=-1, dtype=bool), square.T, square)
    return int(rows[0]), np.array(rows[1 : 1 + width], dtype=square.dtype), square


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Up to ``most`` whitened components of every vector, rounded down to steps, one row per vector and component.

    ``embeddings`` has ``vec_id`` and ``embedding``. Vectors that are null, hold a null or non-finite entry or have fewer
    entries than the longest take no part. Components are numbered from 1 by falling variance; those without variance
    beyond rounding error are left out, so equal vectors throughout, or an empty table, give no rows. Repeated rows count
    each time. Returns ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (n² times the squared distance from the
    mean, null where that exceeds a long), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity). Other columns are ignored.
    """
    vectors = embeddings.select("vec_id", "embedding")
    size = dimensions(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, total, _ = _moments(vectors, size) if size else (0, None, None)
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = np.array([int(s) // n for s in total], dtype=np.int64)
    _, rest, square = _moments(vectors, size, centre)
    covariance = ((n * square - np.outer(rest, rest)) / n**2).astype(float)  # exact up to the division
    values, directions = leading_eigenpairs(covariance, most)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    projection = directions.T / np.sqrt(values)
    offset = (np.array([int(r) for r in rest], dtype=object) / n).astype(float)  # of the mean from the centre
    _, sums, products = _moments(vectors, size, centre, projection)
    means = offset @ projection
    spread = products / n - np.outer(sums / n, means) - np.outer(means, sums / n) + np.outer(means, means)
    error = float(np.abs(spread - np.eye(len(values))).max())
    sums, explained, k = np.array([int(s) for s in total], dtype=np.int64), values / np.trace(covariance), len(values)

    def work(batches):
        for part, x in in_steps(batches, size, SCALE):
            apart = n * (x.astype(np.int64) - centre) - (sums - n * centre)
            near = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array(np.where(near, (apart * apart).sum(axis=1), 0), mask=~near)
            white = (apart / n) @ projection
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                part.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                deviation.take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(work, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of all embeddings."""
    return whiten(common.table(spark, tables_dir, "embeddings"))
