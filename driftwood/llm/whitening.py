"""Whitening of integer vectors by their leading principal components.

Spark computes sums and centred second moments over all vectors; what reaches the
caller is one matrix of the vectors' dimension. Its leading eigenvalues are found by
spectrum slicing: the signs in an LDL' factorisation of the shifted matrix count the
eigenvalues above the shift, and bisection by such counts isolates each one.
Rayleigh quotient iteration then converges to its vector, and the counts on both
sides of the result certify its number.

Vectors that are null or hold null or non-finite entries take no part, nor do
those with entries too large for a 64-bit integer, empty ones, and those whose
length isn't the most common one (the greater of two equally common), as they lie
in another space. Components without variance can't be scaled and are left out. Repeated rows
count each time. A table without usable vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import Scratch

#: Pivots of the factorisation are single where the diagonal is this large against the rest (the bound of Bunch and Parlett).
_SINGLE_PIVOT = (1 + 17**0.5) / 8
#: Eigenvalues closer than this, against the largest entry of the matrix, count as equal.
_RESOLUTION = 1e-13


def fixed_point_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``: every entry as floor(scale * entry) + offset, for usable vectors only."""
    entries = F.transform(F.col(vector), lambda entry: entry.cast("double"))
    # NaN compares as greater than every number.
    in_range = F.forall("entries", lambda entry: F.coalesce(F.abs(entry) < 2.0**62 / scale, F.lit(False)))
    usable = vectors.select("vec_id", entries.alias("entries")).select("vec_id", F.when((F.size("entries") > 0) & in_range, F.col("entries")).alias("entries"))
    fixed = usable.select("vec_id", F.transform("entries", lambda entry: F.floor(entry * scale).cast("long") + offset).alias("x")).filter("x IS NOT NULL")
    length = fixed.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fixed.filter(F.size("x") == (length["length"] if length else 0))


def _sum_by_position(rows: DataFrame, values: str) -> DataFrame:
    return rows.select(F.posexplode(values).alias("position", "value")).groupBy("position").agg(F.sum("value").alias("total"))


def second_moments(vectors: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """Sum over all rows of (v - centre)(v - centre)', one partial matrix per task.

    ``centre`` is subtracted before multiplying. The caller receives as many
    numbers as the matrix has, however many rows there are.
    """
    size = len(centre)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["v"].to_numpy()) - centre
                total += centred.T @ centred
        yield pd.DataFrame({"line": range(size), "products": list(total)})

    lines = vectors.select(F.col(vector).alias("v")).mapInPandas(partial, "line int, products array<double>")
    sums = lines.select("line", F.posexplode("products").alias("position", "value")).groupBy("line", "position").agg(F.sum("value").alias("total"))
    matrix = np.zeros((size, size))
    for line, position, total in sums.collect():
        matrix[line, position] = total
    return (matrix + matrix.T) / 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive part of an LDL' factorisation of ``matrix - shift``.

    Pivots are single entries or blocks of two, chosen by size; a block has one
    eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        largest = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        row, column = np.unravel_index(off.argmax(), off.shape)
        if diagonal[largest] >= _SINGLE_PIVOT * off[row, column]:
            pivot = [largest]
            above += rest[largest, largest] > 0
            if diagonal[largest] == 0:
                break
        else:
            pivot = [row, column]
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _refine(matrix: np.ndarray, shift: float, found: list[np.ndarray], start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``start``, at right angles to the vectors ``found``."""
    vector, scale = start, np.abs(matrix).max()
    value = shift
    for _ in range(20):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + scale * 1e-15) * np.eye(len(matrix)), vector)
        for _ in range(2):
            for other in found:
                vector = vector - other * (other @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * len(matrix) * scale:
            break
    return value, vector


def leading_components(matrix: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    scale = np.abs(matrix).max(initial=0.0)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tolerance = scale * _RESOLUTION * len(matrix)
    counts = {bound * (1 + 1e-9) + tolerance: 0}
    if scale == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], []
    starts = np.random.default_rng(0).standard_normal((len(matrix), len(matrix)))
    for number in range(1, min(n_components, above(tolerance)) + 1):
        low = max(shift for shift, n in counts.items() if n >= number)
        high = min(shift for shift, n in counts.items() if n < number)
        while True:
            isolated = above(low) == number and above(high) == number - 1
            equal = high - low <= tolerance
            if isolated or equal:
                value, vector = _refine(matrix, (low + high) / 2, vectors, starts[number - 1])
                # The counts certify the number: the value lies where only this one does.
                if low - tolerance <= value <= high + tolerance:
                    break
                if equal:
                    raise ArithmeticError(f"component {number} can't be separated from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


def _squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of (n * x - sums)^2; null where it exceeds a 64-bit integer."""
    moved = [total - n * (total // n) for total in sums]
    whole = x - np.array([total // n for total in sums])
    if (np.square(float(n) * (np.abs(whole).astype(float) + 1)).sum(axis=1) < 2.0**62).all():
        return np.square(n * whole - np.array(moved)).sum(axis=1).tolist()
    exact = [sum((n * int(value) - rest) ** 2 for value, rest in zip(row, moved)) for row in whole]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, scratch: Scratch, n_components: int = 32) -> DataFrame:
    """Project stored vectors ``vec_id, x`` (long entries) on their leading components, scaled to unit variance.

    One row per vector with ``n``, ``deviation`` (exact, of n * x from the sums),
    the array ``whitened``, ``explained`` (each component's share of the variance)
    and ``identity_error``, how far the covariance of the result is from the
    identity, measured over all rows.
    """
    schema = "vec_id long, n long, deviation long, whitened array<double>"
    spark = vectors.sparkSession
    n = vectors.count()
    sums = [int(row["total"]) for row in _sum_by_position(vectors, "x").orderBy("position").collect()]
    values, axes, trace = np.zeros(0), np.zeros((0, 0)), 0.0
    if n:
        # Whole numbers near the means keep the products exact; the rest of each mean is below one.
        nearest = np.array([total // n for total in sums])
        rest = np.array([(total % n) / n for total in sums])
        covariance = second_moments(vectors, "x", nearest) / n - np.outer(rest, rest)
        values, axes = leading_components(covariance, n_components)
        trace = float(np.trace(covariance))
    if not len(values):
        return spark.createDataFrame([], f"{schema}, explained array<double>, identity_error double")

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                whitened = (x - nearest - rest) @ axes.T / np.sqrt(values)
                deviation = pd.array(_squared_deviation(x, n, sums), dtype="Int64")
                yield pd.DataFrame({"vec_id": batch["vec_id"], "n": n, "deviation": deviation, "whitened": list(whitened)})

    whitened = scratch.keep(vectors.select("vec_id", "x").mapInPandas(project, schema))
    means = np.array([row["total"] for row in _sum_by_position(whitened, "whitened").orderBy("position").collect()]) / n
    error = np.abs(second_moments(whitened, "whitened", means) / n - np.eye(len(values))).max()
    shares: Column = F.array(*[F.lit(float(value / trace)) for value in values])
    return whitened.select("*", shares.alias("explained"), F.lit(float(error)).alias("identity_error"))
