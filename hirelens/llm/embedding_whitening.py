"""Whitening of embeddings by the leading eigenvectors of their covariance.

Entries are first rounded down to whole numbers, so that sums and products over
any number of rows are exact and do not depend on the order of the rows. The
covariance counts every distinct vector once.

Eigenvalues are found by slicing the spectrum. The pivots of an LDL' factorization
of V - sI have as many positive signs as V has eigenvalues above s. Halving an
interval by these counts isolates each leading eigenvalue, Rayleigh quotient
iteration takes it from there to double precision, and two more counts, just above
and just below, certify which number it has.

Left out are rows whose vector is NULL, has a NULL, NaN or infinite entry or one
beyond ``LARGEST``, or has not the most frequent length (of equally frequent ones
the longest). Directions without variance give no component, so equal vectors,
a single one or none give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import saved, table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 2.0**40

_PIVOT = (1 + 17**0.5) / 8  # a pivot of one row must be this large beside the largest entry
_EXACT = 2**53


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        most, at = size.max(), int(size.diagonal().argmax())
        if not most:
            break
        if size[at, at] >= _PIVOT * most:
            rows = [at]
            above += a[at, at] > 0
        else:  # a block of two rows has one eigenvalue of either sign
            rows = list(np.unravel_index(size.argmax(), size.shape))
            above += 1
        rest = np.delete(np.arange(len(a)), rows)
        side = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(rows, rows)], side.T)
        a = (a + a.T) / 2
    return int(above)


def _eigenvector(matrix: np.ndarray, low: float, high: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval, at right angles
    to the vectors ``found``; None if it leaves the interval."""
    one = np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best, calm = (low + high) / 2, np.inf, 0
    for step in range(60):
        shift = value if step > 3 else (low + high) / 2
        try:
            vector = np.linalg.solve(matrix - shift * one, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + error) * one, vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        left = np.linalg.norm(matrix @ vector - value * vector)
        calm = calm + 1 if left >= best / 2 else 0
        best = min(best, left)
        if best <= error and calm:
            break
    slack = error if high - low <= error else 0.0  # equal eigenvalues can't be told apart
    return (value, vector) if best <= error and low - slack <= value <= high + slack else None


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above rounding error, falling, and their
    unit eigenvectors as rows. Equal eigenvalues get vectors at right angles."""
    n = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    error = 8 * n * np.finfo(float).eps * top
    values, vectors = [], np.empty((0, n))
    positive = eigenvalues_above(matrix, error) if top else 0
    while len(values) < min(most, positive):
        number = len(values) + 1
        low, high, above_low, above_high = error, top + error, positive, 0
        pair = None
        while pair is None:
            if high - low <= error or (above_high == number - 1 and above_low == number):
                pair = _eigenvector(matrix, low, high, vectors, error)
                if pair is None and high - low <= error / 8:
                    raise ArithmeticError(f"eigenvalue {number} was not reached")
                if pair:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        value, vector = pair
        if eigenvalues_above(matrix, value + 2 * error) >= number or eigenvalues_above(matrix, value - 2 * error) < number:
            raise ArithmeticError(f"eigenvalue {number} is not certain")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """``n`` distinct vectors with entries summing to ``sums``, the leading
    eigenvalues and eigenvectors of their covariance, and its trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers minus their mean, each rounded once."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared length of n*x - sums; NULL where 64 bits can't hold it."""
        near = ((self.n * self.centred(x)) ** 2).sum(axis=1)
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        parts = x.astype(np.uint64) * np.uint64(self.n % 2**64) - sums  # exact modulo 2**64
        return pa.array((parts * parts).sum(axis=1, dtype=np.uint64).view(np.int64), mask=near >= 2.0**63 * (1 - 1e-9))


def whole_numbers(vector: Column) -> Column:
    """The entries as whole numbers, or NULL for a vector that can't be used."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda c: c.isNotNull() & (F.abs(F.nanvl(c, F.lit(float("inf")))) <= LARGEST))
    return F.when(usable, F.transform(wide, lambda c: F.floor(c * SCALE).cast("long") + OFFSET))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _summed(fit_list: DataFrame, total: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Add up ``total`` of every batch, a flat array, place by place."""
    exact = kind != "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            for cut in range(0, len(batch), 4096):
                part = total(_matrix(batch.column(0)[cut : cut + 4096]))
                totals = part if totals is None else totals + part
        if totals is not None:
            values = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38)) if exact else pa.array(totals)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), values], ["place", "total"])

    rows = fit_list.mapInArrow(add, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [r.total for r in rows.orderBy("place").collect()]  # as many as a vector or the covariance has entries


def _products(d: np.ndarray) -> np.ndarray:
    """The exact entries of d'd, as Python integers."""
    small = float(np.abs(d).max(initial=0)) ** 2 * len(d) < _EXACT
    wide = d.astype(float if small else object)
    return (wide.T @ wide).ravel().astype(np.int64 if small else object).astype(object)


def fit(x: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from one column of whole-number vectors of one length,
    each distinct one counted once; None without vectors."""
    fit_list = saved(x.distinct(), "whitening_fit_list")
    n = fit_list.count()
    if not n:
        return None
    sums = [int(s) for s in _summed(fit_list, lambda v: v.astype(object).sum(axis=0), "decimal(38,0)")]
    size = len(sums)
    if not size:
        return None
    near = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    products = _summed(fit_list, lambda v: _products(v - near), "decimal(38,0)")
    rest = [s - n * int(m) for s, m in zip(sums, near)]  # what centring on whole numbers left over
    covariance = np.array(
        [[float(Fraction(n * int(products[i * size + j]) - rest[i] * rest[j], n * n)) for j in range(size)] for i in range(size)]
    )
    values, vectors = leading_eigenvectors(covariance, components)
    out = Whitening(n, sums, values, vectors, float(np.trace(covariance)))
    if len(values):
        spread = _summed(fit_list, lambda v: (out.project(v).T @ out.project(v)).ravel(), "double")
        out.identity_error = float(np.abs(np.reshape(spread, (len(values), -1)) / n - np.eye(len(values))).max())
    return out


def whitened(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Whiten the column ``vector``.

    Returns the rows with a usable vector and what was learned. Each row is kept
    whole in the struct column ``row``, beside ``whitened`` (an array with one
    value for each component) and ``deviation`` (its squared distance from the
    mean, times n squared).
    """
    marked = rows.select(F.struct("*").alias("row"), whole_numbers(F.col(vector)).alias("x")).filter("x is not null")
    lengths = marked.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    marked = marked.filter(F.size("x") == (lengths["size"] if lengths else 0))
    learned = fit(marked.select("x"), components)
    if learned is None or not len(learned.values):
        nothing = marked.filter("false")
        return nothing.select("row", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation")), learned

    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])

    def project(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        values = learned.project(x)
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
        return pa.StructArray.from_arrays([lists, learned.deviations(x)], fields=list(kind))

    projected = F.arrow_udf(project, "struct<whitened: array<double>, deviation: bigint>")
    return marked.select("row", projected("x").alias("out")).select("row", "out.*"), learned


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every vector of ``embeddings``: one row per vector and component.

    Returns vec_id, component (1 for the largest variance), n (distinct vectors),
    deviation, whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened covariance is from the identity).
    """
    rows, learned = whitened(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    shares = learned.values / learned.trace if learned and len(learned.values) else []
    explained = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learned.n if learned else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(learned.identity_error if learned else 0.0).alias("identity_error"),
    )
