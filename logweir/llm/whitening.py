"""Whitening of embeddings, with exact sums and components from an exact characteristic polynomial."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.exact_eigen import largest_eigenpairs
from logweir.llm.staging import staged
from logweir.session import ship_package

# Rows that are multiplied at once, and the whole numbers that a double holds exactly.
BLOCK_ROWS, EXACT = 4096, 1 << 53


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, BLOCK_ROWS) for at in range(0, batch.num_rows, BLOCK_ROWS))


def _products(table: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows r of ``table.x`` of r' r, where each r starts with a 1 before ``rows_of(x)``.

    So it holds the number of rows, their sums and the sums of their products. Each
    task adds up its own rows; only such sums are shuffled.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            x = rows_of(_matrix(block.column(0)))
            x = np.column_stack([np.ones(len(x), x.dtype), x])
            if x.dtype.kind != "f":
                small = int(np.abs(x).max()) ** 2 * len(x) < EXACT
                x = x.astype(float if small else object)
            product = x.T @ x
            if kind != "double":
                product = np.array([[int(v) for v in row] for row in product], object)
            total = product if total is None else total + product
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = [str(v) for v in total[i, j]] if kind != "double" else total[i, j].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums)], ["i", "j", "v"])

    parts = table.select("x").mapInArrow(partial, f"i bigint, j bigint, v {'double' if kind == 'double' else 'string'}")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("v").cast(kind)).alias("v")).collect()
    size = max((r["j"] for r in sums), default=0) + 1
    result = np.zeros((size, size), float if kind == "double" else object)
    for i, j, v in sums:
        result[i, j] = result[j, i] = v if kind == "double" else int(v)
    return result


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16, scale: int = 64) -> DataFrame:
    """Projects each vector on the main components of all of them, each brought to variance 1.

    An entry c counts as the whole number floor(``scale`` * c), so that every sum is
    exact and results don't depend on how rows are spread. Components and variances
    are those of the distinct whole-number vectors: copies have no weight. Returns a
    row per vector and component, numbered from 1 by falling variance: ``key``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (the sum over dimensions of
    (n x - S) ** 2 for the sums S; null if it exceeds a long), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariances of ``whitened`` are from 0 and 1 at most).

    Vectors that are null or empty, or hold null or non-finite entries, have no rows;
    nor have vectors of another length than most distinct ones (the longer of equally
    frequent lengths). Entries may be up to about 10 ** 15. There are fewer components
    where the vectors vary in fewer directions, and none if all are equal. Rows with
    equal keys stay apart; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    entries = F.col(column).cast("array<double>")
    whole = vectors.select(F.col(key), entries.alias("x")).where(
        "size(x) > 0 and not exists(x, c -> c is null or isnan(c) or abs(c) = double('Infinity'))"
    ).withColumn("x", F.transform("x", lambda c: F.floor(c * scale)))
    fitted = staged(whole.select("x").distinct(), "distinct-vectors")
    lengths = fitted.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    fitted = fitted.where(F.size("x") == length)

    sums = _products(fitted, lambda x: x, "decimal(38,0)")
    n, s = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(s, s)  # n * n times the covariance
    values, directions = largest_eigenpairs(vectors.sparkSession, scatter, components)
    deviations = np.sqrt(np.array(values)) / max(n, 1)
    explained = np.array(values) / max(1, int(sum(scatter.diagonal())))
    weights = directions.T / deviations / max(n, 1)
    s = s.astype(np.int64)

    def projected(x: np.ndarray) -> np.ndarray:
        return (n * x - s).astype(float) @ weights

    spread = _products(fitted, projected, "double") / max(n, 1)
    covariance = spread[1:, 1:] - np.outer(spread[0, 1:], spread[0, 1:])
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for block in _blocks(batches):
            x = _matrix(block.column(1))
            centred = n * x - s
            fits = (centred.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((centred**2).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(projected(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names,
            )

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    types = [whole.schema[key].dataType.simpleString(), "int", "bigint", "bigint", "double", "double", "double"]
    return whole.where(F.size("x") == length).mapInArrow(rows, ", ".join(f"`{c}` {t}" for c, t in zip(names, types, strict=True)))
