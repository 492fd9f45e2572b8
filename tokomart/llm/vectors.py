"""Near-duplicate vectors by exact cosine, compared tile by tile in principal-component order.

Vectors are turned so that their leading components hold most of their length.
A tile of pairs adds up the leading components first; what the others can still
add is bounded by the lengths of the two remainders, and pairs that cannot reach
the threshold any more are left out. Whatever remains is computed in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokomart.llm.staging import Stage, connected_components

#: Vectors that the principal components are taken from at most; they decide the speed, not the result.
SAMPLE = 4_000
#: Vectors of a block, numbers in it at most, and vectors along the side of a tile.
BLOCK_ROWS, BLOCK_NUMBERS, TILE = 8_192, 1 << 23, 1_024
#: Components that are added at a time.
STEP = 16
#: Bounds are in single precision; the final comparison is not.
SLACK = 1e-4


def principal_components(rows: np.ndarray) -> np.ndarray:
    """Orthogonal directions as columns, the longest first."""
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one. Powers of two are taken out first, so that squares neither vanish nor overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Block:
    """Unit vectors with their turned components and the lengths of what follows every step."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.unit = unit(vectors)
        turned = self.unit @ turn
        squares = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.turned = turned.astype(np.float32)
        self.rest = np.sqrt(np.append(squares[:, STEP::STEP], np.zeros((len(vectors), 1)), axis=1)).astype(np.float32)


def linked(a: Block, b: Block, rows: np.ndarray, columns: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns with links and the matrix of links between them."""
    total = np.zeros((len(rows), len(columns)), np.float32)
    for step in range(a.rest.shape[1]):
        part = slice(step * STEP, (step + 1) * STEP)
        total += a.turned[rows, part] @ b.turned[columns, part].T
        possible = total + a.rest[rows, step, None] * b.rest[None, columns, step] >= threshold - SLACK
        some, other = possible.any(axis=1), possible.any(axis=0)
        rows, columns, total = rows[some], columns[other], total[some][:, other]
        if not len(rows):
            break
    return rows, columns, a.unit[rows] @ b.unit[columns].T >= threshold


def _comparing(turn: np.ndarray, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Compares two blocks: for each linked vector its links and the smallest id it is joined with in a tile."""
    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        same = table["first"][0].as_py() == table["second"][0].as_py()
        own = table["own"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float)
        block = Block(vectors, turn)
        a = np.flatnonzero(own == table["first"][0].as_py())
        b = a if same else np.flatnonzero(own != table["first"][0].as_py())
        out = []
        for i in range(0, len(a), TILE):
            for j in range(i if same else 0, len(b), TILE):
                rows, columns, links = linked(block, block, a[i:i + TILE], b[j:j + TILE], threshold)
                inner = same and i == j
                if inner:
                    links &= rows[:, None] != columns[None, :]
                row_root, column_root = ids[rows], ids[columns]
                while True:  # the smallest id spreads along the links
                    before = row_root, column_root
                    row_root = np.minimum(row_root, np.where(links, column_root, row_root[:, None]).min(axis=1, initial=2**63 - 1))
                    column_root = np.minimum(column_root, np.where(links, row_root[:, None], column_root).min(axis=0, initial=2**63 - 1))
                    if np.array_equal(before[0], row_root) and np.array_equal(before[1], column_root):
                        break
                out.append((ids[rows], links @ copies[columns], row_root))
                if not inner:
                    out.append((ids[columns], copies[rows] @ links, column_root))
        found = [np.concatenate([np.zeros(0, np.int64), *(part[k] for part in out)]).astype(np.int64) for k in range(3)]
        some = found[1] > 0
        return pa.table({name: values[some] for name, values in zip(("id", "links", "root"), found)})

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links of every vector and its group.

    Two vectors are linked when their cosine is at least ``threshold``. Returns
    one row per vector: the bigint key, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest key reachable by links) and ``kept`` (the vector
    is that one). Vectors that are null, empty or zero or hold a null or
    non-finite component link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once.
    """
    stage = Stage(vectors.sparkSession, "vectors")
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stage.keep(vectors.select(F.col(key).alias("id"), numbers.alias("vector"))
                      .select("id", F.when(sound, F.col("vector")).alias("vector")))
    distinct = stage.keep(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                          .withColumn("size", F.size("vector")))
    found = None
    for size, count in sorted(map(tuple, distinct.groupBy("size").count().collect())):
        alike = distinct.where(F.col("size") == size).drop("size")
        share = max(1, count // SAMPLE)
        sample = np.array([r.vector for r in alike.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("vector").collect()], float)
        turn = principal_components(unit(sample.reshape(-1, size)))
        blocks = -(-count // min(BLOCK_ROWS, max(1, BLOCK_NUMBERS // size)))
        own = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
            F.least("own", other).alias("first"), F.greatest("own", other).alias("second")))
        dealt = alike.withColumn("own", own).withColumn("pair", F.explode(meets)).select("id", "vector", "copies", "own", "pair.*")
        part = dealt.groupBy("first", "second").applyInArrow(_comparing(turn, threshold), "id bigint, links bigint, root bigint")
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stage.keep(found)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), stage)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    result = rows.join(known, "vector", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))
