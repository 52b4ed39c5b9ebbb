"""Compression of vectors into short codes: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import checkpointed

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # components are stored as whole multiples of 1 / SCALE
NODES = 4_096  # nodes of the trie that are opened at once


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and squared distance to it, for distinct parts in ascending order.

    The parts form a trie, one level per dimension.  A depth-first walk carries
    the distances to all entries over the dimensions so far, so parts that begin
    alike share them.  Each leaf takes the least, the first one among equals.
    """
    count, dimensions = parts.shape
    nearest, distance = np.zeros(count, np.int64), np.zeros(count, np.int64)
    if not count:
        return nearest, distance
    branch = np.r_[0, (parts[1:] != parts[:-1]).argmax(axis=1)]  # the level at which a part leaves the one before it
    walk = [(0, np.array([0]), count, np.zeros((1, len(entries)), np.int64))]
    while walk:
        level, nodes, end, so_far = walk.pop()
        children = nodes[0] + np.flatnonzero(branch[nodes[0] : end] <= level)
        children = np.union1d(children, nodes)
        parents = np.searchsorted(nodes, children, "right") - 1
        so_far = so_far[parents] + (parts[children, level, None] - entries[:, level]) ** 2
        if level + 1 == dimensions:
            nearest[children] = so_far.argmin(axis=1)
            distance[children] = so_far.min(axis=1)
            continue
        for at in reversed(range(0, len(children), NODES)):
            stop = children[at + NODES] if at + NODES < len(children) else end
            walk.append((level + 1, children[at : at + NODES], stop, so_far[at : at + NODES]))
    return nearest, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in ascending order, how often each occurs, and each row's place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    first = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    return ordered[starts], np.diff(np.r_[starts, len(parts)]), place


def _parts_of(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: (part, vector, dimension)."""
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64)
    return values.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]:
    """Per entry of each codebook: how many parts are nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        parts, entries, dimensions = codebooks.shape
        totals = np.zeros((parts, entries, dimensions + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for total, codebook, rows in zip(totals, codebooks, _parts_of(batch.column(0), parts), strict=True):
                distinct, weight, _ = _distinct(rows)
                nearest, _ = nearest_entries(distinct, codebook)
                np.add.at(total, nearest, np.c_[distinct, np.ones_like(weight)] * weight[:, None])
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    return run


def learn_codebooks(vectors: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, dimension) after ``rounds`` of assigning all parts and averaging those of each entry.

    Only the sums of the entries reach the driver.  An entry without parts stays.
    """
    parts, entries, dimensions = codebooks.shape
    for _ in range(rounds):
        totals = np.zeros(parts * entries * (dimensions + 1), np.int64)
        sums = vectors.mapInArrow(_sums(codebooks), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
        for cell, total in sums.collect():
            totals[cell] = total
        totals = totals.reshape(parts, entries, dimensions + 1)
        count = totals[..., -1:]
        codebooks = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, dimension) that they refer to.

    One row per vector, with all other columns kept: ``code`` (two hex digits a
    part) and ``error`` (squared distances, summed over parts).  Vectors that are
    null, or hold a null or a value that isn't finite, are left out, and so are
    those that differ in length from the one with the smallest id.  That length
    must be a multiple of ``parts``.  Components are rounded down to multiples of
    1/4096, and should stay below 65,536 so that distances fit 64 bits.  The
    codebooks begin as the parts of the vectors with the smallest ids.
    """
    whole = vectors.where(F.forall(vector_col, lambda x: F.abs(x) < float("inf")))
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    first = whole.where(F.size(vector_col) > 0).select(id_col, vector_col).orderBy(F.asc_nulls_last(id_col)).limit(entries).collect()
    names = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others), "code string", "error bigint"])
    if not first:
        return vectors.sparkSession.createDataFrame([], names), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0][1])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size(vector_col) == length)
    start = _parts_of(pa.array([row[1] for row in first if len(row[1]) == length]), parts)
    codebooks = learn_codebooks(whole.select(vector_col), start, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, rows in enumerate(_parts_of(batch.column(0), parts) if batch.num_rows else ()):
                distinct, _, place = _distinct(rows)
                nearest, distance = nearest_entries(distinct, codebooks[part])
                codes[:, part], errors = nearest[place], errors + distance[place]
            text = pa.array([code.tobytes().hex() for code in codes], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], text, pa.array(errors)], names=[*others, "code", "error"])

    return whole.select(vector_col, *others).mapInArrow(encode, names), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of ``embeddings``, with each one's error and the summed error of its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, codebooks = compress_vectors(vectors)
    codes = checkpointed(codes)
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
