"""Near-duplicate groups of documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.frames import checkpointed, map_texts, texts_of

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FAN_OUT = 8  # children of a node of the index
SLICE_ROWS = 100_000  # fingerprints of one bit pattern that a task compares at once
FRONTIER = 1 << 15  # node pairs that are opened at once


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash, unsigned; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(max(1, len(words) - shingle_words + 1))),
        np.uint64,
    )
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in Gray-code order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over fingerprints, one tree per group, each in Gray order.

    A node keeps the bits that all leaves below it share (``ones``: set in all,
    ``some``: set in any), so two nodes' differences over shared bits bound the
    distance of every pair of leaves below them from below.
    """

    def __init__(self, group: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), group))
        self.values, group = values[order], group[order]
        self.levels = [(self.values, self.values, None, None)]
        while True:
            first = np.r_[True, group[1:] != group[:-1]]
            place = np.arange(len(group)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            starts = np.flatnonzero(place % FAN_OUT == 0)
            ones, some = self.levels[-1][:2]
            sizes = np.diff(np.r_[starts, len(group)])
            self.levels.append((np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(some, starts), starts, sizes))
            group = group[starts]
            if len(group) == first.sum():
                return

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """A spanning forest of the pairs within ``max_bits`` in the same tree: (fingerprint, representative)."""
        label = np.arange(len(self.values))
        roots = np.arange(len(self.levels[-1][0]))
        open_pairs = [(len(self.levels) - 1, roots, roots)]
        while open_pairs:
            level, a, b = open_pairs.pop()
            if len(a) > FRONTIER:
                open_pairs += [(level, a[FRONTIER:], b[FRONTIER:])]
                a, b = a[:FRONTIER], b[:FRONTIER]
            a, b = self._children(level, a, b)
            ones, some = self.levels[level - 1][:2]
            apart = (ones[a] & ~some[b]) | (ones[b] & ~some[a])
            near = np.bitwise_count(apart) <= max_bits
            a, b = a[near], b[near]
            if level > 1:
                open_pairs.append((level - 1, a, b)) if len(a) else None
            else:
                label = _joined(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return self.values[linked], self.values[label[linked]]

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of a[i] and one of b[i]; within one node each pair once."""
        _, _, starts, sizes = self.levels[level]
        count = sizes[a] * sizes[b]
        pair = np.repeat(np.arange(len(a)), count)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        x, y = starts[a[pair]] + nth // sizes[b[pair]], starts[b[pair]] + nth % sizes[b[pair]]
        once = x < y if level == 1 else x <= y
        return x[once], y[once]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the smallest member of each one's component) after linking a[i] with b[i]."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits; ``prints`` has distinct values in ``fp``.

    The 64 bits are cut into ``max_bits + 2`` pieces: two fingerprints that near
    agree on at least two whole pieces, so they meet under some choice of two.
    Each choice and pattern is one tree of the index.  Patterns with more than
    ``slice_rows`` fingerprints are cut into slices and every two slices meet in
    a cell of their own, so no task holds more than two slices of one pattern.
    """
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    pieces = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(pieces, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(signed)])
    keyed = prints.select("fp", F.explode(choices).alias("k")).select("fp", "k.*")
    large = keyed.groupBy("choice", "pattern").count().where(F.col("count") > slice_rows)
    large = large.select("choice", "pattern", F.ceil(F.col("count") / slice_rows).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other))
    keyed = keyed.join(large, ["choice", "pattern"], "left")
    keyed = keyed.select("fp", "choice", "pattern", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(cells)).alias("cell"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not parts:
            return
        fp, tree = (np.concatenate(c) for c in zip(*parts, strict=True))
        a, b = GrayIndex(tree, fp.view(np.uint64)).links(max_bits)
        yield from pa.table({"a": a.view(np.int64), "b": b.view(np.int64)}).to_batches(100_000)

    dealt = keyed.repartition("choice", "pattern", "cell").select("fp", F.xxhash64("choice", "pattern", "cell").alias("tree"))
    return dealt.mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Groups of documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    One row per input row: doc_id, fingerprint (16 hex digits), component_id
    (the smallest doc_id of the group).  Upper-case A-Z are lowered, words end at
    ASCII white space; a null text counts as empty and texts without words share
    the fingerprint zero.  Rows without an id get a group like any other, but
    never name one unless all its ids are null.
    """

    def hashing():
        return lambda text: (np.uint64(fingerprint(text, shingle_words)).astype(np.int64),)

    prints = checkpointed(map_texts(texts_of(docs, id_col, text_col), {"fp": "bigint"}, hashing))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(near_links(groups.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = groups.join(component, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    named = checkpointed(named)
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(names, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
