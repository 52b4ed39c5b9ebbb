"""Exact deduplication of texts with a cuckoo-filter index of live digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import texts_of

SLOTS = 4  # records in a bucket
MAX_MOVES = 200  # displaced records before the index grows


class CuckooIndex:
    """Digests with a value each, found through 16-bit tags in one of two buckets.

    A tag that fits is only a hint: the digest stored in the same slot of the
    bucket decides.  When an insertion finds no free slot after ``MAX_MOVES``
    displacements, the table doubles and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self._clear(1 << max(1, (buckets - 1).bit_length()))

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = array("H", bytes(2 * SLOTS * buckets))
        self._records: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        return (r for r in self._records if r is not None)

    @staticmethod
    def _tag(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x9E3779B1 >> 7 & self._mask)

    def _slot(self, digest: bytes) -> int:
        tag = self._tag(digest)
        bucket = int.from_bytes(digest[2:8], "little") & self._mask
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                if self._tags[slot] == tag and self._records[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._slot(digest)
        return None if slot < 0 else self._records[slot][1]

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False when it is not in the index."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._tags[slot], self._records[slot] = 0, None
        self._size -= 1
        return True

    def put(self, digest: bytes, value: object) -> None:
        """Insert a digest, or replace the value of a live one."""
        slot = self._slot(digest)
        if slot >= 0:
            self._records[slot] = (digest, value)
            return
        homeless = self._place((digest, value))
        if homeless is None:
            return
        records, buckets = [*self, homeless], self._mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._place(r) is None for r in records):
                return

    def _place(self, record: tuple[bytes, object]) -> tuple[bytes, object] | None:
        """Put a new record into a free slot, moving others; returns the record that found none."""
        tag = self._tag(record[0])
        bucket = int.from_bytes(record[0][2:8], "little") & self._mask
        for move in range(MAX_MOVES):
            for b in (bucket, self._other(bucket, tag)):
                for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._records[slot] = tag, record
                        self._size += 1
                        return None
            bucket = self._other(bucket, tag)
            slot = SLOTS * bucket + move % SLOTS
            record, self._records[slot] = self._records[slot], record
            tag, self._tags[slot] = self._tags[slot], tag
            bucket = self._other(bucket, tag)
        return record


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """(digest, keep_id, group_size) rows, merged so that each digest of the task comes once."""
    index, schema = CuckooIndex(), None
    for batch in batches:
        schema = batch.schema
        for digest, keep, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            live = index.get(digest)
            if live is not None:
                keep = live[0] if keep is None or live[0] is not None and live[0] > keep else keep
                size += live[1]
            index.put(digest, (keep, size))
    if schema is not None:
        rows = [(digest, *value) for digest, value in index]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        yield from pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema).to_batches(50_000)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of every group of identical texts.

    One row per input row: doc_id, keep_id (the group's largest id), group_size,
    kept, text_sha256.  Texts are equal when their SHA-256 digests are.  A null
    text counts as empty; a null id stays only if its whole group has none; rows
    that repeat an id and its text are one document and share its verdict.

    Each task indexes the digests of its own rows first, so a text held by a
    third of all rows reaches the shuffle as one record per task.
    """
    keyed = texts_of(docs, id_col, text_col).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    records = keyed.select(F.unhex("text_sha256").alias("digest"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    schema = f"digest binary, keep_id {keyed.schema['doc_id'].dataType.simpleString()}, group_size bigint"
    groups = records.mapInArrow(_merge_groups, schema).repartition("digest").mapInArrow(_merge_groups, schema)
    groups = groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    return keyed.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the surviving document of every group of identical texts in ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
