"""Helpers shared by the corpus operators: text columns, Arrow mapping, reliable checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root

BLOCK_CHARS = 4_000_000  # text that a task holds as Python strings at once
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the whole text, a null text as the empty one; all other columns are left behind."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_blocks(texts: DataFrame, columns: dict[str, str], rows_of: Callable[[], Callable[[list], Iterable[tuple]]]) -> DataFrame:
    """One output row per row of ``texts`` (doc_id, text): doc_id and ``columns`` (name -> SQL type).

    ``rows_of`` is called once per task and returns the function from a list of
    texts to their rows; it gets blocks of about ``BLOCK_CHARS`` characters.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    types = [ARROW_TYPES[t] for t in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        make = rows_of()
        for batch in batches:
            ids, values = batch.columns
            start = size = 0
            for end, value in enumerate(values, 1):
                size += value.as_buffer().size
                if size > BLOCK_CHARS or end == len(values):
                    rows = list(make(values[start:end].to_pylist()))
                    arrays = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([ids[start:end], *arrays], names=["doc_id", *columns])
                    start, size = end, 0

    schema = ", ".join([f"doc_id {id_type}", *(f"{n} {t}" for n, t in columns.items())])
    return texts.mapInArrow(run, schema)


def map_texts(texts: DataFrame, columns: dict[str, str], row_of: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Like ``map_blocks``, with a function from one text to its row."""

    def rows_of():
        make = row_of()
        return lambda block: map(make, block)

    return map_blocks(texts, columns, rows_of)


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder, with its lineage cut."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()
