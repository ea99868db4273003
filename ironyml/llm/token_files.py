"""Store a corpus as compressed token ids in document order, and read it back.

The files are Parquet tables whose rows hold whole documents, about
``BLOCK_IDS`` ids in each: ``part`` (files sort by it), ``first`` (ids before
the row in its part), the documents' ids and lengths, and ``blocks`` of coded
ids. Blocks are independent and carry checksums, so tasks read any row alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironyml.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from ironyml.llm.tokens import encoded_slices

ROWS = "part int, first long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


def _full_rows(lengths: np.ndarray, most: int, last: bool) -> Iterator[int]:
    """Where to end rows so that each has up to ``most`` ids, or one longer document."""
    ends, at = np.cumsum(lengths), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        if end == len(ends) and not last:
            return
        yield end
        at = end


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document's text and write all ids to ``path``, in order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``, which is all that a null or empty text
    leaves. Null ids come first; rows that repeat an id all stay, in order of their texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        names, lengths, ids = pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int32)

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first, names, lengths, ids
            done = begin = 0
            for end in _full_rows(lengths, block_ids, last):
                size = int(lengths[done:end].sum())
                mine = ids[begin : begin + size]
                coded = [encode_block(mine[at : at + block_ids]) for at in range(0, size, block_ids)]
                row = [[part], [first], [names[done:end].to_pylist()], [lengths[done:end]], [coded]]
                yield pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(row, kinds)], fields)
                first, done, begin = first + size, end, begin + size
            names, lengths, ids = names[done:], lengths[done:], ids[begin:]

        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        fields = [field.split()[0] for field in ROWS.split(", ")]
        for block, more, counts in encoded_slices(batches, tokenizer_path, end_id):
            names = pa.concat_arrays([names, block["doc_id"].cast(pa.int64())])
            lengths, ids = np.append(lengths, counts), np.append(ids, more)
            yield from rows(last=False)
        yield from rows(last=True)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, ROWS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, on request, ``ids`` of every written document.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit numbers. A damaged block fails the job.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids = batch["doc_ids"][row].values
                lengths = batch["lengths"][row].values.to_numpy()
                ids = np.concatenate([decode_block(block.as_py()) for block in batch["blocks"][row]]).astype("<i4")
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                columns = [doc_ids, batch["start"][row].as_py() + ends - lengths, lengths, checks]
                columns += [pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)] if keep_ids else []
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    rows = spark.read.schema(ROWS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    parts = rows.groupBy("part").agg(F.sum(size).alias("size"))  # one row for each written file
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = rows.join(parts, "part").withColumn("start", F.col("before") + F.col("first"))
    return placed.select("start", "doc_ids", "lengths", "blocks").mapInArrow(read, schema)
