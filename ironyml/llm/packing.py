"""Pack tokenised documents into training sequences of one fixed length.

Overlong documents are first cut into full windows; what is left is placed by
best-fit decreasing, with a segment tree over remaining capacity finding the
tightest open sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.llm.staging import staged
from ironyml.llm.tokens import encoded_slices

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 8192


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Cut every document's tokens, ``end_id`` last, into windows of ``length``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is just the end token. Returns ``doc_id, start, length,
    ids_crc32, doc_tokens`` and, on request, ``ids``.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if keep_ids else ""
    names = [column.split()[0] for column in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, tokens in encoded_slices(batches, tokenizer_path, end_id):
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            starts = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            lengths = np.minimum(length, tokens[doc] - starts)
            ends = np.cumsum(lengths)
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            columns = [block["doc_id"].take(pa.array(doc)), starts, lengths, checks, tokens[doc]]
            columns += [pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)] if keep_ids else []
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of every item, placed in the given order.

    Leaf ``c`` of the tree counts the open bins with ``c`` free; a search
    from leaf ``length`` upwards finds the tightest bin that still fits.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def count(free: int, change: int) -> None:
        node = free + leaves
        while node:
            tree[node] += change
            node >>= 1

    def tightest(length: int) -> int | None:
        node = length + leaves
        while not tree[node]:
            while node & 1:  # a right child: what lies further right is beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    bins, offsets, made = [], [], 0
    for length in lengths:
        free = tightest(length)
        if free is None:
            free, bin_id, made = capacity, made, made + 1
        else:
            bin_id = open_bins[free].pop()
            count(free, -1)
        bins.append(bin_id)
        offsets.append(capacity - free)
        if free > length:
            open_bins[free - length].append(bin_id)
            count(free - length, 1)
    return bins, offsets


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Pieces are packed in hashed groups of about ``PIECES_PER_GROUP``, enough
    for gaps to fill well while no task holds more; a sequence id is the
    group number times 2^32 plus the sequence's number in its group.
    """

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = best_fit(group["length"].to_pylist(), length)
        sequences = (group["pack"].to_numpy() << 32) + np.array(bins, np.int64)
        group = group.drop_columns("pack").append_column("sequence_id", pa.array(sequences))
        return group.append_column("offset", pa.array(offsets, pa.int64()))

    groups = pieces.count() // PIECES_PER_GROUP + 1
    narrow = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return narrow.groupBy("pack").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    Token ids, if kept, take no part in packing: they are joined to the
    placed pieces afterwards, so no task holds a group's ids.
    """
    cut = token_pieces(docs, tokenizer_path, length, keep_ids=keep_ids)
    pieces = staged(cut.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    placed = place_pieces(pieces.drop("ids"), length)
    if keep_ids:
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.drop("piece")
