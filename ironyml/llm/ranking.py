"""Rank all documents for a set of queries by the terms they share.

Search skips what can't matter. Each task indexes its documents in chunks:
a term's documents are ordered by likeness and cut into blocks, and a block is
summed up by the highest value that any of its documents has for each term.
A query's score for that summary is at least that of every document inside,
so a block that stays below the query's current k-th best score is passed over
without losing a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.llm.staging import staged
from ironyml.llm.tokens import positions_of_slices

TERMS_AT_ONCE = 20_000  # terms of all queries that are searched together
BYTES_AT_ONCE = 8_000_000
BLOCK_DOCS = 16
LIKENESS_MODELS = 32
FIRST_CHUNK, LARGEST_CHUNK = 128, 2048
ENTRIES_AT_ONCE = 2_000_000
_NO_ID = np.iinfo(np.int64).min  # stands for a missing id, which sorts first
# Letters and digits stay, A-Z in lower case; bytes of other characters stay too.
_TERM_BYTES = bytes(b if b > 127 or re.match(rb"[0-9a-z]", bytes([b])) else 32 for b in bytes(range(256)).lower())


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct terms: their 64-bit hashes and occurrences in a row, their number, and all occurrences."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = (data.to_pybytes() if data else b"")[offsets[0] : offsets[-1]].translate(_TERM_BYTES)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    words = pc.ascii_split_whitespace(plain)
    coded = words.flatten().dictionary_encode()
    codes, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    real = np.array([bool(name) for name in names], bool)[codes]  # spaces at the ends leave empty words
    text, codes = text[real], codes[real]
    pairs, counts = np.unique(text * max(1, len(names)) + codes, return_counts=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(name.encode()) for name in names), np.uint64, len(names)).view(np.int64)
    of_text, codes = np.divmod(pairs, max(1, len(names)))
    distinct = np.bincount(of_text, minlength=len(texts))
    return hashes[codes], counts, distinct, np.bincount(text, minlength=len(texts))


def term_vectors(rows: DataFrame, key: str) -> DataFrame:
    """``key, n_terms, terms, counts``: the terms of every row's ``text``, by hash, and how often each occurs."""
    kind = rows.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE, prepend=-1))
            for first, end in zip(firsts, [*firsts[1:], len(sizes)]):
                terms, counts, distinct, total = text_terms(batch["text"].slice(first, end - first))
                ends = np.append(0, np.cumsum(distinct)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, values) for values in (terms, counts.astype(np.int32))]
                columns = [batch[key].slice(first, end - first), pa.array(total, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_terms", "terms", "counts"])

    return rows.select(key, "text").mapInArrow(count, f"`{key}` {kind}, n_terms long, terms array<long>, counts array<int>")


@dataclass
class Rows:
    """Lists of ``(column, value)`` pairs, one list after the other."""

    starts: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sums(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each of these rows."""
        lengths = self.lengths[rows]
        places = positions_of_slices(self.starts[rows], lengths)
        total = np.append(0, np.cumsum(weights[self.columns[places]] * self.values[places]))
        return np.diff(total[np.append(0, np.cumsum(lengths))])


def likeness_order(docs: Rows) -> np.ndarray:
    """A rank for each document that puts like ones together: by the most similar of a few evenly picked ones."""
    count = len(docs.starts)
    models = np.unique(np.linspace(0, count - 1, LIKENESS_MODELS).astype(np.int64))
    doc = np.repeat(np.arange(count), docs.lengths)
    best, nearest = np.full(count, -1.0), np.zeros(count, np.int64)
    size = np.sqrt(np.bincount(doc, docs.values.astype(float) ** 2, count)) + 1
    weights = np.zeros(int(docs.columns.max(initial=0)) + 1)
    for number, model in enumerate(models):
        own = slice(docs.starts[model], docs.starts[model] + docs.lengths[model])
        weights[docs.columns[own]] = docs.values[own]
        likeness = np.bincount(doc, weights[docs.columns] * docs.values, count) / size[model]
        nearest = np.where(likeness > best, number, nearest)
        best = np.maximum(best, likeness)
        weights[docs.columns[own]] = 0
    order = np.empty(count, np.int64)
    order[np.lexsort((-best, nearest))] = np.arange(count)
    return order


class BlockIndex:
    """Some documents' posting lists in blocks of like documents, for the given terms only."""

    def __init__(self, docs: Rows, terms: np.ndarray):
        self.docs = docs
        doc = np.repeat(np.arange(len(docs.starts)), docs.lengths)
        wanted = np.isin(docs.columns, terms)
        doc, term = doc[wanted], docs.columns[wanted]
        order = np.lexsort((likeness_order(docs)[doc], term))
        self.doc, term = doc[order], term[order]
        new_list = np.diff(term, prepend=-1) != 0
        list_starts = np.flatnonzero(new_list)
        place = np.arange(len(term)) - np.repeat(list_starts, np.diff(list_starts, append=len(term)))
        self.block_starts = np.flatnonzero(place % BLOCK_DOCS == 0)
        self.block_sizes = np.diff(self.block_starts, append=len(term))
        self.block_terms = term[self.block_starts]
        self.summaries = self._summed_up()

    def _summed_up(self) -> Rows:
        """The coordinatewise maximum: of each block's documents, the highest value for every term."""
        docs, width = self.docs, int(self.docs.columns.max(initial=0)) + 1
        entries = np.add.reduceat(docs.lengths[self.doc], self.block_starts) if len(self.doc) else self.block_starts
        sizes, columns, values = np.zeros(len(entries), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        part = np.cumsum(entries + width) // ENTRIES_AT_ONCE
        for first, end in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), [*starts[1:], len(part)]):
            doc = self.doc[self.block_starts[first] : self.block_starts[end - 1] + self.block_sizes[end - 1]]
            places = positions_of_slices(docs.starts[doc], docs.lengths[doc])
            highest = np.zeros((end - first) * width, np.int64)
            np.maximum.at(highest, np.repeat(np.arange(end - first) * width, entries[first:end]) + docs.columns[places], docs.values[places])
            filled = np.flatnonzero(highest)
            values.append(highest[filled])
            columns.append(filled % width)
            sizes[first:end] = np.bincount(filled // width, minlength=end - first)
        return Rows(np.cumsum(sizes) - sizes, sizes, np.concatenate(columns), np.concatenate(values))

    def candidates(self, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Documents in the blocks of ``terms`` whose summaries reach ``least``."""
        first, end = np.searchsorted(self.block_terms, terms), np.searchsorted(self.block_terms, terms, side="right")
        blocks = positions_of_slices(first, end - first)
        blocks = blocks[self.summaries.sums(blocks, weights) >= least]
        return np.unique(self.doc[positions_of_slices(self.block_starts[blocks], self.block_sizes[blocks])])


class TopDocuments:
    """The best documents of each query so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], width: int, k: int):
        self.queries, self.k = queries, k
        self.weights = np.zeros(width, np.int64)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # ids and scores, best first

    def least(self, query: int) -> int:
        """The score that a further document needs at least."""
        scores = self.found[query][1]
        return int(scores[-1]) if len(scores) == self.k else 1

    def add(self, doc_ids: np.ndarray, docs: Rows) -> None:
        """Search more documents, given by their values for each term."""
        highest = np.zeros(len(self.weights), np.int64)
        np.maximum.at(highest, docs.columns, docs.values)
        needed = [self._needed_terms(query, highest) for query in range(len(self.queries))]
        index = BlockIndex(docs, np.unique(np.concatenate([*needed, np.empty(0, np.int64)])))
        for query, terms in enumerate(needed):
            if not len(terms):
                continue
            all_terms, weights = self.queries[query]
            self.weights[all_terms] = weights
            docs_found = index.candidates(terms, self.weights, self.least(query))
            scores = docs.sums(docs_found, self.weights)
            self.weights[all_terms] = 0
            good = scores >= self.least(query)
            ids, scores = (np.concatenate(pair) for pair in zip(self.found[query], (doc_ids[docs_found[good]], scores[good])))
            best = np.lexsort((ids, -scores))[: self.k]
            self.found[query] = ids[best], scores[best]

    def _needed_terms(self, query: int, highest: np.ndarray) -> np.ndarray:
        """The terms whose lists hold every document that can still count: the others can't reach the score together."""
        terms, weights = self.queries[query]
        limits = weights * highest[terms]
        order = np.argsort(limits)
        return terms[order[(np.cumsum(limits[order]) >= self.least(query)) & (limits[order] > 0)]]


def _best_of_block(vectors: DataFrame, queries: DataFrame, key: str, k: int, n_docs: int, all_terms: int) -> DataFrame:
    """``key, doc_id, score`` of at most ``k`` documents of each task for every query."""
    wanted = queries.select(key, F.explode("terms").alias("term")).distinct()
    held = vectors.select(F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term")
    rarity = F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.count("*") + 1))
    weights = held.groupBy("term").agg(F.floor(1000 * rarity).cast("long").alias("weight"))
    table = wanted.join(weights, "term").orderBy(key).toArrow().combine_chunks()
    names, counts = (table[key].value_counts().flatten() if len(table) else (table[key].combine_chunks(), pa.array([], pa.int64())))
    terms, places = np.unique(table["term"].to_numpy(), return_inverse=True)
    cuts = np.cumsum(counts.to_numpy())[:-1]
    parts = list(zip(np.split(places, cuts), np.split(table["weight"].to_numpy(), cuts))) if len(table) else []
    kind = queries.schema[key].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast((names, terms, parts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms, parts = shared.value
        top, size = TopDocuments(parts, len(terms), k), FIRST_CHUNK
        for batch in batches:
            at = 0
            while at < len(batch) and parts:
                chunk, at = batch.slice(at, size), at + size
                size = min(2 * size, LARGEST_CHUNK)  # the first, small chunks find scores that let later ones skip
                lengths = pc.list_value_length(chunk["terms"]).to_numpy().astype(np.int64)
                found = chunk["terms"].flatten().to_numpy()
                places = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                real = terms[places] == found
                count = chunk["counts"].flatten().to_numpy().astype(np.int64)[real]
                doc = np.repeat(np.arange(len(chunk)), lengths)[real]
                n = chunk["n_terms"].to_numpy()
                long = 50 + 50 * n * n_docs // all_terms  # longer documents gain less from each occurrence
                values = 1_000_000_000 * count // (1000 * count + 20 * long[doc])
                lengths = np.bincount(doc, minlength=len(chunk))
                ids = pc.fill_null(chunk["doc_id"].cast(pa.int64()), _NO_ID).to_numpy()
                top.add(ids, Rows(np.cumsum(lengths) - lengths, lengths, places[real], values))
        for query, (ids, scores) in enumerate(top.found):
            if len(ids):
                columns = [pa.repeat(names[query], len(ids)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, [key, "doc_id", "score"])

    return vectors.mapInArrow(search, f"`{key}` {kind}, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 50) -> DataFrame:
    """``key, rank, doc_id, score``: the ``k`` best documents for each query, best first.

    Both tables have a ``text``; other columns are ignored. A document's score
    adds up, over the query's distinct terms, the term's rarity times a share
    that grows with its occurrences and shrinks with the document's length.
    Documents without a common term are left out; equal scores go by
    ``doc_id``, a missing one first. Repeated documents are ranked each; rows
    that repeat a query's key count as one query with all their terms. Queries
    are searched in groups of about ``TERMS_AT_ONCE`` terms, which every task holds.
    """
    vectors = staged(term_vectors(docs, "doc_id"), "term-vectors")
    asked = staged(term_vectors(queries, key), "query-terms")
    n_docs, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    groups = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    found = None
    for group in range(groups if all_terms else 1):
        mine = asked.where(F.pmod(F.xxhash64(key), F.lit(groups)) == group)
        best = _best_of_block(vectors, mine, key, k, n_docs, max(1, all_terms))
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.col("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(key, "rank", "doc_id", "score")
