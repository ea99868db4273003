"""Remove word passages that occur more than once, every occurrence of them.

Level-wise doubling: runs of half the window's length are looked up first,
and only around those that repeat is the length doubled to the full window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from ironyml.llm.repeats import covered, joined_runs, over_unique_ids, repeated_spans, window_hashes, window_rows

WINDOW = 35


def _word_codes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()  # bytes split at ASCII white space alone
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Windows whose hash occurs twice, counting the copies that a segment stands for."""
    if block.empty:
        return block[["doc_id", "start", "n"]]
    windows = window_rows(block)
    hashes = np.frombuffer(b"".join(block["content"]), np.int64)
    copies = np.repeat(block["copies"].to_numpy(), block["n"].to_numpy())
    return joined_runs(windows[pd.Series(copies).groupby(hashes).transform("sum") > 1])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed, kept_sha256`` for every document.

    A word goes if any ``window`` words around it also occur elsewhere, in
    another document or the same one. ``text`` is what stays, joined by
    single spaces. Windows are compared by 64-bit hashes. Null and short
    texts lose nothing. Rows that repeat one another lose what they share.
    """

    def contents(text: str | None, codes: np.ndarray, starts: np.ndarray, n: np.ndarray) -> list[bytes]:
        hashes = window_hashes(codes, window)
        return [hashes[a : a + k].tobytes() for a, k in zip(starts, n)]

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = (text or "").encode().split()
                gone = covered(spans, len(words))
                kept = b" ".join([w for w, g in zip(words, gone) if not g])
                rows.append((doc_id, kept.decode(), len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    def remove(docs: DataFrame) -> DataFrame:
        spans = repeated_spans(docs, _word_codes, contents, _settle, window, anchor=-(-window // 2), unit=8)
        schema = "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"
        return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(rest, schema)

    return over_unique_ids(docs, remove)
