"""Remove byte strings that occur earlier in the corpus, by suffix sorting.

Common prefixes of sorted suffixes are found by interval expansion: from the
Burrows-Wheeler transform, intervals of suffixes that start alike are extended
backwards breadth-first, which yields prefix lengths in increasing order. The
search stops at the minimum length; places it never reached share more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ironyml.llm.repeats import covered, joined_runs, over_unique_ids, repeated_spans, window_rows

LENGTH = 100
ANCHOR = 32


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts ordered by their first ``depth`` letters or more, by prefix doubling.

    Letters are below 512, so the first seven fit one number to start with.
    """
    size = 7
    padded = np.append(text.astype(np.int64), np.zeros(size, np.int64))
    keys = sum(padded[i : i + len(text)] << (9 * (size - 1 - i)) for i in range(size))
    while True:
        order = np.argsort(keys)
        if size >= depth:
            return order
        ranks = np.empty_like(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        keys = ranks * (len(text) + 1)
        keys[:-size] += ranks[size:]
        size *= 2


def long_common_prefixes(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted suffix shares ``length`` letters or more with the one before it.

    ``text`` ends in a letter that it holds nowhere else.
    """
    count = len(text)
    before = text[suffixes - 1]  # the transform; the text is read as a ring
    by_letter = np.argsort(before, kind="stable")
    moved = np.empty(count, np.int64)  # where a suffix goes when extended by the byte before it
    moved[by_letter] = np.arange(count)
    same = before[by_letter[1:]] == before[by_letter[:-1]]
    previous, following = np.full(count, -1), np.full(count, count)
    previous[by_letter[1:][same]] = by_letter[:-1][same]
    following[by_letter[:-1][same]] = by_letter[1:][same]
    reached = np.zeros(count + 1, bool)
    reached[0] = True
    lows, highs = np.array([0]), np.array([count])
    for _ in range(length):
        if not len(lows):
            break
        sizes = highs - lows
        places = np.repeat(lows - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        # The first and last suffix of each preceding byte bound the extended interval.
        lows = np.sort(moved[places[previous[places] < np.repeat(lows, sizes)]])
        highs = np.sort(moved[places[following[places] >= np.repeat(highs, sizes)]]) + 1
        new = ~reached[highs]
        lows, highs = lows[new], highs[new]
        reached[highs] = True
    return ~reached[:-1]


def _settle(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """Windows that also start earlier, among segments of equal anchors."""
    block = block.sort_values(["doc_id", "start"], ignore_index=True)
    copied = block.duplicated(["anchor", "content"])
    copies, firsts = block.loc[copied, ["doc_id", "start", "n"]], block[~copied]
    firsts = firsts[firsts.duplicated("anchor", keep=False)]  # a segment alone with its anchor repeats nothing
    if firsts.empty:
        return copies
    # A last letter below all bytes makes the order of suffixes that of the ring.
    text = np.append(np.frombuffer(b"".join(firsts["content"]), np.uint8).astype(np.int16) + 1, np.int16(0))
    suffixes = sorted_suffixes(text, length)
    group = np.empty(len(text), np.int64)
    group[suffixes] = np.cumsum(~long_common_prefixes(text, suffixes, length))
    windows, n = window_rows(firsts), firsts["n"].to_numpy()
    segment = np.repeat(np.arange(len(firsts)), n)
    # Segments follow each other, each longer than its number of windows by length - 1.
    windows["group"] = group[np.arange(len(windows)) + segment * (length - 1)]
    again = windows.sort_values(["doc_id", "start"]).duplicated("group")
    return pd.concat([copies, joined_runs(windows[again.sort_index()])], ignore_index=True)


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256`` for every document.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller id, or before it in the same one. ``kept``
    holds the other bytes. Null texts count as empty. Of rows that repeat
    both id and text, one keeps what the others lose.
    """

    def codes(text: str | None) -> np.ndarray:
        return np.frombuffer((text or "").encode(), np.uint8)

    def contents(text: str | None, codes: np.ndarray, starts: np.ndarray, n: np.ndarray) -> list[bytes]:
        whole = codes.tobytes()
        return [whole[a : a + k + length - 1] for a, k in zip(starts, n)]

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                whole = codes(text)
                gone = covered(spans, len(whole))
                kept = whole[~gone].tobytes()
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc_id, kept, len(whole), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    def remove(docs: DataFrame) -> DataFrame:
        spans = repeated_spans(docs, codes, contents, lambda block: _settle(block, length), length, ANCHOR)
        schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(rest, schema)

    return over_unique_ids(docs, remove)
