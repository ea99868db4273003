"""Find fixed-length windows that repeat across a corpus, without pairing documents.

A text is a row of units (bytes or words). Each window is owned by the
shorter run inside it whose hash is smallest, its anchor; equal windows have
equal anchors at the same place. So only anchors that occur twice can own a
repeated window, and only the text around those is gathered, by anchor. Where
very many texts share an anchor, each of its windows is gathered by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.llm.staging import staged

BLOCK_BYTES = 8_000_000
# An anchor that occurs more often is split into its windows, so that all segments of any other fit one block.
MANY_SEGMENTS = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Set in the hashes of real anchors. Lower bits may be dropped where a hash only sifts.
_REAL = np.uint64(1 << 16)
PLACE_BITS = 28
_PLACE = np.uint64((1 << PLACE_BITS) - 1)
SEGMENTS = "anchor long, doc_id long, start long, n long, copies long, content binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` codes, built by doubling."""
    hashes, size = _mixed(codes.astype(np.uint64) + np.uint64(1)), 1
    while size < length and len(hashes):
        step = min(size, length - size)
        hashes = _mixed(hashes[:-step] * _ODD + hashes[step:])
        size += step
    return hashes


def owned_windows(
    codes: np.ndarray, window: int, anchor: int, at_once: int = 1 << PLACE_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window start and number of windows, for each anchor.

    Longer texts than ``at_once`` are taken in overlapping parts, whose places fit ``PLACE_BITS``.
    """
    if len(codes) > at_once:
        firsts = range(0, len(codes) - window + 1, at_once - window + 1)
        parts = [owned_windows(codes[first : first + at_once], window, anchor) for first in firsts]
        keys, starts, n = ([part[i] for part in parts] for i in range(3))
        return np.concatenate(keys), np.concatenate([s + first for s, first in zip(starts, firsts)]), np.concatenate(n)
    count = len(codes) - window + 1
    if count < 1:
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    hashes = window_hashes(codes, anchor)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first wins
    size, width = 1, window - anchor + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    owner = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return hashes[owner[starts]].view(np.int64), starts, np.diff(starts, append=count)


def _sifting(anchors: np.ndarray) -> np.ndarray:
    """The 48 bits of real anchors that sift well enough."""
    return (anchors.view(np.uint64) & ~(_REAL - np.uint64(1)) | _REAL).view(np.int64)


def _reduced(found: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """One row for equal keys; the later ones are sure repeats and no longer need their key.

    A sure repeat gets a random hash that no real anchor has, so that even the
    commonest key has one row for each batch at most.
    """
    found = found.sort_values(["doc_id", "start"], ignore_index=True)
    found["copies"] = found.groupby(keys)["copies"].transform("sum")
    later = found.duplicated(keys)
    spread = _mixed(found["doc_id"].to_numpy().astype(np.uint64) * _ODD + found["start"].to_numpy().astype(np.uint64))
    found["anchor"] = np.where(later, (spread & ~_REAL).view(np.int64), found["anchor"])
    found.loc[later, "copies"] = 0
    if "content" in found:
        found.loc[later, "content"] = b""
    return found


def _joined_repeats(found: pd.DataFrame) -> pd.DataFrame:
    """Make one row of sure repeats whose windows follow each other in a document."""
    sure = found["copies"] == 0
    follows = sure & sure.shift(fill_value=False) & (found["doc_id"].diff() == 0)
    follows &= found["start"] == (found["start"] + found["n"]).shift()
    found["n"] = found.groupby((~follows).cumsum())["n"].transform("sum")
    return found[~follows]


def _single_windows(segments: pd.DataFrame, unit: int) -> pd.DataFrame:
    """Every window as a segment of its own, with a hash of the whole window for its anchor."""
    windows = window_rows(segments)
    windows["copies"] = np.repeat(segments["copies"].to_numpy(), segments["n"])
    windows["content"] = [
        content[i * unit : len(content) - (n - 1 - i) * unit]
        for content, n in zip(segments["content"], segments["n"])
        for i in range(n)
    ]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, windows["content"]), np.uint64, len(windows))
    windows["anchor"] = (hashes | _REAL).view(np.int64)
    return windows


def over_unique_ids(docs: DataFrame, remove: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``remove(docs)`` where ids are filled and unique; otherwise documents get numbers for it, and their ids back.

    The numbers follow the ids' order. Missing ids come first, and rows that
    share an id are ordered by a hash of their texts.
    """
    docs = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return remove(docs)
    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = staged(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    found = remove(numbered.select(F.col("number").alias("doc_id"), "text")).withColumnRenamed("doc_id", "number")
    columns = ["doc_id", *(name for name in found.columns if name != "number")]
    return found.join(numbered.select("number", "doc_id"), "number").select(columns)


def _repeated_anchors(docs: DataFrame, codes_of: Callable, window: int, anchor: int) -> DataFrame:
    """``doc_id, starts, common``: the first windows of each document's anchors that occur twice.

    Every anchor with more than ``MANY_SEGMENTS`` segments is in ``common`` of some document.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [owned_windows(codes_of(text), window, anchor) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(p[0]) for p in parts])
            keys, starts, n = (np.concatenate([p[i] for p in parts]) for i in range(3))
            found = pd.DataFrame({"anchor": _sifting(keys), "doc_id": ids, "start": starts, "n": n, "copies": 1})
            found = _reduced(found, ["anchor"])
            # The row that stands for local copies is a sure repeat itself: copies tells.
            yield found[["anchor", "doc_id", "start", "copies"]]

    found = docs.mapInPandas(scan, "anchor long, doc_id long, start int, copies int")
    same = Window.partitionBy("anchor")
    found = found.withColumns({"rows": F.count("*").over(same), "segments": F.sum("copies").over(same)})
    twice = found.where("rows > 1 OR copies != 1")
    common = F.collect_set(F.when(F.col("segments") > MANY_SEGMENTS, F.col("anchor")))
    return twice.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), common.alias("common"))


def repeated_spans(
    docs: DataFrame, codes_of: Callable, contents_of: Callable, settle: Callable, window: int, anchor: int, unit: int = 1
) -> DataFrame:
    """``doc_id, spans``: unit ranges that the repeated windows of each document cover.

    ``codes_of(text)`` gives a text's units as numbers, ``contents_of(text,
    codes, starts, n)`` what settles the windows of an anchor, in which the
    next window begins ``unit`` bytes after the one before it, and
    ``settle(block)`` picks the repeated ones among whole groups of equal
    anchors, as rows ``doc_id, start, n``. ``docs`` holds ``doc_id, text``.
    """

    starts = staged(_repeated_anchors(docs, codes_of, window, anchor), "repeated-anchors")
    # At most one for every MANY_SEGMENTS segments of the corpus.
    common = np.array([r[0] for r in starts.select(F.explode("common")).distinct().collect()], np.int64)
    fields = ["anchor", "doc_id", "start", "n", "copies", "content"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["starts"]):
                if wanted is None:
                    continue
                codes = codes_of(text)
                keys, starts, n = owned_windows(codes, window, anchor)
                kept = np.isin(starts, wanted)
                keys, starts, n = keys[kept] | _REAL.view(np.int64), starts[kept], n[kept]
                contents = contents_of(text, codes, starts, n)
                columns = {"anchor": keys, "doc_id": doc_id, "start": starts, "n": n, "copies": 1, "content": contents}
                parts.append(pd.DataFrame(columns))
            if parts:
                found = _reduced(pd.concat(parts, ignore_index=True), ["anchor", "content"])
                many = (found["copies"] > 0) & np.isin(_sifting(found["anchor"].to_numpy()), common)
                yield _joined_repeats(found[~many])[fields]
                found = found[many]
                for _, block in found.groupby(found["n"].cumsum() * window // BLOCK_BYTES):
                    yield _joined_repeats(_reduced(_single_windows(block, unit), ["anchor", "content"]))[fields]

    def settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            sure = batch["copies"] == 0
            yield batch.loc[sure, ["doc_id", "start", "n"]]
            waiting.append(batch[~sure])
            size += int(waiting[-1]["content"].str.len().sum())
            if size > BLOCK_BYTES:  # settle all but the last anchor, which may go on
                block = pd.concat(waiting, ignore_index=True)
                last = block["anchor"] == block["anchor"].iloc[-1]
                yield settle(block[~last])
                waiting = [block[last]]
                size = int(waiting[0]["content"].str.len().sum())
        if waiting:
            yield settle(pd.concat(waiting, ignore_index=True))

    # A left join, as the caller joins the result to the same texts: Spark then shuffles these once for both.
    segments = docs.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInPandas(cut, SEGMENTS)
    groups = segments.repartition("anchor").sortWithinPartitions("anchor")
    windows = groups.mapInPandas(settled, "doc_id long, start long, n long")
    span = F.struct(F.col("start"), (F.col("start") + F.col("n") + window - 1).alias("end"))
    return windows.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def covered(spans: list | None, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a span."""
    change = np.zeros(size + 1, np.int64)
    for span in spans if spans is not None else ():
        change[span["start"]] += 1
        change[span["end"]] -= 1
    return np.cumsum(change[:-1]) > 0


def window_rows(block: pd.DataFrame) -> pd.DataFrame:
    """``doc_id, start`` of every window in a block of segments, in order."""
    n = block["n"].to_numpy()
    first = np.repeat(np.cumsum(n) - n, n)
    starts = np.repeat(block["start"].to_numpy(), n) + np.arange(n.sum()) - first
    return pd.DataFrame({"doc_id": np.repeat(block["doc_id"].to_numpy(), n), "start": starts, "n": 1})


def joined_runs(windows: pd.DataFrame) -> pd.DataFrame:
    """Windows that follow each other in a document, as one row."""
    windows = windows.sort_values(["doc_id", "start"], ignore_index=True)
    new = (windows["doc_id"].diff() != 0) | (windows["start"].diff() != 1)
    return windows.groupby(new.cumsum()).agg(doc_id=("doc_id", "first"), start=("start", "first"), n=("n", "sum"))
