"""Near-duplicate detection by SimHash fingerprints and covering hashing.

Two fingerprints within the radius agree under at least one of a fixed set of
bit masks, so no pair is missed, unlike with random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.llm.components import connected_components
from ironyml.llm.staging import staged

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
CROWDED = 2048
_CHUNK = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without a word.

    A-Z count as lower case. A bit is set if it is in more than half of the
    shingles' hashes, repeats included.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space alone
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : at + _CHUNK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every document."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprints("text").alias("fingerprint"))


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` positions escape one of them.

    Each position gets a vector of ``radius + 1`` bits; mask ``v`` takes the
    positions whose vector has odd overlap with ``v``. Fewer vectors than
    dimensions always leave some ``v`` orthogonal to all of them.
    """
    size = 1 << (radius + 1)
    return [
        sum(1 << bit for i, bit in enumerate(bits) if ((i % (size - 1) + 1) & v).bit_count() % 2) for v in range(1, size)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deeper(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Spread entries over the masks that cover the bits their own mask leaves."""
    finer = {m: [m | x for x in covering_masks([b for b in range(64) if not m >> b & 1], radius)] for m in masks}
    table = F.create_map(
        *[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in sorted(set(finer[m]))]))]
    )
    return _keyed(entries.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")))


def _keyed(entries: DataFrame) -> DataFrame:
    return entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints just as all pairs within the radius would."""
    links, waiting = [], prints.view(np.uint64)
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            node = reached.pop()
            near = np.bitwise_count(waiting ^ node) <= radius
            if near.any():
                links += [(node.view(np.int64), other) for other in waiting[near].view(np.int64)]
                reached += list(waiting[near])
                waiting = waiting[~near]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b`` links that connect all distinct fingerprints within the radius.

    Fingerprints meet in a bucket for each mask they agree under. A bucket of
    over ``CROWDED`` members is split by masks over the bits it leaves open,
    which again cover the radius; after two splits at most eight bits are
    open. Buckets yield spanning links, never all their pairs.
    """
    masks = covering_masks(list(range(64)), radius)
    table = F.array(*[F.lit(_signed(m)) for m in masks])
    entries = _keyed(prints.select("fingerprint", F.explode(table).alias("mask")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for members in batch["members"] for x in spanning_links(np.asarray(members, np.int64), radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    sizes = entries.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    sizes = staged(sizes, "bucket-sizes")
    found = []
    while True:
        calm = entries.join(sizes.where(F.col("n") <= CROWDED), ["mask", "key"])
        buckets = calm.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
        found.append(buckets.select("members").mapInPandas(link, "a long, b long"))
        crowded = sizes.where(F.col("n") > CROWDED)
        if crowded.isEmpty():
            break
        used = [r["mask"] % (1 << 64) for r in crowded.select("mask").distinct().collect()]
        entries = staged(_deeper(entries.join(crowded, ["mask", "key"], "left_semi"), used, radius).distinct(), "buckets")
        sizes = staged(entries.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents link at ``radius`` or fewer differing bits; a component's id is
    its smallest ``doc_id``. Equal fingerprints are first reduced to one, so
    copies cost nothing further. Null and empty texts have fingerprint 0 and
    link like any other.
    """
    prints = staged(with_fingerprints(docs, shingle), "fingerprints")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = near_links(firsts, radius)
    for end in ("a", "b"):
        ids = firsts.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_id"))
        links = links.join(ids, end)
    labels = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    labelled = firsts.join(labels, F.col("first") == F.col("node"), "left")
    labelled = labelled.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
