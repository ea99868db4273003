"""Quality, near duplicates, packing and shards against direct computation."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ironyml.llm import packing, quality, shards, simhash

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_text_statistics_match_direct_counts(texts):
    for text in texts:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        copies = sum(line in lines[:i] for i, line in enumerate(lines))
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(inside)]
        assert quality.text_statistics(text)[:5] == expected


def test_accuracies_are_recovered_from_votes_alone():
    # Votes made up from known accuracies; each pattern weighs its probability.
    truth, good = [0.95, 0.8, 0.7, 0.9], 0.7
    patterns = Counter()
    for pattern in np.ndindex(2, 2, 2, 2):
        votes = tuple(1 if v else -1 for v in pattern)
        as_good = np.prod([a if v > 0 else 1 - a for v, a in zip(votes, truth)])
        as_bad = np.prod([1 - a if v > 0 else a for v, a in zip(votes, truth)])
        patterns[votes] = round(1e6 * (good * as_good + (1 - good) * as_bad))
    share, found = quality.estimate_accuracies(patterns, rounds=500)
    assert share == pytest.approx(good, abs=0.02)
    assert [rule[1][0] for rule in found] == pytest.approx(truth, abs=0.02)
    assert [rule[-1][1] for rule in found] == pytest.approx(truth, abs=0.02)


def test_quality_keeps_prose_and_fails_short_or_repetitive_texts(docs, texts, no_docs):
    judged = by_id(quality.judge_quality(docs))
    assert len(judged) == len(texts)
    for i, text in enumerate(texts):
        row, words = judged[7 * i], WORD.findall(text or "")
        assert row["kept"] <= (not row["base_failed"]) and row["base_failed"] >= (len(words) < 20)
    assert judged[7 * 10]["kept"] and judged[7 * texts.index("x " * 300)]["base_failed"]
    assert quality.judge_quality(no_docs).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs_search(docs, texts, no_docs):
    prints = {7 * i: plain_fingerprint(text) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads one link further each time
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (row["fingerprint"] % 2**64, row["component_id"]) for i, row in found.items()} == {
        i: (prints[i], group[i]) for i in prints
    }
    assert len(set(group.values())) < len(texts) - 5  # there was something to find
    assert simhash.near_duplicates(no_docs).count() == 0


def test_masks_cover_every_choice_of_three_bits():
    masks = simhash.covering_masks(list(range(64)), 3)
    for a in range(64):
        for b in range(a, 64):
            open_to_both = [m for m in masks if not m >> a & 1 and not m >> b & 1]
            covered = 0
            for mask in open_to_both:
                covered |= ~mask & (2**64 - 1)
            assert covered == 2**64 - 1


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 8)
    pick = np.random.default_rng(5)
    centre = int(pick.integers(1 << 63))
    flips = [sum(1 << int(b) for b in pick.choice(64, k, replace=False)) for k in pick.integers(1, 7, 150)]
    prints = sorted({centre ^ f for f in flips} | {int(x) for x in pick.integers(1 << 63, size=50)})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()

    def groups(pairs) -> set[frozenset]:
        of = {p: {p} for p in signed}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for member in of[b]:
                    of[member] = of[a]
        return {frozenset(g) for g in of.values()}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    assert groups(links) == groups(near) and len(near) > 50


def test_packing_restores_every_token_and_fills_sequences(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=256, keep_ids=True).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(pieces, key=lambda r: r["start"]):
        assert len(whole[row["doc_id"]]) == row["start"] and len(row["ids"]) == row["length"]
        assert zlib.crc32(np.array(row["ids"], "<u4").tobytes()) == row["ids_crc32"]
        whole[row["doc_id"]] += row["ids"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        assert whole[7 * i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(map(len, whole.values())) // 256) + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    from ironyml.llm.tokens import TextEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = {prose(seed, 1) + end for seed in range(3000) for end in ("", ",", "'s!", "&&&", "12.5%")}
    words |= {"<|endoftext|>", "one<|startoftext|>Two,", "<|ENDOFTEXT|>", "İ", "Σς", "e\u0301", "a\x1fb", "\x00", "½²", "ª", "don't", "DON'T", "中文", "\u3000a", "😀", "ſ", "", "x\ty"}
    texts = [*sorted(words), " ".join(sorted(words)), "\t a\r\nb \n\n", "'tis ''s x's1²¼ a'll!'re", "\x0b\x0c \x1c\x85x"]
    encoder, tokenizer = TextEncoder(path), Tokenizer.from_file(path)
    for some in (texts, texts[-1:], ["plain words"], ["", ""], []):
        ids, counts = encoder.encode(pa.array(some, pa.string()))
        wanted = [encoded.ids for encoded in tokenizer.encode_batch(some, add_special_tokens=False)]
        assert counts.tolist() == [len(w) for w in wanted] and ids.tolist() == sum(wanted, [])
    assert encoder.encode(pa.array([None], pa.string()))[1].tolist() == [0]


def test_best_fit_takes_the_tightest_open_bin():
    assert packing.best_fit([7, 6, 3, 2, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 8])


def test_shards_hold_near_equal_bytes_without_gaps(docs, no_docs, tmp_path):
    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"), "slot", "shard")
    many = rows.crossJoin(rows.sparkSession.range(40)).selectExpr("doc_id + id * 1000 AS doc_id", "least(size, 900) AS size")
    placed = shards.shard_rows(many, "doc_id", "size", 5, str(tmp_path / "map")).collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == many.count() and len(sizes) == 5
    assert max(sizes.values()) - min(sizes.values()) <= 0.001 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_rows(rows.where("false"), "doc_id", "size", 5, str(tmp_path / "none")).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    ten = shards.rebalance(shards.even_map(10, 1000), sizes, 10)
    sizes[3] += 500
    again = shards.rebalance(ten, sizes, 10, tolerance=0.01)
    assert sum(ten[s] != again[s] for s in ten) < 20
    fewer = shards.rebalance(again, sizes, 9, tolerance=0.01)
    assert set(fewer.values()) == set(range(9)) and sum(fewer[s] != again[s] for s in again) < 250
