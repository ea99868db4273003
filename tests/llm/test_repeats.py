"""Repeated passages and substrings against a direct search of all windows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from ironyml.llm import passages, repeats, substrings

from .conftest import prose

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(params=[(repeats.BLOCK_BYTES, repeats.MANY_SEGMENTS), (2000, repeats.MANY_SEGMENTS), (2000, 3)])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", request.param[0])
    monkeypatch.setattr(repeats, "MANY_SEGMENTS", request.param[1])


def test_passages_equal_search_for_every_window(docs, texts, no_docs, block_bytes):
    words = [WORD.findall((text or "").encode()) for text in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k : k + 35])] > 1 for j in range(35)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        row = found[7 * i]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone)), i
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest() and row["text"].encode() == kept
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_substrings_equal_search_for_every_string(docs, texts, no_docs, block_bytes):
    found = {r["doc_id"]: r for r in substrings.remove_repeated_substrings(docs).collect()}
    assert len(found) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        whole = (text or "").encode()
        gone = np.zeros(len(whole) + 1, bool)
        for k in range(len(whole) - 99):
            string = whole[k : k + 100]
            if string in seen:
                gone[k : k + 100] = True
            seen.add(string)
        kept = bytes(b for b, g in zip(whole, gone) if not g)
        row = found[7 * i]
        runs = int((np.diff(gone.astype(int)) == -1).sum())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(whole), gone.sum(), runs), i
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest() and row["kept"] == kept
    assert substrings.remove_repeated_substrings(no_docs).count() == 0


@pytest.mark.parametrize("module, remove", [(passages, passages.remove_repeated_passages), (substrings, substrings.remove_repeated_substrings)])
def test_a_line_common_to_many_texts_is_settled_in_small_groups(spark, monkeypatch, module, remove):
    # Lines whose hashes are small enough to anchor the windows of most texts.
    line = prose(100392, 20) if module is passages else prose(1, 20)[:60]
    rows = [(i, f"{prose(2 * i + 10, 40)} {line} {prose(2 * i + 11, 40)}") for i in range(200)]
    rows.append((200, rows[0][1]))

    def watched(docs, codes_of, contents_of, settle, *rest, **options):
        def small(block):
            assert block.empty or block.groupby("anchor").size().max() <= 20
            return settle(block)

        return repeats.repeated_spans(docs, codes_of, contents_of, small, *rest, **options)

    monkeypatch.setattr(repeats, "MANY_SEGMENTS", 20, raising=False)
    monkeypatch.setattr(module, "repeated_spans", watched)
    found = remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gone = {r["doc_id"] for r in found if r["n_removed"]}
    assert gone == ({0, 200} if module is passages else {200})


@pytest.mark.parametrize("letters", [2, 3, 200])
def test_interval_expansion_finds_long_common_prefixes(letters):
    pick = np.random.default_rng(letters)
    part = pick.integers(letters, size=60)
    text = np.concatenate([part, pick.integers(letters, size=300), part, part[10:50], [letters]]).astype(np.int16)
    suffixes = substrings.sorted_suffixes(text, 12)
    ring = text.astype(np.uint8).tobytes() * 2
    shared = [ring[a : a + 12] == ring[b : b + 12] for a, b in zip(suffixes[1:], suffixes)]
    assert substrings.long_common_prefixes(text, suffixes, 12)[1:].tolist() == shared
