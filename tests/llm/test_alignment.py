"""Token alignment against whole texts tokenised and matched directly."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from ironyml.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [" ", "  a", "a ", "a  b", "a\n b", "a\n \nb", "a \t 　 b", "\n\n   x\n", "▁", "a ▁b", "<|endoftext|> x", "<s> </s>", "\x00\x1f é́", "😀 中文 ½", "don't ''s 12345", "x" * 3000, "   ", "a \x85 b", "e \xa0 \xa0f"]


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300), max_size=20))
def test_galloping_finds_all_shared_values(longer, shorter):
    longer, shorter = sorted(longer), sorted(shorter)
    found = alignment.common_ends(shorter, longer)
    assert [(shorter[i], longer[j]) for i, j in found] == [(v, v) for v in sorted({*longer} & {*shorter})]


def direct_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, with every pair of tokens compared by their end bytes."""
    if not text:
        return []
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    whole = a.encode(f" {text}", add_special_tokens=False)
    letters = {letter: bytes([byte]) for letter, byte in alignment.byte_letters().items()}
    a_bytes = [b"".join(letters[c] for c in token) for token in whole.tokens]
    b_ids = b.encode(text)
    pieces = [b.id_to_piece(i) for i in b_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    groups, a_end, b_end = [([], [])], 0, 0
    b_left = list(zip(b_ids, b_bytes))
    for token, part in zip(whole.ids, a_bytes):
        groups[-1][0].append(token)
        a_end += len(part)
        while b_left and b_end + len(b_left[0][1]) <= a_end:
            groups[-1][1].append(b_left[0][0])
            b_end += len(b_left.pop(0)[1])
        if a_end == b_end:
            groups.append(([], []))
    return groups[:-1]


def test_alignments_equal_direct_ones(spark, docs, texts, no_docs):
    pick = random.Random(3)
    mixed = ["".join(pick.choices(["a", "The", " ", "  ", "\n", "\t", "é", "'s", ".", "99", " ", "tion"], k=12)) for _ in range(300)]
    many = [*texts, *ODD, *mixed]
    rows = [(2**60 + i if i else None, text, 0) for i, text in enumerate(many)]
    table = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    aligned = alignment.align_tokens(table, *FILES, keep_groups=True).persist()
    found = {row["doc_id"]: row for row in aligned.collect()}
    expected = {doc_id: direct_groups(text) for doc_id, text, _ in rows}
    for doc_id, groups in expected.items():
        row, got, a, b = found[doc_id], [], 0, 0
        for a_size, b_size in zip(row["a_sizes"], row["b_sizes"], strict=True):
            got.append((row["a_ids"][a : a + a_size], row["b_ids"][b : b + b_size]))
            a, b = a + a_size, b + b_size
        assert got == groups and (a, b) == (len(row["a_ids"]), len(row["b_ids"]))
    assert sum(map(bool, expected.values())) > 300 and not expected[2**60 + len(texts) + ODD.index("▁")]

    links = alignment.count_links(aligned)
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert {(r["a_id"], r["b_id"]): (r["n"], r["best"]) for r in links.collect()} == {
        pair: (n, n == top[pair[1]]) for pair, n in counts.items()
    }
    for row in alignment.rate_alignments(aligned, links).collect():
        groups = expected[row["doc_id"]]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        pairs = [(a[-1], b[-1]) for a, b in groups]
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row["n_groups"] == row["n_links"] == len(groups)
        assert row["n_best"] == sum(counts[pair] == top[pair[1]] for pair in pairs)
        assert row["count_sum"] == sum(counts[pair] for pair in pairs)
        assert row["groups_sha256"] == (hashlib.sha256(shown.encode()).hexdigest() if groups else "")
    none = alignment.align_tokens(no_docs, *FILES)
    assert alignment.rate_alignments(none, alignment.count_links(none)).count() == 0
