"""Compressed token ids: exact round trips, order, and damage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ironyml.llm import id_coder, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, id_coder.MOST_IDS - 1), min_size=1, max_size=40), st.integers(1, 40))
def test_blocks_give_back_any_ids(ids, repeats):
    ids = np.array(ids * repeats, np.int32)
    assert id_coder.decode_block(id_coder.encode_block(ids)).tolist() == ids.tolist()


def test_full_blocks_shrink_with_what_can_be_predicted():
    pick = np.random.default_rng(5)
    noise = pick.integers(0, 4096, 300_000).astype(np.int32)  # 12 bits an id at best
    common = np.minimum(pick.zipf(1.5, 300_000), 4095).astype(np.int32)
    after_two = np.tile(pick.integers(0, 4096, 1000), 300).astype(np.int32)  # a long phrase, over and over
    bits = []
    for ids in (noise, common, after_two):
        block = id_coder.encode_block(ids)
        assert (id_coder.decode_block(block) == ids).all()
        bits.append(8 * len(block) / len(ids))
    counts = np.bincount(common)
    share = counts[counts > 0] / len(common)
    assert bits[0] < 12.6
    assert bits[1] < 1.1 * -(share * np.log2(share)).sum() + 0.3
    assert bits[2] < 2


def test_damage_and_ids_out_of_range_are_refused():
    block = bytearray(id_coder.encode_block(np.arange(5000, dtype=np.int32)))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_block(bytes(block))
    for ids in ([-1, 3], [id_coder.MOST_IDS]):
        with pytest.raises(ValueError, match="ids"):
            id_coder.encode_block(np.array(ids, np.int32))


def test_files_hold_every_document_in_order(spark, docs, texts, no_docs, scratch_dir):
    # Ids that doubles can't tell apart, one missing, one repeated.
    ids = [None, 2**60 + 1, 2**60 + 3, 2**60 + 3, *range(4, len(texts))]
    rows = list(zip(ids, texts, range(len(texts))))
    mixed = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    token_files.write_token_ids(mixed, TOKENIZER, f"{scratch_dir}/ids", block_ids=500)  # some texts need several blocks
    assert spark.read.parquet(f"{scratch_dir}/ids").count() > 5
    found = sorted(token_files.read_token_ids(spark, f"{scratch_dir}/ids", keep_ids=True).collect(), key=lambda r: r["start"])
    tokenizer, place = Tokenizer.from_file(TOKENIZER), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        check = zlib.crc32(np.array(expected, "<u4").tobytes())
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, place, len(expected), check)
        assert row["ids"] == expected
        place += len(expected)
    token_files.write_token_ids(no_docs, TOKENIZER, f"{scratch_dir}/none")
    assert token_files.read_token_ids(spark, f"{scratch_dir}/none").count() == 0
