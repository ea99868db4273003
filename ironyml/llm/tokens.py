"""Token ids of whole texts from a tokenizer that works word by word.

The tokenizer file describes a byte-pair vocabulary with word ends that drops
white space. No token spans two words, so each distinct word of a block of
texts is encoded once, and texts are put together from these.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Printable characters whose handling no Unicode version changes, and which normal form and lower-casing leave single.
_PRINTABLE = r"\x21-\x7e\xa1-\xac\xae-įı-ž"
PLAIN = re.compile(f"[{_PRINTABLE}]*")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as
    themselves, the others in order from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def _word_parts() -> re.Pattern:
    """How the tokenizer cuts plain words: letters, short endings after an apostrophe, single digits, signs."""
    printable = [c for c in map(chr, range(0x180)) if PLAIN.fullmatch(c)]
    letters, digits = ("".join(re.escape(c) for c in printable if unicodedata.category(c)[0] == kind) for kind in "LN")
    return re.compile(rf"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{digits}]|[^\s{letters}{digits}]+")


def positions_of_slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions that slices of these starts and lengths cover, one slice after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class TextEncoder:
    """Encodes texts to ids equal to the tokenizer's own.

    Plain words go through a faster encoder built from the same vocabulary,
    any others, and those that hold a special token, through the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        self.special = "|".join(map(re.escape, special)) or "$^."  # matches nothing
        letters, ranks = byte_letters(), {}
        for token, number in described["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(letters[c] for c in body) + b" " * (body != token)] = number
        # A space marks a word's end, as the vocabulary's </w> does, and a newline separates words.
        self.fast = tiktoken.Encoding("words", pat_str="[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.newline = ranks[b"\n"]
        self.parts = _word_parts()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each text has; a null has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        pool, starts, lengths = self._encode_words(coded.dictionary)
        codes = coded.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths[codes])])  # ids before each word
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        return pool[positions_of_slices(starts[codes], lengths[codes])], np.diff(before[ends], prepend=0)

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it each word's ids start and how many they are."""
        is_plain = pc.match_substring_regex(words, f"^{PLAIN.pattern}$")
        is_plain = pc.and_not(is_plain, pc.match_substring_regex(words, self.special))
        plain = is_plain.to_numpy(zero_copy_only=False)
        lines = pa.ListArray.from_arrays([0, plain.sum()], words.filter(is_plain))
        lines = pc.binary_join(lines, "\n")[0].as_py().lower() + "\n" * int(plain.any())
        quick = self.fast.encode_to_numpy(self.parts.sub(r"\g<0> ", lines))
        ends = np.flatnonzero(quick == self.newline)
        others = words.filter(pc.invert(is_plain)).to_pylist()
        others = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in others]
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[plain] = np.concatenate([[0], ends + 1])[:-1]
        lengths[plain] = ends - starts[plain]
        lengths[~plain] = [len(ids) for ids in others]
        starts[~plain] = len(quick) + np.cumsum(lengths[~plain]) - lengths[~plain]
        return np.concatenate([quick, *others]).astype(np.int32), starts, lengths


BYTES_AT_ONCE = 8_000_000


def encoded_slices(
    batches: Iterable[pa.RecordBatch], path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with a ``text`` column in slices, each with its texts' ids in a row and their numbers.

    Every text's ids end with ``end_id``. A slice holds about ``BYTES_AT_ONCE``, or one longer text.
    """
    encoder = text_encoder(path)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
        firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE, prepend=-1))
        for first, end in zip(firsts, [*firsts[1:], len(sizes)]):
            part = batch.slice(first, end - first)
            ids, counts = encoder.encode(part["text"])
            yield part, np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return TextEncoder(path)
