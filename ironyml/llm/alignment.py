"""Align the tokens of one text under two tokenizers.

A byte-level vocabulary (A) and a word-piece vocabulary (B) cut a text at
different bytes. Where both end a token at the same byte, the text falls into
groups that hold the same bytes on both sides, such as one token against
three. That is what carries scores or labels from one model's tokens to another's.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.llm.tokens import PLAIN, byte_letters, positions_of_slices

BYTES_AT_ONCE = 4_000_000
COUNTS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
GROUPS = ", a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
_SPACE = "▁"  # how B's pieces write a space
# How A cuts texts before it joins bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANK = r"\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Texts that can't be cut at every space: white space beside a space may share a token with it.
_RUNS = f"^$|^ | $|  |[{_BLANK}] [{_BLANK}]"


def common_ends(shorter: Sequence[int], longer: Sequence[int]) -> list[tuple[int, int]]:
    """Places of the values that two ascending lists share, by galloping.

    Each value of the shorter list is sought in the longer one from the last
    place on, in doubling steps and then by halving the last step.
    """
    found, at, count = [], 0, len(longer)
    for place, value in enumerate(shorter):
        step = 1
        while at + step < count and longer[at + step] < value:
            step *= 2
        at = bisect_left(longer, value, at, min(at + step + 1, count))
        if at == count:
            break
        if longer[at] == value:
            found.append((place, at))
    return found


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both lists of the bytes where tokens of both sides end."""
    a_ends, b_ends = a_ends.tolist(), b_ends.tolist()  # plain numbers compare faster
    swapped = len(a_ends) > len(b_ends)
    found = common_ends(*((b_ends, a_ends) if swapped else (a_ends, b_ends)))
    ranks = np.array(found, np.int64).reshape(-1, 2)
    return (ranks[:, 1], ranks[:, 0]) if swapped else (ranks[:, 0], ranks[:, 1])


class TextAligner:
    """Aligns whole texts, each distinct word of a block once.

    No token of either vocabulary reaches over a space into the next word, so
    both tokenizers give a text the tokens of its words, one after the other.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(letters[c] for c in token)
        special = set(self.a.get_added_tokens_decoder())
        ranks = {part: number for number, part in enumerate(self.a_bytes) if number not in special}
        self.a_fast = tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.a_newline = ranks[b"\n"]
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over a space")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.b_space = self.b.piece_to_id(_SPACE)
        self.a_lengths, self.b_lengths = (np.array([*map(len, parts)], np.int64) for parts in (self.a_bytes, self.b_bytes))

    def align(self, texts: pa.StringArray, keep_groups: bool) -> list[pa.Array]:
        """The columns of ``align_tokens`` for some texts, without their ids."""
        words = self._words(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        lists, shown, whole = self._align_words(coded.dictionary.to_pylist())
        codes, sizes = coded.indices.to_numpy(), pc.list_value_length(words).to_numpy()
        text = np.repeat(np.arange(len(texts)), sizes)
        lost = np.bincount(text, ~whole[codes], len(texts)) > 0  # tokens of some word don't give back its bytes
        codes, ends = codes[~lost[text]], np.cumsum(np.where(lost, 0, sizes))
        counts = [np.append(0, np.cumsum(lengths[codes]))[np.append(0, ends)] for _, lengths in lists]
        each = [shown[code] for code in codes.tolist()]
        digests = [hashlib.sha256(b";".join(each[a:b])).hexdigest() if b > a else "" for a, b in zip([0, *ends], ends)]
        columns = [*(pa.array(np.diff(before)) for before in counts[:3]), pa.array(digests, pa.string())]
        for (values, lengths), before in list(zip(lists, counts))[2 : None if keep_groups else 3]:
            starts = np.cumsum(lengths) - lengths
            columns.append(pa.ListArray.from_arrays(before.astype(np.int32), values[positions_of_slices(starts[codes], lengths[codes])]))
        return columns

    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        """Each text's words. A space stands before every word, also before the first."""
        plain = pc.split_pattern(texts, " ")
        runs = pc.match_substring_regex(texts, _RUNS)
        if not pc.any(runs).as_py():
            return plain
        careful = [re.split(r"(?<=\S)(?= )", f" {text}") if text else [] for text in texts.filter(runs).to_pylist()]
        careful = pa.array([[word[1:] for word in words] for words in careful], plain.type)
        order = np.arange(len(texts))
        order[runs.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(careful))
        return pa.concat_arrays([plain, careful]).take(pa.array(order))

    def _align_words(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[bytes], np.ndarray]:
        """Align distinct words.

        Returns values in a row with their number for each word (A's ids, B's ids, links, A's and B's tokens in
        each group), the words' groups as text, and which words' tokens give back their bytes.
        """
        a_ids, a_counts = self._encode_a(words)
        # B puts a space before a text, but not before an empty one.
        b_ids, b_counts = _flat([ids or [self.b_space] for ids in self.b.encode(words, num_threads=1)])
        whole = self._give_back(words, a_ids, a_counts, b_ids, b_counts)
        if not whole.all():
            a_ids, b_ids = a_ids[np.repeat(whole, a_counts)], b_ids[np.repeat(whole, b_counts)]
            a_counts, b_counts = a_counts * whole, b_counts * whole
        # Every word ends a token of both sides, so one search over all of them finds each word's groups.
        a_last, b_last = shared_ends(np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids]))
        a_sizes, b_sizes = (np.diff(last, prepend=-1).astype(np.int32) for last in (a_last, b_last))
        groups = np.bincount(np.repeat(np.arange(len(words)), a_counts)[a_last], minlength=len(words))
        links = a_ids[a_last].astype(np.int64) << 32 | b_ids[b_last]
        lists = [(a_ids, a_counts), (b_ids, b_counts), (links, groups), (a_sizes, groups), (b_sizes, groups)]
        return [*lists[:3], *lists[:2], *lists[3:]], group_texts(a_ids, b_ids, a_sizes, b_sizes, groups), whole

    def _encode_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of a space and each word, and their numbers. Plain words take a faster way to the same ids."""
        plain = np.fromiter((bool(PLAIN.fullmatch(word)) and word != "" for word in words), bool, len(words))
        quick = self.a_fast.encode_to_numpy("".join([f" {word}\n" for word, is_plain in zip(words, plain) if is_plain]))
        ends = np.flatnonzero(quick == self.a_newline)
        others = [f" {word}" for word, is_plain in zip(words, plain) if not is_plain]
        slow, slow_counts = _flat([found.ids for found in self.a.encode_batch_fast(others, add_special_tokens=False)])
        starts, counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[plain] = np.append(0, ends + 1)[:-1]
        counts[plain] = ends - starts[plain]
        starts[~plain], counts[~plain] = len(quick) + np.cumsum(slow_counts) - slow_counts, slow_counts
        return np.append(quick.astype(np.int32), slow)[positions_of_slices(starts, counts)], counts

    def _give_back(self, words: list[str], a_ids: np.ndarray, a_counts: np.ndarray, b_ids: np.ndarray, b_counts: np.ndarray) -> np.ndarray:
        """Which words both tokenizers' bytes restore."""
        a, b = [self.a_bytes[i] for i in a_ids.tolist()], [self.b_bytes[i] for i in b_ids.tolist()]
        if b"".join(a) == b"".join(b) == "".join([f" {word}" for word in words]).encode():
            return np.ones(len(words), bool)
        a_ends, b_ends = np.cumsum(a_counts).tolist(), np.cumsum(b_counts).tolist()
        slices = zip(words, [0, *a_ends], a_ends, [0, *b_ends], b_ends)
        restored = (b"".join(a[i:j]) == b"".join(b[k:m]) == f" {word}".encode() for word, i, j, k, m in slices)
        return np.fromiter(restored, bool, len(words))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists' values in a row, and how many each has."""
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(map(len, lists), np.int64, len(lists))


@lru_cache(maxsize=1)
def text_aligner(byte_path: str, piece_path: str) -> TextAligner:
    """The aligner of two vocabularies, built once in each Python worker."""
    return TextAligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, keep_groups: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, links`` for every document.

    Tokens are those of a space and the text. The digest is of all groups as
    text (``17,4|220;9|15,3``: A's ids, B's ids; next group). ``links`` holds
    for each group the two tokens that end it, A's id times 2^32 plus B's. On
    request follow ``a_ids, b_ids, a_sizes, b_sizes``: group ``i`` holds the
    next ``a_sizes[i]`` of ``a_ids`` and the next ``b_sizes[i]`` of ``b_ids``.

    Null and empty texts, and those whose tokens don't give back their bytes,
    have no tokens, and an empty digest. ``docs`` has ``doc_id`` and ``text``;
    other columns are ignored, and rows that repeat are aligned each.
    """
    schema = COUNTS + (GROUPS if keep_groups else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = text_aligner(byte_path, piece_path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE, prepend=-1))
            for first, end in zip(firsts, [*firsts[1:], len(sizes)]):
                block = batch.slice(first, end - first)
                columns = aligner.align(block["text"], keep_groups)
                yield pa.RecordBatch.from_arrays([block["doc_id"].cast(pa.int64()), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, a_id, b_id, n, best``: how often each two tokens end a group together in the corpus.

    ``best`` marks a B id's most frequent partners, ties included, which
    makes a dictionary from B to A. Tokens that end together share their last
    bytes, so one's bytes end the other's; the number of such pairs is
    limited by the vocabularies, whatever the corpus.
    """
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    ids = {"a_id": F.shiftright("link", 32).cast("int"), "b_id": F.col("link").bitwiseAND((1 << 32) - 1).cast("int")}
    best = F.col("n") == F.max("n").over(Window.partitionBy("b_id"))
    return found.withColumns(ids).select("link", "a_id", "b_id", "n", best.alias("best"))


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Each word's groups as text, from all words' tokens, group sizes and numbers of groups."""
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    ids = np.empty(len(a_ids) + len(b_ids), np.int32)
    ids[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids
    width = len(str(ids.max(initial=0)))
    powers = (10 ** np.arange(width - 1, -1, -1)).astype(np.int32)
    letters = np.empty((len(ids), width + 1), np.uint8)
    letters[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    letters[:, -1] = ord(",")
    letters[a_ends + b_ends - b_sizes - 1, -1] = ord("|")
    letters[a_ends + b_ends - 1, -1] = ord(";")
    shown = np.ones(letters.shape, bool)
    shown[:, : width - 1] = ids[:, None] >= powers[:-1]
    text = letters[shown].tobytes()
    token_ends = np.append(0, np.cumsum(shown.sum(axis=1)))
    word_ends = token_ends[np.append(0, a_ends + b_ends)[np.cumsum(groups)]].tolist()
    return [text[start : max(start, end - 1)] for start, end in zip([0, *word_ends], word_ends)]


def rate_alignments(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """The counts and digest of every aligned document, and how usual its links are.

    ``n_best`` counts links that are the corpus's most frequent for their B
    id, and ``count_sum`` adds up all links' corpus counts. ``links`` comes
    from ``count_links``; its size is limited by the vocabularies, so every
    task gets a copy, and a document's links are added up where they are read.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    each = numbered.select("row", *columns, F.explode_outer("links").alias("link"))
    rated = each.join(F.broadcast(links.select("link", "n", "best")), "link", "left").groupBy("row", *columns)
    count_sum = F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum")
    return rated.agg(F.count("link").alias("n_links"), F.count_if("best").alias("n_best"), count_sum).drop("row")
