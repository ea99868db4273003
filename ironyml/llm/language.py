"""Identify a text's language by unigram pieces, summed over segmentations.

Each language gets a probability for every piece of a fixed public
vocabulary. A word's probability under a language is the sum over all ways to
cut it into pieces (the forward algorithm); a text's is the product over its
words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironyml.llm.staging import staged

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
ROUNDS = 2
CHARACTERS_AT_ONCE = 8_000_000
_WORDS_AT_ONCE = 20_000
_UNKNOWN = "\0"  # stands for any character that no piece covers
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # marks, such as vowel signs, belong to their letters
LONGEST_FITTED = 60


def _keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of letters, the last letter weighing least."""
    return (letters[:, ::-1] * _POWERS[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, lower-cased, each behind the vocabulary's word mark."""
    return ["▁" + word for word in _WORD.findall((text or "").lower())]


def read_pieces(vocabulary_path: str) -> list[str]:
    """The vocabulary's pieces, lower-case ones only, as texts are lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i)}
    return sorted(p for p in pieces if p == p.lower() and not re.fullmatch(r"<.*>", p))


class PieceModel:
    """Piece probabilities, one row of languages for each piece."""

    def __init__(self, languages: list[str], rows: dict[str, tuple[float, ...]]):
        self.languages = languages
        self.rows = rows
        self.longest = max(map(len, rows))
        self.tables = {}
        for n in range(1, self.longest + 1):
            if pieces := [p for p in rows if len(p) == n and p != _UNKNOWN]:
                keys = _keys(np.array([list(map(ord, p)) for p in pieces], np.uint64))
                order = np.argsort(keys)
                self.tables[n] = keys[order], np.array([rows[p] for p in pieces])[order]

    def arcs(self, word: str) -> list[list[tuple[int, str]]]:
        """For every end position, the start and piece of each piece that ends there."""
        rows, longest, found = self.rows, self.longest, []
        for end in range(1, len(word) + 1):
            here = [(start, p) for start in range(max(0, end - longest), end) if (p := word[start:end]) in rows]
            if not here or here[-1][0] != end - 1:
                here.append((end - 1, _UNKNOWN))
            found.append(here)
        return found

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word under each language, over all segmentations.

        The forward algorithm runs on all words of one length together.
        """
        out = np.empty((len(words), len(self.languages)))
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for at in range(0, len(same), _WORDS_AT_ONCE):
                part = same[at : at + _WORDS_AT_ONCE]
                letters = "".join([words[i] for i in part]).encode("utf-32-le")
                out[part] = self._forward(np.frombuffer(letters, np.uint32).reshape(len(part), -1).astype(np.uint64))
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Sums over segmentations, rescaled at every position so that long words don't vanish."""
        count, size = letters.shape
        sums = [np.ones((count, len(self.languages)))]  # of the last positions a piece can start from
        logs = np.zeros((count, len(self.languages)))
        for end in range(1, size + 1):
            total = np.zeros_like(logs)
            keys = np.zeros(count, np.uint64)
            for n in range(1, min(end, self.longest) + 1):
                keys += letters[:, end - n] * _POWERS[n - 1]
                if n in self.tables:
                    known, rows = self.tables[n]
                    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    hit = np.flatnonzero(known[place] == keys)
                    total[hit] += sums[-n][hit] * rows[place[hit]]
                    if n == 1:
                        rest = np.delete(np.arange(count), hit)
                        total[rest] += sums[-1][rest] * self.rows[_UNKNOWN]
            logs += np.log(total)
            sums = [s / total for s in sums[-self.longest :]] + [np.ones_like(total)]
        return logs

    def expected(self, word: str, k: int) -> Iterator[tuple[str, float]]:
        """Expected uses of each piece in a word under language ``k``."""
        rows, arcs = self.rows, self.arcs(word)
        before = [1.0]
        for here in arcs:
            before.append(sum(before[s] * rows[p][k] for s, p in here))
        after = [0.0] * len(word) + [1.0]
        for end in range(len(word), 0, -1):
            for start, piece in arcs[end - 1]:
                after[start] += after[end] * rows[piece][k]
        if before[-1] > 0:
            for end, here in enumerate(arcs, 1):
                for start, piece in here:
                    yield piece, before[start] * rows[piece][k] * after[end] / before[-1]


def _normalised(languages: list[str], pieces: list[str], counts: dict[tuple[str, str], float]) -> PieceModel:
    table = np.array([[counts.get((lang, p), 0.0) + 0.01 for lang in languages] for p in [*pieces, _UNKNOWN]])
    table /= table.sum(axis=0)
    return PieceModel(languages, dict(zip([*pieces, _UNKNOWN], map(tuple, table.tolist()))))


def fit_language_model(
    labelled: DataFrame, vocabulary_path: str, sample: int = SAMPLE_DOCUMENTS, rounds: int = ROUNDS
) -> PieceModel:
    """Learn piece probabilities from ``doc_id, text, lang`` by expectation-maximisation.

    About ``sample`` documents of each language are used, picked by a hash of
    their id; rows without text or language are ignored. Longer runs of
    letters than ``LONGEST_FITTED`` are cut to that length for the fit, so
    scripts without spaces count in full. Without any such row the model
    knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return PieceModel([], {_UNKNOWN: ()})
    languages = sorted(sizes)
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[tuple[str, str], int] = defaultdict(int)
            for lang, text in zip(batch["lang"], batch["text"]):
                for word in words_of(text):
                    for at in range(0, len(word), LONGEST_FITTED):
                        counts[lang, word[at : at + LONGEST_FITTED]] += 1
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "word", "n"])

    words = labelled.where(chance < rate[F.col("lang")]).mapInPandas(count, "lang string, word string, n long")
    words = staged(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    pieces = read_pieces(vocabulary_path)
    model = _normalised(languages, pieces, {})
    for _ in range(rounds):
        model = _normalised(languages, pieces, _expected_counts(words, model))
    return model


def _expected_counts(words: DataFrame, model: PieceModel) -> dict[tuple[str, str], float]:
    """Expected piece counts of each language: at most one row per piece and language."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            counts: dict[tuple[str, str], float] = defaultdict(float)
            for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                for piece, share in model.expected(word, model.languages.index(lang)):
                    counts[lang, piece] += n * share
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "piece", "n"])

    summed = words.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n"))
    return {(lang, piece): n for lang, piece, n in summed.collect()}


def _predicted(model: PieceModel, texts: pd.Series) -> list[tuple[str, float]]:
    """Best language of each text and its probability; every distinct word is scored once."""
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    numbers: dict[str, int] = defaultdict(lambda: len(numbers))
    uses = [np.fromiter(map(numbers.__getitem__, words_of(text)), np.int64) for text in texts]
    logs = model.log_probabilities(list(numbers))
    found = []
    for use in uses:
        if len(use):
            sums = logs[use].sum(axis=0)
            best = int(sums.argmax())
            found.append((model.languages[best], float(1 / np.exp(sums - sums[best]).sum())))
        else:
            found.append((UNDETERMINED, 0.0))
    return found


def predict_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    Whole texts count. A text without a letter, or null, gets ``und`` and 0,
    and so does every text if the model knows no language.
    Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes = texts.str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
            parts = [_predicted(shared.value, part) for _, part in texts.groupby(sizes)]
            yield pd.DataFrame([row for part in parts for row in part], columns=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    found = docs.select("*", predict("text").alias("_language"))
    return found.select(*docs.columns, "_language.lang_pred", "_language.score")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the share of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % folds == 0
