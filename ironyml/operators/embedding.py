"""Skip-gram word vectors, learnt by many tasks at once and equal on every run.

``SpreadWord2Vec`` takes the place of ``pyspark.ml.feature.Word2Vec``, whose
parts change one another's vectors when they share a process, so that its
results are repeatable only with a single part. Here the texts are dealt to a
fixed number of parts by their content. Every part starts from the same
vectors and learns its own copy, and a word's vectors are averaged by how
often each part met it. The result is a stock ``Word2VecModel``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.sources import store

# Words learnt from between two updates; longer texts are learnt from in slices.
SLICE = 256
# Words of a slice that are compared with their surroundings in one matrix product.
BLOCK = 32
# Random words that each slice is told apart from, and their weight per true neighbour.
NOISE_WORDS, NOISE_WEIGHT = 64, 5
RATE = 0.05
ROWS_OUT = 5_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Table:
    """One vector a word. The more a word has moved, the smaller its next steps
    (row-wise AdaGrad), so that very common words settle instead of running off."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.moved = np.full(len(vectors), 1e-8)

    def add(self, ids: np.ndarray, change: np.ndarray) -> None:
        words, first, place, n = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
        sums, again = change[first], np.flatnonzero(n > 1)
        sums[again] = (again[:, None] == place).astype(np.float32) @ change
        self.moved[words] += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
        self.vectors[words] += sums * (RATE / np.sqrt(self.moved[words])).astype(np.float32)[:, None]


@lru_cache(maxsize=SLICE)
def _surroundings(n: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``n`` places in blocks, the places up to a window around each block, and their distances.

    Places outside the ``n`` and a place itself count as too far away.
    """
    centres = np.arange(-(-n // BLOCK) * BLOCK).reshape(-1, BLOCK)
    around = centres[:, :1] + np.arange(-window, BLOCK + window)
    gaps = np.abs(centres[:, :, None] - around[:, None])
    far = (gaps == 0) | (centres[:, :, None] >= n) | (around[:, None] < 0) | (around[:, None] >= n)
    return centres.clip(max=n - 1), around.clip(0, n - 1), np.where(far, window + 1, gaps)


class _SkipGram:
    """The vectors of one part: ``inputs`` of words, ``outputs`` of their neighbours."""

    def __init__(self, counts: np.ndarray, size: int, window: int, seed: int, part: int):
        start = np.random.default_rng(seed)
        self.inputs = _Table((start.random((len(counts), size), np.float32) - np.float32(0.5)) / np.float32(size))
        self.outputs = _Table(np.zeros((len(counts), size), np.float32))
        self.noise = np.cumsum(counts.astype(float) ** 0.75)
        self.window = window
        self.random = np.random.default_rng([seed, part])

    def learn(self, ids: np.ndarray, text: np.ndarray, weight: np.ndarray) -> None:
        """One step on a slice of words; only words of the same ``text`` are neighbours."""
        word, near = self.inputs.vectors[ids], self.outputs.vectors[ids]
        reach = self.random.integers(1, self.window + 1, len(ids))
        centres, around, gaps = _surroundings(len(ids), self.window)
        pair = (gaps <= reach[centres][:, :, None]) & (text[centres][:, :, None] == text[around][:, None])
        neighbours = pair.sum(axis=2, dtype=np.float32).ravel()[: len(ids)]
        # Products of whole blocks are faster than sums over the pairs.
        blocks, others = word[centres], near[around]
        pull = pair * (1 - _sigmoid(blocks @ others.transpose(0, 2, 1)))
        word_change = (pull @ others).reshape(-1, word.shape[1])[: len(ids)]
        near_change = np.zeros((centres.size + 2 * self.window, word.shape[1]), np.float32)
        for i, change in enumerate(pull.transpose(0, 2, 1) @ blocks):
            near_change[i * BLOCK : i * BLOCK + len(change)] += change
        near_change = near_change[self.window : self.window + len(ids)]
        drawn = np.searchsorted(self.noise, self.random.random(NOISE_WORDS) * self.noise[-1], side="right")
        drawn = np.minimum(drawn, len(self.noise) - 1)
        noise = self.outputs.vectors[drawn]
        push = _sigmoid(word @ noise.T) * (neighbours * np.float32(NOISE_WEIGHT / NOISE_WORDS))[:, None]
        word_change -= push @ noise
        share = (weight / weight.max())[:, None]
        self.inputs.add(ids, word_change * share)
        self.outputs.add(np.concatenate([ids, drawn]), np.concatenate([near_change * share, -(push * share).T @ word]))


class SpreadWord2Vec(Word2Vec):
    """``Word2Vec`` with ``numPartitions`` parts that learn apart and are averaged.

    The same rows give the same vectors in any order and on any cluster, so
    ``numPartitions`` belongs to the recipe. Copies of a text are shared out
    over the parts. Each part reads its texts once. Every task holds two
    vectors for each word of the vocabulary, and the driver one, as the
    fitted model does. If no word is common enough, every text maps to zeros.
    """

    def _fit(self, dataset: DataFrame) -> Word2VecModel:
        spark = dataset.sparkSession
        texts = dataset.select(F.col(self.getInputCol()).alias("words"))
        words = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        vocabulary = words.where(F.col("n") >= self.getMinCount()).orderBy(F.desc("n"), "word").toPandas()
        # A saved stock model takes the vectors in, so that pipelines store and apply it as usual.
        blank = spark.range(1).select(F.array_repeat(F.lit(""), self.getMinCount()).alias(self.getInputCol()))
        path = store.workspace(spark, "word-vectors", store.new_run_id())
        super()._fit(blank).save(path)
        if vocabulary.empty:
            nothing = F.array_repeat(F.lit(0.0).cast("float"), self.getVectorSize())
            vectors = spark.range(1).select(F.lit("").alias("word"), nothing.alias("vector"))
        else:
            vectors = self._average(self._learn(self._deal(texts), vocabulary))
        vectors.write.mode("overwrite").parquet(f"{path}/data")
        return self._copyValues(Word2VecModel.load(path))

    def _deal(self, texts: DataFrame) -> DataFrame:
        """``part, words, copies``, one partition for each part, in an order set by content."""
        parts = self.getNumPartitions()
        distinct = texts.groupBy("words").agg(F.count("*").alias("copies"))
        shares = distinct.withColumn("i", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(parts)).cast("int") - 1)))
        copies = F.floor(F.col("copies") / parts) + (F.col("i") < F.col("copies") % parts).cast("long")
        code = F.xxhash64("words")
        part = ((F.pmod(code, F.lit(parts)) + F.col("i")) % parts).cast("int")
        dealt = shares.select(part.alias("part"), "words", copies.alias("copies"))
        return dealt.repartitionById(parts, "part").sortWithinPartitions(code, "words")

    def _learn(self, dealt: DataFrame, vocabulary: pd.DataFrame) -> DataFrame:
        """``word, part, n, vector`` of every word that a part met."""
        shared = dealt.sparkSession.sparkContext.broadcast(vocabulary)
        size, window, seed = self.getVectorSize(), self.getWindowSize(), self.getSeed() & 0x7FFFFFFF

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, vectors, part = pa.array(shared.value["word"], pa.string()), None, 0
            met = np.zeros(len(words), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                if vectors is None:
                    part = batch.column("part")[0].as_py()
                    vectors = _SkipGram(shared.value["n"].to_numpy(), size, window, seed, part)
                texts = batch.column("words")
                lengths = texts.value_lengths().to_numpy()
                ids = pc.index_in(texts.flatten().cast(pa.string()), words).fill_null(-1).to_numpy()
                known = ids >= 0
                ids, text = ids[known].astype(np.int64), np.repeat(np.arange(len(batch)), lengths)[known]
                copies = np.repeat(batch.column("copies").to_numpy(), lengths)[known]
                np.add.at(met, ids, copies)
                for lo in range(0, len(ids), SLICE):
                    cut = slice(lo, lo + SLICE)
                    vectors.learn(ids[cut], text[cut], copies[cut].astype(np.float32))
            found = np.flatnonzero(met)
            for lo in range(0, len(found), ROWS_OUT):
                ids = found[lo : lo + ROWS_OUT]
                learnt = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, vectors.inputs.vectors[ids].ravel())
                columns = [words.take(pa.array(ids)), np.full(len(ids), part, np.int32), met[ids], learnt]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "part", "n", "vector"])

        return dealt.mapInArrow(learn, "word string, part int, n long, vector array<float>")

    def _average(self, learnt: DataFrame) -> DataFrame:
        """``word, vector``: the parts' vectors, added up in the order of the parts."""
        size = self.getVectorSize()
        by_part = F.sort_array(F.collect_list(F.struct("part", "n", "vector")))
        sums = F.aggregate(
            by_part,
            F.array_repeat(F.lit(0.0), size),
            lambda total, one: F.zip_with(total, one["vector"], lambda a, b: a + b * one["n"]),
        )
        words = learnt.groupBy("word").agg(sums.alias("sums"), F.sum("n").alias("n"))
        return words.select("word", F.transform("sums", lambda x: (x / F.col("n")).cast("float")).alias("vector"))
