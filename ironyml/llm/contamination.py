"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, a window into shingles of
three. A window can only occur where its rarest shingle does, so only that
one is joined; bounds on length and position, then the window's other
shingles in their places, settle the match exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironyml.llm.staging import staged

WINDOW = 10
SHINGLE = 3
BROADCAST_SHINGLES = 500_000
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """A text's words joined by single spaces, in their own case."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _BREAKS, " "))


def shingles(words: Column, size: int) -> Column:
    """Every run of ``size`` words, by position."""
    word = "[^ ]++"
    return F.regexp_extract_all(words, F.lit(f"(?=({' '.join([word] * size)})){word}"), 1)


def word_count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, words, size`` for each distinct window of each item.

    An item of fewer words is one window; one without words has none.
    """
    words = F.translate(plain_words(F.col("text")), _UPPER, _LOWER)
    tokens = items.select("item_id", F.split(words, " ").alias("w")).where("w[0] != ''")
    size = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    cut = F.transform(starts, lambda at: F.concat_ws(" ", F.slice("w", at, size)))
    return tokens.select("item_id", F.explode(cut).alias("words"), size.alias("size")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """``words, size, length, place, shingle``: each window's shingles in place."""
    parts = [
        windows.where(F.least("size", F.lit(SHINGLE)) == n).select(
            "words", "size", F.lit(n).alias("length"), F.posexplode(shingles(F.col("words"), n)).alias("place", "shingle")
        )
        for n in range(1, SHINGLE + 1)
    ]
    return reduce(DataFrame.unionByName, parts)


def _occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, n_words, length, at, shingle`` wherever documents hold a wanted shingle.

    Each document also yields one row with an empty shingle, so that one scan
    serves word counts too. Shingles are broadcast in blocks of bounded size,
    one scan each, so documents are never shuffled however large the
    benchmark. Texts are compared in full lower case first, which is fast,
    then with only A-Z lowered.
    """
    sizes = {r["length"]: r["count"] for r in wanted.groupBy("length").count().collect()}
    words = plain_words(F.col("text"))
    found = []
    for length in sorted({SHINGLE, *sizes}, reverse=True):
        blocks = sizes.get(length, 0) // BROADCAST_SHINGLES + 1
        for block in range(blocks):
            held = wanted.where((F.col("length") == length) & (F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block))
            held = held.select("shingle", F.lower("shingle").alias("key"))
            runs = shingles(words, length)
            if not found:
                held = held.unionByName(docs.sparkSession.createDataFrame([("", "")], "shingle string, key string"))
                runs = F.array_append(runs, F.lit(""))
            spread = docs.select("doc_id", word_count(words).cast("long").alias("n_words"), runs.alias("runs"))
            spread = spread.select("doc_id", "n_words", F.posexplode("runs").alias("at", "run"))
            matched = spread.join(F.broadcast(held), F.lower("run") == F.col("key"))
            matched = matched.where(F.translate("run", _UPPER, _LOWER) == F.col("shingle"))
            found.append(matched.select("doc_id", "n_words", F.lit(length).alias("length"), "at", "shingle"))
    return reduce(DataFrame.unionByName, found)


def window_hits(occurrences: DataFrame, parts: DataFrame) -> DataFrame:
    """``doc_id, start, size, words`` for every window that a document holds."""
    rarity = occurrences.groupBy("length", "shingle").agg(F.count("*").alias("n"))
    ranked = parts.join(rarity, ["length", "shingle"], "left")
    # Containment allows no shingle to be missing, so a prefix of one is enough.
    prefix = ranked.groupBy("words", "size", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("rarest")
    )
    prefix = prefix.where("rarest.n > 0").select("words", "size", "length", "rarest.place", "rarest.shingle")
    start = F.col("at") - F.col("place")
    candidates = (
        occurrences.join(prefix, ["length", "shingle"])
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select("doc_id", start.alias("start"), "words")
    )
    # Every third shingle and the last one cover all words of a window.
    last = F.col("size") - F.col("length")
    needed = parts.where((F.col("place") % SHINGLE == 0) | (F.col("place") == last))
    needed = needed.withColumn("needed", F.ceil(last / SHINGLE) + 1)
    placed = candidates.join(needed, "words").withColumn("at", F.col("start") + F.col("place"))
    there = occurrences.select(F.col("doc_id").alias("id"), "length", "at", "shingle").distinct()
    same = [placed[c] == there[c] for c in ("length", "at", "shingle")]
    met = placed.join(there, [placed["doc_id"].eqNullSafe(there["id"]), *same], "left_semi")
    whole = met.groupBy("doc_id", "start", "size", "words", "needed").agg(F.countDistinct("place").alias("n"))
    return whole.where("n = needed").drop("n", "needed")


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated`` for every document.

    ``n_hit`` counts words inside any occurring window, ``items`` the sorted
    ids, as text, of the items these come from; items without an id mark
    words but are not listed. Null and empty texts have no words. Rows that
    share a ``doc_id`` are taken as one document's and get the same hits.
    """
    windows = staged(item_windows(items, window), "item-windows")
    parts = staged(_window_shingles(windows.select("words", "size").distinct()), "window-shingles")
    found = staged(_occurrences(docs, parts.select("length", "shingle").distinct()), "shingle-occurrences")
    hits = staged(window_hits(found.where("shingle != ''"), parts), "window-hits")
    end = F.col("start") + F.col("size")
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("doc_id", "start", "size").distinct().withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = F.greatest(F.lit(0), end - F.greatest("start", "reached"))
    hit = spans.groupBy(F.col("doc_id").alias("id")).agg(F.sum(covered).alias("n_hit"))
    named = hits.join(windows.select("words", F.col("item_id").cast("string").alias("item")), "words")
    named = named.groupBy(F.col("doc_id").alias("item_doc")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    out = found.where("shingle = ''").select("doc_id", "n_words")
    out = out.join(hit, out["doc_id"].eqNullSafe(hit["id"]), "left")
    out = out.join(named, out["doc_id"].eqNullSafe(named["item_doc"]), "left")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"), (n_hit > 0).alias("contaminated")
    )
