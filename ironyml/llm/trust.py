"""Filter pages by address rules and by trust that spreads over links.

Rules decide the pages they fit. For the rest, trust flows from hosts with
allowed pages along their links, and distrust flows against the links from
hosts with blocked pages: who links to bad hosts is suspect. Both are
personalised PageRank over the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironyml.llm.staging import staged

DAMPING = 0.85
# Scores are settled once none changes by a larger share of itself between two written tables.
TOLERANCE = 1e-4
ROUNDS_PER_TABLE = 5
_LINK = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host, then the start of a path) that fits, or null.

    A rule also fits the subdomains of its host.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: absolute links in ``html`` between different hosts."""
    links = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    found = pages.select(F.col("host").alias("source"), links.alias("link"))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    ends = found.select("source", host_of(full).alias("target")).where("source != target AND source != '' AND target != ''")
    return ends.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int | None = None) -> DataFrame:
    """``host, trust, distrust`` for every host that either reaches.

    ``links`` holds ``source, target, n``, ``seeds`` ``host, allowed,
    blocked`` page counts. Each score sums to 1 over all hosts, which equals
    returning what hosts without links hold to the seeds. Rounds go on until
    no new host is reached and no score changes by more than ``TOLERANCE`` of
    itself, or up to ``rounds``.
    """
    ways = links.select(F.lit("trust").alias("way"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    back = links.select(F.lit("distrust").alias("way"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    ways = ways.unionByName(back)
    total = ways.groupBy("way", "host").agg(F.sum("n").alias("total"))
    ways = staged(ways.join(total, ["way", "host"]).select("way", "host", "to", (F.col("n") / F.col("total")).alias("share")), "host-links")
    start = seeds.select("host", F.expr("stack(2, 'trust', allowed, 'distrust', blocked) AS (way, weight)"))
    start = start.where("weight > 0").select("way", "host", F.col("weight").cast("double").alias("score"))
    start = _to_one(staged(start, "seed-hosts"))
    scores = before = start
    i, change = 0, 1.0
    while i != rounds and change > TOLERANCE:
        i += 1
        moved = scores.join(ways, ["way", "host"]).select("way", F.col("to").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        kept = start.withColumn("score", (1 - damping) * F.col("score"))
        scores = moved.unionByName(kept).groupBy("way", "host").agg(F.sum("score").alias("score"))
        if i % ROUNDS_PER_TABLE == 0:
            scores = staged(scores, "host-scores")
            change, before = _largest_change(before, scores), scores
    both = _to_one(scores).groupBy("host")
    sums = {way: F.coalesce(F.sum(F.when(F.col("way") == way, F.col("score"))), F.lit(0.0)) for way in ("trust", "distrust")}
    return both.agg(*[column.alias(way) for way, column in sums.items()])


def _largest_change(before: DataFrame, after: DataFrame) -> float:
    """The largest change of a score as a share of itself; 1 for a new host."""
    old = before.select("way", "host", F.col("score").alias("old"))
    change = F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))
    return after.join(old, ["way", "host"], "left").agg(F.max(F.try_divide(change, F.col("score")))).first()[0] or 0.0


def _to_one(scores: DataFrame) -> DataFrame:
    """Scale each way's scores to a sum of 1; there are two ways at most."""
    sums = scores.groupBy("way").agg(F.sum("score").alias("sum"))
    return scores.join(F.broadcast(sums), "way").select("way", "host", (F.col("score") / F.col("sum")).alias("score"))


def judge_pages(pages: DataFrame, rules: dict[str, str], max_distrust: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` for every page.

    ``rules`` map a host and path to ``allow`` or ``block``. Pages no rule
    fits are blocked if their host's distrust makes up more than
    ``max_distrust`` of its trust and distrust together; hosts that neither
    reaches are allowed. A null or malformed url has an empty host and path.
    """
    named = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    named = named.withColumn("rule", rule).withColumn("ruling", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    judged = named.drop("html")
    seeds = judged.where("ruling IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("ruling") == "allow").alias("allowed"), F.count_if(F.col("ruling") == "block").alias("blocked")
    )
    scores = spread_trust(host_links(named), seeds)
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    scores = scores.select("host", share.alias("distrust"))
    by_trust = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", by_trust).alias("verdict"), "distrust"
    )
