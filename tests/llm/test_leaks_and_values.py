"""Benchmark leaks, pseudonyms, link trust and language against direct computation."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ironyml.llm import contamination, language, pseudonyms, trust
from ironyml.sources.tables import read_table

from ..conftest import data_dir
from .conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_leaks_equal_search_for_every_window(spark, docs, texts, no_docs, monkeypatch):
    passage = prose(2, 60).split()
    items = [("b", " ".join(passage[5:30])), ("a", "-".join(passage[20:31]).upper()), ("c", "One!"), ("d", "two, words"), ("e", None), ("f", " ")]
    items += [("g", prose(99, 12)), ("a", "x x x"), (None, " ".join(passage[40:52])), ("h", "É"), ("i", "é")]
    table = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(contamination, "BROADCAST_SHINGLES", 15)  # several scans
    found = {r["doc_id"]: r for r in contamination.contaminated_documents(docs, table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, held = plain(text), set(), set()
        for item, content in items:
            wanted = plain(content)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit |= {k + j for k in places for j in range(size)}
            held |= {item} if places and item else set()
        row = found[7 * i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held)), text
        assert row["contaminated"] == bool(hit)
    assert contamination.contaminated_documents(no_docs, table).count() == 0
    assert not contamination.contaminated_documents(docs, table.where("false")).where("contaminated").count()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Values made up for this test.
    card, date, phone, mail, address = "4041894974608795", "1987-02-28", "+1 (988) 555-2485", "ann.b42@mail8.example.com", "70.123.182.155"
    rows = [(1, f"{card}, born {date}; call {phone}!"), (2, f"{mail} {address} {card[:4]} {card}"), (3, None), (4, ""), (5, "only 12 words, v1.2.3.4.5 2021-02-30 4041894974608796")]
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n_pseudonyms", F.lit("x"))
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(table, "secret").collect()}
    first = re.fullmatch(r"(\d{16}), born ((?:19|20)\d\d-\d\d-\d\d); call (\+1 \(\d{3}\) \d{3}-\d{4})!", out[1]["text"])
    assert first and luhn(first[1]) and first[1] != card and first[2] != date and first[3] != phone
    second = out[2]["text"].split(" ")
    assert second[3] == first[1] and second[2] == card[:4]
    assert second[0].endswith("@mail8.example.com") and len(second[0]) == len(mail) and second[0] != mail
    assert all(0 <= int(part) < 256 for part in second[1].split(".")) and second[1] != address
    assert [out[i]["text"] for i in (3, 4, 5)] == [rows[i - 1][1] for i in (3, 4, 5)]
    assert [out[i]["n_pseudonyms"] for i in range(1, 6)] == [3, 3, 0, 0, 0]


def test_cards_beside_other_numbers_are_replaced(spark):
    # A card number for trials, and neighbours made up for this test.
    card = "4111 1111 1111 1111"
    around = ["{}", "{} 123", "{} 12/27", "7 {}", "12345 {} 123", "{} 12.50", "{} 12/03/2027", "{} 988-555-2485", "2027-03-12 {}", "{} {}"]
    table = spark.createDataFrame([(i, a.replace("{}", card)) for i, a in enumerate(around)], "doc_id int, text string")
    out = [r for r in pseudonyms.pseudonymise(table, "secret").orderBy("doc_id").collect()]
    moved = out[0]["text"]
    assert moved != card and luhn(moved.replace(" ", ""))
    for row, a in zip(out[:6], around):
        assert (row["text"], row["n_pseudonyms"]) == (a.replace("{}", moved), 1)
    for row, a in zip(out[6:], around[6:]):
        assert row["n_pseudonyms"] == 2 and moved in row["text"] and card not in row["text"]
        assert a == "{} {}" or a.replace("{}", "").strip() not in row["text"]


def test_very_long_runs_in_a_text_are_read(spark):
    # Texts made up for this test: runs of 20,000 characters, as in dumps of numbers or names.
    card = "4111 1111 1111 1111"
    texts = ["1" * 20_000, "a@b" + ".c" * 10_000, "a" * 20_000 + "@example.com", f"{card} " * 500, f"{'12 ' * 5_000}; {card}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = pseudonyms.pseudonymise(table, "secret").orderBy("doc_id").collect()
    assert [r["n_pseudonyms"] for r in out] == [0, 1, 1, 500, 1]
    assert [len(r["text"]) for r in out] == [len(t) for t in texts]
    assert out[0]["text"] == texts[0] and not any(card in r["text"] for r in out)


def test_pipeline_keeps_documents_with_very_long_numbers(spark):
    # Made up for this test: a dump of digits, and a mail address.
    table = spark.createDataFrame([(1, "7" * 30_000, "x"), (2, "write to ann@example.com", "y")], "doc_id int, text string, source string")
    out = {r["doc_id"]: r for r in corpus_pipeline.replace_personal_values(spark, table, "").collect()}
    assert (out[1]["text"], out[1]["source"]) == ("7" * 30_000, "x")
    assert out[2]["text"].endswith("@example.com") and "ann@" not in out[2]["text"]


def test_permutation_is_one_to_one(spark):
    moved = pseudonyms.permute(F.col("id"), F.lit(17), F.lit(29), "k")
    assert sorted(r[0] for r in spark.range(17 * 29).select(moved).collect()) == list(range(17 * 29))


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = '<a class="x" href="{}">there</a> <A HREF=/local>here</A>'
    pages = [
        (1, "https://good.org/", link.format("http://friend.net/a?b")),
        (2, "http://Friend.net/x", link.format("//second.net")),
        (3, "http://second.net", None),
        (4, "http://bad.com/de/1", ""),
        (5, "http://feeder.net/", link.format("https://bad.com/de/1") * 3),
        (6, None, link.format("http://bad.com")),
        (7, "no address", None),
        (8, "http://alone.net", link.format("http://alone.net/own")),
    ]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    rules = {"org/": "allow", "com/de/": "block", "bad.com/": "allow"}
    rows = {r["page_id"]: r for r in trust.judge_pages(table, rules).collect()}
    assert [rows[i]["verdict"] for i in range(1, 9)] == ["allow", "allow", "allow", "allow", "allow", "allow", "allow", "allow"]
    rows = {r["page_id"]: r for r in trust.judge_pages(table, {"org/": "allow", "com/de/": "block"}).collect()}
    assert [rows[i]["verdict"] for i in range(1, 9)] == ["allow", "allow", "allow", "block", "block", "allow", "allow", "allow"]
    assert (rows[2]["host"], rows[2]["path"], rows[6]["host"], rows[7]["path"]) == ("friend.net", "/x", "", "")
    assert trust.judge_pages(table.where("false"), rules).count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">on</a>') for i in range(1, 22)]
    table = spark.createDataFrame([(0, "http://h0.net/", None), *pages], "page_id int, url string, html string")
    assert {r["verdict"] for r in trust.judge_pages(table, {"h0.net/": "block"}).collect()} == {"block"}


def test_trust_scores_equal_power_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("c", "d", 1)]
    seeds = spark.createDataFrame([("a", 3, 0), ("b", 1, 0), ("d", 0, 2)], "host string, allowed long, blocked long")
    links = spark.createDataFrame(edges, "source string, target string, n long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in trust.spread_trust(links, seeds, rounds=60).collect()}
    for way, start, graph in ((0, {"a": 0.75, "b": 0.25}, edges), (1, {"d": 1.0}, [(b, a, n) for a, b, n in edges])):
        score = dict(start)
        for _ in range(200):
            out = {h: sum(n for a, _, n in graph if a == h) for h in "abcd"}
            lost = sum(score.get(h, 0) for h in "abcd" if not out[h])
            moved = {h: sum(score.get(a, 0) * n / out[a] for a, b, n in graph if b == h) for h in "abcd"}
            score = {h: 0.15 * start.get(h, 0) + 0.85 * (moved[h] + lost * start.get(h, 0)) for h in "abcd"}
        assert {h: got[h][way] for h in score} == pytest.approx(score, abs=1e-3)


def test_forward_sums_all_segmentations():
    rows = {"▁": (0.1,), "a": (0.2,), "b": (0.3,), "ab": (0.05,), "▁a": (0.15,), "\0": (0.01,)}
    model = language.PieceModel(["xx"], rows)
    expected = 0.1 * 0.2 * 0.3 + 0.1 * 0.05 + 0.15 * 0.3
    assert model.log_probabilities(["▁ab"])[0, 0] == pytest.approx(math.log(expected))
    uses = {}
    for piece, share in model.expected("▁ab", 0):
        uses[piece] = uses.get(piece, 0) + share
    assert uses["▁a"] == pytest.approx(0.15 * 0.3 / expected)
    assert model.log_probabilities(["▁b", "▁" + "é" * 500])[1, 0] == pytest.approx(math.log(0.1) + 500 * math.log(0.01))


def test_languages_of_held_out_documents(spark, docs):
    table = read_table(spark, data_dir("sf0.01"), "documents")
    held_out = language.held_out(F.col("doc_id"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit_language_model(table.where(~held_out), path, sample=60)
    known = language.predict_language(table.where(held_out & F.col("text").rlike(r"\p{L}")), model)
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r["doc_id"]: r for r in language.predict_language(docs.withColumn("score", F.lit("x")), model).collect()}
    assert [odd[7 * i]["lang_pred"] for i in (0, 2, 3, 8)] == ["und"] * 4 and odd[0]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in odd.values())
