"""Corpus operators against brute-force versions, round trips and held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination, domain_scores, html_text, license_scan, near_duplicates, quality_classifier, quality_rules,
    queries, subword_codec, toxicity, url_filter,
)
from ledgerlens.llm.common import words_of

from .conftest import prose


@pytest.fixture(scope="module")
def pieces():
    return subword_codec.load_pieces()


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_match_brute_force(spark, block_bytes):
    items = [(i, prose(100 + i, 5 + 9 * i)) for i in range(6)] + [(9, None), (10, ""), (None, prose(3, 14))]
    texts = [prose(i, 40) for i in range(5)] + [None, "", items[4][1] + " " + prose(1, 200), items[0][1].upper()]
    texts += ["é " + " ".join(items[5][1].split()[3:20]) + "! end", prose(3, 14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    found, name = decontamination.find_passages(docs, bench, block_bytes=block_bytes)
    for row in found.collect():
        words, hit, ids = words_of(row.text), set(), set()
        for item, text in items:
            w = words_of(text)
            n = min(13, len(w))
            runs = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    ids |= {str(item)} if item is not None else set()
        got = row[name]
        assert got.n_words == len(words)
        assert {k for h in got.hits for k in range(h.first, h["last"] + 1)} == hit
        assert list(got["items"]) == sorted(ids)
        for h in got.hits:
            assert words_of(row.text[h.start : h.end]) == words[h.first : h["last"] + 1]


def test_quality_and_toxicity_on_held_out_documents(spark):
    for query, label, least in ((queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.93)):
        data_dir = f"{data_root()}/sf0.01"
        labels = spark.read.parquet(f"{data_dir}/labels.parquet")
        rows = query(spark, data_dir).where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
        assert len(rows) > 40 and all(0 <= r.score <= 1 for r in rows)
        assert np.mean([r.predicted == r[label] for r in rows]) >= least


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a a a a", "x\nx\n \n \nx y", "#| <b> $5\x0b&"] + [
        "".join(rng.choices(["a", "b", "c", " ", " ", "\n", "#", "é"], k=rng.randint(1, 90))) for _ in range(60)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in docs.select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
        )
        assert tuple(r.m) == expected, repr(text)


def test_hosts_of_failing_documents_are_rejected(spark):
    rows = [("bad", i < 97) for i in range(100)] + [(f"h{k}", i < 2) for k in range(9) for i in range(40)] + [(None, True)]
    verdicts = {r.host: r.rejected for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert verdicts.pop("bad") and len(verdicts) == 9 and not any(verdicts.values())


def test_small_hosts_are_judged_by_the_general_rate(spark):
    rng = random.Random(5)
    rows = [(f"small{k}", rng.random() < 0.3) for k in range(400) for _ in range(3)]
    verdicts = quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()
    # All hosts fail at the same true rate, so three failures of three are chance.
    assert any(r.failures == r.documents for r in verdicts)
    assert all(r.failure_rate < 0.6 and not r.rejected for r in verdicts)


def test_stored_measures_give_the_same_verdicts(spark, odd_docs):
    whole, name = quality_rules.judge(odd_docs)
    measured = odd_docs.select("doc_id", "source", quality_rules.measures(F.col("text")).alias("m"))
    stored = quality_rules.judge_measured(measured, "m")
    expected = sorted((str(r.doc_id), str(r[name])) for r in whole.collect())
    assert sorted((str(r.doc_id), str(r.m)) for r in stored.collect()) == expected


def test_near_duplicates_match_exact_similarity(spark):
    rng = random.Random(2)
    texts = [prose(i, 120) for i in range(40)]
    for i in range(160):
        words = texts[i % 12].split()
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
        texts.append(" ".join(words))
    texts += texts[:30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, name = near_duplicates.classes(docs)
    got = {r.doc_id: r[name].class_id for r in found.collect()}
    sets = [near_duplicates.shingles(t) for t in texts]
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.similarity(sets[a], sets[b]) >= 0.8 and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
    assert got == dict(enumerate(groups))
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_every_link_of_a_large_group_is_counted(spark):
    rng = random.Random(4)
    texts = []
    for i in range(700):
        words = prose(1, 150).split()
        for _ in range(1 if i % 4 else 4):
            words[rng.randrange(len(words))] = f"changed{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, name = near_duplicates.classes(docs)
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert max(expected.values()) > near_duplicates.BLOCK_TEXTS
    assert {r.doc_id: r[name].n_links for r in found.collect()} == expected


def test_pieces_decode_to_the_text_and_vary(pieces):
    texts = [prose(1, 300), "  a  b\n\tc ", "▁", "a▁▁b", "漢字🙂\x00é", "x" * 3000, "word, (word) 12.5%\r\n", " "]
    table = subword_codec.decoder(pieces)
    encoder, other = subword_codec.Encoder(pieces), subword_codec.Encoder(pieces, seed=18)
    for text in texts:
        assert subword_codec.decode(encoder.encode(text).tolist(), table) == text
    assert encoder.encode(texts[0]).tolist() == subword_codec.Encoder(pieces).encode(texts[0]).tolist()
    assert encoder.encode(texts[0]).tolist() != other.encode(texts[0]).tolist()
    assert not len(encoder.encode(None)) and not len(encoder.encode(""))
    word = "abcabcdefgh" * 20
    assert subword_codec.segment(word, pieces, 0.2, 5) == subword_codec._segment_long(word, pieces, 0.2, 5)


def test_every_occurrence_draws_its_own_dropout(pieces):
    n, word = 4000, " window"
    table = subword_codec.decoder(pieces)
    found = [table[i] for i in subword_codec.Encoder(pieces).encode((word * n)[1:]).tolist()]
    ways = Counter("".join("|" + p.decode() for p in found).split("| ")[1:])
    whole, candidates = subword_codec._merged("▁window", pieces, iter(()))
    plain = "|".join(table[i].decode() for i in whole)[1:]
    assert sum(ways.values()) == n and len(ways) > 2
    assert ways[plain] / n > 0.9**candidates - 0.04


def test_encoded_documents_are_restored(spark):
    rows = queries.document_pieces(spark, f"{data_root()}/sf0.001")
    assert rows.count() and rows.where("restored is distinct from true").count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.example.com/fr/1": ("a.example.com", "/fr/1", "com/", "allow"),
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://b.example.com/en/": ("b.example.com", "/en/", "example.com/en/", "block"),
        "https://x.net/es/4#top": ("x.net", "/es/4", "net/es/", "block"),
        "https://cheap-pills.example.org/en/1": ("cheap-pills.example.org", "/en/1", None, "block"),
        "https://www.library.example.org/en/books": ("www.library.example.org", "/en/books", None, "allow"),
        "http://a.com": ("a.com", "", None, None), "no address": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    found, name = url_filter.filter_urls(pages)
    for r in found.collect():
        host, path, rule, verdict = cases[r.url]
        assert (r[name].host, r[name].path, r[name].rule) == (host, path, rule)
        assert r[name].verdict == verdict if verdict else r[name].verdict in ("allow", "block")


def test_learned_verdicts_of_new_addresses(spark):
    # Addresses made up for the test; the ordinary ones have no word of the training table.
    spam = ["www.online-casino-bonus.example/en/1", "cheap-meds-shop.example/buy", "best-poker-slots.example/x",
            "free-porn-videos.example/1", "payday-loans-now.example/apply", "m.buy-viagra.example/de",
            "blog.xxx-adult.example/9", "www.torrent-keygen.example/"]
    names = ("carpentry orchard violin chess pottery telescope bicycle glacier monastery lighthouse vineyard "
             "orchestra marathon ceramics beekeeping archery calligraphy meteor canal windmill").split()
    urls = [(f"https://{a}", True) for a in spam]
    urls += [(f"http://{a}{n}.example/{p}", False) for n in names for a, p in (("www.", "en/7"), ("", ""), ("blog.", "de/x"))]
    found, name = url_filter.filter_urls(spark.createDataFrame([*urls, (None, False)], "url string, spam boolean"))
    wrong = [r.url for r in found.collect() if (r[name].verdict == "block") != r.spam]
    assert not wrong


def test_main_text_of_pages(spark):
    menu = "<div>Home and news and sport and weather and travel and more</div>"
    pages = [
        (1, "<nav>menu</nav><article><h1>T &amp; U</h1><p>a <b>b</b>\n c<p>d</article><footer>f</footer>"),
        (2, None), (3, ""), (4, "<script>var a='<p>x</p>'</script><!-- <p>y</p> -->"),
        (5, f"{menu}<p>Only here.</p>"), (6, f"{menu}<p>Another text.</p>"), (7, "plain < text"),
        (8, "<a " + '"' * 3000 + "<p>x"),
    ]
    docs = spark.createDataFrame(pages, "id int, html string").withColumn("host", F.lit("h"))
    found, name = html_text.extract_text(docs, "host")
    texts = {r.id: r[name] for r in found.collect()}
    assert texts[1] == "T & U\na b c\nd"
    assert texts[2] == texts[3] == texts[4] == ""
    assert (texts[5], texts[6], texts[7]) == ("Only here.", "Another text.", "plain < text")


def test_a_menu_is_known_from_pages_that_mark_it(spark):
    items = "home news sport weather travel food music film books".split()
    article = "An article of ten words that a second page prints again."
    pages = [
        (1, f"<nav><ul>{''.join(f'<li>{i}' for i in items)}</ul></nav><article>{article}</article>"),
        (2, f"<div>{' '.join(items)}</div><p>{article}</p>"),
    ]
    docs = spark.createDataFrame(pages, "id int, html string").withColumn("host", F.lit("h"))
    found, name = html_text.extract_text(docs, "host")
    assert {r.id: r[name] for r in found.collect()} == {1: article, 2: article}


def test_domain_scores_prefer_the_target(spark, odd_docs, no_docs):
    target = spark.createDataFrame([(prose(i, 50),) for i in range(20)], "text string")
    docs = [(i, prose(50 + i, 60)) for i in range(10)] + [(10 + i, " ".join(f"q{i}{k % 7}" for k in range(60))) for i in range(10)]
    rows = domain_scores.domain_scores(spark.createDataFrame(docs, "doc_id long, text string"), target, frequent=50).collect()
    found = {r.doc_id: r.difference for r in rows}
    assert len(found) == 20 and max(found[i] for i in range(10)) < min(found[i] for i in range(10, 20))
    odd = domain_scores.domain_scores(odd_docs, target).collect()
    assert len(odd) == 11 and all(r.difference == 0 for r in odd if not r.n_words)
    assert domain_scores.domain_scores(no_docs, target).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [
        ("p/LICENSE", "Licensed under the Apache License, Version 2.0."), ("p/a/b/x.py", "code"), ("p/a/LICENSE.txt", "nothing"),
        ("p/q/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("p/q/r/y.py", None),
        ("p/q/z.py", "text\nReleased under the MIT License.\ntext"), ("other/x.py", "all licensed drivers may apply"), (None, "x"),
    ]
    found = {r.path: (r.licence, r.inherited_from) for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["p/a/b/x.py"] == ("Apache-2.0", "p") and found["p/q/r/y.py"] == ("GPL-3.0", "p/q")
    assert found["p/q/z.py"] == ("MIT", None) and found["other/x.py"] == (None, None) and len(found) == 7


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (9, 0), (None, 1), (5, None)], "doc_id long, label int")
    bench = spark.createDataFrame([(1, prose(4, 20))], "item_id long, text string")
    columns, pieces = odd_docs.columns, subword_codec.share_pieces(spark)
    steps = {
        "toxicity": lambda d: toxicity.drop_toxic(d, labels), "rules": quality_rules.drop_failed,
        "duplicates": near_duplicates.keep_one_of_each, "passages": lambda d: decontamination.drop_contaminated(d, bench),
    }
    for name, step in steps.items():
        out = step(odd_docs)
        assert out.columns == columns, name
        assert all(r.passages == "mine" for r in out.collect()), name
        assert step(no_docs).count() == 0, name
    # Null texts and equal texts: one row each stays for ids 1, 2, 3, 4, 6, 7, 8, 9 and two rows without an id.
    assert steps["duplicates"](odd_docs).count() == 10
    assert odd_docs.select(quality_classifier.document_statistics("text").alias("s")).where("size(s) = 11").count() == 12
    ids = odd_docs.select("text", subword_codec.encoded("text", pieces).alias("ids"))
    back = ids.select("text", subword_codec.decoded("ids", pieces).alias("again"))
    assert back.where("coalesce(text, '') != again").count() == 0
