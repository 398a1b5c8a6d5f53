"""License scans and URL verdicts against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from detectframe.llm.licenses import MARKS, NOTICES, PHRASES, document_licenses, scan_licenses
from detectframe.llm.urls import RULES, judge_urls, page_verdicts


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text):
    words = words_of(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split()]
    labels, share = {x for _, x in places}, 0.0
    for label, notice in NOTICES.items():
        want, span = set(words_of(notice)), math.ceil(len(words_of(notice)) / 0.8 - 1e-9)
        name, versions, barred = MARKS.get(label, ("", "", ""))
        for i, j in ((i, i + n) for i in range(len(words)) for n in range(1, span + 1)):
            held = set(words[i: j])
            marked = f" {name} ".replace("  ", "") in f" {' '.join(words[i: j])} " and (not versions or held & set(versions.split()))
            if marked and not held & set(barred.split()) and len(held & want) >= math.ceil(0.8 * len(want) - 1e-9):
                labels.add(label)
                share = max(share, len(held & want) / len(want))
    base = sorted({x for _, x in places})
    return (len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(base), ",".join(sorted(labels)), 1.0 if places else share)


def rows_of(df):
    return Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in df.collect())


def test_licenses_match_brute_force(spark):
    """Made-up texts with whole, cut, shuffled and upper-case notices."""
    rng = random.Random(6)
    texts = [None, "", "MIT-License MIT\nlicense", "mit licenses", "émit license", "cc by cc BY", "the GNU general  public/license!", "mit license " * 400]
    for _ in range(150):
        lines = []
        for _ in range(rng.randrange(5)):
            words = rng.choice([*NOTICES.values(), *PHRASES]).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["é", "of", "the", "license", "x1"])
            if rng.random() < 0.3:
                rng.shuffle(words)
            lines.append(rng.choice([" ", ", "]).join(words))
        texts.append("\n".join(lines))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, texts[2], "x", 1), (None, "mit license", "y", 2), (3, "cc by", "z", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string, need int")
    assert rows_of(scan_licenses(df)) == Counter((r[0], *expected(r[1])) for r in rows)
    assert scan_licenses(df.limit(0)).count() == 0


def test_wrapped_notices(spark):
    """Notices wrapped over lines as they are published, also far inside a text and behind comment signs."""
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:")
    mpl = ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed "
           "with this\n# file, You can obtain one at")
    texts = [(f"{label} {n}", "word " * n + text) for label, text in (("bsd", bsd), ("mpl-2.0", mpl)) for n in (0, 1, 22, 23, 40, 45, 46, 1000)]
    got = scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(got) == len(texts) and all((r.labels, r.score) == (r.doc_id.split()[0], 1.0) for r in got)


def test_similar_notices_are_told_apart(spark):
    cases = {
        "Licensed under CC BY 4.0.": "cc-by,cc-by-4.0", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0", "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by", "Licensed under CC BY 3.0.": "cc-by", "Acme SA. Licensed under CC BY 4.0. NC": "cc-by,cc-by-4.0",
        "Licensed under CC BY v4.0": "cc-by,cc-by-4.0", "Licensed under CC BY-NC version 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.": "cc-by,cc-by-4.0,cc-by-sa-4.0",
        "Released under the Apache License.": "apache", "Released under the MIT License.": "mit,mit-notice",
        "Released in May under pressure, the film lost its license.": "", "Released in May. " + "At sea. " * 9 + "At MIT, " + "at sea, " * 9 + "under the license": "",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU Lesser General Public License, version 3": "",
    }
    got = scan_licenses(spark.createDataFrame([*cases.items()], "text string, doc_id string").select("text", F.col("text").alias("doc_id"))).collect()
    assert {r.doc_id: r.labels for r in got} == cases


def test_stored_documents_licenses(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    got = rows_of(document_licenses(spark, sf0001))
    assert got == Counter((r.doc_id, *expected(r.text)) for r in docs) and any(r[2] for r in got)


def split_url(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")


def rule_of(host, path):
    fits = [(r, v) for r, v in RULES if (host == r[: r.index("/")] or host.endswith("." + r[: r.index("/")])) and path.startswith(r[r.index("/"):])]
    return max(fits, key=lambda x: len(x[0]), default=(None, None))


def check_urls(got, urls):
    assert len(got) == len(urls)
    for r in got:
        host, path = split_url(urls[r.page_id])
        rule, verdict = rule_of(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.COM", "x://example.com/en/1", "x://www.example.com/en/", "x://a.www.example.com/en/?q",
            "x://notexample.com/en/", "x://example.com/en", "x://b.net/fr/#a", "x://b.net?x=/fr/", "x://net/es/", "a://b://c.com/", "x://é.net/de/\n?"]
    df = spark.createDataFrame([(i, u, "p", "r") for i, u in enumerate(urls)], "page_id long, url string, parts string, rule string")
    check_urls(judge_urls(df).collect(), dict(enumerate(urls)))
    assert judge_urls(df.limit(0)).count() == 0


def test_mined_rules_carry_over(spark):
    """Made-up pages: pages under ``ads`` are blocked by rule for their language, so ``ads`` elsewhere is blocked by a mined one.

    The language itself is what the rule tests under .net, and says nothing about other hosts.
    """
    rows = [(i, f"http://h{i}.example.{('net', 'com')[i % 2]}/{('fr/ads', 'it/news')[i % 2]}/{i}") for i in range(200)]
    rows += [(900, "http://q.example.org/xx/ads/7"), (901, "http://q.example.org/it/7"), (902, "http://q.example.org/xx/7"), (903, "http://q.example.org/fr/7")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[900].verdict, got[900].rule) == ("block", None) and got[900].confidence >= 0.8
    assert got[901].verdict == "allow" and got[0].verdict == "block"
    assert (got[903].verdict, got[903].confidence) == ("allow", None)


def test_common_verdict_makes_no_rule(spark):
    """Made-up pages: nine in ten are blocked, with a query name or without, so the name says nothing."""
    rows = [(i, f"http://a.example.com/{'de' if i % 10 == 0 else 'en'}/{i}{'?ref=x' if i // 10 % 2 else ''}") for i in range(200)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame([*rows, (900, "http://b.example.org/en/7?ref=x")], "page_id long, url string")).collect()}
    assert (got[900].verdict, got[900].confidence) == ("allow", None)


def test_stored_pages(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_verdicts(spark, sf001).collect()
    check_urls(got, urls)
