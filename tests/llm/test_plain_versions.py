"""Operators against plain versions of what they compute, on whole small tables and made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from munitab.llm import leaks, licenses, minhash, urls, vectors


def components(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_vector_groups(rows):
    """{vec_id: (n_links, component_id)} from every pair of equal label."""
    usable = {}
    for i, vector, label in rows:
        raw = np.array([math.nan if x is None else x for x in vector or [math.nan]], np.float64)
        if label is not None and np.isfinite(raw).all() and raw.any():
            usable[i] = (label, raw / np.linalg.norm(raw))
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][0] == usable[b][0]
             and len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] >= vectors.MIN_COSINE]
    degree = Counter(i for link in links for i in link)
    ids = {r[0] for r in rows}
    root = components(ids, links)
    return {i: (degree[i], root[i]) for i in ids}


def made_up_vectors():
    """Clusters around random centres, with copies, in two labels."""
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(25, 16)):
        near = [centre + rng.normal(scale=s, size=16) for s in (0.1, 0.2, 0.25, 0.3)]
        rows += [(v.tolist(), label) for v in [*near, near[0], near[0], near[1]] for label in ("a", "b")]
    random.Random(1).shuffle(rows)
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def test_vector_groups(spark):
    rows = made_up_vectors()
    rows.append(rows[5])  # a repeated row counts once
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert got == plain_vector_groups(rows)
    assert len({n for n, _ in got.values()}) > 3


def test_many_equal_vectors_are_linked_without_comparing_them(spark):
    frame = spark.range(50_000).selectExpr("id as vec_id", "array(1D, 2D, if(id = 7, 2.1D, 2D)) as embedding", "1 as label")
    found = vectors.near_vectors(frame).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(49_999, 0, 50_000)]


def plain_document_groups(rows):
    """{doc_id: (n_shingles, component_id)} from every pair of documents."""
    sets = {}
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and min(len(sets[a]), len(sets[b])) * 100 >= 75 * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(sets, links)
    return {i: (len(sets[i]), root[i]) for i in sets}


def groups_of(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame).collect()}


def test_document_groups_of_a_whole_table(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    want = plain_document_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert groups_of(docs) == want


def test_document_groups_of_chains_and_copies(spark):
    rng, texts = random.Random(3), [None, "", " ", "one two", "One\ttwo"]
    for _ in range(12):
        text = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(80)]
        for _ in range(8):  # each text is changed a little more
            texts += [" ".join(text)] * rng.randint(1, 4)
            text[rng.randrange(80)] = "new"
    rows = list(enumerate(texts))
    assert groups_of(spark.createDataFrame(rows, "doc_id bigint, text string")) == plain_document_groups(rows)


def test_one_document_with_very_many_copies(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, null, 'a b c d e f') as text")
    rows = minhash.near_duplicates(docs).groupBy("n_shingles", "kept").count().collect()
    assert sorted(map(tuple, rows)) == [(0, True, 10_000), (2, False, 19_999), (2, True, 1)]


def plain_leaks(docs, items):
    """Pairs of document and item: 12 equal words within 16 in line, or a short item as a whole."""
    found = set()
    for d, text in docs:
        own = re.findall(r"[^\W_]+", (text or "").lower())
        for i, passage in items:
            item = re.findall(r"[^\W_]+", (passage or "").lower())
            needed = min(len(item), leaks.MATCHED)
            for shift in range(-len(item), len(own)) if needed >= leaks.SHORTEST else ():
                first, last = max(0, -shift), min(len(item), len(own) - shift)
                equal = [item[k] == own[k + shift] for k in range(first, last)]
                wide = min(leaks.WINDOW, len(equal))
                if len(equal) >= needed and max(sum(equal[k:k + wide]) for k in range(len(equal) - wide + 1)) >= needed:
                    found.add((d, i))
                    break
    return found


def test_leaks_of_long_and_short_items(spark):
    rng = random.Random(8)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    items = [(n, " ".join(words(n))) for n in (1, 4, 5, 8, 9, 11, 12, 15, 16, 30)] + [(99, None)]
    docs = [(0, None), (1, "")]
    for _, passage in items[:-1]:
        for changes in (0, 0, 1, 3, 5):
            part = passage.split()
            for k in rng.sample(range(len(part)), min(changes, len(part))):
                part[k] = "changed"
            docs.append((len(docs), " ".join([*words(rng.randint(0, 9)), *part, *words(rng.randint(0, 9))])))
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(items, "item_id bigint, text string")).collect()
    want = plain_leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in found} == want and {5, 8, 9, 11, 12, 30} <= {i for _, i in want}


def plain_url_scores(labelled):
    """{url: score} for (url, accepted or None, trains)."""
    before = urls.ORDER - 1
    counts = {True: Counter(), False: Counter()}

    def sequences(url):
        padded = "\x02" * before + url
        return [padded[k:k + urls.ORDER] for k in range(len(url))]

    for url, accepted, trains in labelled:
        if trains and accepted is not None:
            for s in sequences(url):
                for n in range(urls.ORDER):
                    counts[accepted][s[before - n:]] += 1
                    counts[accepted]["context", s[before - n:-1]] += 1

    def chance(side, s):
        p = urls.UNSEEN
        for n in range(urls.ORDER):
            p = (counts[side][s[before - n:]] + urls.PRIOR * p) / (counts[side]["context", s[before - n:-1]] + urls.PRIOR)
        return p

    return {url: np.mean([math.log(chance(True, s) / chance(False, s)) for s in sequences(url)])
            for url, _, _ in labelled if url}


def test_url_scores_follow_the_character_models(spark):
    # Made-up addresses: the two kinds differ in their digits only.
    rows = [(f"http://a.org/{d}{n:03}{d}", d == 1) for d in (1, 7) for n in range(0, 200, 3)]
    rows += [("http://a.org/11001", None), ("http://a.org/77007", None), ("é?x=%20", None)]
    scored = urls.score_urls(spark.createDataFrame(rows, "url string, accepted boolean")).collect()
    want = plain_url_scores([(r.url, r.accepted, not r.held_out) for r in scored])
    assert {r.url: r.score for r in scored} == pytest.approx(want)
    assert want["http://a.org/11001"] > 0.1 > -0.1 > want["http://a.org/77007"]


def test_url_models_decide_where_no_rule_fits(spark):
    good = [f"http://good.com/library/book/{n}" for n in range(60)]
    bad = [f"http://bad.net/es/casino/bonus/{n}" for n in range(60)]
    open_ones = {"http://x.org/library/book/5": "allow", "http://x.org/casino/bonus/5": "block"}
    pages = spark.createDataFrame(list(enumerate([*good, *bad, *open_ones])), "page_id bigint, url string")
    rows = urls.judge_urls(pages, urls.EXAMPLE_RULES).where("page_id >= 120").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [(None, v) for v in open_ones.values()]


def test_licence_phrases_of_a_whole_table(spark, tiny):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in licenses.document_licenses(spark, tiny).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(k, label) for k in range(len(words)) for phrase, label in phrases.items()
                if tuple(words[k:k + len(phrase)]) == phrase]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(hits), hits[0][0] if hits else None, hits[-1][0] if hits else None,
            ",".join(sorted({label for _, label in hits})))
