"""Learnt models and packing against plain recomputations, one text at a time."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from munitab.llm import languages, packing, toxicity
from munitab.llm.tokens import tokenizer_file

SENTENCES = {
    "en": "the weather is fine today and we walk through the old town with our friends",
    "de": "das Wetter ist heute schön und wir gehen mit unseren Freunden durch die alte Stadt",
    "nl": "het weer is mooi vandaag en we lopen met onze vrienden door de oude stad",
    "fr": "il fait beau aujourd'hui et nous marchons dans la vieille ville avec nos amis",
}


def plain_profile(text):
    """{class of a character triple: dampened share}."""
    padded, counts = f"  {text} ".lower(), Counter()
    for three in zip(padded, padded[1:], padded[2:]):
        mixed = sum(ord(c) * int(m) for c, m in zip(three, languages._TRIPLES)) % 2 ** 32
        counts[(mixed ^ mixed >> 15) % languages.CLASSES] += 1
    return {k: math.sqrt(n / len(padded[2:])) for k, n in counts.items()}


def plain_language(model, text):
    """(language, score): the likeliest family, then a vote of its pairs."""
    profile = plain_profile(text)

    def side(weights, shift):
        return sum(weights[k] * x for k, x in profile.items()) + shift

    raw = [math.exp(side(w, b)) for w, b in zip(*model.family)]
    family = max(range(len(raw)), key=raw.__getitem__)
    names, support = model.members[model.families[family]], Counter()
    for a, b in combinations(names, 2):
        for_b = 1 / (1 + math.exp(-4 * side(*model.pairs[a, b])))
        support[a] += 1 - for_b
        support[b] += for_b
    best = max(names, key=lambda n: support[n])
    return best, raw[family] / sum(raw) * (support[best] / (len(names) - 1) if len(names) > 1 else 1)


def test_languages_follow_the_learnt_weights(spark):
    rng, rows = random.Random(2), []
    for lang, sentence in SENTENCES.items():
        rows += [(lang, " ".join(rng.sample(sentence.split(), 8))) for _ in range(40)]
    model = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [*SENTENCES.values(), *(" ".join(s.split()[:2]) for s in SENTENCES.values()), "Ω", "the Stadt amis"]
    found = languages.identify_languages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model).orderBy("doc_id").collect()
    want = [plain_language(model, t) for t in texts]
    assert [r.lang_pred for r in found] == [lang for lang, _ in want]
    assert [r.score for r in found] == pytest.approx([score for _, score in want], rel=1e-4)
    assert [r.lang_pred for r in found[:len(SENTENCES)]] == list(SENTENCES)


def marks_of(text):
    words = set(re.findall(r"[^\W\d_]+", (text or "").lower()))
    return {w: [w, *(w[:n] + "*" for n in toxicity.STARTS if len(w) > n)] for w in words}


def plain_evidence(rows):
    """{word or start: lower confidence bound of its share of toxic texts}, where high enough."""
    bad, seen = Counter(), Counter()
    for _, text, toxic in rows:
        marks = {m for own in marks_of(text).values() for m in own}
        seen.update(marks)
        bad.update(marks if toxic else ())
    z, out = toxicity.CAUTION, {}
    for mark, n in seen.items():
        p = bad[mark] / n
        out[mark] = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    least = max(2 * sum(t for *_, t in rows) / len(rows), toxicity.MIN_SCORE)
    return {m: e for m, e in out.items() if e > least}


def test_toxicity_follows_the_learnt_words(spark):
    # Made-up words; the first ones stand mostly in texts labelled toxic.
    rng = random.Random(5)
    vocabulary = sorted({"".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 9))) for _ in range(300)})
    rows = []
    for i in range(300):
        toxic = int(i % 10 == 0)
        abuse = rng.sample(vocabulary[:6], 3) if toxic or rng.random() < 0.02 else []
        rows.append((i, " ".join(rng.sample(vocabulary[6:], 25) + abuse), toxic))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    counts = toxicity.character_counts(labelled)
    evidence = toxicity.learn_toxicity(labelled, counts)
    assert evidence == pytest.approx(plain_evidence(rows)) and evidence
    odd = [(1000, None, 0), (1001, "", 0), (1002, " ".join(vocabulary), 0)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(rows + odd, labelled.schema), counts, evidence).collect()}
    assert scores == pytest.approx({
        i: 1 - math.prod(1 - max(evidence.get(m, 0.0) for m in own) for own in marks_of(text).values())
        for i, text, _ in rows + odd})
    assert scores[1000] == scores[1001] == 0 < scores[1002]


def test_packing_of_a_whole_table(spark, tiny):
    size, tokenizer = 1024, Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want, total = {}, 0
    for row in spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[row.doc_id, piece] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    rows = packing.packed_documents(spark, tiny).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= size and len(ends) <= -(-total // size) + 1
