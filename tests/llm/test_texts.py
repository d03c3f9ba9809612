"""Text operators on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random

import pytest

from munitab.llm import chat, languages, leaks, licenses, minhash, packing, token_store, toxicity
from munitab.llm.tokens import ID_BYTES, WordEncoder, tokenizer_file

DOCS = "doc_id bigint, text string, source string, start string, length string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", "y") for i, t in enumerate(texts)], DOCS)


def words(seed, n=60):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_encoder_equals_whole_text_encoding(name, keeps_space):
    texts = ["", "a  b", "a \n\n b\n", " x", "x ", "a\x1cb", "é ́x", "don't 12345 | <|endoftext|>",
             "  x　y", "A\r\nB", "x\u0085y", "word " * 50,
             "Ärger, İstanbul's; ÀÉß!? \u212a \u212b foo' foo\u0301, 'tis it'' ǅ a=\u0338 b"]
    encoder = WordEncoder(tokenizer_file(name), keeps_space, max_words=5)
    for _ in range(2):
        for text, raw in zip(texts, encoder.encode(texts)):
            whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert raw == b"".join(i.to_bytes(ID_BYTES, "little") for i in whole), text


def test_near_duplicates_follow_links_and_odd_texts_stay_alone(spark):
    base = words(1)
    near = [*base[:30], "other", *base[31:]]          # similarity 51 / 61
    far = [*words(2, 30), *base[30:]]
    texts = [" ".join(base), None, " ".join(base).upper(), " ".join(near), " ".join(far), "", " \n",
             "two words", "Two\twords", "z " * 5000]
    rows = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == [0, 1, 0, 0, 4, 5, 6, 7, 7, 9]
    assert [rows[i].n_shingles for i in (0, 1, 5, 7, 9)] == [56, 0, 0, 1, 1]
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = [None, "", "a b c", *(" ".join(words(i, 40 * i)) for i in range(1, 12))]
    pieces = packing.token_pieces(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), 256)
    rows = packing.pack(pieces, 256).collect()
    sequences, docs = {}, {}
    for r in rows:
        assert len(r.ids) == r.length * ID_BYTES
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    for parts in docs.values():
        assert all(length == 256 for piece, _, length in parts if piece)
    total = sum(r.length for r in rows)
    assert len(docs) == len(texts) and len(sequences) <= -(-total // 256) + 1


def test_rows_with_null_or_repeated_ids_get_places_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c d e"), (1, "f g"), (1, "f g"), (2, "h")],
                                 "doc_id bigint, text string")
    rows = packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 16), 16).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "2", "None", "None"]
    taken = [(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)]
    assert len(set(taken)) == len(taken)


def test_bin_completion_finds_the_optimum_where_greedy_filling_does_not():
    plan = packing.complete_bins({6: 1, 5: 2, 4: 1, 3: 2, 2: 1}, 14)
    assert sum(copies for _, copies in plan) == 2


def test_bin_completion_looks_at_fillings_of_all_large_items():
    counts = {17: 1, 42: 1, 37: 2, 18: 1, 41: 1, 15: 1, 39: 1, 47: 1}
    plan = packing.complete_bins(counts, 100)
    assert sum(copies for _, copies in plan) == 3  # 293 in sequences of 100
    assert sorted(s for items, n in plan for s in items * n) == sorted(s for s in counts for _ in range(counts[s]))


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_return_every_document_in_order(spark, tmp_path, bits):
    texts = ["b a", None, "", " ".join(words(3, 3000)), "b a"]
    path = tokenizer_file("word_bpe_49k.json")
    token_store.write_token_files(documents(spark, texts), path, str(tmp_path / "new"), bits=bits)
    rows = token_store.read_token_files(spark, str(tmp_path / "new")).orderBy("doc_id").collect()
    encoder, start = WordEncoder(path, keeps_space=False), 0
    for row, raw in zip(rows, encoder.encode(texts), strict=True):
        assert (row.start, bytes(row.ids)) == (start, raw + (1).to_bytes(ID_BYTES, "little"))
        start += len(row.ids) // ID_BYTES


def test_chat_format_is_read_back_exactly(spark):
    # Made-up turns that look like the format's own marks.
    marked = "\\### assistant: </turn> ####\\"
    turns = [(1, 1, "assistant", marked), (1, 0, "user", marked), (1, 2, "assistant", "b"),
             (2, None, None, None), (2, 5, "a: ##", "</turn</turn>"), (2, 5, "a: ##", "</turn</turn>")]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(
        turns, "conv_id bigint, turn int, role string, text string")).collect()}
    order = {1: [("user", marked), ("assistant", marked), ("assistant", "b")],
             2: [("", ""), ("a: ##", "</turn</turn>"), ("a: ##", "</turn</turn>")]}
    for conv, expected in order.items():
        text = "".join(f"{role}\n{t}\n" for role, t in expected)
        trained = "".join(t for role, t in expected if role == "assistant")
        assert rows[conv].n_turns == 3
        assert rows[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert rows[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert rows[conv].loss_chars == len(trained)


def test_licence_phrases_and_expressions(spark):
    texts = ["CC-BY and cc by: all\nrights, reserved", None, "", "accc by all rights",
             "SPDX-License-Identifier: (MIT OR GPL-3.0) */"]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (8, 3, 0, 5, "cc-by,reserved")
    assert tuple(rows[1])[1:] == (0, 0, None, None, "", "", 0.0)
    assert rows[3].n_base == 0
    assert rows[4].labels == "gpl-3.0,mit,tag" and rows[4].score == pytest.approx(0.2)
    assert licenses.evaluate("mit or gpl and reserved")[0] == pytest.approx(0.2)
    assert licenses.evaluate("(mit or gpl) and reserved")[0] == 1.0
    assert licenses.evaluate("and )") is None


def test_leaks_survive_replaced_words(spark):
    item = words(5, 30)
    changed = [w if i % 8 else "changed" for i, w in enumerate(item)]
    texts = [" ".join(words(6)), None, " ".join(["x", *changed, "y"]), " ".join(item[:8]), ""]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")],
                                      "item_id bigint, text string")
    found = leaks.find_leaks(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_words) for r in found] == [(2, 9, 26)]


def test_leaks_are_found_wherever_four_of_sixteen_words_were_replaced(spark):
    item = words(5, leaks.WINDOW)
    placements = list(itertools.combinations(range(leaks.WINDOW), leaks.WINDOW - leaks.MATCHED))
    texts = [" ".join("changed" if i in gone else w for i, w in enumerate(item)) for gone in placements]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id bigint, text string")
    assert leaks.find_leaks(documents(spark, texts), benchmark).count() == len(placements) == 1820


def test_disguised_words_are_restored():
    counts = toxicity.np.zeros((toxicity.SIGNS,) * 3)
    for word in ["idiot"] * 50 + ["loser"] * 50:  # a made-up corpus of two words
        codes = toxicity._codes(f"  {word}  ")
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 1
    restorer = toxicity.Restorer(counts.ravel())
    for text in ("1d10t", "i d i o t", "i.d.i.o.t", "idiiiiot"):
        assert "idiot" in restorer.words(f"an {text} here"), text
    assert restorer.words(None) == set()


def test_only_confirmed_copies_leave_the_training_texts(spark):
    passage, base = words(1, 30), words(2)
    texts = [" ".join([*passage, *words(i, 20)]) for i in range(10, 40)]     # similarity 26 / 66
    texts += [" ".join(base), " ".join([*base[:30], "other", *base[31:]]), " ".join(base).upper()]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(99, " ".join(base), 0)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    kept = {r.doc_id for r in toxicity.without_copies(labelled).collect()}
    assert kept == {*range(31), 99}


def test_rare_abusive_words_are_learnt_beside_many_common_ones(spark):
    # Made-up words: 20,000 common ones with their starts, and one that only toxic texts have.
    rng = random.Random(7)
    common = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_000)]
    rows = [(i, " ".join(rng.sample(common, len(common))) + " grumblefoot" * (0 < i < 6), int(i < 6))
            for i in range(12)]
    rows += [(i, " ".join(words(i, 5)), 0) for i in range(12, 70)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    evidence = toxicity.learn_toxicity(labelled, toxicity.np.zeros(toxicity.SIGNS ** 3))
    assert set(evidence) == {"grumblefoot", "grum*", "grumb*", "grumbl*"}


def test_held_out_languages_and_toxicity(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = languages.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    clean = [r.predicted for r in scored if not r.toxic]
    assert sum(clean) <= 0.05 * len(clean)
    assert sum(r.predicted for r in scored if r.toxic) >= 0.6 * sum(r.toxic for r in scored)


def test_texts_without_letters_have_no_language(spark):
    model = languages.LanguageModel(["en"], {"en": ["en"]})
    rows = languages.identify_languages(documents(spark, [None, "", "12 !?", "word"]), model)
    assert [r.lang_pred for r in rows.orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_languages_are_learnt_from_repeated_texts(spark):
    texts = [("en", "the weather is fine today"), ("de", "das Wetter ist heute schön"), ("fr", "il fait beau")]
    rows = [(lang, text) for lang, text in texts for _ in range(4000)] + [(None, "x"), ("en", None), ("en", "")]
    model = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.predict([t for _, t in texts] + ["½ ² Ⅷ", None])[0] == ["en", "de", "fr", "und", "und"]


def test_training_labels_are_bounded_and_keep_their_weight(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "if(id % 30 = 0, 1, 0) as toxic", "1 as quality")
    chosen, clean_share = toxicity.training_labels(labels, 2000)
    counts = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    assert counts[1] == 1000 and 1800 < counts[0] < 2200
    assert counts[0] / clean_share == pytest.approx(29_000, rel=0.1)
    assert toxicity.training_labels(labels.limit(0))[0].count() == 0
