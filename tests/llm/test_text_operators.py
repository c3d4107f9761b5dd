"""The text operators on small hand-made tables, against plain Python versions.

All texts here are made up for the tests, harsh words and licence lines included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import delivery
from tomo.llm import (
    decontamination,
    language,
    licences,
    markov,
    packing,
    pages,
    passages,
    quality,
    simhash,
    toxicity,
)

DOCS = "doc_id long, text string"
SYLLABLES = "ka lo mi ren tu vas pel dor sha qui".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng) for _ in range(n))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, and columns that the results have too."""
    texts = [None, "", " \n\t ", "one", prose(1), prose(1), prose(2, 9000), "é" * 70, "A,B. c"]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 f"{DOCS}, score int, kept string")


def brute_cut(rows: dict[int, bytes]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for doc in sorted(rows):
        for i in range(len(rows[doc]) - 49):
            first.setdefault(rows[doc][i:i + 50], doc)
    found = {}
    for doc, text in rows.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        found[doc] = (int(gone.sum()), spans, hashlib.sha256(
            np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest())
    return found


@pytest.mark.parametrize("common", [1, 5, 10_000])
def test_passages_match_a_search_of_every_string(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(passages, "COMMON_RUNS", common)
    rng = random.Random(0)
    shared = [prose(i, 40) for i in range(6)] + ["ab" * 200]
    rows = {d: " ".join(rng.choice(shared)[rng.randint(0, 60):][:rng.randint(40, 220)] + word(rng)
                        for _ in range(rng.randint(0, 5))) for d in range(80)}
    docs = spark.createDataFrame(list(rows.items()), DOCS)
    got = {r.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in passages.cut_repeats(docs).collect()}
    assert got == brute_cut({d: t.encode() for d, t in rows.items()})


def test_passages_keep_other_columns_and_odd_rows(odd):
    kept = {r.doc_id: r for r in passages.without_repeats(odd).collect()}
    assert kept[0].text is None and kept[5].text == "" and kept[4].text == prose(1)
    assert {(r.score, r.kept) for r in kept.values()} == {(1, "x")}
    assert passages.cut_repeats(odd.limit(0)).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    texts = [None, "", "one two"] + [prose(i // 4, 150) + " " + word(random.Random(i)) for i in range(60)]
    rows = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    label = {d: d for d in bits}
    for _ in bits:
        label = {a: min(label[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 4) for a in bits}
    assert {r.doc_id: r.component_id for r in rows} == label
    assert bits[0] == bits[1] == 0 and len(set(label.values())) < len(label) / 2


def test_one_document_stays_of_each_group(spark):
    docs = spark.createDataFrame([(1, prose(1)), (2, prose(1)), (2, prose(1)), (3, prose(2)), (3, prose(2)),
                                  (None, "x"), (None, "x")], DOCS)
    assert sorted((r.doc_id or 0) for r in simhash.one_per_group(docs).collect()) == [0, 1, 3]


def test_packing_places_every_token_once(spark, odd):
    path = tokenizer("word_bpe_49k.json")
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(20, "It's <|endoftext|>. a<|endoftext|>b 12,5 x's, ÀÉ… 'll."), (21, prose(5, 300))], DOCS))
    rows = packing.pack_documents(docs, path).collect()
    known = Tokenizer.from_file(path)
    for r in docs.collect():
        ids = np.array([*known.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        assert [(p.start, p.length, p.ids_crc32) for p in own] == [
            (i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes()))
            for i in range(0, len(ids), 2048)]
    ends = Counter()
    for p in sorted(rows, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_plan_fills_gaps_exactly_with_up_to_three_pieces():
    plan = packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1, 90: 1, 5: 1, 3: 1, 2: 1}, 100)
    assert len({row[3] for row in plan.tolist()}) == 3


def test_markov_scores(spark):
    texts = [None, "", "Only once"] + [prose(i) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    apart = F.col("doc_id") % 5 == 0
    rows = markov.score_texts(docs, apart, rounds=2).collect()
    tokens = {d: [*(t or "").lower().split(), None] for d, t in enumerate(texts)}
    counts = Counter(w for d, own in tokens.items() if d % 5 for w in own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def test_forward_pass_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    emit = rng.random((markov.SYMBOLS, markov.STATES))
    chain = markov.Chain.of(rng.random(markov.STATES), rng.random((markov.STATES,) * 2), emit)
    texts = [np.array([5, 9, 5]), np.array([7])]
    for text, found in zip(texts, chain.passes(texts, learn=True)[0], strict=True):
        paths = chain.first * chain.emit[text[0]]
        for symbol in text[1:]:
            paths = (paths[:, None] * chain.move * chain.emit[symbol]).sum(axis=0)
        assert found == pytest.approx(math.log(paths.sum()))


def test_segmentations_are_summed():
    segmenter = language.Segmenter(["▁", "▁a", "a", "b", "ab"])
    chance = np.array([[.1], [.2], [.3], [.15], [.2], [.05]])
    expected = [.2 * .15 + .1 * .2 + .1 * .3 * .15, .1 * .05]
    assert np.exp(segmenter.forward(["ab", "z"], chance))[:, 0] == pytest.approx(expected)


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    make = {"xx": "the of and to in", "yy": "der und von zu ich"}
    rows = [(i, " ".join(rng.choices(make[lang].split(), k=20)), lang)
            for i, lang in enumerate(["xx", "yy"] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "xx"), (91, "12 !?", None)], f"{DOCS}, lang string")
    pieces = language.read_pieces(tokenizer("piece_bpe_32k.model"))
    model = language.train_languages(docs.where("doc_id < 20"), pieces)
    found = {r.doc_id: r for r in language.predict_languages(docs, pieces, *model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[90].lang_pred == found[91].lang_pred == "und"


def test_quality_rules(spark, odd):
    good = [(i, prose(i, 300)) for i in range(100, 160)]
    docs = spark.createDataFrame([*good, (1, "same line here\n" * 60), (2, "a b c # a b c\nx\nx"), (3, None)], DOCS)
    found = {r.doc_id: r for r in quality.quality_measures(docs).collect()}
    assert all(found[i].kept for i, _ in good) and not found[1].kept
    assert found[2][1:7] == (9, 9, 1, 1, 6, True)
    assert found[3].n_words == 0 and not found[3].kept
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == {i for i, _ in good}
    assert quality.quality_measures(odd).count() == odd.count()


def test_labelled_junk_is_rejected_and_no_good_text(spark):
    root = delivery("sf0.1")
    found = quality.quality_measures(spark.read.parquet(f"{root}/documents.parquet")).where("not base_failed")
    rows = found.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert all(r.kept for r in rows if r.quality == 1)
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(junk) <= 0.55 * len(junk)


def test_toxic_words_are_learnt_from_few_labels(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, 60) + (f" zonk{word(rng)}" if i % 8 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (9000, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(
        docs, *toxicity.train_toxicity(docs, labels)).collect()}
    wrong = sum(found[i] != (i % 8 == 0) for i in range(400, 800))
    assert wrong <= 8 and found[9000] == 0


def test_benchmark_items_are_found_with_replaced_words(spark):
    items = [(i, prose(1000 + i, 20)) for i in range(5)]
    changed = items[1][1].split()
    changed[4], changed[13] = "new", "other"
    texts = [prose(1) + " " + items[0][1], " ".join(changed), prose(2), None, items[2][1][:30]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    bench = spark.createDataFrame([*items, (7, None), (8, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0].first_word == 120
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()) == [2, 3, 4]


def test_benchmark_items_in_a_very_long_text(spark):
    """A text with many hits takes no memory for its length times its hits. All texts are made up."""
    items = [(i, prose(2000 + i, 60)) for i in range(40)]
    text = " ".join(f"{prose(3000 + i, 5000)} {item}" for i, item in items)
    docs = spark.createDataFrame([(1, text), (2, items[3][1])], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert found == {(1, i): 5000 + 5060 * i for i in range(40)} | {(2, 3): 0}


def test_licence_phrases_and_notices(spark):
    texts = ["MIT license, mit License", None, "x Apache-License y CC BY-NC 4.0", "submit license",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: tuple(r)[1:7] for r in licences.licence_scan(docs).collect()}
    assert found[0] == (4, 2, 0, 2, "mit", "mit")
    assert found[1] == (0, 0, None, None, "", "")
    assert found[2][:5] == (9, 2, 1, 4, "apache,cc-by")
    assert found[3][1] == 0 and found[4][4:] == ("", "mit")


def test_articles_are_cut_from_their_template(spark):
    def page(i: int) -> str:
        return (f"<html><head><title>t{i}</title></head><body><nav><a>{prose(i, 3)}</a></nav>"
                f"<div class='ad'>{prose(i, 4)}</div><article><h1>Head {i}</h1><p>{prose(i, 80)} &amp;  x"
                f"<p>second {i}<br>third {i}<p>Share this</article><footer>f{i}</footer>")
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(30)] + [(99, None, None)]
    found = {r.page_id: r for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == f"Head 3\n{prose(3, 80)} & x\nsecond 3\nthird 3"
    assert found[99].text == "" and found[99].n_chars == 0


def test_articles_keep_all_their_parts(spark):
    def page(i: int) -> str:
        return (f"<body><nav>{prose(i, 3)}</nav><h1>Title {i}</h1><article><header>Head {i}</header>"
                f"<div class=lead>{prose(i, 20)}</div><div class=body>{prose(i + 50, 80)}</div>"
                f"<div class=end>{prose(i + 99, 9)}</div><p>Read on</article>")
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(30)]
    found = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n".join([f"Title {i}", f"Head {i}", prose(i, 20), prose(i + 50, 80),
                                   prose(i + 99, 9)]) for i in range(30)}


@pytest.mark.parametrize("n", [1, 30])
@pytest.mark.parametrize("start", [
    "<body class=right-sidebar>", "<body><div id=content class='with-sidebar'>",
    "<body><article class='post social'>", "<body class='ad'><main role=navigation>",
    "<body><div class=related><article>Other</article></div><div class=with-sidebar><div>"])
def test_class_names_around_an_article_do_not_hide_it(spark, start, n):
    rows = [(i, f"http://a.example/{i}", f"{start}<p>{prose(i, 60)}<div class=sidebar>{prose(i, 9)}</div>")
            for i in range(n)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: prose(i, 60) for i in range(n)}


def test_all_pages_of_a_host_tell_comments_from_the_article(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><div class='post social'>{prose(i, 9 if i == 3 else 90)}</div>"
             f"<div class=comments>{prose(i + 50, 40)}</div>") for i in range(30)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()}[3] == prose(3, 9)


def test_word_encoder_equals_tokenizer():
    """Texts whose words the tokenizer splits, joins with signs, changes or drops."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't STOP... don't,*** it's 'SO 42nd a1!! x y    ", "İ! aİ, İİ? ΑΣ. ΑΣ Σ, é! é! É, é",
             "́!! á́?! …!? “Wort“, 漢字。, ٣! ½, a_b_ _ -- \x85x", "", " \n ", "ﬁ, Ǆ! ǅ ß. ẞ.", "🙂! a🙂!",
             "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> x<|endoftext|>! <|startoftext|>a <|StartOfText|>a"]
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(t.encode() for t in texts)] == expected


def test_scores_stay_finite_with_very_many_counted_pieces(spark):
    """A long word of letters that no piece has, after 10 ** 12 counted pieces."""
    pieces = ["▁a", "a", "b"]
    counts = np.full((len(pieces) + 1, 2), 0.5)
    counts[0] = 1e12, 2e12
    docs = spark.createDataFrame([(1, "ж" * 32), (2, "²½ 12 ٣"), (3, "x²")], DOCS)
    found = {r.doc_id: r for r in language.predict_languages(
        docs, pieces, ["en", "es"], counts / counts.sum(axis=0)).collect()}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[2].lang_pred == "und" != found[3].lang_pred
