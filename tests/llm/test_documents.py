"""Corpus operators on documents, against plain versions on small invented rows."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from shelfcast.llm import (exact_dedup, language_id, lattice_lm, licenses, mixing, quality_rules,
                           sentencepiece_codec, simhash)
from shelfcast.llm.components import _towards_smallest, components
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, rate double"

#: Syllables of two invented languages.
SOUNDS = {"aa": ["ba", "lo", "mi", "ne", "tu"], "bb": ["krz", "ost", "ych", "wie", "dlo"]}


def _prose(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def _rows():
    """Invented documents with copies, near copies, odd white space and nulls."""
    rng = random.Random(5)
    rows = []
    for i in range(120):
        lang = "aa" if i % 3 else "bb"
        rows.append([i, _prose(rng, lang, rng.randint(12, 80)), lang, f"s{i % 4}"])
    rows[7][1] = rows[8][1] = rows[10][1]
    rows[20][1] = rows[22][1] + " extra"
    rows[30][1] = None
    rows[31][1] = ""
    rows[32][1] = " \t\n "
    rows[33][1] = "One two three four five. One two three four five. One two\n\n<b> & $5\n<b> & $5\n"
    rows[34][1] = "Non breaking\x1funit \x0b tab 日本語 text CC BY, cc-by and ALL rights\nreserved"
    rows[35][1] = _prose(rng, "aa", 9000)
    rows[36][1] = "12345 !!!"
    rows[40][2] = rows[41][3] = None
    rows[42][3] = None
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 0.5) for r in rows], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows."""
    return spark.createDataFrame(
        [(1, "same words here", None, None, 1, 1, 0.0)] * 3
        + [(None, "same words here", "aa", "s", 1, 1, 0.0), (1, "other words", "aa", "s", None, None, None),
           (None, None, None, None, None, None, None), (None, None, None, None, None, None, None)], SCHEMA)


def test_exact_duplicates(docs, rows):
    want = plain.duplicates((r[0], r[1]) for r in rows)
    got = exact_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got) and len(got) == len(rows)


def test_exact_duplicates_when_chunk_ids_clash(docs, rows):
    got = exact_dedup.duplicate_groups(docs, id_bits=3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == plain.duplicates((r[0], r[1]) for r in rows)


def test_exact_duplicates_keep_one_row_of_repeated_ids(odd):
    got = exact_dedup.duplicate_groups(odd).collect()
    assert len(got) == 7 and sum(r.kept for r in got) == 3
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, ""), (1, "other words"), (1, "same words here")]


def test_chunks_join_to_the_text(spark):
    text = ("word. " * 700 + "x" * 20_000 + "\n") * 2 + "tail"
    got = spark.createDataFrame([(text,)], "text string").select(exact_dedup.chunks("text").alias("c")).first().c
    assert "".join(got) == text and max(map(len, got)) <= 8_000


def test_fingerprints_and_groups(docs, rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r[0]: plain.fingerprint(r[1]) for r in rows}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain.near_groups(prints)


@pytest.mark.parametrize("spread", [3, 40])
def test_links_connect_all_close_fingerprints(spark, spread):
    """Fingerprints a few bits around two centres crowd some cells; others are far apart."""
    rng = random.Random(spread)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in (0, rng.getrandbits(64)):
        for _ in range(150):
            values.add(centre ^ sum(1 << b for b in set(rng.choices(range(spread), k=rng.randint(0, 3)))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r.node: r.root for r in components(links).collect()}
    want = plain.near_groups({v: f"{v % (1 << 64):016x}" for v in signed})
    assert {v: roots.get(v, v) for v in signed} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_grouping_sends_no_links_through_the_driver(spark, odd):
    links = spark.createDataFrame([(i + 1, i) for i in range(50)], "node long, root long")
    for found in (_towards_smallest(links), simhash.near_duplicates(odd), simhash.drop_near_duplicates(odd)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_of_repeated_and_null_ids(odd):
    assert simhash.near_duplicates(odd).count() == 7
    assert {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(odd).collect()} == {
        (1, "same words here"), (1, "other words"), (None, None)}


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        want = plain.quality(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed and r.host_kept)


def test_prior_leaves_out_chance():
    """Made-up hosts whose true rates come from a known beta distribution."""
    rng = np.random.default_rng(2)
    for weight, docs in ((4.0, 3), (4.0, 200), (60.0, 10)):
        rates = rng.binomial(docs, rng.beta(0.3 * weight, 0.7 * weight, 200_000)) / docs
        assert quality_rules._prior_weight(rates.mean(), rates.var(), 1 / docs) == pytest.approx(weight, rel=0.15)
    assert quality_rules._prior_weight(0.3, 0.21, 1.0) == quality_rules.PRIOR_WEIGHT[1]


def test_long_texts_are_counted_in_blocks(monkeypatch):
    batch = pd.DataFrame({"lang": ["a", "b"], "text": ["some words and some more words " * 9, "x"]})
    whole = pd.concat(language_id._count_grams(iter([batch])))
    monkeypatch.setattr(language_id, "BLOCK", 10)
    parts = pd.concat(language_id._count_grams(iter([batch])))
    assert len(parts) > len(whole)
    assert parts.groupby("gram")["n"].sum().to_dict() == whole.set_index("gram")["n"].to_dict()


def test_bad_hosts_are_rejected_on_evidence(spark):
    """Hosts of 40 documents: one fails throughout, the others rarely; one host has one document."""
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, bad if h == "bad" or i % 20 == 0 else good + f" {h}{i}", h) for h in ("a", "b", "c", "bad")
            for i in range(40)]
    rows += [(99, good, "bad"), (100, bad, "new")]
    got = {(r.doc_id, r.source): r for r in quality_rules.apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[99, "bad"].kept and got[1, "a"].kept and not got[0, "a"].kept


def test_license_phrases(docs, rows):
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain.phrases(text)


def test_license_notices_with_errors():
    row = dict(zip(licenses._COLUMNS, licenses.scan_text(
        "Foo bar. Permision is hereby granted, free of charge, to any persons; baz.")))
    assert row["labels"] == "mit" and row["base_labels"] == "" and 0.9 < row["score"] < 1
    assert [(s["first_word"], s["last_word"]) for s in row["spans"]] == [(2, 11)]
    assert licenses.scan_text("permission slips are free of charge to any person")[5] == ""


def test_mix_meets_its_targets(docs, rows):
    got = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    sizes = {}
    for doc_id, text, _, source in rows:
        n = len(plain.WORD.findall(text or ""))
        assert got[doc_id].size == n and got[doc_id].taken in [k * n for k in range(4)]
        sizes[source] = sizes.get(source, 0) + n
    want = plain.shares(sizes)
    for doc_id, _, _, source in rows:
        assert got[doc_id].target == pytest.approx(want[source])
    for source, target in want.items():
        assert sum(got[r[0]].taken for r in rows if r[3] == source) == pytest.approx(target, rel=0.6)
    assert mixing.mix(docs).count() == sum(r.copies for r in got.values())


def test_languages_on_held_out_documents(docs, rows):
    models, limit = language_id.fit(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.language for r in language_id.identify(docs, models, limit).collect()}
    for doc_id, text, lang, _ in rows:
        if text is None or not any(map(str.isalpha, text)):
            assert got[doc_id].lang == "und" and not got[doc_id].accepted
        elif lang and doc_id not in (33, 34):
            assert got[doc_id].lang == lang and 0.5 < got[doc_id].score <= 1 and got[doc_id].accepted


def test_character_model_is_a_distribution(docs):
    models, _ = language_id.fit(docs)
    context = [ord(c) for c in "bal"]
    for k, _ in enumerate(models.languages):
        total = sum(math.exp(models._sum([language_id.np.array([c], "uint32") for c in (*context, ord(x))])[k])
                    for x in " abcdehiklmnorstuwyz")
        assert total == pytest.approx(1, abs=0.06)


def test_language_without_labels(docs):
    models, limit = language_id.fit(docs.where("lang is null"))
    assert {r.language.lang for r in language_id.identify(docs, models, limit).collect()} == {"und"}


def test_pieces_equal_the_library_and_decode(docs, rows):
    library = sentencepiece_codec.sentencepiece.SentencePieceProcessor(
        model_file=sentencepiece_codec.default_model())
    encoded = sentencepiece_codec.encode(docs)
    for r in encoded.collect():
        assert r.piece_ids == library.encode(rows[r.doc_id][1] or "")
    for r in sentencepiece_codec.decode(encoded).collect():
        assert r.text == (rows[r.doc_id][1] or "")


def test_base_scores(docs, rows):
    training = docs.where("doc_id % 5 != 1")
    want = plain.base_scores([r[1] for r in rows], [r[1] for r in rows if r[0] % 5 != 1])
    for r in lattice_lm.score_texts(docs, training).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3])


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "▁a": 0.2, "ab": 0.15, "▁ab": 0.05}
    model = lattice_lm.PieceModel({p: math.log(v) for p, v in pieces.items()}, [math.log(1e-4)] * 256, 0.0, "test")
    got = model.score_words(["ab", "a", "é"])
    assert 10 ** got["ab"] == pytest.approx(0.1 * 0.2 * 0.1 + 0.1 * 0.15 + 0.2 * 0.1 + 0.05)
    assert 10 ** got["a"] == pytest.approx(0.1 * 0.2 + 0.2)
    assert 10 ** got["é"] == pytest.approx(0.1 * 1e-8)


def test_scores_of_repeated_rows(odd):
    got = lattice_lm.score_texts(odd, odd).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 4, 4, 4, 4]


def test_operators_accept_empty_tables(docs):
    none = docs.limit(0)
    for made in (exact_dedup.duplicate_groups(none), simhash.near_duplicates(none), quality_rules.apply_rules(none),
                 licenses.scan(none), mixing.plan_mix(none), sentencepiece_codec.encode(none),
                 lattice_lm.score_texts(none, none), language_id.identify(none, *language_id.fit(none))):
        assert made.count() == 0


def test_rare_language_is_learnt_from_all_its_documents(spark):
    from pyspark.sql import functions as F
    held = [r.id for r in spark.range(200).where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0).limit(2).collect()]
    texts = [(i, "the ferry left the harbour at noon", "en") for i in range(200, 230)]
    texts += [(i, "żółta łódź płynie wzdłuż brzegu", "pl") for i in held]  # made up for the test
    models, _ = language_id.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert models.identify("żółta łódź")[0] == "pl"
