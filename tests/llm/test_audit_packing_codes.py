"""The filter audit, sequence packing and vector codes, against plain versions on invented rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import filter_audit, packing, vector_codes
from tests.llm import plain

DOCS = "doc_id long, text string, source string, quality int, label string"


def _documents():
    """Invented documents that fail every mix of filters, with copies, nulls and odd white space."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        n = rng.choice([5, 150, 210, 400])
        vocabulary = [f"w{k}" for k in range(rng.choice([20, 5000]))]
        text = " ".join(rng.choices(vocabulary, k=n))
        text = text.upper() if rng.random() < 0.3 else text
        rows.append((i, text + " $5" * (rng.random() < 0.3), rng.choice(["a", "b", None])))
    rows += [(200 + i, rows[i % 7][1], "copies") for i in range(30)]
    rows += [(300, None, "a"), (301, "", "b"), (302, " \n\t ", ""), (303, "a  b\n\n  c \x1f d　e  ", "a")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 9, "x") for r in _documents()], DOCS).repartition(3).cache()


def test_filter_effects_equal_running_every_order(spark, docs):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 320, 2)}
    table = spark.createDataFrame([(i, int(q), int(t), "other") for i, (q, t) in labels.items()] + [(None, 1, 1, "")],
                                  "doc_id long, quality int, toxic int, source string")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit(docs, table).collect()}
    assert got == plain.filter_effects(_documents(), labels)
    assert filter_audit.audit(docs.limit(0), table).count() == 0


def test_filter_audit_of_repeated_rows(spark, docs):
    none = docs.select("doc_id", "quality", "source").withColumn("toxic", docs.quality).limit(0)
    twice = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, "x", None)],
                                  "doc_id long, text string, source string")
    got = {(r.part, r.filter_order): r.unique_fails + r.removed
           for r in filter_audit.audit(twice, none).where("step = 1").collect()}
    assert got["a", "EABCD"] == 1 and got["", "EABCD"] == 1


def _check_pieces(pieces, texts):
    """Pieces hold each document's ids once, and sequences have no gap and no padding."""
    library = Tokenizer.from_file(packing.default_vocabulary().replace(".tiktoken", ".json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        by_doc[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, len(ids)))
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = []
        for start, piece, total in sorted(by_doc[doc_id]):
            assert start == len(ids) and piece
            ids += piece
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0] and total == len(ids)
    for parts in by_sequence.values():
        used = 0
        for offset, length in sorted(parts):
            assert offset == used
            used += length
        assert used <= 1024 and used.bit_count() == 1


def test_packed_sequences(spark, docs):
    _check_pieces(packing.pack(docs).collect(), {r[0]: r[1] for r in _documents()})


def test_packed_ids_of_odd_texts(spark):
    texts = dict(enumerate([
        "  two  spaces   three\t tab \n\n new", "it's they'll 's 'S", "<|endoftext|> in a text <|endoftext|>", "日本語 の 文",
        "x" * 5000, " ", "   ", "   wide \u0085 ᠎ y", "a​ b \x1c c", "é é ½ ²3", "word " * 9000]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    _check_pieces(packing.pack(rows).collect(), texts)
    assert packing.pack(rows.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_windows_are_nearly_equal(seed):
    sizes = np.random.default_rng(seed).integers(1, 1024, 10 ** (seed % 3 + 1))
    windows = packing.near_equal_windows(sizes, 1024)
    sums = np.bincount(windows, sizes)
    assert sums.max() <= 1024 and sums.sum() == sizes.sum()
    if len(sizes) >= 100:
        assert sums.std() < 0.05 * sums.mean() and len(sums) < 1.15 * sizes.sum() / 1024


def _vectors(seed, n, width):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    return (centres[rng.integers(0, 5, n)] + rng.normal(scale=0.2, size=(n, width))).round(3)


def test_vector_codes_equal_plain_quantisation(spark):
    vectors = _vectors(1, 700, 8)
    vectors[300:] = vectors[300].round(1)  # many equal vectors and ties
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    bad = [(1000, None, 1, ""), (1001, [None] + [0.0] * 7, 1, ""), (1002, [float("nan")] * 8, 1, ""),
           (-5, [float("inf")] * 8, None, ""), (-6, [], 2, "")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress(table.repartition(3), parts=2, entries=16, rounds=2)
    want, want_books = plain.vector_codes([r[:2] for r in rows], 2, 16, 2)
    assert [list(map(tuple, b)) for b in books.tolist()] == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    for r in vector_codes.restore(codes, books).limit(50).collect():
        restored, vector = vector_codes.scaled(np.array([r.restored, rows[r.vec_id][1]]))
        assert ((restored - vector) ** 2).sum() == r.error


def test_errors_by_label(spark):
    rows = [(i, v.tolist(), i % 4 or None) for i, v in enumerate(_vectors(2, 200, 32))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_codes.code_errors(table).collect()
    totals = defaultdict(int)
    for r in got:
        totals[rows[r.vec_id][2]] += r.error
    assert len(got) == 200 and all(r.label_error == totals[rows[r.vec_id][2]] for r in got)
    assert vector_codes.code_errors(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.code_errors(table.union(spark.createDataFrame([(9, [1.0], 1)], table.schema)))


def test_neighbours_on_the_hilbert_curve_touch():
    for side, width in ((16, 2), (8, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * width), axis=-1).reshape(-1, width)
        ranks = vector_codes.hilbert_ranks(grid * (1024 // side))
        assert len(np.unique(ranks)) == len(grid)
        assert (np.abs(np.diff(grid[np.argsort(ranks)], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_keep_the_nearest_entry():
    parts = np.floor(256 * _vectors(3, 3000, 4)).astype(int)
    blocks = vector_codes.PartBlocks.build(parts)
    codebook = parts[:64]
    assert blocks.shortlists(codebook).mean() < 0.5
    distances = ((parts[:, None] - codebook) ** 2).sum(axis=2)
    codes, errors = blocks.assign(codebook)
    assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
