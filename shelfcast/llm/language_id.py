"""Language identification with character language models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage

#: Characters in the longest n-gram.
ORDER = 4

#: About so many labelled documents per language are learnt from; the model's size, and the
#: time to fit it, stay the same however large the corpus is.
DOCS_PER_LANGUAGE = 600

#: A document is rejected if its best language explains it worse than this many times the
#: cross-entropy that 99.9 % of the labelled calibration documents stay under.
REJECTION_MARGIN = 1.5

#: What a text without a letter is in.
UNDETERMINED = "und"

#: Characters of a text that are counted or scored at once.
BLOCK = 1 << 17

_SPACE = ord(" ")


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text with one space for each run of other characters
    than letters, and spaces around it; empty if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return codes[:0]
    codes = np.concatenate([[_SPACE], np.where(letter, codes, _SPACE), [_SPACE]]).astype(np.uint32)
    codes = codes[1:][(codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]
    end = [] if codes[-1] == _SPACE else [_SPACE]
    return np.concatenate([np.full(ORDER - 1, _SPACE), codes, end]).astype(np.uint32)


def _hash(columns: Sequence[np.ndarray], length: int) -> np.ndarray:
    """One 64-bit hash for each row of code points."""
    value = np.zeros(length, np.uint64)
    for column in columns:
        value = value * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
    return value


#: Documents that a language must keep to learn from for others to be held back.
LEAST_LEARNT = 4


class LanguageModels:
    """Interpolated Kneser-Ney models of all languages over one set of n-grams.

    For each length the n-grams' hashes are sorted, and beside them stand the log
    probabilities of the last character in every language, so that one binary search serves
    all languages.  An n-gram that no language has falls back to the shorter one, weighted by
    what its context leaves to unseen characters.
    """

    def __init__(self, counts: pd.DataFrame):
        """``counts``: ``lang, gram, n``, each n-gram being ``ORDER`` characters long."""
        self.languages = sorted(counts["lang"].unique())
        grams, row = np.unique(counts["gram"].to_numpy(dtype=f"U{ORDER}"), return_inverse=True)
        seen = np.zeros((len(grams), len(self.languages)))
        np.add.at(seen, (row, np.searchsorted(self.languages, counts["lang"])), counts["n"])
        codes = np.ascontiguousarray(grams).view(np.uint32).reshape(-1, ORDER)
        lengths = [(codes, seen)]
        while codes.shape[1] > 1:  # a shorter n-gram counts the different characters before it
            _, first, row = np.unique(_hash(codes[:, 1:].T, len(codes)), return_index=True, return_inverse=True)
            before = np.zeros((len(first), len(self.languages)))
            np.add.at(before, row, seen > 0)
            codes, seen = codes[first, 1:], before
            lengths.append((codes, seen))
        self.unseen = -np.log(len(codes) + 1.0)
        self.levels: list[tuple[np.ndarray, ...]] = []
        for codes, seen in reversed(lengths):
            shorter = np.exp(self.levels[-1][1][self._find(self.levels[-1][0], _hash(codes[:, 1:].T, len(codes)))[0]]
                             if self.levels else self.unseen)
            contexts, context = np.unique(_hash(codes[:, :-1].T, len(codes)), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            p = np.maximum(seen - discount, 0) / np.maximum(total, 1)[context] + left[context] * shorter
            keys = _hash(codes.T, len(codes))
            order = np.argsort(keys)
            self.levels.append((keys[order], np.log(p)[order], contexts, np.log(left)))

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def _sum(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Summed log probability, per language, of the last of the columns given the others."""
        count = len(columns[-1])
        keys, log_p, contexts, log_left = self.levels[len(columns) - 1]
        at, hit = self._find(keys, _hash(columns, count))
        total = log_p[at[hit]].sum(axis=0)
        if hit.all():
            return total
        missed = [c[~hit] for c in columns]
        at, known = self._find(contexts, _hash(missed[:-1], len(missed[-1])))
        total = total + log_left[at[known]].sum(axis=0)
        return total + (self._sum(missed[1:]) if len(missed) > 1 else self.unseen * len(missed[0]))

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """Best language, its probability among the languages, and its cross-entropy in nats
        per character."""
        codes = letters(text)
        n = len(codes) - ORDER + 1
        if n <= 0 or not self.languages:
            return UNDETERMINED, 0.0, None
        total = np.zeros(len(self.languages))
        for start in range(0, n, BLOCK):
            size = min(BLOCK, n - start)
            total += self._sum([codes[start + i: start + i + size] for i in range(ORDER)])
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(-total[best] / n)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, gram, n`` of each text, in blocks, so that a very long text takes little memory."""
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            codes = letters(text)
            n = len(codes) - ORDER + 1
            for start in range(0, n, BLOCK):
                size = min(BLOCK, n - start)
                rows = np.stack([codes[start + i: start + i + size] for i in range(ORDER)], axis=1)
                _, first, times = np.unique(_hash(rows.T, size), return_index=True, return_counts=True)
                grams = np.ascontiguousarray(rows[first]).view(f"<U{ORDER}").ravel()
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(object), "n": times})


def language(models: LanguageModels, text: str = "text") -> Column:
    """``struct<lang, score, cross_entropy>`` of each text; a null text is like an empty one."""
    @F.pandas_udf("lang string, score double, cross_entropy double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([models.identify(t) for t in texts], columns=["lang", "score", "cross_entropy"])

    return identified(F.col(text))


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[LanguageModels, float]:
    """Models of the languages in ``lang``, and the cross-entropy above which to reject a text.

    ``labelled`` needs ``doc_id, text, lang``; rows without a language are left out.  A sample
    of about ``docs_per_language`` whole documents of each language, drawn by a hash of the id,
    is learnt from; one in five of them only calibrates the rejection, except in languages
    that would keep fewer than ``LEAST_LEARNT`` others.
    """
    labelled = labelled.where("lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModels(pd.DataFrame({"lang": [], "gram": [], "n": []})), float("inf")
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], docs_per_language / row["count"])])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = cut_lineage(labelled.where(draw < F.element_at(share, F.col("lang")))
                         .select("text", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")))
    learnt = sample.groupBy("lang").agg(F.count_if(~F.col("calibrates")).alias("n"))
    rare = [row["lang"] for row in learnt.where(F.col("n") < LEAST_LEARNT).collect()]
    sample = sample.withColumn("calibrates", F.col("calibrates") & ~F.col("lang").isin(rare))
    counts = (sample.where("not calibrates").select("lang", "text")
              .mapInPandas(_count_grams, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = LanguageModels(counts)
    usual = (sample.where("calibrates").select(language(models).alias("found"))
             .agg(F.percentile("found.cross_entropy", F.lit(0.999))).first()[0])
    return models, REJECTION_MARGIN * usual if usual else float("inf")


def identify(docs: DataFrame, models: LanguageModels, limit: float) -> DataFrame:
    """``docs`` with one more column, ``language``: ``struct<lang, score, cross_entropy, accepted>``.

    Only the text decides.  A text that is null or has no letter is in ``und`` and not
    accepted, nor is one whose best language explains it worse than ``limit``.
    """
    found = docs.withColumn("language", language(models))
    accepted = F.coalesce(F.col("language.cross_entropy") <= limit, F.lit(False))
    return found.withColumn("language", F.col("language").withField("accepted", accepted))
