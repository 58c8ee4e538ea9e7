"""Scores of texts under a language model that weighs all ways to cut words into pieces."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sentencepiece_codec import MARK, default_model
from shelfcast.session import cut_lineage

#: Stands for the end of a text among the tokens; no word is empty.
END = ""

#: The tokens that are sent to all tasks with their counts; the others' counts are joined.
COMMON_TOKENS = 100_000

#: Scored words that a task remembers before it forgets them all.
REMEMBERED_WORDS = 400_000

#: Added to each count of a piece.
SMOOTHING = 0.5


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, as UTF-8."""
    return (text or "").encode().lower().split()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch["text"]:
            counts.update(tokens(text.as_py()))
        counts[b""] = len(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
            ["token", "n"])


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n`` over all whole texts; each text also has one ``END``."""
    return (docs.select("text").mapInArrow(_count_tokens, "token string, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


class PieceModel:
    """Probabilities of pieces, and of words as sums over all their segmentations."""

    def __init__(self, pieces: dict[str, float], byte_scores: list[float], end: float, name: str):
        """Natural log probabilities of the pieces, of single bytes and of a text's end."""
        #: The score of each piece, and None for what only ends pieces.
        self.endings = {p[k:]: None for p in pieces for k in range(len(p))} | pieces
        self.bytes, self.end, self.name = byte_scores, end, name

    def score_words(self, words: Iterable[str]) -> dict[str, float]:
        """The log10 probability of each word.

        Going forward, a prefix's probability is the sum, over the pieces that may end it, of
        the piece's times that of what comes before.  Words are sorted, so that the prefix
        that a word shares with the one before it is not summed again.
        """
        endings, before, forward, found = self.endings, "", [0.0], {}
        for word in sorted(words):
            marked = MARK + word
            shared, most = 0, min(len(before), len(marked))
            while shared < most and before[shared] == marked[shared]:
                shared += 1
            del forward[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                start, terms = end - 1, []
                while start >= 0:
                    piece = marked[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None:
                        terms.append(forward[start] + score)
                    start -= 1
                if endings.get(marked[end - 1]) is None:  # a character that only bytes can spell
                    terms.append(forward[end - 1] + sum(self.bytes[b] for b in marked[end - 1].encode()))
                if len(terms) > 1:
                    best = max(terms)
                    forward.append(best + math.log(sum([math.exp(t - best) for t in terms])))
                else:
                    forward.append(terms[0])
            found[word] = forward[-1] / math.log(10)
            before = marked
        return found


def fit_pieces(counts: DataFrame, model: str | None = None) -> PieceModel:
    """Probabilities of an existing vocabulary's pieces, from the ``token, n`` of a corpus.

    The vocabulary's own tokenizer cuts each different word once; a piece weighs what its
    words weigh.  The vocabulary bounds what reaches the driver.
    """
    path = model or default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=content)
        total = np.zeros(cutter.vocab_size(), np.int64)
        for batch in batches:
            cut = cutter.encode(batch["token"].tolist(), num_threads=1)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            flat = np.fromiter((i for ids in cut for i in ids), np.int64, sizes.sum())
            np.add.at(total, flat, np.repeat(batch["n"].to_numpy(), sizes))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "n": total[used]})

    found = (counts.where(F.col("token") != END).mapInPandas(count, "piece long, n long")
             .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    weight = np.full(library.vocab_size() + 1, SMOOTHING)
    weight[found["piece"]] += found["n"]
    ends = counts.where(F.col("token") == END).first()
    weight[-1] += ends["n"] if ends else 0
    scores = np.log(weight / weight.sum()).tolist()
    pieces = {library.id_to_piece(i): scores[i] for i in range(library.vocab_size())
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
    spelt = [scores[library.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
    return PieceModel(pieces, spelt, scores[-1], f"{path} {weight.sum()} {scores[-1]}")


@cache
def _memory(name: str) -> dict[bytes, float]:
    return {}


def score_texts(docs: DataFrame, training: DataFrame, model: str | None = None) -> DataFrame:
    """Two scores of each whole text, learnt from the texts of ``training``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Returns, one row per
    input row, ``n_tokens`` (words and one end); ``n_known``, those that training has;
    ``train_tokens``, all of training; ``base_score``, the sum of the tokens' smoothed log10
    frequencies; and ``score``, the log10 probability of the text under ``PieceModel``.  A
    null text is like an empty one and has an end only.  Rows may repeat an id or a text.

    Every different word of a task is scored once.  The counts of common tokens travel to
    the texts; only each text's rarer words travel to their counts, so that neither frequent
    words nor the vocabulary's growth burden one task.
    """
    counts = cut_lineage(token_counts(training))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pieces = fit_pieces(counts, model)
    common = {row["token"].encode(): row["n"]
              for row in counts.where(F.col("token") != END)
              .orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toLocalIterator()}
    ends = counts.where(F.col("token") == END).first()
    n_ends = ends["n"] if ends else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: math.log10(c + 0.5) for w, c in common.items()}
        scores = _memory(pieces.name)
        for batch in batches:
            texts = [Counter(tokens(t.as_py())) for t in batch["text"]]
            new = {w for words in texts for w in words if w not in scores}
            if len(scores) + len(new) > REMEMBERED_WORDS:
                scores.clear()
                new = {w for words in texts for w in words}
            scores.update((w.encode(), s) for w, s in pieces.score_words(w.decode() for w in new).items())
            heads, row, rare, times = [], [], [], []
            for i, words in enumerate(texts):
                base, n_known = math.log10(n_ends + 0.5), int(n_ends > 0)
                score = pieces.end / math.log(10)
                for word, k in words.items():
                    score += k * scores[word]
                    if word in known:
                        base += k * known[word]
                        n_known += k
                    else:
                        row.append(i)
                        rare.append(word)
                        times.append(k)
                heads.append((1, sum(words.values()) + 1, n_known, base, score))
            # The first rows hold the texts' own sums, the others one rare word each.
            head, tail = len(heads), len(row)
            own = [np.concatenate([np.array(c), np.zeros(tail, np.array(c).dtype)]) for c in zip(*heads)]
            place = pa.array(np.concatenate([np.arange(head), np.array(row, np.int64)]).astype(np.int64))
            words = pa.concat_arrays([pa.array([f" {i}" for i in range(head)], pa.string()),
                                      pa.array(rare, pa.binary()).cast(pa.string())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(place), batch["text_key"].take(place), words,
                 pa.array(np.concatenate([np.zeros(head), np.array(times)]).astype(np.int64)),
                 *map(pa.array, own)],
                ["doc_id", "text_key", "token", "times", "rows", "n_tokens", "n_known", "base", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"doc_id {id_type}, text_key long, token string, times long, rows long, n_tokens long, n_known long, "
             "base double, score double")
    of_all = math.log10(n + 0.5 * (v + 1))
    seen = F.coalesce("n", F.lit(0))
    return (parts.join(counts, "token", "left")
            .groupBy("doc_id", "text_key").agg(
                F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
                F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
                F.sum(F.col("base") + F.col("times") * F.log10(seen + 0.5)).alias("base"),
                F.sum("score").alias("score"))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
            .select("doc_id", *[(F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                    F.lit(n).cast("long").alias("train_tokens"),
                    ((F.col("base") - F.col("n_tokens") * of_all) / F.col("rows")).alias("base_score"),
                    (F.col("score") / F.col("rows")).alias("score")))
