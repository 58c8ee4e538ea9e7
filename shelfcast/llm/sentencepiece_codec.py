"""SentencePiece encoding and decoding with work shared between words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

#: Stands for a space in marked text.
MARK = "▁"

#: The vocabulary used where no other is named.
MODEL_FILE = "piece_bpe_32k.model"

#: Encoded words that a task remembers before it forgets them all.
REMEMBERED_WORDS = 400_000


def default_model() -> str:
    """The path of ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@cache
def _memory(name: str) -> tuple[dict[int, bool], dict[str, bytes]]:
    return {}, {}


class Codec:
    """Encodes with a SentencePiece vocabulary of merged pairs (BPE) and byte fallback.

    Merging always picks the best-ranked pair of neighbours.  Therefore a row of pieces is a
    text's encoding exactly if each two neighbours in it stay apart when encoded by
    themselves, and each prefix of a word has one last piece.  So a forward pass over a word
    finds, for each prefix, the last piece that may follow the one before it.  Words are
    sorted, which is the order of a depth-first walk through their trie: what a word has in
    common with the one before it is not computed again.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = {i for i in range(len(pieces)) if model.is_control(i) or model.is_unknown(i)}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])
        ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in set(self.bytes)}
        if any(_WORDS.findall(p) != [p] for p in ids):
            raise ValueError("the vocabulary has pieces that cross the bounds of words")
        #: Better pairs have a lower rank; single characters are there from the start.
        self.rank = {p: (-model.get_score(i) if len(p) > 1 else -1.0) for p, i in ids.items()}
        #: The last two parts that merged into a piece; pieces that merging never makes are left out.
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in sorted(ids, key=len):
            parts = self._last_merge(piece)
            if parts:
                self.parts[piece] = parts
        self.ids = {p: i for p, i in ids.items() if len(p) == 1 or p in self.parts}
        #: The id of each piece, and -1 for what only ends pieces.
        self.endings = {p[k:]: -1 for p in self.ids for k in range(len(p))} | self.ids
        self.right = {p: self._edge(p, 1) for p in self.ids}
        self.left = {p: self._edge(p, 0) for p in self.ids}
        self.name = xxhash.xxh64_hexdigest("\n".join(pieces).encode())
        self.remember()

    def remember(self) -> None:
        """Takes up what this process has learnt with this vocabulary: which pieces stay apart,
        and the ids of words."""
        self.apart, self.encoded = _memory(self.name)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("apart", "encoded")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.remember()

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that remain before ``piece`` is whole, or None if it never is."""
        row = list(piece)
        while len(row) > 2:
            pairs = [(self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(row, row[1:]))]
            rank, i = min(pairs)
            if rank == np.inf:
                return None
            row[i: i + 2] = [row[i] + row[i + 1]]
        return (row[0], row[1]) if len(row) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one side of a piece while it grows: each part from the whole piece
        down to one character, with the rank at which it appears."""
        edge = [(piece, self.rank[piece])]
        while len(piece) > 1:
            piece = self.parts[piece][side]
            edge.append((piece, self.rank[piece]))
        return edge

    def _stay_apart(self, first: str, second: str) -> bool:
        """Whether encoding ``first + second`` gives these two pieces.

        While both grow, parts at the seam meet; they would merge if their pair ranks before
        what each of them merges with next.  Of equal ranks the left one merges first.
        """
        left, right = self.right[first], self.left[second]
        i, j = len(left) - 1, len(right) - 1
        while True:
            next_left = left[i - 1][1] if i else np.inf
            next_right = right[j - 1][1] if j else np.inf
            rank = self.rank.get(left[i][0] + right[j][0])
            if rank is not None and rank < next_left and rank <= next_right:
                return False
            if not i and not j:
                return True
            if next_left <= next_right:
                i -= 1
            else:
                j -= 1

    def learn(self, words: Iterable[str]) -> None:
        """Encodes new words, sorted, into ``encoded``."""
        endings, apart, pieces = self.endings, self.apart, self.pieces
        before, starts, last = "", [0], [-1]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del starts[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while (piece := endings.get(word[start:end])) is not None:
                    if piece >= 0:
                        previous = last[start]
                        if previous < 0:
                            break
                        pair = previous << 32 | piece
                        free = apart.get(pair)
                        if free is None:
                            free = apart[pair] = self._stay_apart(pieces[previous], pieces[piece])
                        if free:
                            break
                    start -= 1
                else:  # a character outside the vocabulary, which nothing merges with
                    start, piece = end - 1, -1
                starts.append(start)
                last.append(piece)
            found, end = array("i"), len(word)
            while end:
                if last[end] >= 0:
                    found.append(last[end])
                else:
                    found.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
                end = starts[end]
            found.reverse()
            self.encoded[word] = found.tobytes()
            before = word

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none, like an empty one."""
        split = [_marked_words(t) for t in texts]
        new = {w for words in split for w in words}.difference(self.encoded)
        if len(self.encoded) + len(new) > REMEMBERED_WORDS:
            self.encoded.clear()
            new = {w for words in split for w in words}
        self.learn(new)
        return [np.frombuffer(b"".join(map(self.encoded.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


#: Marks followed by letters, by digits or by other characters.
_WORDS = re.compile(f"\n|{MARK}*(?:[^\\W\\d_²]+|\\d+|(?:[_²]|[^\\w{MARK}\n])+)|{MARK}+")


def _marked_words(text: str | None) -> list[str]:
    """Text with marks for spaces and one before it, cut where no piece crosses."""
    return _WORDS.findall(MARK + text.replace(" ", MARK)) if text else []


#: Characters of texts that are encoded together.
BLOCK_CHARS = 4_000_000


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def encode(docs: DataFrame, model: str | None = None, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``n_pieces`` of each whole text of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  The ids equal those
    of the SentencePiece library.  A null or empty text has none.  ``model`` is a path that
    the driver can read.  ``with_text`` adds ``decoded``, the text that the ids give back.
    """
    codec = Codec(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch["text"]):
                found = codec.encode(block)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.concatenate(found) if found else np.empty(0, np.int32)
                columns = [batch["doc_id"].slice(done, len(block)), pa.ListArray.from_arrays(ends, flat),
                           pa.array(np.diff(ends).astype(np.int64))]
                if with_text:
                    columns.append(pa.array([codec.decode(ids) for ids in found], pa.string()))
                done += len(block)
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece_ids array<int>, n_pieces long" + ", decoded string" * with_text
    names = ["doc_id", "piece_ids", "n_pieces", "decoded"][: 3 + with_text]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``piece_ids``; no ids give an empty text.

    Encoding and decoding a text gives the same text, except that the mark itself becomes a
    space.
    """
    codec = Codec(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch["piece_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(run, f"doc_id {id_type}, text string")
