"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined into one text and its suffixes are
sorted. A binary search for every piece of the vocabulary gives all places where
it occurs. These occurrences are edges from their first to their last character.
They are sorted by position and relaxed from left to right: the piece that ends
the encoding of a word's beginning is the one that can follow the piece before it.

For byte-pair models exactly one piece can: two pieces may stand side by side if
merging their joined characters gives back the same two pieces.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from homescope.llm.common import read_corpus

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 500_000
CACHED_PAIRS = 1_000_000
ROWS_PER_BATCH = 500
BATCH_CHARACTERS = 1 << 19
# A word is a run of blanks and what follows up to the next blank or line break.
WORD = re.compile(r" *[^ \n]+| +|\n")
SEPARATOR = "\n"


class Pieces:
    """A byte-pair model's vocabulary with byte fallback, searchable in suffix arrays."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.text = [processor.id_to_piece(i) for i in ids]
        self.byte = {int(self.text[i][3:5], 16): i for i in ids if processor.is_byte(i)}
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i)
                                        or processor.is_unknown(i) or processor.is_unused(i))]
        self.rank = {self.text[i]: -processor.get_score(i) for i in plain}
        self.alphabet = {c for piece in self.rank for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("the model joins words; pieces may hold blanks only in front")
        # Every character becomes two bytes from 1 to 254, so that byte strings sort and
        # compare like texts and 255 lies behind all of them.
        self.code = {ord(c): (1 + i // 254) << 8 | 1 + i % 254
                     for i, c in enumerate([SEPARATOR, *sorted(self.alphabet)])}
        self.length = np.zeros(len(self.text), np.int64)
        self.length[plain] = [len(self.text[i]) for i in plain]
        self.width = 2 * int(self.length.max())
        self.plain = np.array(plain)
        self.first = np.array([self.encoded(self.text[i]) for i in plain], f"S{self.width}")
        self.last = np.array([self.encoded(self.text[i]).ljust(self.width, b"\xff")
                              for i in plain], f"S{self.width}")
        self.known = re.compile("([^" + re.escape("".join(sorted(self.alphabet))) + "])")
        self.surface = [b""] * len(self.text)
        for i in plain:
            self.surface[i] = self.text[i].replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.surface[i] = bytes([value])
        self.stands: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words and remember them; unknown characters become their bytes."""
        whole, parts = {}, {}
        for word in words:
            spaced = word.replace(" ", SPACE)
            if self.alphabet.issuperset(spaced):
                whole[word] = spaced
            else:
                parts[word] = self.known.split(spaced)
        runs = sorted({*whole.values(), *(r for split in parts.values() for r in split[::2] if r)})
        ids: dict[str, bytes] = {}
        at = 0
        while at < len(runs):
            end, size = at, 0
            while end < len(runs) and (end == at or size < BATCH_CHARACTERS):
                size += len(runs[end]) + 1
                end += 1
            found = self.relax(runs[at:end])
            ids.update(zip(runs[at:end], found))
            at = end
        self.words.update(zip(whole, map(ids.__getitem__, whole.values())))
        for word, split in parts.items():
            for unknown in split[1::2]:
                if unknown not in ids:
                    fallback = [self.byte[b] for b in unknown.encode("utf-8", "replace")]
                    ids[unknown] = np.array(fallback, "<i4").tobytes()
            self.words[word] = b"".join(ids[part] for part in split if part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text, as little-endian 32-bit integers."""
        split = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        ids = list(map(self.words.get, words))
        new = {word for word, found in zip(words, ids) if found is None}
        if new:
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
            self.learn(new)
            ids = [self.words[word] if found is None else found for word, found in zip(words, ids)]
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [b"".join(ids[a:b]) for a, b in zip(ends, ends[1:])]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def encoded(self, text: str) -> bytes:
        return text.translate(self.code).encode("utf-16-be")

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by repeated merging of the best pair, leftmost first."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=math.inf)
            if best == math.inf:
                return parts
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def can_stand(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the pieces of each pair (first times vocabulary size, plus second) can be neighbours."""
        distinct, place = np.unique(pairs, return_inverse=True)
        distinct = distinct.tolist()
        if len(self.stands) > CACHED_PAIRS:
            self.stands.clear()
        for pair in set(distinct).difference(self.stands):
            a, b = (self.text[x] for x in divmod(pair, len(self.text)))
            self.stands[pair] = self.merged(a + b) == [a, b]
        return np.fromiter(map(self.stands.__getitem__, distinct), bool, len(distinct))[place]

    def occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece, by suffix array."""
        code = np.frombuffer(self.encoded(text) + b"\1" * self.width, np.uint8)
        suffixes = np.lib.stride_tricks.sliding_window_view(code, self.width)[:2 * len(text):2]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{self.width}").ravel()
        array = np.argsort(suffixes)
        ordered = suffixes[array]
        low, high = np.searchsorted(ordered, self.first), np.searchsorted(ordered, self.last, "right")
        times = high - low
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return array[np.repeat(low, times) + within], np.repeat(self.plain, times)

    def relax(self, words: list[str]) -> list[bytes]:
        """Piece ids of words whose characters are all in the alphabet, as in ``encode``."""
        lengths = np.array([len(w) for w in words])
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = SEPARATOR.join(words)
        start, piece = self.occurrences(text)
        depth = start - np.repeat(begins, lengths + 1)[start]
        order = np.argsort(depth, kind="stable")
        start, piece, depth = start[order], piece[order], depth[order]
        # ending[i]: the last piece in the encoding of a word up to, not including, place i.
        ending = np.full(len(text) + 1, -1)
        steps = np.searchsorted(depth, np.arange(lengths.max() + 1))
        for at, (low, high) in enumerate(zip(steps, steps[1:])):
            s, p = start[low:high], piece[low:high]
            if at:
                reached = ending[s] >= 0
                s, p = s[reached], p[reached]
                fits = self.can_stand(ending[s] * len(self.text) + p)
                s, p = s[fits], p[fits]
            ending[s + self.length[p]] = p
        owner, place = np.arange(len(words)), begins + lengths
        owners, found = [], []
        while len(owner):
            last = ending[place]
            owners.append(owner)
            found.append(last)
            place = place - self.length[last]
            more = place > begins[owner]
            owner, place = owner[more], place[more]
        owners, found = np.concatenate(owners[::-1]), np.concatenate(found[::-1])
        order = np.argsort(owners, kind="stable")
        ids = found[order].astype("<i4").tobytes()
        ends = [0, *(4 * np.cumsum(np.bincount(owners, minlength=len(words)))).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_array(texts: pa.Array, vocabulary: Pieces) -> pa.Array:
    """A list of piece ids for each text; null stays null, empty gives no ids."""
    parts = []
    for at in range(0, len(texts), ROWS_PER_BATCH):
        part = texts.slice(at, ROWS_PER_BATCH)
        ids = vocabulary.encode([t or "" for t in part.to_pylist()])
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        parts.append(pa.ListArray.from_arrays(
            pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")), mask=part.is_null()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode_array(lists: pa.Array, vocabulary: Pieces) -> pa.Array:
    """The text of each list of piece ids; null stays null."""
    # One list at a time becomes Python numbers, which take ten times the room.
    return pa.array([vocabulary.decode(x.values.to_numpy().tolist()) if x.is_valid else None
                     for x in lists], pa.string())


def encoded(text: Column, model: bytes) -> Column:
    """``encode_array`` as a column."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_array(texts, pieces(model))

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """``decode_array`` as a column."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_array(lists, pieces(model))

    return decode(ids)


def encoded_and_decoded(text: Column, model: bytes) -> Column:
    """Struct of a text's piece ids and the ``text`` they decode to.

    Spark would encode twice if ``decoded`` were applied to a column of ``encoded``.
    """

    @F.arrow_udf("ids array<int>, text string")
    def convert(texts: pa.Array) -> pa.Array:
        ids = encode_array(texts, pieces(model))
        return pa.StructArray.from_arrays([ids, decode_array(ids, pieces(model))],
                                          names=["ids", "text"])

    return convert(text)


def read_model(folder: str, name: str = MODEL_FILE) -> bytes:
    with open(f"{folder}/{name}", "rb") as file:
        return file.read()


def documents_pieces(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text they decode to.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    model = read_model(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return (read_corpus(spark, source_dir, "documents")
            .select("doc_id", encoded_and_decoded(F.col("text"), model).alias("pieces"))
            .select("doc_id", "pieces.*"))
