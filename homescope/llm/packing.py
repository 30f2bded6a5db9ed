"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document's token ids are cut into full windows first; what is left, shorter
than a window, is placed whole. Pieces are dealt by a hash into groups of
bounded size, and each group is packed on its own: pieces in decreasing length,
each into the open window with the least room that still holds it. A segment
tree indexed by remaining room finds that window in logarithmic time.
"""

from __future__ import annotations

import functools
import math
import os
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homescope.llm.common import read_corpus

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
GROUP_BYTES = 16 << 20
# What a piece takes beside its ids; it bounds the number of short pieces in a group.
PIECE_BYTES = 64
CACHED_WORDS = 500_000
CACHED_WORD_BYTES = 64
MARKS = (b".", b",", b"!", b"?", b":", b";")
# Byte-level vocabularies write printable bytes as themselves and the others, in order, as the
# characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}
ROWS_PER_BATCH = 500
ID_BYTES = 4
PIECES = "doc_id long, start long, ids binary, doc_tokens long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers; each is looked up once.

    The tokenizer never joins characters across blanks, so a text's ids are
    those of its words in order.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = self._modelled(word.decode())
        else:
            ids = self._from_parts(word) or self._tokenised(word)
        if len(word) <= CACHED_WORD_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _modelled(self, letters: str) -> bytes:
        """Ids of a word with nothing to normalise or split, most of the tokenizer's work."""
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _tokenised(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return self._modelled(word.decode("latin-1").translate(BYTE_LETTERS))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _from_parts(self, word: bytes) -> bytes | None:
        """Ids by way of a more frequent word, where that is sure to give the same.

        The tokenizer ignores case, and keeps a mark apart from a letter or digit
        before it. Special tokens are the exception; all of them hold ``<|``.
        """
        if b"<|" in word:
            return None
        if word[-1:] in MARKS and word[:-1].decode("utf-8", "replace").lower()[-1:].isalnum():
            return self[word[:-1]] + self[word[-1:]]
        lower = word.lower()
        return self[lower] if lower != word else None

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def _tokenise(tokenizer_json: str, window: int, end_id: int) -> Callable:
    width = window * ID_BYTES
    end = array("I", [end_id]).tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = words.encode(text or b"") + end
                    rows += [(doc_id, at // ID_BYTES, ids[at:at + width], len(ids) // ID_BYTES)
                             for at in range(0, len(ids), width)]
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["doc_id", "start", "ids", "doc_tokens"])

    return tokenise


class OpenWindows:
    """Windows by remaining room; finds the tightest that holds a piece."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.at_room = [[] for _ in range(window + 1)]

    def add(self, room: int, number: int) -> None:
        self.at_room[room].append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the tightest window, if any fits."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.at_room[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node //= 2


def best_fit(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(window number, offset) of each piece, placed in the given order.

    Best-fit decreasing needs ``lengths`` in decreasing order.
    """
    opened = OpenWindows(window)
    placed, windows = [], 0
    for length in lengths:
        found = opened.take(length)
        if found is None:
            found = window, windows
            windows += 1
        room, number = found
        placed.append((number, window - room))
        if room > length:
            opened.add(room - length, number)
    return placed


def _pack_group(window: int) -> Callable:
    def pack_group(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.append_column("length", pc.binary_length(pieces["ids"]))
        order = pc.sort_indices(pieces, sort_keys=[
            ("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = (pieces["length"].take(order).to_numpy() // ID_BYTES).tolist()
        placed = np.array(best_fit(lengths, window), np.int64).reshape(-1, 2)
        back = np.argsort(order.to_numpy())
        number = (key[0].as_py() << 32) + placed[back, 0]
        return (pieces.select(["doc_id", "start", "ids", "doc_tokens"])
                .append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(placed[back, 1])))

    return pack_group


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW,
                   end_id: int = END_ID, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` tokens.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``ids``
    (little-endian 32-bit integers), ``doc_tokens`` (all ids of the document,
    its closing ``end_id`` included), ``sequence_id`` and ``offset`` (place of
    the piece in its sequence, without gaps). A null or empty text is the end
    id alone. A group holds the pieces of about ``group_bytes`` of text.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + PIECE_BYTES)).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))
    pieces = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
              .mapInArrow(_tokenise(tokenizer_json, window, end_id), PIECES))
    # Pieces without a doc_id are spread by their place in the input.
    dealt = pieces.withColumn("row", F.monotonically_increasing_id()).select(
        "*", F.xxhash64("doc_id", "start", F.when(F.col("doc_id").isNull(), F.col("row"))).alias("hash"))
    return (dealt.drop("row").groupBy(F.pmod("hash", F.lit(groups)).alias("part"))
            .applyInArrow(_pack_group(window), PIECES + ", sequence_id long, offset long"))


def read_tokenizer(folder: str, name: str = TOKENIZER_FILE) -> str:
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with the length and CRC-32 of their ids instead of the ids."""
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return piece_digests(pack_documents(read_corpus(spark, source_dir, "documents"), tokenizer))
