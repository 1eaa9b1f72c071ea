"""Encoding to and decoding from the ids of a SentencePiece BPE model.

Merging pair by pair is the definition of BPE, but every encoding can also be
read off a table of prefixes. The encoding of each prefix of a text ends in one
certain piece: of the pieces that match there, the only one that stands next to
the last piece of the prefix before it without being merged with it or cut
differently. So one pass of an Aho-Corasick automaton fills the table, testing
pairs of pieces, and the ids are recovered from the end backwards.

No piece holds a space after another character, so texts are cut there and the
ids of words are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.documents import read_documents

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
MODEL_FILE = "piece_bpe_32k.model"
#: Words, and pairs of pieces, that a worker remembers before it forgets some.
REMEMBERED, REMEMBERED_PAIRS = 300_000, 500_000
#: Output rows are sent on after about so many ids or characters.
SEND_AFTER = 3_000_000


class Vocabulary(NamedTuple):
    """What encoding needs of a model: a few hundred kB, shipped with the tasks."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int  # id of byte 0; the other bytes follow
    special: frozenset[int]  # ids that no text is encoded to


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model that has byte fallback and leaves texts unnormalised."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    kinds = proto.ModelProto.SentencePiece
    spec, of_bytes = model.normalizer_spec, [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
    if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or len(of_bytes) != 256 or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
        raise ValueError(f"{model_file} is not a BPE model with byte fallback, a space added in front and no normalisation")
    other = {i for i, p in enumerate(model.pieces) if p.type not in (kinds.NORMAL, kinds.BYTE)}
    pieces = tuple(p.piece for p in model.pieces)
    if any(SPACE in p.lstrip(SPACE) for i, p in enumerate(pieces) if i not in other):
        raise ValueError(f"{model_file} has pieces that go on after a space")
    return Vocabulary(pieces, tuple(p.score for p in model.pieces), of_bytes[0], frozenset(other))


class Codec:
    """Encodes and decodes single texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.pieces, self.first_byte = vocabulary, vocabulary.pieces, vocabulary.first_byte
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.bytes_of = [b"" if i in vocabulary.special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for i in range(256):
            self.bytes_of[self.first_byte + i] = bytes([i])

    @cached_property
    def scores(self) -> dict[str, float]:
        """How early each piece is merged; pieces for single bytes and marks are not."""
        special, of_bytes = self.vocabulary.special, range(self.first_byte, self.first_byte + 256)
        return {p: s for i, (p, s) in enumerate(zip(self.pieces, self.vocabulary.scores, strict=True)) if i not in special and i not in of_bytes}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text, as (id, length), that merging can produce."""
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if piece in self.scores and self._merge(piece) == [piece]:
                automaton.add_word(piece, (i, len(piece)))
        automaton.make_automaton()
        return automaton

    def _merge(self, text: str) -> list[str]:
        """BPE by its definition: merge the best pair, the leftmost among equals, until none is left."""
        parts = list(text)
        while True:
            merged = [(-self.scores[pair], i) for i in range(len(parts) - 1)
                      if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not merged:
                return parts
            _, i = min(merged)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two pieces side by side are the encoding of their text."""
        a, b = self.pieces[left], self.pieces[right]
        return a + b not in self.scores and self._merge(a + b) == [a, b]

    def _learn(self, words: list[str]) -> None:
        """Encode and remember words, given in order: each takes over the table of the prefix it shares with the last."""
        pairs, n_pieces, before_word = self.pairs, len(self.pieces), ""
        last, lengths = [-1], [0]  # each prefix's last piece, if it has one
        for word in words:
            shared = 0
            for a, b in zip(word, before_word, strict=False):
                if a != b:
                    break
                shared += 1
            new, before_word = len(word) - shared, word
            last[shared + 1:], lengths[shared + 1:] = [-1] * new, [0] * new
            for end, (piece, length) in self.automaton.iter(word):
                end += 1
                if last[end] >= 0:
                    continue
                before = last[end - length]  # none at the start and after characters without a piece
                if before >= 0:
                    pair = before * n_pieces + piece
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self._compatible(before, piece)
                    if not fits:
                        continue
                last[end], lengths[end] = piece, length
            ids, at = [], len(word)
            while at:
                piece = last[at]
                if piece < 0:
                    ids += [self.first_byte + b for b in reversed(word[at - 1].encode())]
                    at -= 1
                else:
                    ids.append(piece)
                    at -= lengths[at]
            ids.reverse()
            self.words[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit numbers. Texts encoded together share the work on their words."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        needed = set().union(*split)
        if len(self.words) >= REMEMBERED:  # what these texts share with earlier ones is frequent
            self.words = {word: self.words[word] for word in needed & self.words.keys()}
        self._learn(sorted(needed - self.words.keys()))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of some ids, without the space that encoding adds in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).removeprefix(b" ")


@lru_cache(maxsize=1)
def codec(vocabulary: Vocabulary) -> Codec:
    """The codec of this process, which outlives a task together with the words it remembers."""
    return Codec(vocabulary)


def _in_parts(sizes: Iterator[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``SEND_AFTER``."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= SEND_AFTER:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    own = codec(vocabulary)
    for batch in batches:
        texts = batch.column("_text")
        for start, end in _in_parts(len(t.as_buffer()) if t.is_valid else 0 for t in texts):
            ids = own.encode(texts[start:end].to_pylist())
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("_id")[start:end], pa.ListArray.from_arrays(bounds, values)],
                                             names=["_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    own = codec(vocabulary)
    for batch in batches:
        ids = batch.column("ids")
        for start, end in _in_parts(map(len, (x.values if x.is_valid else () for x in ids))):
            texts = [own.decode(x.values.to_pylist()).decode(errors="replace") if x.is_valid else "" for x in ids[start:end]]
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[start:end] for c in ("_id", "ids")), pa.array(texts, pa.string())],
                                             names=["_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: the id column and ``ids``, an array of piece ids.

    The ids equal those of the sentencepiece library without begin or end marks.
    Null and empty texts have no ids. Every row, repeated or without an id, gives
    one row; other columns are left out.
    """
    vocabulary = load_vocabulary(model_file)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(lambda it: _encoded(it, vocabulary), f"_id {id_type}, ids array<int>")
            .withColumnRenamed("_id", id_col))


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode arrays of piece ids: the id column, ``ids`` and ``decoded``.

    Null and empty arrays give an empty text, ids of begin and end marks nothing,
    and bytes that form no character the replacement character.
    """
    vocabulary = load_vocabulary(model_file)
    id_type = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(lambda it: _decoded(it, vocabulary), f"_id {id_type}, ids array<int>, decoded string")
            .withColumnRenamed("_id", id_col))


def tokenizer_file(name: str = MODEL_FILE) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; lengths and digests of both."""
    model_file = model_file or tokenizer_file()
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir), model_file), model_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
