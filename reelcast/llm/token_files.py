"""Token ids of a corpus in compressed files, of which a reader decompresses only the documents it asks for.

A file is a run of zstandard frames in the seekable format: a skippable frame that
lists the documents, one frame of ids for each document, and a seek table with the
sizes and a checksum of every frame. Any zstandard tool can decompress a file as a
whole; the ids are little-endian unsigned 32-bit integers. Documents are in
ascending order of their id, within files and across them.

Each file is packed in a task, and Spark's own writer and reader move it, so the
files can be in any storage that Spark knows, and a repeated task leaves no
second copy.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.documents import read_documents
from reelcast.llm.sentencepiece_bpe import tokenizer_file
from reelcast.session import new_run_folder

#: A file is closed once its frames take so many bytes.
FILE_BYTES = 32 << 20
#: Texts are encoded in slices of about so many bytes.
SLICE_BYTES = 4 << 20
#: A worker forgets the words it has encoded when they take so many bytes, each with its ids about as many as the second figure.
MEMORY_BYTES, BYTES_PER_WORD = 160 << 20, 240
#: The steps by which a tokenizer may change texts before it cuts them into words.
PLAIN_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
#: Characters that are more to these steps than letters to lower-case.
NOT_PLAIN = re.compile(r"[^\x21-\x7e\xa1-\xac\xae-\xff]")
#: The seekable format: magic numbers of its skippable frames and of the end of a file.
LISTING_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Flags of a seek table whose entries have checksums.
WITH_CHECKSUMS = 0x80
#: What opens the list of documents: partition and number of the file within it, tokens and documents in it.
HEADER = struct.Struct(">QQQQ")


def _of_plain_characters(pattern: str) -> str:
    """The pattern with the classes of letters and digits, as far as plain words have them, spelled out."""
    for name in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(name, "".join(filter(regex.compile(name).match, map(chr, range(256)))))
    return pattern


class _Encoder:
    """Ids of whole texts by the tokenizers library, which sees each different word once.

    White space separates words for every tokenizer that first cuts texts with a
    pattern of its own and drops the rest. Others get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        self.special = [x["content"] for x in settings["added_tokens"]]
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        cuts = [step.get("behavior") == "Removed" and step.get("invert") and step["pattern"].get("Regex") for step in steps]
        self.pattern = None
        suffix = self.tokenizer.model.end_of_word_suffix
        if (settings["normalizer"] == PLAIN_NORMALIZER and cuts[0] and len(cuts) == 2 and suffix
                and steps[1] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": steps[1].get("trim_offsets"), "use_regex": False}):
            self.pattern = regex.compile(f"{cuts[0]}|\n")
            self.pieces = Tokenizer(self.tokenizer.model)
            self.pieces.pre_tokenizer = self.tokenizer.pre_tokenizer[1]
            self.ascii = Tokenizer(self.tokenizer.model)  # the last step leaves these characters as they are
            self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.places: dict[str, int] = {}
        self.ids, self.ends, self.used = bytearray(), array("q", [0]), 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode pieces in bulk; the last token of each is one that ends a word."""
        for tokenizer, own in ((self.ascii, [p for p in pieces if p.isascii()]), (self.pieces, [p for p in pieces if not p.isascii()])):
            groups = [own[i:i + 500] for i in range(0, len(own), 500)]
            for group, found in zip(groups, tokenizer.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False), strict=True):
                ids = np.array(found.ids, "<u4")
                ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
                self.known.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Add words. Plain ones are lower-cased and cut here, as the library does it; it encodes the different pieces."""
        special = [t for t in self.special if t in "\n".join(words)]
        odd = set(filter(NOT_PLAIN.search, words))
        if special:
            odd.update(w for w in words if any(t in w for t in special))
        for word, ids in zip(odd, self._whole(list(odd)), strict=True):
            self.places[word] = len(self.places)
            self.ids += np.array(ids, "<u4").tobytes()
            self.ends.append(len(self.ids) // 4)
        plain = [w for w in words if w not in odd]
        # Most words are letters alone, and then one piece.
        plain.sort(key=str.isalpha)
        mixed = sum(not w.isalpha() for w in plain)
        found = self.pattern.findall("\n".join([*plain[:mixed], ""]).lower())
        letters = "\n".join(plain[mixed:]).lower().split("\n") if plain[mixed:] else []
        before = len(self.known)
        self._learn_pieces([p for p in dict.fromkeys(found + letters) if p not in self.known and p != "\n"])
        self.used += BYTES_PER_WORD * (len(self.known) - before + len(words))
        ids, ends, known = self.ids, self.ends, self.known
        for piece in found:
            if piece == "\n":
                ends.append(len(ids) // 4)
            else:
                ids += known[piece]
        for piece in letters:
            ids += known[piece]
            ends.append(len(ids) // 4)
        self.places.update(zip(plain, range(len(self.places), len(ends)), strict=False))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        if self.pattern is None:
            ids = self._whole(texts.to_pylist())
            return np.array([i for x in ids for i in x], dtype="<u4"), np.array([len(x) for x in ids], dtype=np.int64)
        words = pc.ascii_split_whitespace(texts)
        spelled = words.flatten().dictionary_encode()
        if self.used > MEMORY_BYTES:
            self._forget()
        different = spelled.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in different if w not in self.places])
        places = np.fromiter(map(self.places.__getitem__, different), np.int64, len(different))
        ends = np.frombuffer(self.ends, np.int64)
        begins, sizes = ends[places], ends[places + 1] - ends[places]
        at = spelled.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at]
        upto = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        ids = np.frombuffer(self.ids, "<u4")[np.repeat(begins[at] - upto[:-1], lengths) + np.arange(upto[-1])] if upto[-1] else np.zeros(0, "<u4")
        offsets = words.offsets.to_numpy()
        return ids, np.diff(upto[offsets - offsets[0]])


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder for each worker, which keeps the words of earlier tasks."""
    return _Encoder(path)


def _slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that have about ``most_bytes`` together."""
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(upto, (upto[first - 1] if first else 0) + most_bytes, side="right"))
        last = max(last, first + 1)
        yield first, last
        first = last


class _File:
    """Frames that wait to become a file."""

    def __init__(self, number: int):
        self.number, self.doc_ids, self.frames, self.entries = number, [], [], []
        self.bytes = self.tokens = 0
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=False)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.doc_ids.append(doc_id)
        self.frames.append(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.bytes += len(frame)
        self.tokens += len(ids) // 4

    def pack(self) -> bytes:
        listing = HEADER.pack(TaskContext.get().partitionId(), self.number, self.tokens, len(self.frames))
        listing += np.array([i or 0 for i in self.doc_ids], dtype="<i8").tobytes() + bytes(i is None for i in self.doc_ids)
        first = struct.pack("<II", LISTING_MAGIC, len(listing)) + listing
        entries = np.array([(len(first), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF), *self.entries], dtype="<u4").tobytes()
        table = entries + struct.pack("<IBI", len(self.frames) + 1, WITH_CHECKSUMS, END_MAGIC)
        return b"".join([first, *self.frames, struct.pack("<II", TABLE_MAGIC, len(table)), table])


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    encoder, file = _encoder(tokenizer), _File(0)
    end = b"" if end_id is None else struct.pack("<I", end_id)
    row = lambda: pa.RecordBatch.from_arrays([pa.array([file.pack()], pa.binary())], names=["file"])
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        for first, last in _slices(texts, SLICE_BYTES):
            ids, sizes = encoder(texts[first:last])
            data, at = ids.tobytes(), 0
            for doc_id, size in zip(batch.column("id")[first:last].to_pylist(), 4 * sizes, strict=True):
                file.add(doc_id, data[at:at + size] + end)
                at += size
                if file.bytes >= FILE_BYTES:
                    yield row()
                    file = _File(file.number + 1)
    if file.frames:
        yield row()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizers library's file ``tokenizer`` and write the ids to ``folder``, a new one.

    ``end_id`` is put after each document's ids. Null counts as empty text. Ids of
    documents are whole numbers; documents without one come first, and every
    row is a document of its own, also where an id or a whole row repeats. Other
    columns are left out. Without documents no files are written.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(lambda it: _packed(it, tokenizer, end_id), "file binary")
    # The text writer puts a separator after each row. Here a row is a whole file but
    # for its last byte, and that byte is the separator.
    last = chr(END_MAGIC >> 24)
    (files.select(F.expr("substring(file, 1, length(file) - 1)").cast("string").alias("value")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", last).text(folder))


def _read(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """A row for each wanted document of the files, all where ``wanted`` is null. Other frames stay compressed."""
    names = ["path", "frame", "id", "before", "n_tokens", *(["ids"] if with_ids else [])]
    for batch in batches:
        for path, content, wanted in zip(*(batch.column(c) for c in ("path", "content", "wanted")), strict=True):
            content = memoryview(content.as_buffer())
            count, flags, magic = struct.unpack("<IBI", content[-9:])
            if magic != END_MAGIC or flags != WITH_CHECKSUMS:
                raise ValueError(f"{path} is not a complete token file")
            table = np.frombuffer(content[-9 - 12 * count:-9], dtype="<u4").reshape(count, 3).astype(np.int64)
            upto, tokens = np.cumsum(table[:, 0]), table[1:, 1] // 4
            at = 8 + HEADER.size
            doc_ids = np.frombuffer(content[at:at + 8 * (count - 1)], dtype="<i8")
            without = np.frombuffer(content[at + 8 * (count - 1):at + 9 * (count - 1)], dtype=bool)
            frames = np.array(wanted.as_py(), dtype=np.int64) if wanted.is_valid else np.arange(count - 1)
            before, decompress = np.cumsum(tokens) - tokens, zstandard.ZstdDecompressor().decompress

            def ids_of(frame: int) -> bytes:
                size = table[frame + 1, 1]
                ids = decompress(content[upto[frame]:upto[frame + 1]], max_output_size=int(size)) if size else b""
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table[frame + 1, 2]:
                    raise ValueError(f"{path}: the checksum of frame {frame + 1} is wrong")
                return ids

            for part in np.split(frames, np.flatnonzero(np.diff(np.cumsum(tokens[frames]) // (SLICE_BYTES // 4))) + 1):
                columns = [pa.array([path.as_py()] * len(part), pa.string()), pa.array(part), pa.array(doc_ids[part], mask=without[part]),
                           pa.array(before[part]), pa.array(tokens[part])]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(map(ids_of, part), pa.binary())] if with_ids else []), names=names)


def _header_field(at: int) -> Column:
    return F.conv(F.hex(F.substring("content", 9 + 8 * at, 8)), 16, 10).cast("long")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Documents of :func:`write_token_files`: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all documents before it, and ``ids`` the bytes
    of its own. With ``wanted``, a table whose first column has ids of documents,
    only these are decompressed and returned. A damaged frame raises an error.
    """
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")
    schema = "path string, frame long, id long, before long, n_tokens long"
    # One row for each file of many thousand documents.
    order = files.select("path", *(_header_field(i).alias(c) for i, c in enumerate(("part", "number", "tokens"))))
    starts = order.select("path", (F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")).alias("first"))
    picked = files.withColumn("wanted", F.lit(None).cast("array<long>"))
    if wanted is not None:
        listed = picked.mapInArrow(lambda it: _read(it, False), schema)
        asked = wanted.select(F.col(wanted.columns[0]).cast("long").alias("id"))
        frames = listed.join(asked, "id", "left_semi").groupBy("path").agg(F.sort_array(F.collect_list("frame")).alias("wanted"))
        picked = files.join(frames, "path")
    found = picked.mapInArrow(lambda it: _read(it, True), f"{schema}, ids binary")
    return found.join(starts, "path").select("id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and checksum."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), folder, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    found = read_token_files(spark, folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
