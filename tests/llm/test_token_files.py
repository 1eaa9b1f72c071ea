import glob
import os
import struct
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from reelcast.llm import token_files
from reelcast.llm.sentencepiece_bpe import tokenizer_file

# Made-up texts: odd white space, marks that combine, a special token's spelling, a final sigma.
TEXTS = ["Plain words, isn't it?", None, "", "  \t\n ", "café ́x a b c", "ab<|endoftext|>cd ef", "ΟΔΟΣ Σ",
         "你好 12345 \U0001f600!!", "word " * 5000, "Plain words, isn't it?", "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def expected(rows, tokenizer, end_id):
    """(id, start, ids) by encoding whole texts in order."""
    library, start, out = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [end_id]
        out.append((doc_id, start, ids))
        start += len(ids)
    return out


def test_round_trip(spark, documents, tokenizer, tmp_path, monkeypatch):
    rows = [(10 * i % 37 - 5, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    docs = documents(rows).withColumnRenamed("lang", "path").withColumnRenamed("source", "id")
    token_files.write_token_files(docs, f"{tmp_path}/out", tokenizer, end_id=1)
    got = token_files.read_token_files(spark, f"{tmp_path}/out").collect()
    found = sorted(((r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=lambda r: r[1])
    assert found == expected(rows, tokenizer, 1)
    assert all(r.n_tokens * 4 == len(r.ids) for r in got)

    wanted = spark.createDataFrame([(3,), (-5,), (999,)], "doc long")
    some = token_files.read_token_files(spark, f"{tmp_path}/out", wanted).collect()
    assert sorted((r.id, r.start) for r in some) == sorted((i, s) for i, s, _ in found if i in (3, -5))


def test_only_wanted_frames_are_decompressed(spark, documents, tokenizer, tmp_path):
    """Any zstandard tool reads a whole file; a damaged frame harms only its own document."""
    rows = [(i, f"text number {i} of {'many ' * i}") for i in range(40)]
    token_files.write_token_files(documents(rows).coalesce(1), f"{tmp_path}/out", tokenizer)
    files = sorted(f for f in glob.glob(f"{tmp_path}/out/part-*") if os.path.getsize(f))
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in files)
    assert np.frombuffer(whole, "<u4").tolist() == [i for _, _, ids in expected(rows, tokenizer, 1) for i in ids[:-1]]

    data = bytearray(open(files[0], "rb").read())
    count = struct.unpack("<I", data[-9:-5])[0]
    sizes = np.frombuffer(bytes(data[-9 - 12 * count:-9]), "<u4").reshape(count, 3)[:, 0]
    data[int(sizes[:2].sum()) - 3] ^= 0xFF  # in the first document
    os.makedirs(f"{tmp_path}/damaged")
    open(f"{tmp_path}/damaged/part-0", "wb").write(data)
    others = spark.range(1, 40)
    assert token_files.read_token_files(spark, f"{tmp_path}/damaged", others).count() == count - 2
    with pytest.raises(Exception, match="checksum|[Dd]ecompress|[Cc]orrupt"):
        token_files.read_token_files(spark, f"{tmp_path}/damaged").collect()


def test_many_files_and_none(spark, documents, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 100)
    rows = [(i, f"text {i} " * (i % 9)) for i in range(60)]
    row_files = [list(token_files._packed(iter([]), tokenizer, 1))]
    assert row_files == [[]]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, token_files.token_file_digests(spark, str(tmp_path)).collect()))
    assert found == [(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, ids in expected(rows, tokenizer, 1)]

    token_files.write_token_files(documents([]), f"{tmp_path}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []
