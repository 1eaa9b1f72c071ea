import hashlib
import random

import pytest
import sentencepiece

from reelcast.llm import sentencepiece_bpe
from reelcast.llm.sentencepiece_bpe import Codec, decode_ids, encode_texts, load_vocabulary, sentencepiece_round_trip, tokenizer_file

ODD_TEXTS = ["", " ", "   ", "a  b   c ", " ▁x ▁", "\t\r\n", "<s> </s> <unk> <0x41>", "\x00", "é ﬁ Å",
             "\U0001f600\U0001f468‍\U0001f469", "x" * 50_000, " " * 77 + "end", "word " * 20_000, "你好 123 4567"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())


def random_texts(n):
    rng = random.Random(3)
    letters = "aaeeiinnttshroldumcg  \n.,ABéñßü▁0129'🙂"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def test_ids_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(sentencepiece_bpe, "REMEMBERED", 500)
    own = Codec(load_vocabulary(tokenizer_file()))
    texts = ODD_TEXTS + random_texts(5_000)
    for text, found in zip(texts, own.encode(texts[:2_000]) + own.encode(texts[2_000:]), strict=True):
        ids = library.encode(text)
        assert memoryview(found).cast("i").tolist() == ids
        assert own.decode(ids).decode() == library.decode(ids)


def test_operator_on_odd_rows(documents, library):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id"), (99, None), (99, None)]
    encoded = encode_texts(documents(rows).withColumnRenamed("lang", "ids"), tokenizer_file())
    got = decode_ids(encoded, tokenizer_file()).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert encode_texts(documents([]), tokenizer_file()).count() == 0


def test_query_equals_the_library_on_stored_documents(spark, data_root, library):
    folder = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = sentencepiece_round_trip(spark, folder).collect()
    assert len(got) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in got:
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
