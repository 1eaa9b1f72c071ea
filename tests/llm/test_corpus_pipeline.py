import corpus_pipeline
from reelcast.llm.sentencepiece_bpe import Codec, load_vocabulary, tokenizer_file


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    # Made-up texts: distinct sentences in a made-up language.
    words = [f"{a}{b}{c}n" for a in "bdfgk" for b in "aeiou" for c in "lmrst"]
    clean = {i: "\n".join(" ".join(words[(i * 31 + j * j * 7 + k * (i + 3)) % 125] for k in range(12)) for j in range(5)) for i in range(30)}
    item = " ".join(words[3::7])
    rows = [(i, t, "xx") for i, t in clean.items()] + [
        (100, None, "xx"), (101, "123 456", None), (102, "", "xx"), (103, clean[3], "xx"), (104, f"{clean[4]}\nown line of this text", None),
        (105, f"before it stands {item} and after", "xx"), (None, "a text without an id, yet a text", None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), docs.schema)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == {*clean, 103, 104, 105, None}
    assert kept[1].keys() == kept[2].keys() == {*clean, 104, 105, None} and kept[1][104] == "own line of this text"
    assert kept[3] == clean | {104: "own line of this text", None: "a text without an id, yet a text"}
    codec = Codec(load_vocabulary(tokenizer_file()))
    got = {r.doc_id: codec.decode(r.ids).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == kept[3]
