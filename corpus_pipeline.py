"""From raw documents to token ids: a pipeline over the ``documents`` table.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``documents``; the last returns token ids. Between stages the documents
are stored, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm import benchmark_overlap, language_id, near_duplicates, repeated_lines, sentencepiece_bpe
from reelcast.llm.documents import read_documents
from reelcast.session import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without text, without letters, or like no known language."""
    return language_id.keep_identified(docs, language_id.learn_profiles(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one. Documents of which nothing stays are dropped."""
    found = repeated_lines.drop_repeated_lines(docs)
    found = found.filter((F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a text of the benchmark."""
    return benchmark_overlap.drop_contaminated(docs, benchmark_overlap.read_benchmark(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: doc_id and the ids of their pieces."""
    return sentencepiece_bpe.encode_texts(docs, sentencepiece_bpe.tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing what each keeps in a new shared folder."""
    folder, docs = new_run_folder(spark, "corpus"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return STAGES[-1][1](spark, docs, data_dir)
