"""From a table of documents to packed token sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before kept and the table folder, and returns what it keeps; all but
the last return the columns of ``documents``. ``run`` writes every result as
Parquet to the shared work folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm import credentials, language, near_duplicates, packing, suffix_dedup
from orbitlake.llm.queries import tokenizer_file
from orbitlake.session import new_work_dir
from orbitlake.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the corpus.

    Where no document names its language there is nothing to compare with, and all stay.
    """
    model = language.fit(docs)
    if not model.names:
        return docs
    return docs.where(~language.predicted(F.col("text"), model)["rejected"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere; all documents stay."""
    cut = suffix_dedup.without_repeats(docs, kept_col="_kept", spans_col="_spans")
    # A cut may split a character; its other bytes go too.
    text = F.when(F.col("_spans") > 0, suffix_dedup.as_text(F.col("_kept"))).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    text = credentials.redacted(F.col("text"), credentials.learn(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048 tokens."""
    vocabulary = packing.ByteVocabulary(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("credentials", without_credentials),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
