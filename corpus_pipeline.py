"""From raw documents to the token ids of a training stream.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's full output and is materialized before the next one starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, zeroifnull

from tillwatch.llm.bpe import Vocabulary, encode
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.secret_scan import common_identifiers, redact_secrets
from tillwatch.llm.tables import read_table
from tillwatch.llm.toxicity import learn_corpus_lexicon, drop_toxic
from tillwatch.scratch import scratch_path, scratch_scope, store
from tillwatch.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    identifiers = common_identifiers(docs)
    redacted = redact_secrets(
        docs.withColumn("n_chars", n_chars - text_length), identifiers
    )
    return redacted.withColumn("n_chars", n_chars + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per document per epoch."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mix_sources(wrapped).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as BPE token ids and add the token count."""
    encoded = encode(docs, Vocabulary.load(), keep=("doc_id", "lang", "source"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up scratch tables after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
