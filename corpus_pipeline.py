"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic and low-quality documents, remove near duplicates, redact PII, then
tokenize and pack the remaining text. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir``
is the table directory that also contains ``labels``, and fits its model on its input documents.

Every stage except the last preserves its input columns, regardless of their names. All stages
handle texts of any length, nulls in any column and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tonemill.llm import packing, pii, queries, simhash
from tonemill.llm.quality import judge_quality
from tonemill.llm.toxicity import score_toxicity
from tonemill.sources.scratch import ScratchDirectory, materialize


def _nest_docs(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``doc`` struct so operators cannot overwrite it."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("doc"))


def _unnest_docs(df: DataFrame) -> DataFrame:
    return df.select(col("doc").withField("text", col("text")).alias("doc")).select(
        "doc.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null texts, empty texts and duplicates are retained."""
    scored = score_toxicity(_nest_docs(docs), queries.fit_toxicity(docs, sf_dir))
    return _unnest_docs(scored.filter(~col("is_toxic")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null and empty texts. Duplicates are retained."""
    scored = judge_quality(_nest_docs(docs), queries.fit_quality(docs, sf_dir))
    return _unnest_docs(scored.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for changed texts. Keeps all rows."""
    model = pii.fit_unannotated(docs)
    return pii.redact(
        docs, model, length="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null or empty text yields one single-token chunk. Duplicate rows are each packed.
    """
    chunks = queries.chunk_documents(docs)
    return packing.pack(
        chunks, queries.SEQUENCE_LENGTH, ties=["doc_id", "piece", "ids_crc32"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted as
    soon as the next stage completes.
    """
    docs = queries.read_documents(spark, sf_dir)
    scratch_dir = ScratchDirectory(spark)
    for _, stage in STAGES:
        previous_scratch_dir = scratch_dir
        scratch_dir = ScratchDirectory(spark)
        with scratch_dir.active():
            docs = materialize(stage(spark, docs, sf_dir))
        previous_scratch_dir.close()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    options = parser.parse_args()
    session = SparkSession.builder.appName("tonemill").getOrCreate()
    packing.assemble_sequences(run(session, options.tables)).write.parquet(
        options.output
    )
