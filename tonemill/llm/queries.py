"""Predefined queries ``(spark, folder) -> DataFrame`` that apply each operator to a full table.

The folder contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Large outputs, such as
texts and token ids, are summarized by their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tonemill.llm import byte_bpe, licenses, packing, pii, sharding, simhash, url_rules
from tonemill.llm.batches import as_bytes
from tonemill.llm.license_notices import DECLARATIONS, NOTICES
from tonemill.llm.pii_patterns import PATTERN_KINDS
from tonemill.llm.quality import QualityModel, judge_quality
from tonemill.llm.token_ids import count_ids, tokenizer_file
from tonemill.llm.top_k import PivotIndex, quantize
from tonemill.llm.toxicity import ToxicityModel, score_toxicity
from tonemill.operators.frames import small_table
from tonemill.sources.parquet import repartition_if_needed

SHARDS = 24
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 1
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    return repartition_if_needed(
        read_table(spark, folder, "documents"), f"{folder}/documents.parquet"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for toxicity evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_toxicity(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def fit_quality(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model, using the documents labeled high quality as the trusted set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return QualityModel.fit(docs, labels.filter(col("quality") == 1))


def chunk_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit the sequence length, each with a checksum."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    texts = docs.select("doc_id", "text")
    encoder = packing.TextEncoder.read(path, by_word=True)
    return packing.tokenize_and_chunk(
        texts, encoder, SEQUENCE_LENGTH, END_OF_DOCUMENT
    ).select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 24 equal-weight shards, and its shard with 25."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = sharding.assign_shards(docs, sharding.equal_shards(SHARDS), ties=["text"])
    return sharded.select(
        "doc_id",
        (octet_length(as_bytes("text")).cast("long") + 8).alias("size"),
        crc32(as_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), sharding.equal_shards(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    vocabulary = byte_bpe.Vocabulary.read(path)
    encoded = byte_bpe.encode(
        read_documents(spark, folder).select("doc_id", "text"), vocabulary
    )
    return byte_bpe.decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, quality score and filter flags."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = judge_quality(docs, fit_quality(docs, folder))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality_score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from ``URL_RULES``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = url_rules.apply_url_rules(
        pages, small_table(spark, URL_RULES, url_rules.RULES_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, folder)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and the count and positions of its short declarations."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scanned = licenses.scan_licenses(
        docs, licenses.LicenseIndex.fit(docs, DECLARATIONS + NOTICES)
    )
    declarations = F.filter(
        "notices", lambda notice: notice.template < len(DECLARATIONS)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(declarations).cast("long").alias("n_base"),
        array_min(declarations["start"]).cast("long").alias("first_word"),
        array_max(declarations["start"]).cast("long").alias("last_word"),
        array_join(licenses.distinct_labels(declarations), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by quantized inner product for every 20th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors).top_k(vectors.filter(col("vec_id") % 20 == 0), 20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern matches."""
    docs = read_documents(spark, folder).select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.find_personal_data(docs, pii.fit_unannotated(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_fit_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4096 tokens and return their positions."""
    chunks = chunk_documents(read_documents(spark, folder), tokenizers).drop("ids")
    return packing.pack(chunks, SEQUENCE_LENGTH, ties=["doc_id", "piece", "ids_crc32"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its offending sentences."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    offsets = transform("offending", lambda span: concat_ws(":", span.start, span.end))
    return score_toxicity(docs, fit_toxicity(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        array_join(offsets, ",").alias("offending"),
    )


QUERIES = (
    rendezvous_shards,
    byte_bpe_round_trip,
    quality_verdicts,
    url_verdicts,
    simhash_components,
    license_labels,
    top_inner_products,
    personal_data_spans,
    best_fit_sequences,
    toxicity_scores,
)
