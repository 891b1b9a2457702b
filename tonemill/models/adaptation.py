"""Model adaptation to unlabelled posts using expectation maximization (EM).

The method follows Nigam, McCallum, Thrun and Mitchell, "Text Classification from Labeled and
Unlabeled Documents using EM", Machine Learning 39 (2000).

Every pass scores the same texts, so they are partitioned once into blocks of bounded size and never
reshuffled. A pass sends each block the weights of the features it uses and gets their counts back:
one row per feature in each direction, regardless of its frequency in the block. The model is never
broadcast, so the same query plan works for any model size.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    octet_length,
    posexplode,
    shiftleft,
    shiftright,
    zeroifnull,
)

from tonemill.functions.arrays import hash_bucket
from tonemill.functions.labels import COUNT_COLUMNS
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import (
    NaiveBayes,
    ModelSpec,
    ModelTotals,
    add_counts,
    summarize,
)
from tonemill.operators.posts import filter_nonempty_text
from tonemill.sources.scratch import temporary

# Target block size, in text bytes times n-gram order. A Python worker holds one block at a time.
_BLOCK_BYTES = 128 << 20
# A slot packs a block ID (digest) into the high bits and a block-local feature index into the low bits.
_FEATURE_INDEX_BITS = 32


def adapt(model: NaiveBayes, unlabeled: DataFrame, passes: int = 5) -> NaiveBayes:
    """Iteratively refit the model on its training counts plus soft labels for the unlabelled rows.

    Each row contributes to each class in proportion to its probability from the previous pass. The
    classes and vocabulary of ``model`` are unchanged. Texts are featurized and materialized once. A
    pass materializes only its soft counts, which are deleted once the next pass has written its own.
    """
    if not model.rule.labels or passes < 1:
        return model
    texts = filter_nonempty_text(unlabeled).select("text")
    n_blocks = _choose_num_blocks(texts, model.featurizer)
    with (
        temporary(_index_features(texts, model.featurizer, n_blocks)) as indexed,
        _persist_on_disk(
            _repartition_by_block(
                indexed.select("digest", "copies", "features.places"), n_blocks
            )
        ) as blocks,
        _persist_on_disk(_get_used_feature_counts(model, indexed)) as feature_counts,
        ExitStack() as cleanup_stack,
    ):
        soft_counts = _compute_soft_counts(
            blocks, n_blocks, feature_counts, model.totals
        )
        for _ in range(passes - 1):
            with cleanup_stack.pop_all():
                soft_counts = cleanup_stack.enter_context(temporary(soft_counts))
            soft_counts = _compute_soft_counts(
                blocks, n_blocks, *_refit(feature_counts, model.totals, soft_counts)
            )
        named_counts = soft_counts.join(
            feature_counts.select("feature", "name"), "feature", "left"
        )
        counts = add_counts(
            model.counts,
            named_counts.select(col("name").alias("feature"), *COUNT_COLUMNS),
        )
        return NaiveBayes.from_counts(counts, model.featurizer, model.totals.smoothing)


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist rows on executor disks. Unlike writing a table, this preserves partitioning."""
    try:
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield rows
    finally:
        rows.unpersist()


def _choose_num_blocks(texts: DataFrame, featurizer: Featurizer) -> int:
    """Return the smallest multiple of the core count that meets the target block size."""
    estimated_bytes = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    ) * featurizer.order
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(estimated_bytes / (n_cores * _BLOCK_BYTES))


def _repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.repartitionById(n_blocks, "digest").sortWithinPartitions("digest")


def _index_features(
    texts: DataFrame, featurizer: Featurizer, n_blocks: int
) -> DataFrame:
    """Return each distinct text's block ID (``digest``), row count (``copies``) and ``features``.

    Features are dictionary-encoded per block, with the indices in ``places``. Each text also stores
    the dictionary entries that it is the first to use: ``names``, beginning at index ``start``.
    """

    # This function references nothing in the package, so executors do not need it installed.
    def encode_block(block: pa.Table) -> pa.Table:
        encoded = (
            pc.list_flatten(block["features"]).dictionary_encode().combine_chunks()
        )
        offsets = np.append(
            0, pc.list_value_length(block["features"]).to_numpy().cumsum()
        )
        dict_offsets = np.insert(
            np.maximum.accumulate(encoded.indices.to_numpy()) + 1, 0, 0
        )[offsets]
        fields = [
            pa.ListArray.from_arrays(offsets, encoded.indices),
            pa.array(dict_offsets[:-1]),
            pa.ListArray.from_arrays(dict_offsets, encoded.dictionary),
        ]
        features = pa.StructArray.from_arrays(fields, ["places", "start", "names"])
        return block.select(["digest", "copies"]).append_column("features", features)

    block_id = hash_bucket(col("text"), n_blocks).alias("digest")
    distinct_texts = texts.groupBy("text").agg(block_id, count("*").alias("copies"))
    featurized = featurizer.apply(_repartition_by_block(distinct_texts, n_blocks))
    fields = (
        f"places array<int>, start int, names {dict(featurized.dtypes)['features']}"
    )
    schema = f"digest int, copies bigint, features struct<{fields}>"
    return featurized.groupBy("digest").applyInArrow(encode_block, schema)


def _get_used_feature_counts(model: NaiveBayes, indexed: DataFrame) -> DataFrame:
    """Return model counts for the in-vocabulary features in the texts, with ``name`` and ``slots``.

    A feature has at most one slot per block, and the smallest is used as its ``feature`` ID. For a
    hashed model, every bucket is in the vocabulary, even an empty one.
    """
    start = shiftleft(col("digest").cast("bigint"), _FEATURE_INDEX_BITS) + col(
        "features.start"
    )
    exploded = indexed.select(start.alias("start"), posexplode("features.names"))
    slots = exploded.select(
        col("col").alias("name"), (col("start") + col("pos")).alias("slot")
    )
    counts = model.counts.withColumnRenamed("feature", "name").hint("merge")
    in_vocabulary = slots.join(
        counts, "name", "left" if model.featurizer.buckets else "inner"
    )
    feature_counts = in_vocabulary.groupBy("name").agg(
        F.min("slot").alias("feature"),
        collect_list("slot").alias("slots"),
        *[zeroifnull(first(count_col)).alias(count_col) for count_col in COUNT_COLUMNS],
    )
    return feature_counts.repartition("feature").sortWithinPartitions("feature")


def _refit(
    feature_counts: DataFrame, totals: ModelTotals, soft_counts: DataFrame
) -> tuple[DataFrame, ModelTotals]:
    """Add the soft counts to the feature counts and model totals (M-step)."""
    _, (soft_totals,) = summarize(soft_counts, [ModelSpec()])
    joined = feature_counts.alias("own").join(
        soft_counts.alias("added"), "feature", "left"
    )
    sums = [
        (col(f"own.{count_col}") + col(f"added.{count_col}")).alias(count_col)
        for count_col in COUNT_COLUMNS
    ]
    return joined.select("feature", "slots", *sums), replace(
        totals,
        examples=np.add(totals.examples, soft_totals.examples).tolist(),
        occurrences=np.add(totals.occurrences, soft_totals.occurrences).tolist(),
    )


def _compute_soft_counts(
    blocks: DataFrame, n_blocks: int, feature_counts: DataFrame, totals: ModelTotals
) -> DataFrame:
    """Compute a count table, weighting each text by its posterior class probabilities (E-step)."""
    log_priors = [-math.inf if bias is None else bias for bias in totals.rule.bias]

    def count_block(texts: pa.Table, weights: pa.Table) -> pa.Table:
        feature_idx = pc.list_flatten(texts["places"]).to_numpy()
        text_idx = pc.list_parent_indices(texts["places"]).to_numpy()
        known_idx = weights["place"].to_numpy()
        weight_matrix = np.zeros((len(log_priors), feature_idx.max(initial=0) + 1))
        weight_matrix[:, known_idx] = [
            weights[count_col].to_numpy() for count_col in COUNT_COLUMNS
        ]
        sums = [
            np.bincount(text_idx, class_weights[feature_idx], len(texts))
            for class_weights in weight_matrix
        ]
        scores = np.array(
            [total + log_prior for total, log_prior in zip(sums, log_priors)]
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        weighted_probs = (
            exp_scores / exp_scores.sum(axis=0) * texts["copies"].to_numpy()
        )
        counts = [
            np.append(np.bincount(feature_idx, p[text_idx])[known_idx], p.sum())
            for p in weighted_probs
        ]
        features = pa.concat_arrays(
            [*weights["feature"].chunks, pa.nulls(1, pa.int64())]
        )
        return pa.table([features, *counts], ["feature", *COUNT_COLUMNS])

    weights = ModelSpec(totals.smoothing, totals.buckets).weights(totals.denominators)
    block_weights = feature_counts.withColumn("slot", explode("slots")).select(
        shiftright("slot", _FEATURE_INDEX_BITS).cast("int").alias("digest"),
        (col("slot") % (1 << _FEATURE_INDEX_BITS)).alias("place"),
        "feature",
        *[
            (w + per_term).alias(name)
            for w, per_term, name in zip(weights, totals.rule.per_term, COUNT_COLUMNS)
        ],
    )
    cogrouped = blocks.groupBy("digest").cogroup(
        _repartition_by_block(block_weights, n_blocks).groupBy("digest")
    )
    schema = ", ".join(
        ["feature bigint", *[f"{count_col} double" for count_col in COUNT_COLUMNS]]
    )
    return add_counts(cogrouped.applyInArrow(count_block, schema))
