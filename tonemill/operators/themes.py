"""Discover themes in posts by unsupervised clustering, without a keyword list.

A post often covers several subjects but a sentence rarely does, so all distinct sentences are
clustered. Spark's k-means runs on TF-IDF vectors, which down-weight words common to all subjects.
Only the centroids are collected to the driver. A post counts toward the theme of each of its
sentences.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode_outer,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    unwrap_udt,
    when,
)

from tonemill.functions.arrays import ngrams
from tonemill.functions.labels import (
    COUNT_COLUMNS,
    count_by_label,
    net_polarity,
    sum_counts,
)
from tonemill.functions.text import BREAK, WORD, extract_matches, remove_stop_words
from tonemill.operators.frames import explode_items, top_rows, top_rows_by
from tonemill.operators.lookups import join_lookup
from tonemill.sources.scratch import materialize

_NUM_BUCKETS = 1 << 14
_MIN_DOC_FREQ = 3
# Negations indicate a sentence's polarity, not its subject, so they are treated as stop words.
_NEGATIONS = ("not", "no", "never", "nothing", "cannot")
_TOLERANCE, _MAX_STEPS = 1e-3, 1_000


def discover_themes(
    df: DataFrame,
    n_clusters: int = 64,
    merge_threshold: float = 0.3,
    n_phrases: int = 8,
) -> DataFrame:
    """Cluster rows of ``words`` and ``label`` into themes, ranked from 1 by ``n_posts``.

    A null in ``words`` marks a sentence boundary. Clusters are merged when the cosine similarity of
    their centroids exceeds ``merge_threshold``, giving at most ``n_clusters`` themes. Each theme
    lists its ``n_phrases`` most distinctive bigrams and its polarity distribution. Sentences are
    deduplicated before clustering so that mass reposts cannot bias the themes, but duplicates still
    count toward the distribution. Rows whose words are all too rare to cluster get a null theme.
    """
    full_text = array_join("words", " ", BREAK).alias("text")
    texts = materialize(
        df.groupBy(full_text).agg(
            count("*").alias("n_posts"), *count_by_label(col("label"))
        )
    )
    sentence_array = transform(split("text", BREAK), lambda sentence: trim(sentence))
    exploded = texts.withColumn("text_id", unhex(sha2("text", 256))).withColumn(
        "text", explode_outer(array_distinct(array_remove(sentence_array, "")))
    )
    sentences = _assign_themes(
        exploded.select("text").dropna().distinct(), n_clusters, merge_threshold
    )

    assigned = join_lookup(exploded, sentences, ["text"], "left")
    per_text = assigned.groupBy("text_id", "n_posts", *COUNT_COLUMNS)
    text_themes = per_text.agg(collect_set("theme").alias("theme"))
    stats = (
        text_themes.withColumn("theme", explode_outer("theme"))
        .groupBy("theme")
        .agg(F.sum("n_posts").alias("n_posts"), *sum_counts())
        .join(_get_distinctive_phrases(sentences, n_phrases), "theme", "left")
    )
    theme = col("theme")
    ranked = top_rows(
        stats, [theme.isNull(), -col("n_posts"), col("phrases")], n_clusters + 1
    )
    rank = when(theme.isNotNull(), col("rank")).alias("theme")
    return ranked.select(
        rank, "phrases", "n_posts", *COUNT_COLUMNS, net_polarity().alias("net")
    )


def _subject_words() -> Column:
    return remove_stop_words(extract_matches(col("text"), WORD), _NEGATIONS)


def _assign_themes(
    sentences: DataFrame, n_clusters: int, merge_threshold: float
) -> DataFrame:
    """Assign a ``theme`` to each sentence, dropping those with an all-zero TF-IDF vector."""
    hasher = HashingTF(
        inputCol="words", outputCol="present", numFeatures=_NUM_BUCKETS, binary=True
    )
    hashed = hasher.transform(
        materialize(sentences).withColumn("words", _subject_words())
    )
    if hashed.isEmpty():
        return sentences.withColumn("theme", lit(0))
    idf_model = IDF(
        inputCol="present", outputCol="features", minDocFreq=_MIN_DOC_FREQ
    ).fit(hashed)
    has_weight = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    vectors = idf_model.transform(hashed).filter(has_weight).select("text", "features")
    if vectors.isEmpty():
        return vectors.select("text", lit(0).alias("theme"))

    # Initial centroids are sampled by row position, so make the row order deterministic.
    n_partitions = int(sentences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        seed=1,
        tol=_TOLERANCE,
        maxIter=_MAX_STEPS,
    ).fit(vectors.repartition(n_partitions, "text").sortWithinPartitions("text"))
    theme_ids = lit(
        _merge_similar_clusters(np.array(model.clusterCenters()), merge_threshold)
    )
    theme = theme_ids[col("prediction")].alias("theme")
    return materialize(model.transform(vectors).select("text", theme))


def _merge_similar_clusters(centroids: np.ndarray, merge_threshold: float) -> list[int]:
    """Map centroids to theme IDs, merging the most similar pair until none exceeds the threshold."""
    theme_ids = np.arange(len(centroids))
    while True:
        themes = np.unique(theme_ids)
        directions = np.array(
            [centroids[theme_ids == theme].sum(axis=0) for theme in themes]
        )
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        similarities = np.triu(directions @ directions.T, 1)
        if similarities.max() <= merge_threshold:
            return theme_ids.tolist()
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        theme_ids[theme_ids == themes[source]] = themes[target]


def _get_distinctive_phrases(sentences: DataFrame, n_phrases: int) -> DataFrame:
    """Return each theme's ``phrases``: bigrams that are frequent in it and rare in other themes."""
    bigrams = array_distinct(ngrams(_subject_words(), 2, 2))
    counts = (
        explode_items(sentences, bigrams, "phrase", ["theme"])
        .groupBy("theme", "phrase")
        .count()
    )
    # Window partitions stay small because each phrase has at most one row per theme.
    phrase_total = F.sum("count").over(Window.partitionBy("phrase"))
    scored = counts.withColumn("merit", col("count") / phrase_total * col("count"))
    top_phrases = top_rows_by(scored, ["theme"], [desc("merit"), "phrase"], n_phrases)
    ranked = sort_array(collect_list(struct("rank", "phrase")))["phrase"]
    return top_phrases.groupBy("theme").agg(array_join(ranked, ", ").alias("phrases"))
