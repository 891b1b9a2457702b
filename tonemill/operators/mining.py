"""Phrase mining operators. Input DataFrames must have an ordered ``words`` array."""

import math

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    posexplode,
    substring_index,
    unix_date,
    when,
    zeroifnull,
)

from tonemill.functions.arrays import join_words, ngrams
from tonemill.functions.labels import (
    COUNT_COLUMNS,
    count_by_label,
    label_heading,
    total_count,
)
from tonemill.functions.text import count_words
from tonemill.functions.times import utc_day
from tonemill.operators.frames import (
    explode_items,
    top_rows_by,
    union_all,
    explode_word_positions,
)
from tonemill.operators.lookups import join_lookup, measure
from tonemill.operators.phrases import (
    DEFAULT_LIMIT,
    order_by_count,
    count_phrases,
    get_top_phrases,
    explode_phrases,
    explode_phrases_at,
)
from tonemill.sources.scratch import materialize


def top_phrases_by_label(df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the top bigrams per ``label``, with that label's ``share`` of their occurrences."""
    bigrams = explode_phrases(df, ["label"], shortest=2)
    counts = bigrams.groupBy("phrase").agg(*count_by_label(col("label")))
    per_label = counts.select(
        "phrase",
        total_count().alias("total"),
        posexplode(array(*COUNT_COLUMNS)).alias("label", "n"),
    )
    ranked = top_rows_by(
        per_label.filter(col("n") > 0), ["label"], order_by_count(), limit
    )
    return ranked.select(
        label_heading(col("label")).alias("polarity"),
        "rank",
        "phrase",
        "n",
        (col("n") / col("total")).alias("share"),
    )


def get_example_posts(
    df: DataFrame, limit: int = DEFAULT_LIMIT, per_phrase: int = 3
) -> DataFrame:
    """Return the latest posts containing each top phrase, with its total post count ``n_posts``.

    Posts are ranked on timestamp and ID alone. Text is then fetched only for the selected posts.
    """
    top_phrases = [
        row.phrase for row in get_top_phrases(count_phrases(df), limit).collect()
    ]
    matched_phrases = array_distinct(
        F.filter(ngrams(col("words"), 2), lambda ngram: ngram.isin(top_phrases))
    )

    def group_by_phrase_and_post(source_df: DataFrame, column: str) -> GroupedData:
        occurrences = explode_items(
            source_df, matched_phrases, "phrase", ["post_id", column]
        )
        return occurrences.groupBy("phrase", "post_id")

    posts = materialize(
        group_by_phrase_and_post(df, "dtm").agg(F.max("dtm").alias("dtm"))
    )
    recent_first = [desc_nulls_last("dtm"), desc("post_id")]
    post_counts = posts.groupBy("phrase").agg(count("*").alias("n_posts"))
    latest_posts = top_rows_by(posts, ["phrase"], recent_first, per_phrase).join(
        post_counts, "phrase"
    )
    latest_posts = materialize(latest_posts)

    ids = [row.post_id for row in latest_posts.select("post_id").collect()]
    texts = group_by_phrase_and_post(df.filter(col("post_id").isin(ids)), "text").agg(
        F.min("text").alias("text")
    )
    examples = latest_posts.join(texts, ["phrase", "post_id"])
    return examples.select("phrase", "rank", "post_id", "dtm", "text", "n_posts")


def trending_phrases(
    df: DataFrame, lookback_days: int = 7, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each day's fastest-growing bigrams relative to their trailing daily mean.

    The mean uses add-one smoothing so that a single first mention does not outrank a real spike.
    """
    dated = df.filter(col("dtm").isNotNull()).withColumn("day", utc_day(col("dtm")))
    # The window sees one row per phrase and day, regardless of the phrase's frequency.
    phrase_window = Window.partitionBy("phrase").orderBy(unix_date("day"))
    lookback_window = phrase_window.rangeBetween(-lookback_days, -1)
    daily_growth = (
        count_phrases(dated, ["day"], shortest=2)
        .withColumn("n_before", zeroifnull(F.sum("n").over(lookback_window)))
        .withColumn(
            "growth", lookback_days * col("n") / (col("n_before") + lookback_days)
        )
    )
    ranked = top_rows_by(
        daily_growth, ["day"], [desc("growth"), *order_by_count()], limit
    )
    return ranked.select("day", "rank", "phrase", "n", "n_before", "growth")


def find_collocations(df: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute each frequent bigram's ``lift``: observed over expected count under independence."""
    bigrams = materialize(count_phrases(df, shortest=2).drop("n_words"))
    first_word, second_word = (substring_index("phrase", " ", side) for side in (1, -1))
    word_positions = bigrams.select(
        "n", posexplode(array(first_word, second_word)).alias("side", "word")
    )
    word_counts = materialize(
        word_positions.groupBy("word").agg(
            F.sum(when(col("side") == 0, col("n"))).alias("n_first"),
            F.sum(when(col("side") == 1, col("n"))).alias("n_second"),
        )
    )
    size = measure(word_counts)
    frequent = bigrams.filter(col("n") >= min_count)
    for word, column in ((first_word, "n_first"), (second_word, "n_second")):
        frequent = frequent.withColumn("word", word)
        frequent = join_lookup(
            frequent, word_counts.select("word", column), ["word"], size=size
        )
    total = word_counts.agg(F.sum("n_first").cast("double")).scalar()
    lift = col("n") * total / (col("n_first").cast("double") * col("n_second"))
    return frequent.select("phrase", "n", "n_first", "n_second", lift.alias("lift"))


def mine_frequent_phrases(
    df: DataFrame, max_length: int = 8, min_posts: int = 3, support_divisor: int = 2000
) -> DataFrame:
    """Return the phrases of 2 to ``max_length`` words that meet the minimum support.

    A phrase must occur in at least ``min_posts`` posts and in ``1 / support_divisor`` of all posts.
    It can only be frequent if its prefix is, so each pass doubles the length and checks only the
    positions where a frequent phrase from the previous pass starts.
    """
    rows_per_post = materialize(df.groupBy("post_id").agg(count("*").alias("n_rows")))
    min_support = max(min_posts, math.ceil(rows_per_post.count() / support_divisor))
    texts = materialize(_with_dedup_key(df, rows_per_post.filter(col("n_rows") > 1)))
    positions, words = explode_word_positions(
        texts, col("words"), max_length, ["repeater"]
    )

    frequent, prefix_length = None, 1
    while prefix_length < max_length:
        lengths = range(prefix_length + 1, min(2 * prefix_length, max_length) + 1)
        positions = positions.filter(words[prefix_length].isNotNull())
        if frequent is not None:
            prefixes = frequent.filter(
                count_words(col("phrase")) == prefix_length
            ).select("phrase")
            positions = positions.withColumn(
                "phrase", join_words(words[:prefix_length])
            )
            positions = join_lookup(positions, prefixes, ["phrase"])
        counts = _count_posts(
            explode_phrases_at(positions, words, lengths, ["repeater"])
        )
        new_phrases = materialize(counts.filter(col("n_posts") >= min_support))
        frequent = (
            new_phrases if frequent is None else frequent.unionByName(new_phrases)
        )
        prefix_length = lengths[-1]
    return _mark_maximal(frequent)


def _with_dedup_key(df: DataFrame, duplicate_posts: DataFrame) -> DataFrame:
    """Add the post ID as deduplication key ``repeater``, only for posts that may repeat a phrase.

    For all other rows, occurrence counts equal post counts and can be aggregated before the shuffle.
    """
    joined = join_lookup(
        df.select("post_id", "words"), duplicate_posts, ["post_id"], "left"
    )
    bigrams = array_distinct(ngrams(col("words"), 2, 2))
    may_repeat = col("n_rows").isNotNull() | (F.size(bigrams) < F.size("words") - 1)
    return joined.select("words", when(may_repeat, col("post_id")).alias("repeater"))


def _count_posts(occurrences: DataFrame) -> DataFrame:
    post_count = when(col("repeater").isNull(), col("count")).otherwise(1)
    counts_by_key = occurrences.groupBy("phrase", "repeater").count()
    return counts_by_key.groupBy("phrase").agg(F.sum(post_count).alias("n_posts"))


def _mark_maximal(frequent: DataFrame) -> DataFrame:
    """Add ``is_maximal``, true if no frequent phrase extends this one by a word at either end."""
    subphrase_length = count_words(col("phrase")) - 1
    subphrase_exprs = [
        call_function("substring_index", col("phrase"), lit(" "), n)
        for n in (subphrase_length, -subphrase_length)
    ]
    subphrases = frequent.select(explode(array(*subphrase_exprs)).alias("phrase"))
    return (
        union_all(frequent, subphrases)
        .groupBy("phrase")
        .agg(
            count_words(col("phrase")).alias("n_words"),
            F.max("n_posts").alias("n_posts"),
            (count("*") == 1).alias("is_maximal"),
        )
        .filter(col("n_posts").isNotNull())
    )
