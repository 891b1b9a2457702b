"""Aspects: the things about a topic that people praise or blame, such as its battery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    col,
    explode,
    get,
    inline_outer,
    size,
    try_divide,
    when,
)

from tonemill.functions import roles, text
from tonemill.functions.labels import (
    COUNT_COLUMNS,
    NEGATIVE,
    POSITIVE,
    count_by_label,
    net_polarity,
    total_count,
)
from tonemill.models.classifier import Classifier
from tonemill.operators.frames import compute_once
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.lookups import join_lookup
from tonemill.operators.topics import Topics
from tonemill.sources.scratch import materialize

# Names of days and months are used like nouns, but are proper ones.
_CALENDAR_WORDS = """
    monday tuesday wednesday thursday friday saturday sunday
    january february march april may june july august september october november december
""".split()


def extract_aspect_nouns(rows: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Each base form, as ``aspect``, that the texts use as a noun more than in any other role."""
    split = compute_once(
        rows.select("text"), "tokens", roles.clause_tokens(col("text"))
    )
    tagged = split.select(
        arrays_zip("tokens", roles.head_pos_tags(col("tokens"))).alias("uses")
    )
    uses = tagged.select(inline_outer("uses").alias("text", "role"))
    tallied = uses.groupBy("text", "role").count()
    by_lemma = lemmatizer.with_words(tallied).filter(size("words") == 1)

    def as_role(*wanted: int) -> Column:
        return F.sum(when(col("role").isin(*wanted), col("count")).otherwise(0))

    nouns = as_role(roles.NOUN)
    others = as_role(roles.VERB, roles.ADJECTIVE)
    # A few stray cues say nothing about a word that mostly stands without any.
    is_noun = (nouns > others) & (5 * nouns > F.sum("count"))
    judged = by_lemma.groupBy(get("words", 0).alias("aspect")).agg(
        is_noun.alias("is_noun")
    )
    is_word = col("aspect").rlike(r"\A[a-z]{3,}\z") & ~col("aspect").isin(
        _CALENDAR_WORDS
    )
    return judged.filter(col("is_noun") & is_word).select("aspect")


def aspect_polarity(
    rows: DataFrame,
    topics: Topics,
    lemmatizer: Lemmatizer,
    model: Classifier,
    min_sentences: int = 5,
) -> DataFrame:
    """For each topic and aspect that share enough sentences, the polarity of those sentences.

    Each sentence is scored alone. It belongs to the topics that it mentions, or else to those of
    its whole text. ``net_others`` is the net polarity of the aspect's sentences on other topics
    only.
    """
    on_topic = topics.mentioning(rows.select("text")).withColumnRenamed(
        "topics", "of_text"
    )
    sentences = on_topic.withColumn("text", explode(text.sentences(col("text"))))
    inherited = when(size("topics") > 0, col("topics")).otherwise(col("of_text"))
    assigned = (
        topics.with_topics(sentences).withColumn("topics", inherited).drop("of_text")
    )
    scored = model.score(lemmatizer.with_words(assigned), keep=["topics", "words"])
    # The null topic counts each sentence once, however many topics it has.
    counts = materialize(
        scored.withColumn("aspect", explode(array_distinct("words")))
        .withColumn("topic", explode(array_append("topics", None)))
        .groupBy("topic", "aspect")
        .agg(*count_by_label(col("prediction")))
    )
    overall = counts.filter(col("topic").isNull()).select(
        "aspect", array(*COUNT_COLUMNS).alias("all")
    )
    aspects = materialize(
        overall.join(extract_aspect_nouns(rows, lemmatizer), "aspect")
    )
    frequent = counts.filter(
        col("topic").isNotNull() & (total_count() >= min_sentences)
    )
    others = [col("all")[label] - col(name) for label, name in enumerate(COUNT_COLUMNS)]
    return join_lookup(frequent, aspects, ["aspect"]).select(
        "topic",
        "aspect",
        *COUNT_COLUMNS,
        net_polarity().alias("net"),
        try_divide(others[POSITIVE] - others[NEGATIVE], sum(others)).alias(
            "net_others"
        ),
    )
