"""Part-of-speech (POS) aware lemmatization, including words missing from the dictionary.

Corpus statistics take the place of a tagger model:

1. Neighbouring function words tag many tokens as a noun, verb or adjective.
2. Untagged tokens fall back to the word's most frequent tag in the corpus.
3. For an unknown word, suffix rules generate candidate lemmas. Candidates found in the dictionary
   or corpus are preferred, then those shared by the most other inflected words. Without such
   evidence a word is unchanged, unless it is tagged as a verb or looks plural and is not a name.
4. The tag selects the lemma: 'the meeting' keeps its suffix, and "we're meeting" becomes 'meet'.

The learned lexicon can be saved so that all jobs produce the same lemmas for a given text.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from tonemill.functions import text
from tonemill.functions.arrays import dictionary
from tonemill.functions.roles import (
    ADJECTIVE,
    LEADING,
    NOUN,
    OPEN,
    ROLES,
    VERB,
    clause_tokens,
    pos_tags,
)
from tonemill.operators.frames import compute_once, explode_items
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.lookups import WordMap
from tonemill.sources.files import Location, publishing
from tonemill.sources.scratch import materialize

_PLURAL = "plural"
_PARTICIPLE = "participle"
_DEGREE = "degree"

# Stem endings that have dropped a silent e, as in charging, rattled, saving, comparing and making.
_SILENT_E_STEM_PATTERN = (
    r"\w[dr]g|\w[bcdfgkptz]l|\w[aeiou][sz]|\w\w[cuv]"
    r"|[^aeiou](?:a[dgkmprt]|i[bdklnpr]|o[dkt]|u[dlmrt])"
)
# A short one-syllable stem would have doubled its consonant, so it must also have dropped an e.
_SHORT_STEM_PATTERN = r"[^aeiou]*(?:(?<=q)u)?[aeiou][bdgmnpt]"

# English suffix rules as (inflection, pattern, replacement). Ties go to the first matching rule.
# The lookaheads require a vowel before the suffix, which excludes words like 'bring' and 'shed'.
_SUFFIX_RULES = (
    (_PLURAL, r"(\w{2,})ies", "$1y"),
    (_PLURAL, r"(\w+(?:ss|sh|ch|x|zz))es", "$1"),
    (_PLURAL, r"(\w{2,}[^s])s", "$1"),
    (_PLURAL, r"(\w+[sz]|\w+o)es", "$1"),
    (_PARTICIPLE, r"(\w{2,})ied", "$1y"),
    (_PARTICIPLE, r"(\w+[aeiou]([bdgmnprt]))\2(?:ed|ing)", "$1"),
    (_PARTICIPLE, rf"(\w*(?:{_SILENT_E_STEM_PATTERN}))(?:ed|ing)", "$1e"),
    (_PARTICIPLE, rf"({_SHORT_STEM_PATTERN})(?:ed|ing)", "$1e"),
    (
        _PARTICIPLE,
        rf"(?!{_SHORT_STEM_PATTERN}ed)(?=[^aeiouy]*+\w{{3}})(\w{{2,}}[^e])ed",
        "$1",
    ),
    (
        _PARTICIPLE,
        rf"(?!{_SHORT_STEM_PATTERN}ing)(?=[^aeiouy]*+\w{{4}})(\w{{2,}})ing",
        "$1",
    ),
    (_PARTICIPLE, r"(?=[^aeiouy]*+\w{3})(\w+[^e]e)d", "$1"),
    (_PARTICIPLE, r"(?=[^aeiouy]*+\w{4})(\w{2,})ing", "$1e"),
    (_DEGREE, r"(\w{2,})i(?:er|est)", "$1y"),
    (_DEGREE, r"(\w+[aeiou]([bdgmnpt]))\2(?:er|est)", "$1"),
    (_DEGREE, r"(\w{3,})(?:er|est)", "$1"),
    (_DEGREE, r"(\w{2,}e)(?:r|st)", "$1"),
)

# Plural suffixes that almost never occur in base forms.
_UNAMBIGUOUS_PLURAL_PATTERN = r"(?:ies|xes|ches|shes|sses)\z"
# Plural suffixes, except in proper nouns. Many base forms end in -as, -is, -os, -us or -ics.
_LIKELY_PLURAL_PATTERN = r"(?<![aiou]|ic)s\z"
# A candidate this many times rarer than its inflected form may be a typo, so it is not evidence.
_TYPO_RATIO = 100

_SETTINGS_FILE = "_lemmatizer.json"

# Words that look inflected but are not.
_INVARIANT_WORDS = """
    always besides news perhaps series sometimes species towards
    anything during evening everything morning nothing something
""".split()

# Common adjectives whose comparatives are recognized even if the corpus lacks their base form.
_GRADABLE_ADJECTIVES = """
    big bright cheap cold dark deep easy fast few great happy hard heavy high hot large late long
    loud low new nice old quick quiet safe sharp short slim slow small smart soft strong thick thin
    ugly warm weak wide
""".split()

# Verb forms that are also nouns or adjectives, mapped to their non-verb lemma.
_HOMOGRAPHS = {"leaves": "leaf", "lives": "life", "shelves": "shelf"} | {
    word: word
    for word in "bit broken felt frozen ground left lost rose saw shot stuck thought worn".split()
}


class ContextLemmatizer(Lemmatizer):
    """Lemmatizer backed by a dictionary and a ``lexicon`` of lemmas per word and POS tag.

    The output depends only on the input text and the lexicon. Words absent from both the training
    corpus and the dictionary are left unchanged.
    """

    def __init__(
        self, lexicon: DataFrame, forms: DataFrame, stop_words: Collection[str] = ()
    ):
        super().__init__(forms, stop_words)
        self._lexicon = lexicon

    @classmethod
    def learn(
        cls, corpus: DataFrame, forms: DataFrame, stop_words: Collection[str] = ()
    ) -> ContextLemmatizer:
        """Fit a lemmatizer on the ``text`` column of the corpus."""
        forms = forms.select("form", text.lower(col("lemma")).alias("lemma"))
        words = _build_vocabulary(_with_pos_tags(corpus.select("text")), forms)
        vocabulary = materialize(
            words.join(_count_lowercase_occurrences(corpus), "word", "left")
        )
        return cls(materialize(_lexicon(vocabulary, stop_words)), forms, stop_words)

    def save(self, path: str) -> None:
        """Save this lemmatizer to a new directory that ``load`` can read."""
        with publishing(Location(self._lexicon.sparkSession, path)) as staging_dir:
            self._lexicon.write.parquet((staging_dir / "lexicon").path)
            self._forms.write.parquet((staging_dir / "forms").path)
            (staging_dir / _SETTINGS_FILE).write_json({"stop_words": self._dropped})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContextLemmatizer:
        model_dir = Location(spark, path)
        if not (model_dir / _SETTINGS_FILE).exists():
            raise ValueError(f"No lemmatizer was found in {path}")
        lexicon, forms = (
            spark.read.parquet((model_dir / name).path) for name in ("lexicon", "forms")
        )
        return cls(
            lexicon, forms, (model_dir / _SETTINGS_FILE).read_json()["stop_words"]
        )

    @cached_property
    def _choices(self) -> WordMap:
        return WordMap(self._lexicon)

    def with_lemmas(self, df: DataFrame) -> DataFrame:
        candidates = self._choices.translate(
            _with_pos_tags(df), col("_tokens"), "lemmas"
        )

        def select_lemma(lemmas_by_tag: Column, index: Column) -> Column:
            return coalesce(lemmas_by_tag[col("_roles")[index]], col("_tokens")[index])

        filtered_lemmas = text.remove_stop_words(
            transform("lemmas", select_lemma), [text.BREAK, *self._dropped]
        )
        return candidates.withColumn("lemmas", array_join(filtered_lemmas, " ")).drop(
            "_tokens", "_roles"
        )


def _with_pos_tags(df: DataFrame) -> DataFrame:
    tokenized = compute_once(df, "_tokens", clause_tokens(col("text")))
    return compute_once(tokenized, "_roles", pos_tags(col("_tokens")))


def _build_vocabulary(tagged: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``usual`` tag, ``listed`` lemma and ``is_base``."""
    occurrences = tagged.select(
        inline(arrays_zip("_tokens", "_roles")).alias("word", "role")
    )
    n_noun, n_verb, n_adjective = (
        count_if(col("role") == tag) for tag in (NOUN, VERB, ADJECTIVE)
    )
    dominant_tag = (
        # A few tagged occurrences are not reliable evidence for a word that is mostly untagged.
        when(4 * (n_noun + n_verb + n_adjective) <= count("role"), OPEN)
        # Adjectives also follow determiners, so a modest share of adjective tags is enough.
        .when(5 * n_adjective > n_noun + n_verb, ADJECTIVE)
        .when(n_noun > n_verb, NOUN)
        .otherwise(VERB)
    )
    dictionary_entries = forms.select(
        col("form").alias("word"), col("lemma").alias("listed")
    )
    base_forms = forms.select(
        col("lemma").alias("word"), lit(True).alias("is_base")
    ).distinct()
    return (
        occurrences.groupBy("word")
        .agg(dominant_tag.alias("usual"), count("*").alias("n"))
        .join(dictionary_entries.join(base_forms, "word", "full"), "word", "full")
        .fillna({"usual": OPEN, "is_base": False})
    )


def _count_lowercase_occurrences(corpus: DataFrame) -> DataFrame:
    """Count lowercase occurrences of each ``word`` ending in s, to help rule out proper nouns."""
    occurrences = explode_items(
        corpus, text.extract_matches(col("text"), r"(?<!\w)[a-z]++(?<=s)(?!\w)"), "word"
    )
    return occurrences.groupBy("word").agg(count("*").alias("n_lower"))


def _candidate_lemmas(word: Column) -> Column:
    """Return the suffix rules' candidate lemmas as structs of ``base`` and ``inflection``."""
    candidates = [
        when(
            word.rlike(rf"\A{pattern}\z"),
            struct(
                regexp_replace(word, rf"\A{pattern}\z", replacement).alias("base"),
                lit(inflection).alias("inflection"),
            ),
        )
        for inflection, pattern, replacement in _SUFFIX_RULES
    ]
    return array_distinct(array_compact(array(*candidates)))


def _infer_lemmas(vocabulary: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Infer the best ``base`` for each unknown inflected word; ``backed`` flags supporting evidence."""
    word = col("word")
    unknown = vocabulary.filter(
        col("listed").isNull() & ~col("is_base") & ~word.isin(_INVARIANT_WORDS)
    )
    # A word that has its own plural, such as 'lens' with 'lenses', is already a base form.
    singulars = vocabulary.filter(word.endswith("ses")).select(
        left(word, length(word) - 2)
    )
    unknown = unknown.join(singulars.toDF("word"), "word", "left_anti")
    candidates = unknown.select(
        "word", "n", posexplode(_candidate_lemmas(word))
    ).select("*", "col.*")
    # The number of suffix rules bounds the words per base, so these window partitions are tiny.
    candidates = candidates.withColumn(
        "relatives", count("*").over(Window.partitionBy("base")) - 1
    )
    base_stats = vocabulary.selectExpr(
        "word AS base", "is_base", "usual AS base_role", "n AS base_n"
    )
    is_gradable = (col("base_role") == ADJECTIVE) | col("base").isin(
        _GRADABLE_ADJECTIVES
    )
    is_degree = col("inflection") == _DEGREE
    valid_candidates = candidates.join(base_stats, "base", "left").filter(
        ~is_degree | is_gradable
    )
    is_listed = col("is_base").eqNullSafe(True) | col("base").isin(*stop_words)
    is_attested = (
        is_degree | is_listed | (_TYPO_RATIO * zeroifnull("base_n") > col("n"))
    )
    rank_key = struct(is_listed, is_attested, "relatives", -col("pos"))
    candidate = struct(
        "base", "inflection", (is_attested | (col("relatives") > 0)).alias("backed")
    )
    best = valid_candidates.groupBy("word").agg(
        max_by(candidate, rank_key).alias("guess")
    )
    return best.select("word", "guess.*")


def _lexicon(vocabulary: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Map each ``word`` to its lemma per POS tag in ``value``, omitting words that never change."""
    word, listed_lemma, has_evidence, inflection = map(
        col, ("word", "listed", "backed", "inflection")
    )
    is_common_noun = 4 * zeroifnull("n_lower") > zeroifnull("n")
    looks_plural = word.rlike(_UNAMBIGUOUS_PLURAL_PATTERN) | (
        is_common_noun & word.rlike(_LIKELY_PLURAL_PATTERN)
    )
    is_plural = (inflection == _PLURAL) & (has_evidence | looks_plural)
    possessive_base = when(word.endswith("'s"), left(word, length(word) - 2))
    stop_word = when(word.isin(*stop_words), word)

    def resolve_lemma(use_inferred: Column) -> Column:
        return coalesce(
            listed_lemma, col("fixed"), when(use_inferred, col("base")), word
        )

    non_verb_lemma = coalesce(
        dictionary(_HOMOGRAPHS, "string")(word), when(word.rlike(r"(?:ing|ed)\z"), word)
    )
    is_degree = inflection == _DEGREE
    noun, verb, adjective, dominant_tag = map(
        col, ("noun", "verb", "adjective", "usual")
    )
    entries = (
        vocabulary.join(_infer_lemmas(vocabulary, stop_words), "word", "left")
        .withColumn("fixed", coalesce(stop_word, possessive_base))
        .withColumn(
            "noun", coalesce(non_verb_lemma, resolve_lemma(is_plural | is_degree))
        )
        .withColumn(
            "verb", resolve_lemma(is_plural | is_degree | (inflection == _PARTICIPLE))
        )
        .withColumn(
            "adjective",
            coalesce(
                non_verb_lemma, resolve_lemma(is_degree | (is_plural & has_evidence))
            ),
        )
    )
    lemmas_by_tag = {
        NOUN: noun,
        VERB: verb,
        ADJECTIVE: adjective,
        LEADING: when(dominant_tag == ADJECTIVE, adjective)
        .when(word.endswith("ing") | (dominant_tag != NOUN), verb)
        .otherwise(noun),
        OPEN: when(dominant_tag == ADJECTIVE, adjective)
        .when(dominant_tag == VERB, verb)
        .when(dominant_tag == NOUN, noun)
        .otherwise(resolve_lemma(is_plural | has_evidence)),
    }
    lemmas = entries.select(
        "word", array(*[lemmas_by_tag[tag] for tag in ROLES]).alias("value")
    )
    return lemmas.filter(exists("value", lambda lemma: lemma != word))
