"""Licence detection with a positional inverted index, using only built-in Spark functions.

A single aggregation computes the corpus IDF of each template word. Each template is then indexed
by the highest-IDF words of its first key phrase. A document's words are looked up in the index, and
key phrases are verified wherever all of a template's postings imply the same start position. Only
required words are indexed, so the lookup has no false negatives. The scan requires no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    col,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    ifnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tonemill.functions.arrays import bind, dictionary, tally
from tonemill.functions.text import lower
from tonemill.llm.frames import unique_column_name
from tonemill.llm.license_notices import DECLARATIONS, NOTICES, Template
from tonemill.operators.frames import compute_once, explode_items

# Runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# Offsets are in words, relative to the start of the template's first key phrase.
_ENTRY_SCHEMA = (
    "struct<label: string, n_postings: int, first: int, last: int,"
    " phrases: array<struct<first: int, last: int, text: string>>,"
    " words: array<struct<word: string, idf: double>>, idf: double>"
)


def extract_words(text: Column) -> Column:
    """Split text into lowercase words. Null text yields an empty array.

    In Spark, Unicode lowercasing is much faster than lowercasing only A-Z, and it does not change
    word boundaries. The Kelvin sign is the only non-ASCII character it maps to an ASCII letter.
    """
    return regexp_extract_all(lower(ifnull(text, lit(""))), lit(_WORD_PATTERN), 0)


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the index range of each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text.lower())):
        part_words = re.findall(_WORD_PATTERN, part)
        if i % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ValueError(f"A template needs a key phrase in braces: {template.text!r}")
    return words, phrases


@dataclass(frozen=True)
class LicenseIndex:
    """Licence templates and the IDF of their words. Index size depends only on the templates.

    Each template is indexed by ``rare_words`` words. Key phrases after the first may be up to
    ``slack`` words from their expected position. A match requires an IDF-weighted coverage of the
    template's words of at least ``min_score``.
    """

    templates: Sequence[Template]
    idf: Mapping[str, float]
    rare_words: int = 2
    slack: int = 4
    min_score: float = 0.6

    @staticmethod
    def fit(
        docs: DataFrame,
        templates: Sequence[Template] = DECLARATIONS + NOTICES,
        text_col: str = "text",
    ) -> LicenseIndex:
        """Build an index from the document frequency of each template word in ``docs``."""
        if not templates:
            raise ValueError("At least one template is required")
        vocabulary = sorted(
            {word for template in templates for word in _parse_template(template)[0]}
        )
        matched_words = array_intersect(extract_words(col(text_col)), lit(vocabulary))
        # Append an empty-string sentinel to each document to get the total count in the same pass.
        exploded = explode_items(docs, array_append(matched_words, ""), "word")
        counts = dict(exploded.groupBy("word").count().collect())
        n_docs = counts.get("", 0)
        idf = {
            word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
            for word in vocabulary
        }
        return LicenseIndex(tuple(templates), idf)

    def _tables(self) -> tuple[list[dict], dict[str, list[dict]]]:
        """Build a verification entry for each template and a posting list for each rare word."""
        entries, postings = [], {}
        for template_id, template in enumerate(self.templates):
            words, phrases = _parse_template(template)
            anchor = phrases[0].start
            rarest = sorted(phrases[0], key=lambda i: -self.idf[words[i]])[
                : self.rare_words
            ]
            for i in rarest:
                posting = {"template": template_id, "offset": i - anchor}
                postings.setdefault(words[i], []).append(posting)
            phrase_windows = [
                {
                    "first": phrase[0] - anchor - slack,
                    "last": phrase[-1] - anchor + slack,
                    "text": f" {' '.join(words[i] for i in phrase)} ",
                }
                for phrase, slack in zip(phrases, [0] + [self.slack] * len(phrases))
            ]
            word_weights = [
                {"word": word, "idf": self.idf[word]} for word in dict.fromkeys(words)
            ]
            entries.append(
                {
                    "label": template.label,
                    "n_postings": len(rarest),
                    "first": -anchor - self.slack,
                    "last": len(words) - 1 - anchor + self.slack,
                    "phrases": phrase_windows,
                    "words": word_weights,
                    "idf": sum(word["idf"] for word in word_weights),
                }
            )
        return entries, postings

    def notices(self, words: Column) -> Column:
        """Find notices in a word array, as (``start``, ``template``, ``label``, ``score``)."""
        entries, postings = self._tables()
        templates = from_json(lit(json.dumps(entries)), f"array<{_ENTRY_SCHEMA}>")
        get_postings = dictionary(postings, "array<struct<template: int, offset: int>>")

        def get_candidates(word: Column, position: Column) -> Column:
            return transform(
                get_postings(word),
                lambda posting: struct(
                    (position - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        def filter_by_hit_count(hits: Column) -> Column:
            return F.filter(
                hits["items"],
                lambda candidate, i: hits["counts"][i]
                == templates[candidate.template].n_postings,
            )

        def get_context(candidate: Column, window: Column) -> Column:
            positions = sequence(
                candidate.start + window["first"], candidate.start + window["last"]
            )
            return array_compact(transform(positions, lambda i: get(words, i)))

        def has_key_phrases(candidate: Column) -> Column:
            def contains_phrase(phrase: Column) -> Column:
                context = concat_ws(
                    " ", lit(""), get_context(candidate, phrase), lit("")
                )
                return context.contains(phrase.text)

            return forall(templates[candidate.template].phrases, contains_phrase)

        def score_candidate(candidate: Column) -> Column:
            entry = templates[candidate.template]
            missing_words = bind(
                get_context(candidate, entry),
                lambda context: F.filter(
                    entry.words, lambda w: ~array_contains(context, w.word)
                ),
            )
            missing_idf = aggregate(
                missing_words, lit(0.0), lambda acc, word: acc + word.idf
            )
            return candidate.withField("label", entry.label).withField(
                "score", 1 - missing_idf / entry.idf
            )

        candidates = bind(
            tally(flatten(array_compact(transform(words, get_candidates)))),
            filter_by_hit_count,
        )
        scored = transform(F.filter(candidates, has_key_phrases), score_candidate)
        has_rare_word = size(array_intersect(words, lit(sorted(postings)))) > 0
        accepted = F.filter(scored, lambda notice: notice.score >= self.min_score)
        return when(has_rare_word, accepted).otherwise(array())


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels from an array of notices."""
    return sort_array(array_distinct(notices["label"]))


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, all ``notices``, their labels as ``licenses``, and the maximum ``score``.

    In each notice, ``start`` is the zero-based word offset of the first key phrase, ``template`` is
    the position in ``index.templates``, and ``score`` is the IDF-weighted fraction of template words
    in the surrounding window. Notices are sorted by start and template, and overlaps are kept.

    Each row's full text is scanned independently, so duplicates are preserved and empty input gives
    empty output. Null or empty text has no words, no notices and a score of 0. Existing columns
    with the output names are overwritten.
    """
    words_col = unique_column_name(docs, "words")
    tokenized = compute_once(docs, words_col, extract_words(col(text_col)))
    scanned = compute_once(tokenized, "notices", index.notices(col(words_col)))
    return scanned.withColumns(
        {
            "n_words": size(words_col).cast("long"),
            "licenses": distinct_labels(col("notices")),
            "score": zeroifnull(array_max("notices.score")),
        }
    ).drop(words_col)
