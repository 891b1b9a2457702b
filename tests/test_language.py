"""Tests for context-aware lemmatization, aspect polarity and theme discovery on synthetic text."""

import random

from tests.support import assert_rows, to_sorted_rows, settings
from tonemill.operators.aspects import aspect_polarity
from tonemill.operators.context_lemmas import ContextLemmatizer
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.lookups import INLINE_ENTRIES
from tonemill.operators.themes import discover_themes
from tonemill.operators.topics import Topics
from tonemill.sources.word_lists import (
    FUNCTION_WORDS,
    create_irregular_forms_df,
    keyword_table,
)


def test_lemma_depends_on_part_of_speech(spark, table, tmp_path):
    cases = {
        "I saw the saw": "i see the saw",
        "We left on the left": "we leave on the left",
        "She leaves the leaves": "she leave the leaf",
        "We're meeting at the team meeting.": "we're meet at the team meeting",
        "It broke my broken screen": "it break my broken screen",
        "So confusing, very tired": "so confusing very tired",
        "The batteries, the boxes and the lenses; a lens": (
            "the battery the box and the lens a lens"
        ),
        "They stopped charging": "they stop charge",
        "He tried, it rattled": "he try it rattle",
        "Comparing prices. Update announced for May": "compare price update announce for may",
        "What a price": "what a price",
        "This crashed again": "this crash again",
        "The update that failed": "the update that fail",
        "This stopped working": "this stop work",
        "Those vanished overnight": "those vanish overnight",
        "Version 2 rebooted": "version 2 reboot",
        "On this cracked lid": "on this cracked lid",
        "tired of waiting": "tired of wait",
        "thanks for fixing it": "thank for fix it",
        "Sold without asking": "sell without ask",
        "a &quot;word&quot; he 'quoted'": "a word he quote",
        "The bias in Texas is chaos for James": "the bias in texas be chaos for james",
        "We hoped for hope": "we hope for hope",
        "A larger charger got bigger": "a large charger get big",
        "The news always has nothing on the status": "the news always have nothing on the status",
        "The phone's 'best' thing": "the phone good thing",
        "They need speed to sing": "they need speed to sing",
        "Zorbling, it zorbled, it zorbles": "zorble it zorble it zorble",
        "": "",
        None: "",
    }
    texts_df = table([(text,) for text in cases], "text string")
    lemmatizer = ContextLemmatizer.learn(texts_df, create_irregular_forms_df(spark))
    assert dict(to_sorted_rows(lemmatizer.with_lemmas(texts_df))) == cases

    lemmatizer.save(str(tmp_path / "saved"))
    with settings(spark, {INLINE_ENTRIES: 0}):
        loaded_lemmatizer = ContextLemmatizer.load(spark, str(tmp_path / "saved"))
        actual = to_sorted_rows(
            loaded_lemmatizer.with_lemmas(texts_df.filter("text LIKE 'Comparing%'"))
        )
    assert len(actual) == 1 and set(actual) <= cases.items()


def test_stop_words_are_matched_on_lemma(spark, table):
    texts_df = table([("Let's see: the phones were the best",)], "text string")
    stop_words = ["be", "the", "phone", "let's"]
    lemmatizer = ContextLemmatizer.learn(
        texts_df, create_irregular_forms_df(spark), stop_words
    )
    assert to_sorted_rows(lemmatizer.with_words(texts_df).select("words")) == [
        (["see", "good"],)
    ]


def test_themes_recover_known_subjects_despite_duplicate_posts(table):
    rng = random.Random(5)
    subjects = {0: "battery", 1: "camera", 2: "parcel"}
    posts = [
        (label, [*rng.sample([f"{subject}{n}" for n in range(9)], 4), "really"])
        for label, subject in subjects.items()
        for _ in range(100 + label)
    ]
    posts += [posts[0]] * 300 + [(None, []), (1, ["unique"])]
    themes_df = discover_themes(table(posts, "label int, words array<string>"))
    actual = to_sorted_rows(
        themes_df.select(
            "theme", "n_posts", "n_negative", "n_positive", "n_neutral", "phrases"
        )
    )
    assert [row[:5] for row in actual] == [
        (None, 2, 0, 1, 0),
        (1, 400, 400, 0, 0),
        (2, 102, 0, 0, 102),
        (3, 101, 0, 101, 0),
    ]
    for subject, (*_, phrases) in zip(("battery", "parcel", "camera"), actual[1:]):
        assert all(subject in phrase for phrase in phrases.split(", "))


def test_themes_separate_large_subjects_with_overlapping_words_and_posts(table):
    rng = random.Random(6)
    subjects = ["battery", "camera", "parcel", "screen"]

    def make_sentence(subject: str) -> list[str | None]:
        return [
            "not",
            *(f"{subject}{n}" for n in rng.sample(range(40), 6)),
            "thing",
            None,
        ]

    subject_samples = [rng.sample(subjects, rng.randint(1, 2)) for _ in range(1_500)]
    posts = [
        (0, [word for subject in sample for word in make_sentence(subject)])
        for sample in subject_samples
    ]
    assert (
        len({bigram for _, words in posts for bigram in zip(words, words[1:])}) > 4_000
    )
    themes = to_sorted_rows(
        discover_themes(table(posts, "label int, words array<string>"))
    )
    actual = [
        ([s for s in subjects if s in phrases], n) for _, phrases, n, *_ in themes
    ]
    assert sorted(actual) == [
        ([s], sum(s in sample for sample in subject_samples)) for s in subjects
    ]


def test_aspect_polarity_extracts_nouns_and_compares_across_topics(spark, table, model):
    texts = ["Zorb: the new screen is so bad. It never starts."] * 2
    texts += [
        "The screen on my quix is good! The screen of a zorb is good",
        "The screen is bad",
    ]
    texts += [
        "Quix or zorb? A box for the screen",
        "My quix lid is very slow",
        "quix: the lid",
    ]
    topics = Topics(keyword_table(spark, ["zorb", "quix"]))
    lemmatizer = Lemmatizer(
        create_irregular_forms_df(spark), [*FUNCTION_WORDS, "zorb", "quix"]
    )
    archive_df = table([(text,) for text in texts], "text string")
    assert_rows(
        aspect_polarity(archive_df, topics, lemmatizer, model, min_sentences=2),
        [
            ("quix", "lid", 2, 0, 0, -1.0, None),
            ("quix", "screen", 0, 1, 1, 0.5, -1 / 3),
            ("zorb", "screen", 2, 1, 1, -0.25, 1.0),
        ],
    )


def test_texts_without_shared_words_have_no_theme(table):
    themes_df = discover_themes(
        table([(0, ["alone"])], "label int, words array<string>")
    )
    assert to_sorted_rows(themes_df.select("theme", "n_posts")) == [(None, 1)]
