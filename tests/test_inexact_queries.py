"""Check that hashed, approximate and iterative queries are within tolerance of exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.support import assert_rows, to_sorted_rows, run_sql, stored
from tonemill.functions.arrays import hash_bucket
from tonemill.models.features import DEFAULT_BUCKETS
from tonemill.operators.context_lemmas import ContextLemmatizer
from tonemill.plans import evaluation, opinions, scoring, text, training
from tonemill.plans import sql_parts as sql
from tonemill.plans.evaluation_sql import SCORE_HOLDOUT
from tonemill.plans.inputs import Inputs
from tonemill.plans.selection_sql import SCAN_LABELED_CSV
from tonemill.plans.text_sql import LEMMATIZE
from tonemill.sources.word_lists import create_irregular_forms_df


@pytest.fixture(scope="module")
def larger(data_dir) -> str:
    return str(data_dir / "sf0.01")


def stop_list(tables_dir) -> set[str]:
    return {row["word"] for row in stored(tables_dir, "stop_words")}


def read_english_posts(tables_dir) -> list[dict]:
    return [
        row
        for row in stored(tables_dir, "posts")
        if row["lang"] == "en" and row["text"]
    ]


def hash_examples(table, examples, n_buckets):
    """Return the examples with each term replaced by its hash bucket."""
    terms_df = table(
        {(term,) for _, terms in examples for term in terms}, "term string"
    )
    buckets = dict(
        to_sorted_rows(terms_df.select("term", hash_bucket(col("term"), n_buckets)))
    )
    return [(label, [buckets[term] for term in terms]) for label, terms in examples]


def test_hashed_features_count_terms_per_bucket(spark, table, tables):
    stop_words = stop_list(tables)
    posts = [row for row in stored(tables, "train_posts") if row["text"]]
    tokenized = [(row["row_id"], plain.terms(row["text"], stop_words)) for row in posts]
    expected = [
        (
            row_id,
            len(buckets),
            sorted(set(buckets)),
            [float(n) for _, n in sorted(Counter(buckets).items())],
        )
        for row_id, buckets in hash_examples(table, tokenized, DEFAULT_BUCKETS)
    ]
    assert_rows(training.hashed_features(spark, tables), expected)


def test_hashed_scores_match_reference_model(spark, table, tables):
    stop_words = stop_list(tables)
    hashed_train = hash_examples(
        table,
        plain.examples(stored(tables, "train_posts"), stop_words),
        DEFAULT_BUCKETS,
    )
    model = plain.HashedNaiveBayes(hashed_train, DEFAULT_BUCKETS)
    posts = [
        (row, plain.terms(row["text"], stop_words))
        for row in read_english_posts(tables)
    ]
    expected = [
        (
            row["post_id"],
            row["text"],
            model.predict(buckets),
            *model.probabilities(buckets),
        )
        for row, buckets in hash_examples(table, posts, DEFAULT_BUCKETS)
    ]
    assert_rows(scoring.score_posts_hashed(spark, tables), expected)


def test_hash_width_sweep_matches_separate_fits(spark, table, larger):
    stop_words = stop_list(larger)
    train, test = (
        plain.examples(stored(larger, t), stop_words)
        for t in ("train_posts", "test_posts")
    )
    n_terms = len({term for _, terms in train for term in terms})
    expected = []
    for n_buckets in (16384, 65536, 262144, 1048576):
        hashed_train = hash_examples(table, train, n_buckets)
        n_occupied = len({bucket for _, buckets in hashed_train for bucket in buckets})
        assert n_occupied >= 0.95 * n_buckets * (1 - math.exp(-n_terms / n_buckets))
        accuracy = plain.HashedNaiveBayes(hashed_train, n_buckets).accuracy(
            hash_examples(table, test, n_buckets)
        )
        expected.append((n_buckets, n_terms, n_occupied, len(test), accuracy))
    assert_rows(evaluation.hash_width_sweep(spark, larger), expected)


def test_challenger_accuracy_is_close_to_naive_bayes(spark, larger):
    actual = to_sorted_rows(training.train_challenger(spark, larger))
    assert [row[:3] for row in actual] == [
        row[:3] for row in to_sorted_rows(run_sql(SCORE_HOLDOUT, larger))
    ]
    n_correct_diff = sum(
        (baseline == label) - (challenger == label)
        for _, label, baseline, challenger, _ in actual
    )
    assert n_correct_diff / len(actual) <= 0.05
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in actual)


def test_frequent_phrases_are_within_error_bound(spark, larger):
    lemmas = {row["form"]: row["lemma"] for row in stored(larger, "lemma_forms")}
    stop_words = stop_list(larger)
    exact_counts = Counter()
    for post in read_english_posts(larger):
        exact_counts.update(
            plain.reference_ngrams(
                plain.reference_phrase_words(post["text"], lemmas, stop_words), 2
            )
        )
    error_bound = exact_counts.total() / 4000
    actual = to_sorted_rows(opinions.approx_frequent_phrases(spark, larger))
    assert {phrase for phrase, *_ in actual} >= {
        p for p, n in exact_counts.items() if n >= 2 * error_bound
    }
    for phrase, estimate, total in actual:
        assert total == exact_counts.total()
        assert (
            exact_counts[phrase] >= error_bound >= abs(estimate - exact_counts[phrase])
        )


def test_vocabulary_size_is_within_five_percent(spark, larger):
    stop_words = stop_list(larger)
    tokenized = [
        plain.tokens(post["text"], stop_words) for post in read_english_posts(larger)
    ]
    actual = to_sorted_rows(evaluation.approx_vocabulary_size(spark, larger))
    assert [order for order, *_ in actual] == [1, 2, 3]
    for order, n_occurrences, n_distinct in actual:
        ngrams = [
            ngram
            for tokens in tokenized
            for ngram in plain.reference_ngrams(tokens, order)
        ]
        assert n_occurrences == len(ngrams)
        assert n_distinct == pytest.approx(len(set(ngrams)), rel=0.05)


def test_topic_reach_is_within_five_percent(spark, larger):
    statement = sql.query(
        sql.TRACKED_SCORES,
        f"""SELECT topic, prediction, coalesce(day::VARCHAR, 'all'), count(*),
                   count(DISTINCT author_id)
            FROM (SELECT *, {sql.utc_day("created_at")} AS day FROM {sql.by_topic("scored")})
            GROUP BY topic, prediction, ROLLUP (day)""",
    )
    actual = to_sorted_rows(scoring.approx_topic_reach(spark, larger))
    expected = to_sorted_rows(run_sql(statement, larger))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05, abs=2
    )


def test_confidence_quantiles_are_within_one_percent_rank_error(spark, larger):
    select_sql = (
        f"SELECT {sql.utc_day('created_at')}, prediction, confidence FROM scored"
    )
    groups = defaultdict(list)
    for *group_key, value in to_sorted_rows(
        run_sql(sql.query(sql.scored(sql.ENGLISH_POSTS), select_sql), larger)
    ):
        groups[tuple(group_key)].append(value)
    actual = to_sorted_rows(scoring.approx_confidence_quantiles(spark, larger))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for day, prediction, n, *estimates in actual:
        values = sorted(groups[day, prediction])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_themes_cover_most_archived_posts(spark, tables):
    n_rows = len(stored(tables, "scored_archive"))
    themes_df = opinions.opinion_themes(spark, tables)
    sizes = dict(to_sorted_rows(themes_df.select("theme", "n_posts")))
    n_unassigned = sizes.pop(None)
    assert list(sizes) == list(range(1, len(sizes) + 1)) and len(sizes) > 5
    assert list(sizes.values()) == sorted(sizes.values(), reverse=True)
    assert n_unassigned < 0.1 * n_rows and sizes[1] <= n_rows - n_unassigned <= sum(
        sizes.values()
    )


def test_context_lemmas_recover_held_out_dictionary_per_token(spark, larger):
    held_out = {row["form"]: row["lemma"] for row in stored(larger, "lemma_forms")}
    texts_df = Inputs(spark, larger).read("scored_archive").select("text")
    actual = to_sorted_rows(
        ContextLemmatizer.learn(texts_df, create_irregular_forms_df(spark)).with_lemmas(
            texts_df
        )
    )
    tokenized = [
        (plain.tokens(raw_text), lemmas.split()) for raw_text, lemmas in actual
    ]
    aligned = [
        zip(tokens, lemmas)
        for tokens, lemmas in tokenized
        if len(tokens) == len(lemmas)
    ]
    matches = [
        held_out[word] == lemma
        for row in aligned
        for word, lemma in row
        if word in held_out
    ]
    assert len(aligned) > 0.95 * len(actual)
    assert sum(matches) / len(matches) > 0.9


def test_context_lemmas_preserve_all_posts_and_mostly_match_dictionary(spark, tables):
    actual = to_sorted_rows(text.lemmatize_in_context(spark, tables))
    reference = to_sorted_rows(run_sql(LEMMATIZE, tables))
    assert [key for key, _ in actual] == [key for key, _ in reference]
    actual_counts, reference_counts = (
        Counter(" ".join(row[1] for row in rows).split())
        for rows in (actual, reference)
    )
    assert (
        0.95 < (actual_counts & reference_counts).total() / reference_counts.total() < 1
    )
