"""Test queries on small synthetic datasets against hand-calculated results.

Unless a test overrides the training data, the model has one example each of 'bad', 'good' and
'box'. Each word then has likelihood 2/4 in its own class and 1/4 in the others, so each
occurrence doubles the odds of its class.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import to_arrow_table, assert_rows, at, to_sorted_rows
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.plans.catalog import QUERIES
from tonemill.sources.tables import SCHEMAS


def make_labeled_rows(*examples: tuple) -> list[tuple]:
    """Build labeled post rows from (label, text) or (label, text, search term) tuples."""
    return [
        (n, label, n, None, term[0] if term else None, None, text)
        for n, (label, text, *term) in enumerate(examples)
    ]


def archived(text: str, label: float = 0.0, dtm=None, loc=None, key: int = 0) -> tuple:
    return key, label, text, dtm, loc


def make_post(key: int, text: str, seconds: float = 0, lang: str = "en") -> tuple:
    return key, 1, at(seconds), at(seconds), lang, None, None, text


DEFAULT_TABLES = {
    "train_posts": make_labeled_rows((0, "bad"), (4, "good"), (2, "box")),
    "test_posts": make_labeled_rows(
        (0, "bad", " Zorb "),
        (0, "bad bad", "zorb"),
        (1, "bad", None),
        (4, "good good good", ""),
        (3, "unknown label", "zorb"),
        (0, "", "zorb"),
    ),
    "tracked_keywords": [("zorb", "z")],
}


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, output: str | None = None, **table_overrides: list[tuple]):
        for table_name, schema in SCHEMAS.items():
            records = (DEFAULT_TABLES | table_overrides).get(table_name, [])
            pq.write_table(
                to_arrow_table(records, schema), tmp_path / f"{table_name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path), *filter(None, [output]))

    return run_query


def test_calibration_bins(query):
    assert_rows(
        query("calibration_bins"),
        [
            (5, 2, 1 / 2, 1 / 2, 4, 3 / 4),
            (6, 1, 4 / 6, 1.0, 2, 1.0),
            (8, 1, 8 / 10, 1.0, 1, 1.0),
        ],
    )


def test_roc_auc_gives_ties_half_credit(query):
    expected = [(0, 2, 2, 3.5 / 4), (1, 2, 2, 3.5 / 4), (2, 0, 4, None)]
    assert_rows(query("roc_auc_by_class"), expected)


def test_class_report(query):
    assert_rows(
        query("holdout_class_report"),
        [
            (0, 2, 2, 0, 0, 3, 2 / 3, 1.0, 4 / 5),
            (1, 2, 1, 1, 0, 1, 1.0, 1 / 2, 2 / 3),
            (2, 0, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_holdout_examples_are_counted_when_training_set_is_empty(query):
    assert to_sorted_rows(query("holdout_class_report", train_posts=[])) == [
        (0, 2, 0, 0, 0, 0, None, 0.0, 0.0),
        (1, 2, 0, 0, 0, 0, None, 0.0, 0.0),
        (2, 0, 0, 0, 0, 0, None, None, None),
    ]
    auc_df = query("roc_auc_by_class", train_posts=[])
    assert to_sorted_rows(auc_df) == [(0, 2, 2, None), (1, 2, 2, None), (2, 0, 4, None)]


def test_accuracy_by_search_term(query):
    expected = [("no_query", 2, 1, 50.0, 75.0), ("zorb", 2, 2, 100.0, 75.0)]
    assert_rows(query("accuracy_by_search_term"), expected)


def test_each_fold_has_its_own_classes_and_vocabulary(query):
    examples = make_labeled_rows(
        (0, "bad"), (0, "bad"), (2, "box"), (None, "x"), (None, "x"), (1, "good")
    )
    expected = [(0, 2, 2, 2, 50.0), (1, 3, 1, 3, 100.0), (2, 3, 1, 2, 0.0)]
    assert_rows(query("cross_validate", train_posts=examples), expected)


def test_fully_pruned_vocabulary_falls_back_to_priors(query):
    examples = make_labeled_rows(
        (0, "bad"), (0, "bad"), (0, "ugh"), (1, "good"), (1, "good"), (1, "yay")
    )
    result_df = query("prune_vocabulary", train_posts=examples, test_posts=examples[2:])
    assert_rows(result_df, [(1, 4, 100.0), (2, 2, 75.0), (5, 0, 25.0), (20, 0, 25.0)])


def test_adaptation_uses_soft_labels_and_saves_model(spark, query, tmp_path):
    p_negative = 2 / 3
    for _ in range(5):
        negative_weight = p_negative
        # Prior times likelihood of 'bad' after adding one 'bad' soft-labeled across both classes.
        negative_score = (2 + p_negative) * (2 + p_negative) / (3 + p_negative)
        positive_score = (3 - p_negative) * (2 - p_negative) / (4 - p_negative)
        p_negative = negative_score / (negative_score + positive_score)
    result_df = query(
        "adapt_model_unlabeled",
        str(tmp_path / "out"),
        train_posts=make_labeled_rows((0, "bad"), (1, "good")),
        test_posts=make_labeled_rows((None, "bad")),
        posts=[make_post(1, "bad unheard"), make_post(2, "good", lang="fr")],
    )
    assert_rows(result_df, [(0, 0, p_negative, 1 - p_negative, 0.0)])
    saved_model = NaiveBayes.load(spark, str(tmp_path / "out/adapted-model"))
    assert saved_model.totals.examples == pytest.approx(
        [1 + negative_weight, 2 - negative_weight, 0]
    )


def test_retrain_gate_saves_original_and_retrained_models(spark, query, tmp_path):
    test_rows = make_labeled_rows(*[(0, "bad")] * 4, (1, "fine"))
    result_df = query("retrain_gate", str(tmp_path / "out"), test_posts=test_rows)
    assert_rows(
        result_df, [(80, 80.0, False, None, 3, 3), (95, 80.0, True, 100.0, 8, 4)]
    )
    saved_models = [
        NaiveBayes.load(spark, str(tmp_path / f"out/model-{threshold}"))
        for threshold in (80, 95)
    ]
    assert [model.totals.examples for model in saved_models] == [[1, 1, 1], [5, 2, 1]]


def test_trends_look_back_exactly_seven_days(query):
    timestamps = [at(0), at(days=8, seconds=-1), at(days=8), at(days=8), None]
    result_df = query(
        "trending_phrases",
        scored_archive=[archived("p q", dtm=ts) for ts in timestamps],
    )
    assert_rows(
        result_df,
        [
            (date(2024, 3, 4), 1, "p q", 1, 0, 1.0),
            (date(2024, 3, 11), 1, "p q", 1, 1, 7 / 8),
            (date(2024, 3, 12), 1, "p q", 2, 1, 14 / 8),
        ],
    )


def test_collocation_lift_includes_rare_bigrams_in_totals(query):
    texts = ["p q"] * 5 + ["p r"] * 4 + ["r q", "q p", "s s"]
    result_df = query("phrase_collocations", scored_archive=list(map(archived, texts)))
    assert_rows(result_df, [("p q", 5, 9, 6, 5 * 12 / (9 * 6))])


def test_frequent_phrase_support_counts_distinct_posts(query):
    texts = [
        (1, "p q r s"),
        (2, "p q r s"),
        (2, "p q r s"),
        (3, "p q r"),
        (4, "q r q r"),
    ]
    result_df = query(
        "grow_frequent_phrases", scored_archive=[archived(t, key=k) for k, t in texts]
    )
    assert to_sorted_rows(result_df) == [
        ("p q", 2, 3, False),
        ("p q r", 3, 3, True),
        ("q r", 2, 4, False),
    ]


def test_phrase_examples_are_the_three_latest_posts(query):
    posts = [
        (1, "p", at(9)),
        (1, "P", None),
        (2, "p", at(5)),
        (3, "p", at(5)),
        (4, "p", None),
    ]
    archive = [archived(text, dtm=ts, key=post_id) for post_id, text, ts in posts]
    assert to_sorted_rows(query("phrase_example_posts", scored_archive=archive)) == [
        ("p", 1, 1, at(9), "P", 4),
        ("p", 2, 3, at(5), "p", 4),
        ("p", 3, 2, at(5), "p", 4),
    ]


def test_spikes_look_back_exactly_24_hours(query):
    hours = [0] * 40 + [24] * 5 + [25] * 5 + [50] * 4
    archive = [archived("zorb", dtm=at(hours=hour, minutes=59)) for hour in hours]
    assert to_sorted_rows(query("negative_spikes", scored_archive=archive)) == [
        ("z", at(0), 40, 0, True),
        ("z", at(hours=24), 5, 40, False),
        ("z", at(hours=25), 5, 5, True),
        ("z", at(hours=50), 4, 0, False),
    ]


def test_coordinates_are_floored(query):
    labeled_locations = [
        (0.0, "-0.2,0"),
        (4.0, "-1,0.9"),
        (1.0, "-1e0,0"),
        (2.0, "90,180"),
        (3.0, "90,180"),
    ]
    archive = [
        archived("x", label, loc=loc)
        for label, loc in [*labeled_locations, (0.0, "91,0"), (0.0, "")]
    ]
    expected = [(-1, 0, 1, 2, 0, 1 / 3), (90, 180, 0, 0, 1, 0.0)]
    assert_rows(query("polarity_by_place", scored_archive=archive), expected)


def test_tags_are_counted_once_per_row(query):
    archive = [archived("#A #a x@b.c"), archived("@a,#a", 4.0), archived("#a", 3.0)]
    assert to_sorted_rows(query("tag_polarity", scored_archive=archive)) == [
        ("#a", 1, 1, 0),
        ("@a", 0, 1, 0),
    ]


def test_unseen_terms(query):
    posts = [
        make_post(1, "bad news"),
        make_post(2, "news", 86_399),
        make_post(3, "?", 86_400),
    ]
    expected = [
        (date(2024, 3, 4), 2, 4, 3, 3 / 4, 1),
        (date(2024, 3, 5), 1, 0, 0, None, 1),
    ]
    assert_rows(query("unseen_terms_by_day", posts=posts), expected)


def test_sentences_of_first_delivery_are_scored_independently(query):
    posts = [
        make_post(1, "Good. Bad!\nbox"),
        make_post(1, "later", 5),
        make_post(2, "good? box"),
    ]
    assert to_sorted_rows(query("sentence_polarity", posts=posts)) == [
        (1, 1, "Good.", 1, True),
        (1, 2, "Bad!", 0, True),
        (1, 3, "box", 2, True),
        (2, 1, "good?", 1, False),
        (2, 2, "box", 2, False),
    ]
