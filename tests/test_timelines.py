"""Test order-dependent operators against brute-force results on random data skewed by author."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tests.support import assert_rows, at
from tonemill import schemas
from tonemill.operators import sessions
from tonemill.operators.captures import Captures
from tonemill.operators.phrases import rank_phrases
from tonemill.operators.polarity import build_author_profiles

pytestmark = pytest.mark.usefixtures("many_partitions")

POSTS_SCHEMA = "post_id bigint, author_id bigint, created_at timestamp"
SCORED_POSTS_SCHEMA = f"{POSTS_SCHEMA}, prediction int"


@pytest.mark.parametrize(
    ("n_posts", "n_captures", "step"), [(600, 200, 15), (60, 400, 0.25), (300, 9, 45)]
)
def test_captures_match_brute_force_range_join(table, n_posts, n_captures, step):
    rng = random.Random(n_posts)

    def make_event(event_id: int) -> tuple:
        return (
            event_id,
            rng.choice([1, 1, 1, 2, 3]),
            at(rng.randint(-900, 900) // step * step),
        )

    posts = [make_event(rng.randint(1, 25)) for _ in range(n_posts)]
    requests = [make_event(capture_id) for capture_id in range(n_captures)]

    def is_match(request: tuple, post: tuple) -> bool:
        return request[1] == post[1] and request[2] <= post[2] < request[2] + timedelta(
            seconds=90
        )

    expected_summaries, expected_assignments = [], []
    for request in requests:
        matched_posts = [post for post in posts if is_match(request, post)]
        timestamps = [post[2] for post in matched_posts]
        counts = (len(matched_posts), len({post[0] for post in matched_posts}))
        expected_summaries.append(
            (
                *request[:2],
                *counts,
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    for post in posts:
        if matched_captures := [
            (request[2], request[0]) for request in requests if is_match(request, post)
        ]:
            expected_assignments.append((min(matched_captures)[1], *post))

    captures = Captures(table(requests, schemas.CAPTURES_SCHEMA))
    posts_df = table(posts, POSTS_SCHEMA)
    assert_rows(captures.summarize(posts_df), expected_summaries)
    assert_rows(captures.with_first_capture(posts_df), expected_assignments)
    assert_rows(captures.caught(posts_df), [row[1:] for row in expected_assignments])


def test_overlapping_captures_avoid_join_explosion(spark):
    n_rows = 200_000
    events_df = spark.range(n_rows).select(
        "id", lit(1), timestamp_micros(col("id") * 100)
    )
    captures = Captures(events_df.toDF("capture_id", "author_id", "started_at"))
    summary_df = captures.summarize(
        events_df.toDF("post_id", "author_id", "created_at")
    )
    assert summary_df.agg(F.sum("n_posts")).first()[0] == n_rows * (n_rows + 1) // 2


def generate_scored_posts(count: int, span: int, step: int) -> list[tuple]:
    rng = random.Random(count)
    authors = [1] * 10 + list(range(2, 12))
    return [
        (
            post_id,
            rng.choice(authors),
            at(rng.randint(-span, span) * step),
            rng.choice([0, 1, 2, 2]),
        )
        for post_id in range(count)
    ]


def group_by_author(posts: list[tuple]) -> dict[int, list[tuple]]:
    timelines = defaultdict(list)
    for _, author, created_at, prediction in sorted(
        posts, key=lambda post: (post[2], post[0])
    ):
        timelines[author].append((created_at, prediction))
    return timelines


def test_polarity_changes_are_counted_across_partitions(table):
    # Author 0 has entire partitions of neutral posts between a negative and a positive post.
    mostly_neutral_posts = [
        (-n, 0, at(n), {1: 0, 400: 1}.get(n, 2)) for n in range(1, 500)
    ]
    posts = generate_scored_posts(600, 100, 1) + mostly_neutral_posts
    expected = []
    for author, timeline in group_by_author(posts).items():
        labels = [prediction for _, prediction in timeline]
        polarity_changes = sum(
            a != b for a, b in pairwise(label for label in labels if label != 2)
        )
        expected.append(
            (author, *map(labels.count, range(3)), labels[-1], polarity_changes)
        )
    assert_rows(build_author_profiles(table(posts, SCORED_POSTS_SCHEMA)), expected)


@pytest.mark.parametrize(("gap", "step"), [(300, 60), (7000, 1000)])
def test_sessions_are_independent_of_batch_boundaries(table, gap, step):
    posts = generate_scored_posts(500, 300, step)
    expected = []
    for author, timeline in group_by_author(posts).items():
        author_sessions = [[timeline[0]]]
        for previous, post in pairwise(timeline):
            if post[0] - previous[0] > timedelta(seconds=gap):
                author_sessions.append([])
            author_sessions[-1].append(post)
        for session in author_sessions:
            labels = [prediction for _, prediction in session]
            expected.append(
                (author, session[0][0], session[-1][0], *map(labels.count, range(3)))
            )

    first_batch_df, second_batch_df = (
        sessions.build_partial_sessions(table(batch, SCORED_POSTS_SCHEMA), gap)
        for batch in (posts[:350], posts[350:])
    )
    merged_df = sessions.merge_within_days(
        sessions.merge_within_days(first_batch_df, gap).union(second_batch_df), gap
    )
    assert_rows(sessions.merge_across_days(merged_df, gap), expected)


def test_phrase_ranks_are_global_across_partitions(table):
    rng = random.Random(1)
    counts = [
        (f"p{i}", rng.randint(1, 3), rng.choice([1, 1, 1, 2, 9])) for i in range(900)
    ]
    by_count = sorted(counts, key=lambda row: (-row[2], row[0]))
    by_length = sorted(by_count, key=lambda row: -row[1])
    expected = [
        (*row, by_count.index(row) + 1, by_length.index(row) + 1) for row in counts
    ]
    assert_rows(
        rank_phrases(table(counts, "phrase string, n_words int, n bigint")), expected
    )
