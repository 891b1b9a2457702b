"""End-to-end tests that run the jobs through the CLI on synthetic posts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import to_arrow_table, at, to_sorted_rows, stored
from tonemill import schemas
from tonemill.cli import main
from tonemill.jobs.opinions import read_phrase_counts, summarize_archive
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.sources.archive import read_archive
from tonemill.sources.files import read_batches
from tonemill.sources.versions import IncrementalAggregateTable
from tonemill.streaming.opinions import read_opinions

POSTS = [
    (1, 7, at(0), at(9), "en", 1.5, -2.0, "Zorb is good"),
    (1, 7, at(0), at(1), "en", None, None, "Zorb is bad"),
    (2, 7, at(90), at(91), "en", None, None, "Zorb box"),
    (3, 8, at(5), at(6), "fr", None, None, "Zorb good"),
]
ARCHIVE_ROWS = [
    (1, 2.0, "good screens", None, None),
    (1, 4.0, "good screens", at(0), ""),
    (5, 1.0, "", None, None),
    (6, 1.0, "zorb bad batteries", at(days=1), "1,2"),
]


@pytest.fixture
def tonemill(spark, tmp_path, model_path):
    """Return a CLI runner that expands '@saved' to model_path and '@name' to tmp_path/name."""

    def run(command: str) -> None:
        args = command.replace("@saved", model_path).split()
        main([str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in args])

    return run


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    """Return a temp directory with a posts table and an archive that mixes both file schemas."""
    for name in ("posts", "old"):
        (tmp_path / name).mkdir()
    pq.write_table(
        to_arrow_table(POSTS, schemas.POSTS), tmp_path / "posts" / "0.parquet"
    )
    archive = to_arrow_table(ARCHIVE_ROWS, schemas.ARCHIVE_SCHEMA)
    pq.write_table(
        archive.take([0, 2]).drop(["dtm", "loc"]), tmp_path / "old" / "0.parquet"
    )
    pq.write_table(archive.take([1, 3]), tmp_path / "old" / "1.parquet")
    return tmp_path


def read_report_lines(report_dir: Path) -> list[str]:
    [part_file] = report_dir.glob("part-*")
    return part_file.read_text().splitlines()


def test_train_score_feed_and_summarize_end_to_end(spark, tonemill, tmp_path, capsys):
    corpus = {
        "train": [
            (0, "dead battery"),
            (4, "bright screen"),
            (2, "new store"),
            (7, "unknown"),
        ],
        "test": [(0, "battery"), (4, "unheard")],
    }
    for name, examples in corpus.items():
        lines = [
            f'"{label}","1","date","q","user","{text}"' for label, text in examples
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    tonemill("train --train @train.csv --test @test.csv --model @model --keywords Zorb")
    assert list(json.loads(capsys.readouterr().out).values()) == [
        3,
        2,
        1,
        50.0,
        True,
        100.0,
    ]
    rejected_df = read_batches(spark, str(tmp_path / "model/_training/rejected"))
    assert to_sorted_rows(rejected_df.select("file_name", "status")) == [
        ("train.csv", "bad_label")
    ]

    post = {
        "id": 1,
        "user": {"id": 2},
        "created_at": "2024-03-04T10:00:00Z",
        "lang": "en",
    }
    texts = ["#Zorb: the dead batteries", "My ZORB has a bright screen", "Off topic"]
    (tmp_path / "feed").mkdir()
    lines = [json.dumps(post | {"text": text}) for text in texts] + ["{cut"]
    (tmp_path / "feed/0.json").write_text("\n".join(lines))
    for _ in range(2):
        tonemill(
            "score-feed --source @feed --model @model --archive @archive --quarantine @broken"
            " --checkpoint @progress --keywords Zorb --until-done"
        )
    assert to_sorted_rows(
        read_archive(spark, str(tmp_path / "archive")).select("label")
    ) == [(0.0,), (1.0,)]
    assert to_sorted_rows(
        read_batches(spark, str(tmp_path / "broken")).select("line")
    ) == [("{cut",)]

    tonemill(
        "summarize --archive @archive --model @model --report @out --keywords Zorb --limit 2"
    )
    assert read_report_lines(tmp_path / "out") == [
        "Negative",
        "dead battery",
        "Positive",
        "bright screen",
    ]


def test_score_authors_appends_on_each_run(spark, tonemill, folder, capsys):
    for _ in range(2):
        tonemill(
            "score-authors --posts @posts --model @saved --archive @old --report @report"
            " --author 7 --start 2024-03-04T00:00:00"
        )
    appended_rows = [
        (1, 0.0, "Zorb is bad", None, None),
        (1, 1.0, "Zorb is good", None, None),
    ] * 2
    expected = to_sorted_rows(
        to_arrow_table(ARCHIVE_ROWS + appended_rows, schemas.ARCHIVE_SCHEMA)
    )
    assert to_sorted_rows(read_archive(spark, str(folder / "old"))) == expected
    report = to_sorted_rows(read_batches(spark, str(folder / "report")))
    assert report[-1] == (1, "Zorb is good", "positive", 0.18, 0.65, 0.16)
    assert "positive" in capsys.readouterr().out


def test_summarize_writes_one_report_per_topic(tonemill, folder):
    (folder / "topics.csv").write_text("zorb, gadgets\nscreens, parts\n")
    tonemill(
        "summarize --archive @old --model @saved --report @out --limit 1 --dictionary-only"
        " --by-topic --keyword-table @topics.csv"
    )
    assert read_report_lines(folder / "out/topic=gadgets") == ["Negative", "bad"]
    assert read_report_lines(folder / "out/topic=parts") == ["Positive", "good"]


def test_summarize_uses_model_ngram_settings(table, tonemill, tmp_path):
    (tmp_path / "a.csv").write_text('"4","1","date","q","user","good"')
    tonemill(
        "train --train @a.csv --test @a.csv --model @model --last-start 1 --buckets 0"
    )
    archive_rows = [
        (post_id, 0.0, text, None, None)
        for post_id, text in enumerate(["p q r s", "x q r s"])
    ]
    table(archive_rows, schemas.ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "archive"))
    tonemill("summarize --archive @archive --model @model --report @out --min-count 2")
    assert read_report_lines(tmp_path / "out") == ["Positive", "q r, q, r, s"]


def test_backfill_is_idempotent(spark, tonemill, folder):
    for source, target in (("old", "once"), ("once", "twice")):
        tonemill(
            f"backfill --posts @posts --model @saved --archive @{source} --output @{target}"
            " --keywords zorb"
        )
        expected = [
            (1, 0.0, "Zorb is bad", at(0), ""),
            (2, 2.0, "Zorb box", at(90), ""),
            *ARCHIVE_ROWS[2:],
        ]
        assert to_sorted_rows(read_archive(spark, str(folder / target))) == expected
    assert to_sorted_rows(read_archive(spark, str(folder / "old"))) == ARCHIVE_ROWS


def test_rescoring_changes_only_labels(spark, tonemill, folder):
    tonemill("rescore --model @saved --archive @old --output @new")
    expected = [
        (post_id, new_label, *unchanged, old_label)
        for (post_id, old_label, *unchanged), new_label in zip(
            ARCHIVE_ROWS, (1.0, 1.0, 1.0, 0.0)
        )
    ]
    assert to_sorted_rows(read_batches(spark, str(folder / "new"))) == expected
    assert to_sorted_rows(read_archive(spark, str(folder / "old"))) == ARCHIVE_ROWS


def test_compaction_is_idempotent(spark, tonemill, folder):
    for source, target in (("old", "once"), ("once", "twice")):
        tonemill(f"compact --archive @{source} --output @{target}")
        assert (
            to_sorted_rows(read_archive(spark, str(folder / target)))
            == ARCHIVE_ROWS[1:]
        )
        assert len(list((folder / target).glob("batch=*/day=*/part-*"))) == 3


def test_phrase_counts_update_incrementally(spark, tonemill, folder):
    for part in (1, 0, 1):
        tonemill(
            f"count-phrases --archive @old/{part}.parquet --output @counts --change part{part}"
        )
    counts_df = read_phrase_counts(
        IncrementalAggregateTable(spark, str(folder / "counts"))
    ).filter("n_words = 2")
    assert to_sorted_rows(counts_df) == [
        ("bad batteries", 2, 1, at(days=1), at(days=1)),
        ("good screens", 2, 2, at(0), at(0)),
        ("zorb bad", 2, 1, at(days=1), at(days=1)),
    ]


def test_opinion_commands_share_lemmatizer_and_ngram_order(
    spark, table, tonemill, tmp_path
):
    texts = [
        "Zorb batteries drained",
        "This zorb battery drains",
        "zorb, it keeps draining",
    ]
    posts = [
        (post_id, 1, at(0), at(0), "en", None, None, text)
        for post_id, text in enumerate(texts)
    ]
    table(posts, schemas.POSTS).write.parquet(str(tmp_path / "posts"))
    (tmp_path / "a.csv").write_text('"0","1","date","q","user","bad"')
    stream_args = "--source @posts --model @model --keywords zorb --until-done"
    tonemill("train --train @a.csv --test @a.csv --model @model --ngram 3")
    tonemill(f"score-stream {stream_args} --archive @archive --checkpoint @scoring")
    tonemill("learn-lemmas --archive @archive --output @lemmas")

    count_command = (
        "count-phrases --archive @archive --output @counts --lemmatizer @lemmas"
    )
    tonemill(f"{count_command} --change all --ngram 3")
    tonemill(
        "summarize-counts --counts @counts --model @model --report @stored --limit 1"
    )
    shared_args = "--lemmatizer @lemmas --limit 1"
    tonemill(
        f"summarize --archive @archive --model @model --report @whole {shared_args}"
    )
    tonemill(
        f"track-opinions {stream_args} --report @live --checkpoint @tracking {shared_args}"
    )
    for report in ("stored", "whole"):
        assert read_report_lines(tmp_path / report) == [
            "Negative",
            "zorb battery drain",
        ]
    opinions_df = read_opinions(spark, str(tmp_path / "live"))
    assert to_sorted_rows(opinions_df) == [(1, "zorb battery drain", 2, "Negative")]
    with pytest.raises(SystemExit, match="was made with"):
        tonemill(f"{count_command} --change more --ngram 2")


def test_apply_notices_purges_data_and_is_idempotent(spark, table, tonemill, folder):
    requests = [
        ("delete", None, 1),
        ("scrub_geo", 7, 6),
        ("scrub_geo", None, 6),
        ("other", 7, 5),
    ]
    notices_df = table(
        [(n, at(0), *row) for n, row in enumerate(requests)],
        schemas.FEED_NOTICES_SCHEMA,
    )
    notices_df.write.parquet(str(folder / "notices"))
    table([(5, 7), (6, 7)], schemas.ARCHIVE_AUTHORS_SCHEMA).write.parquet(
        str(folder / "authors")
    )
    for source, target in (("old", "once"), ("once", "twice")):
        tonemill(
            f"apply-notices --notices @notices --authors @authors --archive @{source}"
            f" --output @{target} --quarantine @{target}-aside"
        )
        expected = [ARCHIVE_ROWS[2], (*ARCHIVE_ROWS[3][:4], "")]
        assert to_sorted_rows(read_batches(spark, str(folder / target))) == expected
        quarantined_df = read_batches(spark, str(folder / f"{target}-aside"))
        assert to_sorted_rows(quarantined_df) == [(2, at(0), *requests[2])]


@pytest.mark.parametrize(
    "line",
    [
        None,
        "backfill --posts @posts --model @saved --keywords zorb",
        "rescore --model @saved",
        "compact",
    ],
)
def test_score_once_deduplicates_against_archive_from_any_job(
    spark, tonemill, folder, line
):
    pq.write_table(
        to_arrow_table(POSTS[1:], schemas.POSTS), folder / "posts" / "0.parquet"
    )
    stream_args = "--source @posts --model @saved --keywords zorb --until-done"
    tonemill(f"score-stream {stream_args} --archive @first --checkpoint @a")
    archive = "second" if line else "first"
    if line:
        tonemill(f"{line} --archive @first --output @second")
    edited_post = (*POSTS[2][:-1], "Zorb box, edited")
    pq.write_table(
        to_arrow_table([edited_post], schemas.POSTS), folder / "posts" / "1.parquet"
    )
    tonemill(f"score-once {stream_args} --archive @{archive} --checkpoint @b")
    texts = to_sorted_rows(spark.read.parquet(str(folder / archive)).select("text"))
    assert texts == [("Zorb box",), ("Zorb box, edited",), ("Zorb is bad",)]


@pytest.mark.parametrize(
    "line",
    [
        "aspects --archive @old --model @saved --keywords zorb --report @out",
        "incidents --archive @old --keywords zorb --report @out",
    ],
)
def test_reports_without_results_write_empty_tables(spark, tonemill, folder, line):
    tonemill(line)
    assert to_sorted_rows(spark.read.parquet(str(folder / "out")).select("topic")) == []


@pytest.mark.parametrize(
    "line",
    [
        "score-stream --archive @out --keywords zorb",
        "score-once --archive @out --keywords zorb",
        "follow-authors --archive @out --author 7 --start 2024-03-04T01:00+01:00",
        "track-topics --output @out --keywords zorb",
        "track-sessions --output @out",
        "track-opinions --report @out --keywords zorb",
    ],
)
def test_streaming_commands_write_output(spark, tonemill, folder, line):
    tonemill(
        f"{line} --source @posts --model @saved --checkpoint @progress --until-done"
    )
    assert read_batches(spark, str(folder / "out")).count() > 0


def test_score_latest_picks_up_batch_and_streaming_model_updates(
    spark, tonemill, folder
):
    examples = to_arrow_table(
        [(1, 2, None, None, None, None, "box")], schemas.LABELED_POSTS_SCHEMA
    )
    pq.write_table(examples, folder / "new.parquet")
    tonemill("update-model --examples @new.parquet --model @models --change first")
    tonemill(
        "learn --source @new.parquet --model @models --quarantine @q --checkpoint @a --until-done"
    )
    tonemill(
        "score-latest --source @posts --model @models --archive @out --checkpoint @b"
        " --keywords zorb --until-done"
    )
    archive_df = read_batches(spark, str(folder / "out"))
    assert to_sorted_rows(archive_df.select("model_version", "label")) == [(2, 2.0)] * 3


def test_trained_model_can_be_published_then_updated(spark, tonemill, folder):
    examples = to_arrow_table(
        [(1, 2, None, None, None, None, "box")], schemas.LABELED_POSTS_SCHEMA
    )
    pq.write_table(examples, folder / "new.parquet")
    with pytest.raises(SystemExit, match="is a single model"):
        tonemill("update-model --examples @new.parquet --model @saved --change more")
    tonemill("publish-model --model @saved --output @models --change first")
    tonemill("update-model --examples @new.parquet --model @models --change more")
    assert NaiveBayes.load(spark, str(folder / "models")).totals.examples == [2, 2, 2]


def test_catalog_query_saves_result_and_best_model(spark, tonemill, tables, tmp_path):
    tonemill(f"query --name tune_ngram_smoothing --tables {tables} --output @out")
    [best_row] = (
        spark.read.parquet(str(tmp_path / "out/result")).filter("is_best").collect()
    )
    saved_model = NaiveBayes.load(spark, str(tmp_path / "out/best-model"))
    assert (
        saved_model.featurizer.order,
        saved_model.totals.smoothing,
        saved_model.totals.n_features,
    ) == best_row[:3]


def test_labeled_features_reports_rejected_rows(spark, tonemill, tables, tmp_path):
    tonemill(f"query --name labeled_features --tables {tables} --output @out")
    valid_df = (
        spark.read.parquet(str(tmp_path / "out/result"))
        .select("source", "row_id")
        .distinct()
    )
    reasons = to_sorted_rows(
        read_batches(spark, str(tmp_path / "out/rejected")).select("status")
    )
    assert set(reasons) == {("bad_label",), ("empty_text",)}
    n_rows = sum(len(stored(tables, name)) for name in ("train_posts", "test_posts"))
    assert valid_df.count() + len(reasons) == n_rows


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("summarize --archive @old --model @saved", "required: --report"),
        ("score-authors --posts @posts --model @saved", "required: --archive"),
        ("score-authors --posts @posts --model @saved --archive @a", "Give --captures"),
        ("summarize --archive @old --model @none --report @out", "No model was found"),
        ("compact --archive @none --output @out", "Path does not exist"),
        ("compact --archive @old --output @old", "already exists"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tonemill, folder, capsys, line, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        tonemill(line)
    assert complaint in f"{exc_info.value} {capsys.readouterr().err}"


def test_summarize_archive_requires_report_path(spark, folder, model_path):
    with pytest.raises(ValueError, match="report folder is required"):
        summarize_archive(spark, str(folder / "old"), model_path, "", lemmatizer=None)
