"""Command-line interface. Each subcommand reads its options and runs one job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill import schemas
from tonemill.jobs import opinions, scoring, training, upkeep
from tonemill.models.features import DEFAULT_BUCKETS, Featurizer
from tonemill.models.gate import DEFAULT_THRESHOLD
from tonemill.models.store import ModelStore
from tonemill.operators.captures import DEFAULT_CAPTURE_SECONDS, Captures
from tonemill.operators.context_lemmas import ContextLemmatizer
from tonemill.operators.examples import examples
from tonemill.operators.frames import small_table
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.phrases import DEFAULT_LIMIT
from tonemill.operators.topics import Topics
from tonemill.plans.catalog import QUERIES
from tonemill.sources import word_lists
from tonemill.sources.archive import read_archive
from tonemill.sources.feed import read_feed_stream
from tonemill.sources.files import read_batches
from tonemill.sources.parquet import read_parquet_stream, repartition_if_needed
from tonemill.sources.versions import UpdateId, IncrementalAggregateTable
from tonemill.streaming import aggregates
from tonemill.streaming import scoring as stream_scoring
from tonemill.streaming.opinions import track_opinions
from tonemill.streaming.runs import DEFAULT_INTERVAL, StreamConfig
from tonemill.streaming.training import learn_from_stream


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "train": {"help": "labelled CSV files to learn from"},
    "test": {"help": "labelled CSV files to test on"},
    "examples": {"help": "Parquet table of labelled posts"},
    "posts": {"help": "Parquet table of posts"},
    "source": {"help": "folder in which the stream's files arrive"},
    "model": {"help": "model folder, or folder of model versions"},
    "archive": {"help": "archive folder"},
    "output": {"help": "folder to write the result to"},
    "report": {"help": "folder for the readable report"},
    "quarantine": {"help": "folder for rejected input"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "tables": {"help": "folder of Parquet tables"},
    "name": {
        "help": "one of: " + ", ".join(QUERIES),
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "change": {"help": "name of this update; one that was applied before is skipped"},
    "captures": {"help": "Parquet table of requests to follow an author"},
    "author": {"help": "one author to follow, instead of --captures", "type": int},
    "start": {
        "help": "when to start following --author (ISO 8601, UTC)",
        "type": _parse_timestamp,
    },
    "seconds": {
        "help": "length of a capture",
        "type": int,
        "default": DEFAULT_CAPTURE_SECONDS,
    },
    "keywords": {
        "help": "comma-separated keywords, each its own topic; they are stop words too"
    },
    "keyword-table": {
        "help": "Parquet or CSV table of keyword and topic, instead of --keywords"
    },
    "stop-words": {
        "help": "Parquet or text list, instead of the English function words"
    },
    "lemmas": {
        "help": "Parquet or CSV table of form and lemma, instead of the irregular forms"
    },
    "lemmatizer": {
        "help": "folder written by learn-lemmas, instead of --lemmas and --stop-words"
    },
    "notices": {"help": "Parquet table of the feed's decoded notices"},
    "authors": {"help": "Parquet table of each archived post's author"},
    "counts": {"help": "folder written by count-phrases"},
    "dictionary-only": {
        "help": "ignore context and spelling rules",
        "action": "store_true",
    },
    "by-topic": {"help": "write one report per topic", "action": "store_true"},
    "ngram": {"help": "longest n-gram", "type": int, "default": 2},
    "last-start": {"help": "let n-grams begin only up to this position", "type": int},
    "buckets": {
        "help": "hash width, or 0 for no hashing",
        "type": int,
        "default": DEFAULT_BUCKETS,
    },
    "threshold": {
        "help": "refit below this accuracy",
        "type": float,
        "default": DEFAULT_THRESHOLD,
    },
    "limit": {"help": "number of phrases", "type": int, "default": DEFAULT_LIMIT},
    "min-count": {"help": "fewest occurrences of a phrase", "type": int, "default": 1},
    "every": {"help": "time between batches", "default": DEFAULT_INTERVAL},
    "until-done": {
        "help": "stop when the present input is processed",
        "action": "store_true",
    },
}
_TEXT_OPTIONS = "stop-words keywords ngram last-start buckets"
_TOPIC_OPTIONS = "keywords keyword-table"
_CAPTURE_OPTIONS = "captures author start seconds"
_LEMMA_OPTIONS = "lemmatizer stop-words lemmas"
_TRIGGER_OPTIONS = "every until-done"


class _Options(argparse.Namespace):
    """Parsed CLI options, with helpers that build job inputs from them."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.builder.appName("tonemill").getOrCreate()

    @cached_property
    def stop_list(self) -> tuple[str, ...]:
        stop_words = word_lists.FUNCTION_WORDS
        if self.stop_words:
            stop_words_df = word_lists.read_word_table(
                self.spark, self.stop_words, schemas.STOP_WORDS_SCHEMA
            )
            stop_words = word_lists.collect_stop_words(stop_words_df)
        keywords = {
            keyword.strip().lower() for keyword in (self.keywords or "").split(",")
        }
        return tuple(sorted({*stop_words, *keywords} - {""}))

    def featurizer(self) -> Featurizer:
        return Featurizer(
            self.stop_list, self.ngram, self.buckets or None, self.last_start
        )

    def forms(self) -> DataFrame:
        if self.lemmas:
            return word_lists.read_word_table(
                self.spark, self.lemmas, schemas.LEMMA_FORMS_SCHEMA
            )
        return word_lists.create_irregular_forms_df(self.spark)

    def base_forms(self) -> Lemmatizer:
        """Load the saved lemmatizer if specified; otherwise build a dictionary-based one."""
        if self.lemmatizer:
            return ContextLemmatizer.load(self.spark, self.lemmatizer)
        return Lemmatizer(self.forms(), self.stop_list)

    def learned_base_forms(self) -> ContextLemmatizer:
        archive_df = repartition_if_needed(
            read_archive(self.spark, self.archive), self.archive
        )
        return ContextLemmatizer.learn(archive_df, self.forms(), self.stop_list)

    def topics(self) -> Topics:
        if self.keyword_table:
            keywords_df = word_lists.read_word_table(
                self.spark, self.keyword_table, schemas.KEYWORDS_SCHEMA
            )
            return Topics(keywords_df)
        if not self.keywords:
            raise ValueError("Give --keywords or --keyword-table")
        return Topics(word_lists.keyword_table(self.spark, self.keywords.split(",")))

    def followed(self) -> Captures:
        if self.captures:
            return Captures(
                read_batches(self.spark, self.captures, schemas.CAPTURES_SCHEMA),
                self.seconds,
            )
        if self.author is None or self.start is None:
            raise ValueError("Give --captures, or --author and --start")
        request_df = small_table(
            self.spark, [(1, self.author, self.start)], schemas.CAPTURES_SCHEMA
        )
        return Captures(request_df, self.seconds)

    def stored_posts(self) -> DataFrame:
        return read_batches(self.spark, self.posts, schemas.POSTS)

    def stream(self, schema: str = schemas.POSTS) -> DataFrame:
        return read_parquet_stream(self.spark, self.source, schema)

    def run(self) -> StreamConfig:
        return StreamConfig(self.checkpoint, None if self.until_done else self.every)


_parser = argparse.ArgumentParser(
    "tonemill", description="Polarity scoring and opinion mining."
)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _command(name: str, required: str, optional: str = "") -> Callable:
    def register(handler: Callable) -> Callable:
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return handler

    return register


@_command("train", "train test model", f"{_TEXT_OPTIONS} threshold")
def _train(o: _Options) -> None:
    """Train, evaluate and save a model from labeled CSVs, refitting if accuracy is too low."""
    summary = training.train_from_files(
        o.spark, o.train, o.test, o.model, o.featurizer(), o.threshold
    )
    print(json.dumps(summary._asdict()))


@_command("publish-model", "model output change")
def _publish_model(o: _Options) -> None:
    """Publish a saved model as the latest version in a model store."""
    ModelStore(o.spark, o.output).publish_saved(o.model, UpdateId(o.change))


@_command("update-model", "examples model change", _TEXT_OPTIONS)
def _update_model(o: _Options) -> None:
    """Incrementally train the model in a model store on newly labeled posts."""
    labeled_df = read_batches(o.spark, o.examples, schemas.LABELED_POSTS_SCHEMA)
    ModelStore(o.spark, o.model).learn(
        examples(labeled_df), UpdateId(o.change), o.featurizer()
    )


@_command("score-authors", "posts model archive", f"{_CAPTURE_OPTIONS} report")
def _score_authors(o: _Options) -> DataFrame:
    """Score posts by followed authors and append them to the archive."""
    return scoring.score_authors(
        o.stored_posts(), o.followed(), o.model, o.archive, o.report
    )


@_command("learn-lemmas", "archive output", "stop-words keywords lemmas")
def _learn_lemmas(o: _Options) -> None:
    """Train a context-aware lemmatizer on the archive and save it for use with --lemmatizer."""
    o.learned_base_forms().save(o.output)


@_command(
    "summarize",
    "archive model report",
    f"{_LEMMA_OPTIONS} dictionary-only limit min-count by-topic {_TOPIC_OPTIONS}",
)
def _summarize(o: _Options) -> DataFrame:
    """Write a text report of the archive's top phrases by polarity."""
    lemmatizer = (
        o.base_forms() if o.lemmatizer or o.dictionary_only else o.learned_base_forms()
    )
    topics = o.topics() if o.by_topic else None
    return opinions.summarize_archive(
        o.spark, o.archive, o.model, o.report, lemmatizer, topics, o.limit, o.min_count
    )


@_command("count-phrases", "archive output change", f"{_LEMMA_OPTIONS} keywords ngram")
def _count_phrases(o: _Options) -> None:
    """Merge phrase counts from a new archive batch into the stored counts table."""
    counts_table = IncrementalAggregateTable(o.spark, o.output)
    batch_df = read_archive(o.spark, o.archive)
    opinions.add_phrase_counts(
        counts_table, batch_df, UpdateId(o.change), o.base_forms(), o.ngram
    )


@_command("summarize-counts", "counts model report", "limit")
def _summarize_counts(o: _Options) -> DataFrame:
    """Like summarize, but from stored phrase counts instead of the whole archive."""
    return opinions.summarize_counts(
        IncrementalAggregateTable(o.spark, o.counts), o.model, o.report, o.limit
    )


@_command("aspects", "archive model report", f"{_LEMMA_OPTIONS} {_TOPIC_OPTIONS}")
def _aspects(o: _Options) -> DataFrame:
    """Write a table of aspect-level sentiment for each topic."""
    return opinions.report_aspects(
        o.spark, o.archive, o.model, o.report, o.base_forms(), o.topics()
    )


@_command("incidents", "archive report", f"{_LEMMA_OPTIONS} {_TOPIC_OPTIONS}")
def _incidents(o: _Options) -> DataFrame:
    """Write a table of spikes in negative posts per topic, with their distinctive phrases."""
    return opinions.report_incidents(
        o.spark, o.archive, o.report, o.base_forms(), o.topics()
    )


@_command("apply-notices", "notices authors archive output quarantine")
def _apply_notices(o: _Options) -> None:
    """Write a copy of the archive with post and location deletion notices applied."""
    notices_df = read_batches(o.spark, o.notices, schemas.FEED_NOTICES_SCHEMA)
    authors_df = read_batches(o.spark, o.authors, schemas.ARCHIVE_AUTHORS_SCHEMA)
    upkeep.apply_deletion_notices(
        notices_df, authors_df, o.archive, o.output, o.quarantine
    )


@_command("backfill", "posts model archive output", _TOPIC_OPTIONS)
def _backfill(o: _Options) -> None:
    """Write a copy of the archive backfilled with stored posts that match tracked keywords."""
    upkeep.backfill_archive(o.stored_posts(), o.topics(), o.model, o.archive, o.output)


@_command("rescore", "model archive output")
def _rescore(o: _Options) -> DataFrame:
    """Write a copy of the archive rescored with a new model."""
    return upkeep.rescore_archive(o.spark, o.model, o.archive, o.output)


@_command("compact", "archive output")
def _compact(o: _Options) -> None:
    """Write a copy of the archive, deduplicated by post and partitioned by day."""
    upkeep.compact_archive(o.spark, o.archive, o.output)


@_command(
    "score-stream",
    "source model archive checkpoint",
    f"{_TOPIC_OPTIONS} report {_TRIGGER_OPTIONS}",
)
def _score_stream(o: _Options) -> StreamingQuery:
    """Score and archive posts from a Parquet stream that match tracked keywords."""
    return stream_scoring.score_keyword_stream(
        o.stream(), o.topics(), o.model, o.archive, o.run(), o.report
    )


@_command(
    "score-feed",
    "source model archive quarantine checkpoint",
    f"{_TOPIC_OPTIONS} report {_TRIGGER_OPTIONS}",
)
def _score_feed(o: _Options) -> StreamingQuery:
    """Like score-stream, for files of raw JSON feed messages."""
    lines_df = read_feed_stream(o.spark, o.source)
    return stream_scoring.score_feed(
        lines_df, o.topics(), o.model, o.archive, o.quarantine, o.run(), o.report
    )


@_command(
    "score-once",
    "source model archive checkpoint",
    f"{_TOPIC_OPTIONS} {_TRIGGER_OPTIONS}",
)
def _score_once(o: _Options) -> StreamingQuery:
    """Like score-stream, but archive a post only once however often it is delivered."""
    return stream_scoring.score_each_post_once(
        o.stream(), o.topics(), o.model, o.archive, o.run()
    )


@_command(
    "score-latest",
    "source model archive checkpoint",
    f"{_TOPIC_OPTIONS} {_TRIGGER_OPTIONS}",
)
def _score_latest(o: _Options) -> StreamingQuery:
    """Like score-stream, but switch to each new model version as it is published."""
    store = ModelStore(o.spark, o.model)
    return stream_scoring.score_with_latest_model(
        o.stream(), o.topics(), store, o.archive, o.run()
    )


@_command(
    "follow-authors",
    "source model archive checkpoint",
    f"{_CAPTURE_OPTIONS} {_TRIGGER_OPTIONS}",
)
def _follow_authors(o: _Options) -> StreamingQuery:
    """Score followed authors' posts as they arrive."""
    return stream_scoring.score_captured_stream(
        o.stream(), o.followed(), o.model, o.archive, o.run()
    )


@_command(
    "track-topics",
    "source model output checkpoint",
    f"{_TOPIC_OPTIONS} {_TRIGGER_OPTIONS}",
)
def _track_topics(o: _Options) -> StreamingQuery:
    """Maintain polarity counts per topic over sliding windows."""
    return aggregates.track_topic_windows(
        o.stream(), o.topics(), o.model, o.output, o.run()
    )


@_command("track-sessions", "source model output checkpoint", _TRIGGER_OPTIONS)
def _track_sessions(o: _Options) -> StreamingQuery:
    """Maintain polarity counts per author session."""
    return aggregates.track_sessions(o.stream(), o.model, o.output, o.run())


@_command("track-health", "source output checkpoint", _TRIGGER_OPTIONS)
def _track_health(o: _Options) -> StreamingQuery:
    """Maintain hourly counts of the raw feed's posts, malformed lines, warnings and missed posts."""
    return aggregates.track_feed_health(
        read_feed_stream(o.spark, o.source), o.output, o.run()
    )


@_command(
    "track-opinions",
    "source model report checkpoint",
    f"{_TOPIC_OPTIONS} {_LEMMA_OPTIONS} limit {_TRIGGER_OPTIONS}",
)
def _track_opinions(o: _Options) -> StreamingQuery:
    """Maintain a running summary of the stream's top phrases and their polarity."""
    return track_opinions(
        o.stream(), o.topics(), o.base_forms(), o.model, o.report, o.run(), o.limit
    )


@_command(
    "learn", "source model quarantine checkpoint", f"{_TEXT_OPTIONS} {_TRIGGER_OPTIONS}"
)
def _learn(o: _Options) -> StreamingQuery:
    """Publish a new model version after each micro-batch of labeled posts."""
    labeled_df = o.stream(schemas.LABELED_POSTS_SCHEMA)
    return learn_from_stream(labeled_df, o.featurizer(), o.model, o.quarantine, o.run())


@_command("query", "name tables", "output")
def _query(o: _Options) -> DataFrame | None:
    """Run a predefined query. Show its first rows, or write its result and artifacts to --output."""
    query = QUERIES[o.name]
    output_kwargs = (
        {"output": o.output} if "output" in inspect.signature(query).parameters else {}
    )
    result_df = query(o.spark, o.tables, **output_kwargs)
    if not o.output:
        return result_df
    result_df.write.parquet(f"{o.output}/result")
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message on invalid options or paths."""
    options = _parser.parse_args(argv, _Options())
    try:
        result = options.action(options)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"tonemill: {error}")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=False)
