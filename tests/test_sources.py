"""Tests for reading raw corpus and feed lines. The malformed lines are synthetic."""

import random

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows, at, to_sorted_rows
from tonemill.operators.posts import filter_by_language
from tonemill.sources.feed import broken_lines, decode_feed, feed_posts
from tonemill.sources.parquet import repartition_if_needed
from tonemill.sources.tables import TableReader


def make_csv_record(label: str, text: str) -> str:
    return f'"{label}","1","some, date","q","u","{text}"'


def make_feed_message(
    post_id="1", user='{"id":2}', time='"2024-03-04T00:00:05Z"', more=""
) -> str:
    return f'{{"id":{post_id},"user":{user},"created_at":{time}{more}}}'


def test_decode_feed_classifies_lines_by_kind(table):
    lines_by_kind = {
        "post": [
            make_feed_message(),
            f" {make_feed_message()}\n",
            make_feed_message(str(2**63 - 1)),
            make_feed_message(str(-(2**63))),
            make_feed_message(more=',"limit":1,"geo":null,"other":[{}]'),
        ],
        "ignored": [
            None,
            "",
            " \t",
            '{"delete":{"id":1}}',
            '{"warning":null}',
            '{"limit":3,"a":1}',
        ],
        "broken": [
            *[
                make_feed_message(post_id)
                for post_id in ('"1"', "1.0", "1e3", "01", "null", "true", str(2**63))
            ],
            *[
                make_feed_message(user=user)
                for user in ("2", "null", '{"id":"2"}', '[{"id":2}]')
            ],
            *[
                make_feed_message(time=f'"{time}"')
                for time in (
                    "2024-02-30T00:00:00Z",
                    "2024-03-04T24:00:00Z",
                    "2024-03-04",
                    "now",
                )
            ],
            *[
                make_feed_message() + suffix
                for suffix in (" x", "}", "]", ",", ",1]", make_feed_message())
            ],
            make_feed_message(time="1709510405"),
            make_feed_message()[:-1],
            make_feed_message().replace('"', "'"),
            make_feed_message().replace('"id"', '"ID"'),
            f"[{make_feed_message()}]",
            '{"a":{"delete":1}}',
            '{"delete":1',
            "null",
            "{}",
        ],
    }
    expected = [(line, kind) for kind, lines in lines_by_kind.items() for line in lines]
    decoded_df = decode_feed(table([(line,) for line, _ in expected], "line string"))
    assert_rows(decoded_df.select("line", "kind"), expected)
    assert_rows(broken_lines(decoded_df), [(line,) for line in lines_by_kind["broken"]])


def test_feed_fields_are_decoded(table):
    line = make_feed_message(
        more=r',"geo":{"lon":-1.5e1,"lat":3},"text":"😀\n\/","lang":null'
    )
    posts_df = feed_posts(decode_feed(table([(line,)], "line string")))
    assert to_sorted_rows(posts_df) == [(1, 2, at(5), None, 3.0, -15.0, "😀\n/")]


def test_feed_posts_parses_each_line_once(spark, tables, capsys):
    feed_posts(decode_feed(TableReader(spark, tables).read("feed_lines"))).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    posts_df = TableReader(spark, str(data_dir / "sf0.1")).texts("posts")
    filter_by_language(posts_df).select("text").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<lang:string,text:string>" in plan


def test_table_with_one_file_per_core_is_not_repartitioned(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(500_000).selectExpr("md5(string(id))").write.parquet(path)
    df = spark.read.parquet(path)
    assert repartition_if_needed(df, path) is df
    assert repartition_if_needed(df, f"{path}/part-*") is df


def test_single_file_is_repartitioned_across_cores(spark, data_dir):
    documents_df = TableReader(spark, str(data_dir / "sf0.1")).texts("documents")
    n_nonempty_partitions = documents_df.select(spark_partition_id()).distinct().count()
    assert n_nonempty_partitions >= min(spark.sparkContext.defaultParallelism, 8)
