"""N-grams, counts and dictionary lookups within a row, with cost that scales with row length."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    crc32,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark re-evaluates an expression inside a lambda for every element, which would make n-gram
    generation quadratic in the length of the text.
    """
    return transform(array(value), func)[0]


def join_words(words: Sequence[Column]) -> Column:
    """Join words with single spaces, returning null if any word is null."""
    return concat(words[0], *[part for word in words[1:] for part in (lit(" "), word)])


def ngrams(
    words: Column, max_n: int, min_n: int = 1, last_start: int | None = None
) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` words, joined by single spaces.

    Unigrams come first, then longer n-grams ordered by start index and length. If ``last_start``
    is set, longer n-grams start only at indices 0 to ``last_start``, covering the text's prefix.
    """
    if not 1 <= min_n <= max_n:
        raise ValueError(
            f"Expected 1 <= shortest <= order, but got {min_n} and {max_n}"
        )
    if max_n == 1:
        return words
    lengths = range(max(min_n, 2), max_n + 1)

    def build_ngrams(tokens: Column) -> Column:
        def ngrams_at(last: Column, start: Column) -> list[Column]:
            """Return the n-grams at ``start``, given the last word of the shortest one."""
            window = [
                get(tokens, start + offset if offset else start)
                for offset in range(max_n)
            ]
            window[lengths[0] - 1] = last
            return [join_words(window[:length]) for length in lengths]

        last_words = F.slice(
            tokens, lengths[0], size(tokens) if last_start is None else last_start + 1
        )
        if len(lengths) == 1:
            grams = transform(last_words, lambda last, start: ngrams_at(last, start)[0])
        else:
            by_start = transform(
                last_words, lambda last, start: array(*ngrams_at(last, start))
            )
            grams = array_compact(flatten(by_start))
        return concat(tokens, grams) if min_n == 1 else grams

    return bind(words, build_ngrams)


def tally(items: Column) -> Column:
    """Return a struct of the distinct ``items`` in ascending order and their ``counts``."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_items,
                lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
            )
        )
        return bind(
            run_ends,
            lambda ends: struct(
                transform(ends, lambda end: get(sorted_items, end)).alias("items"),
                transform(
                    ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
                ).alias("counts"),
            ),
        )

    return bind(sort_array(items), run_length_encode)


def hash_bucket(term: Column, num_buckets: int) -> Column:
    """Hash a term to a bucket from 0 to ``num_buckets - 1``, deterministically across runs."""
    return pmod(xxhash64(term), lit(num_buckets)).cast("int")


def dictionary(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function for a small string-keyed mapping. Missing keys return null.

    Spark scans a map literal linearly, so the entries are hashed into many small buckets.
    """
    mask = (1 << (2 * len(entries)).bit_length()) - 1
    buckets: list[dict[str, object] | None] = [None] * (mask + 1)
    for key, value in entries.items():
        index = zlib.crc32(key.encode()) & mask
        buckets[index] = {**(buckets[index] or {}), key: value}
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    return lambda key: hash_table[crc32(key.cast("binary")).bitwiseAND(mask)][key]
