"""Load stop words, keywords and lemma dictionaries from Parquet tables or plain text files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tonemill import schemas
from tonemill.operators.frames import small_table
from tonemill.operators.lookups import collect_if_small, get_heap_budget, measure

# Default stop words: English function words. Negations are excluded because they flip polarity.
FUNCTION_WORDS = tuple("""
    a an the this that these those some any each every all both other such
    i me my mine we us our ours you your yours he him his she her hers it its they them their theirs
    i'm i've i'd i'll we're we've you're you've he's she's it's they're they've that's there's
    am is are was were be been being have has had do does did will would shall
    of in on at to for from with by about into onto over under between through during before after
    and or but so if as than then because while until again also just here there
    what which who whom why how when where
    """.split())

# Default lemma dictionary: each line is an English lemma followed by its common irregular forms.
_IRREGULAR_FORMS = """
    bad worse worst
    be am is are was were been being
    break broke broken
    buy bought
    child children
    come came
    die dying
    do does did done doing
    feel felt
    find found
    freeze froze frozen
    get got gotten
    give gave given
    go goes went gone going
    good better best
    have has had
    keep kept
    know knew known
    leave left
    lose lost
    make made
    not don't doesn't didn't isn't aren't wasn't won't can't couldn't
    pay paid
    run ran
    say said
    see saw seen
    sell sold
    send sent
    take took taken
    tell told
    think thought
    use used using
    win won
    write wrote written
"""


def create_irregular_forms_df(spark: SparkSession) -> DataFrame:
    """Return the default lemma dictionary as a DataFrame of ``form`` and ``lemma``."""
    entries = map(str.split, _IRREGULAR_FORMS.strip().splitlines())
    rows = [(form, lemma) for lemma, *forms in entries for form in forms]
    return small_table(spark, rows, schemas.LEMMA_FORMS_SCHEMA)


def read_word_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a word list as CSV if the path ends in .txt or .csv, and as Parquet otherwise."""
    reader = spark.read.schema(schema)
    if path.endswith((".txt", ".csv")):
        return reader.csv(
            path, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True
        )
    return reader.parquet(path)


def collect_stop_words(df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct, non-empty values of ``word`` in sorted order.

    Stop words are saved with models and held in memory by every task, so they must fit within
    ``get_heap_budget``: nearly a million words per GiB of heap.
    """
    words_df = df.select("word")
    rows = collect_if_small(words_df)
    if rows is None:
        if measure(words_df.distinct()) > get_heap_budget(df.sparkSession):
            raise ValueError(
                "The stop list is too large for the memory of this cluster"
            )
        rows = words_df.distinct().collect()
    return tuple(sorted({row.word for row in rows if row.word}))


def keyword_table(spark: SparkSession, keywords: Iterable[str]) -> DataFrame:
    """Create a keyword DataFrame that uses each normalized keyword as its own topic."""
    rows = [(keyword, keyword.strip().lower()) for keyword in keywords]
    return small_table(spark, rows, schemas.KEYWORDS_SCHEMA)
