"""Parse and apply feed notices that delete a post or scrub location data from an author's posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tonemill.operators.frames import union_all
from tonemill.operators.lookups import join_lookup
from tonemill.sources import feed
from tonemill.sources.scratch import materialize

DELETE, SCRUB_GEO = "delete", "scrub_geo"

# Maps each notice kind to the raw field that holds its post ID.
_POST_ID_FIELDS = {DELETE: "id", SCRUB_GEO: "up_to_id"}


def parse_notices(lines: DataFrame) -> DataFrame:
    """Parse raw feed lines into one row per notice with ``kind``, ``author_id`` and ``post_id``."""
    notice_structs = [
        when(
            feed.has_field(f".{kind}"),
            struct(
                lit(kind).alias("kind"),
                feed.get_integer_field(f".{kind}.user_id").alias("author_id"),
                feed.get_integer_field(f".{kind}.{field}").alias("post_id"),
            ),
        )
        for kind, field in _POST_ID_FIELDS.items()
    ]
    decoded = feed.decode_feed(lines, notices=array_compact(array(*notice_structs)))
    return decoded.filter(col("kind") == feed.IGNORED).select(
        *lines.columns, inline("notices")
    )


def filter_removal_notices(notices: DataFrame) -> DataFrame:
    """Keep ``delete`` and ``scrub_geo`` notices, the two kinds that modify an archive."""
    return notices.filter(col("kind").isin(DELETE, SCRUB_GEO))


def has_required_ids() -> Column:
    """Check that a notice has a ``post_id`` and, unless it is a deletion, an ``author_id``."""
    has_author = (col("kind") == DELETE) | col("author_id").isNotNull()
    return col("post_id").isNotNull() & has_author


def apply_notices(
    archive: DataFrame, notices: DataFrame, authors: DataFrame
) -> DataFrame:
    """Drop deleted posts from the archive and replace scrubbed locations with an empty string.

    A ``scrub_geo`` notice applies to its author's posts in ``authors``, up to and including its
    ``post_id``. Notices are aggregated to one action per post, so ordering and duplicates do not
    affect the result and the archive is joined only once.
    """
    valid = notices.filter(has_required_ids())
    scrubs = valid.filter(col("kind") == SCRUB_GEO)
    cutoffs = scrubs.groupBy("author_id").agg(F.max("post_id").alias("up_to"))
    to_scrub = join_lookup(authors, cutoffs, ["author_id"]).filter(
        col("post_id") <= col("up_to")
    )
    requests = union_all(
        to_scrub.select("post_id", lit(False).alias("deleted")),
        valid.filter(col("kind") == DELETE).select(
            "post_id", lit(True).alias("deleted")
        ),
    )
    actions = materialize(
        requests.groupBy("post_id").agg(F.max("deleted").alias("deleted"))
    )
    joined = join_lookup(archive, actions, ["post_id"], "left")
    is_scrubbed = col("deleted").isNotNull() & col("loc").isNotNull()
    return (
        joined.filter(~col("deleted").eqNullSafe(True))
        .withColumn("loc", when(is_scrubbed, "").otherwise(col("loc")))
        .select(*archive.columns)
    )
