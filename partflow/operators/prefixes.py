"""Match paths to locations by path prefix, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, least, lit, sequence, when

from partflow.functions.names import leading_segments, relative_to, slash_count
from partflow.operators.joins import join_lookup

# The shortest valid request URL, scheme://host/path, has four segments.
URL_SEGMENTS = 4


def explode_prefixes(
    df: DataFrame, path_col: str, prefix_col: str, min_segments: int = 1
) -> DataFrame:
    """Explode each row into one row per ancestor folder of its path, plus one for the path itself.

    The prefix is stored in ``prefix_col``, which can then serve as a join or grouping key.
    Ancestors with fewer than ``min_segments`` segments are skipped.
    """
    num_segments = slash_count(path_col) + 1
    depths = explode(sequence(least(lit(min_segments), num_segments), num_segments))
    exploded = df.withColumn("_depth", depths)
    return exploded.withColumn(prefix_col, leading_segments(path_col, "_depth")).drop(
        "_depth"
    )


def find_files_at_or_below(
    listing: DataFrame, requests: DataFrame, location_col: str
) -> DataFrame:
    """Return the listed files at or below each URL in the ``location_col`` of ``requests``.

    Adds that column and ``name``, the file's path relative to the URL (null for an exact match).
    Each location is matched once, even if several requests reference it.
    """
    candidates = explode_prefixes(listing, "url", location_col, URL_SEGMENTS)
    files = join_lookup(
        candidates, requests.select(location_col), [location_col], "left_semi"
    )
    is_descendant = col("url") != col(location_col)
    return files.withColumn(
        "name", when(is_descendant, relative_to("url", location_col))
    )


def find_files_below(
    listing: DataFrame, requests: DataFrame, location_col: str
) -> DataFrame:
    """Like :func:`find_files_at_or_below`, but exclude exact URL matches."""
    return find_files_at_or_below(listing, requests, location_col).where(
        "name IS NOT NULL"
    )


def flag_occupied(
    df: DataFrame, location_col: str, listing: DataFrame, path_col: str
) -> DataFrame:
    """Add an ``occupied`` flag that is true if any listed path is at or below the row's location.

    Top-level prefixes cover most files, but map-side deduplication keeps them from causing skew.
    """
    prefixes = (
        explode_prefixes(listing.select(path_col), path_col, location_col)
        .select(location_col)
        .distinct()
    )
    occupied = join_lookup(
        prefixes, df.select(location_col), [location_col], "left_semi", hot_keys=False
    )
    flagged = join_lookup(
        df, occupied.withColumn("occupied", lit(True)), [location_col], "left"
    )
    return flagged.withColumn("occupied", isnotnull("occupied"))
