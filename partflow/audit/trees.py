"""Merkle digests of cluster directories, for top-down comparison of directory trees."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    substr,
    when,
)

from partflow.functions.names import (
    directory_of,
    has_marker_suffix,
    is_cluster_url,
    slash_count,
    with_suffix,
    without_suffix,
)
from partflow.operators.hashing import ordered_md5
from partflow.operators.joins import join_lookup, with_group_totals
from partflow.operators.materialize import (
    materialize,
    materialize_and_measure,
    materialize_if_large,
)
from partflow.operators.prefixes import explode_prefixes
from partflow.operators.tasks import map_rows
from partflow.settings import TASK_ROWS
from partflow.sources.stores import read_cluster

_DIRECTORY_DIGEST_SCHEMA = "directory STRING, digest STRING, entry_count BIGINT, file_count BIGINT, top BOOLEAN"
# Number of slashes in the root directory URL, hdfs://HOST/.
_TOP_DEPTH = 3


def compute_tree_digests(files: DataFrame) -> DataFrame:
    """Compute a digest for every ancestor directory of ``files`` (columns ``url`` and ``md5``).

    A directory's digest is the MD5 of one tab-separated (name, digest) line per entry, sorted by
    name. An unreadable file's digest is '-'.

    Trees are deep, but few directories are large. Each subtree that fits in a task is hashed in
    one sorted pass. Only their large ancestor directories are hashed level by level.
    """
    is_leaf = (
        is_cluster_url("url")
        & (slash_count("url") >= _TOP_DEPTH)
        & ~has_marker_suffix("url")
    )
    leaves = materialize(
        files.where(is_leaf).select(
            directory_of("url").alias("directory"),
            "url",
            coalesce("md5", lit("-")).alias("digest"),
            lit(1).alias("file_count"),
        )
    )
    subtrees, metrics = materialize_and_measure(
        _assign_subtrees(leaves), deepest=F.max("large_depth")
    )
    leaves = join_lookup(leaves, subtrees.select("directory", "subtree"), ["directory"])
    sorted_leaves = (
        leaves.where("subtree IS NOT NULL")
        .select("subtree", "url", "digest")
        .repartition("subtree")
        .sortWithinPartitions("subtree", "url")
    )
    subtree_digests = map_rows(
        sorted_leaves, _digest_subtrees, _DIRECTORY_DIGEST_SCHEMA
    )
    if not metrics["deepest"]:
        return subtree_digests.drop("top")

    subtree_digests = materialize(subtree_digests)
    unassigned_files = leaves.where("subtree IS NULL").drop("subtree")
    entries = materialize(
        _as_entries(subtree_digests.where("top")).unionByName(unassigned_files)
    )
    levels = [subtree_digests.drop("top")]
    child_entries = entries.limit(0)
    for depth in range(metrics["deepest"], _TOP_DEPTH - 1, -1):
        level = entries.where(slash_count("directory") == depth).unionByName(
            child_entries
        )
        levels.append(materialize(_digest_large_directories(level)))
        child_entries = _as_entries(levels[-1])
    return reduce(DataFrame.unionByName, levels)


def directory_tree_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Merkle digest for every directory on the clusters."""
    return compute_tree_digests(read_cluster(spark, data_dir).checksums(None, "md5"))


def get_duplicate_directories(digests: DataFrame) -> DataFrame:
    """Map each duplicate directory from :func:`compute_tree_digests` to its first match by URL.

    Only the root of each duplicate tree is reported, not its subdirectories.
    """
    digests = materialize(digests.drop("entry_count"))
    matched = with_group_totals(digests, ["digest"], original=F.min("directory"))
    duplicates = materialize_if_large(
        matched.where("directory != original").drop("digest")
    )
    with_parent = duplicates.withColumn("parent", _parent_of("directory"))
    roots = join_lookup(
        with_parent,
        duplicates.selectExpr("directory AS parent"),
        ["parent"],
        "left_anti",
    )
    return roots.select("directory", "original", "file_count")


def find_identical_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate directory trees on the clusters, which only need to be uploaded once."""
    return get_duplicate_directories(directory_tree_digests(spark, data_dir))


def _parent_of(directory: str) -> Column:
    return directory_of(without_suffix(directory, "/"))


def _assign_subtrees(leaves: DataFrame) -> DataFrame:
    """Assign each directory with files to the largest enclosing ``subtree`` that fits in a task.

    Also return the depth of its deepest ancestor that does not fit.
    """
    file_counts = leaves.groupBy("directory").count()
    ancestors = explode_prefixes(
        file_counts, "directory", "ancestor", _TOP_DEPTH
    ).where("ancestor != directory")
    subtree_sizes = ancestors.groupBy("ancestor").agg(F.sum("count").alias("beneath"))
    large_subtrees = subtree_sizes.where(
        col("beneath") > TASK_ROWS.of(leaves.sparkSession)
    )
    fits_in_task = isnull("beneath")
    return (
        join_lookup(ancestors, large_subtrees, ["ancestor"], "left")
        .groupBy("directory")
        .agg(
            F.min(when(fits_in_task, with_suffix("ancestor", "/"))).alias("subtree"),
            F.max(when(~fits_in_task, slash_count("ancestor") + 1)).alias(
                "large_depth"
            ),
        )
    )


def _as_entries(directories: DataFrame) -> DataFrame:
    """Convert directory digests into entries of their parent directories."""
    entries = directories.selectExpr("directory AS url", "digest", "file_count")
    return entries.withColumn("directory", _parent_of("url"))


def _digest_large_directories(entries: DataFrame) -> DataFrame:
    name = substr("url", length("directory") + 1)
    line = concat(name, lit("\t"), "digest", lit("\n"))
    lines = entries.select(
        "directory", name.alias("name"), line.cast("binary").alias("content")
    )
    counts = entries.groupBy("directory").agg(
        count("*").alias("entry_count"), F.sum("file_count").alias("file_count")
    )
    digests = ordered_md5(lines, "directory", ["name"]).withColumnRenamed(
        "md5", "digest"
    )
    return digests.join(counts, "directory")


class _DirectoryAccumulator:
    """Running digest and counts for a directory during traversal."""

    def __init__(self, url: str) -> None:
        self.url = url
        self.entry_count = self.file_count = 0
        self.md5 = hashlib.md5(usedforsecurity=False)

    def add(self, url: str, digest: str, file_count: int) -> None:
        self.md5.update(f"{url.removeprefix(self.url)}\t{digest}\n".encode())
        self.entry_count += 1
        self.file_count += file_count


def _digest_subtrees(files: Iterator[dict]) -> Iterator[tuple]:
    for root_url, subtree_files in groupby(files, itemgetter("subtree")):
        yield from _digest_subtree(root_url, subtree_files)


def _digest_subtree(root_url: str, files: Iterable[dict]) -> Iterator[tuple]:
    """Hash a subtree. URL order is depth-first, so the stack holds only one file's ancestors."""
    stack = [_DirectoryAccumulator(root_url)]

    def pop_directory() -> tuple:
        node = stack.pop()
        if stack:
            stack[-1].add(node.url, node.md5.hexdigest(), node.file_count)
        return (
            node.url,
            node.md5.hexdigest(),
            node.entry_count,
            node.file_count,
            not stack,
        )

    for file in files:
        url = file["url"]
        while not url.startswith(stack[-1].url):
            yield pop_directory()
        while (slash_index := url.find("/", len(stack[-1].url))) >= 0:
            stack.append(_DirectoryAccumulator(url[: slash_index + 1]))
        stack[-1].add(url, file["digest"], 1)
    while stack:
        yield pop_directory()
