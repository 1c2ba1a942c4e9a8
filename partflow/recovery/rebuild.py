"""Rebuild files by combining chunks already at the destination with the missing ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from partflow.functions.names import part_name
from partflow.functions.sizes import bigint
from partflow.operators.ranges import pack_spans
from partflow.operators.running import with_running_aggregates
from partflow.sources.stores import Store
from partflow.transfer.destinations import Destination
from partflow.transfer.writer import Writer


class ChunkSource(NamedTuple):
    """A store and the chunks to read from it.

    Each chunk row describes its source (``url``, ``src_path``, ``range_start``, ``range_bytes``),
    its destination (``request_id``, ``dst_url``, ``chunk_no``, ``dst_offset``) and its output file
    (``file_bytes``, ``block_bytes``).
    """

    store: Store
    chunks: DataFrame


class RebuildResult(NamedTuple):
    """The write results for all chunks, and the rebuilt files."""

    receipts: DataFrame
    files: DataFrame


def rebuild_files(
    destination: Destination,
    existing: ChunkSource,
    missing: ChunkSource | None = None,
    resumable: bool = False,
) -> RebuildResult:
    """Write ``missing`` chunks and concatenate them with ``existing`` ones at each ``dst_url``.

    File-backed existing chunks are concatenated from their current location; table-backed ones are
    first written to the sandbox. If ``resumable``, chunks are kept in the staging folder so that
    they survive another interruption.
    """
    pieces = _to_pieces(existing).withColumn("held", lit(True))
    if missing:
        pieces = pieces.unionByName(_to_pieces(missing).withColumn("held", lit(False)))
    with Writer(pieces.sparkSession, destination) as writer:
        write_results = writer.write(pieces.withColumn("resumable", lit(resumable)))
        files = writer.join(write_results)
        writer.finish(write_results.select("request_id", "dst_url").distinct())
    writer.raise_on_failure()
    return RebuildResult(write_results, files)


def files_to_chunks(chunk_files: DataFrame) -> DataFrame:
    """Map each file to one chunk of its request's output file, ordered by ``chunk_no``."""
    files_with_offsets = with_running_aggregates(
        chunk_files,
        ["request_id"],
        ["chunk_no"],
        sums={"dst_offset": "size_bytes"},
        totals={"file_bytes": "size_bytes"},
    )
    return files_with_offsets.withColumns(
        {"range_start": bigint(0), "range_bytes": col("size_bytes")}
    )


def reuse_existing_chunks(chunks: DataFrame) -> DataFrame:
    """Point each chunk at the existing chunk file in its ``held`` struct instead of its source."""
    return chunks.withColumns(
        {
            "url": col("held.url"),
            "src_path": col("held.src_path"),
            "range_start": bigint(0),
        }
    )


def _to_pieces(source: ChunkSource) -> DataFrame:
    # Chunks from the same file have the same offset shift, so they can be packed into one span.
    ranges = source.chunks.selectExpr(
        "request_id",
        "dst_url",
        "block_bytes",
        "file_bytes",
        "url",
        "src_path",
        "dst_offset - range_start AS shift",
        "chunk_no AS range_no",
        "range_start",
        "range_bytes",
    )
    return source.store.distribute(pack_spans(ranges)).withColumns(
        {
            "chunk_no": col("range_no"),
            "staged_name": part_name(col("range_no")),
            "dst_offset": col("range_start") + col("shift"),
        }
    )
