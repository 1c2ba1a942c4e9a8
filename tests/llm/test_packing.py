"""Test sequence packing against the reference tokenizer and known optimal packings."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from partflow.llm.grouping_genetic import Island
from partflow.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from partflow.llm.queries import pack_documents
from partflow.llm.tokenizing import DEFAULT_VOCABULARY, tokenize_in_pieces
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sort_rows


def get_vocabulary_path(name=DEFAULT_VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_and_split(rows, size, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), size)):
            piece = np.array(token_ids[start : start + size], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def make_triplet_sizes(num_bins):
    """Generate item sizes that exactly fill bins of 1000 in triplets, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return rng.permutation(np.concatenate([first, second, 1000 - first - second]))


def test_packs_stored_documents_into_minimum_number_of_sequences(spark, data_root):
    docs_table = pq.read_table(
        data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    )
    pieces = list(
        tokenize_and_split(
            (row.values() for row in docs_table.to_pylist()),
            4096,
            get_vocabulary_path(),
        )
    )
    packed_rows = pack_documents(spark, data_root / "sf0.01").collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in sorted(pieces)
    ]
    assert count_valid_sequences(packed_rows, 4096) == -(
        -sum(piece[3] for piece in pieces) // 4096
    )


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "It's 12,5%... ÀÿΣ!? a\u2003b\x1cc \u0301d word.,;x\u0085"),
    ]
    actual_df = tokenize_in_pieces(
        make_documents_df(spark, rows), get_vocabulary_path(name), piece_tokens=50
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        tokenize_and_split(rows, 50, get_vocabulary_path(name))
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    packed_df = pack_pieces(
        tokenize_in_pieces(make_documents_df(spark, EDGE_CASE_ROWS), piece_tokens=64),
        64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert count_valid_sequences(pieces, 64) == len(sequences)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing():
    sizes = make_triplet_sizes(40)
    island = Island(sizes, 1000, np.random.default_rng(0))
    greedy, evolved = (
        island.evolve([], 6, num_offspring)[0] for num_offspring in (0, 600)
    )
    assert np.bincount(evolved, sizes).max() <= 1000
    assert evolved.max() + 1 <= 42 < greedy.max() + 1


def test_repacks_leftover_pieces_across_pools(large_spark):
    rows = [(7, "same", 5)] * 270 + [(100, "full", 5)] * 2
    pieces_df = make_df(large_spark, "length INT, item STRING, offset INT", rows)
    packed_rows = pack_pieces(
        pieces_df, 100, EvolutionConfig(pool_pieces=60, epochs=2, children=2)
    ).collect()
    assert sorted(row[:2] for row in packed_rows) == [row[:2] for row in rows]
    assert count_valid_sequences(packed_rows, 100) == 22


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_df(spark, "length INT", [(length,), (5,)]), 100)
