"""Test the edit distance join against brute-force, all-pairs Levenshtein distance."""

import random
import time
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from partflow.llm import relative_edit_join
from partflow.llm.edit_distance import banded_edit_distance, bounded_edit_distance
from partflow.llm.line_dedup import remove_repeated_lines, find_similar_line_pairs
from partflow.llm.queries import dedup_lines
from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    write_corpus,
)


@cache
def levenshtein(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(text, num_edits, rng):
    """Corrupt ``text`` with up to ``num_edits`` random insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *"abé😀"]) + text[pos + rng.randint(0, 1) :]
    return text


def make_near_duplicate_lines(count, rng):
    base_lines = [random_text(4, 1), random_text(5, 2), "ab" * 11, "a" * 21]
    return [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 5), rng)
        for _ in range(count)
    ]


def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 8, 70]))) for _ in range(600)
    ]
    pairs = [(text, apply_random_edits(text, rng.randint(0, 8), rng)) for text in texts]
    bands = (0, 1, 2, 5, 30)
    distance_cols = (banded_edit_distance(col("a"), col("b"), band) for band in bands)
    for a, b, *actual in (
        make_df(spark, "a STRING, b STRING", pairs)
        .select("*", *distance_cols)
        .collect()
    ):
        assert actual == [
            levenshtein(a, b) if levenshtein(a, b) <= band else None for band in bands
        ]


def test_bounded_edit_distance_respects_per_row_threshold(spark):
    rng = random.Random(0)
    lengths = [0, 1, 3, 8, 16, 17, 70]
    texts = ["".join(rng.choices("aaaaabé", k=rng.choice(lengths))) for _ in range(400)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 12), rng)) for text in texts
    ]
    pairs += zip(texts, reversed(texts))
    rows = [
        (a, b, max(0, levenshtein(a, b) + delta))
        for a, b in pairs
        for delta in (-1, 0, 1, 40)
    ]
    distance_col = bounded_edit_distance(col("a"), col("b"), col("most"))
    distance_df = make_df(spark, "a STRING, b STRING, most INT", rows).select(
        "*", distance_col
    )
    for a, b, max_edits, actual in distance_df.collect():
        assert actual == (levenshtein(a, b) if levenshtein(a, b) <= max_edits else None)


def test_bounded_edit_distance_is_fast_for_long_line_with_few_edits(spark):
    """For this synthetic line, the dynamic programming band alone has four billion cells."""
    line = random_text(40_000)[:200_000]
    pair_df = make_df(
        spark, "a STRING, b STRING", [(line, f"!{line[:90_000]}é{line[90_001:]}?")]
    )
    distance_df = pair_df.select(bounded_edit_distance(col("a"), col("b"), lit(10_000)))
    start_time = time.monotonic()
    assert distance_df.collect() == [(3,)]
    assert time.monotonic() - start_time < 10


@pytest.mark.parametrize("max_edits", [1, 3])
def test_finds_each_similar_pair_exactly_once(large_spark, max_edits):
    lines = make_near_duplicate_lines(150, random.Random(max_edits))
    docs = make_documents_df(large_spark, enumerate(lines))
    actual = find_similar_line_pairs(docs, max_edits=max_edits, min_length=5).collect()
    pairs = ((a, b, levenshtein(a, b)) for a, b in combinations(sorted(set(lines)), 2))
    expected = [pair for pair in pairs if pair[2] <= max_edits]
    assert (
        sorted((*sorted([r.line, r.other_line]), r.distance) for r in actual)
        == expected
    )


@pytest.mark.parametrize("percent", [5, 20])
def test_edit_threshold_scales_with_line_length(large_spark, percent):
    rng = random.Random(percent)
    base_lines = [
        random_text(5),
        random_text(12)[:59],
        random_text(22),
        "ab" * 35,
        random_text(12, 1) + "日本語" * 9,
    ]
    lines = [
        apply_random_edits(base, rng.randint(0, 9), rng)
        for base in base_lines
        for _ in range(16)
    ]
    actual = find_similar_line_pairs(
        make_documents_df(large_spark, enumerate(lines)), edit_percent=percent
    ).collect()
    expected = []
    for a, b in combinations(sorted(set(lines)), 2):
        max_edits = max(2, max(len(a), len(b)) * percent // 100)
        if abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits:
            expected.append((a, b, levenshtein(a, b)))
    assert (
        sorted((*sorted([r.line, r.other_line]), r.distance) for r in actual)
        == expected
    )


def test_removes_near_duplicate_paragraphs(spark, tmp_path):
    short_line = random_text(40)[:200]
    long_line = random_text(400)[:2000]
    edited_long_line = "".join(long_line[i : i + 19] + "#" for i in range(0, 2000, 20))
    near_duplicates = [f"{short_line[:90]}word{short_line[94:]}", edited_long_line]
    over_threshold = "#" * 11 + short_line[11:]
    data_dir = write_corpus(
        tmp_path,
        documents=list(
            enumerate([short_line, long_line, *near_duplicates, over_threshold])
        ),
    )
    actual = sorted(dedup_lines(spark, data_dir).collect())
    assert [row.text for row in actual] == [
        short_line,
        long_line,
        "",
        "",
        over_threshold,
    ]


def test_removes_duplicates_of_earlier_lines(any_spark):
    rng = random.Random(0)
    lines = [*make_near_duplicate_lines(100, rng), *["", " ", "short", "shirt"] * 5]
    rng.shuffle(lines)

    def is_near_duplicate(a, b):
        return a != b and min(len(a), len(b)) >= 20 and levenshtein(a, b) <= 2

    expected = []
    for start in range(0, len(lines), 4):
        doc_lines, removed = lines[start : start + 4], {}
        for line_number, line in enumerate(doc_lines):
            first_match = [
                other == line or is_near_duplicate(line, other) for other in lines
            ].index(True)
            if line.strip() and first_match < start + line_number:
                removed[line_number] = (line_number, *divmod(first_match, 4))
        text = "\n".join(
            line
            for line_number, line in enumerate(doc_lines)
            if line_number not in removed
        )
        num_links = sum(
            is_near_duplicate(line, other) for line in doc_lines for other in set(lines)
        )
        expected.append(
            (start // 4, text, 4, len(removed), num_links, list(removed.values()))
        )

    texts = ("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4))
    deduplicated_df = remove_repeated_lines(
        make_documents_df(any_spark, enumerate(texts))
    )
    assert sorted(deduplicated_df.collect()) == expected


def test_preserves_edge_case_rows_and_compares_long_lines_without_truncation(spark):
    long_line = random_text(40_000)
    later_rows = [
        (2**62 + 1, f"!{long_line}!"),
        (2**62 + 2, f"{long_line}???"),
        (None, "one id"),
    ]
    deduplicated_df = remove_repeated_lines(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *later_rows, (1, "again\n" * 20_000)]
        )
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected += [(2**62 + 1, ""), later_rows[1], (None, ""), (1, "again\n")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(spark):
    """Comparing every pair of these lines would take a hundred million comparisons."""
    passage = random_text(40)
    affix_expr = "concat(md5(string(id div 2)), id % 2)"
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id",
        f"concat({affix_expr}, '{passage}', {affix_expr}, '\\n{passage}', {affix_expr}) AS text",
    )
    assert dict(
        find_similar_line_pairs(docs).groupBy("distance").count().collect()
    ) == {1: 5000, 2: 5000}


def test_frequent_phrase_does_not_inflate_candidate_pairs(spark, monkeypatch):
    """Joining these synthetic lines on their shared prefix would yield a million candidate pairs."""
    rng = random.Random(0)
    original_candidate_join = relative_edit_join._meetings
    candidate_counts = []

    def spy_candidate_join(*args):
        candidates_df = original_candidate_join(*args)
        candidate_counts.append(candidates_df.where("id != other_id").count())
        return candidates_df

    def make_random_words():
        return " ".join("".join(rng.choices("etnaorislumd", k=4)) for _ in range(120))

    lines = [
        f"as it says in all of these lines {make_random_words()}" for _ in range(1000)
    ]
    near_duplicates = [apply_random_edits(line, 30, rng) for line in lines[:50]]
    monkeypatch.setattr(relative_edit_join, "_meetings", spy_candidate_join)
    actual = find_similar_line_pairs(
        make_documents_df(spark, enumerate(lines + near_duplicates)), edit_percent=5
    ).collect()
    pairs = sorted(sorted([row.place.doc_id, row.other_place.doc_id]) for row in actual)
    assert pairs == [[doc_id, doc_id + 1000] for doc_id in range(50)]
    assert sum(candidate_counts) < 100_000


def test_near_duplicates_are_not_joined_on_every_shared_segment(spark, monkeypatch):
    """Each pair of these synthetic lines shares about thirty segments."""
    line = random_text(120)[:600]
    original_candidate_join = relative_edit_join._meetings
    candidate_counts = []

    def spy_candidate_join(*args):
        candidates_df = original_candidate_join(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    near_duplicates = [f"{line[:pos]}#{line[pos + 1 :]}" for pos in range(600)]
    monkeypatch.setattr(relative_edit_join, "_meetings", spy_candidate_join)
    docs = make_documents_df(spark, enumerate([line, line, *near_duplicates]))
    deduplicated_df = remove_repeated_lines(docs, edit_percent=5).select(
        "doc_id", "text", "n_links"
    )
    assert sorted(deduplicated_df.collect()) == [
        (n, "" if n else line, 600) for n in range(602)
    ]
    assert sum(candidate_counts) < 600 * 601 // 2


def test_pairs_in_near_duplicate_clusters_match_cross_join(any_spark):
    """Cover synthetic lines that span bands, lack spaces or are far from their cluster's leader."""
    rng, lines = random.Random(0), []
    for base in (
        random_text(60)[:169],
        random_text(60)[:180],
        random_text(60, 1)[:108],
        "日本語ab" * 27,
    ):
        lines += [base, base, base[8:], "#" * 5 + base]
        lines += [
            apply_random_edits(base, rng.choice([2, 5, 9, 14, 30]), rng)
            for _ in range(40)
        ]
    docs = make_documents_df(any_spark, enumerate(lines))
    texts_df = docs.selectExpr("text AS a").distinct()
    expected_df = texts_df.crossJoin(texts_df.toDF("b")).selectExpr(
        "*", "levenshtein(a, b) AS edits"
    )
    expected_df = expected_df.where(
        "a < b AND edits <= greatest(length(a), length(b)) div 20"
    )
    actual = find_similar_line_pairs(docs, edit_percent=5).collect()
    pairs = sorted(
        (*sorted([row.line, row.other_line]), row.distance) for row in actual
    )
    assert pairs == sorted(expected_df.collect()) and len(pairs) > 500


def test_frequent_segment_table_is_not_inlined_in_query_plan(
    spark, monkeypatch, capsys
):
    """Spark renders a plan as text many times and retains it. The input lines are synthetic."""
    original_stored = relative_edit_join._stored

    def explain_and_store(lines_df):
        lines_df.explain("formatted")
        return original_stored(lines_df)

    lines = [
        f"as it says in all of these lines {random_text(40, seed)}"
        for seed in range(200)
    ]
    monkeypatch.setattr(relative_edit_join, "_stored", explain_and_store)
    actual_df = find_similar_line_pairs(
        make_documents_df(spark, enumerate([*lines, f"{lines[0]}!"])), edit_percent=5
    )
    assert actual_df.select(
        "place.doc_id", "other_place.doc_id", "distance"
    ).collect() == [(200, 0, 1)]
    plan_length = len(capsys.readouterr().out)
    assert 0 < plan_length < 100_000


def test_finds_all_pairs_under_worst_case_edits(spark):
    """The synthetic lines shift segment offsets and character counts by the maximum allowed."""
    lines = []
    for length in (100, 264, 517, 808, 1262, 3000):
        line = random_text(length, length)[:length]
        max_edits = length // 20
        lines += [
            line,
            "e" * max_edits + line,
            line + "t" * max_edits,
            line[max_edits:],
        ]
        lines += [line.replace("a", "e", max_edits), line.replace(" ", "n", max_edits)]
    expected_df = (
        make_documents_df(spark, enumerate(lines)).selectExpr("text AS a").distinct()
    )
    expected_df = expected_df.crossJoin(expected_df.toDF("b")).where(
        "a < b AND levenshtein(a, b, int(greatest(length(a), length(b)) div 20)) >= 0"
    )
    actual = find_similar_line_pairs(
        make_documents_df(spark, enumerate(lines)), edit_percent=5
    ).collect()
    pairs = sorted(tuple(sorted([row.line, row.other_line])) for row in actual)
    assert pairs == sorted(expected_df.collect()) and len(pairs) >= 24


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="min_length"):
        find_similar_line_pairs(make_documents_df(spark, []), max_edits=3, min_length=3)
    with pytest.raises(ValueError, match="max_edits"):
        banded_edit_distance(lit("a"), lit("b"), 31)
