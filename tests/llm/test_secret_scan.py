"""Test the secret scan against reference regular expressions. All secrets are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from partflow.llm.randomness import compute_fdr_thresholds
from tests.building import make_df

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
TEXTS = [
    '😀é "API_Key" : "made.up-value=" and PASSWD=12345678, secret=1234567',
    "token=secret: swallowed_by_the_short_match",
    f"token = '{'ab12' * 10}' AKIA{'X' * 12} AKIA{'X' * 11} {'f' * 31} g{'0' * 32}g",
    "to\u212aen=not_an_ascii_keyword password\t=not_a_blank",
    "é password=abcdefgh " * 3000,
]


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_fdr_thresholds_are_computed_per_stratum(spark):
    # Surprise scores of 20 and 40 correspond to p-values of 0.1 and 0.01.
    strata = {
        "many": [100] * 7 + [40, 20, 0],
        "one": [40] + [0] * 9,
        "clear": [60] + [0] * 9,
    }
    rows = [
        (name, surprise) for name, surprises in strata.items() for surprise in surprises
    ]
    thresholds_df = compute_fdr_thresholds(
        make_df(spark, "stratum STRING, surprise INT", rows), 0.05
    )
    assert dict(thresholds_df.collect()) == {"many": 40, "clear": 60}
