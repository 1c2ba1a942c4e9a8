"""Run each operator on its full input table from a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from partflow.llm.classifying import classify
from partflow.llm.corpus import is_held_out, read_corpus_table
from partflow.llm.decontamination import find_contamination
from partflow.llm.exact_dedup import find_exact_duplicates
from partflow.llm.language_model import fit_language_model, score_texts
from partflow.llm.line_dedup import remove_repeated_lines
from partflow.llm.packing import pack_pieces
from partflow.llm.quality import fit_quality
from partflow.llm.simhash import find_near_duplicates
from partflow.llm.tokenizing import tokenize_in_pieces
from partflow.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from partflow.llm.url_filter import (
    UNWANTED_PATTERNS,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from partflow.sources.tables import create_dataframe

SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.5
TEXT_FOLDS = 5
# Lines are often whole paragraphs, so near-duplicates differ by words rather than by characters.
LINE_EDIT_PERCENT = 5
# Site allow/block rules for the crawl, as (verdict, host, path).
SITE_POLICY = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return classify(docs, model, TOXICITY_THRESHOLD)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token IDs with a CRC32 checksum."""
    pieces = tokenize_in_pieces(docs, piece_tokens=SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply site rules to every page, falling back to the pattern blocklist if none match."""
    sites = [dict(zip(("verdict", "host", "path"), rule)) for rule in SITE_POLICY]
    patterns = [
        {"verdict": "block", "pattern": pattern} for pattern in UNWANTED_PATTERNS
    ]
    rules = compile_site_rules(create_dataframe(spark, sites))
    rules = rules.union(compile_pattern_rules(create_dataframe(spark, patterns)))
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def dedup_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component ID."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near-duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduped_df = remove_repeated_lines(docs, edit_percent=LINE_EDIT_PERCENT)
    fields = ("line_no", "first_doc_id", "first_line_no")
    removed = transform(
        "removed", lambda line: concat_ws(":", *map(line.getField, fields))
    )
    return deduped_df.withColumn("removed", array_join(removed, ","))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return classify(docs, model, QUALITY_THRESHOLD)


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four fifths of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out(TEXT_FOLDS)))
    scores = score_texts(docs.where(is_held_out(TEXT_FOLDS)), model, with_training=True)
    return scores.select("doc_id", is_held_out(TEXT_FOLDS), *scores.columns[1:])
