"""Allow or block pages using URL rules indexed by their rarest literal token.

Each rule compiles to a regex and the tokens that any matching URL must contain, and is indexed by
the token that appears in the fewest URLs. An equi-join on token finds each URL's candidate rules,
so only their regexes are evaluated. Rules are stored in a DataFrame and can scale to millions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from partflow.llm.corpus import ascii_lower
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize

# Patterns for pages to exclude from training data: advertising and tracking, gambling,
# pornography, drug and link spam, and executables.
UNWANTED_PATTERNS = (
    "||ads^",
    "||adserver*",
    "||tracker^",
    "/banner/*.gif|",
    "^casino^",
    "^free^bets^",
    "^online^poker^",
    "||adult-x*",
    "^porn^",
    "^xxx^",
    "^cheap^pills^",
    "^buy^viagra^",
    "^spam^farm^",
    "^link^farm^",
    ".exe|",
    ".apk|",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAIN_PATTERN = r"^(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^a-z0-9]|^|\z)"
# An alphanumeric run is only guaranteed to be a whole URL token if it is delimited on both sides.
_WHOLE_TOKEN_PATTERN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Sentinel token added to every URL, used as the join key for rules with no literal token.
_NO_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from the ``host``, ``path`` and ``verdict`` columns.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path
    (case-sensitive). A null path is treated as empty.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), path)
    return _compile_rules(sites, concat(host, path), regex, literal, is_site=True)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from the ``pattern`` and ``verdict`` columns.

    Patterns match case-insensitively anywhere in the host, path and query. ``*`` is a wildcard, and
    ``^`` matches either end of the URL or one non-alphanumeric character. A leading ``||`` anchors
    to the start of the host or one of its labels, and a trailing ``|`` to the end of the URL.
    """
    pattern = col("pattern")
    regex = replace(_escape_regex(pattern), lit(r"\*"), lit(".*"))
    regex = replace(regex, lit(r"\^"), lit(_SEPARATOR_PATTERN))
    regex = regexp_replace(
        regex, r"^\\\|\\\|", _SUBDOMAIN_PATTERN.replace("\\", "\\\\")
    )
    regex = regexp_replace(regex, r"\\\|\z", r"\\z")
    return _compile_rules(
        patterns, pattern, concat(lit("(?is)"), regex), pattern, is_site=False
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each page the verdict of its highest-priority matching rule, or ``default`` if none.

    ``rules`` come from ``compile_site_rules`` and ``compile_pattern_rules``. Site rules take
    precedence over patterns, then longer rules over shorter ones, then ``block`` over ``allow``.
    Null or empty rules are ignored.

    Returns ``page_id``, ``host``, ``path``, the selected site ``rule``, ``verdict`` and the
    selected ``pattern``. A URL that is null or lacks ``://`` has an empty host and path. Duplicate
    rows and null ids are processed like any other row. Only ``page_id`` and ``url`` are read.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ).withColumn("address", concat("host", "path", "query"))

    words = split(ascii_lower(col("address")), "[^a-z0-9]+")
    tokens = array_union(words, array(lit(_NO_TOKEN)))
    url_tokens = parsed_urls.select("address", explode(tokens).alias("token"))
    candidates = join_lookup(
        url_tokens, index_by_rarest_token(rules, url_tokens), ["token"]
    )
    matches = candidates.where(regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max("rule").alias("best"))

    is_site = col("best.is_site")
    name = col("best.name")
    return join_lookup(parsed_urls, best_matches, ["address"], "left").select(
        "page_id",
        "host",
        "path",
        when(is_site, name).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        when(~is_site, name).alias("pattern"),
    )


def index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by the rule's ``token`` that appears in the fewest URLs."""
    rule_tokens = materialize(
        rules.select("rule", "regex", explode("tokens").alias("token"))
    )
    frequencies = (
        join_lookup(url_tokens, rule_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    rule_tokens = join_lookup(rule_tokens, frequencies, ["token"], "left")
    rarest_token = min_by("token", struct(zeroifnull("count"), "token"))
    return rule_tokens.groupBy("rule", "regex").agg(rarest_token.alias("token"))


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, literal: Column, is_site: bool
) -> DataFrame:
    """Convert rules to the index's input schema. A greater ``rule`` struct has higher priority."""
    tokens = regexp_extract_all(ascii_lower(literal), lit(_WHOLE_TOKEN_PATTERN), 0)
    tokens = when(size(tokens) > 0, tokens).otherwise(array(lit(_NO_TOKEN)))
    priority = lit(is_site).alias("is_site"), length(name).alias("length"), "verdict"
    valid_rules = rules.where((name != "") & col("verdict").isNotNull())
    rule = struct(*priority, name.alias("name"))
    return valid_rules.select(
        rule.alias("rule"), regex.alias("regex"), tokens.alias("tokens")
    )


def _escape_regex(literal: Column) -> Column:
    """Escape punctuation so the text matches literally in a regex."""
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")
