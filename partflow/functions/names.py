"""Column functions for URLs, object keys and file names. Values are never trimmed or normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    endswith,
    forall,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    repeat,
    replace,
    rlike,
    startswith,
    substr,
    substring_index,
    try_url_decode,
    unhex,
    when,
)

from partflow.conventions import (
    CLUSTER_SCHEME,
    SUCCESS_MARKER,
    PART_DIGITS,
    PART_PREFIX,
    STORE_SCHEME,
)


def basename(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def directory_of(path: Column | str) -> Column:
    """Return the path up to and including the last slash, or '' if there is no slash."""
    return left(path, length(path) - length(basename(path)))


def leading_segments(path: Column | str, count: Column | str) -> Column:
    """Return the first ``count`` slash-separated segments, or the whole path if it has fewer."""
    return call_function("substring_index", path, lit("/"), count)


def join_path(directory: Column | str, name: Column | str) -> Column:
    """Join a directory and a name with a slash."""
    return concat(directory, lit("/"), name)


def relative_to(path: Column | str, directory: Column | str) -> Column:
    """Return the part of the path after ``directory`` and the separating slash."""
    return substr(path, length(directory) + 2)


def with_suffix(path: Column | str, suffix: str) -> Column:
    """Append a literal suffix to a path."""
    return concat(path, lit(suffix))


def without_suffix(path: Column | str, suffix: str) -> Column:
    """Remove ``suffix`` from a path. Assumes the path ends with it."""
    return left(path, length(path) - len(suffix))


def slash_count(path: Column | str) -> Column:
    """Count the slashes in a path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def is_store_url(url: Column | str) -> Column:
    """Check whether a URL uses the object store scheme."""
    return startswith(url, lit(STORE_SCHEME))


def is_cluster_url(url: Column | str) -> Column:
    """Check whether a URL uses the cluster file system scheme."""
    return startswith(url, lit(CLUSTER_SCHEME))


def has_host_and_path(url: Column | str) -> Column:
    """Check whether a URL has the form ``scheme://host/path`` with a non-empty host and path."""
    return rlike(url, lit(r"(?s)^[^/]+://[^/]+/."))


def transfer_direction(src_url: Column | str) -> Column:
    """Return 'download' if the source is in the object store, otherwise 'upload'."""
    return when(is_store_url(src_url), "download").otherwise("upload")


def is_marker(key: Column | str) -> Column:
    """Check whether a key is its directory's success marker."""
    return basename(key) == SUCCESS_MARKER


def has_marker_suffix(key: Column | str) -> Column:
    """Check whether a key ends with '_SUCCESS'. Downloads skip these, including 'load_SUCCESS'."""
    return endswith(key, lit(SUCCESS_MARKER))


def is_data_key(key: Column | str) -> Column:
    """Check whether a key should be downloaded, i.e. is not a marker or directory placeholder."""
    return ~(has_marker_suffix(key) | endswith(key, lit("/")))


def is_hidden(name: Column | str) -> Column:
    """Check whether a name is hidden. Hadoop input formats skip these, so uploads do too."""
    return left(name, lit(1)).isin("_", ".")


def part_name(number: Column) -> Column:
    """Format a chunk number as a zero-padded part file name. Long numbers are not truncated."""
    digits = number.cast("string")
    padding = repeat(lit("0"), PART_DIGITS - length(digits))
    return concat(lit(PART_PREFIX), padding, digits)


def part_number(name: Column | str) -> Column:
    """Parse the number from a part file name, padded or not. Returns null for other names."""
    is_part_file = rlike(name, lit(rf"^{PART_PREFIX}[0-9]{{1,18}}\z"))
    return when(is_part_file, substr(name, lit(len(PART_PREFIX) + 1)).try_cast("long"))


def percent_decoded(text: Column | str) -> Column:
    """Decode %XX escapes, preserving '+'. Returns null for malformed escapes or invalid UTF-8."""

    def is_utf8(escapes: Column) -> Column:
        return is_valid_utf8(unhex(replace(escapes, lit("%"))).cast("string"))

    is_malformed = rlike(text, lit("%(?![0-9A-Fa-f]{2})"))
    escape_sequences = regexp_extract_all(text, lit("(?:%[0-9A-Fa-f]{2})++"), 0)
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(~is_malformed & forall(escape_sequences, is_utf8), decoded)
