"""Column functions for the ETags and binary content of chunks and multipart objects."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    md5,
    octet_length,
    replace,
    rlike,
    size,
    substring,
    transform,
    unhex,
)

# MD5 digest of empty input.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def normalize_etag(etag: Column | str) -> Column:
    """Strip quotes from an ETag and lowercase it, since stores vary in how they report it."""
    return lower(replace(etag, lit('"')))


def is_valid_etag(etag: Column | str) -> Column:
    """Check whether a normalized ETag is a full MD5 digest. Returns false for null."""
    return coalesce(rlike(etag, lit(r"^[0-9a-f]{32}\z")), lit(False))


def chunked_etag(chunk_etags: Column | str) -> Column:
    """Compute a multipart ETag from an ordered array of chunk ETags."""
    return concat(md5(unhex(array_join(chunk_etags, ""))), lit("-"), size(chunk_etags))


def byte_size(content: Column | str) -> Column:
    """Return the byte length of a binary value as a long, consistent with other size columns."""
    return octet_length(content).cast("long")


def byte_slice(content: Column, start: Column, length: Column) -> Column:
    """Return up to ``length`` bytes from the zero-based offset ``start``."""
    return substring(content, (start + 1).cast("int"), length.cast("int"))


def bind_binary(
    content: Column | str, expression: Callable[[Column], Column]
) -> Column:
    """Evaluate ``expression(content)`` without copying ``content`` on every reference.

    Spark copies a binary column each time an expression reads it, which makes slicing a value
    into many ranges quadratic. Binding it to a lambda variable avoids the copies.
    """
    return transform(array(content), expression)[0]
