"""Map URLs to folders, for stores that are mounted on the workers or used in trial runs.

Keys are used as paths verbatim, except for segments that are invalid file names or would allow path
traversal: '', '.', '..', overlong segments, and those containing a null byte or, on HDFS, a colon.
These segments are hex-encoded.
"""

import re
from collections.abc import Mapping

MAX_NAME_BYTES = 255
# A key can be both an object and a directory. The object is then stored inside under this name.
SELF_NAME = "~="

# Prefixes that mark the start of an escaped segment and the continuation of a long one.
_ESCAPE_PREFIX = "~%"
_CONTINUATION_PREFIX = "~+"
_DIGITS_PER_NAME = 200
_ESCAPED_SEGMENT = re.compile(f"{_ESCAPE_PREFIX}((?:[0-9a-f]{{2}})*)")
# Fast path: most keys need no escaping, and one match is much cheaper than checking each segment.
_PLAIN_SEGMENT = rf"[\w-][\w.-]{{0,{MAX_NAME_BYTES - 1}}}"
_PLAIN_KEY = re.compile(f"{_PLAIN_SEGMENT}(?:/{_PLAIN_SEGMENT})*", re.ASCII)


def resolve_mounted_path(url: str, mounts: Mapping[str, str]) -> str:
    """Resolve ``url`` by its longest matching mount prefix, or return it as is if none matches."""
    prefix = max(
        (prefix for prefix in mounts if url.startswith(prefix)), key=len, default=None
    )
    if prefix is None:
        return url
    return key_to_path(mounts[prefix].rstrip("/"), url.removeprefix(prefix))


def key_to_path(folder: str, key: str) -> str:
    """Return the path of ``key`` under ``folder``, escaping segments as needed."""
    if _PLAIN_KEY.fullmatch(key):
        return f"{folder}/{key}"
    allows_colon = not folder.startswith("hdfs:")
    return "/".join(
        [folder, *(_escape(segment, allows_colon) for segment in key.split("/"))]
    )


def path_to_key(path: str) -> str:
    """Decode a relative path into its key. This is the inverse of :func:`key_to_path`."""
    segments = (
        path.replace(f"/{_CONTINUATION_PREFIX}", "")
        .removesuffix(f"/{SELF_NAME}")
        .split("/")
    )
    return "/".join(map(_unescape, segments))


def _escape(segment: str, allows_colon: bool) -> str:
    encoded = segment.encode()
    is_reserved = segment in ("", ".", "..") or segment.startswith(
        (_ESCAPE_PREFIX, _CONTINUATION_PREFIX, SELF_NAME)
    )
    has_invalid_char = "\0" in segment or (":" in segment and not allows_colon)
    if not is_reserved and not has_invalid_char and len(encoded) <= MAX_NAME_BYTES:
        return segment
    digits = encoded.hex()
    names = (
        digits[i : i + _DIGITS_PER_NAME]
        for i in range(0, len(digits), _DIGITS_PER_NAME)
    )
    return _ESCAPE_PREFIX + f"/{_CONTINUATION_PREFIX}".join(names)


def _unescape(segment: str) -> str:
    match = _ESCAPED_SEGMENT.fullmatch(segment)
    return bytes.fromhex(match[1]).decode(errors="replace") if match else segment
