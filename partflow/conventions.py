"""Naming conventions and size limits shared with the storage systems and other Hadoop tools."""

MIB = 1024 * 1024

# URL schemes for the object store and the cluster file system.
STORE_SCHEME = "s3://"
CLUSTER_SCHEME = "hdfs://"

# File naming for the success marker, staging directory and part files (e.g. part-00042).
SUCCESS_MARKER = "_SUCCESS"
STAGING_SUFFIX = ".parts"
PART_PREFIX = "part-"
PART_DIGITS = 5

# Default sizes, used when a request does not specify them.
DEFAULT_CHUNK_BYTES = 64 * MIB
DEFAULT_BLOCK_BYTES = 64 * MIB

# Object store limits for a multipart upload. The last chunk may be below the minimum size.
MAX_UPLOAD_CHUNKS = 10_000
MIN_UPLOAD_CHUNK_BYTES = 5 * MIB
MAX_UPLOAD_CHUNK_BYTES = 5 * 1024 * MIB

# Incomplete uploads and staging directories idle for longer than this are considered abandoned.
ABANDONED_AFTER_HOURS = 168
