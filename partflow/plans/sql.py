"""Naive DuckDB reference queries that define the planning jobs' expected results in tests."""

# Validated requests, their directory members or upload sources, and their upload chunks.
REQUEST_CTES = r"""
checked AS (
    SELECT *, CASE
        WHEN src_url IS NULL OR dst_url IS NULL OR src_url = '' OR dst_url = '' THEN 'no_url'
        WHEN chunk_bytes <= 0 OR block_bytes <= 0 THEN 'bad_size'
        WHEN chunk_bytes % block_bytes <> 0 THEN 'not_multiple'
        WHEN NOT (starts_with(src_url, 's3://') AND starts_with(dst_url, 'hdfs://')
               OR starts_with(src_url, 'hdfs://') AND starts_with(dst_url, 's3://'))
            THEN 'bad_schemes'
        WHEN NOT (regexp_matches(src_url, '(?s)^(s3|hdfs)://[^/]+/.')
              AND regexp_matches(dst_url, '(?s)^(s3|hdfs)://[^/]+/.')) THEN 'bad_path'
    END AS reason
    FROM (SELECT DISTINCT request_id, src_url, dst_url, coalesce(concat, false) AS concat,
                 coalesce(chunk_bytes, 67108864) AS chunk_bytes,
                 coalesce(block_bytes, 67108864) AS block_bytes
          FROM transfer_requests)),
downloads AS (SELECT * FROM checked WHERE reason IS NULL AND starts_with(src_url, 's3://')),
uploads AS (SELECT * FROM checked WHERE reason IS NULL AND starts_with(src_url, 'hdfs://')),
members AS (
    SELECT d.*, o.url, o.content, octet_length(o.content) AS size,
           substr(o.url, length(d.src_url) + 2) AS name,
           row_number() OVER (PARTITION BY request_id ORDER BY o.url) - 1 AS member_no,
           count(*) OVER (PARTITION BY request_id) AS member_count
    FROM downloads d JOIN store_objects o ON starts_with(o.url, d.src_url || '/')
    WHERE NOT ends_with(o.url, '_SUCCESS') AND NOT ends_with(o.url, '/')),
upload_sources AS (
    SELECT u.request_id, f.url, f.content, octet_length(f.content) AS size,
           contains(substr(f.url, length(u.src_url) + 2), '/') AS nested,
           greatest(1, least(f.block_bytes,
               sum(octet_length(f.content)) OVER (PARTITION BY request_id) // 2))::BIGINT AS step
    FROM uploads u JOIN cluster_files f ON starts_with(f.url || '/', u.src_url || '/')
    WHERE NOT starts_with(f.url, u.src_url || '/_') AND NOT starts_with(f.url, u.src_url || '/.')),
upload_cuts AS (
    SELECT request_id, url, at_byte,
           CASE WHEN 10 * (size - at_byte) > 11 * step THEN step ELSE size - at_byte END AS bytes,
           row_number() OVER (PARTITION BY request_id ORDER BY url, at_byte) AS chunk_no
    FROM (SELECT request_id, url, size, step, unnest(range(0, size, step)) AS at_byte
          FROM upload_sources)
    WHERE at_byte = 0 OR 10 * (size - at_byte + step) > 11 * step)
"""

# The latest object listing and its 64 MiB ranges, plus the cluster files and their splits.
LISTING_CTES = r"""
listed AS (
    SELECT *, regexp_extract(object_key, '(?s)^.*/') AS directory FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY listed_at DESC) = 1),
objects AS (
    SELECT * FROM listed
    WHERE NOT ends_with(object_key, '_SUCCESS') AND NOT ends_with(object_key, '/')),
ranges AS (
    SELECT *, range_start // 67108864 AS chunk_no,
           least(67108864, size_bytes - range_start) AS range_bytes
    FROM (SELECT *, unnest(range(0, size_bytes, 67108864)) AS range_start FROM objects)),
visible AS (
    SELECT *, greatest(1, least(block_bytes,
                  sum(size_bytes) OVER (PARTITION BY directory) // 2))::BIGINT AS step
    FROM (SELECT *, regexp_extract(file_path, '(?s)^.*/') AS directory FROM file_listing)
    WHERE NOT starts_with(file_path, directory || '_')
      AND NOT starts_with(file_path, directory || '.')),
splits AS (
    SELECT directory, file_path, split_start,
           CASE WHEN 10 * (size_bytes - split_start) > 11 * step THEN step
                ELSE size_bytes - split_start END AS split_bytes,
           row_number() OVER (PARTITION BY directory ORDER BY file_path, split_start) AS chunk_no,
           count(*) OVER (PARTITION BY directory) AS split_count
    FROM (SELECT *, unnest(range(0, size_bytes, step)) AS split_start FROM visible)
    WHERE split_start = 0 OR 10 * (size_bytes - split_start + step) > 11 * step)
"""

VALIDATED_REQUESTS_SQL = f"""WITH {REQUEST_CTES}
SELECT request_id, chunk_bytes, block_bytes, concat, reason,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN starts_with(src_url, 's3') THEN 'download' ELSE 'upload' END AS direction
FROM checked"""

URL_PARTS_SQL = r"""
WITH sides AS (
    SELECT request_id, 'src' AS side, src_url AS url, concat FROM transfer_requests
    UNION SELECT request_id, 'dst', dst_url, concat FROM transfer_requests),
parts AS (
    SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z0-9]+://') THEN regexp_extract(url,
                  '(?s)^([A-Za-z0-9]+)://([^/]*?)(?::([0-9]{1,5}))?(/.*)?$',
                  ['scheme', 'host', 'port', 'path']) END AS p
    FROM sides)
SELECT request_id, side, p.scheme, nullif(p.host, '') AS host, try_cast(p.port AS INT) AS port,
       CASE WHEN regexp_full_match(p.path, '/([^%]|%[0-9A-Fa-f]{2})*')
            THEN try(url_decode(substr(p.path, 2))) END AS path_key,
       CASE WHEN side = 'dst' AND p.scheme IS NOT NULL
            THEN url || CASE WHEN concat AND p.scheme = 'hdfs' THEN '.parts' ELSE '' END
       END AS write_url
FROM parts"""

DESTINATION_CONFLICTS_SQL = """
WITH requests AS (
    SELECT DISTINCT request_id, dst_url, concat FROM transfer_requests
    WHERE regexp_matches(dst_url, '(?s)^(s3|hdfs)://[^/]+/.')),
claims AS (
    SELECT request_id, dst_url, dst_url || '/' AS claim FROM requests
    UNION ALL
    SELECT request_id, dst_url, dst_url || '.parts/' FROM requests
    WHERE concat AND starts_with(dst_url, 'hdfs'))
SELECT a.request_id, a.dst_url, count(DISTINCT b.request_id) AS conflict_count,
       min(b.request_id) AS first_other_id
FROM claims a JOIN claims b
  ON a.request_id <> b.request_id
 AND (starts_with(a.claim, b.claim) OR starts_with(b.claim, a.claim))
GROUP BY ALL"""

REQUEST_WAVES_SQL = """
WITH RECURSIVE requests AS (
    SELECT DISTINCT * FROM transfer_requests WHERE src_url IS NOT NULL AND dst_url IS NOT NULL),
waits AS (
    SELECT a.request_id AS writer, b.request_id AS reader
    FROM requests a JOIN requests b
      ON a.dst_url = b.src_url AND (a.submitted_at, a.request_id) < (b.submitted_at, b.request_id)),
depths(request_id, depth) AS (
    SELECT request_id, 0 FROM requests
    UNION SELECT reader, depth + 1 FROM depths JOIN waits ON writer = request_id)
SELECT request_id, (SELECT count(*) FROM waits WHERE reader = request_id) AS waits_for,
       max(depth)::INT AS wave
FROM depths GROUP BY request_id"""

SOURCE_KINDS_SQL = f"""WITH {REQUEST_CTES},
directories AS (
    SELECT request_id, count(*) AS n, coalesce(sum(size), 0) AS bytes, count(*) - count(size) AS bad
    FROM members GROUP BY ALL)
SELECT request_id,
       CASE WHEN n > 0 THEN 'directory' WHEN o.url IS NOT NULL THEN 'object'
            ELSE 'missing' END AS kind,
       coalesce(n, (o.url IS NOT NULL)::BIGINT) AS object_count,
       coalesce(bytes, octet_length(o.content), 0)::BIGINT AS size_bytes,
       coalesce(bad, (o.url IS NOT NULL AND o.content IS NULL)::BIGINT) AS unreadable_count,
       n IS NOT NULL AND o.url IS NOT NULL AS shadowed
FROM downloads LEFT JOIN directories USING (request_id)
LEFT JOIN store_objects o ON o.url = src_url"""

MEMBER_TARGETS_SQL = f"""WITH {REQUEST_CTES}
SELECT request_id, member_no, name AS relative_name, size AS size_bytes,
       dst_url || CASE WHEN concat THEN printf('.parts/part-%05d', member_no)
                       ELSE '/' || name END AS target_url
FROM members"""

BYTE_RANGES_SQL = f"""WITH {LISTING_CTES}
SELECT bucket, object_key, chunk_no, range_start, range_bytes FROM ranges"""

CONCAT_LAYOUT_SQL = f"""WITH {LISTING_CTES}
SELECT bucket, directory, row_number() OVER w - 1 AS chunk_no, object_key, range_start, range_bytes,
       (sum(range_bytes) OVER w - range_bytes)::BIGINT AS dst_offset,
       printf('part-%05d', row_number() OVER w - 1) AS staged_name
FROM ranges WINDOW w AS (PARTITION BY bucket, directory ORDER BY object_key, range_start)"""

NUMBERED_OBJECTS_SQL = f"""WITH {LISTING_CTES}
SELECT bucket, object_key, size_bytes, row_number() OVER w - 1 AS object_no,
       (sum(size_bytes) OVER w - size_bytes)::BIGINT AS bytes_before
FROM objects WINDOW w AS (ORDER BY bucket, object_key)"""

CONCAT_ELIGIBILITY_SQL = f"""WITH {LISTING_CTES},
assessed AS (
    SELECT *, first_value(size_bytes) OVER w AS first_size,
           lead(object_key) OVER w IS NOT NULL
           AND (size_bytes <> first_value(size_bytes) OVER w
                OR size_bytes % 67108864 <> 0) AS offends
    FROM objects WINDOW w AS (PARTITION BY bucket, directory ORDER BY object_key))
SELECT bucket, directory, count(*) AS object_count, first_size,
       count(*) FILTER (offends) AS offender_count,
       min(object_key) FILTER (offends) AS first_offender, NOT bool_or(offends) AS joinable
FROM assessed GROUP BY bucket, directory, first_size"""

MIN_CHUNK_SIZES_SQL = f"""WITH {LISTING_CTES}
SELECT bucket, object_key, (size_bytes + 67108863) // 67108864 AS default_chunks,
       size_bytes <= 671088640000 AS fits,
       greatest(5, (size_bytes + 10485759999) // 10485760000) AS min_chunk_mb,
       greatest(1, (size_bytes + 671088639999) // 671088640000) * 67108864 AS aligned_chunk_bytes
FROM objects"""

CHUNK_SIZE_COMPARISON_SQL = f"""WITH {LISTING_CTES},
tried AS (
    SELECT *, chunk_mb::BIGINT * 1048576 AS step, (size_bytes + step - 1) // step AS chunks
    FROM (SELECT *, unnest([8, 64, 128, 512, 2048, 4096]) AS chunk_mb FROM objects))
SELECT bucket, chunk_mb, sum(chunks)::BIGINT AS chunk_count,
       count(*) FILTER (chunks * step > size_bytes) AS short_chunks, max(chunks) AS most_chunks,
       count(*) FILTER (chunks > 10000) AS over_limit
FROM tried GROUP BY ALL"""

SMALL_OBJECT_BATCHES_SQL = f"""WITH {LISTING_CTES},
small AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY bucket ORDER BY object_key) - size_bytes AS earlier
    FROM objects WHERE size_bytes < 67108864)
SELECT bucket, (earlier // 67108864)::BIGINT AS batch_no, count(*) AS object_count,
       sum(size_bytes)::BIGINT AS size_bytes, min(object_key) AS first_key,
       max(object_key) AS last_key
FROM small GROUP BY bucket, batch_no"""

WORKER_ASSIGNMENT_SQL = f"""WITH {LISTING_CTES}
SELECT bucket, object_key, chunk_no, range_bytes,
       ((sum(range_bytes) OVER (PARTITION BY bucket ORDER BY object_key, chunk_no) - range_bytes)
        // ((sum(range_bytes) OVER (PARTITION BY bucket) + 99) // 100))::INT AS worker_no
FROM ranges"""

UPLOAD_SPLITS_SQL = f"""WITH {LISTING_CTES}
SELECT directory, chunk_no, file_path, split_start, split_bytes,
       printf('part-%05d', chunk_no) AS object_name
FROM splits"""

UPLOAD_VALIDATION_SQL = f"""WITH {LISTING_CTES},
sizes AS (SELECT directory, sum(size_bytes)::BIGINT AS size_bytes FROM visible GROUP BY directory),
counts AS (
    SELECT directory, count(*) AS n,
           count(*) FILTER (split_bytes < 5242880 AND chunk_no < split_count) AS small
    FROM splits GROUP BY directory)
SELECT directory, size_bytes, coalesce(n, 0) AS chunk_count, coalesce(small, 0) AS small_chunks,
       CASE WHEN n IS NULL THEN 'empty' WHEN n > 10000 THEN 'too_many'
            WHEN small > 0 THEN 'too_small' ELSE 'ok' END AS verdict
FROM sizes LEFT JOIN counts USING (directory)"""

MIRROR_DIFFERENCES_SQL = f"""WITH {LISTING_CTES},
wanted AS (SELECT '/mirror/' || bucket || '/' || object_key AS file_path, * FROM objects),
present AS (
    SELECT * FROM file_listing
    WHERE starts_with(file_path, '/mirror/') AND NOT ends_with(file_path, '_SUCCESS'))
SELECT * FROM (
    SELECT file_path,
           CASE WHEN f.size_bytes IS NULL THEN 'copy' WHEN o.size_bytes IS NULL THEN 'remove'
                WHEN o.size_bytes <> f.size_bytes THEN 'resized'
                WHEN o.modified_at > f.modified_at THEN 'outdated' END AS action,
           o.size_bytes AS object_bytes, f.size_bytes AS file_bytes
    FROM wanted o FULL JOIN present f USING (file_path))
WHERE action IS NOT NULL"""

LOCAL_COPIES_SQL = f"""WITH {LISTING_CTES},
tagged AS (
    SELECT '/mirror/' || bucket || '/' || object_key AS file_path, o.size_bytes, etag,
           NOT EXISTS (
               FROM file_listing f WHERE f.file_path = '/mirror/' || bucket || '/' || object_key
                AND f.size_bytes = o.size_bytes AND f.modified_at >= o.modified_at) AS needed
    FROM objects o WHERE size_bytes > 0 AND etag IS NOT NULL)
SELECT file_path, first_value(file_path) OVER w AS copy_from, size_bytes,
       NOT first_value(needed) OVER w AS at_once
FROM tagged WINDOW w AS (PARTITION BY size_bytes, etag ORDER BY needed, file_path)
QUALIFY needed AND file_path <> copy_from"""
