"""Naive DuckDB reference queries that tests use to verify the output of the audit jobs."""

from partflow.plans.sql import LISTING_CTES, REQUEST_CTES

MARKER_STATES_SQL = f"""WITH {LISTING_CTES},
markers AS (
    SELECT bucket, directory, modified_at AS marked_at FROM listed
    WHERE object_key = directory || '_SUCCESS')
SELECT bucket, directory, count(object_key) AS object_count, marked_at,
       count(*) FILTER (modified_at > marked_at) AS newer_count,
       CASE WHEN marked_at IS NULL THEN 'unmarked' WHEN object_count = 0 THEN 'marker_only'
            WHEN newer_count > 0 THEN 'changed' ELSE 'complete' END AS state
FROM (FROM objects FULL JOIN markers USING (bucket, directory))
GROUP BY bucket, directory, marked_at"""

CHUNK_SEQUENCES_SQL = f"""WITH {LISTING_CTES},
sequences AS (
    SELECT bucket, directory,
           list(regexp_extract(object_key, '[0-9]+$')::BIGINT ORDER BY object_key) AS numbers
    FROM listed WHERE regexp_matches(object_key, '(^|/)part-[0-9]{{1,18}}$')
    GROUP BY bucket, directory)
SELECT bucket, directory, len(numbers) AS chunk_count, list_min(numbers) AS first_no,
       list_max(numbers) AS last_no,
       last_no - first_no + 1 - len(list_distinct(numbers)) AS missing_count,
       len(numbers) - len(list_distinct(numbers)) AS repeated_count,
       numbers = list_sort(numbers) AS name_order_ok
FROM sequences"""

LEFTOVER_STAGING_SQL = r"""
WITH folders AS (
    SELECT regexp_extract(file_path, '(?s)^(.*?)\.parts/', 1) AS dst_path, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS size_bytes, max(modified_at) AS newest_at
    FROM file_listing WHERE contains(file_path, '.parts/') GROUP BY dst_path)
SELECT *, CASE
    WHEN EXISTS (FROM file_listing WHERE starts_with(file_path || '/', dst_path || '/'))
        THEN 'committed'
    WHEN (SELECT epoch_us(max(modified_at)) FROM file_listing) - epoch_us(newest_at)
         > 168 * 3600000000 THEN 'abandoned'
    ELSE 'recent' END AS state
FROM folders"""

PREFIX_USAGE_SQL = f"""WITH {LISTING_CTES},
levels AS (
    SELECT *, string_split(object_key, '/') AS segments,
           unnest(range(len(string_split(object_key, '/')))) AS level
    FROM objects)
SELECT bucket,
       CASE WHEN level = 0 THEN '' ELSE array_to_string(segments[:level], '/') || '/' END AS prefix,
       level::INT AS depth, count(*) AS object_count, sum(size_bytes)::BIGINT AS size_bytes,
       max(size_bytes) AS largest_bytes,
       sum((size_bytes + 67108863) // 67108864)::BIGINT AS chunk_count
FROM levels GROUP BY bucket, prefix, depth"""

RANGE_SAMPLE_SQL = f"""WITH {LISTING_CTES}
SELECT bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY
           md5(bucket || '/' || object_key || ':' || chunk_no), object_key, chunk_no
       )::INT AS draw_no,
       object_key, range_start, range_bytes
FROM ranges QUALIFY draw_no <= 100"""

BUSY_DIRECTORIES_SQL = """
SELECT bucket, regexp_extract(object_key, '(?s)^.*/') AS directory,
       count(DISTINCT event_id) AS approx_events,
       sum(count(DISTINCT event_id)) OVER ()::BIGINT AS total_events
FROM store_events GROUP BY bucket, directory QUALIFY 100 * approx_events >= total_events"""

RANGE_DIGESTS_SQL = """
SELECT url, first_byte // 4096 AS chunk_no, first_byte,
       least(first_byte + 4096, size) - 1 AS last_byte,
       md5(unhex(substr(body, 2 * first_byte + 1, 8192))) AS md5
FROM (SELECT url, hex(content) AS body, octet_length(content) AS size,
             unnest(range(0, octet_length(content), 4096)) AS first_byte
      FROM store_objects)"""

OBJECT_DIGESTS_SQL = f"""
WITH tags AS (
    SELECT url, md5(unhex(string_agg(md5, '' ORDER BY chunk_no))) || '-' || count(*) AS chunked_etag
    FROM ({RANGE_DIGESTS_SQL}) GROUP BY url)
SELECT url, octet_length(content) AS size_bytes, md5(content) AS md5, sha256(content) AS sha256,
       chunked_etag
FROM store_objects LEFT JOIN tags USING (url)"""

DUPLICATES_SQL = """
SELECT url, first_value(url) OVER (PARTITION BY content ORDER BY modified_at, url) AS original_url,
       octet_length(content) AS size_bytes, count(*) OVER (PARTITION BY content) AS set_size
FROM store_objects WHERE octet_length(content) > 0 QUALIFY url <> original_url"""

DIRECTORY_COPY_STATES_SQL = f"""WITH {REQUEST_CTES},
below AS (
    SELECT request_id, substr(url, length(dst_url) + 2) AS name, url, content
    FROM downloads JOIN cluster_files ON starts_with(url, dst_url || '/')
    WHERE NOT concat AND request_id IN (SELECT request_id FROM members)),
copies AS (FROM below WHERE NOT ends_with(url, '_SUCCESS')),
originals AS (FROM members WHERE request_id IN (SELECT request_id FROM below))
SELECT request_id, name AS relative_name,
       CASE WHEN c.url IS NULL THEN 'missing' WHEN m.url IS NULL THEN 'extra'
            WHEN m.content IS NULL OR c.content IS NULL THEN 'unreadable'
            WHEN m.content = c.content THEN 'ok' ELSE 'corrupt' END AS status,
       md5(m.content) AS src_md5, md5(c.content) AS dst_md5
FROM originals m FULL JOIN copies c USING (request_id, name)"""

CHUNKED_COPY_STATES_SQL = f"""WITH {REQUEST_CTES},
joined AS (
    SELECT request_id, src_url, dst_url, count(*) AS chunk_count,
           string_agg(coalesce(hex(content), ''), ''
                      ORDER BY try_cast(regexp_extract(url, '[0-9]+$') AS BIGINT), url) AS body
    FROM downloads JOIN cluster_files ON starts_with(url, dst_url || '/')
    WHERE NOT concat AND regexp_full_match(substr(url, length(dst_url) + 2), 'part-[0-9]{{1,18}}')
    GROUP BY request_id, src_url, dst_url)
SELECT request_id, chunk_count, length(body) // 2 AS joined_bytes, md5(unhex(body)) AS joined_md5,
       (list_position(list_transform(
           list_zip(regexp_extract_all(body, '..'), regexp_extract_all(hex(content), '..')),
           lambda pair: pair[1] IS DISTINCT FROM pair[2]), true) - 1)::BIGINT AS first_difference,
       dst_url || '/_SUCCESS' IN (SELECT url FROM cluster_files) AS has_marker
FROM joined JOIN store_objects ON url = src_url WHERE content IS NOT NULL"""
