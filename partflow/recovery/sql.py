"""Naive DuckDB reference queries that give the expected output of the recovery jobs in tests."""

from partflow.transfer.sql import JOB_CTES

_LATEST_CHUNKS_CTE = """held AS (
    SELECT * FROM upload_chunks
    QUALIFY row_number() OVER (
        PARTITION BY upload_id, dst_url, chunk_no ORDER BY uploaded_at DESC) = 1)
"""

RESUMED_DOWNLOAD_CHUNKS_SQL = f"""WITH {JOB_CTES}
SELECT request_id, chunk_no, octet_length(piece) AS size_bytes,
       CASE WHEN f.url IS NULL THEN 'fetched' WHEN f.content = piece THEN 'kept'
            ELSE 'replaced' END AS action,
       done.md5 AS file_md5
FROM object_chunks c JOIN done USING (request_id)
LEFT JOIN cluster_files f ON f.url = c.dst_url || printf('.parts/part-%05d', chunk_no)
WHERE c.job = 'download_object_to_file' AND request_id IN (
    SELECT request_id FROM downloads
    JOIN cluster_files ON starts_with(url, dst_url || '.parts/'))"""

RESUMED_UPLOAD_CHUNKS_SQL = f"""WITH {JOB_CTES}, {_LATEST_CHUNKS_CTE},
resumed AS (
    SELECT request_id, dst_url, md5, max(upload_id) AS upload_id
    FROM done JOIN upload_chunks USING (dst_url) WHERE job = 'upload_to_object' GROUP BY ALL),
theirs AS (SELECT request_id, chunk_no, content FROM resumed JOIN held USING (upload_id, dst_url))
SELECT request_id, chunk_no::BIGINT AS chunk_no, upload_id,
       CASE WHEN content IS NULL THEN 'sent' WHEN piece IS NULL THEN 'dropped'
            WHEN content = piece THEN 'kept' ELSE 'replaced' END AS action,
       octet_length(piece) AS size_bytes, md5 AS object_md5
FROM (FROM sent_chunks FULL JOIN theirs USING (request_id, chunk_no))
JOIN resumed USING (request_id)"""

COMMITTED_STAGING_SQL = r"""
WITH chunks AS (
    SELECT content, regexp_extract(url, '(?s)^(.*)\.parts/part-([0-9]{1,18})$', ['dst', 'n']) AS p
    FROM cluster_files WHERE regexp_matches(url, '\.parts/part-[0-9]{1,18}$')),
folders AS (
    SELECT p.dst AS dst_url, count(*) AS chunk_count, count(content) AS readable,
           list_sort(list(p.n::BIGINT)) AS numbers,
           unhex(string_agg(hex(content), '' ORDER BY p.n::BIGINT)) AS joined
    FROM chunks GROUP BY p.dst),
assessed AS (
    SELECT *, CASE
        WHEN EXISTS (FROM cluster_files WHERE starts_with(url || '/', dst_url || '/')) THEN 'exists'
        WHEN dst_url || '.parts/_SUCCESS' NOT IN (SELECT url FROM cluster_files) THEN 'unfinished'
        WHEN numbers <> range(chunk_count) THEN 'gap'
        WHEN readable < chunk_count THEN 'unreadable' ELSE 'done' END AS status
    FROM folders)
SELECT dst_url, chunk_count, status,
       CASE WHEN status = 'done' THEN octet_length(joined) END AS size_bytes,
       CASE WHEN status = 'done' THEN md5(joined) END AS md5
FROM assessed"""

COMPLETED_UPLOADS_SQL = f"""WITH {_LATEST_CHUNKS_CTE},
uploads AS (
    SELECT upload_id, dst_url, count(*) AS chunk_count,
           list_sort(list(chunk_no)) = range(1, count(*) + 1) AND count(*) <= 10000 AS whole,
           unhex(string_agg(hex(content), '' ORDER BY chunk_no)) AS joined,
           unhex(string_agg(md5(content), '' ORDER BY chunk_no)) AS tags
    FROM held GROUP BY upload_id, dst_url)
SELECT upload_id, dst_url, chunk_count, octet_length(joined) AS size_bytes,
       CASE WHEN whole THEN 'done' ELSE 'aborted' END AS status,
       CASE WHEN whole THEN md5(joined) END AS md5,
       CASE WHEN whole THEN md5(tags) || '-' || chunk_count END AS etag
FROM uploads"""

STALE_UPLOADS_SQL = f"""WITH {_LATEST_CHUNKS_CTE}
SELECT upload_id, dst_url, max(uploaded_at) AS last_upload_at, count(*) AS chunk_count,
       sum(octet_length(content))::BIGINT AS freed_bytes
FROM held GROUP BY upload_id, dst_url
HAVING (SELECT epoch_us(max(uploaded_at)) FROM upload_chunks) - epoch_us(max(uploaded_at))
       > 168 * 3600000000"""

SYNCED_DIRECTORIES_SQL = f"""WITH {JOB_CTES},
pairs AS (
    SELECT request_id, m.dst_url, size, m.dst_url || '/' || name AS target, f.url IS NULL AS absent,
           coalesce(f.content = m.content, false) AS equal
    FROM members m JOIN done USING (request_id)
    LEFT JOIN cluster_files f ON f.url = m.dst_url || '/' || name
    WHERE job = 'download_directory'),
extra AS (
    SELECT request_id, count(*) AS files
    FROM (SELECT request_id, url FROM done JOIN cluster_files ON starts_with(url, dst_url || '/')
          WHERE NOT ends_with(url, '_SUCCESS') EXCEPT SELECT request_id, target FROM pairs)
    GROUP BY ALL)
SELECT request_id, count(*) FILTER (absent) AS added,
       count(*) FILTER (NOT absent AND NOT equal) AS replaced, count(*) FILTER (equal) AS unchanged,
       coalesce(max(files), 0) AS surplus,
       coalesce(sum(size) FILTER (NOT equal), 0)::BIGINT AS copied_bytes
FROM pairs LEFT JOIN extra USING (request_id) GROUP BY request_id"""

REPAIRED_FILES_SQL = f"""WITH {JOB_CTES},
pairs AS (
    SELECT request_id, chunk_bytes, octet_length(o.content) AS size, md5(o.content) AS md5,
           hex(o.content) AS wanted, coalesce(hex(f.content), '') AS present
    FROM downloads JOIN store_objects o ON o.url = src_url JOIN cluster_files f ON f.url = dst_url
    WHERE concat AND o.content IS NOT NULL),
compared AS (
    SELECT request_id, at_byte // chunk_bytes AS n, least(chunk_bytes, size - at_byte) AS bytes,
           substr(wanted, 2 * at_byte + 1, 2 * bytes) <> substr(present, 2 * at_byte + 1, 2 * bytes)
           AS bad
    FROM (SELECT *, unnest(range(0, size, chunk_bytes)) AS at_byte FROM pairs))
SELECT request_id, count(n) AS chunk_count, count(*) FILTER (bad) AS bad_chunks,
       min(n) FILTER (bad) AS first_bad_chunk,
       coalesce(sum(bytes) FILTER (bad), 0)::BIGINT AS fetched_bytes,
       max(greatest(0, length(present) // 2 - size)) AS trimmed_bytes, md5
FROM pairs LEFT JOIN compared USING (request_id) GROUP BY request_id, md5"""

REPLACED_CHUNK_OBJECTS_SQL = f"""WITH {JOB_CTES},
earlier AS (
    SELECT request_id, url, content, substr(url, length(dst_url) + 2) AS name
    FROM done JOIN store_objects ON starts_with(url, dst_url || '/')
    WHERE job = 'upload_to_chunk_objects'),
fresh AS (FROM marked WHERE request_id IN (SELECT request_id FROM earlier))
SELECT request_id, url,
       CASE WHEN name IS NULL THEN 'added' WHEN content = piece THEN 'unchanged'
            WHEN piece IS NOT NULL THEN 'replaced'
            WHEN regexp_full_match(name, 'part-[0-9]+') THEN 'deleted' ELSE 'left' END AS action,
       CASE WHEN action <> 'deleted' THEN md5(coalesce(piece, content)) END AS md5
FROM earlier FULL JOIN fresh USING (request_id, url)"""
