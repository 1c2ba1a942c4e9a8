"""Naive DuckDB reference queries that give the transfer jobs' expected results for tests.

Binary content is sliced and concatenated as hex strings.
"""

from partflow.plans.sql import REQUEST_CTES

# Shared CTEs for each request's job type, status, transferred bytes and chunks.
JOB_CTES = f"""{REQUEST_CTES},
taken AS (
    SELECT DISTINCT request_id FROM downloads
    JOIN cluster_files ON starts_with(url || '/', dst_url || '/')),
jobs AS (
    SELECT request_id, dst_url, chunk_bytes, block_bytes, hex(o.content) AS body,
           CASE WHEN concat THEN 'download_object_to_file' ELSE 'download_object_to_chunks' END job,
           CASE WHEN o.url IS NULL THEN 'missing' WHEN o.content IS NULL THEN 'unreadable'
                WHEN request_id IN (FROM taken) THEN 'exists' ELSE 'done' END AS status
    FROM downloads LEFT JOIN store_objects o ON o.url = src_url
    WHERE request_id NOT IN (SELECT request_id FROM members)
    UNION ALL
    SELECT request_id, dst_url, chunk_bytes, block_bytes, string_agg(hex(content), '' ORDER BY url),
           CASE WHEN concat THEN 'download_directory_to_file' ELSE 'download_directory' END,
           CASE WHEN count(content) < count(*) THEN 'unreadable'
                WHEN NOT concat THEN 'done'
                WHEN count(DISTINCT size) FILTER (member_no < member_count - 1) > 1
                  OR bool_or(size % block_bytes > 0 AND member_no < member_count - 1) THEN 'uneven'
                WHEN request_id IN (FROM taken) THEN 'exists' ELSE 'done' END
    FROM members GROUP BY request_id, dst_url, chunk_bytes, block_bytes, concat
    UNION ALL
    SELECT request_id, dst_url, chunk_bytes, block_bytes, string_agg(hex(content), '' ORDER BY url),
           CASE WHEN concat THEN 'upload_to_object' ELSE 'upload_to_chunk_objects' END,
           CASE WHEN count(url) = 0 THEN 'missing' WHEN bool_or(nested) THEN 'nested'
                WHEN count(content) < count(*) THEN 'unreadable'
                WHEN concat AND sum(size) = 0 THEN 'empty'
                WHEN concat AND request_id IN (
                    SELECT request_id FROM upload_cuts WHERE chunk_no > 10000) THEN 'too_many'
                ELSE 'done' END
    FROM uploads LEFT JOIN upload_sources USING (request_id)
    GROUP BY request_id, dst_url, chunk_bytes, block_bytes, concat),
done AS (
    SELECT *, length(body) // 2 AS size_bytes, md5(unhex(body)) AS md5
    FROM jobs WHERE status = 'done'),
object_chunks AS (
    SELECT request_id, job, dst_url, at_byte // chunk_bytes AS chunk_no,
           unhex(substr(body, 2 * at_byte + 1, 2 * least(chunk_bytes, size_bytes))) AS piece
    FROM (SELECT *, unnest(range(0, greatest(size_bytes, 1), chunk_bytes)) AS at_byte
          FROM done WHERE job LIKE 'download_object%')),
sent_chunks AS (
    SELECT request_id, job, dst_url, chunk_no,
           unhex(substr(hex(f.content), 2 * at_byte + 1, 2 * bytes)) AS piece
    FROM done JOIN upload_cuts USING (request_id) JOIN cluster_files f USING (url)),
written AS (
    SELECT request_id, job, dst_url || printf('/part-%05d', chunk_no) AS url, piece
    FROM (FROM object_chunks UNION ALL FROM sent_chunks) WHERE job LIKE '%chunk%'
    UNION ALL
    SELECT request_id, job, m.dst_url || '/' || name, content
    FROM done JOIN members m USING (request_id) WHERE job = 'download_directory'),
marked AS (
    FROM written
    UNION ALL
    SELECT request_id, job, dst_url || '/_SUCCESS', ''::BLOB FROM done
    WHERE job LIKE '%chunk%' OR job = 'download_directory')
"""

_JOB_FILES_SQL = f"""WITH {JOB_CTES}
SELECT request_id, url, octet_length(piece) AS size_bytes, md5(piece) AS md5 FROM marked
WHERE job = """

DOWNLOADED_CHUNKS_SQL = _JOB_FILES_SQL + "'download_object_to_chunks'"
DOWNLOADED_MEMBERS_SQL = _JOB_FILES_SQL + "'download_directory'"
UPLOADED_CHUNKS_SQL = _JOB_FILES_SQL + "'upload_to_chunk_objects'"

DOWNLOADED_FILES_SQL = f"""WITH {JOB_CTES},
counts AS (SELECT request_id, count(*) AS chunk_count FROM object_chunks GROUP BY ALL)
SELECT request_id, j.status, chunk_count, size_bytes, md5
FROM jobs j LEFT JOIN done USING (request_id) LEFT JOIN counts USING (request_id)
WHERE j.job = 'download_object_to_file'"""

CONCATENATED_DIRECTORIES_SQL = f"""WITH {JOB_CTES}
SELECT request_id, member_count, j.status, size_bytes, md5
FROM jobs j LEFT JOIN done USING (request_id)
JOIN (SELECT DISTINCT request_id, member_count FROM members) USING (request_id)
WHERE j.job = 'download_directory_to_file'"""

UPLOADED_OBJECTS_SQL = f"""WITH {JOB_CTES},
tags AS (
    SELECT request_id, count(*) AS chunk_count,
           md5(unhex(string_agg(md5(piece), '' ORDER BY chunk_no))) || '-' || count(*) AS etag
    FROM sent_chunks GROUP BY request_id)
SELECT request_id, j.status, chunk_count, size_bytes, md5, etag
FROM jobs j LEFT JOIN done USING (request_id) LEFT JOIN tags USING (request_id)
WHERE j.job = 'upload_to_object'"""

REQUEST_OUTCOMES_SQL = f"""WITH {JOB_CTES},
counts AS (SELECT request_id, count(*) - 1 AS files FROM marked GROUP BY ALL)
SELECT request_id, j.job, coalesce(j.status, 'invalid') AS status,
       coalesce(files, (done.status IS NOT NULL)::BIGINT) AS file_count,
       coalesce(size_bytes, 0) AS size_bytes
FROM checked LEFT JOIN jobs j USING (request_id) LEFT JOIN done USING (request_id)
LEFT JOIN counts USING (request_id)"""

REQUEST_PREVIEW_SQL = f"""WITH {JOB_CTES},
reads AS (
    SELECT request_id, count(*) AS n
    FROM (SELECT request_id FROM members UNION ALL SELECT request_id FROM upload_sources)
    GROUP BY ALL),
cuts AS (
    SELECT request_id, count(*) AS n
    FROM (SELECT request_id FROM members UNION ALL SELECT request_id FROM object_chunks
          UNION ALL SELECT request_id FROM sent_chunks)
    GROUP BY ALL),
ready AS (
    SELECT request_id, coalesce(reads.n, 1) AS source_count, coalesce(cuts.n, 0) AS chunk_count,
           size_bytes AS source_bytes
    FROM done LEFT JOIN reads USING (request_id) LEFT JOIN cuts USING (request_id))
SELECT request_id, job, coalesce(replace(status, 'done', 'ready'), 'invalid') AS status, reason,
       source_count, chunk_count, source_bytes
FROM checked LEFT JOIN jobs USING (request_id) LEFT JOIN ready USING (request_id)"""

RECHUNKED_DIRECTORIES_SQL = f"""WITH {REQUEST_CTES},
placed AS (
    SELECT *, sum(size) OVER (PARTITION BY request_id ORDER BY url) AS ends_at FROM members
    WHERE concat QUALIFY count(content) OVER (PARTITION BY request_id) = member_count),
joined AS (
    SELECT request_id, chunk_bytes, sum(size)::BIGINT AS total,
           string_agg(hex(content), '' ORDER BY url) AS body
    FROM placed GROUP BY request_id, chunk_bytes),
chunks AS (
    SELECT request_id, at_byte, at_byte // chunk_bytes AS chunk_no,
           least(chunk_bytes, total - at_byte) AS size_bytes,
           md5(unhex(substr(body, 2 * at_byte + 1, 2 * size_bytes))) AS md5
    FROM (SELECT *, unnest(range(0, total, chunk_bytes)) AS at_byte FROM joined))
SELECT request_id, chunk_no, size_bytes, md5, count(*) AS member_count, min(url) AS first_member
FROM chunks JOIN placed USING (request_id)
WHERE size > 0 AND ends_at > at_byte AND ends_at - size < at_byte + size_bytes
GROUP BY request_id, chunk_no, size_bytes, md5"""

ROUND_TRIP_HOPS_SQL = f"""WITH {JOB_CTES},
trips AS (
    SELECT *, size_bytes % block_bytes AS rest, size_bytes % chunk_bytes AS last_chunk
    FROM done WHERE job = 'download_object_to_file'
     AND size_bytes BETWEEN 2 * block_bytes::HUGEINT AND 10000 * block_bytes::HUGEINT)
SELECT request_id, hop::INT AS hop,
       CASE WHEN hop IN (3, 6) THEN size_bytes // block_bytes + (10 * rest > block_bytes)::INT
            WHEN hop = 9 THEN size_bytes // chunk_bytes + (last_chunk > 0)::INT
            WHEN hop = 10 THEN size_bytes // block_bytes
                + (10 * rest > block_bytes OR rest > 0 AND last_chunk = rest)::INT
            ELSE 1 END AS file_count,
       size_bytes, md5
FROM (SELECT *, unnest(range(1, 12)) AS hop FROM trips)"""
