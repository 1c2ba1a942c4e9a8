"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from partflow.plans.sql import LISTING_CTES
from partflow.telemetry.sql import RECEIPT_CTES
from partflow.transfer.sql import REQUEST_OUTCOMES_SQL

_LATEST_EVENTS_CTE = """deciding AS (
    SELECT *, regexp_extract(object_key, '(?s)^.*/') AS directory
    FROM store_events WHERE event_type IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key
                               ORDER BY event_at DESC, event_id DESC) = 1)
"""

SERVED_REQUESTS_SQL = f"""
SELECT request_id, job, status, size_bytes, count(*) AS deliveries
FROM ({REQUEST_OUTCOMES_SQL}) JOIN transfer_requests USING (request_id) GROUP BY ALL"""

UPLOADED_FILES_SQL = """
WITH files AS (
    SELECT *, octet_length(content) AS size, greatest(1, least(block_bytes, size // 2)) AS step
    FROM cluster_files
    WHERE NOT (contains(url, '.parts/') OR contains(url, '/_') OR contains(url, '/.'))),
cuts AS (
    SELECT url, at_byte,
           CASE WHEN 10 * (size - at_byte) > 11 * step THEN step ELSE size END AS bytes
    FROM (SELECT url, size, step, unnest(range(0, size, step)) AS at_byte FROM files)
    WHERE at_byte = 0 OR 10 * (size - at_byte + step) > 11 * step
    QUALIFY count(*) OVER (PARTITION BY url) <= 10000),
objects AS (
    SELECT url, count(*) AS chunk_count, max(size) AS size_bytes,
           md5(unhex(string_agg(md5(unhex(substr(hex(content), 2 * at_byte + 1, 2 * bytes))), ''
                                ORDER BY at_byte))) || '-' || count(*) AS etag
    FROM cuts JOIN files USING (url) GROUP BY url)
SELECT url, CASE WHEN size IS NULL THEN 'unreadable' WHEN size = 0 THEN 'empty'
                 WHEN etag IS NULL THEN 'too_many' ELSE 'done' END AS status,
       chunk_count, size_bytes, etag
FROM files LEFT JOIN objects USING (url)"""

RUN_PROGRESS_SQL = f"""WITH {RECEIPT_CTES},
won AS (SELECT run_id, count(*) AS chunks, sum(range_bytes) AS bytes FROM winners GROUP BY run_id),
seen AS (
    SELECT run_id, count(*) FILTER (status IN ('failed', 'lost')) AS failed_attempts,
           max(logged_at) AS last_logged_at
    FROM receipts GROUP BY run_id)
SELECT run_id, coalesce(chunks, 0) AS done_chunks, coalesce(bytes, 0)::BIGINT AS done_bytes,
       failed_attempts,
       CASE WHEN planned_chunks > 0 THEN done_chunks / planned_chunks END AS share_done,
       last_logged_at
FROM seen LEFT JOIN won USING (run_id) LEFT JOIN transfer_runs USING (run_id)"""

THROUGHPUT_WINDOWS_SQL = f"""WITH {RECEIPT_CTES},
windows AS (
    SELECT status, range_bytes, coalesce(node_type, 'unknown') AS node_type,
           (epoch_us(ended_at) // 300000000 - unnest([0, 1])) * 300000000 AS tick
    FROM receipts LEFT JOIN cluster_nodes USING (node_id) WHERE ended_at IS NOT NULL)
SELECT make_timestamptz(tick) AS window_start, node_type, count(*) AS attempts,
       count(*) FILTER (status IN ('failed', 'lost')) AS failures,
       coalesce(sum(range_bytes) FILTER (status = 'ok'), 0)::BIGINT AS ok_bytes
FROM windows GROUP BY tick, node_type"""

RUN_STALLS_SQL = """
SELECT run_id, ended_at AS stalled_at, lead(ended_at) OVER w AS resumed_at,
       (epoch_us(lead(ended_at) OVER w) - epoch_us(ended_at)) / 1e6 AS seconds
FROM (SELECT DISTINCT run_id, ended_at FROM chunk_receipts
      WHERE status = 'ok' AND ended_at IS NOT NULL)
WINDOW w AS (PARTITION BY run_id ORDER BY ended_at) QUALIFY seconds > 600"""

OBJECT_CATALOG_SQL = f"""WITH {LISTING_CTES}, {_LATEST_EVENTS_CTE},
applied AS (
    SELECT e.* FROM deciding e LEFT JOIN listed l USING (bucket, object_key)
    WHERE listed_at IS NULL OR event_at > listed_at)
SELECT bucket, object_key, size_bytes, event_at AS modified_at, 'event' AS origin
FROM applied WHERE event_type = 'put'
UNION ALL
SELECT bucket, object_key, size_bytes, modified_at, 'listing'
FROM listed ANTI JOIN applied USING (bucket, object_key)"""

READY_DIRECTORIES_SQL = f"""WITH {_LATEST_EVENTS_CTE}
SELECT bucket, directory, m.event_at AS marked_at,
       count(*) FILTER (d.event_type = 'put') AS object_count,
       coalesce(sum(d.size_bytes) FILTER (d.event_type = 'put'), 0)::BIGINT AS size_bytes
FROM deciding m JOIN deciding d USING (bucket, directory)
WHERE m.object_key = directory || '_SUCCESS' AND m.event_type = 'put'
  AND NOT ends_with(d.object_key, '_SUCCESS') AND NOT ends_with(d.object_key, '/')
GROUP BY bucket, directory, marked_at HAVING object_count > 0 AND max(d.event_at) <= marked_at"""
