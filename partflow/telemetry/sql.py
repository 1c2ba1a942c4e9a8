"""Naive DuckDB reference queries that give the telemetry jobs' expected results in tests."""

RECEIPT_CTES = """
receipts AS (
    SELECT DISTINCT *, lower(replace(etag, '"', '')) AS tag,
           epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM chunk_receipts),
winners AS (
    FROM receipts WHERE status = 'ok'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, chunk_no)),
runs AS (
    SELECT *, CASE WHEN starts_with(src_url, 's3://') THEN 'download' ELSE 'upload' END direction,
           CASE WHEN ended_at > started_at
                THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds
    FROM transfer_runs)
"""

LEDGER_SQL = f"""WITH {RECEIPT_CTES}
SELECT run_id, chunk_no, count(*) OVER chunk AS attempts, status = 'ok' AS done, attempt, status,
       range_bytes, tag AS etag, max(logged_at) OVER chunk AS last_logged_at
FROM receipts WINDOW chunk AS (PARTITION BY run_id, chunk_no)
QUALIFY attempt = coalesce(min(attempt) FILTER (status = 'ok') OVER chunk,
                           max(attempt) OVER chunk)"""

CHUNK_GAPS_SQL = """
WITH missing AS (
    SELECT run_id, unnest(range(planned_chunks)) AS chunk_no FROM transfer_runs
    WHERE outcome IS DISTINCT FROM 'ok'
    EXCEPT SELECT run_id, chunk_no FROM chunk_receipts WHERE status = 'ok')
SELECT run_id, min(chunk_no) AS first_chunk, max(chunk_no) AS last_chunk, count(*) AS chunk_count
FROM (SELECT *, chunk_no - row_number() OVER (PARTITION BY run_id ORDER BY chunk_no) AS stretch
      FROM missing)
GROUP BY run_id, stretch"""

UPLOAD_MANIFESTS_SQL = f"""WITH {RECEIPT_CTES},
assessed AS (
    SELECT run_id, count(chunk_no) AS chunk_count,
           CASE WHEN planned_chunks IS NULL OR planned_chunks <= 0 THEN 'unplanned'
                WHEN planned_chunks > 10000 THEN 'too_many'
                WHEN list(chunk_no ORDER BY chunk_no) IS DISTINCT FROM range(planned_chunks)
                    THEN 'incomplete'
                WHEN count(*) FILTER (regexp_full_match(tag, '[0-9a-f]{{32}}')) < count(*)
                    THEN 'bad_tag'
                ELSE 'ready' END AS verdict,
           string_agg((chunk_no + 1) || ':' || tag, ',' ORDER BY chunk_no) AS entries,
           string_agg(tag, '' ORDER BY chunk_no) AS tags
    FROM transfer_runs LEFT JOIN winners USING (run_id)
    WHERE concat AND starts_with(src_url, 'hdfs://') GROUP BY run_id, planned_chunks)
SELECT run_id, chunk_count, verdict AS status,
       CASE WHEN verdict = 'ready' THEN entries END AS manifest,
       CASE WHEN verdict = 'ready' THEN md5(unhex(tags)) || '-' || chunk_count END AS etag
FROM assessed"""

RANGE_COVERAGE_SQL = f"""WITH {RECEIPT_CTES},
edges AS (
    SELECT run_id, least(greatest(unnest([range_start, range_start + range_bytes]), 0),
                         source_bytes) AS place, unnest([1, -1]) AS step
    FROM winners JOIN transfer_runs USING (run_id) WHERE range_bytes > 0),
depths AS (
    SELECT run_id, sum(sum(step)) OVER w AS depth, lead(place) OVER w - place AS width
    FROM edges GROUP BY run_id, place WINDOW w AS (PARTITION BY run_id ORDER BY place)),
covers AS (SELECT run_id, sum(width) FILTER (depth > 0) AS covered FROM depths GROUP BY run_id)
SELECT run_id, count(chunk_no) AS chunk_count, coalesce(max(covered), 0)::BIGINT AS covered_bytes,
       source_bytes - covered_bytes AS gap_bytes,
       (coalesce(sum(range_bytes) FILTER (range_bytes > 0), 0) - covered_bytes)::BIGINT
           AS surplus_bytes,
       count(*) FILTER (range_bytes <= 0 OR range_bytes > coalesce(chunk_mb, 64)::BIGINT * 1048576)
       AS bad_ranges
FROM transfer_runs LEFT JOIN winners USING (run_id) LEFT JOIN covers USING (run_id)
WHERE source_bytes >= 0 GROUP BY run_id, source_bytes"""

CONFLICTING_CHUNKS_SQL = f"""WITH {RECEIPT_CTES},
tagged AS (
    SELECT *, first_value(tag) OVER (PARTITION BY run_id, chunk_no ORDER BY attempt) AS first_tag
    FROM receipts WHERE status = 'ok' AND regexp_full_match(tag, '[0-9a-f]{{32}}'))
SELECT run_id, chunk_no, count(*) AS ok_attempts, count(DISTINCT tag) AS tag_count, first_tag,
       min(attempt) FILTER (tag <> first_tag) AS first_conflict_attempt
FROM tagged GROUP BY run_id, chunk_no, first_tag HAVING tag_count > 1"""

RUN_RATES_SQL = f"""WITH {RECEIPT_CTES},
won AS (SELECT run_id, sum(range_bytes) AS bytes FROM winners GROUP BY run_id),
spare AS (
    SELECT run_id, count(*) AS n, sum(range_bytes) AS bytes
    FROM (FROM receipts EXCEPT FROM winners) GROUP BY run_id)
SELECT run_id, coalesce(won.bytes, 0)::BIGINT AS copied_bytes, coalesce(n, 0) AS spare_attempts,
       coalesce(spare.bytes, 0)::BIGINT AS spare_bytes, seconds,
       copied_bytes / 1048576 / seconds AS mib_per_s,
       CASE WHEN node_count > 0 THEN mib_per_s / node_count END AS mib_per_s_per_node
FROM runs LEFT JOIN won USING (run_id) LEFT JOIN spare USING (run_id)"""

SCALING_CURVES_SQL = f"""WITH {RECEIPT_CTES},
sizes AS (
    SELECT direction, node_type, node_count, count(*) AS run_count,
           sum(source_bytes) / 1048576 / sum(seconds) AS mib_per_s
    FROM runs WHERE outcome = 'ok' AND node_type IS NOT NULL AND node_count > 0
                AND source_bytes > 0 AND seconds > 0 GROUP BY ALL)
SELECT *, mib_per_s / arg_min(mib_per_s, node_count) OVER w AS speedup,
       mib_per_s / arg_min(mib_per_s, node_count) OVER w * min(node_count) OVER w / node_count
       AS efficiency
FROM sizes WINDOW w AS (PARTITION BY direction, node_type)"""

CONCURRENCY_SQL = f"""WITH {RECEIPT_CTES},
edges AS (
    SELECT run_id, unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step
    FROM receipts WHERE micros > 0),
levels AS (
    SELECT run_id, instant, sum(sum(step)) OVER w AS level,
           epoch_us(lead(instant) OVER w) - epoch_us(instant) AS lasts
    FROM edges GROUP BY run_id, instant WINDOW w AS (PARTITION BY run_id ORDER BY instant))
SELECT run_id, max(level)::BIGINT AS peak, first(instant ORDER BY level DESC, instant) AS peak_at,
       (sum(lasts) FILTER (level > 0))::BIGINT AS busy_micros,
       coalesce(sum(lasts) FILTER (level = 0), 0)::BIGINT AS idle_micros
FROM levels GROUP BY run_id"""

BANDWIDTH_BY_MINUTE_SQL = f"""WITH {RECEIPT_CTES},
shares AS (
    SELECT direction, range_bytes, micros, epoch_us(r.started_at) AS low, epoch_us(r.ended_at) high,
           unnest(range(low - low % 60000000, high, 60000000)) AS tick
    FROM receipts r JOIN runs USING (run_id) WHERE status = 'ok' AND range_bytes > 0 AND micros > 0)
SELECT direction, make_timestamptz(tick) AS minute_start, count(*) AS active_attempts,
       sum(range_bytes / micros * (least(high, tick + 60000000) - greatest(low, tick)))
       / 1048576 / 60 AS mib_per_s
FROM shares GROUP BY direction, tick"""

STRAGGLERS_SQL = f"""WITH {RECEIPT_CTES}
SELECT run_id, chunk_no, attempt, node_id, micros / 1e6 AS seconds,
       median(micros) OVER run / 1e6 AS median_seconds
FROM receipts WHERE status = 'ok' AND micros > 0 WINDOW run AS (PARTITION BY run_id)
QUALIFY count(*) OVER run >= 10 AND micros > 3 * median(micros) OVER run"""

FAILURE_RATES_SQL = f"""WITH {RECEIPT_CTES},
errors AS (
    SELECT node_id, regexp_replace(lower(split_part(error_text, chr(10), 1)), '^ +| +$', '', 'g')
           AS line, count(*) AS n
    FROM receipts WHERE status IN ('failed', 'lost') GROUP BY ALL),
nodes AS (
    SELECT node_id, rack, count(status) AS attempts,
           count(*) FILTER (status IN ('failed', 'lost')) AS failures
    FROM cluster_nodes LEFT JOIN receipts USING (node_id) GROUP BY node_id, rack)
SELECT *, failures / nullif(attempts, 0) AS failure_rate,
       (SELECT sum(failures) / nullif(sum(attempts), 0) FROM nodes WHERE rack = n.rack)
       AS rack_failure_rate,
       (SELECT first(line ORDER BY e.n DESC, line) FROM errors e
        WHERE e.node_id = n.node_id AND line <> '') AS top_error
FROM nodes n"""

CHANGES_IN_FLIGHT_SQL = """
WITH changes AS (
    SELECT DISTINCT *, 's3://' || bucket || '/' || object_key AS url FROM store_events
    WHERE NOT ends_with(object_key, '_SUCCESS') AND NOT ends_with(object_key, '/'))
SELECT run_id, count(*) AS event_count, count(DISTINCT url) AS object_count,
       count(*) FILTER (event_type = 'delete') AS delete_count, min(event_at) AS first_change_at
FROM transfer_runs JOIN changes ON starts_with(url || '/', src_url || '/')
WHERE event_at >= started_at AND (ended_at IS NULL OR event_at < ended_at)
GROUP BY run_id"""

COPY_LINEAGE_SQL = """
WITH RECURSIVE finished AS (FROM transfer_runs WHERE outcome = 'ok' AND ended_at > started_at),
links AS (
    SELECT *, (SELECT first(p.run_id ORDER BY p.ended_at DESC, p.run_id DESC) FROM finished p
               WHERE p.dst_url = r.src_url AND p.ended_at <= r.started_at) AS parent
    FROM finished r),
chains AS (
    SELECT run_id, parent, src_url AS origin_url, 1 AS hops, source_bytes,
           source_bytes IS NOT NULL AS size_kept
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.run_id, l.parent, origin_url, hops + 1, l.source_bytes,
           coalesce(size_kept AND l.source_bytes = c.source_bytes, false)
    FROM links l JOIN chains c ON l.parent = c.run_id)
SELECT run_id, parent AS parent_run_id, origin_url, hops, size_kept FROM chains"""

REPLICA_SETS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([src_url, dst_url]) AS a, unnest([dst_url, src_url]) AS b
    FROM transfer_runs WHERE outcome = 'ok'),
reached(url, other) AS (
    SELECT DISTINCT a, a FROM links UNION SELECT url, b FROM reached JOIN links ON a = other)
SELECT url, min(other) AS set_url, count(*) AS set_size,
       count(*) FILTER (starts_with(other, 's3://')) AS store_copies
FROM reached GROUP BY url"""

CHUNK_TIME_REGRESSIONS_SQL = f"""WITH {RECEIPT_CTES},
samples AS (
    SELECT direction, n.node_type, range_bytes / 1048576 AS x, micros / 1e6 AS y
    FROM receipts JOIN runs USING (run_id) JOIN cluster_nodes n USING (node_id)
    WHERE status = 'ok' AND range_bytes > 0 AND micros > 0),
fits AS (
    SELECT direction, node_type, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM samples GROUP BY direction, node_type HAVING count(DISTINCT x) >= 3)
SELECT direction, node_type, count(*) AS sample_count, a AS latency_seconds, b AS seconds_per_mib,
       sqrt(avg(pow(y - a - b * x, 2))) AS rmse
FROM samples LEFT JOIN fits USING (direction, node_type) GROUP BY direction, node_type, a, b"""

RETRY_RESULTS_SQL = """
WITH failures AS (
    SELECT DISTINCT *, EXISTS (
               FROM chunk_receipts later
               WHERE (later.run_id, later.chunk_no) = (r.run_id, r.chunk_no)
                 AND later.attempt > r.attempt AND later.status = 'ok') AS made_good
    FROM chunk_receipts r WHERE status IN ('failed', 'lost'))
SELECT coalesce(nullif(trim(lower(split_part(error_text, chr(10), 1)), ' '), ''), 'unknown') error,
       count(*) AS failures, count(*) FILTER (made_good) AS recovered,
       count(DISTINCT run_id) AS run_count,
       sum(greatest(epoch_us(ended_at) - epoch_us(started_at), 0) / 1e6) AS lost_seconds
FROM failures GROUP BY ALL"""

CONCURRENT_WRITES_SQL = """
WITH spans AS (
    SELECT run_id, dst_url, started_at, coalesce(ended_at, 'infinity') AS ends
    FROM transfer_runs WHERE ended_at IS NULL OR ended_at > started_at)
SELECT a.run_id, dst_url, count(*) AS rival_count
FROM spans a JOIN spans b USING (dst_url)
WHERE a.run_id <> b.run_id AND a.started_at < b.ends AND b.started_at < a.ends
GROUP BY ALL"""
