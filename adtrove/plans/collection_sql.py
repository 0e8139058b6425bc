"""DuckDB reference queries for the parts of `adtrove.plans.collection` that don't parse HTML or file headers."""

LABELLED_VISITS = """
SELECT *, CASE WHEN seq = stop_seq THEN 'stopped' WHEN seq > stop_seq THEN 'skipped'
               WHEN html IS NULL THEN 'failed' ELSE 'processed' END AS status
FROM (SELECT *, min(seq) FILTER (throttled) OVER (PARTITION BY run_id) AS stop_seq
      FROM (SELECT DISTINCT *, coalesce(contains(html, 'too many requests'), false) AS throttled
            FROM page_snapshots))
"""

VISIT_STATUS = f"""
SELECT run_id, seq, ad_id, throttled, stop_seq, status,
       'screenshots/' || strftime(run_date, 'm%m_%Y') || '/x_' || ad_id || '.png' AS screenshot_path
FROM ({LABELLED_VISITS})
"""

ACK_QUEUE = f"""
SELECT page_id, ad_id, date FROM ad_queue q
WHERE NOT EXISTS (FROM ({LABELLED_VISITS}) v WHERE status = 'processed' AND v.ad_id = q.ad_id)
"""

PROFILE_BLOBS = """
SELECT *, (SELECT count(DISTINCT file_name) FROM media_inventory WHERE checksum = b.checksum) AS n_known_files,
       EXISTS (FROM media_inventory m WHERE m.url = b.url AND m.type = b.type) AS known_url
FROM (SELECT DISTINCT url, type, octet_length(content) AS size, sha256(content) AS checksum FROM media_blobs) b
"""
