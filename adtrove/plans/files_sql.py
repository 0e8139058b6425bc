"""DuckDB SQL equivalents of the `adtrove.plans.files` queries that don't parse file headers."""

from adtrove.plans.common_sql import MEDIA_TYPES, NAMED_FILES, is_logged_no_media

SCAN_SNAPSHOT_FILES = """
SELECT DISTINCT run_id, seq, ad_id, length(html) AS n_chars, sha256(html) AS checksum,
       contains(html, 'too many requests') AS throttled
FROM page_snapshots WHERE html <> ''
"""

SCAN_MEDIA_TREE = rf"""
WITH nameable AS (
        FROM ({NAMED_FILES})
        WHERE NOT list_has_any(segments, ['', '.', '..']) AND NOT contains(path, chr(0))
          AND list_max([strlen(segment) FOR segment IN segments]) <= 255),
     folders AS (SELECT unnest([array_to_string(segments[:n], '/') FOR n IN range(1, len(segments))]) AS path
                 FROM nameable)
SELECT path, CASE WHEN len(segments) > 1 THEN type END AS type,
       CASE WHEN regexp_full_match(segments[-2], 'm[0-9]{{2}}_[0-9]{{4}}') AND segments[-2][-4:] <> '0000'
            THEN try_strptime(segments[-2], 'm%m_%Y')::DATE END AS month,
       file_name,
       nullif(regexp_extract(file_name, '^x_([0-9]+)(\.mp4|\.wav|\.png|_[0-9]{{1,9}}\.jpg)$', 1), '') AS ad_id,
       nullif(regexp_extract(file_name, '^x_[0-9]+_([0-9]{{1,9}})\.jpg$', 1), '')::INT AS ordinal, size, checksum
FROM nameable ANTI JOIN folders USING (path) WHERE size > 0
"""

BUILD_CONTENT_STORE = f"""
SELECT checksum, size, count(*) AS n_paths, first(path ORDER BY modified_at, path) AS first_path,
       size * (n_paths - 1) AS bytes_saved
FROM ({NAMED_FILES}) WHERE size > 0 GROUP BY checksum, size
"""

BACKFILL_CHECKSUMS = f"""
SELECT file_name, type, ad_id, import_time, CASE WHEN len(found) = 1 THEN found[1] ELSE checksum END AS checksum,
       CASE WHEN len(found) = 1 THEN 'filled' WHEN len(found) > 1 THEN 'ambiguous' ELSE 'no_file' END AS outcome
FROM (SELECT *, (SELECT list(DISTINCT f.checksum) FROM ({NAMED_FILES}) f
                 WHERE f.size > 0 AND f.type = m.type AND f.file_name = m.file_name
                   AND f.size::VARCHAR = m.size) AS found
      FROM media_inventory m WHERE coalesce(checksum, '') = '')
"""

STORAGE_BY_MONTH = f"""
SELECT folder, month, count(*) AS n_files, coalesce(sum(size), 0)::BIGINT AS n_bytes,
       count(DISTINCT checksum) AS n_contents,
       coalesce(list_sum([kept.size FOR kept IN list(DISTINCT struct_pack(checksum, size))]), 0)::BIGINT
           AS distinct_bytes
FROM (SELECT size, checksum, CASE WHEN len(segments) > 1 THEN type ELSE 'none' END AS folder,
             CASE WHEN len(segments) = 3 AND regexp_full_match(segments[2], 'm[0-9]{{2}}_[0-9]{{4}}')
                  THEN segments[2] ELSE 'none' END AS month
      FROM ({NAMED_FILES}))
GROUP BY ROLLUP (folder, month)
"""

RECONCILE_FILES = f"""
WITH recorded AS (SELECT type, file_name, count(*) AS n, list(lower(checksum)) FILTER (checksum <> '') AS sums
                  FROM media_inventory GROUP BY ALL),
     copies AS (SELECT type, file_name, count(*) AS n, list(checksum) AS sums
                FROM ({NAMED_FILES}) WHERE size > 0 GROUP BY ALL)
SELECT type, file_name, coalesce(r.n, 0) AS n_rows, coalesce(c.n, 0) AS n_copies,
       CASE WHEN c.n IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'unrecorded'
            WHEN r.sums IS NULL THEN 'unverified' WHEN list_has_all(c.sums, r.sums) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM recorded r FULL JOIN copies c USING (type, file_name)
WHERE type IN {MEDIA_TYPES} AND file_name IS NOT NULL
"""

UNRECORDED_VISITS = rf"""
SELECT *, EXISTS (FROM ad_queue q WHERE q.ad_id = s.ad_id) AS queued
FROM (SELECT file_name[3:-5] AS ad_id, count(*) AS n_screenshots, max(modified_at) AS last_visit
      FROM ({NAMED_FILES}) WHERE path LIKE 'screenshots/%' AND regexp_full_match(file_name, 'x_[0-9]+\.png')
      GROUP BY ALL) s
WHERE NOT EXISTS (FROM media_inventory m WHERE m.ad_id = s.ad_id) AND NOT {is_logged_no_media("s.ad_id")}
"""

RESTORE_DAMAGED_FILES = """
WITH stored AS (
    SELECT path, split_part(path, '/', 1) AS type, split_part(path, '/', -1) AS file_name, sha256(content) AS checksum
    FROM stored_files WHERE octet_length(content) > 0
), records AS (
    SELECT type, file_name, lower(checksum) AS checksum FROM media_inventory
    WHERE type IN ('video', 'audio', 'image') AND regexp_full_match(file_name, '[^/]+')
      AND regexp_full_match(checksum, '[0-9a-fA-F]{64}')
    EXCEPT SELECT type, file_name, checksum FROM stored
), sources AS (SELECT checksum, min(path) AS source_path FROM stored GROUP BY checksum)
SELECT type, file_name, checksum,
       if(EXISTS (FROM stored s WHERE s.type = r.type AND s.file_name = r.file_name), 'mismatch', 'missing') AS damage,
       source_path, if(source_path IS NULL, 'lost', 'restored') AS outcome
FROM records r LEFT JOIN sources USING (checksum)
"""
