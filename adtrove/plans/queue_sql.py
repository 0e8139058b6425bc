"""DuckDB SQL equivalents of the `adtrove.plans.queue` queries."""

from adtrove.plans.common_sql import (
    NAMED_FILES,
    TYPED_LOG,
    is_collected,
    parse_time_sql,
    is_logged_no_media,
)

REFRESH_QUEUE = f"""
SELECT page_id, ad_id, max(date) AS date
FROM (SELECT page_id, ad_id, date FROM ad_queue UNION ALL SELECT page_id, id, '2023-08-01' FROM ad_catalog) q
WHERE NOT {is_collected("q.ad_id")}
GROUP BY page_id, ad_id
"""

REFRESH_QUEUE_IN_DATABASE = REFRESH_QUEUE

RANKED_BACKLOG = f"""
SELECT *, row_number() OVER (ORDER BY date DESC NULLS LAST, ad_id NULLS FIRST, page_id NULLS FIRST) AS seq
FROM (SELECT page_id, ad_id, max(date) AS date FROM ad_queue q WHERE NOT {is_collected("q.ad_id")} GROUP BY ALL)
"""

QUEUE_CHANGES = f"""
WITH before AS (SELECT page_id, ad_id, count(*) AS n, max(date) AS date FROM ad_queue GROUP BY ALL),
     after AS (SELECT *, true AS present FROM ({REFRESH_QUEUE}))
SELECT coalesce(b.page_id, a.page_id) AS page_id, coalesce(b.ad_id, a.ad_id) AS ad_id,
       coalesce(n, 0) AS n_old_rows, b.date AS old_date, a.date AS new_date,
       CASE WHEN n IS NULL THEN 'added' WHEN present IS NULL THEN 'removed'
            WHEN b.date IS NOT DISTINCT FROM a.date THEN 'kept' ELSE 'restamped' END AS change
FROM before b FULL JOIN after a
  ON b.page_id IS NOT DISTINCT FROM a.page_id AND b.ad_id IS NOT DISTINCT FROM a.ad_id
"""

SELECT_BATCH = f"""
SELECT seq, page_id, ad_id, date, 'https://social.example/ads/render?id=' || ad_id AS render_url
FROM ({RANKED_BACKLOG}) WHERE seq <= 20000
"""

SELECT_PARALLEL_BATCHES = f"""
SELECT worker, batch_offset::BIGINT AS batch_offset, b.seq - batch_offset AS seq, page_id, ad_id
FROM ({RANKED_BACKLOG}) b
JOIN (VALUES (1, 0), (2, 20000)) w(worker, batch_offset) ON b.seq - batch_offset BETWEEN 1 AND 20000
"""

ASSIGN_BATCHES = f"SELECT *, (seq - 1) // 20000 AS batch, batch * 20000 AS batch_offset FROM ({RANKED_BACKLOG})"

EXCLUDE_ON_DISK = f"""
SELECT page_id, ad_id, max(date) AS date
FROM ad_queue q
WHERE NOT {is_collected("q.ad_id")}
  AND NOT EXISTS (FROM ({NAMED_FILES})
                  WHERE size > 0 AND path LIKE 'image/%' AND file_name = 'x_' || q.ad_id || '_1.jpg')
GROUP BY ALL
"""

PRIORITIZE_BY_FIRST_LISTING = f"""
SELECT *, row_number() OVER (ORDER BY first_listed DESC NULLS LAST, ad_id) AS seq, (seq - 1) // 20000 AS batch
FROM (SELECT id AS ad_id, min(page_id) AS page_id, min(listed_on) AS first_listed
      FROM ad_catalog c WHERE id IS NOT NULL AND NOT {is_collected("c.id")} GROUP BY id)
"""

PAGE_COVERAGE = f"""
SELECT page_id, count(*) AS n_ads,
       count(*) FILTER (state = 'collected') AS n_collected, count(*) FILTER (state = 'empty') AS n_empty,
       count(*) FILTER (state = 'queued') AS n_queued, count(*) FILTER (state IS NULL) AS n_unqueued,
       n_collected / n_ads AS collected_share
FROM (SELECT page_id,
             CASE WHEN {is_collected("c.id")} THEN 'collected'
                  WHEN {is_logged_no_media("c.id")} THEN 'empty'
                  WHEN EXISTS (FROM ad_queue WHERE ad_id = c.id) THEN 'queued' END AS state
      FROM (SELECT DISTINCT page_id, id FROM ad_catalog WHERE id IS NOT NULL) c)
GROUP BY page_id
"""

_AD_DAYS = f"""
SELECT listed, (SELECT min({parse_time_sql("import_time")})::DATE FROM media_inventory WHERE ad_id = c.id) AS collected
FROM (SELECT id, min(listed_on) AS listed FROM ad_catalog WHERE id IS NOT NULL GROUP BY id) c
WHERE listed IS NOT NULL
"""

BACKLOG_HISTORY = f"""
WITH ads AS (SELECT listed, CASE WHEN collected < listed THEN listed ELSE collected END AS gone FROM ({_AD_DAYS})),
     span AS (SELECT min(listed) AS low, greatest(max(listed), max(gone)) AS high FROM ads),
     days AS (SELECT unnest(generate_series(low, high, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT day, (SELECT count(*) FROM ads WHERE listed = day) AS n_entered,
       (SELECT count(*) FROM ads WHERE gone = day) AS n_left,
       (SELECT count(*) FROM ads WHERE listed <= day AND (gone IS NULL OR gone > day)) AS n_open
FROM days
"""

COLLECTION_LAG = f"""
SELECT month, n_ads, n_timed, lags[(n_timed * 50 + 99) // 100] AS median_days,
       lags[(n_timed * 90 + 99) // 100] AS p90_days, lags[n_timed] AS max_days
FROM (SELECT date_trunc('month', listed)::DATE AS month, count(*) AS n_ads, count(collected) AS n_timed,
             list_sort(list((collected - listed)::INT), 'ASC', 'NULLS LAST') AS lags
      FROM ({_AD_DAYS}) GROUP BY month)
"""

REQUEUED_EMPTY_ADS = f"""
SELECT *, CASE WHEN {is_collected("e.ad_id")} THEN 'collected'
               WHEN EXISTS (FROM ad_catalog WHERE id = e.ad_id) THEN 'requeued' ELSE 'unlisted' END AS outlook
FROM (SELECT ad_id, count(*) AS n_attempts, min(logged_at) AS first_attempt, max(logged_at) AS last_attempt
      FROM (SELECT DISTINCT * FROM ({TYPED_LOG})) WHERE kind = 'no_media' GROUP BY ad_id) e
"""

ADS_UNDER_SEVERAL_PAGES = """
SELECT ad_id, count(DISTINCT page_id) AS n_pages, string_agg(DISTINCT page_id, ',' ORDER BY page_id) AS page_ids,
       count(DISTINCT page_id) FILTER (source = 'catalog') AS n_catalog_pages,
       count(DISTINCT page_id) FILTER (source = 'queue') AS n_queue_pages,
       count(DISTINCT page_id) FILTER (source = 'media') AS n_media_pages
FROM (SELECT id AS ad_id, page_id, 'catalog' AS source FROM ad_catalog
      UNION ALL SELECT ad_id, page_id, 'queue' FROM ad_queue
      UNION ALL SELECT ad_id, page_id, 'media' FROM media_inventory)
WHERE ad_id <> '' AND page_id <> ''
GROUP BY ad_id HAVING n_pages >= 2
"""
