"""DuckDB reference queries for `adtrove.plans.activity`."""

from adtrove.plans.collection_sql import LABELLED_VISITS
from adtrove.plans.common_sql import TYPED_LOG, parse_time_sql

_TIMELINE = f"""
WITH files AS (SELECT ad_id, file_name, {parse_time_sql("import_time")} AS time FROM media_inventory
               WHERE ad_id IS NOT NULL AND time IS NOT NULL),
     messages AS (SELECT DISTINCT kind, ad_id, logged_at AS time FROM ({TYPED_LOG}) WHERE time IS NOT NULL),
     visits AS (SELECT ad_id, time FROM files UNION SELECT ad_id, time FROM messages WHERE kind = 'no_media'),
     throttles AS (SELECT time FROM messages WHERE kind = 'throttle'),
     events AS (SELECT *, false AS throttled FROM visits UNION ALL SELECT NULL, time, true FROM throttles)
"""

DAILY_ACTIVITY = f"""
{_TIMELINE},
     counted AS (SELECT DISTINCT 'visit' AS kind, ad_id, time FROM files
                 UNION ALL SELECT DISTINCT 'file', file_name, time FROM files WHERE file_name IS NOT NULL
                 UNION ALL FROM messages WHERE kind <> 'other')
SELECT *, (SELECT count(*) FROM counted
           WHERE kind IN ('visit', 'no_media') AND time::DATE BETWEEN day - 6 AND day) AS visits_7d
FROM (SELECT time::DATE AS day, count(*) FILTER (kind = 'visit') AS n_media_visits,
             count(*) FILTER (kind = 'file') AS n_files, count(*) FILTER (kind = 'no_media') AS n_empty_visits,
             count(*) FILTER (kind = 'throttle') AS n_throttles
      FROM counted GROUP BY day)
"""

THROTTLE_CONTEXT = f"""
{_TIMELINE}
SELECT time AS throttled_at,
       (SELECT count(*) FROM visits WHERE time >= t.time - INTERVAL 1 HOUR AND time < t.time) AS visits_1h,
       (SELECT count(*) FROM visits WHERE time >= t.time - INTERVAL 24 HOUR AND time < t.time) AS visits_24h,
       date_diff('second', time, (SELECT min(time) FROM visits WHERE time > t.time)) AS pause_seconds,
       date_diff('second', (SELECT max(time) FROM throttles WHERE time < t.time), time) AS since_throttle_seconds
FROM throttles t
"""

EVENTS_BY_LOAD = f"""
{_TIMELINE}
SELECT visits_1h, count(*) AS n_events, count(*) FILTER (throttled) AS n_throttles
FROM (SELECT throttled,
             (SELECT count(*) FROM visits WHERE time >= e.time - INTERVAL 1 HOUR AND time < e.time) AS visits_1h
      FROM events e)
GROUP BY visits_1h
"""

COLLECTION_SESSIONS = f"""
{_TIMELINE},
     starts AS (SELECT time FROM events
                QUALIFY coalesce(date_diff('second', lag(time) OVER (ORDER BY time), time) > 1800, true))
SELECT s.time AS started_at, max(e.time) AS ended_at, count(ad_id) AS n_visits, count(DISTINCT ad_id) AS n_ads,
       count(*) FILTER (throttled) AS n_throttles,
       coalesce(max(e.time) FILTER (throttled) = ended_at, false) AS ended_throttled
FROM events e ASOF JOIN starts s ON e.time >= s.time
GROUP BY s.time
"""

RUN_SUMMARY = f"""
WITH visits AS ({LABELLED_VISITS})
SELECT run_id, count(*) AS n_visits, count(*) FILTER (status = 'processed') AS n_processed,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'skipped') AS n_skipped,
       bool_or(status = 'stopped') AS stopped, min(fetch_time) AS started_at, max(fetch_time) AS ended_at,
       date_diff('microsecond', started_at, ended_at) / 1e6 / nullif(n_visits - 1, 0) AS mean_gap_seconds,
       count(DISTINCT ad_id) FILTER (status = 'processed' AND elsewhere) AS n_shared_ads
FROM (SELECT *, EXISTS (FROM visits o WHERE o.ad_id = v.ad_id AND o.run_id <> v.run_id
                        AND o.status = 'processed') AS elsewhere
      FROM visits v)
GROUP BY run_id
"""

RUN_CONCURRENCY = """
WITH runs AS (SELECT run_id, min(fetch_time) AS low, max(fetch_time) AS high,
                     coalesce(bool_or(contains(html, 'too many requests')), false) AS throttled
              FROM page_snapshots GROUP BY run_id),
     starts AS (SELECT low AS instant, (SELECT count(*) FROM runs WHERE r.low BETWEEN low AND high) AS active
                FROM runs r)
SELECT run_id, (SELECT count(*) - 1 FROM runs WHERE low <= r.high AND high >= r.low) AS n_overlapping,
       peak_active, peak_active > 2 AS over_limit, throttled
FROM (SELECT *, (SELECT max(active) FROM starts WHERE instant BETWEEN low AND high) AS peak_active FROM runs) r
"""
