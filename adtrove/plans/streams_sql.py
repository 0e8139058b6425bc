"""DuckDB SQL equivalents of the `adtrove.plans.streams` queries that don't parse HTML."""

from adtrove.plans.common_sql import TYPED_LOG
from adtrove.plans.queue_sql import REFRESH_QUEUE

STREAM_ENQUEUE = REFRESH_QUEUE

STREAM_DUPLICATE_REGISTRY = """
SELECT checksum, first(file_name ORDER BY import_time NULLS LAST, file_name) AS canonical_file,
       min(import_time) AS first_import_time, count(DISTINCT file_name) AS n_files
FROM media_inventory WHERE checksum <> '' AND file_name IS NOT NULL GROUP BY checksum
"""

STREAM_LOG_COUNTS = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) FILTER (kind = 'throttle') AS n_throttles,
       count(*) FILTER (kind = 'no_media') AS n_no_media, count(*) FILTER (kind = 'other') AS n_other
FROM (SELECT DISTINCT * FROM ({TYPED_LOG})) WHERE logged_at IS NOT NULL GROUP BY hour_start
"""
