"""DuckDB SQL equivalents of the `adtrove.plans.steps` queries that don't parse HTML or file headers."""

from adtrove.plans.collection_sql import LABELLED_VISITS
from adtrove.plans.common_sql import THROTTLE_MESSAGE, is_collected
from adtrove.plans.queue_sql import RANKED_BACKLOG

STAMP_CATALOG = "SELECT page_id, id AS ad_id, '2023-08-01' AS date FROM ad_catalog"

ENQUEUE = f"SELECT page_id, ad_id, date FROM ad_queue UNION ALL {STAMP_CATALOG}"

DISTINCT_ADS = "SELECT DISTINCT page_id, ad_id FROM ad_queue"

SCRAPED_IDS = "SELECT DISTINCT ad_id FROM media_inventory WHERE ad_id IS NOT NULL AND import_time IS NOT NULL"

EXCLUDE_SCRAPED = (
    f"SELECT page_id, ad_id, date FROM ad_queue q WHERE NOT {is_collected('q.ad_id')}"
)

LATEST_PER_AD = (
    "SELECT page_id, ad_id, max(date) AS date FROM ad_queue GROUP BY page_id, ad_id"
)

PRIORITIZE_QUEUE = RANKED_BACKLOG

FLAG_THROTTLED = f"SELECT run_id, seq, ad_id, html IS NOT NULL AS captured, throttled FROM ({LABELLED_VISITS})"

STOP_AT_THROTTLE = f"""
SELECT run_id, seq, page_id, ad_id, fetch_time FROM ({LABELLED_VISITS}) WHERE status = 'processed'
"""

THROTTLE_MESSAGES = f"""
SELECT run_id, seq, date_trunc('second', fetch_time) AS msg_time, {THROTTLE_MESSAGE} AS message
FROM ({LABELLED_VISITS}) WHERE status = 'stopped'
"""
