"""DuckDB reference queries for the exact values and training data behind `adtrove.plans.estimates`."""

from adtrove.plans.common_sql import (
    MEDIA_TYPES,
    is_collected,
    parse_time_sql,
    is_logged_no_media,
)

DISTINCT_MEDIA = f"""
SELECT type, month, count(*) AS n_rows, count(DISTINCT nullif(checksum, '')) AS n_contents,
       count(DISTINCT ad_id) AS n_ads
FROM (SELECT *, date_trunc('month', {parse_time_sql("import_time")})::DATE AS month FROM media_inventory)
WHERE type IN {MEDIA_TYPES} AND month IS NOT NULL
GROUP BY type, ROLLUP (month)
"""

LABELLED_ADS = f"""
SELECT *, CASE WHEN label IS NULL THEN 'unlabelled' WHEN ad_id[-1] IN ('7', '9') THEN 'test'
               ELSE 'train' END AS split
FROM (SELECT *, CASE WHEN {is_collected("c.ad_id")} THEN 0 WHEN {is_logged_no_media("c.ad_id")} THEN 1 END AS label
      FROM (SELECT id AS ad_id, min(page_id) AS page_id FROM ad_catalog WHERE id IS NOT NULL GROUP BY id) c)
"""

IMAGE_SHAPES = """
SELECT sides[1] AS width, sides[2] AS height, count(DISTINCT file_name) AS n_files
FROM (SELECT file_name, try_cast(string_split(dims, 'x') AS INT[]) AS sides FROM media_inventory
      WHERE type = 'image' AND file_name IS NOT NULL AND regexp_full_match(dims, '[0-9]{1,9}x[0-9]{1,9}'))
WHERE list_min(sides) > 0
GROUP BY ALL
"""
