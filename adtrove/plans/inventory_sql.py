"""DuckDB SQL equivalents of the `adtrove.plans.inventory` queries."""

from adtrove.plans.common_sql import (
    MEDIA_TYPES,
    TYPED_LOG,
    VALID_DURATION,
    VALID_SIZE,
    parse_time_sql,
)
from adtrove.sources.schemas import INPUTS

SET_UP_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(*) FILTER ({column} = '') AS n_empty,
           coalesce(sum(strlen({column})), 0)::BIGINT AS n_bytes
    FROM {table}
    """
    for table in ("ad_queue", "media_inventory", "collect_log")
    for ordinal, column in enumerate(INPUTS[table].names, start=1)
)

CONFORM_INVENTORY = f"""
SELECT file_name, type, url, bytes AS size, seconds AS duration, sides[1] AS width, sides[2] AS height,
       page_id, ad_id, all_urls, imported AS import_time, checksum, m.import_time IS NOT NULL AS collected,
       concat_ws(',', CASE WHEN m.size <> '' AND bytes IS NULL THEN 'size' END,
                      CASE WHEN m.duration <> '' AND seconds IS NULL THEN 'duration' END,
                      CASE WHEN m.dims <> '' AND sides IS NULL THEN 'dims' END,
                      CASE WHEN m.import_time <> '' AND imported IS NULL THEN 'import_time' END) AS bad_columns
FROM (SELECT *, {VALID_SIZE} AS bytes, {VALID_DURATION} AS seconds, {parse_time_sql("import_time")} AS imported,
             CASE WHEN regexp_full_match(dims, '[0-9]{{1,9}}x[0-9]{{1,9}}')
                  THEN string_split(dims, 'x')::INT[] END AS sides
      FROM media_inventory) m
"""

PARSE_LOG = TYPED_LOG

UPSERT_LATEST_MEDIA = """
SELECT * FROM media_inventory WHERE file_name <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY file_name
    ORDER BY import_time DESC NULLS LAST, type, url, size, duration, dims, text_content1, text_content2,
             page_id, ad_id, all_urls, checksum)
"""

AD_SUMMARY = f"""
WITH media AS (FROM media_inventory WHERE ad_id IS NOT NULL AND file_name IS NOT NULL AND type IN {MEDIA_TYPES}),
     files AS (SELECT ad_id, type, file_name, max({VALID_SIZE}) AS bytes, max({VALID_DURATION}) AS seconds
               FROM media GROUP BY ALL)
SELECT ad_id, CASE WHEN bool_or(type <> 'image') THEN 'video' ELSE 'image' END AS format,
       count(*) AS n_files, count(*) FILTER (type = 'image') AS n_images,
       coalesce(sum(bytes), 0)::BIGINT AS n_bytes, max(seconds) FILTER (type <> 'image') AS duration,
       (SELECT count(DISTINCT import_time) FROM media WHERE media.ad_id = files.ad_id) AS n_visits
FROM files GROUP BY ad_id
"""

LINK_HOSTS = """
WITH links AS (SELECT ad_id, page_id, unnest(string_split(all_urls, ' ')) AS link FROM media_inventory),
     targets AS (
        SELECT ad_id, page_id, 'https://out.social.example/away?u=' AS redirect,
               split_part(link[length(redirect) + 1:], '&', 1) AS wrapped,
               CASE WHEN NOT starts_with(link, redirect) THEN link
                    WHEN regexp_full_match(wrapped, '([^%]|%[0-9A-Fa-f]{2})*') THEN try(url_decode(wrapped))
               END AS target
        FROM links),
     hosts AS (
        SELECT *, string_split(regexp_extract(target, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1), '@')[-1] AS place,
               translate(regexp_replace(place, ':[0-9]+$', ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM targets)
SELECT host, count(DISTINCT target) AS n_targets, count(DISTINCT ad_id) AS n_ads,
       count(DISTINCT page_id) AS n_pages
FROM hosts WHERE host <> '' GROUP BY host
"""

AUDIT_INVENTORY = r"""
WITH named AS (
        SELECT *, regexp_extract(file_name, '_([1-9][0-9]{0,8})\.jpg$', 1) AS digits,
               CASE WHEN type = 'image' AND digits <> '' AND file_name = 'x_' || ad_id || '_' || digits || '.jpg'
                    THEN digits::INT END AS n,
               coalesce(n IS NOT NULL OR (type = 'video' AND file_name = 'x_' || ad_id || '.mp4')
                                      OR (type = 'audio' AND file_name = 'x_' || ad_id || '.wav'), false) AS good
        FROM media_inventory),
     visits AS (
        SELECT ad_id, import_time, count(*) AS n_rows,
               NOT bool_and(good) AS bad_name,
               count(file_name) > count(DISTINCT file_name) AS repeated_file,
               count(DISTINCT type) FILTER (type IN ('video', 'audio')) = 1 AS unpaired,
               max(n) > count(DISTINCT n) AS image_gap,
               bool_or(checksum IS NULL OR NOT regexp_full_match(checksum, '[0-9a-f]{64}')) AS bad_checksum
        FROM named GROUP BY ad_id, import_time)
SELECT ad_id, import_time, rule, n_rows
FROM visits UNPIVOT (broken FOR rule IN (bad_name, repeated_file, unpaired, image_gap, bad_checksum))
WHERE broken
"""
