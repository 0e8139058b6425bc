"""DuckDB reference queries for `adtrove.plans.duplicates`."""

from adtrove.plans.common_sql import MEDIA_TYPES, parse_time_sql

DUPLICATES_BY_CHECKSUM = """
SELECT checksum, count(DISTINCT file_name) AS n_files, count(DISTINCT ad_id) AS n_ads,
       count(DISTINCT page_id) AS n_pages, count(DISTINCT url) AS n_urls
FROM media_inventory WHERE checksum <> '' GROUP BY checksum HAVING n_files >= 2
"""

DUPLICATES_BY_URL = """
SELECT type, url, count(DISTINCT file_name) AS n_files, count(DISTINCT ad_id) AS n_ads,
       count(DISTINCT checksum) FILTER (checksum <> '') AS n_checksums
FROM media_inventory WHERE url <> '' GROUP BY type, url HAVING n_files >= 2
"""

MARK_DUPLICATES = """
SELECT *, canonical_file IS DISTINCT FROM file_name AS is_duplicate
FROM (SELECT file_name, type, ad_id, import_time, checksum,
             CASE WHEN checksum <> '' AND file_name IS NOT NULL
                  THEN first_value(file_name) OVER (
                      PARTITION BY checksum ORDER BY file_name IS NULL, import_time NULLS LAST, file_name)
                  ELSE file_name END AS canonical_file
      FROM media_inventory)
"""

# Label propagation over memberships(member, link): propagate the minimum member along links until convergence.
_CONNECTED_COMPONENTS = """
smallest(member, label) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM memberships
    UNION ALL
    SELECT known.member, min(offer.label)
    FROM (SELECT link, min(label) AS label FROM smallest JOIN memberships USING (member) GROUP BY link) offer
    JOIN memberships USING (link)
    JOIN recurring.smallest known USING (member)
    WHERE offer.label < known.label
    GROUP BY known.member)
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE
     memberships AS (
        SELECT DISTINCT file_name AS member,
               unnest([CASE WHEN checksum <> '' THEN [checksum] END,
                       CASE WHEN url <> '' AND type IS NOT NULL THEN [type, url] END]) AS link
        FROM media_inventory WHERE file_name IS NOT NULL),
     {_CONNECTED_COMPONENTS}
SELECT member AS file_name, label AS cluster_file, count(*) OVER (PARTITION BY label) AS cluster_size
FROM smallest
"""

ADS_WITH_SAME_MEDIA = """
SELECT ad_id, len(media) AS n_checksums, min(ad_id) OVER same AS group_ad_id, count(*) OVER same AS group_size
FROM (SELECT ad_id, list_sort(list(DISTINCT checksum)) AS media FROM media_inventory
      WHERE ad_id IS NOT NULL AND checksum <> '' AND type IN ('video', 'image') GROUP BY ad_id)
WINDOW same AS (PARTITION BY media)
"""

TOP_REUSED_MEDIA = f"""
SELECT type, row_number() OVER (PARTITION BY type ORDER BY n_ads DESC, checksum)::INT AS place,
       checksum, n_ads, n_pages, first_seen, last_seen
FROM (SELECT type, checksum, count(DISTINCT ad_id) AS n_ads, count(DISTINCT page_id) AS n_pages,
             min({parse_time_sql("import_time")}) AS first_seen, max({parse_time_sql("import_time")}) AS last_seen
      FROM media_inventory WHERE type IN {MEDIA_TYPES} AND ad_id IS NOT NULL AND checksum <> '' GROUP BY ALL)
QUALIFY place <= 100
"""

_PAGE_VIDEOS = """
SELECT DISTINCT page_id, checksum FROM media_inventory WHERE type = 'video' AND page_id <> '' AND checksum <> ''
"""

PAGES_SHARING_VIDEOS = f"""
WITH videos AS (SELECT *, count(*) OVER (PARTITION BY page_id) AS n FROM ({_PAGE_VIDEOS}))
SELECT a.page_id AS page_a, b.page_id AS page_b, count(*) AS n_shared, a.n AS n_videos_a, b.n AS n_videos_b,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM videos a JOIN videos b ON a.checksum = b.checksum AND a.page_id < b.page_id
GROUP BY a.page_id, b.page_id, a.n, b.n
"""

PAGE_NETWORKS = f"""
WITH RECURSIVE memberships(member, link) AS ({_PAGE_VIDEOS}), {_CONNECTED_COMPONENTS}
SELECT member AS page_id, label AS network_id, n_pages, n_videos
FROM smallest JOIN (SELECT label, count(DISTINCT member) AS n_pages, count(DISTINCT link) AS n_videos
                    FROM smallest JOIN memberships USING (member) GROUP BY label) USING (label)
"""

CROSS_PLATFORM_OVERLAP = """
WITH own AS (
        SELECT translate(checksum, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
               count(DISTINCT ad_id) AS ads, count(DISTINCT page_id) AS pages
        FROM media_inventory WHERE checksum <> '' GROUP BY ALL),
     peer AS (
        SELECT translate(checksum, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
               count(DISTINCT ad_id) AS ads, count(DISTINCT advertiser_id) AS advertisers
        FROM peer_media WHERE checksum <> '' GROUP BY ALL)
SELECT folded AS checksum,
       CASE WHEN peer.ads IS NULL THEN 'own_only' WHEN own.ads IS NULL THEN 'peer_only' ELSE 'both' END AS presence,
       coalesce(own.ads, 0) AS n_ads, coalesce(pages, 0) AS n_pages,
       coalesce(peer.ads, 0) AS n_peer_ads, coalesce(advertisers, 0) AS n_peer_advertisers
FROM own FULL JOIN peer USING (folded)
"""
