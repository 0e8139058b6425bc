"""DuckDB SQL fragments shared by the reference queries."""

THROTTLE_MESSAGE = (
    "'Got the message about being suspended for too many requests. Terminating...'"
)
NO_MEDIA_PATTERN = "'Ad ([0-9]+) did not have any media'"
MEDIA_TYPES = "('video', 'audio', 'image')"

VALID_SIZE = "CASE WHEN regexp_full_match(size, '[0-9]{1,18}') THEN size::BIGINT END"
VALID_DURATION = r"CASE WHEN regexp_full_match(duration, '[0-9]{1,18}(\.[0-9]+)?') THEN duration::DOUBLE END"


def parse_time_sql(column: str) -> str:
    """Build a SQL expression that strictly parses `column` as a timestamp, yielding null for invalid values."""
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0 THEN {parsed} END"


def is_collected(ad_id_column: str) -> str:
    """Build a SQL predicate that checks whether the inventory marks the ad as collected."""
    return f"EXISTS (FROM media_inventory done WHERE done.ad_id = {ad_id_column} AND done.import_time IS NOT NULL)"


def is_logged_no_media(ad_id_column: str) -> str:
    """Build a SQL predicate that checks whether the log has a no-media message for the ad."""
    return f"EXISTS (FROM collect_log WHERE message = 'Ad ' || {ad_id_column} || ' did not have any media')"


TYPED_LOG = f"""
SELECT msg_time, message, {parse_time_sql("msg_time")} AS logged_at,
       CASE WHEN message = {THROTTLE_MESSAGE} THEN 'throttle'
            WHEN regexp_full_match(message, {NO_MEDIA_PATTERN}) THEN 'no_media'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'no_media' THEN regexp_extract(message, {NO_MEDIA_PATTERN}, 1) END AS ad_id
FROM collect_log
"""

NAMED_FILES = """
SELECT path, modified_at, string_split(path, '/') AS segments, segments[1] AS type, segments[-1] AS file_name,
       octet_length(content) AS size, sha256(content) AS checksum
FROM stored_files
"""
