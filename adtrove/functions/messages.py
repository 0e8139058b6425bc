"""Format, parse and classify the throttle and no-media messages logged during collection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrove.functions.names import NUMERIC_ID
from adtrove.functions.text import as_column, extract_group

# The phrase the ad platform shows to a rate-limited collector, followed by the two fixed log messages.
THROTTLE_PHRASE = "too many requests"
THROTTLE_MESSAGE = (
    "Got the message about being suspended for too many requests. Terminating..."
)
NO_MEDIA_MESSAGE = "Ad %s did not have any media"

THROTTLE = "throttle"
NO_MEDIA = "no_media"
OTHER = "other"


def no_media_message(ad_id: Column | str) -> Column:
    """Format the log message for a visit that produced no media files."""
    return F.format_string(NO_MEDIA_MESSAGE, ad_id)


def parse_no_media_ad_id(
    message: Column | str, ad_id_pattern: str = NUMERIC_ID
) -> Column:
    """Extract the ad id from a no-media message, or return null unless it matches `ad_id_pattern`."""
    return extract_group(message, NO_MEDIA_MESSAGE % f"({ad_id_pattern})")


def message_kind(message: Column | str) -> Column:
    """Classify a message as `THROTTLE` or `NO_MEDIA` by exact match. Anything else, including null, is `OTHER`."""
    return (
        F.when(as_column(message) == THROTTLE_MESSAGE, THROTTLE)
        .when(parse_no_media_ad_id(message).isNotNull(), NO_MEDIA)
        .otherwise(OTHER)
    )
