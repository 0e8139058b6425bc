"""File naming and directory layout for collected files: `<type>/m<MM>_<YYYY>/x_<ad_id>...`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrove.functions.text import as_column, extract_group

VIDEO = "video"
AUDIO = "audio"
IMAGE = "image"
SCREENSHOTS = "screenshots"
MEDIA_TYPES = (VIDEO, AUDIO, IMAGE)

# File extension for each top-level folder. Images always use .jpg, regardless of their actual format.
EXTENSIONS = {VIDEO: "mp4", AUDIO: "wav", IMAGE: "jpg", SCREENSHOTS: "png"}
MONTH_FOLDER_FORMAT = "'m'MM_yyyy"

NUMERIC_ID = r"[0-9]+"
ANY_ID = r".*"
ORDINAL = r"[0-9]{1,9}"


def asset_file_name(
    media_type: str, ad_id: Column | str, ordinal: Column | str | None = None
) -> Column:
    """Build an asset's file name: `x_<ad_id>.<extension>`, or `x_<ad_id>_<ordinal>.jpg` for an image."""
    ordinal_suffix = (
        [F.lit("_"), as_column(ordinal).cast("string")] if media_type == IMAGE else []
    )
    return F.concat(
        F.lit("x_"), ad_id, *ordinal_suffix, F.lit(f".{EXTENSIONS[media_type]}")
    )


def file_name_pattern(
    media_type: str, ad_id: str = NUMERIC_ID, ordinal: str = ORDINAL
) -> str:
    """Build a regex matching `asset_file_name` output. Group 1 is the ad id and group 2 an image's ordinal."""
    ordinal_suffix = f"_({ordinal})" if media_type == IMAGE else ""
    return rf"x_({ad_id}){ordinal_suffix}\.{EXTENSIONS[media_type]}"


def ad_id_from_file_name(file_name: Column | str) -> Column:
    """Extract the numeric ad id from a media or screenshot file name. Return null for any other name."""
    return F.coalesce(
        *(
            extract_group(file_name, file_name_pattern(media_type))
            for media_type in EXTENSIONS
        )
    )


def ordinal_from_file_name(file_name: Column | str) -> Column:
    """Extract an image's position on its page from its file name. Return null for any other name."""
    return extract_group(file_name, file_name_pattern(IMAGE), 2).cast("int")


def month_folder(run_date: Column | str) -> Column:
    """Return a run's month folder. It is set by the start date, even if the run continues into the next month."""
    return F.date_format(run_date, MONTH_FOLDER_FORMAT)


def asset_path(
    media_type: Column | str, run_date: Column | str, file_name: Column | str
) -> Column:
    """Build a file's path relative to the root of the media tree."""
    return F.concat(
        media_type, F.lit("/"), month_folder(run_date), F.lit("/"), file_name
    )


def first_segment(path: Column | str) -> Column:
    """Return the first path segment, which is the media type."""
    return F.substring_index(path, "/", 1)


def last_segment(path: Column | str) -> Column:
    """Return the last path segment, which is the file name."""
    return F.substring_index(path, "/", -1)


def top_folder(path: Column | str) -> Column:
    """Return the top-level folder of a path, or null for a file in the root."""
    return F.when(as_column(path).contains("/"), first_segment(path))


def month_of_path(path: Column | str) -> Column:
    """Parse a file's parent folder as the first day of a month. Return null if it is not a month folder."""
    folder = extract_group(path, r"(?:.*/)?(m(?:0[1-9]|1[0-2])_(?!0000)[0-9]{4})/[^/]*")
    return F.to_date(folder, MONTH_FOLDER_FORMAT)
