"""Boundary-condition tests for the reports, with hand-computed expected results."""

import datetime as dt
import hashlib

from adtrove.functions.messages import THROTTLE_MESSAGE
from adtrove.operators import activity, duplicates, files, reuse, runs
from adtrove.operators.inventory import ad_summary
from tests.support.tables import to_row_multiset, create_input_df, make_snapshot_row

NOON = dt.datetime(2023, 5, 1, 12)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def day(offset_days):
    return NOON.date() + dt.timedelta(days=offset_days)


def inventory(spark, columns, *rows):
    return create_input_df(
        spark, "media_inventory", [dict(zip(columns.split(), row)) for row in rows]
    )


def history(spark, visits, throttles):
    """Return inventory and log DataFrames with events at the given offsets, in seconds from NOON."""
    inventory_df = inventory(
        spark,
        "ad_id import_time",
        *((str(ad_id), str(at(offset))) for ad_id, offset in enumerate(visits)),
    )
    return inventory_df, create_input_df(
        spark,
        "collect_log",
        [(str(at(offset)), THROTTLE_MESSAGE) for offset in throttles],
    )


def test_lookback_window_includes_start_and_excludes_throttle_time(spark):
    tables = history(
        spark,
        visits=[-86_401, -86_400, -3_601, -3_600, -1, -1, 0, 5],
        throttles=[0, 0, 3_605],
    )
    assert to_row_multiset(activity.throttle_context(*tables)) == to_row_multiset(
        [(at(0), 3, 5, 5, None), (at(3_605), 1, 6, None, 3_605)]
    )


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    tables = history(spark, visits=[0, 1_800, 3_600, 5_401], throttles=[1_800, 7_201])
    assert to_row_multiset(activity.collection_sessions(*tables)) == to_row_multiset(
        [(at(0), at(3_600), 3, 3, 1, False), (at(5_401), at(7_201), 1, 1, 1, True)]
    )


def test_runs_sharing_an_endpoint_count_as_concurrent(spark):
    intervals = {
        "long": (0, 10),
        "early": (1, 3),
        "touching": (3, 5),
        "late": (10, 12),
        "alone": (20, 20),
    }
    visits = [
        make_snapshot_row(run_id, minute, "1", "")
        for run_id, interval in intervals.items()
        for minute in interval
    ]
    assert to_row_multiset(
        runs.compute_run_concurrency(
            create_input_df(spark, "page_snapshots", visits)
        ).drop("throttled")
    ) == to_row_multiset(
        [
            ("long", 3, 3, True),
            ("early", 2, 3, True),
            ("touching", 2, 3, True),
            ("late", 1, 2, False),
            ("alone", 0, 1, False),
        ]
    )


def test_blank_checksums_and_extracted_audio_are_not_duplicates(spark):
    inventory_df = inventory(
        spark,
        "file_name type url checksum",
        ("x.mp4", "video", "u", ""),
        ("x.wav", "audio", "u", ""),
    )
    assert (
        duplicates.duplicates_by_checksum(inventory_df).isEmpty()
        and duplicates.duplicates_by_url(inventory_df).isEmpty()
    )
    assert duplicates.mark_duplicates(inventory_df).filter("is_duplicate").isEmpty()
    assert to_row_multiset(
        duplicates.find_duplicate_clusters(inventory_df)
    ) == to_row_multiset([("x.mp4", "x.mp4", 1), ("x.wav", "x.wav", 1)])


def test_ads_are_grouped_only_by_identical_media_sets(spark):
    checksums_by_ad = {
        "10": ["a", "b"],
        "9": ["b", "a", "a"],
        "subset": ["a"],
        "joined": ["ab"],
        "other": ["a", "c"],
    }
    inventory_df = inventory(
        spark,
        "ad_id checksum type",
        *(
            (ad_id, checksum, "image")
            for ad_id in checksums_by_ad
            for checksum in checksums_by_ad[ad_id]
        ),
    )
    assert to_row_multiset(
        reuse.group_ads_by_media(inventory_df).filter("group_size > 1")
    ) == to_row_multiset([("10", 2, "10", 2), ("9", 2, "10", 2)])


def test_videos_with_identical_page_sets_are_each_counted(spark):
    videos_by_page = {"1": "abcd", "2": "abc", "3": "ce"}
    inventory_df = inventory(
        spark,
        "page_id checksum type",
        *(
            (page_id, checksum, "video")
            for page_id in videos_by_page
            for checksum in videos_by_page[page_id]
        ),
    )
    assert to_row_multiset(
        reuse.find_pages_sharing_videos(inventory_df)
    ) == to_row_multiset(
        [("1", "2", 3, 4, 3, 0.75), ("1", "3", 1, 4, 2, 0.2), ("2", "3", 1, 3, 2, 0.25)]
    )


def test_total_size_is_null_on_overflow(spark):
    inventory_df = inventory(
        spark,
        "ad_id type file_name size",
        *(("1", "image", str(n), "9" * 18) for n in range(10)),
    )
    assert to_row_multiset(ad_summary(inventory_df)) == to_row_multiset(
        [("1", "image", 10, 10, None, None, 0)]
    )


def test_checksum_is_backfilled_only_if_all_same_size_candidates_match(spark):
    contents = {
        "m1/same": b"ab",
        "m2/same": b"ab",
        "m3/same": b"cut",
        "m1/unlike": b"ab",
        "m2/unlike": b"cd",
    }
    stored_files_df = create_input_df(
        spark,
        "stored_files",
        [(f"image/{path}", NOON, content) for path, content in contents.items()],
    )
    inventory_df = inventory(
        spark,
        "type file_name size checksum",
        ("image", "same", "2", ""),
        ("image", "same", "2", "wrong"),
        ("image", "same", "02", None),
        ("image", "unlike", "2", ""),
    )
    repaired_df = files.apply_repairs(
        inventory_df, files.find_checksum_repairs(inventory_df, stored_files_df)
    )
    assert to_row_multiset(
        repaired_df.select("checksum", "outcome")
    ) == to_row_multiset(
        [
            (hashlib.sha256(b"ab").hexdigest(), "filled"),
            ("wrong", None),
            (None, "no_file"),
            ("", "ambiguous"),
        ]
    )
