"""Edge-case tests for parsing and formatting values, file names and links."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtrove.functions import links, messages, names, text, times
from tests.support.tables import evaluate_column_function, settings


def test_parse_size_accepts_only_ascii_digits(spark):
    cases = {"512": 512, "007": 7, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(
        ["9" * 19, "512.0", " 5", "5\n", "-1", "+1", "٥", "NA", "", None]
    )
    assert evaluate_column_function(spark, text.parse_size, cases) == cases


def test_parse_duration_rejects_exponents_and_signs(spark):
    cases = {"0": 0.0, "30.0625": 30.0625} | dict.fromkeys(
        ["1e3", "nan", "inf", "12,5", ".5", "5.", "-1", ""]
    )
    assert evaluate_column_function(spark, text.parse_duration, cases) == cases


def test_formatted_durations_round_trip(spark):
    cases = {
        0.0: "0",
        3.0: "3",
        1 / 3: "0.3333333333333333",
        2.5e-10: "0.00000000025",
        4e9: "4000000000",
    }
    assert (
        evaluate_column_function(spark, text.format_duration, cases, "double") == cases
    )
    assert list(
        evaluate_column_function(spark, text.parse_duration, cases.values()).values()
    ) == list(cases)


def test_dims_require_width_and_height(spark):
    cases = {"600x314": "600x314", "060x0": "60x0"} | dict.fromkeys(
        ["600x", "6X6", "6×6", "1x2x3", "", None]
    )
    normalized = evaluate_column_function(
        spark,
        lambda dims: text.format_dims(text.parse_width(dims), text.parse_height(dims)),
        cases,
    )
    assert normalized == cases


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    cases = {"2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59)}
    cases |= dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2023-03-01T10:00:00",
            "2023-03-01 10:00",
            "2023-03-01 24:00:00",
        ]
    )
    assert evaluate_column_function(spark, times.parse_time, cases) == cases


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    timestamp = F.lit("2023-03-12 02:30:15.999999").cast("timestamp_ntz")
    truncated = times.truncate_to_second(timestamp)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        row = (
            spark.range(1)
            .select(
                times.format_time(timestamp),
                times.hour_start(timestamp),
                times.to_epoch_seconds(truncated),
                times.from_epoch_seconds(times.to_epoch_seconds(truncated)),
                times.seconds_between(truncated, timestamp),
            )
            .first()
        )
    day = dt.datetime(2023, 3, 12)
    assert row == (
        "2023-03-12 02:30:15",
        day.replace(hour=2),
        1_678_588_215,
        day.replace(hour=2, minute=30, second=15),
        0.999999,
    )


def test_ad_id_is_extracted_from_file_name(spark):
    cases = {"x_7.mp4": "7", "x_7.wav": "7", "x_7.png": "7", "x_07_12.jpg": "07"}
    cases |= dict.fromkeys(
        ["x_7.jpg", "x_7_1.mp4", "X_7.MP4", "x_7_1.1.jpg", "x_7.mp4.tmp", "x_.mp4"]
    )
    assert evaluate_column_function(spark, names.ad_id_from_file_name, cases) == cases


def test_month_is_parsed_from_immediate_parent_directory(spark):
    cases = {
        "image/m07_2023/f": dt.date(2023, 7, 1),
        "m12_1999/f": dt.date(1999, 12, 1),
    }
    cases |= dict.fromkeys(
        ["image/m13_2023/f", "image/m07_2023/old/f", "image/m07_2023", "xm07_2023/f"]
    )
    assert evaluate_column_function(spark, names.month_of_path, cases) == cases


def test_message_kind_requires_full_match(spark):
    cases = {
        "Ad 7 did not have any media": "no_media",
        messages.THROTTLE_MESSAGE: "throttle",
    }
    cases |= dict.fromkeys(
        ["Ad None did not have any media", "Ad 7 did not have any media\n", "", None],
        "other",
    )
    assert evaluate_column_function(spark, messages.message_kind, cases) == cases


def test_stored_links_are_truncated_at_first_anchor_without_href(spark):
    cases = {("a", "b", "a"): "a b a ", ("a", None, "b"): "a ", (None, "a"): "", (): ""}
    packed = evaluate_column_function(
        spark,
        lambda hrefs: links.pack_links(links.links_before_missing_href(hrefs)),
        cases,
        "array<string>",
    )
    assert packed == cases


def test_host_is_extracted_after_unwrapping_redirects(spark):
    cases = {
        "HTTPS://me:secret@WWW.Shop.example:8443/a@b": "www.shop.example",
        links.REDIRECT_PREFIX
        + "https%3A%2F%2F%C3%9Ca+b.example%2F&h=1": "Üa+b.example",
        links.REDIRECT_PREFIX + "https://x.example/%C3": None,
        links.REDIRECT_PREFIX + "https://x.example/%G1": None,
        "https://out.social.example/away?h=0": "out.social.example",
        "mailto:team@shop.example": None,
    }
    # The username and password in the first URL are dummy test credentials.
    assert (
        evaluate_column_function(
            spark, lambda link: links.extract_host(links.unwrap_redirect(link)), cases
        )
        == cases
    )


def test_render_url_has_only_id_query_parameter(spark):
    cases = {"7": "https://social.example/ads/render?id=7", None: None}
    assert evaluate_column_function(spark, links.render_url, cases) == cases
