"""An export in which nearly every row is an edge case. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from pathlib import Path

from adtrove.functions.messages import THROTTLE_MESSAGE
from tests.support import media
from tests.support.tables import append_parquet_file, make_snapshot_row

# The last two sort differently by code point and by UTF-16 unit.
EDGE_CASE_IDS = [
    "",
    " 7",
    "7 ",
    "07",
    "7\n",
    "1e+3",
    "7_1",
    "a/b",
    "%41+",
    "٧",
    "ｚ",
    "\U0001f600",
]
AD_IDS = [
    *map(str, range(1, 50)),
    "9007199254740992",
    "9007199254740993",
    *EDGE_CASE_IDS,
]
PAGE_IDS = [
    None,
    "",
    "1",
    "1",
    "1",
    "10",
    "9",
    "2",
    "3",
    "4",
    "5",
    "6",
    "a,b",
    "ｚ",
    "\U0001f600",
]
TYPES = ["image"] * 6 + ["video"] * 4 + ["audio"] * 3 + ["Image", "", None]

# 02:00 to 03:00 on this day doesn't exist in New York (DST gap).
START_TIME = dt.datetime(2023, 3, 12, 1, 30)
OFFSETS = [
    0,
    1,
    1800,
    3600,
    3601,
    5402,
    7200,
    9001,
    86_400,
    86_401,
    90_000,
    6 * 86_400,
    7 * 86_400,
    -100 * 86_400,
]
VALID_TIMES = [str(START_TIME + dt.timedelta(seconds=offset)) for offset in OFFSETS]
INVALID_TIMES = [
    "",
    "2023-03-12",
    "2023-02-30 10:00:00",
    "2023-03-12T01:30:00",
    "2023-03-12 24:00:00",
    "2023-03-12 01:30:60",
    "2023-3-12 01:30:00",
    "2023-03-12 01:30:00\n",
    "2023-03-12 01:30:00.5",
    "0000-01-01 00:00:00",
]
TIMES = VALID_TIMES * 3 + INVALID_TIMES + [None] * 6

IMAGES = [
    media.jpeg(60, 40),
    media.jpeg(600, 314, frame=0xC2, preview=media.jpeg(16, 16)),
    media.png(3, 2),
    media.png(2, 3),
    media.gif(1, 1),
    media.lossy_webp(640, 480),
    media.lossless_webp(16_384, 7),
    media.extended_webp(70_000, 9),
]
AUDIO_TRACKS = [
    media.wav(10, 4),
    media.wav(0, 8_000),
    media.wav(1, 4_000_000_000),
    media.wav(10, 3, channels=2),
]
VIDEOS = [b"film one", b"film two", b"film three"]
CORRUPT_CONTENTS = [
    b"",
    b"<svg/>",
    media.png(0, 5),
    media.jpeg(9, 9)[:15],
    media.wav(4, 4)[:30],
]
CONTENTS = {
    "image": IMAGES,
    "audio": AUDIO_TRACKS,
    "video": VIDEOS,
    "screenshots": IMAGES[2:4],
}

REDIRECT_PREFIX = "https://out.social.example/away?u="
DIRECT_LINKS = [
    "https://a.example/x",
    "HTTP://A.Example:80",
    "https://u:p@x@www.a.example:8443?q",
    "https://ÄB.example#f",
    "https://",
    "https://:80/",
    "https://[::1]:8/",
    "mailto:a@a.example",
    "https://b.example\n/x",
    "",
]
ENCODED_REDIRECT_TARGETS = [
    "https%3A%2F%2Fa.example%2Fx&h=1",
    "https%3a%2f%2fc.example/a+b%2541",
    "",
    "https://bad.example/%zz",
    "https://bad.example/%C3",
    "https://bad.example/%",
    "https://d.example/%EF%BF%BD",
    "https://bad.example/%-0",
    "ftp%3A//e.example",
]
LINKS = DIRECT_LINKS + [REDIRECT_PREFIX + target for target in ENCODED_REDIRECT_TARGETS]


def _random_file_name(choice, media_type: str | None, ad_id: str | None) -> str:
    valid_suffix = {"video": ".mp4", "audio": ".wav", "screenshots": ".png"}.get(
        media_type, f"_{choice('11123')}.jpg"
    )
    return f"x_{ad_id}" + choice(
        [valid_suffix] * 20
        + ["_01.jpg", "_1.1.jpg", ".mp4.tmp", "_12345678901.jpg", ".MP4"]
    )


def _random_inventory_row(choice) -> dict:
    ad_id = choice([None, *AD_IDS[::2]])
    media_type = choice(TYPES)
    content = choice(CONTENTS.get(media_type, VIDEOS))
    checksum = hashlib.sha256(content).hexdigest()
    return {
        "file_name": choice(
            [_random_file_name(choice, media_type, ad_id)] * 20 + ["", None]
        ),
        "type": media_type,
        "url": choice(
            [
                None,
                "",
                f"https://cdn.example/{choice(range(12))}",
                f"https://cdn.example/{choice(range(99))}",
            ]
        ),
        "size": choice(
            [str(len(content))] * 9
            + [None, "", "NA", "512.0", " 5", "-1", "0033", "9" * 19, "5\n", "٥"]
        ),
        "duration": choice(
            [
                "0",
                "2.5",
                "30.0625",
                "007.50",
                None,
                "",
                "nan",
                "12,5",
                "1e3",
                ".5",
                "5.",
                "9" * 19,
            ]
        ),
        "dims": choice(
            [f"{choice(range(1, 9)) ** 3}x{choice([1, 60, 600])}"] * 6
            + ["", None, "600x", "0x5", "060x60"]
        ),
        "text_content1": choice(["", "", None]),
        "text_content2": "",
        "page_id": choice(PAGE_IDS),
        "ad_id": ad_id,
        "all_urls": choice(
            [None, "", *(f"{choice(LINKS)} {choice(LINKS)} " for _ in range(4))]
        ),
        "import_time": choice(TIMES),
        "checksum": choice(
            [checksum] * 3
            + [f"{choice(range(90)):064x}"] * 3
            + [None, "", checksum.upper(), "Ä", "ä"]
        ),
    }


def _random_page_html(choice) -> str | None:
    tags = [
        *(f'<img src="https://cdn.example/{choice(range(8))}">' for _ in range(8)),
        *(f"<video src=//cdn.example/{choice(range(12))}></video>" for _ in range(5)),
        f"<IMG alt='>' SRC = ' https://cdn.example/{choice(range(14))} '>",
        "<img data-src=x>",
        "<video><source src=x>",
        '<a href="../up?a=1&amp;b=2">',
        "<a href>",
        "<a name=top>",
        "<a href='#é'>",
        "<base href=/lite/>",
        "<!-- <img src=x> -->",
        "<script>'<a href=x>'</script>",
        "\ufeff\r\n\U0001f600",
        "Too Many Requests",
    ]
    html = "".join(choice(tags) for _ in range(choice(range(6))))
    return choice(
        [html] * 25 + [html + '<img src="cut', html + "too many requests", None]
    )


def _random_snapshots(choice) -> list[dict]:
    return [
        make_snapshot_row(
            run_id,
            seq,
            choice(AD_IDS[20:]),
            _random_page_html(choice),
            page_id=choice(PAGE_IDS),
            run_date=dt.date(2023, 2 + run_index % 2, 28),
            fetch_time=START_TIME
            + dt.timedelta(
                minutes=15 * (run_index + choice(range(4))),
                microseconds=choice([0, 999_999]),
            ),
        )
        for run_index, run_id in enumerate(
            ["a", "B", "_c", "..", "d/e:f", "", "\U0001f600 %", "single"]
        )
        for seq in ([0] if run_id == "single" else range(-3, 50, 3))
    ]


def _blobs(choice) -> list[tuple]:
    return [
        (
            f"https://cdn.example/{url_id}",
            media_type,
            choice(CONTENTS[content_type] if url_id < 8 else [None, *CORRUPT_CONTENTS]),
        )
        for url_id in range(13)
        for media_type, content_type in [
            ("image", "image"),
            ("video", "video"),
            ("audio", "audio"),
            ("Audio", "audio"),
        ]
        if (url_id, media_type) not in ((1, "audio"), (2, "video"))
    ]


def _files(choice) -> list[tuple]:
    paths = {
        "top.jpg",
        "x_5.png",
        "video",
        "/abs",
        "../out",
        "image//x",
        "image/./x",
        "image/x/",
        "",
        "n" * 256,
    }
    paths |= {
        "image/.hidden",
        "_tmp/x_5.wav",
        "image/a:b [c]*.jpg",
        "image/x_7_1.jpg\n",
        "image/é%20.gz",
        "a\0b",
    }
    for _ in range(500):
        media_dir = choice(list(CONTENTS))
        month_dir = choice(
            ["m03_2023/"] * 8
            + ["m04_2023/"] * 3
            + ["", "m13_2023/", "m01_0000/", "old/m03_2023/"]
        )
        paths.add(
            f"{media_dir}/{month_dir}{_random_file_name(choice, media_dir, choice(AD_IDS))}"
        )
    return [
        (
            path,
            START_TIME
            + dt.timedelta(seconds=choice(OFFSETS), microseconds=choice([0, 999_999])),
            choice(CONTENTS.get(path.split("/")[0], VIDEOS) * 4 + CORRUPT_CONTENTS),
        )
        for path in sorted(paths)
    ]


def _random_message(choice) -> str | None:
    no_media = f"Ad {choice(AD_IDS[::3])} did not have any media"
    near_misses = [
        None,
        "",
        no_media.lower(),
        no_media + " ",
        no_media + "\n",
        THROTTLE_MESSAGE[:40],
    ]
    return choice([no_media] * 12 + [THROTTLE_MESSAGE] * 3 + near_misses)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each input table as three Parquet files, adding duplicate rows to all but stored_files."""
    rng = random.Random(seed)
    choice = rng.choice
    catalog_dates = [
        None,
        *(
            START_TIME.date() + dt.timedelta(days=offset)
            for offset in (-120, -40, -3, 0, 2, 30)
        ),
    ]
    queue_dates = ["2023-07-27"] * 4 + [
        "2023-07-01",
        "2023-08-01",
        "2023-09-09",
        None,
        "",
        "2023-07-27 10:00:00",
    ]
    inventory = [_random_inventory_row(choice) for _ in range(260)]
    tables = {
        "ad_catalog": [
            (choice(PAGE_IDS), choice([None, *AD_IDS[5:]]), choice(catalog_dates))
            for _ in range(150)
        ],
        "ad_queue": [
            (choice(PAGE_IDS), choice([None, None, *AD_IDS]), choice(queue_dates))
            for _ in range(150)
        ],
        "media_inventory": inventory,
        "collect_log": [(choice(TIMES), _random_message(choice)) for _ in range(70)],
        "page_snapshots": _random_snapshots(choice),
        "media_blobs": _blobs(choice),
        "stored_files": _files(choice),
        "peer_media": [
            (
                choice(PAGE_IDS),
                choice(PAGE_IDS),
                "image",
                _random_inventory_row(choice)["checksum"],
            )
            for _ in range(40)
        ],
    }
    for table_name, rows in tables.items():
        if table_name != "stored_files":
            rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 10
        rng.shuffle(rows)
        for file_index in range(3):
            append_parquet_file(data_dir, table_name, rows[file_index::3])
