"""Row-by-row reference implementations of queries that parse HTML or file headers and can't be expressed in SQL.

They use standard library parsers and share no code with the library under test.
"""

from __future__ import annotations

import hashlib
import io
import re
import wave
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cached_property
from html.parser import HTMLParser
from itertools import takewhile
from urllib.parse import urljoin

from tests.support.tables import read_table_rows
from tests.support.tokenizer import RAW_TEXT_TAGS

THROTTLE_MESSAGE = (
    "Got the message about being suspended for too many requests. Terminating..."
)


class PageParser(HTMLParser):
    """HTML parser that collects a page's start tags and their attributes."""

    CDATA_CONTENT_ELEMENTS = ("script", "plaintext", *RAW_TEXT_TAGS)

    def __init__(self, html: str | None, url: str):
        super().__init__()
        self.tags = []
        self.feed(html or "")
        self.base = url
        self.base = next(
            (href for href in self.addresses("base", "href") if href is not None), url
        )

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, {name: value or "" for name, value in reversed(attrs)}))

    def addresses(self, tag: str, attribute: str) -> list[str | None]:
        return [
            self._absolute(attributes.get(attribute))
            for name, attributes in self.tags
            if name == tag
        ]

    def _absolute(self, value: str | None) -> str | None:
        if value is None:
            return None
        value = value.strip(" \t\n\f\r")
        return (
            value
            if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", value)
            else urljoin(self.base, value)
        )


def read_image(content: bytes | None) -> dict | None:
    stream = io.BytesIO(content or b"")

    def read_uint(
        length: int, byteorder: str = "little", offset: int | None = None
    ) -> int:
        if offset is not None:
            stream.seek(offset)
        if len(raw := stream.read(length)) < length:
            raise EOFError
        return int.from_bytes(raw, byteorder)

    header = stream.read(16)
    try:
        if header[:2] == b"\xff\xd8":
            stream.seek(2)
            while read_uint(2, "big") not in (0xFFC0, 0xFFC2):
                stream.seek(read_uint(2, "big") - 2, io.SEEK_CUR)
            image_format, _, height, width = (
                "jpeg",
                read_uint(3),
                read_uint(2, "big"),
                read_uint(2, "big"),
            )
        elif header[:4] == b"\x89PNG":
            image_format, width, height = (
                "png",
                read_uint(4, "big"),
                read_uint(4, "big"),
            )
        elif header[:4] == b"GIF8":
            image_format, width, height = "gif", read_uint(2, offset=6), read_uint(2)
        elif header[8:] == b"WEBPVP8 ":
            image_format, width, height = (
                "webp",
                read_uint(2, offset=26) % 2**14,
                read_uint(2) % 2**14,
            )
        elif header[8:] == b"WEBPVP8L":
            image_format, (height, width) = "webp", (
                dim + 1 for dim in divmod(read_uint(4, offset=21) % 2**28, 2**14)
            )
        elif header[8:] == b"WEBPVP8X":
            image_format, width, height = (
                "webp",
                read_uint(3, offset=24) + 1,
                read_uint(3) + 1,
            )
        else:
            return None
    except EOFError:
        return None
    is_valid = 0 < width < 2**31 and 0 < height < 2**31
    return (
        {
            "format": image_format,
            "width": width,
            "height": height,
            "dims": f"{width}x{height}",
        }
        if is_valid
        else None
    )


def read_audio(content: bytes | None) -> dict | None:
    try:
        with wave.open(io.BytesIO(content or b"")) as reader:
            channels, sample_width, rate, declared_frames, *_ = reader.getparams()
            n_frames = len(reader.readframes(declared_frames)) // (
                channels * sample_width
            )
            return {
                "channels": channels,
                "sample_rate": rate,
                "n_frames": n_frames,
                "duration": n_frames / rate,
            }
    except (wave.Error, EOFError, RuntimeError, ZeroDivisionError):
        return None


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _str_or_none(value) -> str | None:
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return None if value is None else str(value)


def _select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _ids(visit: dict) -> dict:
    return _select_fields(visit, "run_id", "seq", "ad_id")


class BruteForce:
    """Reference implementation in which each public method returns the expected rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._blobs = {
            (row["url"], row["type"]): row["content"]
            for row in self._table("media_blobs")
        }

    def _table(self, name: str) -> list[dict]:
        return read_table_rows(self._data_dir, name)

    @cached_property
    def _visits(self) -> list[dict]:
        visits_by_key = {
            (row["run_id"], row["seq"]): row for row in self._table("page_snapshots")
        }
        throttled_runs = set()
        for (run_id, _), visit in sorted(visits_by_key.items()):
            page = PageParser(visit["html"], visit["url"])
            visit["links"] = page.addresses("a", "href")
            visit["kept"] = list(
                takewhile(lambda link: link is not None, visit["links"])
            )
            visit["all_urls"] = "".join(f"{link} " for link in visit["kept"])
            visit["videos"], visit["images"] = page.addresses(
                "video", "src"
            ), page.addresses("img", "src")
            visit["wanted"] = [("video", 1, url) for url in visit["videos"][:1]]
            visit["wanted"] += [
                ("image", ordinal, url)
                for ordinal, url in enumerate(visit["images"], 1)
            ]
            visit["second"] = visit["fetch_time"].replace(microsecond=0)
            visit["processed"], visit["files"], visit["message"] = False, [], None
            if run_id in throttled_runs or visit["html"] is None:
                continue
            if "too many requests" in visit["html"]:
                throttled_runs.add(run_id)
                visit["message"] = THROTTLE_MESSAGE
                continue
            visit["processed"], visit["files"] = True, self._files_of(visit)
            if not visit["files"]:
                visit["message"] = f"Ad {visit['ad_id']} did not have any media"
        return list(visits_by_key.values())

    def _wanted(self) -> list[tuple]:
        return [
            (visit, *media_ref)
            for visit in self._visits
            if visit["processed"]
            for media_ref in visit["wanted"]
        ]

    def _fault(self, media_type: str, url: str | None) -> str | None:
        if url is None:
            return "no_src"
        if not self._blobs.get((url, media_type)):
            return "not_downloaded"
        if media_type == "video":
            return None if read_audio(self._blobs.get((url, "audio"))) else "no_audio"
        return None if read_image(self._blobs[url, "image"]) else "unreadable"

    def _reason(self, visit: dict, media_type: str, url: str | None) -> str | None:
        is_incomplete = media_type == "image" and any(
            self._fault("image", image_url) for image_url in visit["images"]
        )
        return self._fault(media_type, url) or (
            "set_incomplete" if is_incomplete else None
        )

    def _files_of(self, visit: dict) -> list[dict]:
        files = []
        for media_type, ordinal, url in visit["wanted"]:
            if self._reason(visit, media_type, url):
                continue
            if media_type == "video":
                duration = read_audio(self._blobs[url, "audio"])["duration"]
                files += [
                    (".mp4", "video", url, duration, ""),
                    (".wav", "audio", url, duration, ""),
                ]
            else:
                files.append(
                    (
                        f"_{ordinal}.jpg",
                        "image",
                        url,
                        0.0,
                        read_image(self._blobs[url, "image"])["dims"],
                    )
                )
        return [
            _select_fields(visit, "run_id", "seq")
            | dict(file_name=f"x_{visit['ad_id']}{suffix}", type=media_type, url=url)
            | dict(size=len(self._blobs[url, media_type]), duration=duration, dims=dims)
            | dict(
                text_content1="",
                text_content2="",
                **_select_fields(visit, "page_id", "ad_id", "all_urls"),
            )
            | dict(
                import_time=visit["second"],
                checksum=_sha256(self._blobs[url, media_type]),
            )
            for suffix, media_type, url, duration, dims in files
        ]

    def _done(self) -> set[str]:
        return {visit["ad_id"] for visit in self._visits if visit["processed"]}

    def _acknowledged_queue(self) -> list[dict]:
        processed_ids = self._done()
        return [
            row for row in self._table("ad_queue") if row["ad_id"] not in processed_ids
        ]

    def _download(self, media_type: str, url: str | None) -> dict:
        content = self._blobs.get((url, media_type)) or None
        audio_content = (
            self._blobs.get((url, "audio")) or None if media_type == "video" else None
        )
        image = read_image(content) if media_type == "image" else None
        return {
            "size": content and len(content),
            "checksum": content and _sha256(content),
            "dims": image and image["dims"],
            "audio_size": audio_content and len(audio_content),
            "audio_checksum": audio_content and _sha256(audio_content),
            "duration": (read_audio(audio_content) or {}).get("duration"),
        }

    def extract_links(self) -> list[dict]:
        return [
            _ids(visit) | dict(ordinal=ordinal, href=href)
            for visit in self._visits
            for ordinal, href in enumerate(visit["links"], 1)
        ]

    def join_links(self) -> list[dict]:
        return [
            _ids(visit)
            | dict(all_urls=visit["all_urls"], n_kept=len(visit["kept"]))
            | dict(
                n_lost=sum(
                    link is not None for link in visit["links"][len(visit["kept"]) :]
                )
            )
            for visit in self._visits
            if visit["html"] is not None
        ]

    def extract_first_video(self) -> list[dict]:
        return [
            _ids(visit)
            | dict(video_url=visit["videos"][0], n_videos=len(visit["videos"]))
            for visit in self._visits
            if visit["videos"]
        ]

    def extract_images(self) -> list[dict]:
        return [
            _ids(visit)
            | dict(
                ordinal=ordinal,
                image_url=url,
                file_name=f"x_{visit['ad_id']}_{ordinal}.jpg",
            )
            for visit in self._visits
            for ordinal, url in enumerate(visit["images"], 1)
        ]

    def image_dimensions(self) -> list[dict]:
        null_metadata = dict.fromkeys(("format", "width", "height", "dims"))
        images = {
            url: content
            for (url, media_type), content in self._blobs.items()
            if media_type == "image"
        }
        return [
            {"url": url} | (read_image(content) or null_metadata)
            for url, content in images.items()
        ]

    def audio_duration(self) -> list[dict]:
        null_metadata = dict.fromkeys(
            ("channels", "sample_rate", "n_frames", "duration")
        )
        tracks = {
            url: content
            for (url, media_type), content in self._blobs.items()
            if media_type == "audio"
        }
        return [
            {"url": url} | (read_audio(content) or null_metadata)
            for url, content in tracks.items()
        ]

    def pair_video_audio(self) -> list[dict]:
        urls = {url for url, _ in self._blobs if not self._fault("video", url)}
        columns = ("size", "checksum", "audio_size", "audio_checksum", "duration")
        return [
            {"url": url} | _select_fields(self._download("video", url), *columns)
            for url in urls
        ]

    def attach_blobs(self) -> list[dict]:
        return [
            dict(
                url=url,
                type=media_type,
                **_ids(visit),
                ordinal=ordinal,
                **self._download(media_type, url),
            )
            | dict(reason=self._fault(media_type, url))
            for visit, media_type, ordinal, url in self._wanted()
        ]

    def complete_image_sets(self) -> list[dict]:
        return [
            _ids(visit)
            | dict(ordinal=ordinal, url=url, dims=self._download("image", url)["dims"])
            for visit, media_type, ordinal, url in self._wanted()
            if media_type == "image" and not self._reason(visit, media_type, url)
        ]

    def dropped_media(self) -> list[dict]:
        return [
            _ids(visit) | dict(type=media_type, ordinal=ordinal, url=url, reason=reason)
            for visit, media_type, ordinal, url in self._wanted()
            if (reason := self._reason(visit, media_type, url))
        ]

    def plan_downloads(self) -> list[dict]:
        ad_ids_by_media = defaultdict(list)
        for visit, media_type, _, url in self._wanted():
            if url and url.lower().startswith(("http://", "https://")):
                ad_ids_by_media[url, media_type].append(visit["ad_id"])
        states = {
            (row["url"], row["type"]): "in_inventory"
            for row in self._table("media_inventory")
        }
        states |= {key: "downloaded" for key, content in self._blobs.items() if content}
        return [
            dict(type=media_type, url=url, n_refs=len(ad_ids), n_ads=len(set(ad_ids)))
            | dict(state=states.get((url, media_type), "to_download"))
            for (url, media_type), ad_ids in ad_ids_by_media.items()
        ]

    def ingest_media(self) -> list[dict]:
        return [file for visit in self._visits for file in visit["files"]]

    union_media = ingest_media

    def video_audio_rows(self) -> list[dict]:
        return [row for row in self.ingest_media() if row["type"] != "image"]

    def image_rows(self) -> list[dict]:
        return [row for row in self.ingest_media() if row["type"] == "image"]

    def ingest_messages(self) -> list[dict]:
        return [
            _select_fields(visit, "run_id", "seq")
            | dict(msg_time=visit["second"], message=visit["message"])
            for visit in self._visits
            if visit["message"]
        ]

    def no_media_messages(self) -> list[dict]:
        return [
            row for row in self.ingest_messages() if row["message"] != THROTTLE_MESSAGE
        ]

    def append_media_as_text(self) -> list[dict]:
        new_rows = [
            {name: _str_or_none(row[name]) for name in list(row)[2:]}
            for row in self.ingest_media()
        ]
        return self._table("media_inventory") + new_rows

    def store_assets(self) -> list[dict]:
        assets_by_path = {}
        for visit in sorted(
            self._visits, key=lambda row: (row["fetch_time"], row["run_id"], row["seq"])
        ):
            month = f"m{visit['run_date']:%m_%Y}"
            for file in visit["files"]:
                path = f"{file['type']}/{month}/{file['file_name']}"
                metadata = _select_fields(
                    file, "file_name", "run_id", "seq", "size", "checksum"
                )
                assets_by_path.setdefault(
                    path, dict(path=path, type=file["type"], month=month, **metadata)
                )
        return list(assets_by_path.values())

    def export_media_tree(self) -> list[dict]:
        files = [
            file
            for file in self.store_assets()
            if re.fullmatch(b"[^/\0]{1,255}", file["file_name"].encode())
        ]
        stored_checksums = defaultdict(set)
        recorded_checksums = defaultdict(list)
        for file in files:
            stored_checksums[file["file_name"]].add(file["checksum"])
        for row in self.ingest_media():
            recorded_checksums[row["file_name"]].append(row["checksum"])
        return [
            _select_fields(
                file, "path", "type", "month", "file_name", "size", "checksum"
            )
            | dict(n_rows=len(recorded_checksums[file["file_name"]]))
            | dict(
                status=(
                    "ok"
                    if stored_checksums[file["file_name"]].issuperset(
                        recorded_checksums[file["file_name"]]
                    )
                    else "mismatch"
                )
            )
            for file in files
        ]

    def resume_ingest(self) -> list[dict]:
        return self._rows_per_ad({visit["ad_id"] for visit in self._visits})

    def ingest_side_by_side(self) -> list[dict]:
        run_ids = sorted({visit["run_id"] for visit in self._visits})
        added_counts = Counter(
            (row["ad_id"], run_ids.index(row["run_id"]) % 2)
            for row in self.ingest_media()
        )
        return [
            dict(
                ad_id=row["ad_id"],
                n_added_1=added_counts[row["ad_id"], 0],
                n_added_2=added_counts[row["ad_id"], 1],
            )
            | row
            for row in self._rows_per_ad(
                {row["ad_id"] for row in self._visits + self._table("ad_queue")}
                - {None}
            )
        ]

    def _rows_per_ad(self, ad_ids: set[str]) -> list[dict]:
        media_counts = Counter(
            row["ad_id"] for row in self._table("media_inventory") + self.ingest_media()
        )
        message_counts = Counter(
            row["message"]
            for row in self._table("collect_log") + self.ingest_messages()
        )
        queued_counts = Counter(row["ad_id"] for row in self._acknowledged_queue())
        return [
            dict(
                ad_id=ad_id,
                n_media=media_counts[ad_id],
                n_messages=message_counts[f"Ad {ad_id} did not have any media"],
            )
            | dict(n_queued=queued_counts[ad_id])
            for ad_id in ad_ids
        ]

    ingest_in_database = resume_ingest

    def daily_cycle(self) -> list[dict]:
        inventory = self._table("media_inventory") + self.ingest_media()
        collected_ids = {
            row["ad_id"] for row in inventory if row["import_time"] is not None
        } - {None}
        rows = [tuple(row.values()) for row in self._acknowledged_queue()]
        rows += [
            (row["page_id"], row["id"], "2023-08-02")
            for row in self._table("ad_catalog")
        ]

        def nulls_first_key(text: str | None) -> tuple:
            return () if text is None else (text,)

        rows.sort(key=lambda row: nulls_first_key(row[2]))
        latest_dates = {
            (page_id, ad_id): date
            for page_id, ad_id, date in rows
            if ad_id not in collected_ids
        }
        entries = sorted(
            latest_dates,
            key=lambda entry: (nulls_first_key(entry[1]), nulls_first_key(entry[0])),
        )
        entries.sort(
            key=lambda entry: nulls_first_key(latest_dates[entry]), reverse=True
        )
        processed_ids = self._done()
        return [
            dict(page_id=page_id, ad_id=ad_id, date=latest_dates[page_id, ad_id])
            | dict(
                seq=index + 1, batch=index // 20_000, requeued=ad_id in processed_ids
            )
            for index, (page_id, ad_id) in enumerate(entries)
        ]

    def catch_up_days(self) -> list[dict]:
        sorted_visits = sorted(
            self._visits, key=lambda visit: visit["run_date"], reverse=True
        )
        run_start_dates = {
            visit["run_id"]: visit["run_date"] for visit in sorted_visits
        }
        queue = [(row["page_id"], row["ad_id"]) for row in self._table("ad_queue")]
        inventory, seen_paths, report = self._table("media_inventory"), set(), []
        for day in sorted(set(run_start_dates.values())):
            visits = [
                visit
                for visit in self._visits
                if run_start_dates[visit["run_id"]] == day
            ]
            processed_ids = [visit["ad_id"] for visit in visits if visit["processed"]]
            files = [
                (f"{visit['run_date']:%m_%Y}", file)
                for visit in visits
                for file in visit["files"]
            ]
            new_paths = {
                (month, file["file_name"]) for month, file in files
            } - seen_paths
            seen_paths |= new_paths
            inventory += [file for _, file in files]

            acknowledged_ids, n_queued_before = set(processed_ids), len(queue)
            pending = [entry for entry in queue if entry[1] not in acknowledged_ids]
            listed_ads = [
                row
                for row in self._table("ad_catalog")
                if (row["listed_on"] or day) <= day
            ]
            collected_ids = {
                row["ad_id"] for row in inventory if row["import_time"] is not None
            } - {None}
            entries = {*pending, *((row["page_id"], row["id"]) for row in listed_ads)}
            queue = [entry for entry in entries if entry[1] not in collected_ids]
            report.append(
                dict(day=day, n_processed=len(processed_ids), n_new_media=len(files))
                | dict(
                    n_new_messages=sum(bool(visit["message"]) for visit in visits),
                    n_new_files=len(new_paths),
                )
                | dict(
                    n_acknowledged=n_queued_before - len(pending),
                    n_inventory=len(inventory),
                    n_queued=len(queue),
                )
                | dict(n_requeued=len(acknowledged_ids & {ad_id for _, ad_id in queue}))
            )
        return report

    def stream_ingest(self) -> list[dict]:
        queued_counts = Counter(row["ad_id"] for row in self._acknowledged_queue())
        return [
            _ids(visit)
            | dict(
                n_media=len(visit["files"]),
                n_bytes=sum(file["size"] for file in visit["files"]),
            )
            | dict(message=visit["message"], n_queued=queued_counts[visit["ad_id"]])
            for visit in self._visits
        ]

    def stream_match_downloads(self) -> list[dict]:
        return [
            _ids(visit)
            | dict(
                type=media_type,
                ordinal=ordinal,
                url=url,
                size=len(content),
                checksum=_sha256(content),
            )
            for visit in self._visits
            for media_type, ordinal, url in visit["wanted"]
            if (content := self._blobs.get((url, media_type)))
        ]

    def verify_measurements(self) -> list[dict]:
        files = self._table("stored_files")
        contents = {
            (file["path"].split("/")[0], _sha256(file["content"])): file["content"]
            for file in files
        }
        findings = set()
        for row in self._table("media_inventory"):
            media_type = row["type"]
            checksum = (row["checksum"] or "").lower()
            if media_type not in ("video", "audio", "image") or not (
                content := contents.get((media_type, checksum))
            ):
                continue
            mismatches = {}
            if not re.fullmatch(f"0*{len(content)}", row["size"] or ""):
                mismatches["size"] = len(content)
            if (
                media_type == "image"
                and (image := read_image(content))
                and image["dims"] != row["dims"]
            ):
                mismatches["dims"] = image["dims"]
            if media_type == "audio" and (audio := read_audio(content)):
                is_number = re.fullmatch(r"[0-9]+(\.[0-9]+)?", row["duration"] or "")
                if (
                    not is_number
                    or abs(float(row["duration"]) - audio["duration"]) >= 0.001
                ):
                    mismatches["duration"] = audio["duration"]
            for name, value in mismatches.items():
                findings.add(
                    (
                        media_type,
                        row["file_name"],
                        checksum,
                        name,
                        row[name],
                        _str_or_none(value),
                    )
                )
        columns = ("type", "file_name", "checksum", "measure", "recorded", "measured")
        return [dict(zip(columns, finding)) for finding in findings]

    def recover_unrecorded_files(self) -> list[dict]:
        inventory_keys = {
            (row["type"], row["file_name"]) for row in self._table("media_inventory")
        }
        files = self._table("stored_files")
        contents = {file["path"]: file["content"] for file in files}
        suffix_patterns = {
            "image": r"_[0-9]+\.jpg",
            "audio": r"\.wav",
            "video": r"\.mp4",
        }
        recovered = []
        for path, modified_at, content in (file.values() for file in files):
            media_type = path.split("/")[0]
            name = path.split("/")[-1]
            name_match = media_type in suffix_patterns and re.fullmatch(
                f"x_([0-9]+){suffix_patterns[media_type]}", name
            )
            if not name_match or not content or (media_type, name) in inventory_keys:
                continue
            audio_content = contents.get(f"audio{path[5:-4]}.wav")
            if header := (
                read_image(content)
                if media_type == "image"
                else read_audio(audio_content)
            ):
                recovered.append(
                    dict(
                        path=path,
                        type=media_type,
                        file_name=name,
                        ad_id=name_match[1],
                        size=len(content),
                    )
                    | dict(
                        duration=header.get("duration", 0.0),
                        dims=header.get("dims", ""),
                    )
                    | dict(
                        checksum=_sha256(content),
                        import_time=modified_at.replace(microsecond=0),
                    )
                )
        return recovered
