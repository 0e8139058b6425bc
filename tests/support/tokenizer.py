"""A character-by-character reference implementation of the HTML5 tokenizer states that affect link extraction.

The standard library's parser deviates from HTML5 on malformed markup, so it can't be the test oracle for those cases.
"""

from __future__ import annotations

WHITESPACE = "\t\n\f\r "
RAW_TEXT_TAGS = (
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)


def _matches_tag_prefix(html: str, pos: int, prefix: str) -> bool:
    end = pos + len(prefix)
    return (
        html[pos:end].lower() == prefix
        and end < len(html)
        and html[end] in WHITESPACE + "/>"
    )


def _read_tag(html: str, start: int) -> tuple[str | None, list[list[str]], int]:
    """Return the name, attributes and end offset of the tag whose name begins at `start`. The name is None if unterminated."""
    name, attributes, state = "", [], "tag name"
    for pos, char in enumerate(html[start:], start):
        if state in ("'", '"'):
            if char == state:
                state = "between"
            else:
                attributes[-1][1] += char
        elif char == ">":
            return name.lower(), attributes, pos + 1
        elif char in WHITESPACE:
            state = {
                "name": "after name",
                "tag name": "between",
                "value": "between",
            }.get(state, state)
        elif state == "before value" and char in "'\"":
            state = char
        elif state in ("before value", "value"):
            attributes[-1][1] += char
            state = "value"
        elif char == "/":
            state = "between"
        elif state == "tag name":
            name += char
        elif char == "=" and state != "between":
            state = "before value"
        elif state == "name":
            attributes[-1][0] += char
        else:
            attributes.append([char, ""])
            state = "name"
    return None, [], len(html)


def _find_script_end(html: str, start: int) -> int:
    escape_depth = 0
    for pos in range(start, len(html)):
        if _matches_tag_prefix(html, pos, "</script"):
            if escape_depth < 2:
                return pos
            escape_depth = 1
        elif (escape_depth == 0 and html.startswith("<!--", pos)) or (
            escape_depth == 1 and _matches_tag_prefix(html, pos, "<script")
        ):
            escape_depth += 1
        elif html.startswith("-->", pos):
            escape_depth = 0
    return len(html)


def extract_raw_hrefs(html: str) -> list[str | None]:
    """Return the undecoded href of each anchor, or None for an anchor without one."""

    def find(substring: str, start: int) -> int:
        return (html + substring).index(substring, min(start, len(html)))

    hrefs, pos = [], 0
    while (pos := find("<", pos)) < len(html):
        if html[pos + 1 : pos + 2].isalpha():
            name, attributes, pos = _read_tag(html, pos + 1)
            if name == "a":
                hrefs.append(
                    next(
                        (value for key, value in attributes if key.lower() == "href"),
                        None,
                    )
                )
            elif name == "script":
                pos = _find_script_end(html, pos)
            elif name in RAW_TEXT_TAGS:
                pos = next(
                    (
                        end
                        for end in range(pos, len(html))
                        if _matches_tag_prefix(html, end, f"</{name}")
                    ),
                    len(html),
                )
            elif name == "plaintext":
                pos = len(html)
        elif html.startswith("</", pos) and html[pos + 2 : pos + 3].isalpha():
            pos = _read_tag(html, pos + 2)[2]
        elif html.startswith("<!--", pos):
            pos = min(find("-->", pos + 2), find("--!>", pos + 4))
        else:
            pos = (
                find(">", pos) if html.startswith(("<!", "<?", "</"), pos) else pos + 1
            )
    return hrefs
