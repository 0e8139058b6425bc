"""Extract HTML tags and their URLs from captured pages.

Pages are scanned in the JVM with regexes that match HTML5 token boundaries. Most extracted URLs are
absolute and need at most `&amp;` decoded. Only the rest are resolved in a Python UDF.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Every repeated group is possessive, so a page of any length is scanned in linear time and constant stack space.
_WHITESPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_TAG_NAME = rf"[a-z][^{_WHITESPACE}/>]*"
_EQUALS = rf"[{_WHITESPACE}]*=[{_WHITESPACE}]*"
_ATTRIBUTE = rf"""[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*(?:{_EQUALS}(?:"[^"]*"?|'[^']*'?|[^{_WHITESPACE}>]*))?"""
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]+|{_ATTRIBUTE})*+"


def _pattern_until(terminator: str, nested_pattern: str = "(?!)") -> str:
    """Build a regex that matches all text up to `terminator`, ignoring occurrences inside `nested_pattern`.

    `terminator` must start with `<` or `-`.
    """
    return rf"(?:[^<-]+|{nested_pattern}|(?!{terminator}).)*+"


_SCRIPT_END = rf"</script{_NAME_END}"
# Inside `<!-- -->`, a script may contain a nested script whose end tag doesn't close the outer one.
_DOUBLE_ESCAPED_SCRIPT = (
    rf"<script{_NAME_END}{_pattern_until(f'-->|{_SCRIPT_END}')}(?:{_SCRIPT_END})?"
)
_SCRIPT_COMMENT = (
    rf"<!(?=--){_pattern_until(f'-->|{_SCRIPT_END}', _DOUBLE_ESCAPED_SCRIPT)}"
)

# Elements whose content is treated as raw text up to the end tag, even if it looks like markup.
_RAW_TEXT_ELEMENTS = (
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)

# Constructs other than ordinary tags that can follow a `<`.
_COMMENT = rf"!--(?:-?>|{_pattern_until('--!?>')})"
_DECLARATION = r"(?:[!?]|/(?![a-z]))[^>]*"
_SCRIPT = rf"script{_ATTRIBUTES}>{_pattern_until(_SCRIPT_END, _SCRIPT_COMMENT)}"
_RAW_TEXT = "|".join(
    rf"{name}{_ATTRIBUTES}>{_pattern_until(f'</{name}{_NAME_END}')}"
    for name in _RAW_TEXT_ELEMENTS
)
_PLAINTEXT_ELEMENT = rf"plaintext{_ATTRIBUTES}>.*+"
_NON_TAG_TEXT = r"(?![a-z])"


def extract_start_tags(page: Column | str, tag_names: tuple[str, ...]) -> Column:
    """Extract the text of every complete start tag whose name is in `tag_names`, in document order.

    Markup inside comments, scripts, raw text elements and attribute values is ignored.
    """
    target_names = "|".join(tag_names)
    special_names = "|".join((*tag_names, "script", *_RAW_TEXT_ELEMENTS, "plaintext"))
    other_tag = (
        rf"(?:/|(?!(?:{special_names}){_NAME_END})){_TAG_NAME}(?:>|{_ATTRIBUTES})"
    )
    skipped = rf"[^<]+|<(?:{other_tag}|{_COMMENT}|{_DECLARATION}|{_SCRIPT}|{_RAW_TEXT}|{_PLAINTEXT_ELEMENT}|{_NON_TAG_TEXT})"
    pattern = rf"(?is)\G(?:{skipped})*+(<(?:{target_names}){_NAME_END}{_ATTRIBUTES}>)"
    return F.regexp_extract_all(page, F.lit(pattern), 1)


def extract_attribute_values(
    tags: Column | str, tag_name: str, attribute: str
) -> Column:
    """Extract the raw value of the first `attribute` of each `tag_name` tag in `tags`, or null where it is missing."""
    target_attribute = rf"{attribute}(?=[{_WHITESPACE}/>=])"
    preceding_attributes = (
        rf"(?:[{_WHITESPACE}/]+|(?!{target_attribute}){_ATTRIBUTE})*+"
    )
    value = rf"""["']?((?<=")[^"]*|(?<=')[^']*|[^{_WHITESPACE}>]*)"""
    pattern = F.lit(
        rf"(?i)\A<{tag_name}{preceding_attributes}{target_attribute}(?:{_EQUALS}{value})?"
    )
    matching_tags = F.filter(
        tags, lambda tag: tag.rlike(rf"(?i)\A<{tag_name}{_NAME_END}")
    )
    return F.transform(
        matching_tags, lambda tag: F.get(F.regexp_extract_all(tag, pattern, 1), 0)
    )


_ENTITY = re.compile(r"&(?:#0*([0-9]+);?|#[xX]0*([0-9A-Fa-f]+);?|([A-Za-z0-9]+[;=]?))")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
_SIMPLE_ABSOLUTE_URL = rf"\A{_SCHEME.pattern}(?:[^&\x00-\x20]+|&amp;)*+\z"
# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    rf"({_SCHEME.pattern})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def _decode_entity(match: re.Match) -> str:
    decimal, hexadecimal, name = match.groups()
    if name:
        # Unlike in text content, `&copy=1` in an attribute is a query parameter and must not be decoded.
        return html5.get(name, match.group())
    digits = decimal or hexadecimal
    if len(digits) > 8:
        return "\ufffd"
    code_point = int(digits, 10 if decimal else 16)
    return html.unescape(f"&#{code_point};") or chr(code_point)


def decode_attribute(raw: str) -> str:
    """Decode an attribute value as a browser would and strip surrounding whitespace."""
    value = raw.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "\ufffd")
    return _ENTITY.sub(_decode_entity, value).strip("\t\n\f\r ")


def _remove_dot_segments(path: str) -> str:
    root, segments = (
        ("/", path[1:].split("/")) if path.startswith("/") else ("", path.split("/"))
    )
    output_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments[-1] in (".", ".."):
        output_segments.append("")
    return root + "/".join(output_segments)


def resolve_url(base_url: str, url: str) -> str:
    """Resolve `url` against `base_url` per RFC 3986. Unlike `urljoin`, preserve empty queries and path segments."""
    if _SCHEME.match(url):
        return url
    scheme, base_authority, base_path, base_query, _ = _URL_PARTS.match(
        base_url
    ).groups("")
    _, authority, path, query, fragment = _URL_PARTS.match(url).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        base_dir = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        )
        path = base_dir + path
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _absolute(page_url: str, base_href: str | None, raw: str) -> str:
    base_url = (
        page_url
        if base_href is None
        else resolve_url(page_url, decode_attribute(base_href))
    )
    return resolve_url(base_url, decode_attribute(raw))


def _resolve_url_batch(
    page_url: pa.Array, base_href: pa.Array, values: pa.Array
) -> pa.Array:
    flattened = values.flatten()
    page_indices = pc.list_parent_indices(values).filter(flattened.is_valid())
    columns = (
        page_url.take(page_indices),
        base_href.take(page_indices),
        flattened.drop_null(),
    )
    resolved = pa.array(
        map(_absolute, *(column.to_pylist() for column in columns)), flattened.type
    )
    offsets = pc.subtract(values.offsets, values.offsets[0])
    return pa.ListArray.from_arrays(
        offsets, pc.replace_with_mask(flattened, flattened.is_valid(), resolved)
    )


def to_absolute_urls(
    page_url: Column | str, base_href: Column | str, values: Column | str
) -> Column:
    """Resolve a page's raw attribute values to absolute URLs, preserving the positions of nulls."""
    values = F.coalesce(values, F.array())
    unresolved = F.transform(
        values, lambda raw: F.when(~raw.rlike(_SIMPLE_ABSOLUTE_URL), raw)
    )
    # Create the UDF on each call, because a UDF stays bound to the session that first used it.
    resolved = F.arrow_udf(_resolve_url_batch, ArrayType(StringType()))(
        page_url, base_href, unresolved
    )
    return F.zip_with(
        resolved,
        values,
        lambda url, raw: F.coalesce(url, F.replace(raw, F.lit("&amp;"), F.lit("&"))),
    )
