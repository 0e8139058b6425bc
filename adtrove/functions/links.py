"""URL helpers: build ad page URLs, serialize link lists, unwrap redirects and extract hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrove.functions.text import as_column, ascii_lower, empty_to_null

RENDER_URL = "https://social.example/ads/render"
REDIRECT_PREFIX = "https://out.social.example/away?u="

_HTTP_SCHEME_PATTERN = r"(?i)\Ahttps?://"
_REPLACEMENT_CHARACTER = "\ufffd"


def render_url(ad_id: Column | str, address: str = RENDER_URL) -> Column:
    """Build the URL of an ad's page. The fetcher adds its own access token; tokens are never stored in tables."""
    return F.concat(F.lit(f"{address}?id="), ad_id)


def links_before_missing_href(hrefs: Column | str) -> Column:
    """Return the links before the first anchor with no href. The inventory records only these links."""
    first_null_pos = F.array_position(
        F.transform(hrefs, lambda href: href.isNull()), True
    )
    return F.when(
        first_null_pos > 0, F.slice(hrefs, 1, first_null_pos.cast("int") - 1)
    ).otherwise(as_column(hrefs))


def pack_links(links: Column | str) -> Column:
    """Serialize an array of links to an `all_urls` string, with a space after each link."""
    return F.array_join(F.array_append(links, ""), " ")


def unpack_links(all_urls: Column | str) -> Column:
    """Split an `all_urls` string into an array of links, preserving order and duplicates."""
    return F.array_remove(F.split(all_urls, " "), "")


def is_web_url(url: Column | str) -> Column:
    """Check whether `url` is an HTTP or HTTPS URL."""
    return as_column(url).rlike(_HTTP_SCHEME_PATTERN)


def percent_decode(text: Column) -> Column:
    """Percent-decode `text` as UTF-8, preserving plus signs. Return null if an escape is malformed."""
    escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(escaped)
    # The decoder emits U+FFFD for invalid UTF-8. Mask any U+FFFD already in the input to detect those errors.
    masked = F.try_url_decode(
        F.regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    )
    is_invalid_utf8 = decoded.contains(_REPLACEMENT_CHARACTER) & masked.contains(
        _REPLACEMENT_CHARACTER
    )
    return F.when(~(text.rlike("%(?![0-9A-Fa-f]{2})") | is_invalid_utf8), decoded)


def unwrap_redirect(
    link: Column | str, redirect_prefix: str = REDIRECT_PREFIX
) -> Column:
    """Return the target URL of a platform redirect, or the link unchanged if it is not a redirect."""
    link = as_column(link)
    encoded_target = F.substring_index(
        F.substr(link, F.lit(len(redirect_prefix) + 1)), "&", 1
    )
    return F.when(
        link.startswith(redirect_prefix), percent_decode(encoded_target)
    ).otherwise(link)


def extract_host(url: Column | str) -> Column:
    """Extract the host of an HTTP or HTTPS URL, without user info or port. Return null for other values.

    Spark's `parse_url` rejects many URLs that browsers accept, such as those with non-ASCII hosts.
    """
    host_and_port = F.regexp_extract(
        url, _HTTP_SCHEME_PATTERN + r"(?:[^/?#]*@)?([^/?#]*)", 1
    )
    return empty_to_null(ascii_lower(F.regexp_replace(host_and_port, r":[0-9]+\z", "")))
