"""Tests for HTML tag parsing and URL resolution. The malformed markup here is synthetic."""

import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from adtrove.functions.markup import (
    extract_attribute_values,
    decode_attribute,
    resolve_url,
    extract_start_tags,
)
from adtrove.operators.pages import with_urls
from tests.support.brute_force import PageParser
from tests.support.tables import evaluate_column_function, create_input_df
from tests.support.tokenizer import RAW_TEXT_TAGS, extract_raw_hrefs

PAGE_URL = "https://h/d/p?q"


def extract_links_by_page(spark, pages):
    snapshots_df = create_input_df(
        spark, "page_snapshots", [{"url": PAGE_URL, "html": page} for page in pages]
    )
    return {row.html: row.links for row in with_urls(snapshots_df, "links").collect()}


def test_attribute_parsing_matches_browser_behaviour(spark):
    cases = {
        "<A HREF=x:1><a href='x:2'><a\nhref = \" x:3 \">": ["x:1", "x:2", "x:3"],
        '<a href="x:1" href="x:2"><a href href="x:3">': ["x:1", PAGE_URL],
        '<a data-href="x:0" hreflang=en title=" href=x:0 >" href="x:1">': ["x:1"],
        '<a/href=x:1><a title="t"href="x:2"><a href=x:3/>': ["x:1", "x:2", "x:3/"],
        "<a href=x:it's><a href=\"x:it's\"><a href='x:\"'>": [
            "x:it's",
            "x:it's",
            'x:"',
        ],
        "<a title=href=x:0><a =href=x:0><a title= href=x:0><a href=>": [
            None,
            None,
            None,
            PAGE_URL,
        ],
        "<a><abbr href=x:0></a href=x:0><a:b href=x:0>": [None],
    }
    assert extract_links_by_page(spark, cases) == cases


def test_ignores_unterminated_tags_comments_scripts_and_raw_text(spark):
    ignored_link = "<a href=x:0>"
    valid_link = "<a href=x:1>"
    single_link_pages = [
        f"<!-- {ignored_link} -- > {ignored_link} -->{valid_link}",
        f"<!-->{valid_link}",
        f"<!--->{valid_link}",
        f"<!-- {ignored_link} --!>{valid_link}",
        f"<SCRIPT a='</script>'>{ignored_link}</scripts>{ignored_link}</Script >{valid_link}",
        f"<script><!-- <script></script>{ignored_link} --></script>{valid_link}",
        f"<script><!-- {ignored_link}</script>{valid_link}",
        f"<style>{ignored_link}</script></style/>{valid_link}",
        f"<p title='{ignored_link}'>1 < 2 <<3 </>{valid_link}",
        f"<p title='<!--'><?x {ignored_link}<!x {ignored_link}</ {ignored_link}{valid_link}",
        *(
            valid_link + suffix
            for suffix in (
                "<a href=x:0",
                f'<a href="{ignored_link}',
                f"<p a='{ignored_link}",
                "<",
                "</",
            )
        ),
        *(
            valid_link + opening + ignored_link
            for opening in (
                "<!--",
                "<script>",
                "<style>",
                "<title>",
                "<plaintext></plaintext>",
            )
        ),
        *(
            f"<{tag.upper()} a=b>{ignored_link}<!--</{tag}s>{ignored_link}</{tag} ><{tag}s>{valid_link}"
            for tag in RAW_TEXT_TAGS
        ),
    ]
    assert extract_links_by_page(spark, single_link_pages) == dict.fromkeys(
        single_link_pages, ["x:1"]
    )


def test_first_base_href_applies_to_whole_page(spark):
    cases = {
        "<a href=a><base target=x><base href=' ../b/ '><base href=/c/><a href=''>": [
            "https://h/b/a",
            "https://h/b/",
        ],
        "<!-- <base href=/c/> --><a href=a>": ["https://h/d/a"],
        "<base href=x:1><a href=/a><a href=#f>": ["x:/a", "x:1#f"],
        "": [],
        None: [],
    }
    assert extract_links_by_page(spark, cases) == cases


def test_very_long_pages_are_fully_parsed(spark):
    num_repeats = 200_000
    pages = [
        "<p>text - more</p>" * num_repeats,
        "<p " + "a=b " * num_repeats + ">",
        "<script>" + "i<j--;" * num_repeats + "</script>",
        "<!--" + "<a>-" * num_repeats + "-->",
        "<p title='{0}'>{0}".format("a\U0001f600" * num_repeats),
    ]
    assert list(
        extract_links_by_page(
            spark, [page + "<a href=x:end>" for page in pages]
        ).values()
    ) == [["x:end"]] * len(pages)


def test_fuzzed_markup_matches_reference_html5_tokenizer(spark):
    fragments = """<a|<a |<A href|<a href=1>|<a href="2">| href|href=|=|"|'|>|>|>|<|/|</| | |\n|x|<p|</a|!""".split(
        "|"
    )
    fragments += "-|--|<!--|-->|--!>|<!|<?|<script|<script>|</script|</script>|<style>|</style>".split(
        "|"
    )
    fragments += "<title>|</title|<noscript|</noscript>|<plaintext".split("|")
    rng = random.Random(5)
    pages = [
        "".join(rng.choices(fragments, k=rng.randint(1, 22))) for _ in range(30_000)
    ]
    actual = evaluate_column_function(
        spark,
        lambda page: extract_attribute_values(
            extract_start_tags(page, ("a",)), "a", "href"
        ),
        pages,
    )
    assert [page for page in pages if actual[page] != extract_raw_hrefs(page)] == []


_attribute_values = st.sampled_from(
    ["http://i/j/k", "/a", "b/../c", "?q=1&amp;r=2", "#f", "//g/h", "é"]
)
_attribute_assignments = st.builds(
    str.format, st.sampled_from(["={}", '="{}"', " = ' {}>'"]), _attribute_values
)
_attributes = st.builds(
    str.__add__,
    st.sampled_from([" href", " HREF", " data-href", "\ntitle"]),
    _attribute_assignments,
)
_tags = st.builds(
    "<{}{}>".format,
    st.sampled_from(["a", "A", "base", "p"]),
    st.lists(_attributes).map("".join),
)
_wrappers = st.sampled_from(
    ["{}", "{}", "x < y{}</a>", "<!--{}-->", "<script>{}</script>", "<style>{}</style>"]
)
_pages = st.lists(st.builds(str.format, _wrappers, _tags)).map("".join)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(_pages, min_size=10))
def test_generated_pages_match_stdlib_parser(spark, pages):
    assert extract_links_by_page(spark, pages) == {
        page: PageParser(page, PAGE_URL).addresses("a", "href") for page in pages
    }


@pytest.mark.parametrize(
    ("raw", "value"),
    [
        ("a&amp;b&#38;c&#x26;d&AMP e", "a&b&c&d& e"),
        ("?a=1&copy=2&notify&copy;", "?a=1&copy=2&notify©"),
        ("&amp;amp; &unknown; &#; &", "&amp; &unknown; &#; &"),
        ("&#0;&#xD800;&#" + "9" * 5_000 + ";", "\ufffd" * 3),
        ("&#128;&#1;", "€\x01"),
        ("&#32;\ta\r\nb\xa0\n", "a\nb\xa0"),
    ],
    ids=range(6),
)
def test_decodes_html_entities(raw, value):
    assert decode_attribute(raw) == value


# From the examples of RFC 3986, section 5.4, and cases that other resolvers normalise away.
@pytest.mark.parametrize(
    ("value", "absolute"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("HTTP://A/../x", "HTTP://A/../x"),
        ("?#", "http://a/b/c/d;p?#"),
        ("g//h i", "http://a/b/c/g//h i"),
        ("//[broken/../x", "http://[broken/x"),
    ],
)
def test_resolves_relative_urls(value, absolute):
    assert resolve_url("http://a/b/c/d;p?q#f", value) == absolute
