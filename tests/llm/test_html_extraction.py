"""Tests for HTML text extraction, using synthetic pages, some with deliberately malformed markup."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm import queries, wrappers
from flowsift.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from flowsift.llm.wrappers import WrapperNode, parse_page_expression
from tests.building import read_rows
from tests.llm.texts import sort_rows, pages, random_text, collect_sorted_tuples, words

TAG_SOUPS = st.lists(
    st.sampled_from("<p> </p> <div> </div> <ul> <li> <h2> <b> <br> x x x".split())
)


def article(seed):
    return [
        random_text((seed, "title"), 4),
        *(random_text((seed, n), 40) for n in range(1 + seed % 4)),
    ]


def make_non_semantic_page(seed):
    """Build a page whose markup does not distinguish template boilerplate from content."""
    title, *paragraphs = article(seed)
    return (
        "<div>The Daily Invention</div>"
        f"<div><ul><li><a href=/{seed}>{random_text(seed, 2)}</a><li><a href=/>Home</a></ul></div>"
        f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Thank you for reading, and do come back.</div>"
        f"<div><h4>Weather</h4>{random_text((seed, 'weather'), 3)}</div>"
    )


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = parse_page_expression(
        "<h1>a</h1><ul><li>b</ul><dl><dt>c<dd>d<dt>e<dd>f</dl>"
    )
    wrapper.absorb(
        parse_page_expression(
            "<h1>g</h1><p>h<ul><li>i<li>j</ul><dl><dt>k<dd>l<dt>m<dd>n</dl>"
        )
    )
    expected = "<h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul><dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    assert str(wrapper) == expected
    assert WrapperNode.from_json(wrapper.to_json()) == wrapper


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple, 1 < 2 &#x41;&eacute;", "plain & simple, 1 < 2 Aé"),
        ("<P title='a>b'>one\n <b>bold</B>ly<br>two<p>three", "one boldly two\nthree"),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>c --><p>kept<script>cut",
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>a</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            "<div class='has-sidebar'><p>kept</div><div class='cookie-bar'>c</div><div id=comments><p>longer",
            "kept",
        ),
        (
            "<p>a <span class=ad>buy <span>it</span> now</span>b <button>go</button><i hidden>x</i>c",
            "a b c",
        ),
        (
            "<p>outside<article><header><h1>t</h1></header><p>b<div class=ad>x</div><h2>s</h2><p>c",
            "t\nb\ns\nc",
        ),
        ("<form><div>m</div><main><h1>t</h1><p>body</main></form>", "t\nbody"),
        (
            "<div class=left-sidebar-layout><div class=sidebar>s</div><article><h1>t</h1><p>body",
            "t\nbody",
        ),
        ("</p></div><table><tr><td>a<td>b<tr><td>c</table><p unclosed='", "a\nb\nc"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("depth", [1, 46, 47, 48, 5000])
def test_handles_boilerplate_and_end_tags_at_any_depth(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    assert (
        extract_page_text(
            f"{open_tags}<nav><p>menu</nav><p>kept<div class=ad><div>buy</div>now</div><p>too"
        )
        == "kept\ntoo"
    )
    assert (
        extract_page_text(
            f"<div id=comments>{open_tags}first{close_tags}second</div><p>kept"
        )
        == "kept"
    )
    assert (
        extract_page_text(
            f"{open_tags}<form><nav>menu</nav><main><h1>title</h1><p>body</main></form>"
        )
        == "title\nbody"
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.tuples(TAG_SOUPS, TAG_SOUPS))
def test_preserves_article_words_and_order_for_any_wrapper(soups):
    html_pages = [
        "<article>"
        + "".join(f" w{n} " if token == "x" else token for n, token in enumerate(soup))
        for soup in soups
    ]
    wrapper = parse_page_expression(html_pages[0])
    wrapper.absorb(parse_page_expression(html_pages[1]))
    for page in html_pages:
        assert extract_page_text(page, wrapper).split() == re.findall(r"w\d+", page)


def test_pruning_limits_wrapper_size_without_losing_text():
    names = words("classes", 3000)
    page = "<article>" + "".join(f"<p class=x{name}>{name}" for name in names)
    wrapper = parse_page_expression(page)
    wrapper.prune()
    assert len(wrapper.walk()) == wrappers.MAX_PARTS
    assert extract_page_text(page, wrapper).split() == names


def test_infers_host_template_without_treating_duplicate_pages_as_boilerplate(
    spark, without_broadcasts
):
    site_rows = [
        (n, f"HTTPS://user@News.Example:{n}/{n}", make_non_semantic_page(n))
        for n in range(12)
    ]
    duplicate_rows = [
        (n, "http://mirror.example/", "<h1>{}</h1><p>{}".format(*article(0)))
        for n in range(20, 32)
    ]
    pages_df = pages(spark, site_rows + duplicate_rows)
    expected = [
        (n, "\n".join(article(n if n < 20 else 0)))
        for n, _, _ in site_rows + duplicate_rows
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text"
    ) == sort_rows(expected)
    assert "Thank you" in extract_page_text(make_non_semantic_page(0))
    page_counts = {
        host: WrapperNode.from_json(wrapper_json).pages
        for host, wrapper_json in infer_wrappers(pages_df).collect()
    }
    assert page_counts == {"news.example": 12, "mirror.example": 12}


@pytest.mark.parametrize(
    "layout",
    [
        "<article><p>{story}<p>{notice}</article>",
        "<div class=a><p>{story}</div><div class=b><p>{notice}</div>",
    ],
)
def test_removes_constant_notice_even_when_it_is_the_longest_text(spark, layout):
    stories = {n: random_text(("story", n), 20) for n in range(8)}
    notice = random_text("notice", 600)
    pages_df = pages(
        spark,
        [
            (n, "http://a/", layout.format(story=text, notice=notice))
            for n, text in stories.items()
        ],
    )
    assert collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text"
    ) == sort_rows(stories.items())
    assert len(infer_wrappers(pages_df).first().wrapper) < len(notice) / 4


def test_keeps_duplicated_long_article_when_metadata_and_comments_differ():
    story = random_text("long story", 300)
    duplicate_pages = [
        f"<p>{story}<div>Seen {n} times</div><div id=comments>{random_text(n, 400)}</div>"
        for n in range(8)
    ]
    wrapper = parse_page_expression(duplicate_pages[0])
    for page in duplicate_pages[1:]:
        wrapper.absorb(parse_page_expression(page))
    assert all(story in extract_page_text(page, wrapper) for page in duplicate_pages)


def test_returns_text_for_every_edge_case_row(spark):
    paragraphs = words("long", 30_000)
    rows = [
        (1, "http://a/", None, ""),
        (2, "http://a/", "", ""),
        (None, None, "<p>no address", "no address"),
        (4, "not a url", "<html></html>", ""),
        *[(5, "http://a/", "<p>twice", "twice")] * 2,
        (6, "http://a/", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    extracted = collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "url", "text"
    )
    assert extracted == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], text := extract_article_text(row["html"]), len(text))
        for row in read_rows(medium_dir, "pages")
    ]
    assert collect_sorted_tuples(
        queries.extract_page_texts(spark, medium_dir), "page_id", "text", "n_chars"
    ) == sort_rows(expected)
