"""Tests for main-text extraction on synthetic websites."""

import random

from lossbook.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.corpus import collect_by_id, prose
from tests.support import CLUSTER_LIKE_SETTINGS, make_df, collect_sorted, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text, 1 < 2": "just text, 1 < 2",
    "<h1>A &amp;amp; B&#33;</h1><p>x\n\ty<br>z &eacute;<p>un<b>bro</b>ken": (
        "A &amp; B!\n\nx y z é\n\nunbroken"
    ),
    '<title>t</title><script>a="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->yes': "yes",
    "<p title='a > b' data-x=it's>yes</p><script>never closed": "yes",
    "<header>no</header><article><header>Head</header>Body<aside>no</aside>More</article>": (
        "Head\n\nBody\n\nMore"
    ),
    "<nav><ul><li>no</nav></div>yes<form>no<button>no</button></form><footer>no": "yes",
    '<div class="ad-slot">no</div><div class="lead">yes</div><div id=cookie_bar>no</div>': "yes",
    '<article>yes</article><div id="comments"><article>a much longer no</article></div>': "yes",
    '<div class="with-sidebar"><main>yes</main><div class="sidebar">no</div></div>': "yes",
    "<form><div>a page inside one form</div></form>": "a page inside one form",
    "<table><tr><td>a<td>b</table><ul><li>c<li>d</ul>": "a\n\nb\n\nc\n\nd",
    f"<p>&#{'9' * 5_000};": "�",
    "<div>" * 3_000 + "deep" + "<p>more" * 20_000: "deep" + "\n\nmore" * 20_000,
}


def make_site_page(page_id, body):
    """Wrap the body in a template whose tags and class names give no boilerplate hints."""
    return (
        '<div class="a"><div class="b">Start · News · Shop</div></div>'
        f'<div class="c"><div class="d" id="entry-{page_id}">{body}'
        '<div class="e">Tell a friend. Print this page.</div></div></div>'
        f'<div class="f">Visited {page_id} times. Made with care.</div>'
    )


def test_extracts_main_text_from_single_page_sites(spark):
    rows = [
        (n, f"http://site{n}.test/", html) for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    result = collect_by_id(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)))
    assert [result[n]["text"] for n in range(len(rows))] == list(
        SINGLE_PAGE_CASES.values()
    )


def test_entropy_based_template_removal_is_scoped_per_site(spark):
    rng = random.Random(1)
    articles = [["Same heading", " ".join(prose(rng, 60).split())] for _ in range(13)]
    hosts = ["big"] * 12 + ["lone"]
    rows = [
        (
            n,
            f"http://{hosts[n]}.test/{n}",
            make_site_page(n, "<h1>{}</h1><p>{}</p>".format(*article)),
        )
        for n, article in enumerate(articles)
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result = collect_by_id(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)))
    assert [result[n]["text"] for n in range(12)] == [
        "\n\n".join(article) for article in articles[:12]
    ]
    assert result[12]["text"].startswith("Start · News · Shop")


def test_importance_scores_match_hand_computed_values(spark):
    bodies = [
        "<ul>Same. A.</ul>",
        "<ul>Same. B.</ul>",
        "<ol>Same.</ol>",
        "<ol>Same.</ol>",
    ]
    pages = make_df(
        spark,
        [(n, "http://a.test/", html) for n, html in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    tree = collect_sorted(
        build_site_style_tree(pages), "pages", "styles", "presentation", "content"
    )
    assert tree == [(2, 1, 0.0, 0.0), (2, 1, 0.0, 0.5), (4, 2, 0.5, None)]


def test_duplicate_pages_keep_their_text_and_extra_columns(spark):
    rows = [(None, None, "<div>Only words.</div>", 1, "mine", "mine")] * 5
    pages = make_df(spark, rows, f"{PAGES_SCHEMA}, text int, page string, noise string")
    result = collect_sorted(extract_main_text(pages), "text", "page", "noise")
    assert result == [("Only words.", "mine", "mine")] * 5
