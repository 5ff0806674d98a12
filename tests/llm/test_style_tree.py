import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.dom import outline
from hirelake.llm.style_tree import extract_main_text, parse_pages, style_tree
from tests.llm.corpus import generate_words
from tests.support import make_df, collect_sorted


def pages(spark, *rows: tuple):
    records = (
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(rows)
    )
    return make_df(
        spark, records, "page_id long, url string, html string, text int, host int"
    )


def extract_unmarked_text(html: str) -> str:
    return " ".join(
        text
        for _, text, is_boilerplate in outline(html)["blocks"]
        if not is_boilerplate
    )


def make_unlabelled_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    ad_text = ["Buy our hats", "Buy our shoes"][page_id % 2]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><div>The Daily Example</div><div>{ad_text}</div></div>"
        f'<div id="p{page_id}">{body}</div><div>Served in {page_id} ms. All rights reserved.</div>'
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\tb </p><p>c<b>d</b>e<br>f", "a b cde f"),
        ("x &lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", "x <p> &amp; ééé 1 < 2"),
        ('<title>t</title><style>p{}</style><script>"</p>"</script><!-- c -->a', "a"),
        (
            "<p>a<script>b</script>c<span hidden>d</span><i style='display: none'>e</i>",
            "ac",
        ),
        (
            "<nav>n</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            "<div class='ad'>x</div><div class='read'>a</div><div id='cookieNotice'>x</div>",
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header>a<article>comment</article></article>x",
            "T a",
        ),
        (
            "<article>a</article><section id=comments><article>x</article></section>",
            "a",
        ),
        ("<form><div class='sidebar-left'><main>a</main></div>x</form>", "a"),
        ("<div class='has-sidebar tag-social'>a</div>", "a"),
        ("<ul><li><a>Home</a> |<li><a>News</a></ul><p>See <a>this</a>", "See this"),
        ("<ul><li class=ad>x<li>a</ul><p class=promo>x<p>b", "a b"),
        ("<span class=ad>x<span>y</span>z</span>a", "a"),
        ("<pre>a <span class=comment># b</span></pre>", "a # b"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<![x]>&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}", id="no character"
        ),
    ],
)
def test_extracts_text_using_only_markup_rules(html, text):
    assert extract_unmarked_text(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- & &# ; p li td a svg article = " /'.split()
        )
    )
)
def test_outline_handles_malformed_markup(parts):
    page = outline("".join(parts))
    assert {node for node, *_ in page["blocks"]} <= {node for node, *_ in page["nodes"]}


def test_entropy_removes_boilerplate_without_semantic_markup(spark, as_if_large):
    rng = random.Random(0)
    articles = [
        ["A line that every article has."]
        + [" ".join(generate_words(rng, 20)) for _ in range(rng.randint(1, 4))]
        for _ in range(12)
    ]
    articles += [articles[0]] * 30 + [[]]
    site_pages = [
        (
            f"https://{'WWW.' * (page_id % 2)}news.example/{page_id}",
            make_unlabelled_page(page_id, article),
        )
        for page_id, article in enumerate(articles)
    ]
    result = extract_main_text(pages(spark, *site_pages))
    assert collect_sorted(result, "page_id", "text") == list(
        enumerate(map(" ".join, articles))
    )


def test_importance_reflects_style_and_text_entropy(spark):
    bodies = ["<p>aa</p>", "<p>bb</p>", "<p>cc</p><p>dd</p>", "<p>ee</p><p>aa</p>"]
    site_pages = [
        ("http://a.example/", f"<h2>same</h2><section>{body}</section>")
        for body in bodies
    ]
    tree = style_tree(parse_pages(pages(spark, *site_pages)))
    importance = {
        label: scores
        for label, *scores in collect_sorted(tree, "label", "presentation", "content")
    }
    entropy = math.log(2) / math.log(4)
    assert importance["h2"] == pytest.approx([0, 0])
    assert importance["section"] == pytest.approx([entropy, 1 - entropy / 5])


def test_preserves_text_without_comparable_site_pages(spark):
    long_text = "word " * 200_000
    rows = [
        (None, "<p>same</p><div>a</div>"),
        ("nonsense", "<p>same</p><div>b</div>"),
        ("http://alone.example/", f"<p>same</p><div>{long_text}</div>"),
        *[("http://twice.example/", "<p>same</p>")] * 2,
        ("http://near.example/1", "<p>version 1</p>"),
        ("http://near.example/2", "<p>version 2</p>"),
        ("http://alone.example/", None),
        (None, ""),
    ]
    texts = [
        "same a",
        "same b",
        f"same {long_text.strip()}",
        "same",
        "same",
        "version 1",
        "version 2",
    ]
    result = extract_main_text(pages(spark, *rows))
    assert collect_sorted(result, "page_id", "text") == list(
        enumerate([*texts, "", ""])
    )
