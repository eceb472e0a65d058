"""Test main text extraction from synthetic pages using site templates and markup."""

import random
from collections import Counter

import pytest

from examlake.llm.markup import Page
from examlake.llm.templates import extract_main_text
from examlake.operators.summaries import create_inline_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    bag,
    generate_text,
    with_colliding_columns,
)


def make_pages(spark, rows):
    return with_colliding_columns(
        create_inline_table(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;&nbsp;\n <b>b</b>c&#233;<br>d<p> <p>e", "a & bcé d\ne"),
        ('<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a', "a"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<div>out</div><article><header><h1>H</h1></header>a<form>f</form>b</article>",
            "H\na\nb",
        ),
        (
            '<p class="lead">a<div class="ad-slot">x</div><div id="cookieNotice">y</div>',
            "a",
        ),
        (
            '<main><p>a</p><section id="comments"><article>c</article></section></main>',
            "a",
        ),
        (
            '<form><div class="with-sidebar"><article><h1>H</h1>a</article></div></form>',
            "H\na",
        ),
        (
            "<div>tag line</div><div><h1>H</h1><p>the longer story</p></div>",
            "H\nthe longer story",
        ),
        (
            '<ul><li><a href="/">Home</a><li>one<li>two <a href="/">link</a></ul>',
            "one\ntwo link",
        ),
        ('<p hidden>x<p style="display: none">y<p>a<noscript><p>z</noscript> b', "a b"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p><![odd]>d < e",
            "a\nb\nc\nd < e",
        ),
        pytest.param("<div><i>" * 20_000 + "deep", "deep", id="deep"),
        ("<div>a<br>b<br> <br>c</div>", "a b\nc"),
        pytest.param(f"a&#{'9' * 5000};&#xD800;", "a\ufffd\ufffd", id="bad references"),
        (
            '<div class="post"><h1>H</h1><p>a</div><div><p>a much longer remark</div>',
            "H\na",
        ),
        (
            '<div class="page has-sidebar"><p>a</p><div class="sidebar">x</div></div>',
            "a",
        ),
        ('<p>a <b title="never closed>b<p>c<!-- never <p> closed', "a b\nc"),
        pytest.param("cut" + "<a" * 50_000, "cut", id="endless tag"),
        ("", ""),
        (
            '<article class="post tag-social-media"><h2>T</h2><p>Story</p></article>',
            "T\nStory",
        ),
        (
            '<main><h1>T</h1><article class="post category-cookies"><p>Recipe',
            "T\nRecipe",
        ),
        (
            '<article class="sponsored"><p>a</p><section id="related-work">b</section>',
            "a\nb",
        ),
        (
            '<article>Stock <span class="share-price">12.5</span> up</article>',
            "Stock 12.5 up",
        ),
        (
            '<article><pre>x <span class="hljs-comment"># y</span><i class="comment">z',
            "x # yz",
        ),
        (
            '<article><p>a</p><ol class="commentlist"><li>First!</li></ol></article>',
            "a",
        ),
        (
            '<main><p>a</p><article id="comment-12">b</article><div class="share_buttons">c',
            "a",
        ),
    ],
)
def test_extracts_main_text_from_markup_alone(html, text):
    assert Page(html).main_text() == text


def test_subtree_hashes_use_structure_and_text_and_ignore_attributes():
    hashes = Page('<div id="a"><p>Read  more</p></div>').subtree_hashes()
    assert hashes == Page('<div id="b"> <p>Read\nmore</p></div>').subtree_hashes()
    assert not hashes & Page("<div><p>Read less</p></div>").subtree_hashes()


def test_unmarked_template_is_removed_only_from_host_that_repeats_it(
    spark, either_plan
):
    def make_html(n):
        quote = "<p>A quote</p>" * (n % 2)
        return f"<div><div>Offer {n % 3}</div></div><p>Story {n}</p>{quote}<p>Our small print</p>"

    url_prefixes = ("http://big.example/", "https://me@BIG.example:8080?")
    rows = [(n, f"{url_prefixes[n % 2]}{n}", make_html(n)) for n in range(12)]
    rows += [
        (n, url, make_html(0))
        for n, url in enumerate(["http://other.example", None, "junk"], 20)
    ]
    assert bag(extract_main_text(make_pages(spark, rows)), "page_id", "text") == bag(
        [
            *((n, f"Story {n}" + "\nA quote" * (n % 2)) for n in range(12)),
            *((n, "Offer 0\nStory 0\nOur small print") for n in (20, 21, 22)),
        ]
    )


def test_subtree_frequency_detects_boilerplate_without_semantic_markup(spark):
    rng, pages = random.Random(0), []
    for host, n_pages in (("a", 2), ("b", 12), ("c", 150)):
        for n in range(n_pages):
            boxes = [f"Box {int(rng.paretovariate(0.6))}" for _ in range(3)]
            paragraphs = [
                f"Story {n}",
                *rng.sample(["Quote", "Thanks", "Thanks"], 2),
                "Legal",
            ]
            pages.append(
                (host, [("div", box) for box in boxes] + [("p", p) for p in paragraphs])
            )
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_block = Counter(
        (host, *block) for host, blocks in pages for block in set(blocks)
    )

    def is_content(host, tag, text):
        count = pages_per_block[host, tag, text]
        return count < 2 or count / pages_per_host[host] < (0.8 if tag == "p" else 0.05)

    rows, expected = [], []
    for n, (host, blocks) in enumerate(pages):
        rows.append(
            (
                n,
                f"http://{host}/{n}",
                "".join(f"<{t}>{text}</{t}>" for t, text in blocks),
            )
        )
        expected.append(
            (n, "\n".join(text for tag, text in blocks if is_content(host, tag, text)))
        )
    assert bag(extract_main_text(make_pages(spark, rows)), "page_id", "text") == bag(
        expected
    )
    assert all(
        Page(row[2]).main_text() != text for row, (_, text) in zip(rows, expected)
    )


def test_duplicate_pages_are_not_templates_and_edge_cases_return_text(spark):
    long_text = generate_text("page", 60_000)
    url = "http://a.example"
    rows = [
        (1, url, f'<div class="ad">{n // 2}</div><div>Copied</div>') for n in range(8)
    ]
    rows += [
        (None, None, None),
        (2, url, None),
        (3, url, ""),
        (4, url, f"<p>{long_text}"),
    ]
    result = extract_main_text(make_pages(spark, rows))
    expected = [(1, "Copied")] * 8 + [(None, ""), (2, ""), (3, ""), (4, long_text)]
    assert bag(result, "page_id", "text") == bag(expected)
    assert_extra_columns_preserved(result, "text", "n_template_subtrees")


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []
