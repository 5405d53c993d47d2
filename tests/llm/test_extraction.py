"""Test that main-text extraction returns complete articles without boilerplate, using synthetic sites."""

import html
import random
import re
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.extraction import extract_main_text
from tallyloom.llm.queries import page_articles
from tallyloom.llm.tree_matching import match
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
TERMS = generate_text("terms", 400)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='adBox'>{advert}</div></article><section id=comments>{comments}</section></main><footer>{terms}",
    "bare divs": "<div>{links}</div>{optional}<div><h1>{title}</h1>{body}<div>{slogan}</div></div>"
    "<div>{comments}</div><div><p>{terms}</div>",
    "opaque classes": "<form><div class='x1 with-sidebar'><div class=q7><p>{terms}</div><div class=k2><h1>{title}</h1>"
    "<div class=z9>{body}<div class=m4><h3>More</h3>{links}</div></div></div>"
    "<div class=w5>{comments}</div></div></form>",
    "headline apart": "<div class=c1><h1>Site</h1>{links}</div><div class=c2><h2>{title}</h2><div class=c3>{body}</div>"
    "<div class=c4>{comments}</div></div><div class=c5>{advert}</div>",
    "nested article": "<article><h1>{title}</h1><section>{body}</section><article>{comments}</article></article>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<p>Thanks for reading<td><p>{advert}<tr><td>{terms}",
    "article with a category": "<nav>{links}</nav><article class='post category-social'><h2>{title}</h2>{body}",
    "body with a property": "<article><h1>{title}</h1><div class='entry-content has-comments'>{body}</div></article>",
    "body named as furniture": "<article><h1>{title}</h1><div class='text widget'>{body}</div></article>",
    "named heading": "<article><h2 class=section-header>{title}</h2>{body}<p><span class=advert>{advert}</span>",
    "deep": "<div>" * 300
    + "<article><h1>{title}</h1>{body}<div class=ad>{advert}</div></article><div>{comments}",
}

# Article fragments that resemble boilerplate, as (markup, expected text) pairs.
CONTENT_FRAGMENTS = {
    "section": (
        "<section id=related-work><h2>Related work</h2><p>{own}</section>",
        "Related work\n{own}",
    ),
    "policy": ("<section id=social-policy><p>{own}</section>", "{own}"),
    "data table": (
        "<table><tr><th>Size<td>Large<tr><th>Stock<td>Yes</table>",
        "Size\nLarge\nStock\nYes",
    ),
    "sources": (
        "<h2>Sources</h2><ul><li><a href=/paper>{own}</a></ul>",
        "Sources\n{own}",
    ),
    "cited sites": (
        "<div><ul><li><a href=https://elsewhere.example/>{own}</a></ul></div>",
        "{own}",
    ),
    "many divs": (
        "<div>{own}</div>" * 30 + "<div class=k7>Buy our book {offer}</div>",
        "\n".join(["{own}"] * 30),
    ),
}


def make_synthetic_page(layout, page_id):
    blocks = [
        generate_text((page_id * 10 + i), 6 + 20 * i) for i in range(2 + page_id % 4)
    ]
    page = layout.format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="<ul>"
        + "".join(
            f"<li><a href=/>{generate_text(f'link {page_id} {i}', 5)}</a>"
            for i in range(6)
        )
        + "</ul>",
        advert=generate_text(f"advert {page_id}", 8),
        comments="".join(
            f"<div><div>Reader</div><p>{generate_text(f'{page_id} {i}', 15)}</div>"
            for i in range(page_id * 3)
        ),
        optional="<div>Closed for repairs on Monday</div>" * (page_id % 2),
        slogan=generate_text(f"slogan {page_id % 8}", 9),
        terms=TERMS,
    )
    return page, "\n".join(blocks)


def make_page_with_fragment(fragment_name, page_id):
    markup, text = (
        template.format(own=generate_text(f"own {page_id}", 7), offer=page_id % 3)
        for template in CONTENT_FRAGMENTS[fragment_name]
    )
    page, article = make_synthetic_page(
        "<nav>{links}</nav><article><h1>{title}</h1>{body}", page_id
    )
    return f"{page}{markup}</article>", f"{article}\n{text}"


CHAR_REFERENCES_HTML = """<title>no</title><article><script>var a = "</p>no";</script><!-- no --><![odd]><p> a&amp;b\t&#x1F600;
    <b>bo</b>ld <span hidden>no</span><button>no</button><p>second<br>third<ul><li>one<li>two &lt;p&gt;</ul>"""
LINES = [f"line {i}" for i in range(5000)]
ORIGINAL, ITS_ARTICLE = make_synthetic_page(LAYOUTS["semantic"], 3)

# (page HTML, expected article text) pairs for each synthetic host.
SITES = {
    **{
        name: [make_synthetic_page(layout, page_id) for page_id in range(12)]
        for name, layout in LAYOUTS.items()
    },
    **{
        name: [make_page_with_fragment(name, page_id) for page_id in range(12)]
        for name in CONTENT_FRAGMENTS
    },
    **{
        f"{size} pages": [
            make_synthetic_page(LAYOUTS["table"], page_id) for page_id in range(size)
        ]
        for size in (3, 7, 8, 200)
    },
    **{f"{size} copies": [(ORIGINAL, ITS_ARTICLE)] * size for size in (1, 2, 20)},
    "copies with other adverts": [
        (f"{ORIGINAL}<div class=ad>{page_id}", ITS_ARTICLE) for page_id in range(20)
    ],
    "references and white space": [
        (CHAR_REFERENCES_HTML, "a&b 😀 bold\nsecond\nthird\none\ntwo <p>")
    ],
    "odd tags": [
        (
            "<P TITLE='a>b'>1 < 2<svg/><script src=x /> and<SCRIPT>no</Script > 3<p a=\"",
            "1 < 2 and 3",
        )
    ],
    "very deep": [
        ("<div>" * (5000 + extra_depth) + "deep &#" + "9" * 5000, "deep �")
        for extra_depth in (0, 1)
    ],
    "very wide": [("".join(f"<div>{line}</div>" for line in LINES), "\n".join(LINES))]
    * 2,
    "tied articles": [
        ("<article><p>first</article><article><p>later</article>", "first")
    ],
    "no article": [("<nav><p>Home</nav><footer><p>Imprint</footer>", "")],
}


@pytest.fixture(scope="module")
def extracted(spark):
    """Run extraction once over all sites and return the extracted texts keyed by site."""
    urls = {site: f"http://site{i}.example/" for i, site in enumerate(SITES)}
    rows = [
        (page_id, urls[site], page)
        for site, pages in SITES.items()
        for page_id, (page, _) in enumerate(pages)
    ]
    results = collect_sorted_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, rows).repartition(4)),
        "page_id",
        "url",
        "text",
    )
    return {
        site: [text for _, page_url, text in results if page_url == site_url]
        for site, site_url in urls.items()
    }


@pytest.mark.parametrize("site", SITES)
def test_extracts_articles_without_site_boilerplate(extracted, site):
    assert extracted[site] == [article for _, article in SITES[site]]


tree_strategy = st.lists(
    st.tuples(st.sampled_from("ab"), st.integers(0, 3)), max_size=6
).map(
    lambda nodes: [
        ("root", -1),
        *((label, parent % i) for i, (label, parent) in enumerate(nodes, 1)),
    ]
)


@settings(deadline=None, max_examples=300)
@given(tree_strategy, tree_strategy)
def test_finds_maximum_tree_matching(left, right):
    def is_valid(matching):
        siblings = (
            pair
            for pair in combinations(sorted(matching), 2)
            if left[pair[0]][1] == left[pair[1]][1]
        )
        labels_and_parents_match = all(
            (left[i][0], matching.get(left[i][1], -1)) == right[j]
            for i, j in matching.items()
        )
        return labels_and_parents_match and all(
            matching[i] < matching[j] for i, j in siblings
        )

    candidates = (
        [None, *(j for j, node in enumerate(right) if node[0] == label)]
        for label, _ in left
    )
    all_matchings = (
        {i: j for i, j in enumerate(assignment) if j is not None}
        for assignment in product(*candidates)
    )
    actual = match(left, right)
    assert is_valid(actual) and len(actual) == max(
        map(len, filter(is_valid, all_matchings))
    )


def test_handles_malformed_html(spark):
    rng = random.Random(1)
    # Deliberately corrupted pages.
    fragments = "< > </ <p> </p> <div> </div> <li> <td> <h1> <article> <nav> <a <!-- <![ & &# <svg> </svg> text".split()
    rows = [
        (page_id, None, "".join(rng.choices(fragments, k=40))) for page_id in range(100)
    ]
    assert len(extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()) == 100


def test_extracts_article_element_from_every_corpus_page(spark, large_dir):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_corpus(spark, large_dir, "pages").collect()
    }
    actual = collect_sorted_rows(
        page_articles(spark, large_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )


@pytest.mark.parametrize(
    "count, padding, copies", [(12, 1_000_000, 1), (12, 0, 25), (130, 0, 1)]
)
def test_removes_boilerplate_from_every_page_of_oversized_host(
    spark, count, padding, copies
):
    pages = [
        f"<article><p>{generate_text(n, 40)}<p>Thanks for reading</article><!--{'x' * padding}-->"
        for n in range(count)
    ]
    result_df = extract_main_text(
        table(
            spark, PAGES_SCHEMA, [(None, "http://a/", page) for page in pages] * copies
        )
    )
    assert collect_sorted_rows(result_df, "text") == sorted(
        [(generate_text(n, 40),) for n in range(count)] * copies
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (None, None, "<p>lost"),
        (1, "no url", None),
        (2, "", ""),
        (3, "http://a/", f"<p>{long_text}"),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, rows + [(4, "http://b/", "<p>same")] * 300
    ).selectExpr("*", "1 AS text", "2 AS host")
    actual = collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")
    assert (
        actual
        == [(None, "lost"), (1, ""), (2, ""), (3, long_text)] + [(4, "same")] * 300
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
