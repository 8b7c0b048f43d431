"""Tests for wrapper inference and text extraction, with and without semantic markup."""

import html
import re
from functools import reduce
from html.parser import HTMLParser
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
import regex

from stratokeep.llm import queries
from stratokeep.llm.html_extraction import extract_main_text, infer_wrappers
from stratokeep.llm.main_text import extract_article_text
from stratokeep.llm.markup import parse_page
from stratokeep.llm.wrappers import TEXT, Node, generalize
from tests.llm.corpus import prose
from tests.support import multiset, rows

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav>{banner}<main><article>
        <header><h1>{title}</h1><p class=byline>by someone</p></header>{body}
        <div class="share-buttons">Share this</div></article>
        <section id=comments>{comments}</section></main><aside>{advert}</aside>""",
    "classes": """<div class="wrap has-sidebar"><div id=topNav>{menu}</div>{banner}<h1>{title}</h1>
        <div class="entry-content post-{number}">{body}<div class=ad-slot>{advert}</div></div>
        <div class=comments>{comments}</div><div class=footer>All rights reserved</div></div>""",
    "obscure": """<div class=q1>{menu}</div>{banner}<div class=q2>{advert}</div>
        <div class=q3><h1>{title}</h1>{body}<div class=q4>Sign up for our letters</div>
        <div class=q5>{menu}</div></div><div class=q6>{comments}</div>
        <div class=q7>{legal}</div>""",
    "one box": """<div>{menu}</div><div class=q1><h1>{title}</h1><div class=q2>by {number}</div>
        {paragraphs}<p class=q3>Offer {number}</p><div class=q4>{comments}</div></div>""",
    "divisions": """<div class=q1>{advert}</div><h1>{title}</h1><div class=q2>{divisions}</div>
        <div class=q3>{menu}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>
        <div>{legal}</div>""",
}


def generate_page(rng: Random, layout: str) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    title = prose(rng, 5)
    blocks = [prose(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 7))]
    templates = ["<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>"]
    links = [f"<li><a href=/x>{prose(rng, 2)}</a>" for _ in range(rng.randint(2, 6))]
    comments = [
        f"<div class=z><div class=y>{prose(rng, 1)}</div><p>{prose(rng, 30)}</p></div>"
        for _ in range(rng.randrange(9))
    ]
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(rng.choice(templates).format(block) for block in blocks),
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        divisions="".join(f"<div class=t>{block}</div>" for block in blocks),
        menu=f"<ul>{''.join(links)}</ul>",
        banner=rng.choice(
            ["", "<div class=k9>We would like to count your visit</div>"]
        ),
        advert=prose(rng, 12),
        comments="".join(comments),
        legal=prose(Random(0), 400),
        number=rng.randrange(1000),
    )
    page = f"<html><head><title>{title}</title></head><body>{page}</body></html>"
    return page, "\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>Site</h1><p>one", "<h1>Site</h1><p>two"], "<h1>$</><p>#</>"),
        (["<h1>a</h1>", "<div class=n>b</div><h1>a</h1>"], "(<div.n>$</>)?<h1>$</>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>$</><div>$</>"),
        (["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"], "(<div>#</>)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"], "(<dt>#</>(<dd>#</>)+)+"),
    ],
    ids=["slot", "optional", "no mismatch", "repeat", "nested group"],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expected):
    for ordered_pages in (pages, pages[::-1]):
        wrapper = reduce(generalize, map(parse_page, ordered_pages))
        assert Node.from_json(wrapper.to_json()).expression() == f"<page>{expected}</>"


def test_alignment_does_not_drop_or_duplicate_blocks():
    def get_blocks(node: Node) -> list:
        return (
            node.blocks
            if node.label == TEXT
            else [b for p in node.parts for b in get_blocks(p)]
        )

    rng, wrapper = Random(1), parse_page("")
    tokens = "<div> </div> </div> <p> <li> <ul> </ul> <h2> <br> <td> a b c".split()
    for iteration in range(400):
        page = "".join(rng.choices(tokens, k=rng.randrange(60)))
        matched = generalize(wrapper, parse_page(page))
        assert sorted(get_blocks(matched)) == sorted(get_blocks(parse_page(page)))
        assert not get_blocks(wrapper)
        wrapper = Node.from_json(
            (matched if iteration % 10 else parse_page(page)).to_json()
        )


def test_wrapper_regex_matches_all_source_pages():
    rng = Random(7)

    def generate_html(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            return "<{0}>{1}</{0}>".format(
                rng.choice(["p", "h2", "div"]), prose(rng, 2)
            )
        inner = "".join(
            generate_html(depth - 1) * rng.choice([1, 1, 3]) for _ in range(3)
        )
        return "<{0}>{1}</{0}>".format(rng.choice(["div", "section"]), inner)

    def tokenize(page: str) -> str:
        parser, tokens = HTMLParser(), []
        parser.handle_starttag = lambda tag, _: tokens.append(f"<{tag}>")
        parser.handle_endtag = lambda _: tokens.append("</>")
        parser.handle_data = lambda _: tokens.append("#")
        parser.feed(f"<page>{page}</page>")
        return "".join(tokens)

    for _ in range(300):
        pages = [generate_html(2) for _ in range(3)]
        expression = (
            reduce(generalize, map(parse_page, pages)).expression().replace("$", "#")
        )
        assert "|" not in expression
        assert all(regex.fullmatch(expression, tokenize(page)) for page in pages)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>caf&eacute;\n &#x26;amp;&nbsp;<b>m</b>ore &lt;p&gt;",
            "café &amp; more <p>",
        ),
        ('<p>a<script>x="</p><p>b"</script> <!-- <p>c -->d<style>p{}</style>', "a d"),
        ("<p title='a>b'>1 < 2<BR>next</P></div><p>last", "1 < 2\nnext\nlast"),
        (
            "<p>a <span class=ad>buy <span>now</span>!</span>b<p hidden>c<button>d",
            "a b",
        ),
        ("<form><h1>All</h1><p>in one form</form><form><p>Name", "All\nin one form"),
        ("<article><section><p>one</section><section><p>two</section>", "one\ntwo"),
        ("<article><h1>T</h1><table><tr><td>a<td><p>b</table>", "T\na\nb"),
        ("<nav><a href=/>Home</a></nav><footer>end</footer>", ""),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;<a href='", "� A"),
    ],
    ids=range(11),
)
def test_extracts_single_page_without_wrapper(page, expected):
    assert extract_article_text(parse_page(page)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_from_all_layouts(spark, settings, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, pages, expected = Random(2), [], []
    for page_id, layout in enumerate(list(LAYOUTS) * 40):
        page, article = generate_page(rng, layout)
        pages.append((page_id, f"https://{layout}.example/{page_id}", page))
        expected.append((page_id, article, len(article)))
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA)
    extracted_df = extract_main_text(pages_df, broadcast_bytes=broadcast_bytes)
    assert rows(extracted_df, "page_id", "text", "n_chars") == multiset(*expected)


# Each case pairs a main-content HTML template with its expected article blocks.
ARTICLE_TEMPLATE = "<h1>{title}</h1><p>{a}</p><p>{b}</p>"
MISLEADING_LAYOUTS = {
    "wrap named sidebar": (
        '<div class="content-sidebar-wrap"><article><h2>{title}</h2><p>{a}</p></article></div>',
        "{title}|{a}",
    ),
    "article named comments": (
        '<h1>{title}</h1><article class="post comments-open"><p>{a}</p><p>{b}</p></article>',
        "{title}|{a}|{b}",
    ),
    "topics in names": (
        f"""<article>{ARTICLE_TEMPLATE}<section id="social-impact"><h2>Impact</h2><p>{{c}}</p></section>
        <h2 id="related-work">Related work</h2>
        <table><tr class="header"><th>Name</th></tr><tr><td>{{few}}</td></tr></table>
        <div id="cookie-recipes"><p>{{d}}</p></div></article>""",
        "{title}|{a}|{b}|Impact|{c}|Related work|Name|{few}|{d}",
    ),
    "inline names": (
        f'<div>{ARTICLE_TEMPLATE}<p>The <span class="share-price">{{few}}</span> <i class=comment>fell</div>',
        "{title}|{a}|{b}|The {few} fell",
    ),
    "short styled paragraphs": (
        f"""<article>{ARTICLE_TEMPLATE}<p class="has-text-align-center">Figure {{number}}</p>
        <p class=q1>{{few}}</p></article>""",
        "{title}|{a}|{b}|Figure {number}|{few}",
    ),
    "main in two boxes": (
        """<main><ul><li><a href=/>Home</a></ul><h1>{title}</h1><div class=intro>{few}</div>
        <div class=text><p>{a}</p><p>{b}</p></div><p>Sign up for our letters</p></main>""",
        "{title}|{few}|{a}|{b}",
    ),
    "plain comments beside": (
        "<div><h1>{title}</h1><p>{a}</p></div><div><p>{b}<p>{c}<p>{d}<p>{b} {c}</div>",
        "{title}|{a}",
    ),
    "plain comments inside": (
        "<div class=q1><h2>{title}</h2><p>{a}</p><div><p>{b}<p>{c}<p>{d}<p>{b} {c}</div></div>",
        "{title}|{a}",
    ),
    "comments under a heading": (
        """<div class=q1><h1>{title}</h1><p>{a}</p></div>
        <div class=q2><h3>Your say</h3><ul><li>{b}<li>{c}<li>{d}<li>{b} {c}</ul></div>""",
        "{title}|{a}",
    ),
    "comments after a tiny article": (
        "<article><p>{few}</p></article><section><p>{b}<p>{c}<p>{d}<p>{b} {c}</section>",
        "{few}",
    ),
    "byline before a plain body": (
        "<div><h1>{title}</h1><p>By {few}</p></div><div><p>{a}<p>{b}<p>{c}</div>",
        "{title}|{a}|{b}|{c}",
    ),
    "lead apart from the body": (
        "<div class=hero><h2>{title}</h2><p>{a}</p></div><div class=q2><p>{b}<p>{c}</div>",
        "{title}|{a}|{b}|{c}",
    ),
    "headers of sections": (
        f"""<div role=article>{ARTICLE_TEMPLATE}
        <section id=menu><header><h2>{{few}}</h2></header><p>{{c}}</p></section></div>""",
        "{title}|{a}|{b}|{few}|{c}",
    ),
    "comments as articles": (
        f"<div>{ARTICLE_TEMPLATE}</div><div id=comments>{'<article><p>{c} {d} {c} {d}</article>' * 2}</div>",
        "{title}|{a}|{b}",
    ),
}


def site(
    host: str, layout: str, article: str, pages: int = 30
) -> list[tuple[str, str, str]]:
    """Return (URL, HTML, expected article text) for each page of a synthetic site."""
    rng, result = Random(5), []
    for number in range(pages):
        texts = {slot: prose(rng, rng.randint(25, 50)) for slot in "abcd"}
        texts |= {slot: prose(rng, 4) for slot in ["title", "few", "advert"]}
        page, blocks = (
            template.format(number=number, **texts) for template in (layout, article)
        )
        result.append((f"https://{host}/{number}", page, blocks.replace("|", "\n")))
    return result


def wrap_in_boilerplate(content: str, menu_items: int = 3, depth: int = 0) -> str:
    """Wrap content in a menu, ad and footer with non-semantic class names."""
    menu = "".join(f"<div><a href=/{i}>Part {i}</a></div>" for i in range(menu_items))
    page = f"<div class=k1>{menu}</div><div class=k2>{{advert}}</div>{content}"
    return (
        "<div>" * depth
        + page
        + "<div class=k3>All rights reserved</div>"
        + "</div>" * depth
    )


def assert_articles_extracted(spark, pages: list[tuple[str, str, str]]) -> None:
    pages_df = spark.createDataFrame(
        [(0, url, page) for url, page, _ in pages], PAGES_SCHEMA
    )
    actual = dict(rows(extract_main_text(pages_df), "url", "text").keys())
    assert actual == {url: article for url, _, article in pages}


def test_extracts_full_article_from_misleading_layouts(spark):
    sites = [
        site(name, wrap_in_boilerplate(page), article)
        for name, (page, article) in MISLEADING_LAYOUTS.items()
    ]
    assert_articles_extracted(spark, [page for pages in sites for page in pages])


def test_extraction_is_independent_of_depth_and_sibling_count(spark):
    pages = []
    for menu_items, depth, pairs in [
        (10, 5, 3),
        (1000, 5, 40),
        (10, 79, 300),
        (10, 5000, 3),
    ]:
        body = (
            "<div class=k4><h1>{title}</h1>"
            + "<div>{a}</div><div>{b}</div>" * pairs
            + "</div>"
        )
        layout = wrap_in_boilerplate(body, menu_items, depth)
        article = "{title}" + "|{a}|{b}" * pairs
        pages += site(f"{menu_items}.{depth}.example", layout, article, pages=5)
    assert_articles_extracted(spark, pages)


def test_collapses_wide_repeated_groups():
    group = (
        "".join(f"<div class={name}>{{0}}</div>" for name in "abcdef") + "<p>{0}</p>"
    )
    wrapper = generalize(
        parse_page(group.format("x") * 2), parse_page(group.format("y") * 500)
    )
    slots = "".join(f"<div.{name}>#</>" for name in "abcdef")
    assert wrapper.expression() == f"<page>({slots}<p>#</>)+</>"


def test_wrappers_are_independent_of_partitioning(spark):
    rng = Random(3)
    pages = [
        (i, "//user@Host:80/", generate_page(rng, "obscure")[0]) for i in range(150)
    ]
    pages_df = spark.createDataFrame(pages * 2, PAGES_SCHEMA)
    wrappers = rows(infer_wrappers(pages_df.coalesce(1)))
    assert [host for host, *_ in wrappers] == ["host"]
    assert rows(infer_wrappers(pages_df.repartition(7))) == wrappers


def test_inference_uses_all_pages_with_many_layouts_or_large_pages(spark):
    rng, pages, expected = Random(4), [], []
    sites = [("many", layout, 300) for layout in "abcdefgh"] + [("large", "z", 1100)]
    for page_id, (host, layout, num_divs) in enumerate(sites * 5):
        names = ["".join(name) for name in product("bcdfghjklmq", repeat=3)][:num_divs]
        links = "".join(
            f"<div class={layout}{name}><a href=/x>more</a></div>" for name in names
        )
        slug = names[page_id]
        title = prose(rng, 5)
        body = prose(rng, 60)
        page = f"""<div class={layout}>{links}</div><div id=x{slug}><a href=/x>next</a></div>
            <div class=q{layout}><h1>{title}</h1><p>{body}</p>
            <div><h3>Sign up for our letters</h3></div></div>"""
        pages.append((page_id, f"https://{host}.example/{page_id}", page))
        expected.append((page_id, f"{title}\n{body}"))
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA)
    wrappers_df = infer_wrappers(pages_df)
    assert rows(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == multiset(*expected)
    wrapper_rows = [row for row in wrappers_df.collect() if row.wrapper]
    assert sum(Node.from_json(row.wrapper).pages for row in wrapper_rows) == len(pages)
    assert [row.host for row in wrapper_rows].count("many.example") > 1


def test_handles_edge_case_rows_duplicates_and_long_pages(spark):
    template = "<div>Advert {}</div><div class=x><h1>The same</h1><p>story on every page</p></div>"
    lines = [f"line {number}" for number in range(30_000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        *[(3, "not a url", "<p>twice", "twice")] * 2,
        (None, "https://a.example", "<p>no id", "no id"),
        (
            4,
            "https://a.example",
            "".join(f"<p>{line}" for line in lines),
            "\n".join(lines),
        ),
    ]
    article = "The same\nstory on every page"
    cases += [
        (i, "http://copies.example", template.format(i), article) for i in range(10, 20)
    ]
    df = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    df = df.selectExpr("*", "1 AS text", "2 AS host", "3 AS wrapper")
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert rows(extract_main_text(df)) == multiset(*expected)
    assert rows(extract_main_text(df, infer_wrappers(df, max_nodes=1))) == multiset(
        *expected
    )
    assert not rows(extract_main_text(df.filter("false")))


def test_page_texts_query_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        ]
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    assert rows(queries.page_texts(spark, sample_dir), "page_id", "text") == multiset(
        *expected
    )
