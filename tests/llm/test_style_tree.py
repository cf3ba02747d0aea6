"""Tests for main text extraction on synthetic websites."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestflow.llm.dom import Page
from nestflow.llm.queries import page_main_texts
from nestflow.llm.style_tree import extract_main_text
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import collect_multiset, make_df, read_table_rows

# Only the "marked" layout has semantic markup that distinguishes content from boilerplate.
LAYOUTS = {
    "plain": "<div>Welcome to our site</div><div><h1>{title}</h1>{body}</div><div>Imprint</div>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{teaser}<tr><td>Imprint</table>",
    "coded": (
        '<div class="k1"><div class="qa">{teaser}</div><div class="zt"><h1>{title}</h1>'
        '<div class="uv">{body}<p class="w">Tell your friends</p></div></div>'
        '<div class="yy"><div class="r"><p>{teaser}</p></div>{links}</div></div>'
    ),
    "marked": (
        '<form><div class="with-sidebar"><header><h1>Site</h1></header><nav>{links}</nav><main>'
        "<article><header><h1>{title}</h1></header>{body}<aside>{teaser}</aside></article>"
        '<section id="readerComments"><p>{teaser}</p></section></main></div></form>'
    ),
}


def collect_main_text(spark, rows: list[tuple]) -> Counter:
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    return collect_multiset(extract_main_text(with_clashing_columns(pages_df)))


def test_removes_boilerplate_per_site(spark):
    rng = random.Random(1)
    rows = []
    expected = Counter()
    for site, layout in LAYOUTS.items():
        for page_index in range(12):
            title, paragraphs = generate_text(rng, 4), [
                generate_text(rng, 30) for _ in range(rng.randint(1, 6))
            ]
            links = "".join(
                f'<li><a href="/x">{generate_text(rng, 3)}</a>' for _ in range(5)
            )
            body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
            boilerplate = {
                "links": f"<ul>{links}</ul>",
                "teaser": generate_text(rng, 12),
            }
            url = f"https://{'WWW.' * (page_index % 2)}{site}.example:80/{page_index}"
            rows.append(
                (len(rows), url, layout.format(title=title, body=body, **boilerplate))
            )
            expected[rows[-1][0], url, "\n".join([title, *paragraphs])] += 1
    assert collect_main_text(spark, rows) == expected


@pytest.mark.parametrize("stamp", ["Imprint", "Served at {}"])
def test_heavily_duplicated_article_is_not_treated_as_boilerplate(spark, stamp):
    rng = random.Random(4)
    articles = [(generate_text(rng, 4), generate_text(rng, 80)) for _ in range(10)]
    rows, expected = [], Counter()
    for page_id, (title, body) in enumerate([articles[0]] * 90 + articles):
        markup = LAYOUTS["plain"].format(title=title, body=f"<p>{body}</p>")
        url = f"//a.example/?visit={page_id}"
        rows.append((page_id, url, markup.replace("Imprint", stamp.format(page_id))))
        expected[page_id, url, f"{title}\n{body}"] += 1
    assert collect_main_text(spark, rows) == expected


@pytest.mark.parametrize("headline", ["{}", '<a href="/here">{}</a>'])
def test_keeps_headline_shared_by_revisions_and_removes_site_name(spark, headline):
    rng = random.Random(6)
    rows = []
    expected = Counter()
    for page_id, title in enumerate(
        ["Often revised"] * 45 + [generate_text(rng, 4) for _ in range(5)]
    ):
        body = generate_text(rng, 60)
        markup = f"<h1>Our site</h1><div><h1>{headline.format(title)}</h1><p>{body}"
        rows.append((page_id, "//a.example", markup))
        expected[page_id, "//a.example", f"{title}\n{body}"] += 1
    assert collect_main_text(spark, rows) == expected


def test_removes_long_boilerplate_when_article_is_short_or_missing(spark):
    rng = random.Random(5)
    boilerplate = f"<div>{generate_text(rng, 400)}</div>"
    articles = [(generate_text(rng, 3), generate_text(rng, 10)) for _ in range(6)]
    pages = [
        boilerplate,
        *(f"{boilerplate}<div><h1>{title}</h1><p>{body}" for title, body in articles),
    ]
    texts = ["", *map("\n".join, articles)]
    rows = [(page_id, "//a.example", markup) for page_id, markup in enumerate(pages)]
    assert collect_main_text(spark, rows) == Counter(
        (*row[:2], text) for row, text in zip(rows, texts)
    )


def test_preserves_all_article_blocks(spark):
    long_text = generate_text(random.Random(2), 300)
    body = f"<p>{long_text}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><pre>x  y</pre>"
    rows = [(1, "//a.example", f"<div>{body}</div>")]
    rows += [
        (2, "//b.example", f"<article><div>{body}</div><div><p>end</p></div></article>")
    ]
    text = f"{long_text}\none\ntwo\na\nb\nx y"
    assert collect_main_text(spark, rows) == {
        (*rows[0][:2], text): 1,
        (*rows[1][:2], f"{text}\nend"): 1,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 300_000)
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, None, "bare"),
        (None, "", "<p>other"),
    ]
    rows += [(3, "//a.example", "<p>twice")] * 2 + [
        (4, "//b.example", "<div>" * 3000 + long_text)
    ]
    rows += [(n, f"//copies.example/{n}", "<p>same") for n in range(10, 15)]
    texts = ["", "", "bare", "other", "twice", "twice", long_text, *["same"] * 5]
    assert collect_main_text(spark, rows) == Counter(
        (*row[:2], text) for row, text in zip(rows, texts)
    )
    assert collect_main_text(spark, []) == {}


def test_page_main_texts_on_sample_data(spark, data_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = [
        (r["page_id"], r["url"], extract_article(r["html"]))
        for r in read_table_rows(data_dir, "pages")
    ]
    assert collect_multiset(page_main_texts(spark, data_dir)) == Counter(
        (*row, len(row[2])) for row in pages
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>b</b>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        ("1 < 2 &amp;lt; &eacute;&#x20AC;&nbsp;&bogus;", ["1 < 2 &lt; é€ &bogus;"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            "<title>no</title><svg/><a title='a>b' href=x>yes</a><button>no</button>",
            ["yes"],
        ),
        ("</div>a<div><p>b</div>c<script>never closed", ["a", "b", "c"]),
        ('a<div class="cut off', ["a"]),
        (
            'a <span hidden>x<span>y</span>z</span><ins class="ad"><b>buy</b></ins>b',
            ["a b"],
        ),
        ('<p>a<i style="display: none">never closed<p>b<span hidden/>c', ["a", "bc"]),
        (
            '<pre>x <span class="comment"># why</span></pre><img class="ad">y',
            ["x # why", "y"],
        ),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for _, text, _ in Page("site", markup).blocks] == blocks


def test_decodes_arbitrarily_long_character_references():
    markup = f"&#{'0' * 5000}65;&#{'9' * 5000};&#{'0' * 5000};"
    assert [text for _, text, _ in Page("site", markup).blocks] == ["A\ufffd\ufffd"]


TOKENS = [
    *"<>/=\"' &x",
    "<a href",
    *"<p <div </div> <li> <td> <hr> <!-- <script".split(),
]
TOKENS += ["<span hidden>", "<span>", "</span>"]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TOKENS)).map("".join))
def test_parses_arbitrary_markup(markup):
    assert all(text == text.strip() != "" for _, text, _ in Page("site", markup).blocks)
