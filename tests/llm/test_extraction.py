"""Test wrapper inference and article extraction. All sites, pages and reader comments are synthetic."""

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.corpora import prose, with_conflicting_columns
from tillhouse.llm.articles import extract_articles
from tillhouse.llm.extraction import extract_main_text, infer_wrappers
from tillhouse.llm.markup import parse_page
from tillhouse.llm.wrappers import generalise_wrapper, pattern

PAGE_SCHEMA = "page_id long, url string, html string"

# Layouts range from fully semantic markup to markup where the article can only be found by comparing pages.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-bar"><p>{notice}</p></div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{advert}</aside>{more}
        <section id="comments">{comments}</section></article></main><footer>{legal}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post"><h1>{title}</h1>
        <div class="text">{body}<div class="ad-slot">{advert}</div>{more}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{notice}</p></div></div></form>""",
    "untitled": """<div class="q1">{menu}</div><div class="w"><p>{notice}</p></div>
        <div class="e"><h2>{title}</h2>{body}{more}</div><div class="r">{comments}</div><div class="t">{legal}</div>""",
    "meaningless": """<div class="q">{menu}</div><div class="w"><p>{notice}</p></div><div class="e"><h1>{title}</h1>
        {body}<div class="z">{legal}</div>{more}<div class="r"><h3>Replies</h3>{comments}</div></div>
        <div class="t"><p>{legal}</p></div>""",
    "split": """<div class="q">{menu}</div><div class="e"><h1>{title}</h1><div class="k">{body}</div>
        <div class="z">{legal}</div><div class="k">{more}</div></div><div class="r">{comments}</div>""",
    "sections": """<div>{menu}</div><article><h1>{title}</h1><section>{body}</section><section>{more}</section>
        </article><div>{comments}</div><div>{legal}</div>""",
    "bare": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}{more}</div>
        <div>{comments}</div><div><p>{legal}</p></div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}{more}<td>{advert}
        <tr><td>{legal}</table>""",
    "flat": """{menu}<p>{notice}</p><h1>{title}</h1>{body}{more}<hr><p>{legal}</p>""",
}


def page(layout, seed):
    """Generate an HTML page and its expected article text."""
    rng = Random(seed)
    blocks = []

    def make_text(min_words, max_words):
        return prose(rng.getrandbits(40), rng.randint(min_words, max_words))

    def make_block(tag):
        blocks.append(make_text(20, 60) if tag == "p" else make_text(3, 8))
        first, rest = blocks[-1].split(" ", 1)
        return (
            f"<{tag}><a href='/'>{first}</a>\n {rest}</{tag}>"
            if tag == "p"
            else f"<{tag}>{blocks[-1]}</{tag}>"
        )

    def make_section():
        tags = [
            "p",
            *rng.choices(["p", "p", "h2", "blockquote", "ul"], k=rng.randint(0, 4)),
        ]
        return "".join(
            (
                f"<ul>{make_block('li')}{make_block('li')}</ul>"
                if tag == "ul"
                else make_block(tag)
            )
            for tag in tags
        )

    def make_comment():
        return f"<div><b>{make_text(1, 2)}</b><p>{make_text(10, 70)}</p></div>"

    parts = {
        "title": make_text(3, 8),
        "body": make_section(),
        "more": make_section(),
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{make_text(1, 3)}</a>' for n in range(rng.randint(3, 6)))}</ul>",
        "comments": "".join(make_comment() for _ in range(rng.randint(0, 7))),
        "advert": make_text(5, 12),
        "notice": prose(-1, 30),
        "legal": prose(-2, 12),
    }
    html = f"<!DOCTYPE html><html><head><title>Site</title></head><body class=p{seed}>{LAYOUTS[layout].format(**parts)}"
    return html, "\n".join([parts["title"], *blocks])


def build_wrapper(pages):
    wrapper = parse_page(pages[0], 0)
    for page_index, html in enumerate(pages[1:], 1):
        generalise_wrapper(wrapper, parse_page(html, page_index))
    return wrapper


@pytest.mark.parametrize("pages", [4, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_articles_from_site_pages(layout, pages):
    htmls, articles = zip(*(page(layout, seed) for seed in range(pages)))
    assert extract_articles(build_wrapper(htmls)) == list(articles)


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize("layout", ["semantic", "named", "sections", "table"])
def test_extracts_article_from_single_or_duplicated_page(layout, copies):
    for html, article in (page(layout, seed) for seed in range(10)):
        assert extract_articles(build_wrapper([html] * copies)) == [article] * copies


def test_mismatches_generalise_to_slots_and_optional_and_repeated_groups():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1<dt>b<dd>2</dl><p>x<p>y",
        "<h1>Shop</h1><h2>Sale</h2><dl><dt>c<dd>3</dl><p>z",
    ]
    expected = "<h1>#fixed</h1>(<h2>#fixed</h2>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>(<p>#slot</p>)+"
    assert pattern(build_wrapper(pages)) == expected


ELEMENTS = st.recursive(
    st.sampled_from(["<p>t</p>", "<h2>t</h2>", "<pre>t</pre>", "<p></p>"]),
    lambda inner: st.lists(inner, max_size=5).map(
        lambda children: f"<div>{''.join(children)}</div>"
    ),
    max_leaves=5,
)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(ELEMENTS, max_size=9).map("".join), min_size=1, max_size=4))
def test_inferred_wrapper_matches_all_input_pages(pages):
    regex = re.sub("#fixed|#slot", "t", pattern(build_wrapper(pages)))
    assert all(re.fullmatch(regex, html) for html in pages)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;lt;b &#233;&#x1F600;&nbsp;&euro;\n\t<b>c</b>d &lt;p&gt;",
            "a&lt;b é😀 € cd <p>",
        ),
        (
            "<p title='a>b'>1 < 2<br>3<!-- <p>no</p> --><script>x='</p><p>no'</script> 4<style>p{}",
            "1 < 2\n3 4",
        ),
        (
            "<P>a<BUTTON>no</BUTTON><span hidden>no</span></p></p></div><p style='display: none'>no<p>b<p",
            "a\nb",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        ("only text", "only text"),
        ("<div>" * 5000 + "deep<nav>menu", "deep"),
        (f"<p>a &#{'9' * 5000};", "a \N{REPLACEMENT CHARACTER}"),
    ],
    ids=[
        "references",
        "non-text",
        "hidden and broken",
        "no article",
        "no markup",
        "deep",
        "absurd reference",
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_articles(build_wrapper([html])) == [text]


@pytest.mark.parametrize(
    "inline",
    [
        "<span class='ad'><span>Buy</span> now</span>",
        "<svg><svg></svg><text>label</text></svg>",
        "<a href=/x hidden>secret</a>",
        "<a class='sponsored' href=/y/>Buy <b>now</b></a>",
        "<a class='ad' href=/y>never closed<a href=/z></a>",
        "<template><p>first</p><p>second</p></template>",
    ],
)
def test_removes_inline_boilerplate_entirely(inline):
    assert extract_articles(
        build_wrapper([f"<article><p>before {inline} after</p></article>"])
    ) == ["before after"]


def test_heading_slug_id_is_not_treated_as_boilerplate():
    first, second = prose(1, 30), prose(2, 30)
    html = f"""<article><h1>Title</h1><h2 id="related-work">Related work</h2><p>{first}</p>
        <section id="side-effects"><h2>Side effects</h2><p>{second}</p></section>
        <section id="related-posts"><p>{prose(3, 30)}</p></section><h3 id="comments">2 replies</h3></article>"""
    assert extract_articles(build_wrapper([html])) == [
        f"Title\nRelated work\n{first}\nSide effects\n{second}"
    ]


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    cases = [
        (seed, f"https://BIG.example/{seed}", *page("meaningless", seed))
        for seed in range(300)
    ]
    cases += [
        (seed, f"http://user@small.example:80/?{seed}", *page("bare", seed))
        for seed in range(300, 305)
    ]
    long_text = "\n".join(f"paragraph {i}" for i in range(30_000))
    cases += [(None, None, *page("semantic", 1))] * 2
    cases += [
        (1, "no url", None, ""),
        (2, "//one.example", "", ""),
        (3, "", long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        "text",
        "host",
        "share",
    )

    assert Counter(map(tuple, extract_main_text(pages_df).collect())) == Counter(
        (*case[:2], case[3]) for case in cases
    )
    pages_per_wrapper = [
        count
        for (count,) in values(
            infer_wrappers(pages_df).filter("host = 'big.example'"), "pages"
        )
    ]
    assert sum(pages_per_wrapper) == 300 and max(pages_per_wrapper) < 64


def test_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).isEmpty()
