"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.page_slots import Page
from spendlens.llm.tree_matching import Tree, match, merge
from spendlens.llm.wrappers import extract_main_text
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = (
    "<",
    ">",
    "/",
    "p",
    "div",
    "td",
    "script",
    "nav",
    " a='",
    "<!--",
    "&#x",
    "9" * 5000,
    "&#",
    " ",
)
LABELS = st.sampled_from("ab")
TREES = st.recursive(
    st.builds(Tree, LABELS),
    lambda subtrees: st.builds(Tree, LABELS, st.lists(subtrees, max_size=3).map(tuple)),
)

# Each layout takes a title, body paragraphs, page-specific noise and static boilerplate.
LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{title}</title><script>var t="</p>";</script><header><h1>Site</h1></header>
        <nav><a href=/>{noise}</a></nav><div class="ad">{noise}</div>
        <article><header><h1>{title}</h1>By {noise}</header>
        {body}<div class=share-bar>{noise}</div><p class=x>{notice}</p></article><aside>{noise}</aside>
        <section id="comments"><article><p>{noise}</article></section><footer>{noise}</footer>""",
    "nameless": """<div><a href=/a>{noise}</a></div>{optional}
        <div><div>{noise}</div><div><h1>{title}</h1>{body}</div></div><div><p>{terms}</p></div>""",
    "table": """<form><table><tr><td>{notice}<td><h1>{title}</h1><div class=c7>{body}<div>{notice}</div></div>
        <tr><td>{noise}</table></form>""",
}


def reference_tree_matching(first, second):
    def max_match_size(left, right):
        if not left or not right:
            return 0
        paired_size = reference_tree_matching(left[0], right[0]) + max_match_size(
            left[1:], right[1:]
        )
        return max(
            paired_size,
            max_match_size(left[1:], right),
            max_match_size(left, right[1:]),
        )

    return (
        1 + max_match_size(first.children, second.children)
        if first.label == second.label
        else 0
    )


@settings(deadline=None)
@given(TREES, TREES)
def test_match_is_optimal_and_merged_tree_contains_both_inputs(first, second):
    second = second._replace(label=first.label)
    assert match(first, second).size == reference_tree_matching(first, second)
    for tree in (first, second):
        assert match(merge(first, second), tree).size == match(tree, tree).size


def extract_text_blocks(markup):
    return [block["text"] for block in Page(markup.encode()).slots(Tree("body"))]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c&#233;\n\t d<p><i>open<br>line",
            ["a &lt; bcé d", "open", "line"],
        ),
        ("1 < 2 <P title='a > b'>and</P> 3 > 2<!-- <p>no", ["1 < 2", "and", "3 > 2"]),
        (
            "<p>one <span class=ad>buy <span>it</span> now</span>two<button>x</button></div></p>",
            ["one two"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><p hidden>no<div style='display: none'>no</div>",
            ["a", "b", "c"],
        ),
        (
            "<div class='has-sidebar'><h1>Title</h1><p class=headline>text</div>",
            ["Title", "text"],
        ),
        (
            "<section id=social-history><p class=tag-cookies>text</section><div id=top-ad-2>no</div>",
            ["text"],
        ),
        (
            "<p>one<span class=ad>no<p>two</p><button><div>no</div>no</button>",
            ["one", "two"],
        ),
        ("<div>" * 5000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=[
        "references",
        "brackets",
        "inline",
        "lists",
        "misleading class",
        "misleading id",
        "open inline",
        "deep",
    ],
)
def test_parses_markup_into_text_blocks(markup, expected):
    assert extract_text_blocks(markup) == expected


@pytest.mark.parametrize("depth", [120, 1000])
@pytest.mark.parametrize("unclosed", ["<div>", "<main>"])
def test_excludes_boilerplate_and_hidden_text_at_any_depth(unclosed, depth):
    noise = "<div class=ad><div>buy</div></div><section id=comments><p>first</section><p hidden>no</p><nav>up</nav>"
    assert extract_text_blocks(
        f"<article><h1>Title</h1>{unclosed * depth}one{noise}two"
    ) == ["Title", "one", "two"]


@pytest.mark.parametrize(
    "opening",
    [
        "<div>" * 120 + "<form><main>",
        "<div>" * 120 + "<form><h1>",
        "<form>" * 1000 + "<h1>",
    ],
    ids=["main", "title", "unclosed forms"],
)
def test_keeps_main_content_inside_deeply_nested_boilerplate(opening):
    assert extract_text_blocks(f"{opening}text") == ["text"]


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        text and text == text.strip()
        for text in extract_text_blocks("".join(fragments))
    )


def site_pages():
    rng = random.Random(12)
    terms = generate_text(rng, 900)
    for host, layout in LAYOUTS.items():
        for page_index in range(12):
            lines = [
                generate_text(rng, 4),
                *(
                    generate_text(rng, rng.randrange(30, 80)) + " <&>"
                    for _ in range(rng.randrange(1, 6))
                ),
            ]
            lines += ["A line that some articles happen to share."] * (page_index % 2)
            body = "".join(f"<p>{html.escape(line)}" for line in lines[1:])
            boilerplate = {
                "noise": generate_text(rng, 6),
                "notice": "Tell a friend",
                "optional": "<div>Sale</div>" * (page_index % 3 == 0),
            }
            markup = layout.format(
                title=lines[0], body=body, terms=terms, **boilerplate
            )
            yield f"https://{host}.example/{page_index}", markup, lines

    paragraphs = [generate_text(rng, 40) for _ in range(4)]
    for page_index in range(6):
        lines = [*paragraphs, f"Edition {page_index}"]
        yield f"http://copies.example/{page_index}", f"<article><p>{'<p>'.join(lines)}</article>", lines
    yield from [
        ("http://mirror.example", "<div>The one page</div>", ["The one page"])
    ] * 3
    yield from [
        (None, "<p>Alone</p>", ["Alone"]),
        ("no url", "Just text", ["Just text"]),
        ("http://a.example", None, []),
    ]
    yield "http://long.example", "<p>word 🙂" * 120_000, ["word 🙂"] * 120_000


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_extracts_exact_article_text(request, session):
    pages = [(page_id or None, *page) for page_id, page in enumerate(site_pages())]
    pages.append(pages[1])
    result_df = extract_main_text(
        documents(
            request.getfixturevalue(session), [page[:3] for page in pages], SCHEMA
        )
    )
    assert_same_rows(
        result_df.collect(),
        [
            (n, url, "\n".join(lines), len("\n".join(lines)))
            for n, url, _, lines in pages
        ],
    )


def test_induced_region_overrides_misleading_article_tags(spark):
    rng, pages, expected = random.Random(3), [], []
    layouts = {
        # The only <article> element is a teaser, which is longer than the main text on one short page.
        "teaser": "<div><p>{lead}<p>{story}</div><div><article><p>{teaser}</article></div>",
        "comments": "<article><h1>{lead}</h1><p>{story}</article><div><p>{comments}</div>",
        "inner-body": "<article><p>{lead}</p><div><p>{story}</div></article>",
        "now-and-then": "{rare}<article><h1>{lead}</h1><p>{story}</article>",
    }
    for host, layout in layouts.items():
        for page_index in range(12):
            lead = generate_text(rng, 5)
            body = generate_text(rng, 300 if page_index else 10)
            noise = {
                "teaser": generate_text(rng, 30),
                "comments": generate_text(rng, 2000),
            }
            rare_teaser = f"<article><p>{noise['teaser']}</article>" * (page_index == 7)
            markup = layout.format(lead=lead, story=body, rare=rare_teaser, **noise)
            pages.append((len(pages), f"https://{host}.example/{page_index}", markup))
            expected.append((len(expected), f"{lead}\n{body}"))
    assert_same_rows(
        extract_main_text(documents(spark, pages, SCHEMA))
        .select("page_id", "text")
        .collect(),
        expected,
    )


def test_keeps_leading_paragraphs_in_long_sibling_sequences(spark):
    rng, pages, expected = random.Random(4), [], []
    for host, template in {
        "div": "<div>{}</div>",
        "section": "<section><p>{}</section>",
        "tr": "<tr><td>{}",
    }.items():
        for page_index in range(6):
            lines = [generate_text(rng, 12) for _ in range(200)]
            body = "".join(map(template.format, lines))
            pages.append(
                (
                    len(pages),
                    f"https://{host}.example/{page_index}",
                    f"<div>{generate_text(rng, 6)}</div><div>{body}",
                )
            )
            expected.append(lines)
    actual = [
        row.text.split("\n")
        for row in sorted(extract_main_text(documents(spark, pages, SCHEMA)).collect())
    ]
    assert set(map(len, actual)) == {200}
    assert actual == expected


def test_page_much_longer_than_seed_pages_is_not_truncated(spark):
    rng = random.Random(5)
    # Each host's long page is at a different offset, so most long pages are not selected as seeds.
    articles = [
        [generate_text(rng, 12) for _ in range(3 if page_id % 31 else 1000)]
        for page_id in range(120)
    ]
    pages = [
        (
            page_id,
            f"https://host{page_id // 30}.example/{page_id}",
            "".join(f"<div>{line}</div>" for line in lines),
        )
        for page_id, lines in enumerate(articles)
    ]
    actual = [
        row.text.split("\n")
        for row in sorted(extract_main_text(documents(spark, pages, SCHEMA)).collect())
    ]
    assert set(map(len, actual)) == {3, 1000}
    assert actual == articles


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_removes_template_text_from_rare_layout(request, session):
    rng = random.Random(6)
    notice = "<p class=disclaimer>Prices may change."
    articles = [generate_text(rng, 30) for _ in range(1000)]
    pages = [
        (
            page_id,
            f"https://large.example/{page_id}",
            f"<article><p>{article}{notice * (page_id < 5)}</article>",
        )
        for page_id, article in enumerate(articles)
    ]
    pages += [pages[0], (1000, "https://other.example", pages[0][2])]
    actual = sorted(
        extract_main_text(
            documents(request.getfixturevalue(session), pages, SCHEMA)
        ).collect()
    )
    assert [row.page_id for row in actual if "Prices may change." in row.text] == [1000]
    assert [row.text for row in actual[:-1]] == [articles[0], *articles]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []
