"""Tests for wrapper inference and article extraction on synthetic sites with known articles."""

from __future__ import annotations

import html
import re
import time
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_sorted_tuples
from tests.llm.corpus import (
    pages,
    generate_text,
    read_rows_by_id,
    with_conflicting_columns,
)
from tillpoints.llm import extraction, queries, wrappers
from tillpoints.llm.article import extract_main_text
from tillpoints.llm.extraction import extract_text, infer_wrappers
from tillpoints.llm.html_tokens import tokenize_html


def infer_site_wrapper(*site: str) -> wrappers.Node:
    return reduce(
        wrappers.align,
        (wrappers.build_page_wrapper(tokenize_html(page)) for page in site),
    )


@pytest.mark.parametrize(
    "site, expected",
    [
        (
            ["<h1>a</h1><h2>b</h2>", "<h1>a</h1><h2>c</h2>"],
            "<h1>#fixed</h1><h2>#slot</h2>",
        ),
        (["<h1>a</h1>", "<h1>b</h1><h2>c</h2>"], "<h1>#slot</h1>(<h2>#fixed</h2>)?"),
        (["<div>a</div>" * 2, "<div>b</div>" * 3], "(<div>#slot</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<dt>g<dd>h"],
            "(<dt>#slot</dt><dd>#slot</dd>)+",
        ),
    ],
    ids=["slot", "option", "repetition", "repeated group"],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(site, expected):
    assert wrappers.expression(infer_site_wrapper(*site)) == expected


def element_strategy(children: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    tagged = st.tuples(st.sampled_from(["div", "section", "figure"]), children)
    return tagged.map(lambda pair: "<{0}>{1}</{0}>".format(*pair))


HTML_TREES = st.recursive(
    element_strategy(st.just("x")),
    lambda inner: st.lists(element_strategy(inner), min_size=1, max_size=6).map(
        "".join
    ),
)


def match_ends(node: wrappers.Node, page: str, starts: set[int]) -> set[int]:
    """Return the end offsets of all wrapper matches that begin at any offset in ``starts``."""

    def match_literal(literal: str, offsets: set[int]) -> set[int]:
        return {
            offset + len(literal)
            for offset in offsets
            if page.startswith(literal, offset)
        }

    def match_once(offsets: set[int]) -> set[int]:
        if node.label == wrappers.TEXT:
            return match_literal("x", offsets)
        is_element = node.label not in (wrappers.GROUP, wrappers.PAGE)
        offsets = match_literal(f"<{node.label}>" * is_element, offsets)
        for child in node.children:
            offsets = match_ends(child, page, offsets)
        return match_literal(f"</{node.label}>" * is_element, offsets)

    ends = frontier = match_once(starts) if starts else set()
    while node.repeated and frontier:
        frontier = match_once(frontier) - ends
        ends = ends | frontier
    return ends | starts if node.optional else ends


@settings(max_examples=400, deadline=None)
@given(st.lists(HTML_TREES, min_size=1, max_size=5))
def test_wrapper_matches_all_training_pages(site):
    wrapper = wrappers.from_json(wrappers.to_json(infer_site_wrapper(*site)))
    assert all(len(page) in match_ends(wrapper, page, {0}) for page in site)


LAYOUTS = {
    "marked": """<!DOCTYPE html><head><title>{title}</title><style>p {{}}</style>
        <script>let end = "</p>"</script><body class="has-sidebar"><header><h1>Site</h1></header>
        <nav>{menu}</nav><div id="cookieBanner">{notice}</div><main>
        <article><header><h1>{title}</h1>
        <p>By {noise}</header>{body}<div class="ad">{noise}</div><form><p>{noise}</form></article>
        <section class="comments"><article><p>{long_noise}</article></section></main>
        <aside><p>{long_noise}</aside><!-- <p>{noise}</p> --><footer>{notice}</footer>""",
    "meaningless classes": """<div class="xa">{menu}</div><div class="xb"><p>{notice}</div>
        <div class="xc"><h1>{title}</h1><div class="xd">{body}<div class="xe">{notice}</div>
        <div class="xf">{menu}</div></div></div><div class="xg">{noise}</div>""",
    "no classes": """<div>{menu}</div><div><h1>{title}</h1>{body}</div>
        <div><p>{notice}<p>{notice}</div><p>{notice}""",
    "unmarked sidebar": """<div class="xa"><div class="xb"><h1>{title}</h1>{body}</div>
        <div class="xc"><h3>More</h3><p>{aside}</div></div>""",
    "unmarked comments": """<div class="xa">{menu}</div><h1>{title}</h1><div class="xb">{body}</div>
        <div class="xc"><h3>Readers say</h3>{comments}</div>""",
    "table in a form": """<form><table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td>{notice}</table></form>""",
    "minor headline in a form": "<form>{menu}<div><h2>{title}</h2>{body}</div></form>",
    "layout and topic classes": """<div class="page has-sidebar"><article class="post tag-cookies">
        <h2>{title}</h2>{body}</article><div id="comments">{comments}</div></div>
        <aside>{long_noise}</aside>""",
    "headline in a header": """<header><h1>Site</h1></header><div class="post">
        <div class="post-header"><h1>{title}</h1>By {noise}</div><div>{body}</div></div>""",
    "header deep in the article": """<article><div><header><h2>{title}</h2><p>{noise}</header>
        <div>{body}</div></div></article>""",
    "minor headline outside": '{menu}<div><h2>{title}</h2><div class="xa">{body}</div></div>',
    "comments in the article": """<article><h1>{title}</h1>{body}
        <section><h3>Readers say</h3>{comments}</section></article>""",
    "adverts of any tag": """<site-header>{noise}</site-header><article><h1>{title}</h1>{body}
        <span class="ad">{noise}</span><cookie-banner>{noise}</cookie-banner>
        <div aria-label="Advertisement">{noise}</div></article>""",
}


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    rng, title = Random(seed), generate_text(seed, 5)
    blocks = [("p", generate_text(100 * seed, 25))]
    for i in range(1, rng.randint(1, 9)):
        blocks.append(
            (
                rng.choice(["p", "p", "h2", "blockquote"]),
                generate_text(100 * seed + i, 25),
            )
        )
    indices = range(rng.randint(3, 6))
    links = (f'<li><a href="/{i}">{generate_text(seed - i, 2)}</a>' for i in indices)
    page = LAYOUTS[layout].format(
        title=title,
        body="\n".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu=f"<ul>{''.join(links)}</ul>",
        comments="".join(
            f"<div><h5>{i}</h5><p>{generate_text(seed + i, 40)}</div>" for i in indices
        ),
        aside=generate_text(seed + 7000, 90),
        notice=generate_text(-1, 70),
        noise=generate_text(seed + 5000, 6),
        long_noise=generate_text(seed + 6000, 300),
    )
    return page, " ".join([title, *(text for _, text in blocks)])


def test_extracts_articles_regardless_of_layout_or_partitioning(spark):
    cases = [
        (host, *make_site_page(layout, n))
        for host, layout in enumerate(LAYOUTS)
        for n in range(12)
    ]
    rows = [
        (i, f"https://{host}.example/{i}", page)
        for i, (host, page, _) in enumerate(cases)
    ]
    actual = to_sorted_tuples(extract_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(i, article) for i, (_, _, article) in enumerate(cases)]
    first, second = (
        to_sorted_tuples(infer_wrappers(pages(spark, rows, partitions)))
        for partitions in (1, 5)
    )
    assert first == second and len(first) == len(LAYOUTS)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout):
    wrapper = infer_site_wrapper(
        *(make_site_page(layout, seed)[0] for seed in range(10))
    )
    for page, article in (make_site_page(layout, seed) for seed in range(10, 40)):
        assert extract_main_text(page, wrapper) == article


def test_unmarked_notice_is_not_removed_without_wrapper():
    page, article = make_site_page("meaningless classes", 3)
    assert (
        generate_text(-1, 70) in extract_main_text(page, None)
        and generate_text(-1, 70) not in article
    )


def make_section_page(
    section: int, page_index: int, extra_html: str = ""
) -> tuple[str, str]:
    """Return a page with section-specific CSS classes and notice, and its expected article text."""
    page, article = make_site_page("meaningless classes", 10 * section + page_index)
    name = "".join(chr(ord("a") + int(digit)) for digit in str(section))
    page = page.replace('class="x', f'class="x{name}x').replace(
        generate_text(-1, 70), generate_text(-2 - section)
    )
    return page + extra_html, article


def test_removes_unmarked_notices_when_host_needs_multiple_wrappers(spark):
    cases = [
        make_section_page(section, page_index)
        for section in range(300)
        for page_index in range(5)
    ]
    # This page's layout is unique, so its notice can only be detected from the host's other pages.
    cases.append(make_section_page(7, 5, '<div class="once">x</div>'))
    rows = [(i, f"https://a.example/{i}", page) for i, (page, _) in enumerate(cases)]
    small_host_cases = [make_section_page(7, page_index) for page_index in range(5)]
    rows += [
        (i, "https://b.example/", page)
        for i, (page, _) in enumerate(small_host_cases, len(cases))
    ]
    wrappers_df = infer_wrappers(pages(spark, rows))
    actual = to_sorted_tuples(
        extract_text(pages(spark, rows), wrappers_df), "page_id", "text"
    )
    articles = [article for _, article in cases + small_host_cases]
    assert (
        sum(
            text != article for (_, text), article in zip(actual, articles, strict=True)
        )
        == 0
    )
    assert wrappers_df.filter("layout IS NOT NULL").count() == 301
    assert set(wrappers_df.collect()) == set(
        infer_wrappers(pages(spark, rows, 5)).collect()
    )


def test_keeps_repeated_records_between_paragraphs():
    def build_recipe_page(n: int) -> str:
        steps = (
            f"<div><h5>{n}</h5><p>{generate_text(n + i, 3)}</div>" for i in range(n)
        )
        steps_html = f"<section><h3>Steps</h3>{''.join(steps)}</section>"
        return f"<article><p>{generate_text(n)}</p>{steps_html}<p>{generate_text(-n)}</p></article>"

    text = extract_main_text(
        build_recipe_page(3), infer_site_wrapper(*map(build_recipe_page, range(2, 8)))
    )
    assert all(generate_text(3 + i, 3) in text for i in range(1, 3))


def assert_extracted(build_page):
    """Assert that extraction returns all text on each page except the parts between [[ and ]]."""
    annotated = [
        build_page(lambda i, words=25, n=n: generate_text(10_000 * n + i, words), n)
        for n in range(8)
    ]
    site = [re.sub(r"\[\[|]]", "", page) for page in annotated]
    wrapper = wrappers.from_json(wrappers.to_json(infer_site_wrapper(*site)))
    for page, expected in zip(site, annotated):
        expected = re.sub(r"\[\[.*?]]|<[^>]*>", " ", expected, flags=re.DOTALL)
        assert extract_main_text(page, wrapper) == " ".join(expected.split())


def records(page_index: int, build_record) -> str:
    return "".join(f"<div>{build_record(i)}</div>" for i in range(2 + page_index % 3))


ARTICLE_ENDINGS = {
    "related work": lambda gen_text, _: f'<section id="related-work"><h2>Related work</h2><p>{gen_text(3)}',
    "social impact": lambda gen_text, _: f'<section id="social-impact"><p>{gen_text(3)}<p>{gen_text(4)}</section>',
    "text widget": lambda gen_text, _: f'<div class="text-widget"><p>{gen_text(3)}<p>{gen_text(4)}</div>',
    "steps": lambda gen_text, n: "<section><h3>Steps</h3>"
    + records(n, lambda i: f"<h5>{i + 1}</h5><p>{gen_text(10 + i)}"),
    "questions": lambda gen_text, n: "<section><h2>FAQ</h2>"
    + records(n, lambda i: f"<h3>{gen_text(10 + i, 5)}?</h3><p>{gen_text(20 + i)}"),
    "subheading": lambda gen_text, _: f"<h2>Ingredients</h2><ul><li>{gen_text(3, 3)}<li>{gen_text(4, 3)}</ul>",
    "header row": lambda gen_text, n: f"<table><tr><th>Name<th>Size<tr><td>{gen_text(3, 2)}<td>{n}</table>",
    "labelled rows": lambda gen_text, n: f"<table><tr><td>Name<td>{gen_text(3, 2)}<tr><td>Size<td>{n}",
    "signed comments": lambda gen_text, n: "[[<section><h3>Have your turn</h3>"
    + records(
        n,
        lambda i: f"<div>{gen_text(i, 1)}, {i + 1} May 2024</div><p>{gen_text(10 + i)}",
    )
    + "]]",
    "named comments": lambda gen_text, _: f'[[<div class="fb-comments"><p>{gen_text(3)}</div>]]',
    "teasers": lambda gen_text, n: "[[<section><h3>Read on</h3>"
    + records(
        n,
        lambda i: f"<h4><a href=x>{gen_text(10 + i, 4)}</a></h4><p>{gen_text(20 + i)}",
    )
    + "]]",
    "related posts": lambda gen_text, _: f'[[<div class="related-posts"><p>{gen_text(3)}</div>]]',
    "related links": lambda gen_text, _: f'[[<ul class="related-reading"><li><a href=x>{gen_text(3)}</ul>]]',
    "widget": lambda _, n: f'[[<div class="weather-widget"><p>Sunny, {n} degrees</div>]]',
    "headed notice": lambda gen_text, _: f"[[<h3>Support us</h3><div>{generate_text(0)}</div>]]<p>{gen_text(3)}",
    "closing notice": lambda *_: "[[<p>Subscribe to our letter.</p>]]",
    "notice amid the text": lambda gen_text, n: f"[[<p>Subscribe.</p>]]{f'<p>{gen_text(3)}' * (1 + n % 2)}",
}


@pytest.mark.parametrize("ending", ARTICLE_ENDINGS)
def test_extracts_full_article_without_boilerplate(ending):
    def build_page(gen_text, page_index: int) -> str:
        body = "".join(f"<p>{gen_text(100 + i)}</p>" for i in range(2 + page_index % 2))
        return f"<article><h1>{gen_text(0, 4)}</h1>{body}{ARTICLE_ENDINGS[ending](gen_text, page_index)}</article>"

    assert_extracted(build_page)


def test_ambiguous_class_name_keeps_body_but_drops_outside_content():
    def build_page(gen_text, _) -> str:
        body = f'<div class="text-widget"><p>{gen_text(1)}<p>{gen_text(2)}</div>'
        outside = f'[[<div class="social-feed"><p>{gen_text(3, 400)}</div>]]'
        return f"<div><h1>{gen_text(0, 4)}</h1>{body}</div>{outside}"

    assert_extracted(build_page)


@pytest.mark.parametrize("siblings", [10, 63, 65, 1000])
@pytest.mark.parametrize("unit", ["<div>{}</div>", "<h2>{0}</h2><div><p>{0}</div>"])
def test_removes_unmarked_notices_for_any_sibling_count(siblings, unit):
    def build_page(gen_text, page_index: int) -> str:
        units = [unit.format(gen_text(i, 8)) for i in range(siblings + page_index % 3)]
        units.insert(len(units) // 2, "[[<div><p>Please subscribe.</div>]]")
        return (
            f"[[<div>Our top line</div>]]{''.join(units)}[[<div>Our bottom line</div>]]"
        )

    assert_extracted(build_page)


@pytest.mark.parametrize("depth", [10, 30, 32, 61, 62, 63, 64, 1000])
@pytest.mark.parametrize("unclosed", ["<div>", '<div class="xa"><section>'])
def test_removes_unmarked_menus_and_footers_at_any_depth(depth, unclosed):
    def build_page(gen_text, page_index: int) -> str:
        menu = f"<div><ul><li><a href=x>{gen_text(1, 2)}</a><li><a href=x>{gen_text(2, 2)}</a></ul></div>"
        body = f"<p>{gen_text(3)}<p>{gen_text(4)}</p>{'<blockquote>' * (page_index % 2)}<p>{gen_text(5)}"
        footer = f"<div>{generate_text(0)}</div>"
        return f"{unclosed * depth}[[{menu}]]<div><h1>{gen_text(0, 4)}</h1>{body}</div>[[{footer}]]"

    assert_extracted(build_page)


def test_extracts_same_text_with_broadcast_disabled(spark, configure, monkeypatch):
    cases = [
        make_site_page(layout, n)
        for layout in ("no classes", "marked")
        for n in range(12)
    ]
    rows = [
        (i, f"https://{i // 12}.example/{i}", page) for i, (page, _) in enumerate(cases)
    ]
    wrappers_df = infer_wrappers(pages(spark, rows[:12]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(extraction, "_PAGES_PER_SALT", 5)
    actual = to_sorted_tuples(
        extract_text(pages(spark, rows), wrappers_df), "page_id", "text"
    )
    assert actual == [(i, article) for i, (_, article) in enumerate(cases)]


def test_wrapper_from_single_or_duplicated_page_preserves_article():
    page, article = make_site_page("marked", 3)
    assert {
        extract_main_text(page, infer_site_wrapper(*[page] * copies))
        for copies in (1, 2, 9)
    } == {article}


def test_pruned_wrapper_preserves_text():
    site = [
        f'<article><h1>{n}</h1><div class="{n}">in {n}</div></article>'
        for n in "abcdefgh"
    ]
    wrapper = wrappers.prune_wrapper(infer_site_wrapper(*site), max_nodes=6)
    assert wrappers.expression(wrapper) == "<article><h1>#slot</h1></article>"
    assert extract_main_text(site[2], wrapper) == "c in c"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;\n\t c </p>", "a & b é😀 <p> c"),
        ("<P>un<B>bro</b>ken<br>line<img alt='>'><p>next", "unbroken line next"),
        ("<p>a<span hidden>b<span>c</span>d</span> e<button>f</button>", "a e"),
        ("</div>1 < 2 <p>x</i></li><script>never closed", "1 < 2 x"),
        ("<p>&#" + "9" * 5000 + ";<svg/>x<a href", "�x"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<article><p><a href=x>all link</a><table><tr><td>1<td>2</table>",
            "all link 1 2",
        ),
        ('<h1 class="page-header">a</h1><h2 id="related-work">b</h2><p>c', "a b c"),
        ('<article><table><tr class="header"><th>a<tr><td>b</table>', "a b"),
        ('<body class="ads"><pre>a <span class="comment"># b</span></pre>', "a # b"),
    ],
    ids=range(10),
)
def test_parses_html_like_a_browser(page, text):
    assert extract_main_text(page, infer_site_wrapper(page)) == text


@pytest.mark.parametrize(
    "unit", ["<div>x ", "<p>x ", "<h2>x</h2><dl>x</dl>", "x <a <a ", "x <b>"]
)
def test_deep_and_long_pages_are_not_truncated(unit):
    page = f"<article>{unit * 10_000}"
    start_time = time.process_time()
    expected = 1 if "<a" in unit else page.count("x")
    assert extract_main_text(page, infer_site_wrapper(page)).count("x") == expected
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("depth", [63, 64, 80, 5000])
@pytest.mark.parametrize("unclosed", ["<div>", "<article>"])
def test_removes_boilerplate_at_any_depth(unclosed, depth):
    boilerplate = (
        '<div class="ad"><div>x</div>x</div><nav><ul><li>x<li>x</nav><form><p>x</form>'
    )
    page = f"{unclosed * depth}<p>a</p>{boilerplate}<p>b<aside>x</aside>c"
    assert extract_main_text(page, infer_site_wrapper(page)) == "a b c"


def test_extracts_article_from_deeply_nested_form():
    page = (
        "<div>" * 200 + f"<form><h1>a</h1><p>{generate_text(1)}</p><nav>x</nav></form>"
    )
    assert extract_main_text(page, infer_site_wrapper(page)) == f"a {generate_text(1)}"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, "HTTP://u@A.example:80/", "<p>x"),
    ] * 2
    result_df = extract_text(
        with_conflicting_columns(pages(spark, [*rows, (3, "//a.example", "plain")]))
    )
    expected = [
        (1, ""),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, "plain"),
        (None, "x"),
        (None, "x"),
    ]
    assert to_sorted_tuples(result_df, "page_id", "text") == expected
    assert to_sorted_tuples(infer_wrappers(pages(spark, rows)), "host") == [
        ("",),
        ("a.example",),
    ]
    assert extract_text(pages(spark, [])).count() == 0


def test_sample_page_text_matches_article_element(spark, sample):
    pages_by_id = read_rows_by_id(sample, "pages")
    for row in queries.page_texts(spark, sample).collect():
        inner_html = re.search(
            "<article>(.*)</article>", pages_by_id.pop(row.page_id)["html"], re.DOTALL
        )[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", inner_html)).split()
        )
        assert row.n_chars == len(row.text)
    assert not pages_by_id
