import html
import random
import re

import pytest

from tests.llm.support import prose, read_sample_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.dom import match_trees, parse
from tiffin.llm.extraction import extract_main_text
from tiffin.llm.wrappers import extract_host_texts

# Synthetic site layouts.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1>{menu}</header><div class="cookie-notice">{noise}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div><p>Please subscribe.</p>
        <section id="comments">{comments}</section></article><aside>{noise}</aside></main><footer>{noise}</footer>""",
    "meaningless classes": """<div class="qa">{menu}</div><div class="qb"><div class="qc"><h1>{title}</h1>{body}
        <div class="qd">Share this story</div></div><div class="qe">{comments}</div><div class="qf">{noise}</div></div>
        <div class="qg">All rights reserved.</div>""",
    "no classes": """<div>Welcome to the site</div><div>{menu}</div><div><h1>{title}</h1><div>{body}</div>
        <div><h3>Readers say</h3>{comments}</div></div><div>{noise}</div>""",
    "nested comments": """{menu}<article><h1>{title}</h1>{body}<section><article><p>{noise}</p>
        <article><p>{noise}</p></article></article></section></article>""",
    "announced comments": """{menu}<article><h1>{title}</h1>{body}<h2>Comments (3)</h2><h3>Newest</h3>{comments}
        <p>{noise}</p></article>""",
    "table": """<table><tr><td colspan=2>The Site<tr><td>{menu}<p>{noise}<td><h2>{title}</h2>{body}{menu}
        <tr><td>Made by hand</table>""",
    "framed by a form": """<form><div class="page-with-sidebar"><div class="post tag-cookies"><h1>{title}</h1>{body}
        </div><div class="sideBar-2 widget">{noise}</div></div></form>""",
    "numbered classes": """<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}</div>
        <div class="c3">{comments}</div><div class="c4"><p>{noise}</p></div>""",
    "varying rows": "<table><tr><td>{noise}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{noise}</table>",
    "bare sections": "<section>{menu}</section><section><h1>{title}</h1>{body}</section><section>{comments}</section>",
    "long thread": "{menu}<div><h1>{title}</h1>{body}</div><div>"
    + "{comments}" * 8
    + "</div>",
    "second-rank title": "<div><h1>The Site</h1>{menu}</div><div><h2>{title}</h2><div class=entry>{body}</div></div>",
    "named header": "<div id=page><div id=header><p>{noise}</p></div><h1>{title}</h1>{body}</div>",
}


def article(seed: int) -> list[str]:
    return [
        prose(seed, 5),
        *(prose(100 * seed + n, 25 + 10 * n) for n in range(1, 2 + seed % 5)),
    ]


def render_page(layout: str, blocks: list[str], seed: int) -> str:
    menu = (
        "<ul>"
        + "".join(
            f"<li><a href='/{n}'>{prose(seed + n, 2)}</a>" for n in range(3 + seed % 3)
        )
        + "</ul>"
    )
    comments = "".join(
        f"<div><b>{prose(n, 1)}</b><p>{prose(7 * seed + n, 18)}</p></div>"
        for n in range(seed % 7)
    )
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    rendered = LAYOUTS[layout].format(
        menu=menu, title=blocks[0], body=body, comments=comments, noise=prose(-seed, 12)
    )
    return f"<!DOCTYPE html><html><head><title>{blocks[0]}</title></head><body>{rendered}</body></html>"


def extract(*pages: str) -> list[str]:
    return extract_host_texts([parse(markup) for markup in pages])


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        parts = re.split(r"</?(?:h1|p|br)>", re.sub("</?b>", "", article_html))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_from_each_layout(layout):
    seeds = range(1, 13)
    texts = extract(*(render_page(layout, article(seed), seed) for seed in seeds))
    assert texts == ["\n".join(article(seed)) for seed in seeds]


@pytest.mark.parametrize("cut", [2, 3, 5])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><div>{}</div><div class=ad>Buy now</div><div>{}</div></div>",
        "<div><div class=intro><h1>{}</h1>{}</div><div class=rest><div>{}</div></div></div>",
        "<section><h1>{}</h1>{}</section><section>{}</section>",
    ],
    ids=["advert", "introduction", "sections"],
)
def test_extracts_full_article_split_across_containers(request, layout, cut):
    if "intro" in layout and cut == 5:
        request.applymarker(
            pytest.mark.xfail(
                reason="a short box of another class looks like a sidebar", strict=True
            )
        )
    articles = [
        [prose(seed, 5), *(prose(100 * seed + n, 30) for n in range(6))]
        for seed in range(1, 7)
    ]
    article_parts = [
        (blocks[0], "<p>" + "<p>".join(blocks[1:cut]), "<p>" + "<p>".join(blocks[cut:]))
        for blocks in articles
    ]
    assert extract(*(layout.format(*parts) for parts in article_parts)) == [
        "\n".join(blocks) for blocks in articles
    ]


def test_duplicate_articles_and_shared_lines_are_not_treated_as_boilerplate():
    original = article(4)
    versions = [original] * 5 + [
        [*original[:-1], "a corrected ending"],
        ["a new headline", *original[1:]],
    ]
    texts = extract(
        *(
            render_page("framed by a form", blocks, seed)
            for seed, blocks in enumerate(versions)
        )
    )
    assert texts == ["\n".join(blocks) for blocks in versions]
    articles = [
        article(seed) + ["A common closing line."] * (seed % 2) for seed in range(1, 11)
    ]
    assert extract(*(render_page("semantic", blocks, 1) for blocks in articles)) == [
        "\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("just text &amp", "just text &"),
        ("<p>1 < 2, cut off <a href='" + "x<a " * 50_000, "1 < 2, cut off"),
        ("<p>a <b>b</b>c &amp; &#233;\n\t d&nbsp;e<br>f<p>g", "a bc & é d e\nf\ng"),
        (
            "<script>document.write('</p>x')</script><style>p{}</style><!-- <p>c --><![bad]><p>kept",
            "kept",
        ),
        (
            "<article>a<p hidden>h</p><span style='display: none'>h</span><ul><li>b<li>c</ul>d</article>",
            "a\nb\nc\nd",
        ),
        (
            "<article><pre><span class=comment># why</span> code</pre><p><a href=x>a link</a>",
            "# why code\na link",
        ),
        (
            "<article class='comments-open'><h1>short</h1></article><p>a longer remark beside it",
            "short",
        ),
        (
            "<section><p>one two three</section><section><p>four</section>",
            "one two three\nfour",
        ),
        (
            "<article><h1>a</h1><h3>2 replies</h3><p>b<h2>Comments on c</h2><p>d",
            "a\nComments on c\nd",
        ),
        (
            "<article><h1>Comments</h1><article><p>the longer body",
            "Comments\nthe longer body",
        ),
        ("<nav>menu</nav><form><label>Name</label></form><footer>end</footer>", ""),
        ("</div></p>" + "<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda text: text[:12],
)
def test_single_page_extraction_uses_dom_structure(markup, text):
    assert extract(markup) == [text]


def test_tree_matching_preserves_order_and_skips_optional_nodes():
    left = parse("<h1>a</h1><ul><li>b</ul><h2>c</h2><p>d</p>")
    right = parse("<p>e</p><h1>f</h1><h2>g</h2><p>h</p>")
    pairs = [
        (child.ours.blocks[0].text, child.theirs.blocks[0].text)
        for child in match_trees(left, right).below
    ]
    assert pairs == [("a", "f"), ("c", "g"), ("d", "h")]


def test_finds_all_matches_in_long_sibling_lists_of_unequal_length():
    def build_siblings(numbers: range):
        return parse("".join(f"<h{2 + n % 2}>part {n}</h{2 + n % 2}>" for n in numbers))

    matches = match_trees(
        build_siblings(range(300)), build_siblings(range(-200, 300))
    ).below
    pairs = [
        (child.ours.blocks[0].text, child.theirs.blocks[0].text) for child in matches
    ]
    assert pairs == [(f"part {n}",) * 2 for n in range(300)]


@pytest.mark.parametrize("seed", range(20))
def test_splitting_sibling_lists_preserves_match_weight(monkeypatch, seed):
    rng = random.Random(seed)

    def generate_element(depth: int) -> str:
        tag = rng.choice(["div", "section", "aside"])
        nested = depth and rng.random() < 0.5
        inner = (
            "".join(generate_element(depth - 1) for _ in range(rng.randint(1, 3)))
            if nested
            else rng.randrange(60)
        )
        return f"<{tag} class={rng.choice('xy')}>{inner}</{tag}>"

    left, right = (
        parse("".join(generate_element(2) for _ in range(rng.randint(1, 60))))
        for _ in range(2)
    )
    expected_weight = match_trees(left, right).weight
    monkeypatch.setattr("tiffin.llm.dom._MAX_TABLE_CELLS", 6)
    assert match_trees(left, right).weight == expected_weight


def test_handles_edge_case_rows_and_large_host(cramped_spark):
    long_article = [f"part {n}" for n in range(3000)]
    long_page = "<article>" + "".join(
        f"<h{2 + n % 2}>{block}</h{2 + n % 2}>" for n, block in enumerate(long_article)
    )
    cases = [
        (
            seed,
            f"https://BIG.example:8080/{seed}",
            render_page("no classes", article(seed), seed),
            "\n".join(article(seed)),
        )
        for seed in range(1, 61)
    ]
    cases += [
        (70, None, "<p>no url", "no url"),
        (71, "::", None, ""),
        (None, "https://big.example/", "", ""),
    ]
    cases += [(72, "http://long.example/", long_page, "\n".join(long_article))] * 2
    pages_df = create_df(
        cramped_spark,
        [case[:3] for case in cases],
        "page_id long, url string, html string",
    )
    expected = sorted(
        ((page_id, url, text) for page_id, url, _, text in cases),
        key=lambda row: row[0] or 0,
    )
    assert (
        collect_sorted_rows(
            extract_main_text(with_conflicting_columns(pages_df), cohort_pages=20)
        )
        == expected
    )
