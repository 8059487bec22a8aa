"""Tests for main text extraction on synthetic sites, using entropy and markup hints as complementary signals."""

import html
import re
from collections import Counter, defaultdict
from math import log

import pytest

from duebook.llm.page_outline import PageOutline
from duebook.llm.page_pruning import BranchStats, PruningConfig, select_main_text
from duebook.llm.queries import page_texts
from duebook.llm.site_style_tree import extract_main_text, style_trees
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder

PAGES_SCHEMA = "page_id long, url string, html string"
SLOGAN = "Made up since this morning"


def build_generic_page(body: str, page_num: int = 0) -> str:
    """Wrap the body in a page template with no semantic tags, classes or IDs."""
    return (
        f"<html><body><div>{SLOGAN}</div><div><div>Offer {'AB'[page_num % 2]} of the week</div><div>{body}</div></div>"
        f"<div>Served in {page_num} ms</div><p>All rights made up</p>"
    )


def texts(spark, pages, config=PruningConfig()):
    pages_df = create_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, config).orderBy("page_id").collect()
    ]


def alone(markup):
    """Return the main text lines of a page, treating it as the only page on its site."""
    return select_main_text(
        PageOutline(markup, site=1), {}, 0.0, PruningConfig()
    ).split("\n")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t b&nbsp;c </p><P>d<b>e</b> f<p>g<br>h", ["a b c", "de f", "g", "h"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &nonsense; 1 < 2 & 3",
            ["<p> &amp; é😀 &nonsense; 1 < 2 & 3"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT >a<!-- <p>b --><style>c</style><?x?>d',
            ["ad"],
        ),
        (
            "<div title='a > b' data-x=\"<p>\">c</div></span></div>d<script>e",
            ["c", "d"],
        ),
        (
            "<ul><li class=ad>a<li>b</ul><table><tr><td class=sideBar>c<td>d<tr><td>e</table>",
            ["b", "d", "e"],
        ),
        (
            "<p>a <span class='ad'>x<span>y</span>z</span>b<button>c</button><span hidden>d</span>",
            ["a b"],
        ),
        (
            "<form><div class='has-sidebar'><main>a</main></div><label>b</label></form>",
            ["a"],
        ),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<footer>d</footer></article>",
            ["b", "c"],
        ),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
        ("<div>" * 5000 + "deep" + "<a href='" * 5000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_blocks_from_malformed_and_semantic_html(markup, blocks):
    assert alone(markup) == blocks


def test_entropy_only_pruning_removes_repeated_boilerplate(either):
    articles = [
        [generate_text(10 * page_num + line, 30) for line in range(1 + page_num % 3)]
        + [SLOGAN]
        for page_num in range(30)
    ]
    pages = [
        (
            f"http{'s' * (page_num % 2)}://Site.example:80/{page_num}",
            build_generic_page("<p>".join(lines), page_num),
        )
        for page_num, lines in enumerate(articles)
    ]
    pages += [
        ("http://site.example/empty", build_generic_page("")),
        ("http://other.example/", f"<div>{SLOGAN}</div>"),
    ]
    assert texts(either, pages, PruningConfig(use_markup=False)) == [
        *map("\n".join, articles),
        "",
        SLOGAN,
    ]


def test_entropy_prunes_boilerplate_inside_article_but_keeps_repeated_heading(spark):
    template = "<article><h2>Method</h2><div>{}</div><div class=x7>Print this recipe</div></article>"
    pages = [
        (f"http://a.example/{page_num}", template.format(generate_text(page_num, 40)))
        for page_num in range(10)
    ]
    assert texts(spark, pages) == [
        f"Method\n{generate_text(page_num, 40)}" for page_num in range(10)
    ]


def test_entropy_only_pruning_removes_dynamic_boilerplate_and_keeps_short_article_blocks(
    spark,
):
    def build_page(page_num: int) -> tuple[str, str]:
        advert, headline, lead, quotation, notice = (
            generate_text(100 * page_num + part, 6) for part in range(5)
        )
        body = [
            generate_text(100 * page_num + 10 + line, 60)
            for line in range(1 + page_num % 4)
        ]
        article_markup = f"<h1 class=t>{headline}</h1><div>{lead}</div><div>{'<p>'.join(body)}<ul><li>{quotation}</ul></div>"
        markup = f"<div><div>{advert}</div></div><div>{article_markup}</div><div>{notice}</div>"
        return markup, "\n".join([headline, lead, *body, quotation])

    markups, articles = zip(*map(build_page, range(24)), strict=True)
    pages = [
        (f"http://a.example/{page_num}", markup)
        for page_num, markup in enumerate(markups)
    ]
    assert texts(spark, pages, PruningConfig(use_markup=False)) == list(articles)


def test_keeps_all_equal_sized_sections_of_fixed_layout(spark):
    articles = [
        [generate_text(100 * page_num + part, 20) for part in range(15)]
        for page_num in range(10)
    ]
    pages = [
        ("http://a.example/", "".join(f"<div>{text}</div>" for text in article))
        for article in articles
    ]
    assert texts(spark, pages) == list(map("\n".join, articles))


def test_markup_hints_remove_boilerplate_unique_to_each_page(spark):
    def build_page(page_num: int) -> str:
        unique_texts = [generate_text(100 * page_num + part, 20) for part in range(6)]
        return (
            f"<div><a href=/a>{unique_texts[1]}</a> | </div><div class='post-body'>{unique_texts[0]}</div>"
            f"<aside>{unique_texts[2]}</aside><div id=comments><article>{unique_texts[3]}</article></div>"
            f"<p class=cookie_notice>{unique_texts[4]}<form>{unique_texts[5]}"
        )

    pages = [
        (f"http://{'aab'[page_num]}.example/{page_num}", build_page(page_num))
        for page_num in range(3)
    ]
    assert texts(spark, pages) == [
        generate_text(100 * page_num, 20) for page_num in range(3)
    ]


def test_keeps_main_text_outside_teaser_article_and_drops_note_outside_full_article(
    spark,
):
    template = f"<div>{SLOGAN}</div><div>{{}}</div><article>{{}}</article>"
    page_blocks = [
        (generate_text(page_num, 200), generate_text(100 + page_num, 8))
        for page_num in range(10)
    ]
    pages = [
        (f"http://a.example/{page_num}", template.format(*blocks))
        for page_num, blocks in enumerate(page_blocks)
    ]
    pages.append(
        (
            "http://b.example/",
            f"<div>A note</div><article>{generate_text(50, 200)}</article>",
        )
    )
    assert texts(spark, pages) == [*map("\n".join, page_blocks), generate_text(50, 200)]


def test_content_sidebar_wrapper_is_not_boilerplate():
    markup = "<div class='content-sidebar-wrap'><article>a</article><div class='sidebar wrap'>b</div></div>"
    assert alone(markup) == ["a"]


# Page templates: placeholders 0-2 are article blocks, and 3-4 are boilerplate.
LAYOUTS = [
    "<article class='post comments-open'><h1>{0}</h1><p>{1}<p>{2}</article><aside>{3}</aside>",
    "<form><nav>{3}</nav><article><h1>{0}</h1><p>{1}<p>{2}</article><form>{4}</form></form>",
    "<form><div class=menu>{3}</div><div><p>{0}<p>{1}<p>{2}</div></form>",
    "<article><h2 id=related-work>{0}</h2><p>{1}<section id=market-share>{2}</section></article>",
    "<div><h2 id=related-work>{0}</h2><p>{1}<section id=market-share>{2}</section></div>",
    "<article><h1>{0}</h1><p>{1}<div class=share-buttons>{3}</div><p>{2}</article>",
    "<article><p>{0}<p>{1}<p>{2}</article><div id=responses><p>{3}<p>{4}</div>",
    "<main><h1>{0}</h1><article><p>{1}<p>{2}</article><ol><li><article>{3}</article></ol><p>{4}</main>",
    "<div class=modal><article><p>{0}<p>{1}<p>{2}</article></div>",
    "<div><p>{0}<p>{1}<p>{2}</div><div id=comments><article>{3}{3}{3}</article><article>{4}{4}{4}</article></div>",
    "<div class=sidebar-layout><div><p>{0}<p>{1}<p>{2}</div><div class=sidebar>{3}</div></div>",
]


def generate_site_pages(pages_per_site=12):
    """Yield (URL, markup, expected article text) for each page, with one site per layout."""
    for site, layout in enumerate(LAYOUTS):
        for page_num in range(pages_per_site):
            blocks = [
                generate_text(1000 * site + 10 * page_num + part, size)
                for part, size in enumerate([6, 40, 30, 90, 90])
            ]
            markup = f"<div>{SLOGAN}</div>{layout.format(*blocks)}<p>Page {page_num}"
            yield f"http://site{site}.example/{page_num}", markup, "\n".join(blocks[:3])


@pytest.mark.parametrize("pages_each", [3, 12])
def test_markup_hints_weight_style_tree_scores_without_overriding_them(
    spark, pages_each
):
    pages = list(generate_site_pages(pages_each))
    assert texts(spark, [page[:2] for page in pages]) == [
        article for *_, article in pages
    ]


def test_article_duplicated_at_two_urls_keeps_the_only_blockquote_on_its_site(spark):
    bodies = [generate_text(page_num, 60) for page_num in range(10)] + [
        f"{generate_text(10, 60)}<blockquote>Made up</blockquote>"
    ] * 2
    pages = [
        (f"http://a.example/{n}", build_generic_page(f"<article>{body}</article>", n))
        for n, body in enumerate(bodies)
    ]
    assert texts(spark, pages)[-2:] == [f"{generate_text(10, 60)}\nMade up"] * 2


def test_template_slot_weight_decreases_with_page_count():
    outline = PageOutline(
        f"<div>{generate_text(1, 3)}</div><div>{generate_text(2, 90)}</div>", site=1
    )

    def is_slot_retained(num_pages, threshold):
        tree = {
            element.key: BranchStats(num_pages, 0.0, 0.0, element.chars)
            for element in outline.elements
        }
        return generate_text(1, 3) in select_main_text(
            outline, tree, 0.0, PruningConfig(threshold=threshold)
        )

    assert [
        sum(is_slot_retained(num_pages, threshold) for num_pages in range(1, 12))
        for threshold in (0.95, 0.8, 0.5)
    ] == [2, 4, 6]


def reference_style_tree(markups, site):
    """Build a reference style tree by merging a site's DOMs in memory and computing each entropy from its definition."""

    def entropy(counts):
        return -sum(count / sum(counts) * log(count / sum(counts)) for count in counts)

    styles = defaultdict(dict)
    pages_by_text = defaultdict(lambda: defaultdict(set))
    for page_num, markup in enumerate(set(markups)):
        outline = PageOutline(markup, site)
        for element in outline.elements:
            styles[element.key][page_num] = tuple(element.style)
        for element, text in outline.blocks:
            pages_by_text[element.key][re.sub("[0-9]", "", text).encode() + b"\n"].add(
                page_num
            )
    tree = {}
    for key, style_by_page in styles.items():
        blocks = [
            (len(text), entropy([1] * len(pages)))
            for text, pages in pages_by_text[key].items()
            for _ in pages
        ]
        text_entropy = sum(
            size * block_entropy for size, block_entropy in blocks
        ) / max(sum(size for size, _ in blocks), 1)
        new_chars = sum(map(len, pages_by_text[key])) / len(style_by_page)
        tree[key] = BranchStats(
            len(style_by_page),
            entropy(Counter(style_by_page.values()).values()),
            text_entropy,
            new_chars,
        )
    return {key: branch for key, branch in tree.items() if branch.pages > 1}


def test_style_trees_match_in_memory_reference(large):
    pages = [page[:2] for page in generate_site_pages()]
    pages += [
        (
            f"http://varied.example/{n}",
            build_generic_page("<p>".join(generate_text(n, 1 + n % 3).split()), n),
        )
        for n in range(9)
    ]
    pages_df = create_df(
        large,
        [(0, f"{url}{suffix}", markup) for url, markup in pages for suffix in "ab"],
        PAGES_SCHEMA,
    )
    hosts = (
        pages_df.selectExpr("parse_url(url, 'HOST') AS host")
        .distinct()
        .selectExpr("host", "xxhash64(host)")
        .collect()
    )
    stats_by_node = {
        node: BranchStats(*stats) for _, node, *stats in style_trees(pages_df).collect()
    }
    text_by_url = {row.url: row.text for row in extract_main_text(pages_df).collect()}
    for host, site in hosts:
        site_pages = {url: markup for url, markup in pages if f"//{host}/" in url}
        tree, mean_entropy = (
            reference_style_tree(site_pages.values(), site),
            stats_by_node.pop(site).text_entropy,
        )
        assert all(
            stats_by_node.pop(key) == pytest.approx(branch, abs=1e-9)
            for key, branch in tree.items()
        )
        assert all(
            text_by_url[f"{url}a"]
            == select_main_text(
                PageOutline(site_pages[url], site), tree, mean_entropy, PruningConfig()
            )
            for url in site_pages
        )
    assert not stats_by_node


def test_keeps_article_repeated_on_every_page(spark):
    pages = [
        (f"http://a.example/{page_num}", f"<nav>{page_num}</nav><div>Same story</div>")
        for page_num in range(20)
    ]
    assert texts(spark, pages) == ["Same story"] * 20


def test_handles_edge_case_rows(either):
    paragraphs = [generate_text(seed, 5) for seed in range(20_000)]
    pages = [
        (None, None),
        ("http://a.example", ""),
        (None, "bare"),
        ("no host", "<p>x"),
        ("no host", "<p>x"),
    ]
    pages.append(("http://a.example/", "<p>".join(paragraphs)))
    assert texts(either, pages) == ["", "", "bare", "x", "x", "\n".join(paragraphs)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert texts(spark, []) == []
    pages_df = create_df(spark, [(None, "http://a.example", "x")], PAGES_SCHEMA)
    assert_conflicting_columns_preserved(
        extract_main_text(with_conflicting_columns(pages_df, "text"))
    )


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page_id, url, markup in sorted(
        load_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        page_texts(spark, get_data_folder("sf0.1")).orderBy("page_id").collect()
        == expected
    )

    pages_df = spark.read.parquet(f"{get_data_folder('sf0.1')}/pages.parquet")
    entropy_only_texts = dict(
        extract_main_text(pages_df, PruningConfig(use_markup=False))
        .select("page_id", "text")
        .collect()
    )
    assert all(text in entropy_only_texts[page_id] for page_id, _, text, _ in expected)
    assert sum(
        text == entropy_only_texts[page_id] for page_id, _, text, _ in expected
    ) == len(expected)
