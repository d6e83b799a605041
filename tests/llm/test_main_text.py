import html
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketwave.llm import lookups, queries
from basketwave.llm.html_blocks import FURNITURE, extract_blocks
from basketwave.llm.main_text import extract_main_text
from basketwave.llm.suffix_array import count_pages_per_run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    collect_by_id,
    data_folder,
    generate_text,
    split,
    table,
)


def article(seed):
    return [
        generate_text(f"{seed} {part}", n_words)
        for part, n_words in enumerate([5, 40, 2, 60])
    ]


def make_non_semantic_page(paragraphs, ad_id):
    """Build a synthetic page with no semantic markup to identify the article."""
    body = "".join(
        f"<p>{text}</p>"
        for text in [*paragraphs[:2], "Tell your friends", *paragraphs[2:]]
    )
    return (
        f"<body><div>{generate_text('menu', 12)}</div><div>{generate_text(f'advert {ad_id}', 15)}</div>"
        f"<div>{body}</div><div>{generate_text('legal', 150)} {paragraphs[0][:3]}</div></body>"
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=6), st.integers(1, 7)
)
def test_suffix_array_page_counts_match_brute_force(pages, run_length):
    expected = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - run_length + 1):
            expected[tuple(page[start : start + run_length])].add(page_id)
    tokens = [token for page in pages for token in page]
    page_ids = np.array(
        [page_id for page_id, page in enumerate(pages) for _ in page], np.int64
    )
    offsets, counts = count_pages_per_run(
        np.array(tokens, np.uint64), page_ids, run_length
    )
    actual = [
        (tuple(tokens[start : start + run_length]), count)
        for start, count in zip(offsets, counts)
    ]
    assert actual == sorted(
        (run, len(run_pages)) for run, run_pages in expected.items()
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;amp; &#233;&copy;\n\t b<b>c</b> <i>d<p>e<br>f",
            ["a &amp; é© bc d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><a title="a>b">1 < 2</a>',
            ["1 < 2"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><p>one <button>no</button>two</p></div><p hidden>no<p>three",
            ["one two", "three"],
        ),
        (
            "<body class=sidebar><div class='has-sidebar shadow'>a<div id=cookieNotice>no</div>b",
            ["a", "b"],
        ),
        (
            "<header>no</header><article><header><h1>Title</h1></header><footer>no</footer>",
            ["Title"],
        ),
        (
            f"<form><nav>no</nav><div class=left-sidebar><h1>Title</h1>{'x' * 300}</div></form>",
            ["Title", "x" * 300],
        ),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "</x>" * 50_000 + '<a b="' * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_content_blocks(markup, expected):
    assert [
        block.text.decode()
        for block in extract_blocks(markup)
        if block.region != FURNITURE
    ] == expected


@pytest.mark.parametrize("shard_bytes", [1 << 21, 20_000, 3000])
def test_detects_boilerplate_by_repetition_for_any_shard_size(spark, shard_bytes):
    articles = [article(max(n, 3)) for n in range(120)]
    hosts = ["example.com", "WWW.example.com"]
    rows = [
        (n, f"https://{hosts[n % 2]}/{n}", make_non_semantic_page(texts, n % 20))
        for n, texts in enumerate(articles)
    ]
    rows.append(
        (500, "https://other.example.com/", make_non_semantic_page(article(500), 0))
    )
    actual = collect_by_id(
        extract_main_text(
            table(spark, rows, PAGES_SCHEMA), repeat_share=0.05, shard_bytes=shard_bytes
        ),
        "page_id",
    )
    assert [actual[n].text for n in range(120)] == [
        "\n".join(texts) for texts in articles
    ]
    assert {
        (actual[n].n_repeated_blocks, actual[n].n_marked_blocks) for n in range(120)
    } == {(4, 0)}
    assert generate_text("menu", 12) in actual[500].text


def test_extracts_same_text_when_hosts_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    rows = [
        (n or None, None, make_non_semantic_page(article(n), n % 5)) for n in range(60)
    ]
    rows.append((500, "https://small.example/", "<p>alone"))
    actual = collect_by_id(
        extract_main_text(
            table(spark, rows, PAGES_SCHEMA), repeat_share=0.05, shard_bytes=9000
        ),
        "page_id",
    )
    expected = {n or None: "\n".join(article(n)) for n in range(60)} | {500: "alone"}
    assert {page_id: row.text for page_id, row in actual.items()} == expected


def test_keeps_duplicate_articles_and_removes_unique_comments(spark):
    def make_page(text, n):
        comments = f"<div class=comments><article>{generate_text(f'reader {n}', 300)}</article></div>"
        return f"<div>{generate_text(n, 9)}</div><article><p>{text}</p>{comments}</article>"

    duplicate_text = generate_text("copied", 50)
    long_text = generate_text("long", 400_000)
    rows = [
        (n, "http://a.example/", make_page(duplicate_text, n)) for n in (1, 2, 3, 4, 4)
    ] + [(None, None, make_page(long_text, 0))]
    rows += [
        (100 + n, None if n % 2 else "not a url", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    actual = extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    expected = (
        dict.fromkeys((1, 2, 3, 4), duplicate_text)
        | {None: long_text}
        | {100 + n: " ".join(split(text)) for n, text in enumerate(EDGE_CASE_TEXTS)}
    )
    assert len(actual) == len(rows)
    assert all(
        (row.text, row.n_chars) == (expected[row.page_id], len(row.text))
        for row in actual
    )


def test_keeps_all_article_sections_and_removes_comments_by_position(spark):
    def make_lines(n):
        return [
            generate_text(f"{n} {part}", n_words)
            for part, n_words in enumerate([6, 20, 70, 50, 4])
        ]

    def make_page(n):
        title, lead, first, second, item = make_lines(n)
        comments = "".join(
            f"<div class=c7><p>{generate_text(f'{n} reader {reader}', 45)}</div>"
            for reader in range(6)
        )
        return (
            f"<h1>The made-up news</h1><div class=c1>{generate_text(f'teaser {n}', 12)}</div>"
            f"<div class=c2><h1>{title}</h1><p>{lead}</div>"
            f"<div class=c3><p>{first}</div><div class=c4>{generate_text('advert', 12)}</div>"
            f"<div class=c3><p>{second}<ul><li>{item}</ul></div><div class=c6>{comments}</div>"
        )

    actual = collect_by_id(
        extract_main_text(
            table(
                spark,
                [(n, "//a.example", make_page(n)) for n in range(4)],
                PAGES_SCHEMA,
            )
        ),
        "page_id",
    )
    assert [actual[n].text.split("\n") for n in range(4)] == list(
        map(make_lines, range(4))
    )


def test_extracts_articles_from_generated_pages(spark):
    actual = collect_by_id(queries.page_texts(spark, data_folder()), "page_id")
    for page in queries.read_pages(spark, data_folder()).collect():
        lines = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert actual[page.page_id].text == "\n".join(
            " ".join(split(html.unescape(line))) for line in lines if split(line)
        )


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("host_pages", [20, 1200])
def test_removes_notice_shared_by_two_pages_for_any_host_size(spark, host_pages):
    def make_page(n):
        return f"<div><p>{generate_text(n, 60)}</p><p>{generate_text(f'notice {n // 2}', 12)}</p></div>"

    rows = [(n, "//a.example", make_page(n)) for n in range(host_pages)]
    actual = collect_by_id(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    assert [
        n for n in range(host_pages) if actual[n].text != generate_text(n, 60)
    ] == []


def test_sharded_extraction_matches_unsharded(spark):
    def make_page(n):
        body = generate_text(n, 60)
        quoted = generate_text(n - 1, 15)
        return [
            f"<nav>{generate_text('menu', 9)}</nav><article><p>{body}</article>",
            f"<article><p>{body}</article><article><p>{quoted}</article>",
            f"<div><p>{body}<p>{quoted}</div><aside>{generate_text(f'aside {n}', 15)}</aside>",
            f"<main><p>{body}<p>{generate_text(f'aside {n - 1}', 15)} {n}</main>",
        ][n % 4]

    pages_df = table(
        spark, [(n, "//a.example", make_page(n)) for n in range(400)], PAGES_SCHEMA
    )
    unsharded, sharded = (
        collect_by_id(extract_main_text(pages_df, shard_bytes=size), "page_id")
        for size in (1 << 23, 20_000)
    )
    assert [n for n in range(400) if unsharded[n].text != generate_text(n, 60)] == []
    assert sharded == unsharded


def extract_lines_by_host(spark, pages_by_host):
    """Extract each page's main text and return its lines, grouped by host."""
    pages = [
        (host, page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    rows = [(n, f"//{host}.example", page) for n, (host, page) in enumerate(pages)]
    extracted = collect_by_id(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    lines_by_host = defaultdict(list)
    for n, (host, _) in enumerate(pages):
        lines_by_host[host].append(extracted[n].text.split("\n"))
    return lines_by_host


def test_removes_notice_between_unique_paragraphs_on_small_and_large_hosts(spark):
    def make_page(tag, n, has_notice):
        lines = [
            *article(n)[:2],
            *[generate_text("notice", 12), "Tell your friends"] * has_notice,
            *article(n)[2:],
        ]
        return f"<{tag}><p>{'<p>'.join(lines)}</{tag}>"

    pages_by_host = {
        f"{tag}-{n_pages}": [make_page(tag, n, n < n_repeats) for n in range(n_pages)]
        for tag in ("article", "div")
        for n_repeats, n_pages in [(3, 3), (3, 6), (20, 40), (201, 600)]
    }
    assert extract_lines_by_host(spark, pages_by_host) == {
        host: list(map(article, range(len(pages))))
        for host, pages in pages_by_host.items()
    }


def test_keeps_quotes_subheadings_and_near_duplicates_between_unique_paragraphs(spark):
    cases = {
        "pair": ("p", generate_text("quote", 12), 2, 4),
        "minority": ("p", generate_text("quote", 12), 5, 24),
        "heading": ("h2", "What you need", 5, 10),
        "copies": ("p", generate_text("copied", 200), 3, 6),
    }
    pages_by_host = defaultdict(list)
    expected = defaultdict(list)
    for host, (tag, shared_text, n_repeats, n_pages) in cases.items():
        for n in range(n_pages):
            first = generate_text(n, 40)
            middle = shared_text if n < n_repeats else generate_text(f"own {n}", 9)
            last = generate_text(f"end {n}", 40)
            pages_by_host[host].append(
                f"<article><p>{first}<{tag}>{middle}</{tag}><p>{last}</article>"
            )
            expected[host].append([first, middle, last])
    assert extract_lines_by_host(spark, pages_by_host) == expected


def test_repeated_block_count_excludes_blocks_removed_by_markup(spark):
    def make_page(n):
        body = f"<p>{generate_text(n, 40)}<p>{generate_text('notice', 12)}<p>{generate_text(f'end {n}', 40)}"
        return f"<nav>{generate_text('menu', 9)}</nav><div>{generate_text('advert', 9)}</div><article>{body}</article>"

    actual = extract_main_text(
        table(
            spark, [(n, "//a.example", make_page(n)) for n in range(20)], PAGES_SCHEMA
        )
    ).collect()
    assert {(row.n_repeated_blocks, row.n_marked_blocks) for row in actual} == {(1, 2)}


def test_keeps_ending_of_non_semantic_article_at_any_nesting_depth(spark):
    ending_templates = {
        "list": "<ul><li>" * 3 + "{}" + "</li></ul>" * 3,
        "table": "<div><table><tbody><tr><td><p>{}</table></div>",
        "deep": "<div>" * 5000 + "<p>{}" + "</div>" * 5000,
        "section": "</div><div class=c1><p>Continued</p>"
        + "<div>" * 9
        + "<p>{}"
        + "</div>" * 9,
    }
    opening = generate_text("opening", 80)
    ending = generate_text("ending", 8)
    comment = generate_text("reader", 20)
    pages_by_host = {
        host: [
            f"<div class=c1><p>{opening}</p>{markup.format(ending)}</div><div class=c2><p>{comment}</div>"
        ]
        for host, markup in ending_templates.items()
    }
    pages_by_host["unclosed"] = [f"<div><p>{opening}</p>{'<section>' * 9}<p>{ending}"]
    expected = dict.fromkeys(pages_by_host, [[opening, ending]]) | {
        "section": [[opening, "Continued", ending]]
    }
    assert extract_lines_by_host(spark, pages_by_host) == expected


def test_keeps_article_despite_boilerplate_like_wrappers_and_class_names(spark):
    text = generate_text("own", 30)
    boilerplate = generate_text("other", 200)
    article_html = f"<h1>Title</h1><p>{text}</p>"
    comments = (
        f"<div id=comments><h1>Comments</h1><article><p>{boilerplate}</article></div>"
    )
    pages = {
        "form": f"<form><article>{article_html}</article></form>",
        "wrappers": "<div class=content-sidebar-wrap>" * 50
        + f"<nav>{boilerplate}</nav>{article_html}"
        + "</div>" * 50,
        "subtitle": f"<p>Skip<form><article><h2>Title</h2><p>{text}</article>{comments}</form>",
        "state": f"<h1>Title</h1><article class='post comments-open'><p>{text}</article>",
        "topic": f"<article class=social-history><h1>Title</h1><section id=related-work><p>{text}</section></article>",
        "anchor": f"<article><h2 id=comments>Title</h2><section id=cookies><p>{text}</section></article>",
        "code": f"<article><h1>Title</h1><pre><span class=comment>{text}</span></pre></article>",
        "syntax": f"<article><h1>Title</h1><p><span class=hljs-comment>{text}</span></article>",
        "unclosed": f"<body><header><div>{article_html}</div></body>",
        "slogan": f"<header><h1>Site</h1><p>{boilerplate}</header><div>{article_html}</div>{comments}",
        "widget": f"<div>{article_html}</div><div class=sidebar><h3>More</h3><p>{boilerplate}</div>",
        "boxes": f"<article>{article_html}<div class=share-buttons>Share</div><div class=ad-slot-3>{boilerplate}</div></article>",
    }
    actual = extract_lines_by_host(
        spark, {host: [page] for host, page in pages.items()}
    )
    assert actual == dict.fromkeys(pages, [["Title", text]]) | {"state": [[text]]}


def test_removes_suspect_blocks_and_titled_container_endings_only_when_frequent(spark):
    shared_text = generate_text("shared", 12)
    layouts = {
        "suspect": "<article><h1>{}</h1><p>{}</p><div class=newsletter-signup><p>{}</div></article>",
        "titled": "<div><h1>{}</h1><p>{}</p><p>{}</div>",
    }
    pages_by_host = defaultdict(list)
    expected = defaultdict(list)
    for name, layout in layouts.items():
        for n_repeats in (2, 5):
            for n in range(10):
                lines = [
                    generate_text(f"title {n}", 6),
                    generate_text(n, 60),
                    shared_text if n < n_repeats else generate_text(f"end {n}", 12),
                ]
                pages_by_host[f"{name}-{n_repeats}"].append(layout.format(*lines))
                expected[f"{name}-{n_repeats}"].append(
                    lines[:2] if n < n_repeats == 5 else lines
                )
    assert extract_lines_by_host(spark, pages_by_host) == expected


def test_extracts_generated_pages_without_article_tag(spark):
    pages_df = queries.read_pages(spark, data_folder())
    untagged_df = pages_df.selectExpr(
        "page_id", "url", "replace(html, 'article>', 'div>') AS html"
    )
    tagged, untagged = (
        collect_by_id(extract_main_text(df), "page_id")
        for df in (pages_df, untagged_df)
    )
    assert sum(
        untagged[page_id].text == row.text for page_id, row in tagged.items()
    ) >= 0.99 * len(tagged)


@pytest.mark.parametrize("shard_bytes", [1 << 23, 20_000])
def test_boilerplate_removal_matches_paragraph_frequency_reference(spark, shard_bytes):
    rng = random.Random(0)
    probabilities = [0.01, 0.03, 0.05, 0.2, 0.3, 0.36, 0.5, 0.65, 0.75, 0.95]
    pages = []
    for n in range(90):
        lines = [generate_text(f"{n} {part}", 120) for part in range(2)]
        lines += [
            generate_text(probability, 12)
            for probability in probabilities
            if rng.random() < probability
        ]
        pages.append(rng.sample(lines, len(lines)))
    page_counts = Counter(line for lines in pages for line in lines)
    common_threshold = len(pages) // 3 + 1
    template_threshold = math.ceil(0.6 * len(pages) + math.sqrt(len(pages)))

    rows, expected = [], {}
    for n, lines in enumerate(pages):
        title = generate_text(f"title {n}", 12)
        opening_html, edge_threshold = [
            ("<div>", 2),
            (f"<div><h1>{title}</h1>", common_threshold),
            ("<article>", template_threshold),
        ][n % 3]
        rare_indices = [
            i
            for i, line in enumerate(lines)
            if page_counts[line] < min(edge_threshold, common_threshold)
        ]
        content_lines = [
            line
            for i, line in enumerate(lines)
            if page_counts[line]
            < (
                common_threshold
                if rare_indices[0] < i < rare_indices[-1]
                else edge_threshold
            )
        ]
        rows.append((n, "//a.example", f"{opening_html}<p>{'<p>'.join(lines)}"))
        expected[n] = [title] * (title in opening_html) + content_lines
    actual = collect_by_id(
        extract_main_text(table(spark, rows, PAGES_SCHEMA), shard_bytes=shard_bytes),
        "page_id",
    )
    assert {n: row.text.split("\n") for n, row in actual.items()} == expected
