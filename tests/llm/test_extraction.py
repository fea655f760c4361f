"""Article extraction. All pages and hosts are made up for the tests."""

import html
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import markup
from tallyhouse.llm.extraction import (
    MIN_PAGES,
    deduplicate_pages,
    find_equivalence_classes,
    extract_main_text,
    find_nested_positions,
)
from tallyhouse.llm.markup import TokenKind, tokenize_page, tokenize_with_boilerplate
from tallyhouse.llm.queries import page_texts
from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_feed_dir, collect_sorted_rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"


def article(n):
    return [
        prose(("title", n), 4),
        *(prose((n, block), 3 if n == 0 else 40) for block in range(1 + n % 3)),
    ]


def make_page_with_unmarked_boilerplate(n):
    """Build a page whose boilerplate has no identifying tag or class and is detectable only from the host's other pages."""
    title, *paragraphs = article(n)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    replies = "".join(
        f"<div><p>{prose((n, 'reply', reply), 12)}</p></div>"
        for reply in range(1 + n % 5)
    )
    return (
        f"<div class=a>{prose('welcome', 300)}</div><div class=b><p>{prose(('teaser', n), 8)}</p></div>"
        f"<div class=c><h2>{title}</h2>{body}<p>Follow us for more.</p></div><div class=d>{replies}</div>"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b\n &#233;&nbsp;<b>c</b>d<br>e<p>1 < 2",
            ["a &lt; b é cd e", "1 < 2"],
        ),
        (
            '<script>var t="</p>";</script><!-- <p>x --><STYLE>p{}</STYLE><p title="a>b">t</P>',
            ["t"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul>d</div></p><p>e<!-- never closed",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<nav>a</nav><div class="x cookie-bar">b</div><p hidden>c<p>d <button>e</button>f',
            ["d f"],
        ),
        (
            '<div class="has-sidebar"><header>a</header><article><header><h1>b</h1></header></article></div>',
            ["b"],
        ),
        (
            '<form><div class="sidebar-left">a<article>b</article>c</div></form><aside><article>d</aside>',
            ["b"],
        ),
        ("<b><p>a</b> b</p>", ["a b"]),
    ],
)
def test_tokenizer_extracts_text_blocks_from_malformed_html(page, blocks):
    tokens = tokenize_page(page)
    assert [token.text for token in tokens if token.text] == blocks
    assert sum(token.kind == TokenKind.CLOSE for token in tokens) * 2 == len(
        tokens
    ) - len(blocks)


@pytest.mark.parametrize(
    ("roles", "unsound"),
    [([1, 3, 4, 3, 4, 2], set()), ([1, 3, 2, 4], {2}), ([1, 3, 4, 4, 3, 2], {3, 4})],
)
def test_equivalence_classes_must_be_ordered_and_nested(roles, unsound):
    positions = find_nested_positions(
        [(role, TokenKind.OPEN, 0) for role in roles], {1: 10, 2: 10, 3: 20, 4: 20}
    )
    assert {role for role, position in positions.items() if position is None} == unsound


def test_template_removes_unmarked_boilerplate_but_requires_multiple_pages(
    frame, as_if_large
):
    rows = [
        (
            n,
            f"https://{'WWW.' * (n % 2)}one.example/{n}",
            make_page_with_unmarked_boilerplate(n),
        )
        for n in range(12)
    ]
    actual = collect_sorted_rows(
        extract_main_text(
            frame(
                PAGE_SCHEMA,
                *rows,
                (12, "https://two.example/", make_page_with_unmarked_boilerplate(0)),
            )
        )
    )
    assert actual[:12] == [
        (n, url, "\n\n".join(article(n)), True) for n, url, _ in rows
    ]
    assert actual[12][3] is False


def test_infers_separate_template_per_host_layout(frame, as_if_large):
    def make_page(n, section):
        return f"<div class={section}>{make_page_with_unmarked_boilerplate(n).replace('Follow us', f'Follow {section}')}</div>"

    balanced = ["news", "sport", "arts"] * 6
    skewed = ["news"] * 13 + ["sport"] * 5
    hosts = [
        ("equal", balanced, "{}"),
        ("wrapped", balanced, "<div class=site>{}</div>"),
        ("unequal", skewed, "{}"),
    ]
    rows = [
        (n, f"http://{host}.example/", wrapper.format(make_page(n, sections[n])))
        for n in range(18)
        for host, sections, wrapper in hosts
    ]
    actual = collect_sorted_rows(extract_main_text(frame(PAGE_SCHEMA, *rows)))
    assert actual == sorted(
        (n, url, "\n\n".join(article(n)), True) for n, url, _ in rows
    )


def test_preserves_article_text_with_optional_sections_and_rare_layouts(frame):
    def make_page(n):
        blocks = article(1 if 12 <= n < 16 else n + 2)
        body = "".join(f"<p>{text}</p>" for text in blocks)
        trailing_html = f"<div class=b>{prose(('teaser', n), 5)}</div>"
        if n < 4:
            blocks.append(prose(("quote", n), 400))
            body += f"<div class=quote>{blocks[-1]}</div>"
        elif n < 8:
            trailing_html += f"<div class=d>{prose(('reply', n), 400)}</div>"
        elif n < 12:
            body += "<div class=e>Prices may have changed.</div>"
        elif n < 16:
            blocks.append("A box in an article that is printed four times.")
            body += f"<div class=box>{blocks[-1]}</div>"
        return (
            f"<div class=site><div class={'rare' if n == 16 else 'c'}>{body}</div>{trailing_html}</div>",
            blocks,
        )

    result_df = extract_main_text(
        frame(
            PAGE_SCHEMA,
            *((n, "http://one.example/", make_page(n)[0]) for n in range(36)),
        )
    )
    expected = [(n, "\n\n".join(make_page(n)[1]), n != 16) for n in range(36)]
    assert collect_sorted_rows(result_df, "page_id", "text", "by_template") == expected


def test_extracts_article_despite_boilerplate_class_names(frame):
    layouts = [
        '<article class="post comments-open"><h1>{0}</h1><p>{1}</p><div class=share>{2}</div></article>',
        '<div class=b>Welcome</div><div class="story sponsored"><h2>{0}</h2><p>{1}</p></div><div class=ad>{2}</div>',
        "<div class=content-sidebar-wrap><div><h1>{0}</h1><p>{1}</p></div><div class=sidebar>{2}</div></div>",
        '<article><h1>{0}</h1><div class="entry share-enabled">{1}</div></article><div id=comments>{2}</div>',
        '<article><h1>{0}</h1><p>{1}</p></article><div class="box comments">{2}</div>',
        "<div><h2>{0}</h2><p>{1}</p></div><article class=comment>{2}</article>",
    ]
    rows, expected = [], []
    for n in range(6 * len(layouts)):
        title = prose(("title", n), 4)
        body = prose(n, 40)
        has_host = n % 6 > 0
        page = layouts[n // 6].format(title, body, prose(("furniture", n), 200))
        rows.append((n, f"http://host{n // 6}.example/" if has_host else None, page))
        expected.append((n, f"{title}\n\n{body}", has_host))
    assert (
        collect_sorted_rows(
            extract_main_text(frame(PAGE_SCHEMA, *rows)),
            "page_id",
            "text",
            "by_template",
        )
        == expected
    )


def test_equivalence_classes_match_explicit_occurrence_vectors(frame):
    def make_page(n):
        optional_html = "<div class=x>Sale</div>" * (n % 2) + "<ul><li>Rare</ul>" * (
            n < 3
        )
        return f"<nav>Menu</nav>{make_page_with_unmarked_boilerplate(n)}{optional_html}<footer>{'Late' if n > 6 else 'Early'}</footer>"

    tokenized_pages = [tokenize_with_boilerplate(make_page(n)) for n in range(12)]
    role_counts = [
        Counter(token.role for token in tokens) for tokens in tokenized_pages
    ]
    roles_by_vector = defaultdict(set)
    kind_by_role = {
        token.role: token.kind for tokens in tokenized_pages for token in tokens
    }
    for role in kind_by_role:
        if sum(role in counts for counts in role_counts) >= MIN_PAGES:
            roles_by_vector[tuple(counts[role] for counts in role_counts)].add(role)
    expected = sorted(
        sorted(roles)
        for roles in roles_by_vector.values()
        if min(map(kind_by_role.get, roles)) < TokenKind.TEXT
    )
    pages_df = deduplicate_pages(
        frame(
            "host string, html string",
            *(("one.example", make_page(n)) for n in range(12)),
        )
    )
    classes_df = (
        find_equivalence_classes(pages_df)
        .groupBy("class")
        .agg({"role": "collect_list"})
    )
    assert (
        sorted(sorted(roles) for _, roles in classes_df.collect()) == expected
        and len(expected) == 4
    )


def test_template_keeps_article_markup_and_drops_unmarked_replies(frame):
    """Square brackets in the layouts mark the expected article text."""
    title = "<h1>[title]</h1>"
    paragraphs = "<p>[long]</p><p>[long]</p>"
    layouts = [
        f"<article>{title}<h2 id=market-share>[title]</h2><section id=related-work>{paragraphs}</section></article>",
        f"<article>{title}<p id=4ad7>[long]</p><div class=market-share>[long]</div><h2 id=cookies>[title]</h2>",
        f"<header><h1>Site</h1></header><main><header><div>{title}</div></header><div>{paragraphs}</div></main>",
        f"<div class=post><header>{title}</header><div class=body>{paragraphs}</div></div>",
        f"<div class=site><header><h1>Site</h1></header><div class=c>{paragraphs}</div><div class=b>(short)</div></div>",
        f"<form><div class=b>Welcome</div><div class=c><h2>[title]</h2>{paragraphs}</div></form>",
        f"<h1>Site</h1><p>Welcome</p><form><div class=c>{paragraphs}</div></form>",
        f"<p>Welcome</p><div class=notice>{paragraphs}</div>",
        f"<article>{title}{paragraphs}<div class=d>{{<div><p>(short)</p></div>}}</div></article>",
        f"<article>{title}{paragraphs}{{<div class=d>(long)</div>}}</article>",
        f"<article>{title}<p>[long]</p><div class=d>{{<p>(short)</p>}}</div></article>",
        f"<article>{title}<p>[long]</p>{{<div class=paragraph>[long]</div>}}</article>",
        f"<article>{title}{paragraphs}{{<div class=step><h2>[title]</h2><p>[short]</p></div>}}</article>",
        f"<article>{title}{paragraphs}<div class=more>{{<p>[long]</p>}}</div></article>",
        f"<article>{title}{paragraphs}{{<div class=quote>[short]</div>}}<p>[long]</p><ul>{{<li>[short]}}</ul></article>",
        f"<main><div><a>(title)</a></div>{title}<ul>{{<li><a>[title]</a>}}</ul>{paragraphs}<div><a>(title)</a></div></main>",
        f"<article>{title}<pre><span class=comment>[short]</span></pre><p class=ad>(short)</p>{paragraphs}</article>",
    ]
    rows = []
    expected = []
    word_counts = {"title": 4, "short": 12, "long": 40}
    for n in range(12 * len(layouts)):
        page = re.sub("{(.*?)}", lambda match: match[1] * (1 + n % 4), layouts[n // 12])
        page = re.sub(
            r"(?<=[\[(])\w+",
            lambda placeholder: prose(
                (n, placeholder.start()), word_counts[placeholder[0]]
            ),
            page,
        )
        rows.append((n, f"http://host{n // 12}.example/", re.sub(r"[\[\]]", "", page)))
        expected.append((n, "\n\n".join(re.findall(r"\[(.*?)]", page)), True))
    assert (
        collect_sorted_rows(
            extract_main_text(frame(PAGE_SCHEMA, *rows)),
            "page_id",
            "text",
            "by_template",
        )
        == expected
    )


def test_duplicate_pages_and_frequent_paragraphs_are_not_boilerplate(frame):
    def make_page(n):
        return f"<article><h1>{n}</h1><p>{prose(n, 20)}</p>{'<p>Said often.</p>' * (n % 5 > 0)}</article>"

    rows = [
        (page_id, "http://one.example/", make_page(min(page_id, 9)))
        for page_id in range(40)
    ]
    expected = ["\n\n".join(re.findall(">([^<]+)<", page)) for _, _, page in rows]
    assert [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(frame(PAGE_SCHEMA, *rows)), "page_id", "text"
        )
    ] == expected


def test_handles_edge_case_rows(frame):
    semantic_html = f"<main><article><p>Body</p><form>No</form></article><div id=comments>{prose(1, 90)}</div></main>"
    rows = [
        (None, "x", "plain text", "plain text"),
        (1, None, None, ""),
        (2, "http://one.example", "", ""),
        (3, "http://one.example", "<nav>Only a menu</nav>", ""),
        *[(4, "http://one.example", semantic_html, "Body")] * 2,
        (
            5,
            "http://one.example",
            "<div>" * 20_000 + "deep" + "</span>" * 20_000,
            "deep",
        ),
        (6, "http://one.example", "<p>long" * 30_000, "\n\n".join(["long"] * 30_000)),
        (
            7,
            None,
            "<div><div class=a>tied</div><div class=b>even</div></div>",
            "tied\n\neven",
        ),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(PAGE_SCHEMA, *(row[:3] for row in rows)))
    )
    assert collect_sorted_rows(result_df, "page_id", "url", "text") == [
        (page_id, url, text) for page_id, url, _, text in rows
    ]


def test_empty_input_yields_no_rows(frame):
    assert extract_main_text(frame(PAGE_SCHEMA)).count() == 0


@pytest.mark.parametrize("emptied", [(), ("FURNITURE_WORDS", "LAYOUT_WORDS")])
def test_extracted_text_matches_article_elements_on_corpus(spark, monkeypatch, emptied):
    for name in emptied:
        monkeypatch.setattr(markup, name, frozenset())
    feed_dir, expected = get_feed_dir("sf0.1"), []
    for page in run_sql("SELECT * FROM pages ORDER BY page_id", feed_dir).to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            page["html"].partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text), True))
    assert collect_sorted_rows(page_texts(spark, feed_dir)) == expected
