"""Tests for main text extraction on synthetic page layouts and corpus pages."""

from __future__ import annotations

import html
import random
import re
import time

import pytest

from tests.llm.made_up import documents, generate_text
from tests.support import assert_same_rows, read_table
from tillroll.llm.corpus import PAGES_SCHEMA
from tillroll.llm.main_text import extract_main_text, main_text, page_articles

LINKS = "<ul>" + '<li><a href="/x">Another page of this site</a>' * 12 + "</ul>"

# Each layout has a headline and a body surrounded by boilerplate text.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{other}</p></header><nav>{links}</nav><main><article><header><h1>{headline}
        </h1></header>{body}<aside>{other}</aside><footer>{other}</footer><article><p>{other}</article></article>
        <section id="comments">{comments}</section></main><form><p>{other}<input></form><footer>{other}</footer>""",
    "named": """<div id="page" class="has-sidebar"><div class="site-header">{other}</div>
        <div class="cookieNotice">{other}</div><div class="post"><h1>{headline}</h1>
        <div class="text">{body}<div class="ad-slot">{other}</div></div></div>
        <div class="sidebar">{comments}</div><ol class="comment-list">{comments}</ol></div>""",
    "unnamed": """<div class="c1">{links}</div><div class="top">{other}</div><div class="x"><h1>{headline}</h1>{body}
        {links}</div><div class="y"><h3>More</h3><p>{other}</p></div><div class="z">{other}</div>""",
    "table": """<form><table><tr><td class="l">{links}<td class="m"><h1>{headline}</h1>{body}<tr><td>{other}</table>""",
    "cut off": """<title>{other}</title><script>if (a<b) x("</p><p>")</script><div>{other}</div><article><h1>{headline}
        </h1>{body}<p hidden>{other}</p><!-- {other} --><a href="/unfinished""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("paragraphs", [3, 20])
def test_extracts_article_without_boilerplate(layout, paragraphs):
    rng = random.Random(paragraphs)

    def generate_sentences(count: int) -> str:
        return " ".join(
            f"{generate_text(rng, 5)}, {generate_text(rng, 6)}." for _ in range(count)
        )

    blocks = [
        ("<p>{}</p>", generate_sentences(rng.randint(2, 5))) for _ in range(paragraphs)
    ]
    blocks += [
        (template, generate_text(rng, 2))
        for template in (
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote><p>{}</blockquote>",
        )
    ]
    rng.shuffle(blocks)
    body = "".join(template.format(text) for template, text in blocks)
    comments = f"<div><p>{generate_sentences(9)}</p></div>" * 30
    page = LAYOUTS[layout].format(
        headline="News",
        body=body,
        other=generate_sentences(1),
        links=LINKS,
        comments=comments,
    )
    assert main_text(page).split("\n") == ["News", *(text for _, text in blocks)]


@pytest.mark.parametrize("n_comments", [2, 40])
@pytest.mark.parametrize(
    "page",
    [
        '<div class="a"><h1>News</h1>{body}</div><div class="b"><h3>Readers say</h3>{thread}</div>',
        "<main><article><h1>News</h1>{body}</article><section>{thread}</section></main>",
    ],
)
@pytest.mark.parametrize(
    "comment",
    [
        '<div class="c"><b>{name}</b><p>{text}</p></div>',
        '<li><div class="d"><a href="/u">{name}</a>, today</div><div class="e">{text}</div></li>',
        "<article><h4>{name}</h4><p>{text}</p></article>",
    ],
)
def test_removes_comment_thread_without_class_or_id_hints(page, comment, n_comments):
    rng = random.Random(n_comments)

    def generate_paragraph() -> str:
        return " ".join(
            f"{generate_text(rng, 5)}, {generate_text(rng, 6)}." for _ in range(4)
        )

    article = [generate_paragraph() for _ in range(3)]
    thread = "".join(
        comment.format(name=generate_text(rng, 2), text=generate_paragraph())
        for _ in range(n_comments)
    )
    body = "".join(f"<p>{text}</p>" for text in article)
    assert main_text(page.format(body=body, thread=thread)).split("\n") == [
        "News",
        *article,
    ]


# Synthetic layouts whose tags, classes and IDs give few hints. Article blocks start with "Keep".
AMBIGUOUS_LAYOUTS = {
    "thread in the article": "<article>{headline}{body}<section><h3>Readers say</h3>{thread}</section></article>",
    "thread in the box": "<div>{headline}{body}{thread}</div>",
    "bare boxes": "<div>{links}</div><div>{headline}{body}</div><div><h3>More</h3>{other}</div><div>{other}</div>",
    "bare boxes and a thread": "<div><div>{headline}{body}</div><div>{thread}</div><div>All rights, ours.</div></div>",
    "bare cells": "<table><tr><td>{links}<td>{headline}{body}<td>Buy now!<tr><td>All rights, ours.</table>",
    "numbered classes": '<div class="c1">{other}</div><div class="c2"><h2>Keep it</h2>{body}{body}</div>',
    "distant headline": '<div><div>{headline}</div><div><div>{body}</div></div></div><div class="z">{other}</div>',
    "header of a box": "<div><header>{headline}</header>{body}</div><div>{other}</div>",
    "name of the site": '<div><h1><a href="/">Site</a></h1></div><div><h2>Keep it</h2>{body}</div>',
    "two headlines": '<div class="a"><h1>Site</h1></div><div>{headline}{body}</div>',
    "teasers": "<main><article>{headline}{body}</article>{teasers}</main>",
    "notice above a brief": "<div>{other}{other}</div><div>{headline}<p>Keep this brief, at least, in full.</p></div>",
    "misnamed box": '<div class="with-sidebar">{headline}{body}</div><div id="comments">{thread}{thread}</div>',
    "misnamed article": '<article class="has-comments">{headline}{body}</article><ol id="comments">{thread}</ol>',
    "steps at the end": "<article>{headline}{body}{steps}</article>",
    "terms at the end": "<article>{headline}{body}<ul>{terms}</ul></article>",
    "voices in the middle": "<article>{headline}{body}{voices}{body}</article>",
    "voices at the end": "<article>{headline}{body}{voices}</article>",
    "interview at the end": "<article>{headline}{body}<section><h2>Keep talking</h2>{interview}</section></article>",
    "questions at the end": "<div>{headline}{body}{questions}</div>",
    "discussion": '<article>{headline}{body}<section id="discussion"><h2>Keep it</h2>{part}</section></article>',
    "related work": '<article>{headline}<section id="related-work">{part}</section>{body}</article>',
    "side effects": '<main>{headline}{body}<div id="side-effects"><h2>Keep it</h2>{part}</div></main>',
    "related links": '<article>{headline}{body}<div class="related"><h3>More, here.</h3>{links}</div></article>',
    "related blurb": '<main>{headline}{body}<div class="related"><h3>More</h3>{other}</div></main>',
    "box of links": "<main>{headline}{body}<div><h2>Most read</h2>{links}</div></main>",
    "last line of a wrapper": "<div>{headline}<div>{body}</div><center>{rights}</center></div>",
    "discussion by readers": '<article>{headline}{body}<section id="discussion">{thread}</section></article>',
    "utility classes": '<article>{headline}<div class="prose overflow-hidden">{body}</div></article>',
    "topic class": '<article class="post category-social"><h2>Keep it</h2>{body}</article>',
    "misnamed body": '<article>{headline}<div class="content sidebar-left">{body}</div></article>',
    "lead": '<main>{headline}<div class="lead">{part}</div><div class="text">{body}</div></main><div>{other}</div>',
    "second part": '<div>{headline}<div class="a">{body}</div><div class="b">{part}</div></div><div>{other}</div>',
    "twin box": '<div class="a">{headline}{body}</div><div class="ad">{other}</div><div class="a">{part}</div>',
    "main by role": '<div role="main"><h2>Keep it</h2>{body}</div><div class="z">{other}{other}{other}{other}</div>',
    "one comment": "<div>{headline}{body}<div><b>Ann</b>{other}</div></div>",
    "one comment beside": "<main><article>{headline}{body}</article><div><b>Ann</b>{other}</div></main>",
    "one dated comment": "<article>{headline}{body}<div><b>Ann</b>, 2 days ago{other}</div></article>",
    "one headed comment": "<article>{headline}{body}<h3>1 comment</h3><div>{other}</div></article>",
}


@pytest.mark.parametrize("layout", AMBIGUOUS_LAYOUTS)
@pytest.mark.parametrize("paragraphs", [2, 5, 30])
def test_extracts_article_from_ambiguous_layouts(layout, paragraphs):
    rng = random.Random(paragraphs)

    def render_blocks(template: str, n_blocks: int, n_sentences: int = 3) -> str:
        texts = (
            " ".join(
                f"{generate_text(rng, 5)}, {generate_text(rng, 6)}."
                for _ in range(n_sentences)
            )
            for _ in range(n_blocks)
        )
        return "".join(map(template.format, texts))

    page = AMBIGUOUS_LAYOUTS[layout].format(
        headline="<h1>Keep the news</h1>",
        links=LINKS,
        rights="All rights are ours, and nothing here may be copied without asking us first.",
        body=render_blocks("<p>Keep {}</p>", paragraphs),
        other=render_blocks("<p>{}</p>", 1, n_sentences=2),
        thread=render_blocks("<div><b>Ann</b><p>{}</p></div>", 12),
        teasers=render_blocks(
            '<article><h2><a href="/x">Also new</a></h2><p>{}</p></article>', 6
        ),
        steps=render_blocks("<div><h4>Keep going</h4><p>Keep {}</p></div>", 3),
        terms=render_blocks("<li><b>Keep a term</b><p>Keep {}</p></li>", 3),
        part=render_blocks("<p>Keep {}</p>", 1, n_sentences=1),
        interview=render_blocks(
            "<div><b>Keep Ann</b><p>Keep {0}</p></div><div><b>Keep Bo</b><p>Keep {0}</p></div>",
            2,
        ),
        questions=render_blocks("<div><b>Keep asking?</b><p>Keep {}</p></div>", 3),
        voices=render_blocks("<div><b>Keep a name</b><p>Keep {}</p></div>", 3),
    )
    assert main_text(page).split("\n") == re.findall("Keep[^<]+", page)


def test_preserves_thread_when_page_has_no_other_content():
    posts = [
        ("Ann", "Does anyone know this plant, or its name?"),
        ("Bo", "It is a fern, I think."),
    ]
    page = "".join(f"<div><b>{name}</b><p>{text}</p></div>" for name, text in posts)
    assert main_text(page).split("\n") == [line for post in posts for line in post]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;&copy \n\t c</p>", "a &lt; b 😀© c"),
        (
            "<p>un<b>brok</b>en <a href=x title='a>b'>link</a>, 1 < 2<P>next<br>line",
            "unbroken link, 1 < 2\nnext\nline",
        ),
        ("<p><b>bold<p>still</b> one</p>", "bold\nstill one"),
        ("<p>kept <span class=ad>not</span><button>no</button><svg/>too", "kept too"),
        (
            "<article><section><p>One, two.</section><section><h2>Three</h2></section></article>",
            "One, two.\nThree",
        ),
        (
            "<article><h2 id=side-effects>Effects</h2><p>Some, or none.</article>",
            "Effects\nSome, or none.",
        ),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', "x = 1 # one"),
        ("<nav>Home</nav><footer>All rights reserved.</footer>", ""),
        (LINKS, ""),
        ("plain text", "plain text"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "fault",
    [
        "<",
        "<div>",
        "<h1>",
        "<b>",
        "</b>",
        "<!--",
        "<a b='",
        "<script ",
        "<p><i>",
        "<b><div></b>",
        "&",
    ],
)
def test_parses_malformed_markup_in_linear_time(fault):
    start_time = time.process_time()
    assert main_text("<p>Text, at last. " + fault * 30_000).startswith("Text, at last.")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", "<p>" + "long " * 300_000),
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", ("long " * 300_000).strip()),
    ]
    assert_same_rows(extract_main_text(documents(spark, rows, PAGES_SCHEMA)), expected)
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


def test_corpus_output_matches_article_element_text(spark, medium):
    expected = []
    for page in read_table(medium, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split(r"</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_articles(spark, medium), expected)
