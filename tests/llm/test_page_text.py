"""Articles in pages made up for these tests, under class names that also mark surroundings."""

from __future__ import annotations

import pytest

from punctual.llm import page_text

PROSE = "<p>A first sentence, long enough to count.</p><p>A second one; it ends the text.</p>"
TEXT = "A first sentence, long enough to count.\n\nA second one; it ends the text."


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_wrapper_is_no_surrounding(name, tag):
    page = f'<body><div class="{name}"><{tag}>{PROSE}</{tag}><div class="sidebar">Latest</div></div></body>'
    assert page_text.main_text(page) == TEXT


def test_long_comments_stay_out():
    page = f'<body><div>{PROSE}</div><div id="comments">{"<p>I agree, and more.</p>" * 20}</div></body>'
    assert page_text.main_text(page) == TEXT


def test_a_long_notice_beside_a_short_article_stays_out():
    page = f'<body><div class="ad">{"Buy this, and that. " * 20}</div><article><div class="no-sidebar">{PROSE}</div></article></body>'
    assert page_text.main_text(page) == TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_headings_figures_formulas_and_link_lists_are_kept(tag):
    inside = (
        '<div class="entry-header"><h1>Title</h1></div><p>Before the figure, some text.</p>'
        "<figure><img src=x><figcaption>A caption.</figcaption></figure>"
        "<p>Here <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds, as shown.</p>"
        "<ul><li><a href=/a>One source</a></li></ul><p>The end, at last.</p>"
    )
    found = page_text.main_text(f"<body><{tag}>{inside}</{tag}></body>").split("\n\n")
    expected = ["Before the figure, some text.", "A caption.", "Here x=1 holds, as shown.", "One source", "The end, at last."]
    assert found == ["Title", *expected]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_page_within_one_form_is_kept_but_other_forms_are_not(tag):
    search = '<form class="search"><label>Find a page</label><input></form>'
    page = f"<{tag}>{PROSE}</{tag}>"
    assert page_text.main_text(f'<body><form id="aspnetForm" method="post"><div>{page}</div></form></body>') == TEXT
    assert page_text.main_text(f"<body>{search}{page}</body>") == TEXT


def test_text_keeps_classes_that_only_resemble_surroundings():
    inside = '<h2 class="related-work">Earlier work</h2><p class="social-history">It began long ago, they say.</p>'
    found = page_text.main_text(f'<body><article>{PROSE}{inside}<p class="ad">Buy, now.</p></article></body>')
    assert found == f"{TEXT}\n\nEarlier work\n\nIt began long ago, they say."


def test_attributes_of_any_length_are_no_text():
    data = "a > b, " * 5000
    assert page_text.main_text(f'<body><div data-x="{data}" data-y=\'{data}\'>{PROSE}</div></body>') == TEXT


@pytest.mark.parametrize("around", ["<body>{}</body>", "<body><main>{}</main></body>", "<body><div><main><div>{}</div></main></div></body>"])
def test_teasers_in_further_articles_stay_out(around):
    long = PROSE + "<p>And so it goes on, with more to say.</p>" * 6
    teaser = '<article class="card"><h3><a href=/x>Another story</a></h3><p>It starts here.</p></article>'
    expected = TEXT + "\n\nAnd so it goes on, with more to say." * 6
    assert page_text.main_text(around.format(f"<article>{long}</article>{teaser * 3}")) == expected
    assert page_text.main_text(around.format(f"{teaser}<article>{long}</article>")) == expected


def test_articles_of_like_length_are_all_kept():
    assert page_text.main_text(f"<body><article>{PROSE}</article><article>{PROSE}</article></body>") == f"{TEXT}\n\n{TEXT}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_short_last_section_is_kept(tag):
    long = PROSE + "<p>And so it goes on, with more to say, and then some.</p>" * 6
    page = f"<body><{tag}>{long}<section><h2>Note</h2><p>Ends</p></section></{tag}></body>"
    assert page_text.main_text(page).endswith("then some.\n\nNote\n\nEnds")
