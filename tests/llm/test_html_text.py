"""Main text of invented pages."""

import tracemalloc

import pytest

from shelfscope.llm import html_text


def test_all_sections_of_an_article_stay():
    line = "A paragraph of the article has many words and few tags, as articles do."
    section = lambda n: f"<section><h2>Part</h2>{f'<p>{line}</p>' * n}</section>"
    page = f"<body><div><a>Home</a></div><article><h1>Name</h1>{section(7)}{section(3)}</article></body>"
    assert html_text.main_text(page) == "\n".join(["Name", "Part", *[line] * 7, "Part", *[line] * 3])


# An invented page: menu, article and reader comments.
TITLE, LINE = "A name", "A long sentence of the article with many words in it, and then some more of them. " * 2
ARTICLE = f"<h1>{TITLE}</h1>" + f"<p>{LINE}</p>" * 6
MENU = "<div class='menu'>" + "<a href='x'>Home</a> " * 20 + "</div>"
COMMENTS = "<div class='comments-area'>" + "<p>I disagree with all of this, at length, and say so.</p>" * 5 + "</div>"
EXPECTED = "\n".join([TITLE, *[LINE.strip()] * 6])


@pytest.mark.parametrize("page", ["<div class='content no-sidebar'>{}</div>", "<div class='site header-fixed'>{}</div>", "<form action='x'>{}</form>",
                                  "<div class='header'><a>Site</a></div><div id='search'>Search <input><button>Go</button></div>{}"])
def test_names_do_not_hide_the_article(page):
    assert html_text.main_text("<body>" + page.format(f"{MENU}<div>{ARTICLE}</div>{COMMENTS}") + "</body>") == EXPECTED


def test_a_section_about_search_belongs_to_the_article():
    told = "How the search went, told in a paragraph with lots of detail, and then some more."
    section = f"<section id='search'><h2>Search</h2>{f'<p>{told}</p>' * 3}</section>"
    assert html_text.main_text(f"<body>{MENU}<article>{ARTICLE}{section}</article>{COMMENTS}</body>") == "\n".join([EXPECTED, "Search", *[told] * 3])


def test_unclosed_elements_take_little_memory():
    tracemalloc.start()
    text = html_text.main_text("<div>text " * 40_000 + "</section></span>" * 40_000)
    assert text == "\n".join(["text"] * 40_000) and tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
