"""Elements inside an article that must not cost any of its text.  The pages are made up for the tests."""

import pytest

from hoardline.llm.pages import text_blocks

LONG = "These words belong to the article and every one of them has to be kept in the text."


def kept(inner: str) -> list[str]:
    page = f"<html><body><nav><a href='/'>Home</a></nav><article><p>{LONG}</p>{inner}</article></body></html>"
    return [text for text, _, _, furniture, inside in text_blocks(page) if inside and not furniture][1:]


@pytest.mark.parametrize("inner, want", [
    ('<p>One <svg class="icon"/> two.</p><p>Three.</p>', ["One two.", "Three."]),
    ('<p>One <math display="a>b"/> two.</p><svg><text>No</text></svg><p>Three.</p>', ["One two.", "Three."]),
    ("<p>One.</p><object data='x'><p>Two.</p><p>Three.</p>", ["One.", "Two.", "Three."]),
    ("<p>One.</p><script>left open <p>Two.</p>", ["One."]),
    ('<h2 id="related-work">Work</h2><h2 id="search-methods">Search</h2>', ["Work", "Search"]),
    ('<section id="form-of-the-equation"><p>Form.</p></section>', ["Form."]),
    ('<div id="comments"><p>No.</p></div><div id="related-posts"><p>No.</p></div><div id="share" class="x">No.</div>', []),
    ('<div class="newsletter-signup" id="the-end-of-it"><p>No.</p></div>', []),
])
def test_text_of_an_article(inner, want):
    assert kept(inner) == want
