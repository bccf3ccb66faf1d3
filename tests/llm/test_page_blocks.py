"""Articles keep their text beside icons, unclosed boxes and unusual class names."""

from __future__ import annotations

import numpy as np
import pytest

from sitebook.llm import pages

TABLE = np.array(pages.LABELLED, float)
TREE = pages.grow_tree(TABLE[:, :-1], TABLE[:, -1])
LONG = "The council met on Monday to talk about the new bridge over the river and what it may cost the town."
MORE = "Work on it starts in the spring, and the old bridge stays open for people on foot until the summer ends."


@pytest.mark.parametrize("between", [
    '<svg class="i" viewBox="0 0 1 1"/>', "<svg><title>x</title><path d='M0'/></svg>", "<math/>", "<button>Share",
    '<select name="a/b"><option>One', "<canvas></canvas>"])
def test_text_behind_icons_and_boxes_stays(between):
    page = f"<article><p>{LONG}</p>{between}<p>{MORE}</p></article>"
    assert pages.main_text(page, TREE) == f"{LONG}\n\n{MORE}"


@pytest.mark.parametrize("name", ["share-price", "social-policy", "search-results-intro", "notice-board-article"])
def test_articles_about_shares_and_notices_stay(name):
    assert pages.main_text(f'<div class="{name}"><p>{LONG}</p><p>{MORE}</p></div>', TREE) == f"{LONG}\n\n{MORE}"


@pytest.mark.parametrize("name", ["share-buttons", "cookie-banner", "related-posts", "sidebar_left", "social", "ad-slot-3",
                                  "comments-list"])
def test_side_elements_go(name):
    assert pages.main_text(f'<article><p>{LONG}</p></article><div class="{name}"><p>{MORE}</p></div>', TREE) == LONG


def test_teasers_with_blocks_in_a_link_go():
    teaser = "<a href=x><div>Ten more stories about bridges that you will surely like to read today</div></a>"
    assert pages.main_text(f"<article><p>{LONG}</p></article>{teaser}{teaser}", TREE) == LONG
    # an anchor that is never closed makes no links of the paragraphs behind it
    assert pages.main_text(f"<article><a name=top><p>{LONG}</p><p>{MORE}</p></article>", TREE) == f"{LONG}\n\n{MORE}"
