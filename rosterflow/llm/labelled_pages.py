"""Labelled web pages for training, put together from made-up page parts.

Elements with the attribute MAIN_MARK hold the article, but for those where it says "no". Each page takes one way of marking up
an article and a few of the parts that pages put around it and into it.
"""

from __future__ import annotations

from collections.abc import Iterator

MAIN_MARK = "data-main"

_PROSE = (
    "The river rose overnight and the lower meadows were under water by morning.",
    "Nobody in the village had seen it so high since the old bridge was built, she said, and the mill had to close for a week.",
    "It rained.",
    "Three of the farms moved their animals uphill while the road was still open, a journey that took most of the day "
    "and needed every neighbour who could be found, two tractors and a borrowed trailer.",
    "What remains is mud, and the question of who pays for the wall.",
)

# An article: {0} takes its paragraphs, {1} a part that stands with them but is no part of it.
_ARTICLES = (
    "<article data-main><h1>High water</h1>{0}{1}<p>Then the sun came out.</p></article>",
    "<article><h1 data-main>A wall for the meadows?</h1><div data-main>{0}</div>{1}</article>",
    "<main><h1 data-main>High water</h1><section data-main>{0}</section>{1}</main>",
    "<div id='content'><h2 data-main>After the flood</h2><div class='entry-content' data-main>{0}</div>{1}</div>",
    "<div class='post'><div data-main><h1>High water again</h1>{0}</div>{1}</div>",
    "<div class='story-body' data-main>{0}{1}<h3>What comes next</h3><ul><li>A new wall</li><li>A wider bridge</li></ul></div>",
    "<article data-main><h1>Letter</h1>{0}<blockquote>We will build it again.</blockquote><table><tr><td>1904</td><td>2.1 m</td></tr></table></article>{1}",
    "<table><tr><td data-main>{0}</td></tr></table>{1}",
    "<div data-main>{0}</div>{1}",
)

_BEFORE = (
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/w'>Weather</a></li></ul></nav>",
    "<header><a href='/'>The Valley Post</a><p>News from the valley since 1904.</p></header>",
    "<div class='navbar'><a href='/'>Start</a><a href='/all'>All stories</a></div>",
    "<div class='cookie-notice'><p>We use cookies to make this site work and to count visits.</p><button>Accept</button></div>",
    "<div class='breadcrumbs'><a href='/'>Home</a> / <a href='/news'>News</a></div>",
    "<div class='ad'>Boots for every weather, now at half the price.</div>",
    "<form class='search'><label>Search</label><input name='q'><button>Go</button></form>",
    "<div role='alert'>Read one more story for free this month.</div>",
)

_INSIDE = (
    "",
    "<div class='ad'>Dry cellars in a day. Call us.</div>",
    "<aside><p>The valley has flooded eleven times in a hundred years, says the county.</p></aside>",
    "<section class='comments'><h2>2 comments</h2><p>My grandfather told me about the flood of 1904, it was much worse.</p><p>Thank you for this.</p></section>",
    "<form class='newsletter'><p>Get our letter every Friday, free of charge.</p><button>Subscribe</button></form>",
    "<div class='share'><a href='#'>Share</a><a href='#'>Print</a></div>",
    "<div class='related'><h3>Related</h3><a href='/a'>Bridge closed until the end of the month</a></div>",
    "<nav class='pagination'><a href='?p=2'>Next page</a></nav>",
)

_AFTER = (
    "<footer>© The Valley Post · All rights reserved.</footer>",
    "<div id='footer'><p>Published by the Valley Press. Printed on paper from these woods.</p><a href='/i'>Imprint</a></div>",
    "<aside class='sidebar'><h3>Popular</h3><ul><li><a href='/b'>How to dry a book</a></li></ul></aside><footer><p>© 2020 Valley</p></footer>",
    "<div id='comments'><p>I have lived here all my life and never saw this.</p><form><textarea></textarea><button>Reply</button></form></div>",
    "<div class='sponsored'><p>This wall was built by Stone and Sons, ask for an offer today.</p></div><footer>Contact</footer>",
)


def labelled_pages(count: int = 90) -> Iterator[str]:
    """``count`` pages, each another combination of the parts."""
    for i in range(count):
        prose = "".join(f"<p>{_PROSE[(i + k) % len(_PROSE)]}</p>" for k in range(1 + i % 5))
        inside = _INSIDE[i * 3 % len(_INSIDE)].replace(" class", f" {MAIN_MARK}='no' class", 1).replace("<aside>", f"<aside {MAIN_MARK}='no'>")
        article = _ARTICLES[i % len(_ARTICLES)].format(prose, inside)
        before = _BEFORE[i % len(_BEFORE)] + _BEFORE[(i * 5 + 3) % len(_BEFORE)]
        yield f"<html><head><title>High water</title></head><body>{before}{article}{_AFTER[i % len(_AFTER)]}</body></html>"
