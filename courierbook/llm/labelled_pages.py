"""Pages with a label for each element, to train the page model on.

The pages are put together from invented parts in the ways web pages usually are:
an article in its own element or in a division named for it, with or without
headings, lists, quotes and links, among menus, notices, side columns and comments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from courierbook.llm.page_tree import PageTree, parse_page

SENTENCE = "The bridge across the river was opened to carts and walkers after a long winter of work. "
#: The element that holds the article; everything in it is content but for ASIDES.
HOLDERS = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="article-body">{}</div>',
    '<div id="content">{}</div>', '<div class="post-content entry">{}</div>', '<section class="story text">{}</section>',
    '<div class="main"><article class="post">{}</article></div>', '<div role="main">{}</div>', "{}",
]
BODIES = [
    "<h1>Bridge opened</h1><p>{0}{0}</p><p>{0}</p><p>Yes.</p>",
    "<h1>Bridge</h1><p><b>{0}<br></b></p><p>{0}{0}{0}</p>",
    "<h2>Bridge</h2><p>{0}<a href='/x'>the works</a> {0}</p><ul><li>{0}</li><li>Stone.</li></ul>",
    "<h1>Bridge</h1><div>{0}{0}</div><blockquote><p>{0}</p></blockquote><pre>a = 1</pre><p><i>{0}</i></p>",
    "<p>Short.</p>",
    "<header><h1>Bridge opened</h1></header><p>{0}</p><table><tr><td>Length</td><td>90 m</td></tr></table>",
    "<h1>Bridge</h1><p><span>{0}</span> <em>{0}</em> <code>x</code></p><h3>After</h3><figure><figcaption>{0}</figcaption></figure>",
    "<h1>Bridge</h1><p><b>{0}</p><p>{0}</p><ol><li><p>{0}</p></li></ol>",
    "{0}{0}<br>{0}<p>{0}</p>",
]
#: Pages that are hardly more than their text.
BARE = [
    "<x-content>{}</x-content>", "<html><body><x-content>{}</x-content></body></html>",
    "<html><head><meta></head><body><x-content>{}</x-content></body></html>", "<body><x-content><p>{}</p></x-content></body>",
    "<x-content><article><p>{}</p></article></x-content>", "<x-content><article><p>{}</p><p>Yes.</p></article></x-content>",
    "<html><body><x-content><article><h1>Bridge</h1><p>{}</p><p>Yes.</p></article></x-content></body></html>",
    "<html><body><nav>{menu}</nav><x-content>{}</x-content></body></html>",
    "<html><body><x-content>{}</x-content><footer>{menu}</footer></body></html>",
]
LINKS = "<a href='/a'>Home</a>", "<a href='/b'>News</a>", "<a href='/c'>About us</a>"
MENU = "<ul>" + "".join(f"<li>{a}</li>" for a in LINKS) + "</ul>"
FORM = "<form><label>Mail</label><input><button>Send</button><select><option>One</option></select></form>"
#: Parts that aren't content, before and after the article or inside its element.
BEFORE = [
    f"<nav>{MENU}</nav>", f"<header>{MENU}<p>The Daily Page</p></header>", f'<div class="menu navbar nav">{MENU}</div>',
    '<div class="ad">Buy two lamps and pay for one.</div>', f'<div class="cookie notice banner"><p>{SENTENCE}</p></div>',
    f'<div id="header" class="top">{"".join(LINKS)}</div>', '<div class="breadcrumb"><a href="/">Home</a> / News</div>',
    f'<div role="navigation">{MENU}</div>', f'<div class="consent popup modal"><p>We use cookies.</p>{FORM}</div>',
]
AFTER = [
    "<footer>&copy; The Daily Page. All rights reserved.</footer>", f'<aside class="sidebar"><h3>More</h3>{MENU}</aside>',
    f'<div id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{SENTENCE}</p></div></div>',
    f'<div class="reader-comments"><h4>Readers say</h4><p>{SENTENCE}</p><p>I liked it.</p></div>',
    f'<div class="user-comments comment-list"><p>{SENTENCE}{SENTENCE}</p></div>',
    f'<section class="comments"><ol><li class="comment"><p>I was there. {SENTENCE}</p></li></ol></section>',
    f'<div class="footer bottom"><p>{SENTENCE}</p>{MENU}</div>', f'<div class="newsletter subscribe signup">{FORM}</div>',
    f'<div class="related recommended">{MENU}</div>', '<div class="advert advertisement sponsored promo ads"><p>Buy a lamp.</p></div>',
    f'<aside><p>{SENTENCE}</p></aside>', f'<div class="share social">{"".join(LINKS)}</div>',
    f'<div class="widget sidebar" id="sidebar"><p>{SENTENCE}</p></div>', f"{FORM}",
    f'<div class="disclaimer notice legal"><p>{SENTENCE}</p></div>', f"<footer><p>{SENTENCE}{SENTENCE}</p></footer>",
]


def labelled_pages() -> Iterator[tuple[PageTree, list[bool]]]:
    """A third of all combinations of holder, body and part after it, each time among other parts."""
    for number, (_, holder, body) in enumerate(product(AFTER, HOLDERS, BODIES)):
        if number % 3:
            continue
        before = BEFORE[number % len(BEFORE)] + BEFORE[(2 * number + 3) % len(BEFORE)]
        after = AFTER[number % len(AFTER)] + AFTER[(3 * number + 5) % len(AFTER)]
        inside = AFTER[(5 * number + 1) % len(AFTER)] if number % 2 == 0 else ""
        marked = "<x-content>" + holder.format(body.format(SENTENCE) + f"<x-other>{inside}</x-other>") + "</x-content>"
        yield _without_marks(parse_page(f"<html><head><meta></head><body>{before}{marked}{after}</body></html>"))
    for page, text in product(BARE, ("Yes.", "See <a href='/x'>this</a>", SENTENCE, SENTENCE * 3, f"{SENTENCE}<br>{SENTENCE}", f"{SENTENCE}<b>{SENTENCE}</b>")):
        for _ in range(3):
            yield _without_marks(parse_page(page.replace("{menu}", MENU).format(text)))


def _without_marks(tree: PageTree) -> tuple[PageTree, list[bool]]:
    """Take the marks' elements out and label what they hold; an element with content right in it is content too."""
    number, content, plain = [0], [False], PageTree(texts=[])
    for i in range(1, len(tree.tag)):
        above = tree.parent[i]
        if tree.tag[i].startswith("x-"):
            number.append(number[above])
            content.append(tree.tag[i] == "x-content")
            continue
        content.append(content[above])
        number.append(len(plain.tag))
        plain.tag.append(tree.tag[i])
        plain.names.append(tree.names[i])
        plain.parent.append(number[above])
    plain.texts = [(number[e] if e >= 0 else e, text) for e, text in tree.texts]
    kept = [False] + [content[i] for i in range(1, len(tree.tag)) if not tree.tag[i].startswith("x-")]
    for element, text in tree.texts:
        if element >= 0 and tree.tag[element] == "x-content" and text.strip():
            kept[number[element]] = True
    return plain, kept
