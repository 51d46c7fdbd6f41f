"""Extract a web page's main text with a graphical model over its element tree.

Each element is either content or not. The model has a potential for each element,
from its tag, the words in its class, id and role, how much text it holds and how
much of that is links, and one for each pair of parent and child. Text right in the
page's body counts for the body. Messages go up the tree and down again
(sum-product), which gives every element's probability of being content given the
whole page. The potentials are learnt from labelled pages.

The text of content elements is put together block by block: character references
decoded, white space within a block one space, blocks joined by a line break.

A null or empty page, or one without content, gives the empty text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.common import map_rows, read_table
from courierbook.llm.labelled_pages import labelled_pages
from courierbook.llm.page_tree import INLINE, PageTree, parse_page

WORD = re.compile(r"[a-z]+")
#: Elements that hold everything; they are content only if text stands right in them.
WHOLE = ("page", "html", "body")


def element_features(tree: PageTree) -> list[set[str]]:
    """What the model sees of each element."""
    count = len(tree.tag)
    size, linked = [0] * count, [0] * count
    for element, text in tree.texts:
        if element >= 0:
            size[element] += len(text) if text.strip() else 0
    direct = [min(n, 4000).bit_length() // 3 for n in size]
    for i in range(count - 1, 0, -1):  # children come after their parents
        if tree.tag[i] == "a":
            linked[i] = size[i]
        size[tree.parent[i]] += size[i]
        linked[tree.parent[i]] += linked[i]
    return [{f"tag {tree.tag[i]}", f"size {min(size[i], 4000).bit_length() // 3}",
             f"links {2 * linked[i] > size[i]}", *WORD.findall(tree.names[i]),
             *[f"direct {direct[i]}"] * (tree.tag[i] in WHOLE)} for i in range(count)]


@dataclass(frozen=True)
class PageModel:
    """Logarithms of odds.

    ``child`` has a child's odds of content below a parent without and with
    content: first for block elements, then for inline ones, which mostly go with their text.
    """
    feature: dict[str, float]
    root: float
    child: tuple[tuple[float, float], tuple[float, float]]

    def content(self, tree: PageTree) -> list[float]:
        """Each element's probability of being content."""
        return self.marginals(tree, element_features(tree))

    def marginals(self, tree: PageTree, features: list[set[str]]) -> list[float]:
        """Sum-product: messages from the leaves up to the page and down again."""
        own = [sum(self.feature.get(f, 0.0) for f in seen) for seen in features]
        count = len(own)
        # chance of being content below either kind of parent
        chances = [[1 / (1 + math.exp(-c)) for c in kind] for kind in self.child]
        turns = [chances[tag in INLINE] for tag in tree.tag]
        up = [0.0] * count  # what an element tells its parent: log odds for the parent being content
        for i in range(count - 1, 0, -1):
            turn, odds = turns[i], math.exp(max(-30.0, min(30.0, own[i])))
            up[i] = math.log((turn[1] * odds + 1 - turn[1]) / (turn[0] * odds + 1 - turn[0]))
            own[tree.parent[i]] += up[i]
        belief = [0.0] * count
        belief[0] = own[0] + self.root
        for i in range(1, count):
            above = max(-30.0, min(30.0, belief[tree.parent[i]] - up[i]))  # the parent without this child's message
            turn, p = turns[i], 1 / (1 + math.exp(-above))
            chance = p * turn[1] + (1 - p) * turn[0]
            belief[i] = own[i] + math.log(chance / (1 - chance))
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, b)))) for b in belief]


def train_model(pages: Iterable[tuple[PageTree, list[bool]]], rounds: int = 12, rate: float = 0.3) -> PageModel:
    """Fit the model to pages with a label for each element.

    The potentials of parent and child are counted. Those of the features follow
    the likelihood's gradient: each moves by how far the probabilities that the
    messages give are from the labels.
    """
    pages = [(tree, element_features(tree), content) for tree, content in pages]
    pairs = Counter((tree.tag[i] in INLINE, content[tree.parent[i]], content[i])
                    for tree, _, content in pages for i in range(1, len(content)))
    child = tuple(tuple(math.log((pairs[inline, above, True] + 1) / (pairs[inline, above, False] + 1))
                        for above in (False, True)) for inline in (False, True))
    feature: dict[str, float] = defaultdict(float)
    model = PageModel(feature, -2.0, child)
    for step in range(rounds):
        for tree, features, content in pages:
            for seen, label, p in zip(features, content, model.marginals(tree, features)):
                if abs(label - p) > 0.01:
                    for f in seen:
                        feature[f] += rate / (1 + step) * (label - p)
    return PageModel(dict(feature), -2.0, child)


def main_text(html: str | None, model: PageModel) -> str:
    tree = parse_page(html or "")
    content = model.content(tree)
    blocks, parts = [], []
    for element, text in [*tree.texts, (-1, "")]:
        if element >= 0:
            if content[element] > 0.5:
                parts.append(text)
        elif parts:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add ``text`` to pages with an ``html`` column."""
    model = model or train_model(labelled_pages())
    return map_rows(pages, lambda: lambda rows: [[main_text(html, model) for html in rows["html"]]],
                    "text string", keep=pages.columns)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
