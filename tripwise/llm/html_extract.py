"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their trees are aligned by simple tree
matching, which finds the largest common ordered tree: text that is the same
on most of the different pages belongs to the template, wherever it stands,
and text that varies fills a slot.  All varying text is the article, unless
``article`` and ``main`` elements hold a good part of it; then it is theirs alone.
Headings that many articles share stay with the text below them.  Menus,
adverts, comments, forms and the like can vary too, so they are left out by what
their elements are called.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import stored

PAGES = 32  # different pages of a host that are aligned with each other, at least where it has them
ROWS = 1_000  # pages of a window that one task takes, about
HINT = 4  # weight of text inside ``article`` and ``main``
SAME = 4  # score of equal texts in an alignment, so that they are paired before others

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][\w:-]*+)([^<>]*+)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?<![\w:-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
UNSEEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|<[^>]*>|\s+"

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, and whole names in class, id and role that say the same.
ASIDE = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies dialog disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area cookie-banner "
    "cookie-consent cookie-notice disqus_thread main-menu main-nav main-navigation nav-links nav-menu page-footer "
    "post-comments post-navigation related-articles related-posts search-form share-buttons share-links site-footer "
    "site-navigation social-icons social-links social-share widget-area".split())
COMMENTS = frozenset("comment comments disqus comment-form comment-list comments-area disqus_thread post-comments".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag closes an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element with its block-level children; a text is a node without children.

    ``aside`` elements hold no main text; ``named`` ones are only called so, and
    ``comments`` are those called after comments.
    """

    __slots__ = ("tag", "aside", "named", "comments", "children", "text")

    def __init__(self, tag: str, aside: bool = False, named: bool = False, comments: bool = False, text: str = ""):
        self.tag, self.aside, self.named, self.comments, self.text = tag, aside, named, comments, text
        self.children: list[Node] = []


def parse(html: str | None) -> Node:
    """Tree of a page's block-level elements and texts; any markup is accepted."""
    root = Node("#root")
    path, run = [root], []
    opened: Counter[str] = Counter()

    def end_text():
        if run:
            text = "".join(run)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                path[-1].children.append(Node("#text", text=text))
            run.clear()

    def pop() -> str:
        tag = path.pop().tag
        opened[tag] -= 1
        return tag

    html = html or ""
    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            run.append(html[at:m.start()])
        at = m.end()
        slash, name, rest = m.group(2, 3, 4) if m.group(3) else m.group(5, 6, 7)
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                run.append(" ")
            continue
        end_text()
        if slash:
            while opened[name] and pop() != name:
                pass
            continue
        if path[-1].tag == "p":
            pop()
        if name in CLOSES and path[-1].tag != "ul":
            if path[-1].tag in CLOSES[name]:
                pop()
                if name == "tr" and path[-1].tag == "tr":
                    pop()
        aside = name in ASIDE or name == "header" and not any(opened[tag] for tag in MAIN)
        named, comments = name == "form", False
        if not aside and rest and "=" in rest and name not in ("html", "body"):
            words = " ".join(n.strip("\"'") for n in NAMES.findall(rest)).lower().split()
            aside = named = not ASIDE_NAMES.isdisjoint(words)
            comments = not COMMENTS.isdisjoint(words)
        node = Node(name, aside, named, comments)
        path[-1].children.append(node)
        if name not in VOID and not rest.endswith("/"):
            path.append(node)
            opened[name] += 1
    run.append(html[at:])
    end_text()
    return root


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the matched nodes of two trees whose roots are alike."""
    pairs = [(a, b)]
    for a, b in pairs:
        left, right = a.children, b.children
        if left and right:
            pairs += _match_children(left, right)
    return pairs


def _match_children(left: list[Node], right: list[Node]) -> list[tuple[Node, Node]]:
    own, other = [_label(n) for n in left], [_label(n) for n in right]
    shared = set(own) & set(other) - {None}
    if [n.tag for n in left] == [n.tag for n in right] and all(
            x == y for x, y in zip(own, other) if x in shared or y in shared):
        return list(zip(left, right))
    best = [[0] * (len(right) + 1)]
    for x, text in zip(left, own):
        above, row = best[-1], [0]
        for j, y in enumerate(right):
            score = max(above[j + 1], row[j])
            if x.tag == y.tag:
                same = SAME if text in shared and text == other[j] else _common(x, y)
                score = max(score, above[j] + 1 + same)
            row.append(score)
        best.append(row)
    chosen, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            chosen.append((left[i], right[j]))
    return chosen


def _label(node: Node) -> str | None:
    """The text of a text, or of an element that holds nothing else."""
    if len(node.children) == 1:
        node = node.children[0]
    return node.text or None


def _common(a: Node, b: Node) -> int:
    """Children of the same kind that two elements have, a quick measure of likeness."""
    if not a.children or not b.children:
        return 0
    if len(a.children) == 1 == len(b.children):
        return int(a.children[0].tag == b.children[0].tag)
    return (Counter(n.tag for n in a.children) & Counter(n.tag for n in b.children)).total()


def _sizes(page: Node, drop: set[int]) -> dict[int, int]:
    """Length of the text in each node outside ``drop``."""
    nodes, sizes = [page], {}
    for node in nodes:
        if id(node) not in drop and (node.named or not node.aside):
            sizes[id(node)] = len(node.text)
            nodes += node.children
    for node in reversed(nodes):
        if id(node) in sizes:
            sizes[id(node)] += sum(sizes.get(id(n), 0) for n in node.children)
    return sizes


def _without_asides(page: Node, fixed: set[int]) -> set[int]:
    """``fixed`` and the elements called aside, save those with most of the page's other text.

    Comments stay only where there is no other text at all.
    """
    nodes = [page]
    for node in nodes:
        nodes += node.children
    comments = {id(n) for n in nodes if n.comments}
    sizes = _sizes(page, fixed | comments)
    if sizes.get(id(page)):
        fixed = fixed | comments
    else:
        sizes = _sizes(page, fixed)
    return fixed.union(id(n) for n in nodes if n.named and 2 * sizes.get(id(n), 0) <= sizes.get(id(page), 0))


def _regions(page: Node, drop: set[int]) -> list[Node]:
    """The ``article`` and ``main`` elements that hold the main text, or the page itself.

    Where most text is outside such elements, they are cards that lead to other
    pages, and are added to ``drop``.
    """
    sizes, found, waiting = _sizes(page, drop), [], [page]
    while waiting:
        node = waiting.pop()
        inner, nodes = [], list(node.children)
        for n in nodes:
            if id(n) in sizes:
                if n.tag in MAIN:
                    inner.append(n)
                else:
                    nodes += n.children
        held = sum(sizes[id(n)] for n in inner)
        if held and HINT * held > sizes[id(node)] - held:
            waiting += inner
        else:
            found.append(node)
            drop.update(map(id, inner))
    return found


def _blocks(page: Node, drop: set[int], fixed: set[int] = frozenset(), regions: list[Node] | None = None) -> list[str]:
    """Texts of a page, or of some regions, outside ``drop``, in page order.

    Of ``fixed`` texts only headings stay that have varying text before and
    directly below them.
    """
    inside = {id(page)} if regions is None else set(map(id, regions))
    found, waiting = [], [(page, False, False)]
    while waiting:
        node, within, heading = waiting.pop()
        if id(node) in drop and id(node) not in fixed or node.aside and not node.named:
            continue
        within, heading = within or id(node) in inside, heading or node.tag in HEADINGS
        if node.text and within and (id(node) not in fixed or heading):
            found.append((node.text, id(node) in fixed))
        elif node.text and within:
            found.append(("", True))
        waiting += [(n, within, heading) for n in reversed(node.children)]
    varied, below = next((i for i, (_, same) in enumerate(found) if not same), len(found)), False
    texts = []
    for i in range(len(found) - 1, -1, -1):
        text, same = found[i]
        below = bool(text) and (not same or below and i > varied)
        if below:
            texts.append(text)
    return texts[::-1]


def extract(pages: list[str | None]) -> list[str]:
    """Main text of each of some pages of one host.

    Text is part of the template if most of at least three different pages
    have it in the same place.  Pages that differ only in their markup, or in
    adverts and the like, are copies and count as one.
    """
    trees = {html: parse(html) for html in dict.fromkeys(pages)}
    kinds: dict[tuple[str, ...], Node] = {}
    kind = {}
    for html, tree in trees.items():
        kind[html] = tuple(_blocks(tree, _without_asides(tree, set())))
        kinds.setdefault(kind[html], tree)
    fixed: set[int] = set()
    if len(kinds) > 2:
        model = max(kinds.values(), key=lambda t: len(t.children))
        alike: dict[int, list[tuple[Node, tuple[str, ...]]]] = {}
        for html, tree in trees.items():
            for own, other in match_trees(model, tree):
                if own.text:
                    alike.setdefault(id(own), []).append((other, id(kinds[kind[html]])))
        for nodes in alike.values():
            texts = Counter(text for text, _ in {(n.text, page) for n, page in nodes})
            most = max(2, len({page for _, page in nodes}) / 2)
            fixed.update(id(n) for n, _ in nodes if texts[n.text] > most)
    found = {}
    for html, tree in trees.items():
        drop = set(_without_asides(tree, fixed))
        regions = _regions(tree, drop)
        found[html] = "\n\n".join(_blocks(tree, drop, fixed, regions))
    return [found[html] for html in pages]


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").netloc.lower()
    except ValueError:
        return ""


def main_text(pages: DataFrame, size: int = PAGES) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    The pages of a host are dealt evenly into windows with about ``size`` to
    twice as many different pages each, which are aligned with each other; a
    host with fewer is one window.  Windows with many copies are split further, and
    each part is aligned with one copy of every page of the window.  So a host of
    any size is spread over many tasks.  Pages without a valid URL form a host of
    their own.  A null or empty page, and one without main text, has an empty text.
    """
    host = F.pandas_udf(lambda urls: urls.map(_host), "string")

    def texts(batches):
        def done(rows):
            found = rows[["page_id", "url"]].assign(text=extract(rows["html"].tolist()))
            return found[~rows["lent"].to_numpy(bool)]

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            *whole, held = [own for _, own in rows.groupby(["host", "window", "part"], sort=False)] or [None]
            yield from map(done, whole)
        if held is not None:
            yield done(held)

    pages = pages.select("page_id", "url", "html", host("url").alias("host"),
                         F.xxhash64(F.regexp_replace("html", UNSEEN, "")).alias("seen"))
    windows = F.greatest(F.lit(1), F.floor(F.approx_count_distinct("seen") / size))
    # Once written, the table's size is known, so it is broadcast if small and the pages stay where they are.
    large = stored(pages.groupBy("host").agg(windows.alias("windows"), F.ceil(F.count("*") / ROWS / windows).alias("parts"))
                   .where("windows > 1 OR parts > 1"))
    draw = F.xxhash64("page_id", "url")
    dealt = (pages.join(large, "host", "left")
             .withColumn("window", F.pmod(draw, F.coalesce("windows", F.lit(1))))
             .withColumn("part", F.pmod(F.xxhash64(draw), F.coalesce("parts", F.lit(1)))))
    rows = dealt.select("page_id", "url", "html", "host", "window", "part", F.lit(False).alias("lent"))
    if not large.where("parts > 1").isEmpty():
        copies = (dealt.where("parts > 1").groupBy("host", "window", "seen")
                  .agg(F.min_by("html", "page_id").alias("html"), F.first("parts").alias("parts")))
        rows = rows.unionByName(copies.select(
            "host", "window", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "html",
            F.lit(True).alias("lent")), allowMissingColumns=True)
    tasks = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (rows.repartition(tasks, "host", "window", "part").sortWithinPartitions("host", "window", "part")
            .mapInPandas(texts, "page_id bigint, url string, text string"))
