"""Main-text extraction by wrapper induction.

Pages of one host share a layout. Their element trees are aligned by simple tree matching
and merged into one template per host: a node whose text is the same on pages of several
titles belongs to the layout, any other node is a slot. The part of the template that holds
most slot text is where the host puts its articles. Each page is then aligned with its
host's template and gives the text of that part, or of its main or article elements if it
has any, without layout text, menus and the like.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns, map_columns
from keelson.sources.tables import new_run_dir, stage

# A comment, declaration or tag. A tag that never ends matches as well, without its last group,
# so that each part of a page is searched once. A quote counts only where a value begins.
_TOKEN = r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)(%s)(>?)"""
QUOTED = re.compile(_TOKEN % r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+""", re.S)
UNQUOTED = re.compile(_TOKEN % "[^>]*+", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# An opening tag that ends an open element of these names, if nothing of the second set is between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
LIMITS = frozenset("ul ol dl table body article section div".split())

# Left out with all they hold: elements of these names, and elements whose class, id or role is
# one of these words. A word may come with its place: "site-footer", but not "has-sidebar".
BOILER_TAGS = RAW | frozenset("head nav footer aside form button select dialog menu".split())
BOILER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu "
    "nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
PLACES = frozenset(
    "area bar block bottom box container inner left list main primary right secondary section site slot top wrapper".split()
)
NEVER_BOILER = frozenset("html body main article".split())
SECTIONS = frozenset("main article section".split())  # a header in one of these isn't the site's
HEADS = frozenset("h1 h2 main article".split())
CONTAINERS = frozenset("html body div section main article table tbody tr td center".split())

DEPTH = 200  # elements nested deeper become siblings
TITLES = 3  # text must stay the same on pages of so many titles to count as layout
HOSTS = 500  # templates a task holds before it hands them on
NODES = 500  # nodes of a stored template; those that the fewest pages have go first


class Node:
    """An element: its tag, the words of its class, whether they tell that it holds no
    article, and texts and elements in it."""

    __slots__ = ("tag", "words", "listed", "kids")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.kids = tag, []
        self.words, listed = class_words(names)
        self.listed = listed and tag not in NEVER_BOILER

    def boiler(self) -> bool:
        return self.tag in BOILER_TAGS or (self.listed and self.tag in INLINE)


@lru_cache(10_000)
def class_words(names: str) -> tuple[tuple[str, ...], bool]:
    """The words in the names of an element's class, and whether one of the names is listed."""
    parts = [re.findall(r"[a-z]+", name) for name in names.lower().split()]
    listed = any(not BOILER_WORDS.isdisjoint(x) and (BOILER_WORDS | PLACES).issuperset(x) for x in parts)
    return tuple(word for part in parts for word in part), listed


def class_names(attributes: str) -> str:
    """The values of an element's class, id and role."""
    found = _ATTRIBUTE.findall(attributes) if attributes else ()
    return " ".join(a or b or c for name, a, b, c in found if name.lower() in ("class", "id", "role"))


def parse(page: str) -> tuple[Node, str]:
    """The element tree of a page, however broken its markup, and its title.

    From a tag with a quote that never closes, tags end at their first ``>``. A tag that
    never ends takes the rest of the page.
    """
    root = Node("html")
    stack, title, at, tokens = [root], "", 0, QUOTED

    def text(upto: int) -> None:
        if upto > at:
            stack[-1].kids.append(entities.unescape(page[at:upto]))

    while token := tokens.search(page, at):
        close, tag, rest, ended = token.groups()
        if tag and not ended and tokens is QUOTED:
            tokens = UNQUOTED
            continue
        text(token.start())
        at = token.end()
        if not tag or not ended:
            continue
        tag = tag.lower()
        if close:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        ends = CLOSES.get(tag, () if tag in INLINE else ("p",))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in ends:
                del stack[k:]
                break
            if stack[k].tag in LIMITS:
                break
        node = Node(tag, class_names(rest))
        if tag == "header" and SECTIONS.isdisjoint(x.tag for x in stack):
            node.listed = True
        if tag == "html":
            continue
        stack[-1].kids.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            stop = end.start() if end else len(page)
            title = title or (page[at:stop] if tag == "title" else "")
            at = stop
        elif tag not in VOID and not rest.endswith("/") and len(stack) < DEPTH:
            stack.append(node)
    text(len(page))
    return root, title


def contents(node: Node):
    """The texts and blocks of an element, its inline elements' included."""
    for kid in node.kids:
        if isinstance(kid, str):
            yield kid
        elif kid.tag not in VOID and not kid.boiler():
            if kid.tag in INLINE:
                yield from contents(kid)
            else:
                yield kid


def fold(nodes: list[Node], title: int) -> dict:
    """Alike siblings as one template node, so that lists of any length align.

    ``text`` is a checksum of the nodes' own text, ``chars`` its length, ``of`` the nodes,
    ``pages`` the number of pages that have the node and ``titles`` checksums of their
    titles, ``TITLES`` at most. ``rare`` is the length of the text in nodes left out of it.
    """
    inside = [kid for node in nodes for kid in contents(node)]
    own = [kid for kid in inside if isinstance(kid, str) and not kid.isspace()]
    alike: dict[tuple, list[Node]] = {}
    for kid in inside:
        if not isinstance(kid, str):
            alike.setdefault((kid.tag, kid.listed, *kid.words[:2]), []).append(kid)
    return {
        "label": " ".join((nodes[0].tag, *nodes[0].words[:2])),
        "listed": nodes[0].listed,
        "text": zlib.crc32("\n".join(own).encode("utf-8", "replace")),
        "chars": sum(map(len, own)),
        "titles": [title],
        "pages": 1,
        "rare": 0,
        "kids": [fold(kids, title) for kids in alike.values()],
        "of": nodes,
    }


def matching(a: dict, b: dict) -> tuple[int, list[tuple[dict, dict]]]:
    """Simple tree matching: size and pairs of the largest alignment of two trees, in order."""
    if a["label"] != b["label"] or a["listed"] != b["listed"]:
        return 0, []
    shared = {kid["label"] for kid in a["kids"]} & {kid["label"] for kid in b["kids"]}
    rows, columns = ([kid for kid in x["kids"] if kid["label"] in shared] for x in (a, b))
    best = [[(0, [])] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, one in enumerate(rows):
        for j, two in enumerate(columns):
            size, pairs = matching(one, two)
            joined = (best[i][j][0] + size, best[i][j][1] + pairs) if size else (0, [])
            best[i + 1][j + 1] = max(joined, best[i][j + 1], best[i + 1][j], key=lambda x: x[0])
    size, pairs = best[-1][-1]
    return size + 1, [(a, b), *pairs]


def merge(template: dict, tree: dict) -> dict:
    """The template with another aligned tree or template: what differs becomes a slot."""
    partner = {id(two): one for one, two in matching(template, tree)[1]}

    def add(into: dict, node: dict) -> None:
        if into["text"] != node["text"]:
            into["text"] = None
        for total in ("chars", "pages", "rare"):
            into[total] += node[total]
        into["titles"] = sorted({*into["titles"], *node["titles"]})[:TITLES]
        place = 0
        for kid in node["kids"]:
            if id(kid) in partner:
                known = partner[id(kid)]
                place = next(k for k, x in enumerate(into["kids"]) if x is known) + 1
                add(known, kid)
            else:
                into["kids"].insert(place, kid)
                place += 1

    add(template, tree)
    return template


def nodes_of(tree: dict):
    yield tree
    for kid in tree["kids"]:
        yield from nodes_of(kid)


def without_rare(template: dict, limit: int = NODES) -> dict:
    """A template of more than ``limit`` nodes cut to the ``NODES`` that most pages have.

    Names generated anew for each page would otherwise add nodes with every page. What is
    left out counts as article text.
    """
    levels = [template]
    for node in levels:  # grows: parents come before their kids, and no fewer pages have them
        levels.extend(node["kids"])
    if len(levels) > limit:
        kept = {id(node) for node in sorted(levels, key=lambda node: -node["pages"])[:NODES]}
        for node in levels:
            if id(node) in kept:
                node["rare"] += sum(slots(kid) for kid in node["kids"] if id(kid) not in kept)
                node["kids"] = [kid for kid in node["kids"] if id(kid) in kept]
    return template


def page_tree(page: str) -> dict:
    root, title = parse(page)
    return fold([root], zlib.crc32(title.encode("utf-8", "replace")))


def constant(node: dict) -> bool:
    """Whether a template node's text belongs to the layout."""
    return node["text"] is not None and len(node["titles"]) >= TITLES


def plain(node: dict) -> dict:
    """A tree without its page's elements, as it is stored."""
    return {k: [plain(x) for x in v] if k == "kids" else v for k, v in node.items() if k != "of"}


def slots(node: dict) -> int:
    """The length of the text in a node that isn't layout."""
    return (0 if constant(node) else node["chars"]) + node["rare"] + sum(map(slots, node["kids"]))


def drop_listed(tree: dict) -> dict:
    """The tree without site headers and the nodes that their class tells to hold no article.

    One stays if it holds most of the slot text and there is no heading or article beside
    it: then it wraps the article, whatever its class.
    """

    def headed(node: dict) -> bool:
        open_kids = [kid for kid in node["kids"] if not kid["listed"]]
        return any((kid["label"].split()[0] in HEADS and slots(kid) > 0) or headed(kid) for kid in open_kids)

    def drop(node: dict, whole: int, wrapped: bool) -> None:
        node["kids"] = [kid for kid in node["kids"] if not kid["listed"] or (wrapped and 2 * slots(kid) > whole)]
        for kid in node["kids"]:
            if kid["listed"]:
                drop(kid, slots(kid), not headed(kid))
            else:
                drop(kid, whole, wrapped)

    drop(tree, slots(tree), not headed(tree))
    return tree


def named_parts(tree: dict) -> list[dict]:
    """The main elements with text, or else the article elements, unless these are only
    teasers: less than half of the text, with the page's headline outside."""

    def outermost(node: dict, tag: str) -> list[dict]:
        if node["label"].split()[0] == tag:
            return [node] if slots(node) else []
        return [found for kid in node["kids"] for found in outermost(kid, tag)]

    def headline(node: dict) -> bool:
        tag = node["label"].split()[0]
        return tag != "article" and ((tag == "h1" and slots(node) > 0) or any(map(headline, node["kids"])))

    if mains := outermost(tree, "main"):
        return mains
    articles = outermost(tree, "article")
    return [] if 2 * sum(map(slots, articles)) < slots(tree) and headline(tree) else articles


def densest_part(tree: dict) -> dict:
    """The deepest container with most of the slot text."""
    total, node = slots(tree), tree
    while True:
        inner = [kid for kid in node["kids"] if kid["label"].split()[0] in CONTAINERS]
        first = max(inner, key=slots, default=None)
        if first is None or slots(first) < 0.7 * slots(node) or not total:
            return node
        node = first


def main_part(template: dict) -> dict:
    """The template's node that holds the articles."""

    def copied(node: dict) -> dict:
        return node | {"kids": [copied(kid) for kid in node["kids"]], "of": node}

    return densest_part(drop_listed(copied(template)))["of"]


def page_text(page: str | None, template: dict | None, main: dict | None) -> str:
    """The blocks of a page's article, one on a line; ``main`` is the template's main part."""
    if not page:
        return ""
    tree = page_tree(page)
    layout, part = set(), None
    if template is not None and len(template["titles"]) >= TITLES:
        pairs = matching(template, tree)[1]
        part = next((own for known, own in pairs if known is main), None)
        for known, own in pairs:
            own["text"], own["titles"] = known["text"], known["titles"]
        layout = {id(node) for known, own in pairs if constant(known) for node in own["of"]}
    root = drop_listed(tree)["of"][0]
    kept = {id(node) for known in nodes_of(tree) for node in known["of"]}
    blocks, line = [], []

    def end() -> None:
        if words := " ".join("".join(line).split()):
            blocks.append(words)
        line.clear()

    def walk(node: Node, block: Node) -> None:
        for kid in node.kids:
            if isinstance(kid, str):
                if id(block) not in layout:
                    line.append(kid)
            elif kid.tag == "br":
                line.append(" ")
            elif kid.tag in INLINE and not kid.boiler():
                walk(kid, block)
            elif id(kid) in kept:
                end()
                walk(kid, kid)
                end()

    parts = {id(node) for known in named_parts(tree) or [part or densest_part(tree)] for node in known["of"]}

    def seek(node: Node) -> None:
        if id(node) in parts:
            walk(node, node)
            end()
        else:
            for kid in node.kids:
                if isinstance(kid, Node):
                    seek(kid)

    seek(root)
    return "\n".join(blocks)


def induce_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from all pages (host, html); templates merge in tasks, then by host."""

    def learn(read):
        def run(batches):
            known: dict[str, dict] = {}
            for hosts, contents in batches:
                for host, content in zip(hosts, contents):
                    tree = read(content)
                    known[host] = without_rare(merge(known[host], tree), 2 * NODES) if host in known else tree
                    if len(known) > HOSTS:
                        yield [list(known), [json.dumps(without_rare(x)) for x in known.values()]]
                        known = {}
            yield [list(known), [json.dumps(without_rare(x)) for x in known.values()]]

        return run

    schema = "host string, template string"
    parts = map_columns(pages.select("host", "html").dropna(), learn(lambda page: plain(page_tree(page))), schema)
    together = parts.repartition("host").sortWithinPartitions("host")

    def by_host(batches):
        host, template = None, None
        for hosts, templates in batches:
            for own, text in zip(hosts, templates):
                if own == host:
                    template = without_rare(merge(template, json.loads(text)), 2 * NODES)
                else:
                    if host is not None:
                        yield [[host], [json.dumps(without_rare(template))]]
                    host, template = own, json.loads(text)
        if host is not None:
            yield [[host], [json.dumps(without_rare(template))]]

    return map_columns(together, by_host, schema)


def extract_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every page (url, html), and ``n_chars``, its code points.

    White space within a block becomes one space; blocks are joined by line feeds. A null
    or empty page gives an empty text. Pages without a host, or of a host with pages of
    fewer than three titles, are read by their own tree alone.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    own = pages.columns if keep is None else keep
    pages = pages.withColumn("_host", host)
    # Written first, so Spark knows the templates' size when it plans the join.
    by_host = induce_templates(pages.select(F.col("_host").alias("host"), "html"))
    templates = stage(by_host, f"{new_run_dir(pages.sparkSession, 'templates')}/templates").toDF("_host", "_template")

    def make():
        known: dict[str, dict] = {}

        def read(contents, hosts, stored):
            texts = []
            for content, host, template in zip(contents, hosts, stored):
                if template is not None and host not in known:
                    if len(known) > HOSTS:
                        known.clear()
                    known[host] = (layout := json.loads(template)), main_part(layout)
                texts.append(page_text(content, *known.get(host, (None, None))))
            return [texts, [len(text) for text in texts]]

        return read

    joined = pages.join(templates, "_host", "left")
    return add_columns(joined, ["html", "_host", "_template"], make, "text string, n_chars bigint", own)
