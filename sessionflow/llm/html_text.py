"""Main text of web pages by wrapper induction over the pages of a host.

Each page becomes a tree of its block elements, in which equal neighbours are
folded. Pages of a host whose text stands mostly in the same place have one
layout. A layout's most frequent tree is its wrapper, and simple tree matching
aligns every page with it. Aligned nodes whose text stays the same while other
slots vary belong to the template; the varying slots are content. Where article
or main elements hold a fair share of a layout's varying text, they are the main
text; otherwise they are teasers, and the text around them is. Elements that
HTML or their names mark as menus, notices, comments and the like are left out
even though their text may vary from page to page.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import text_function
from sessionflow.llm.near_texts import sent_if_small, stored

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that are never main text.
DROPPED = frozenset("""aside button canvas datalist dialog embed footer head header iframe menu nav noscript object
    option script search select style svg template textarea title""".split())
FIELDS = frozenset("button input select textarea".split())
#: A form with less text than this for each of its fields is there to be filled in; others stand around a page's text.
FIELD_TEXT = 100
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role values of page parts that are not main text.
NAMED = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    contentinfo consent cookie cookies disqus footer form header login masthead menu modal nav navbar navigation
    newsletter notice notices overlay pagination popup promo promotion related reply replies respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those that mark readers' comments, each of which may be an article of its own.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
MAIN_NAMES = frozenset("article articlebody main".split())
#: Elements whose ids are anchors for links to a passage, whatever words they hold.
PASSAGES = frozenset("""blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre summary td th tr""".split())
#: Words that go with the names of page parts in ids. An id of a section with any other word is an anchor too.
PART_WORDS = NAMED | MAIN_NAMES | frozenset("""area articles bar block body bottom box buttons container content group inner
    items left links list main page panel post posts reader readers right section site stories thread top user wrap
    wrapper""".split())
#: An opening tag on the left ends the open element of a kind on the right, within the nearest element last named.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
DEEPEST = 100
#: Text is template if this share of a layout's pages have it, while another slot differs on half of them.
SAME, VARIES, LEAST_PAGES = 0.9, 0.5, 5
#: Text of article and main elements counts so many times when it is weighed against a page's other text.
MAIN_WEIGHT = 4


def part_names(tag: str, attrs: list[tuple[str, str | None]], within_main: bool) -> list[str]:
    """The words that say what part of a page an element is, from its class, role, itemprop and id."""
    found = []
    for name, value in attrs:
        words = re.findall(r"[a-z]+", (value or "").lower()) if name in ("class", "id", "role", "itemprop") else []
        anchor = name == "id" and (tag in PASSAGES or (within_main or tag == "section") and not PART_WORDS.issuperset(words))
        found += [] if anchor else words
    return found


class Node:
    __slots__ = ("tag", "label", "parts", "dropped", "named", "comments", "holds_main", "main", "fields", "size", "main_size")

    def __init__(self, tag: str, names: list[str], parent: Node | None):
        self.tag, self.parts = tag, []
        self.label = " ".join([tag, *(name for name in names if name.isalpha())])
        within_main = parent is not None and parent.main
        self.main = within_main or tag in ("article", "main") or not MAIN_NAMES.isdisjoint(names)
        heading = within_main and tag == "header"
        self.dropped = (parent is not None and parent.dropped) or tag in DROPPED and not heading
        self.named = not NAMED.isdisjoint({*names} - {tag, "header" if within_main else tag})
        self.comments, self.holds_main = not COMMENTS.isdisjoint(names), False
        self.fields = self.size = self.main_size = 0

    def measure(self) -> None:
        """Set the sizes of the text in this element, and of what stands in main parts, without dropped elements."""
        for part in self.parts:
            if isinstance(part, str):
                said = len(part.strip())
                self.size += said
                self.main_size += said * self.main
            else:
                part.measure()
                if not part.dropped:
                    self.size += part.size
                    self.main_size += part.main_size

    def left_out(self, main_size: int) -> bool:
        """Whether this is a form to fill in, or named as a part that is not main text.

        A named part around main parts stays if it holds at least half of the page's text in main parts.
        """
        if self.holds_main:
            return self.named and not self.main and 2 * self.main_size < main_size
        return self.named or self.tag == "form" and self.size < FIELD_TEXT * self.fields


class PageTree(HTMLParser):
    """Builds the tree of block elements; inline elements only pass on their text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", [], None)
        self.open = [self.root]
        self.has_main = False
        self.feed(html)
        self.close()
        self.root.measure()

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self.open[-1].parts.append(" ")
        if tag in FIELDS and ("type", "hidden") not in attrs:
            for outer in self.open:
                outer.fields += 1
        if tag in VOID and tag != "hr" or tag in ("html", "body") or not (tag in BLOCKS or tag in DROPPED):
            return
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if len(self.open) >= DEEPEST:
            self.open[-1].parts.append("\n")
            return
        node = Node(tag, part_names(tag, attrs, self.open[-1].main), self.open[-1])
        self.open[-1].parts.append(node)
        if tag in ("article", "main") or any(k == "role" and v == "main" for k, v in attrs):
            self._keep_main(node)
        if tag != "hr":
            self.open.append(node)

    def _keep_main(self, node: Node) -> None:
        """Mark a main part and all around it, whose names then drop none of it; comments on it are no main parts."""
        if node.dropped or self.has_main and node.comments and any(outer.comments and outer.tag not in ("article", "main")
                                                                   for outer in self.open):
            return
        self.has_main = True
        for kept in (*self.open, node):
            kept.holds_main = True

    def _end(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def folded(root: Node) -> tuple[tuple, list[tuple[int, str, bool]]]:
    """A page's tree as (label, children), and its text blocks as (number of the tree's node, text, in main part).

    Neighbours with equal trees are one node. Nodes count in order of their
    opening tags. Blocks of dropped elements are left out.
    """
    blocks: list[tuple[int, str, bool]] = []

    def visit(node: Node, number: int) -> tuple[tuple, int]:
        children, text, following, previous = [], [], number + 1, number
        for part in [*node.parts, None]:
            if isinstance(part, str):
                text.append(part)
                continue
            if text and not node.dropped and (said := " ".join("".join(text).split())):
                blocks.append((number, said, node.main))
            text = []
            if part is not None:
                begun = len(blocks)
                part.dropped = part.dropped or node.dropped or part.left_out(root.main_size)
                tree, end = visit(part, following)
                if children and children[-1] == tree:
                    back = following - previous
                    blocks[begun:] = [(n - back, said, main) for n, said, main in blocks[begun:]]
                else:
                    children.append(tree)
                    previous, following = following, end
        return (node.label, tuple(children)), following

    return visit(root, 0)[0], blocks


def size(tree: tuple) -> int:
    return 1 + sum(map(size, tree[1]))


def matched(left: tuple, right: tuple, a: int = 0, b: int = 0) -> dict[int, int]:
    """Simple tree matching: the largest order-keeping map from nodes of one tree to equal ones of the other."""
    if left[0] != right[0]:
        return {}
    best = [[{} for _ in range(len(right[1]) + 1)] for _ in range(len(left[1]) + 1)]
    at = a + 1
    for i, x in enumerate(left[1], 1):
        to = b + 1
        for j, y in enumerate(right[1], 1):
            here = matched(x, y, at, to)
            joined = {**best[i - 1][j - 1], **here} if here else {}
            best[i][j] = max(joined, best[i - 1][j], best[i][j - 1], key=len)
            to += size(y)
        at += size(x)
    return {a: b, **best[-1][-1]}


@lru_cache(maxsize=20_000)
def aligned(tree: str, wrapper: str) -> dict[int, int]:
    return matched(_tree(tree), _tree(wrapper))


@lru_cache(maxsize=20_000)
def _tree(written: str) -> tuple:
    """Read ``(label(child)(child))``."""
    stack: list[tuple[str, list]] = [("", [])]
    for mark, label in re.findall(r"([()])([^()]*)", written):
        if mark == "(":
            stack.append((label, []))
        else:
            done = stack.pop()
            stack[-1][1].append((done[0], tuple(done[1])))
    return stack[0][1][0]


def _written(tree: tuple) -> str:
    return f"({tree[0]}{''.join(map(_written, tree[1]))})"


def _layout(tree: tuple, blocks: list[tuple[int, str, bool]]) -> str:
    """The labels from the root to the element around the blocks with most of the text, main parts weighing more."""
    around, sizes = [], {}

    def visit(node: tuple, path: str) -> None:
        around.append(path)
        for child in node[1]:
            visit(child, f"{path}/{node[0]}")

    visit(tree, "")
    for number, text, main in blocks:
        sizes[around[number]] = sizes.get(around[number], 0) + len(text) * (MAIN_WEIGHT if main else 1)
    return max(sizes, key=lambda path: (sizes[path], path), default="")


def _parsed(pages: list[str | None]) -> pa.Array:
    rows = []
    for html in pages:
        tree, blocks = folded(PageTree(html or "").root)
        rows.append({"tree": _written(tree), "layout": _layout(tree, blocks),
                     "blocks": [{"node": n, "text": text, "main": main} for n, text, main in blocks]})
    return pa.array(rows, pa.struct([("tree", pa.string()), ("layout", pa.string()), ("blocks", pa.list_(pa.struct(
        [("node", pa.int32()), ("text", pa.string()), ("main", pa.bool_())])))]))


def _slots(trees: list[str], wrappers: list[str], blocks: list[list[dict]]) -> pa.Array:
    """For each page, the wrapper's nodes that its blocks align with, a hash of all their text, and its size.

    ``weight`` is the size of text in main parts, several times over, less that of other text.
    """
    out = []
    for tree, wrapper, found in zip(trees, wrappers, blocks):
        to, texts = aligned(tree, wrapper), {}
        for block in found:
            if (slot := to.get(block["node"])) is not None:
                said, weight = texts.get(slot, (0, 0))
                texts[slot] = (crc32(block["text"].encode("utf-8", "replace"), said),
                               weight + len(block["text"]) * (MAIN_WEIGHT if block["main"] else -1))
        out.append([{"slot": slot, "said": said, "weight": weight} for slot, (said, weight) in texts.items()])
    return pa.array(out, pa.list_(pa.struct([("slot", pa.int32()), ("said", pa.int64()), ("weight", pa.int64())])))


def _content(trees: list[str], wrappers: list[str], blocks: list[list[dict]], template: list[list[int] | None],
             marked: list[bool | None]) -> pa.Array:
    """The text of each page's blocks that are no template, from its main parts or, where not ``marked``, from around them."""
    out = []
    for tree, wrapper, found, constant, in_main in zip(trees, wrappers, blocks, template, marked):
        to = aligned(tree, wrapper) if constant else {}
        chosen = [block for block in found if block["main"] == (in_main is not False)] or found
        out.append("\n".join(block["text"] for block in chosen if to.get(block["node"]) not in (constant or ())
                             or block["node"] not in to))
    return pa.array(out, pa.string())


parsed = text_function(_parsed, "struct<tree string, layout string, blocks array<struct<node int, text string, main boolean>>>")
slots = text_function(_slots, "array<struct<slot int, said bigint, weight bigint>>")
content = text_function(_content, "string")


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    ``text`` is the main text with one line per block; white space inside a
    block is one space. Null and empty pages have an empty text, pages without
    a host in their url form a host of their own. Layouts of fewer than five
    pages are aligned with the host's largest one. Repeated rows give repeated
    rows, other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    trees = stored(pages.select("page_id", "url", host.alias("host"), parsed("html").alias("page"))
                   .select("page_id", "url", "host", "page.*"), "pages")
    layouts = trees.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    largest = layouts.groupBy("host").agg(F.max(F.struct("pages", "layout")).alias("most"))
    homes = layouts.join(largest, "host").select("host", "layout", F.when(
        F.col("pages") >= LEAST_PAGES, F.col("layout")).otherwise(F.col("most.layout")).alias("home"))
    trees = trees.join(sent_if_small(stored(homes, "layouts"), 500), ["host", "layout"])
    own, key = trees.where("layout = home"), ["host", "home"]
    wrappers = (own.groupBy(*key, "tree").agg(F.count("*").alias("pages"))
                .groupBy(*key).agg(F.max(F.struct("pages", "tree")).alias("most"), F.sum("pages").alias("pages"))
                .select(*key, F.col("most.tree").alias("wrapper"), "pages"))
    wrappers = sent_if_small(stored(wrappers, "wrappers"), 2_000)
    said = (own.join(wrappers, key).select(*key, "pages", F.explode(slots("tree", "wrapper", "blocks")).alias("s"))
            .groupBy(*key, "s.slot", "s.said").agg(F.count("*").alias("n"), F.sum("s.weight").alias("weight"),
                                                   F.first("pages").alias("pages"))
            .groupBy(*key, "slot").agg(F.max("n").alias("most"), F.count("*").alias("texts"),
                                       F.sum("weight").alias("weight"), F.first("pages").alias("pages")))
    constant = F.col("most") >= SAME * F.col("pages")
    varied = (F.col("pages") >= LEAST_PAGES) & (F.col("texts") >= VARIES * F.col("pages"))
    template = (said.groupBy(*key).agg(F.collect_list(F.when(constant, F.col("slot"))).alias("template"),
                                       F.sum(F.when(~constant, F.col("weight"))).alias("varying"),
                                       F.sum("weight").alias("weight"),
                                       F.max("texts").alias("texts"), F.first("pages").alias("pages"))
                .select(*key, F.when(varied, F.col("template")).alias("template"),
                        (F.when(varied, F.col("varying")).otherwise(F.col("weight")) >= 0).alias("marked")))
    template = sent_if_small(stored(template, "template"), 200)
    return (trees.join(wrappers, key).join(template, key, "left")
            .select("page_id", "url", content("tree", "wrapper", "blocks", "template", "marked").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
