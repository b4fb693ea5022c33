"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over the elements and texts of a host's pages. It
starts as one page's tree and is aligned with the others: elements of one page only become optional,
equal neighbours become a repeated group, and texts that differ become slots. The wrapper then tells
the article from the rest once for the host: elements that are named as menus, adverts, comments and
the like are left out, and the rest of an article or main element is kept. Without one, texts that are
the same on all pages belong to the frame, and the element with most slot text is taken. A host's pages with an article element, with only a main
element and with neither have a wrapper each, through which they are read. A page that has none of its
wrapper's article texts is of a rare template and is read by its own tree.

Pages of equal structure are folded into one tree before they leave a task, and trees are merged in two
steps, so that a host with many pages is no burden to one task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.markup import Block, blocks
from hiremap.llm.scratch import saved, shared_folder, small_batches

#: Elements, and words in their class, id or role, that are no part of an article.
FRAME = frozenset(
    "nav aside footer form button dialog menu fieldset hidden "
    "ad ads adsense advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion "
    "navigation navbar breadcrumb breadcrumbs sidebar complementary contentinfo masthead toolbar pagination pager "
    "cookie cookies consent notice notices popup modal overlay comment comments disqus reply replies respond "
    "share sharing social related recommended newsletter subscribe subscription signup login search widget".split()
)
DEPTH = 60  # nested elements that a path tells apart
FIXED_PAGES = 8  # pages that must share a text before it counts as part of the frame
GROUPS = 64  # of each host's trees in the first merging step
#: A node: label, flags, pages it was seen on, characters of slot text, fixed text or None, children.
Node = list[Any]
OPTIONAL, REPEATED = 1, 2


def tree(found: list[Block]) -> Node:
    """A page's blocks as nested nodes, with repeated neighbours folded."""
    root: Node = ["", 0, 1, 0, None, []]
    open_: list[Node] = [root]
    for path, text in found:
        depth = 0
        while depth < min(len(path), len(open_) - 1) and open_[depth + 1][0] == path[depth]:
            depth += 1
        del open_[depth + 1 :]
        for label in path[depth:]:
            node: Node = [label, 0, 1, 0, None, []]
            open_[-1][5].append(node)
            open_.append(node)
        mark = hashlib.blake2b(text.encode(), digest_size=6).hexdigest()
        open_[-1][5].append(["#", 0, 1, len(text), mark, []])
    _fold(root)
    return root


def _fold(node: Node) -> None:
    for child in node[5]:
        _fold(child)
    node[5] = _repeats(node[5])


def _repeats(nodes: list[Node]) -> list[Node]:
    """Turn each run of equal groups of up to three neighbours into one repeated group."""
    for size in (1, 2, 3):
        at, out = 0, []
        while at < len(nodes):
            group = nodes[at : at + size]
            labels = [n[0] for n in group]
            after = at + size
            while len(group) == size and [n[0] for n in nodes[after : after + size]] == labels:
                group = [_joined(a, b, 0) for a, b in zip(group, nodes[after : after + size], strict=True)]
                after += size
            if after > at + size:
                for n in group:
                    n[1] |= REPEATED
                out += group
                at = after
            else:
                out.append(group[0])
                at += 1
        nodes = out
    return nodes


def _joined(a: Node, b: Node, more_pages: int) -> Node:
    """One node for two equal ones. Texts that differ become a slot."""
    fixed = a[4] if a[4] == b[4] else None
    pages = a[2] + b[2] if more_pages else max(a[2], b[2])
    return [a[0], a[1] | b[1], pages, a[3] + b[3], fixed, _aligned(a[5], b[5], more_pages)]


def _aligned(a: list[Node], b: list[Node], more_pages: int) -> list[Node]:
    """Align two lists of neighbours by their longest common part; the others become optional."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i][0] == b[j][0]
            best[i][j] = best[i + 1][j + 1] + 1 if same else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    out = []
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(_joined(a[i], b[j], more_pages))
            i, j = i + 1, j + 1
        else:
            first = j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1])
            node = a[i] if first else b[j]
            i, j = i + first, j + (not first)
            out.append([node[0], node[1] | OPTIONAL, *node[2:]])
    return _repeats(out)


def merged(wrapper: Node | None, other: Node) -> Node:
    """The wrapper of the pages of both."""
    return _joined(wrapper, other, 1) if wrapper else other


def expression(node: Node) -> str:
    """The wrapper as text: ``( )?`` is optional, ``( )+`` repeated, ``#`` a slot, ``'...'`` a fixed text."""
    inner = " ".join(map(expression, node[5]))
    own = ("#" if node[4] is None else f"'{node[4]}'") if node[0] == "#" else f"<{node[0]}> {inner} </>"
    sign = ["", "?", "+", "*"][node[1]]
    return f"({own}){sign}" if sign else own


def _framing(label: str, within_article: bool) -> bool:
    name, *words = label.split(".")
    return name in FRAME or not FRAME.isdisjoint(words) or (name == "header" and not within_article)


def _holds_article(label: str) -> bool:
    name, *words = label.split(".")
    return name in ("article", "main") or "main" in words


def _shallow(path: tuple[str, ...]) -> tuple[str, ...]:
    """At most DEPTH elements of a path: those that tell articles from their frame, and the outermost others."""
    if len(path) <= DEPTH:
        return path
    order = sorted(range(len(path)), key=lambda i: (not (_framing(path[i], True) or _holds_article(path[i])), i))
    return tuple(path[i] for i in sorted(order[:DEPTH]))


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page, with paths that are not too deep and whose class names don't hide the article.

    A class such as ``has-sidebar`` on an element around the article says nothing about the article. So if
    words in classes alone would leave a page without any article or main element, although one holds
    most of its text, that element and those around it are known by their names only.
    """
    found = [Block(_shallow(b.path), b.text) for b in blocks(page)]
    sizes: dict[tuple[str, ...], int] = {}
    for path, text in found:
        outer = next((i for i, label in enumerate(path) if _holds_article(label)), None)
        if outer is None or any(_framing(label.split(".")[0], True) for label in path[: outer + 1]):
            continue
        if not any(_framing(label, True) for label in path[: outer + 1]):
            return found
        sizes[path[: outer + 1]] = sizes.get(path[: outer + 1], 0) + len(text)
    best = max(sizes, key=sizes.get, default=())
    if not best or 2 * sizes[best] < sum(len(b.text) for b in found):
        return found
    names = {best[:i]: best[i - 1].split(".")[0] for i in range(1, len(best) + 1)}
    return [Block(tuple(names.get(b.path[: i + 1], label) for i, label in enumerate(b.path)), b.text) for b in found]


def template(found: list[Block]) -> str:
    """The element that holds a page's article: ``article``, ``main`` or none."""
    kind = ""
    for path in {block.path for block in found}:
        within = False
        for label in path:
            name, *words = label.split(".")
            if _framing(label, within):
                break
            if name == "article":
                return name
            within = within or name == "main" or "main" in words
        kind = "main" if within else kind
    return kind


def frame_paths(node: Node, path: tuple[str, ...] = ()) -> set[str]:
    """Paths of the texts that are the same on all of many pages."""
    own = {"/".join(path) for child in node[5] if child[0] == "#" and child[4] is not None and child[2] >= FIXED_PAGES}
    return own.union(*(frame_paths(child, (*path, child[0])) for child in node[5] if child[0] != "#"))


def article_text(page: str, wrappers: dict[str, dict[str, list[str]]]) -> str:
    """The article of a page, given the paths of its host's wrappers by template."""
    found = page_blocks(page)
    if not found:
        return ""
    paths = wrappers[template(found)]
    chosen = set(paths["article"])
    texts = [b.text for b in found if "/".join(b.path) in chosen]
    if not texts:
        frame = set(paths["frame"])
        rest = [b for b in found if "/".join(b.path) not in frame]
        chosen = set(content_paths(tree(rest)))
        texts = [b.text for b in rest if "/".join(b.path) in chosen]
    return " ".join(texts)


def content_paths(wrapper: Node) -> list[str]:
    """Paths of the texts that belong to the article."""
    articles: list[tuple[tuple[str, ...], Node]] = []

    def search(node: Node, path: tuple[str, ...]) -> None:
        for child in node[5]:
            if child[0] != "#" and not _framing(child[0], False):
                name = child[0].split(".")
                if name[0] in ("article", "main") or "main" in name[1:]:
                    articles.append(((*path, child[0]), child))
                else:
                    search(child, (*path, child[0]))

    search(wrapper, ())
    inner = [(p, n) for path, node in articles if not node[0].startswith("article") for p, n in _elements(node, path)]
    found = [a for a in articles if a[1][0].startswith("article")] + inner or articles
    marked = bool(found)
    if not found:
        path, node = (), wrapper
        while True:  # go down as long as one element holds most of the text
            inside = [(_volume(c), i) for i, c in enumerate(node[5]) if c[0] != "#" and not _framing(c[0], False)]
            most = max(inside, default=(0, 0))
            child = node[5][most[1]] if inside else None
            if not child or most[0] < 0.7 * _volume(node) or child[0].split(".")[0] in ("p", "li", "td", "pre"):
                break
            path, node = (*path, child[0]), child
        found = [(path, node)]
    slots, fixed = set(), set()

    def collect(node: Node, path: tuple[str, ...]) -> None:
        for child in node[5]:
            if child[0] == "#":
                (slots if child[4] is None or child[2] < FIXED_PAGES else fixed).add("/".join(path))
            elif not _framing(child[0], True):
                collect(child, (*path, child[0]))

    for path, node in found:
        collect(node, path)
    if marked:
        return sorted(slots | fixed)
    return sorted(slots or fixed)  # without slots, all pages are copies of one article


def _elements(node: Node, path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], Node]]:
    """Article elements within a main element."""
    for child in node[5]:
        if child[0] != "#" and not _framing(child[0], True):
            if child[0].split(".")[0] == "article":
                yield (*path, child[0]), child
            else:
                yield from _elements(child, (*path, child[0]))


def _volume(node: Node) -> int:
    """Characters of slot text outside of framing elements."""
    own = node[3] if node[0] == "#" and (node[4] is None or node[2] < FIXED_PAGES) else 0
    return own + sum(_volume(c) for c in node[5] if c[0] == "#" or not _framing(c[0], True))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Each ``host`` with its ``wrappers`` by template, from the columns host and html.

    A wrapper has its ``expression`` and the paths of its ``article`` and ``frame`` texts.
    """

    def trees(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str, str], Node] = {}

        def flush() -> pa.RecordBatch:
            part = TaskContext.get().partitionId() % GROUPS
            hosts, kinds = [host for host, _, _ in known], [kind for _, kind, _ in known]
            nodes = [json.dumps(node) for node in known.values()]
            known.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(kinds, pa.string()),
                 pa.array([part] * len(hosts), pa.int64()), pa.array(nodes, pa.string())],
                ["host", "template", "part", "tree"],
            )

        for batch in found:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                read = page_blocks(page.as_py() or "")
                node = tree(read)
                key = host, template(read), _shape(node)
                known[key] = merged(known.get(key), node)
            if len(known) > 10_000:
                yield flush()
        yield flush()

    def merge(table: pa.Table) -> pa.Table:
        wrapper = None
        for node in sorted(table.column("tree").to_pylist()):
            wrapper = merged(wrapper, json.loads(node))
        first = table.slice(0, 1)
        return first.set_column(first.schema.get_field_index("tree"), "tree", pa.array([json.dumps(wrapper)]))

    def finish(table: pa.Table) -> pa.Table:
        done = merge(table)
        wrapper = json.loads(done.column("tree")[0].as_py())
        article = content_paths(wrapper)
        paths = {"article": article, "frame": sorted(frame_paths(wrapper).difference(article))}
        return pa.table({"host": done.column("host"), "template": done.column("template"), "expression": [expression(wrapper)],
                         **{name: pa.array([found], pa.list_(pa.string())) for name, found in paths.items()}})

    columns = "host string, template string, part bigint, tree string"
    parts = pages.mapInArrow(trees, columns).groupBy("host", "template", "part").applyInArrow(merge, columns)
    each = parts.groupBy("host", "template").applyInArrow(
        finish, "host string, template string, expression string, article array<string>, frame array<string>")
    return each.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("template", F.struct("expression", "article", "frame")))).alias("wrappers"))


def _shape(node: Node) -> str:
    return node[0] + ("(" + ",".join(map(_shape, node[5])) + ")" if node[5] else "")


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` but the html, with ``text``: the article, blocks joined by a space.

    A null or empty page has an empty text. Pages with a null url, or one without a host, share
    their wrappers. Repeated rows are read each. A column ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    small = small_batches(pages.select(host.alias("host"), F.col(html_column).alias("html")))
    folder = shared_folder(pages.sparkSession)
    wrappers = saved(infer_wrappers(small), folder, "wrappers")
    paths = F.transform_values("wrappers", lambda _, w: F.struct(w["article"].alias("article"), w["frame"].alias("frame")))
    wrappers = wrappers.select(F.col("host").alias(HOST), paths.alias(PATHS))
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    joined = pages.join(wrappers, host == F.col(HOST)).select(*rest, F.col(html_column).alias("text"), PATHS)
    at = len(rest)

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = []
            for page, paths in zip(batch.column(at), batch.column(at + 1), strict=True):
                texts.append(article_text(page.as_py() or "", dict(paths.as_py())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string())], batch.schema.names[:-1])

    return joined.mapInArrow(read, joined.drop(PATHS).schema)


HOST, PATHS = "host of the wrapper", "paths of the wrapper"  # no column of a pages table has these names


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    text = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
