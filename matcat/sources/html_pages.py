"""Detail-page HTML -> label/value pairs, the one Python step of page ingest.

Each page is parsed with the standard library ``html.parser`` inside
``mapInArrow``: the step only finds label/value text, and every typing
rule runs afterwards as native Spark expressions.  Rules:

* only ``<table>`` elements whose class attribute, split on white space,
  holds the token ``table`` are read (nested ones included);
* in every ``<tr>`` of such a table, the first ``<th>`` is the label and the
  first ``<td>`` the value;
* cell text is every text piece stripped with ``str.strip()`` and joined
  with no separator;
* only the known labels are kept, and a later non-empty value for a label
  replaces an earlier one; an empty value never does.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

from matcat.session import ship_with_tasks

#: Pages whose labels and values are held together.
PAGES_AT_ONCE = 256

# Header texts of the detail-page statistics, in page order: structure,
# singular values, identity.
PAGE_LABELS = (
    "Structural Rank",
    "Structural Rank Full",
    "Num Dmperm Blocks",
    "Strongly Connect Components",
    "Num Explicit Zeros",
    "Pattern Symmetry",
    "Numeric Symmetry",
    "Cholesky Candidate",
    "Positive Definite",
    "Type",
    "Matrix Norm",
    "Minimum Singular Value",
    "Condition Number",
    "Rank",
    "sprank(A)-rank(A)",
    "Null Space Dimension",
    "Full Numerical Rank?",
    "Date",
    "Author",
    "Editor",
)
_KNOWN = frozenset(PAGE_LABELS)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node | str] = []


class _TreeBuilder(HTMLParser):
    """A minimal element tree: end tags close the nearest open element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _iter(node: _Node, tag: str) -> Iterator[_Node]:
    """Descendant elements with ``tag`` in document order."""
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        if isinstance(n, _Node):
            if n.tag == tag:
                yield n
            todo.extend(reversed(n.children))


def _first(node: _Node, tag: str) -> _Node | None:
    return next(_iter(node, tag), None)


def _text(node: _Node) -> str:
    pieces: list[str] = []
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            s = n.strip()
            if s:
                pieces.append(s)
        elif n.tag not in ("script", "style"):
            todo.extend(reversed(n.children))
    return "".join(pieces)


def page_pairs(html: str | None) -> dict[str, str]:
    """Known label -> last non-empty value of one page."""
    if not html:
        return {}
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return {}
    out: dict[str, str] = {}
    for table in _iter(builder.root, "table"):
        if "table" not in table.attrs.get("class", "").split():
            continue
        for tr in _iter(table, "tr"):
            th, td = _first(tr, "th"), _first(tr, "td")
            if th is None or td is None:
                continue
            label = _text(th)
            if label in _KNOWN:
                value = _text(td)
                if value:
                    out[label] = value
    return out


def pairs_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (html, other columns) -> (other columns, labels, values), a few pages at a time."""
    texts = pa.list_(pa.string())
    for batch in batches:
        others = [c for c in batch.schema.names if c != "html"]
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            pairs = [page_pairs(html.as_py()) for html in part["html"]]
            found = [pa.array([list(p) for p in pairs], texts), pa.array([list(p.values()) for p in pairs], texts)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), *found], names=[*others, "labels", "values"])


PAIRS_COLUMNS = "labels array<string>, values array<string>"


ship_with_tasks(__name__)
