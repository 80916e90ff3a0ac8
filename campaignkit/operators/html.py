"""One parse per stored page: the few HTML facts the page reports need.

Spark has no HTML reader, so each page goes once through Python's ``html.parser`` inside
``mapInArrow``: batches of pages arrive as Arrow columns, each page is parsed by a small
event handler, and the facts leave as Arrow columns again. Everything after that — JSON
state repair, typed parsing, joins and walks — runs as ordinary Spark expressions.

Facts per page:

* the first ``<meta name=…>`` of each wanted name: whether it exists and its ``content``;
* the ``href`` of the first ``<a>`` whose class list holds ``name`` (the author link);
* the text of the second ``<script>`` inside ``<body>`` (the embedded page state);
* for each ``div.top-wrapper`` reading 置顶 inside a ``section.note-item``, that section's
  first link (a pinned note).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

if TYPE_CHECKING:
    import pyarrow as pa

# The meta tag names read from note pages, with the column each one fills.
META_NAMES = {
    "og:title": "title",
    "keywords": "keywords",
    "description": "description",
    "og:xhs:note_like": "likes",
    "og:xhs:note_collect": "saves",
    "og:xhs:note_comment": "comments",
}
PINNED_LABEL = "置顶"
# Pages that a task holds as Python text, with their facts, at a time; Arrow hands over thousands.
PAGES_AT_A_TIME = 64

FACT_FIELDS = (
    [f"{c} string" for c in META_NAMES.values()]
    + [f"has_{c} boolean" for c in META_NAMES.values()]
    + ["author_href string", "state_script string", "pinned_hrefs array<string>"]
)


class _PageFacts(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.meta: dict[str, str | None] = {}
        self.author_href: str | None = None
        self.author_seen = False
        self.in_body = False
        self.body_scripts = 0
        self.capture_script = False
        self.script_text: list[str] | None = None
        self.sections: list[dict] = []  # open section.note-item blocks (innermost last)
        self.section_depth = 0
        self.badge_depth = 0  # nesting of div.top-wrapper being read
        self.badge_text: list[str] = []
        self.pinned: list[str] = []

    @staticmethod
    def _classes(attrs: dict) -> list[str]:
        return (attrs.get("class") or "").split()

    def handle_starttag(self, tag, attrs_list):
        attrs = dict(attrs_list)
        if tag == "body":
            self.in_body = True
        elif tag == "meta":
            name = attrs.get("name")
            if name in META_NAMES and name not in self.meta:
                self.meta[name] = attrs.get("content")
        elif tag == "script" and self.in_body:
            self.body_scripts += 1
            if self.body_scripts == 2:
                self.capture_script = True
                self.script_text = []
        elif tag == "a":
            if not self.author_seen and "name" in self._classes(attrs):
                self.author_seen = True
                self.author_href = attrs.get("href")
            if self.sections and attrs.get("href") is not None and self.sections[-1]["href"] is None:
                self.sections[-1]["href"] = attrs["href"]
        elif tag == "section":
            if "note-item" in self._classes(attrs):
                self.sections.append({"href": None, "pinned": False, "depth": self.section_depth})
            self.section_depth += 1
        elif tag == "div":
            if self.badge_depth:
                self.badge_depth += 1
            elif "top-wrapper" in self._classes(attrs) and self.sections:
                self.badge_depth = 1
                self.badge_text = []

    def handle_endtag(self, tag):
        if tag == "script" and self.capture_script:
            self.capture_script = False
        elif tag == "body":
            self.in_body = False
        elif tag == "div" and self.badge_depth:
            self.badge_depth -= 1
            if self.badge_depth == 0 and "".join(self.badge_text).strip() == PINNED_LABEL:
                self.sections[-1]["pinned"] = True
        elif tag == "section":
            self.section_depth = max(self.section_depth - 1, 0)
            if self.sections and self.sections[-1]["depth"] == self.section_depth:
                done = self.sections.pop()
                if done["pinned"] and done["href"] is not None:
                    self.pinned.append(done["href"])

    def handle_data(self, data):
        if self.capture_script and self.script_text is not None:
            self.script_text.append(data)
        if self.badge_depth:
            self.badge_text.append(data)

    def close(self):
        super().close()
        while self.sections:
            done = self.sections.pop()
            if done["pinned"] and done["href"] is not None:
                self.pinned.append(done["href"])


def page_facts(html: str | None) -> dict:
    """The facts of one page (all empty for a null page)."""
    out: dict = {c: None for c in META_NAMES.values()}
    out.update({f"has_{c}": False for c in META_NAMES.values()})
    out.update(author_href=None, state_script=None, pinned_hrefs=[])
    if html is None:
        return out
    p = _PageFacts()
    try:
        p.feed(html)
        p.close()
    except Exception:  # a page the parser gives up on keeps what was read so far
        pass
    for name, col in META_NAMES.items():
        if name in p.meta:
            out[f"has_{col}"] = True
            out[col] = p.meta[name]
    out["author_href"] = p.author_href
    out["state_script"] = "".join(p.script_text) if p.script_text is not None else None
    out["pinned_hrefs"] = p.pinned
    return out


def fact_batches(batches: Iterable[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``keep`` and the page facts of Arrow batches with an ``html`` column.

    A few pages at a time are parsed and returned, so that memory doesn't grow with the number of
    pages in a batch.
    """
    import pyarrow as pa

    arrow_types = {"string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    fields = [(f.split(" ")[0], arrow_types[f.split(" ")[1]]) for f in FACT_FIELDS]
    names = [*keep, *[f for f, _ in fields]]
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_A_TIME):
            few = batch.slice(start, PAGES_AT_A_TIME)
            facts = [page_facts(html.as_py()) for html in few.column("html")]
            arrays = [few.column(k) for k in keep] + [pa.array([x[f] for x in facts], type=t) for f, t in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def parse_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Add the page facts to each row of ``pages`` (which has an ``html`` column).

    ``keep`` are the columns passed through unchanged; only they and ``html`` are shipped to
    the Python workers.
    """
    kept_types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join([f"`{k}` {kept_types[k]}" for k in keep] + FACT_FIELDS)
    return pages.select(*keep, "html").mapInArrow(lambda batches: fact_batches(batches, keep), schema)
