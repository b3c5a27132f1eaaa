"""Record extraction from stored HTML pages.

Spark's XPath functions need well-formed XML and fail on the unclosed tags and truncated pages
that real fetches produce, so pages are parsed with the standard library's tolerant
``html.parser`` inside ``mapInArrow``: each task parses its own pages, one Arrow batch at a time,
and every page is parsed once for all requested fields. Everything after parsing — fallbacks,
cuts, pairing of lists, rejection rules — is ordinary Spark column expressions. Arrow batches are
capped in bytes (``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MB by default) as well as in
rows, so a run of very long pages never puts more than that into one Python worker at once.

A field is described by a ``Select``: an element condition (tag and/or one attribute token),
an optional ancestor condition, which match to take, and whether to take the element's text or
an attribute. Text is the element's character data with tags removed and entities decoded,
white space (no-break space included) collapsed and trimmed; empty text is null. Script and style
content is never text and never markup.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Start tags that implicitly close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
_SPACE = re.compile(r"[\s ]+")


@dataclass(frozen=True)
class Select:
    """Which elements a field reads.

    ``attr``/``value``: an attribute condition; for ``class`` the value must be one of the
    space-separated names, for other attributes the whole value must match. ``within``: a condition
    an ancestor must meet. ``nth``: the 0-based match to take (``many`` takes all, in document
    order). ``take``: ``"text"`` or the name of an attribute to read.
    ``exact`` keeps an attribute's white space as it is; otherwise runs of it become one space.
    """

    attr: str | None = None
    value: str | None = None
    tag: str | None = None
    within: "Select | None" = None
    nth: int = 0
    take: str = "text"
    many: bool = False
    exact: bool = False

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.attr is None:
            return True
        got = attrs.get(self.attr)
        if got is None:
            return False
        if self.attr == "class":
            return self.value in got.split()
        return got == self.value


def clean_text(text: str | None) -> str | None:
    if text is None:
        return None
    out = _SPACE.sub(" ", text).strip()
    return out or None


class _FieldParser(HTMLParser):
    def __init__(self, selects: list[Select]):
        super().__init__(convert_charrefs=True)
        self.selects = selects
        self.stack: list[tuple[str, dict[str, str]]] = []
        self.seen = [0] * len(selects)
        self.values: list[list[str | None]] = [[] for _ in selects]
        self.open: list[tuple[int, int, int, list[str]]] = []  # (field, place in its values, stack depth, text parts)
        self.raw_depth = 0

    def _done(self, i: int) -> bool:
        s = self.selects[i]
        return not s.many and len(self.values[i]) > 0

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag in CLOSES_P and self.stack and self.stack[-1][0] == "p":
            self._pop_to(len(self.stack) - 1)
        for i, s in enumerate(self.selects):
            if self._done(i) or not s.matches(tag, attrs):
                continue
            if s.within is not None and not any(s.within.matches(t, a) for t, a in self.stack):
                continue
            k = self.seen[i]
            self.seen[i] += 1
            if not s.many and k != s.nth:
                continue
            if s.take == "text":
                if tag in VOID_TAGS:
                    self.values[i].append(None)
                else:
                    # The place is taken now, so values keep the order in which their elements begin.
                    self.open.append((i, len(self.values[i]), len(self.stack), []))
                    self.values[i].append(None)
            else:
                self.values[i].append(attrs.get(s.take) if s.exact else clean_text(attrs.get(s.take)))
        if tag in VOID_TAGS:
            return
        self.stack.append((tag, attrs))
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self._pop_to(len(self.stack) - 1)

    def _pop_to(self, depth: int):
        while len(self.stack) > depth:
            tag, _ = self.stack.pop()
            if tag in RAW_TEXT_TAGS:
                self.raw_depth -= 1
            still = []
            for i, place, d, parts in self.open:
                if d >= len(self.stack):
                    self.values[i][place] = clean_text("".join(parts))
                else:
                    still.append((i, place, d, parts))
            self.open = still

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data):
        if self.raw_depth:
            return
        for *_, parts in self.open:
            parts.append(data)

    def finish(self):
        try:
            self.close()
        except Exception:
            pass
        self._pop_to(0)
        return self.values


def parse_fields(html: str | None, selects: list[Select]) -> list[list[str | None]]:
    """Values of each select for one page; a page that fails to parse gives what was read so far."""
    parser = _FieldParser(selects)
    if html:
        try:
            parser.feed(html)
        except Exception:
            pass
    return parser.finish()


def extract(pages: DataFrame, fields: dict[str, Select], keep: list[str]) -> DataFrame:
    """One output row per page: the ``keep`` columns plus one column per field.

    Single-valued fields are strings (null when absent); ``many`` fields are arrays of strings
    (empty when absent).
    """
    names = list(fields)
    selects = [fields[n] for n in names]
    in_schema = pages.select(*keep, "html").schema
    out_fields = [f for f in in_schema.fields if f.name in keep]
    out_fields += [StructField(n, ArrayType(StringType()) if fields[n].many else StringType()) for n in names]
    out_schema = StructType(out_fields)
    arrow_types = [pa.list_(pa.string()) if s.many else pa.string() for s in selects]

    def run(batches):
        for batch in batches:
            htmls = batch.column("html").to_pylist()
            parsed = [parse_fields(h, selects) for h in htmls]
            cols = [batch.column(k) for k in keep]
            for j, s in enumerate(selects):
                if s.many:
                    cols.append(pa.array([p[j] for p in parsed], type=arrow_types[j]))
                else:
                    cols.append(pa.array([(p[j][0] if p[j] else None) for p in parsed], type=arrow_types[j]))
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, *names])

    # The parser travels with the task by value, so workers need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.select(*keep, "html").mapInArrow(run, out_schema)
