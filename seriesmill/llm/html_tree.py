"""Parse HTML into a tree as browsers do, inferring omitted tags and tolerating malformed markup."""

import re
from collections import defaultdict
from html import unescape
from itertools import chain

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split(),
)
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
CELL_TAGS = frozenset("td th".split())

_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TAG_GROUPS = {
    "#heading": HEADING_TAGS,
    "#definition": {"dd", "dt"},
    "#row group": ROW_GROUP_TAGS,
    "#table scope": CELL_TAGS | {"caption", "template"},
    "#foreign": {"math", "svg"},
    "#scope": _SCOPE_TAGS,
    "#list scope": _SCOPE_TAGS | LIST_TAGS,
    "#item scope": _SCOPE_TAGS | (BLOCK_TAGS - {"address", "div", "p"}),
    "#block": _SCOPE_TAGS | BLOCK_TAGS,
}
_LOOKUP_KEYS_BY_TAG = {
    tag: [tag, *(name for name, tags in _TAG_GROUPS.items() if tag in tags)]
    for tag in chain(*_TAG_GROUPS.values())
}

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its tag, attributes and children (elements and text nodes)."""

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        self.children: list[Element | str] = []
        self.is_ended = False


def parse(html: str) -> Element:
    """Parse a page and return its root element. No ``head`` element is created, since head content is not visible."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_char_refs(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["rest"])
        if tag in RAW_TEXT_TAGS and builder.current.tag == tag:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            builder.text(
                _decode_char_refs(html[pos:end]) if tag == "textarea" else html[pos:end]
            )
            pos = end
    builder.text(_decode_char_refs(html[pos:]))
    return builder.root


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already outside the Unicode range, because
    Python rejects integer strings with thousands of digits.
    """
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements, indexing their depths by tag and tag group to avoid stack scans."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._depths = defaultdict(lambda: [0])

    @property
    def current(self) -> Element:
        return self._open[-1]

    def text(self, text: str) -> None:
        if (
            self.current.tag in ("pre", "listing", "textarea")
            and not self.current.children
        ):
            text = text.removeprefix("\n")
        if text and not (self.current.tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            self._add(text)

    def start(self, tag: str, attributes: str = "") -> None:
        element = Element(tag, attributes)
        if tag not in _TABLE_PART_TAGS:
            self._imply_end_tags(tag)
            self._add(element)
        elif self._depth("table") > self._depth("template"):
            self._imply_table_tags(tag)
            self.current.children.append(element)
        else:
            return
        for key in _LOOKUP_KEYS_BY_TAG.get(tag, (tag,)):
            self._depths[key].append(len(self._open))
        self._open.append(element)
        if tag in VOID_TAGS or (attributes.endswith("/") and self._depth("#foreign")):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in _TABLE_PART_TAGS:
            self._close(tag, within="table")
        elif tag in ("table", "template"):
            self._close(tag, within="template")
        elif tag == "li":
            self._close(tag, within="#list scope")
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            if (
                not self._close(
                    "#heading" if tag in HEADING_TAGS else tag, within="#scope"
                )
                and tag == "p"
            ):
                self._add(Element("p"))
        elif not self._close(tag, within="#block") and self._depth(tag) > self._depth(
            "#scope"
        ):
            # If an inline element's end tag is inside a nested block, defer closing it until that block ends.
            self._open[self._depth(tag)].is_ended = True

    def _imply_end_tags(self, tag: str) -> None:
        if tag == "li":
            self._close("li", within="#item scope")
        elif tag in ("dd", "dt"):
            self._close("#definition", within="#item scope")
        elif tag in ("a", "button", "option"):
            self._close(tag, within="#block")
        elif tag in ("rp", "rt") and self.current.tag in ("rp", "rt"):
            self._close_from(len(self._open) - 1)
        elif tag == "table":
            self._close(tag, within="#table scope")
        if tag in BLOCK_TAGS:
            self._close("p", within="#scope")
        if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)

    def _imply_table_tags(self, tag: str) -> None:
        """Make this table tag's required parent the current element, opening the parent if it was omitted."""
        parent_key, implied_tag = (
            ("tr", "tr")
            if tag in CELL_TAGS
            else ("#row group", "tbody") if tag == "tr" else ("table", "")
        )
        if self._depth(parent_key) < self._depth("table"):
            self.start(implied_tag)
        self._close_from(self._depth(parent_key) + 1)

    def _add(self, node: Element | str) -> None:
        """Append a node to the current element. Content between cells moves before the table (foster parenting)."""
        if self.current.tag in _TABLE_STRUCTURE_TAGS:
            self._open[self._depth("table") - 1].children.insert(-1, node)
        else:
            self.current.children.append(node)

    def _close(self, key: str, within: str) -> bool:
        """Close the innermost open element matching ``key``, unless it contains an open ``within`` element."""
        if in_scope := self._depth(key) >= max(self._depth(within), 1):
            self._close_from(self._depth(key))
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self.current.is_ended:
            tag = self._open.pop().tag
            for key in _LOOKUP_KEYS_BY_TAG.get(tag, (tag,)):
                self._depths[key].pop()

    def _depth(self, key: str) -> int:
        return self._depths[key][-1]
