"""A lenient HTML parser that builds a tree of containers and their text blocks."""

import re
from dataclasses import dataclass, field
from html import unescape

# Layout elements, which become the nodes of the outline.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
# Other elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary th "
    "tr".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored "
    "subscribe".split()
)
# Elements that never contain readable page content.
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/<>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
            | [!?][^>]*+>?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTES_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LETTERS_RE = re.compile("[a-z]+")


@dataclass
class Node:
    """A container element, with a ``label`` (tag, class, id and role) and its ``parent`` index."""

    label: str
    parent: int
    is_furniture: bool = False
    is_main: bool = False
    in_main: bool = False


@dataclass
class Outline:
    """Containers in document order, root first, and text blocks with their container indices."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def branches(self, roots: set[int]) -> set[int]:
        """Return the indices of the given containers and all their descendants."""
        subtree_nodes = set(roots)
        for idx, node in enumerate(self.nodes):
            if node.parent in subtree_nodes:
                subtree_nodes.add(idx)
        return subtree_nodes

    def furniture(self) -> set[int]:
        """Return the indices of boilerplate containers, excluding wrappers of the main content.

        A wrapper is either a form that contains all the text, or a container with most of the text
        and every main content element.
        """
        lengths = [0] * len(self.nodes)
        main_counts = [int(node.is_main) for node in self.nodes]
        for idx, text in self.blocks:
            lengths[idx] += len(text)
        for idx in range(len(self.nodes) - 1, 0, -1):
            lengths[self.nodes[idx].parent] += lengths[idx]
            main_counts[self.nodes[idx].parent] += main_counts[idx]
        return {
            idx
            for idx, node in enumerate(self.nodes)
            if node.is_furniture
            and not (node.label.startswith("form") and lengths[idx] == lengths[0])
            and not (
                main_counts[idx] == main_counts[0] > 0 and 2 * lengths[idx] > lengths[0]
            )
        }


def parse_outline(html: str) -> Outline:
    """Parse possibly malformed HTML into an outline.

    Unclosed elements end with their parent, and unmatched end tags close nothing.
    """
    outline, fragments = Outline(), []
    open_nodes = [0]
    open_tags = [""]
    depths = dict.fromkeys(CONTAINER_TAGS, 0)

    def flush_block() -> None:
        if text := " ".join("".join(fragments).split()):
            outline.blocks.append((open_nodes[-1], text))
        fragments.clear()

    position = 0
    for markup in _MARKUP_RE.finditer(html):
        if position < markup.start():
            fragments.append(_unescape_html(html[position : markup.start()]))
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "br":
            fragments.append(" ")
        elif fragments and (tag in BLOCK_TAGS or tag in CONTAINER_TAGS):
            flush_block()
        if tag in CONTAINER_TAGS and not closing_slash:
            outline.nodes.append(_build_node(tag, attributes, open_nodes[-1], outline))
            open_nodes.append(len(outline.nodes) - 1)
            open_tags.append(tag)
            depths[tag] += 1
        elif depth := depths.get(tag):
            while depths[tag] == depth:
                open_nodes.pop()
                depths[open_tags.pop()] -= 1
    fragments.append(_unescape_html(html[position:]))
    flush_block()
    return outline


def _build_node(tag: str, attributes: str, parent: int, outline: Outline) -> Node:
    """Build a node. Labels keep only letters, so ``post-17`` and ``post-18`` share a label."""
    words = _LETTERS_RE.findall(
        " ".join(_LABEL_ATTRIBUTES_RE.findall(attributes)).lower()
    )
    in_main = outline.nodes[parent].in_main
    markers = BOILERPLATE_KEYWORDS.intersection(words) | BOILERPLATE_TAGS.intersection(
        [tag]
    )
    # A header inside an article contains its headline, so it is not boilerplate.
    is_boilerplate = bool(markers - {"header"} if in_main else markers)
    is_main = not is_boilerplate and tag in ("article", "main")
    return Node(
        " ".join([tag, *words]), parent, is_boilerplate, is_main, in_main or is_main
    )


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, replacing overlong numeric references first.

    Python refuses to parse integers with thousands of digits, and none is a valid code point.
    """
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
