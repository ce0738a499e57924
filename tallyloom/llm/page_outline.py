"""Parse a web page into text blocks under normalised container paths, dropping elements marked up as boilerplate."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = set("body head html".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_CONTAINER_TAGS = set("article div main section td".split())
_IMPLIED_END_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _IMPLIED_END_TAGS
    | set(
        """address aside blockquote caption center details dialog dl fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 header hr menu nav ol p pre summary table ul""".split()
    )
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar", "tag-social" or "comments-open" describe an element's context, not its role.
_INCIDENTAL_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*|(?:ads?|comments)[-_](?:closed|enabled|free|open)(?!\S))"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{2})")
# A short word alone in a container, such as "Sponsored", is a label. ASCII only, as some scripts don't use spaces.
_LABEL = re.compile(r"[!-~]{1,15}")


class _Element(NamedTuple):
    tag: str
    block_tag: str
    container: int
    is_boilerplate: bool
    in_article: bool
    in_link: bool


class _ExcludedBlock(NamedTuple):
    """A block excluded by a path. Truncating the path to ``depth`` segments would include it."""

    number: int
    depth: int
    digest: int
    is_boilerplate: bool
    in_later_container: bool


class PageOutline:
    """A page's text blocks by path of ``tag.class`` segments. Class digits are dropped so similar siblings share one.

    Malformed HTML is tolerated: unclosed elements end with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self._containers: dict[tuple[int, str], int] = {(0, ""): 0}
        self._blocks: list[tuple[int, str, int]] = []
        self._headlines: set[int] = set()
        self._link_heavy: set[int] = set()
        self._open = [_Element("", "", 0, False, False, False)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0
        for is_end_tag, tag, attributes, text_before in _tokens(html):
            if text_before and not self._open[-1].is_boilerplate:
                self._pieces.append(text := unescape(text_before))
                self._linked += (
                    len("".join(text.split())) if self._open[-1].in_link else 0
                )
            if tag in _BLOCK_TAGS and not self._open[-1].is_boilerplate:
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()

    def narrowest_path(self) -> str | None:
        """Return the path of the deepest container with at least two thirds of the page's content score.

        The search stops at an article element, and only descends below a main element to reach an article.
        """
        edges, scores = list(self._containers), Counter()
        for container, _, score in self._blocks:
            scores[container] += score
        for container in range(len(edges) - 1, 0, -1):
            scores[edges[container][0]] += scores[container]
        if not scores[0]:
            return None
        segments = []
        for container, (_, segment) in enumerate(edges[1:], start=1):
            if 3 * scores[container] >= 2 * scores[0]:
                segments.append(segment)
                if _tag(segment) == "article":
                    return " ".join(segments)
        return " ".join(segments[: _semantic_tag_depth(segments) or None])

    def best_path(self, template_digests: Container[int] = ()) -> str | None:
        """Return ``narrowest_path``, widened until it excludes only boilerplate and the host's template blocks."""
        path = self.narrowest_path()
        return path and _enclosing_path(path, self._outside(path), template_digests)

    def widened(self, path: str, template_digests: Container[int] = ()) -> str:
        """Widen a host-level ``path`` to include this page's content, ignoring later containers such as replies."""
        return _enclosing_path(
            path,
            [block for block in self._outside(path) if not block.in_later_container],
            template_digests,
        )

    def blocks_outside(self, path: str) -> dict[int, int]:
        """Map the digest of each non-boilerplate block excluded by ``path`` to the depth that would include it."""
        blocks = sorted(self._outside(path), key=lambda block: -block.depth)
        return {
            block.digest: block.depth for block in blocks if not block.is_boilerplate
        }

    def text_under(self, path: str, template_digests: Container[int] = ()) -> str:
        """Return the text blocks under ``path`` in document order, separated by blank lines.

        If they contain no headline, an immediately preceding one is included. When ``path`` is an ancestor of the
        narrowest path, link-heavy blocks and the host's template blocks outside the narrowest path are dropped.
        """
        root = 0
        for segment in path.split():
            root = self._containers.get((root, segment), -1)
        subtree = {root}
        for (parent, _), container in self._containers.items():
            if parent in subtree:
                subtree.add(container)
        selected = [
            index
            for index, (container, _, _) in enumerate(self._blocks)
            if container in subtree
        ]
        if (
            selected
            and selected[0] - 1 in self._headlines
            and self._headlines.isdisjoint(selected)
        ):
            selected.insert(0, selected[0] - 1)
        narrowest = self.narrowest_path() or ""
        outer_blocks = (
            self._outside(narrowest)
            if not path or narrowest.startswith(f"{path} ")
            else []
        )
        skipped = {
            block.number
            for block in outer_blocks
            if block.number in self._link_heavy or block.digest in template_digests
        }
        return "\n\n".join(
            self._blocks[index][1] for index in selected if index not in skipped
        )

    def _outside(self, path: str) -> list[_ExcludedBlock]:
        """Return the blocks excluded by ``path``, ignoring any outside its first main or article element."""
        segments = path.split()
        min_depth = _semantic_tag_depth(segments)
        path_containers = [0]
        for segment in segments:
            path_containers.append(
                self._containers.get((path_containers[-1], segment), -1)
            )
        if min_depth == len(segments) or path_containers[-1] < 0:
            return []
        depths = {container: depth for depth, container in enumerate(path_containers)}
        for (parent, _), container in self._containers.items():
            depths.setdefault(container, depths[parent])
        block_containers = [container for container, _, _ in self._blocks]
        first_included = next(
            (
                index
                for index, container in enumerate(block_containers)
                if depths[container] == len(segments)
            ),
            0,
        )
        block_counts = Counter(block_containers)
        excluded = []
        for index, (container, text, _) in enumerate(self._blocks):
            if min_depth <= (depth := depths[container]) < len(segments):
                is_off_path = container != path_containers[depth]
                if index in self._headlines:
                    # If the content starts with its own headline, treat any other headline as the site name.
                    is_boilerplate = not min_depth and first_included in self._headlines
                else:
                    is_label = (
                        is_off_path
                        and block_counts[container] == 1
                        and bool(_LABEL.fullmatch(text))
                    )
                    is_boilerplate = is_label or index in self._link_heavy
                excluded.append(
                    _ExcludedBlock(
                        index,
                        depth,
                        digest(text),
                        is_boilerplate,
                        is_off_path and index > first_included,
                    )
                )
        return excluded

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self._close("p")
        if tag in _IMPLIED_END_TAGS and self._open[-1].block_tag == tag:
            self._close(tag)
        if tag == "br":
            self._pieces.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        classes, keywords, is_hidden = (
            _read_attributes(attributes) if attributes else ([], set(), False)
        )
        is_page_header = (
            tag == "header" or "header" in keywords
        ) and not parent.in_article
        has_boilerplate_hint = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        # Some sites wrap everything in a form or a "sidebar-layout", so main doesn't inherit the boilerplate flag.
        is_boilerplate = (
            is_hidden
            or tag != "main"
            and (parent.is_boilerplate or has_boilerplate_hint)
        )
        container = parent.container
        if tag in _CONTAINER_TAGS and not is_boilerplate:
            container = self._containers.setdefault(
                (container, ".".join([tag, *classes])), len(self._containers)
            )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        in_article = parent.in_article or tag in ("article", "main")
        in_link = parent.in_link or tag == "a"
        self._open.append(
            _Element(tag, block_tag, container, is_boilerplate, in_article, in_link)
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        """Flush the current block and score it by its non-link characters, doubled inside an article.

        Link-only blocks outside an article are dropped as navigation.
        """
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        element = self._open[-1]
        text = " ".join(words)
        non_link_chars = len(text) - len(words) + 1 - self._linked
        if words and (non_link_chars or element.in_article):
            if element.block_tag == "h1":
                self._headlines.add(len(self._blocks))
            elif self._linked > non_link_chars:
                self._link_heavy.add(len(self._blocks))
            self._blocks.append(
                (
                    element.container,
                    text,
                    max(non_link_chars, 1) * (2 if element.in_article else 1),
                )
            )
        self._pieces, self._linked = [], 0


def digest(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _tag(segment: str) -> str:
    return segment.partition(".")[0]


def _semantic_tag_depth(segments: list[str]) -> int:
    """Return the 1-based depth of the first main or article element, or 0 if there is none."""
    return next(
        (
            depth
            for depth, segment in enumerate(segments, start=1)
            if _tag(segment) in ("article", "main")
        ),
        0,
    )


def _enclosing_path(
    path: str, blocks: list[_ExcludedBlock], template_digests: Container[int]
) -> str:
    """Return the longest prefix of ``path`` that includes all non-boilerplate, non-template ``blocks``."""
    depths = [
        block.depth
        for block in blocks
        if not block.is_boilerplate and block.digest not in template_digests
    ]
    return " ".join(path.split()[: min(depths, default=None)])


def _tokens(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Tokenise HTML into tuples of (end tag flag, tag name if any, attributes, preceding text)."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_TAGS and not is_end_tag:
            end_match = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE).search(
                html, position
            )
            tag, position = "", end_match.end()
        yield is_end_tag, tag, match[3], text
    yield False, "", "", html[position:]


def _read_attributes(raw_attributes: str) -> tuple[list[str], set[str], bool]:
    """Return an element's normalised classes, its class/id/role keywords, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    if attrs.keys().isdisjoint(("class", "hidden", "id", "role", "style")):
        return [], set(), False
    classes = _INCIDENTAL_CLASS.sub("", _to_kebab_case(attrs.get("class", "")))
    names = f"{classes} {_to_kebab_case(attrs.get('id', ''))} {attrs.get('role', '').lower()}"
    keywords = set(re.findall("[a-z]+", f"{names} {names.replace('-', '')}"))
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", "").lower())
    )
    return sorted(set(re.sub(r"\d+", "", classes).split())), keywords, is_hidden


def _to_kebab_case(names: str) -> str:
    return _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
