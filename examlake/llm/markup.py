"""Parse an HTML page into a tree of hashed elements and extract its main text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# Tag names, grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th tr pre blockquote caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "html body main article section div header footer nav aside address form fieldset legend "
    "figure details summary dialog menu hgroup center hr ul ol dl table thead tbody tfoot".split()
)
_FORMATTING_TAGS = set("a b big code em font i s small span strike strong tt u".split())
_NON_RENDERED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea datalist".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Markers of the boilerplate around an article: tag names, ARIA roles, and class or id keywords.
_BOILERPLATE_TAGS = set("nav aside footer form dialog menu".split())
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search form menu menubar "
    "dialog alert alertdialog".split()
)
_COMMENT_WORDS = "comment|comments|reply|replies|respond|disqus"
_BOILERPLATE_WORDS = (
    "nav|navigation|menu|breadcrumb|breadcrumbs|pagination|toolbar|topbar|masthead|footer|sidebar|"
    "widget|widgets|related|share|sharing|social|ad|ads|advert|adverts|advertisement|banner|promo|"
    "sponsor|sponsored|cookie|cookies|consent|gdpr|notice|popup|modal|newsletter|subscribe|signup"
)
# Keywords that describe an element's position or layout rather than its purpose.
_LAYOUT_WORDS = (
    "js|site|page|main|primary|secondary|global|mobile|top|bottom|left|right|side|sticky|inline|"
    "inner|outer|wrap|wrapper|container|box|block|area|section|panel|bar|slot|unit|list|item|items|"
    "links|buttons|icons|form|body|text|content|thread|reader|user|post|posts|article|articles|"
    "entry|stories|dropdown|overlay|leaderboard|rectangle|placement|message"
)
_MAX_NAME_LENGTH = 48
_NAME_SEPARATORS = re.compile(r"[\d_-]+")


def _compile_name_pattern(
    keywords: str, layout_words: str = _LAYOUT_WORDS
) -> re.Pattern:
    """Compile a pattern for a class or id made up of `keywords` and optional `layout_words`.

    For example, the boilerplate pattern matches `ad-slot` but not `related-work`.
    """
    return re.compile(
        f"(?:{layout_words})*(?:{keywords})(?:{keywords}|{layout_words})*"
    )


_COMMENT_NAME = _compile_name_pattern(_COMMENT_WORDS)
_FURNITURE_NAME = _compile_name_pattern(_BOILERPLATE_WORDS)
_HEADER_NAME = _compile_name_pattern(
    "header", "site|page|main|global|top|inner|wrap|wrapper|container"
)
_CONTENT_NAME = re.compile("(?:article|entry|post|story|main|content)(?:body|content)?")
# Such references can exceed Python's integer conversion limit and are not valid code points.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_UNTERMINATED_MARKUP = re.compile(r"<!--.*|<[A-Za-z/!?][^>]*>?", re.DOTALL)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element, with state inherited from its ancestors and aggregated from its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.kind = "main" if attributes.get("role") == "main" else tag
        self.block: Element = self if tag in _BLOCK_TAGS else parent.block
        self.in_article = self.kind in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.in_link = "href" in attributes or bool(parent and parent.in_link)
        self.hidden = tag in _NON_RENDERED_TAGS or bool(parent and parent.hidden)
        self.furniture = (
            tag in _BOILERPLATE_TAGS or tag == "header" and not self.in_article
        )
        self.named_as_content = False
        if attributes and tag not in ("html", "body"):
            self._read_hints(attributes)
        self.landmarks = {self.kind} & {"h1", "article", "main"}
        self.parts, self.size, self.hash = [tag], 0, 0

    def _read_hints(self, attributes: dict[str, str | None]) -> None:
        if "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        ):
            self.hidden = True
        self.furniture |= attributes.get("role") in _BOILERPLATE_ROLES
        # Ignore classes on inline elements (styling only) and heading ids (generated from the text).
        if self.block is not self:
            return
        element_id = "" if self.tag in _HEADING_TAGS else attributes.get("id") or ""
        names = (
            _NAME_SEPARATORS.sub("", f"{attributes.get('class') or ''} {element_id}")
            .lower()
            .split()
        )

        def has_matching_name(pattern: re.Pattern) -> bool:
            return any(
                pattern.fullmatch(name)
                for name in names
                if len(name) <= _MAX_NAME_LENGTH
            )

        self.named_as_content = has_matching_name(_CONTENT_NAME)
        self.furniture |= has_matching_name(_COMMENT_NAME)
        if not self.named_as_content and self.kind not in ("article", "main"):
            self.furniture |= has_matching_name(_FURNITURE_NAME)
            self.furniture |= not self.in_article and has_matching_name(_HEADER_NAME)

    def close(self) -> None:
        """Hash the subtree's tags and text. The lowest bit flags prose tags and article content."""
        if self.size:
            digest = xxh3_64_intdigest("\0".join(self.parts).encode())
            self.hash = digest >> 2 << 1 | (self.in_article or self.tag in _PROSE_TAGS)
            if self.parent:
                self.parent.parts.append(f"{digest:x}")
                self.parent.size += self.size
                self.parent.landmarks |= self.landmarks


class Page(HTMLParser):
    """A parsed HTML page. Recovers from unclosed and unmatched tags roughly as browsers do."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = self._current = Element("html", {}, None)
        self.elements = [self.root]
        # Visible text blocks in document order, each a list of (element, text) fragments.
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._line_is_empty = True
        self.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
        # Skip unterminated markup, which `close` would otherwise emit as text in quadratic time.
        while unterminated := _UNTERMINATED_MARKUP.match(self.rawdata):
            remaining = self.rawdata[unterminated.end() :]
            self.rawdata = ""
            self.feed(remaining)
        self.close()
        while self._current is not self.root:
            self._close_through(self._current)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS and not (
            self._current.hidden and not self._current.block.hidden
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in tags_to_close
            ):
                self._close_through(self._current.block)
            self._end_block()
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attributes), self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if candidates := self._open.get(tag):
            if (
                tag not in _FORMATTING_TAGS
                or candidates[-1].block is self._current.block
            ):
                self._close_through(candidates[-1])
        if tag in _BLOCK_TAGS and not self._current.hidden:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.hidden:
            self.blocks[-1].append((element, data))
            if text := " ".join(data.split()):
                element.parts.append(text)
                element.size += len(text)
                self._line_is_empty = False

    def _break_line(self) -> None:
        """Treat a single line break as a space and an empty line as a block boundary."""
        if self._line_is_empty:
            self._end_block()
        self.handle_data(" ")
        self._line_is_empty = True

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _close_through(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current.close()
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def subtree_hashes(self) -> set[int]:
        """Return the hashes of all block elements that contain visible text."""
        return {e.hash for e in self.elements[1:] if e.size and e.block is e}

    def _wraps_the_article(self, element: Element) -> bool:
        """Check whether apparent boilerplate, such as a page-wide form, wraps the main content."""
        landmarks = element.landmarks
        is_dominant = "article" in landmarks or 2 * element.size > self.root.size
        return (
            "main" in landmarks
            or "h1" in landmarks
            and is_dominant
            and element.tag != "header"
        )

    def _remaining_sizes(self, template_hashes: Container[int]) -> dict[Element, int]:
        """Return each element's subtree text length after pruning template and boilerplate."""
        sizes = {self.root: 0}
        for element in self.elements[1:]:
            in_template = element.block is element and element.hash in template_hashes
            if element.parent in sizes and not in_template:
                if not element.furniture or self._wraps_the_article(element):
                    sizes[element] = 0
        for block in self.blocks:
            for element, data in block:
                if element in sizes:
                    sizes[element] += len(data.strip())
        for element in reversed(sizes):
            if element.parent:
                sizes[element.parent] += sizes[element]
        return sizes

    def _articles(self, sizes: dict[Element, int]) -> Iterable[Element]:
        """Find the main content from semantic markup, falling back to a headline's container."""
        articles, mains, headlines = (
            [
                element
                for element, size in sizes.items()
                if size and element.kind == kind
            ]
            for kind in ("article", "main", "h1")
        )
        if articles_with_h1 := [
            article for article in articles if "h1" in article.landmarks
        ]:
            return articles_with_h1
        if articles and 4 * sum(map(sizes.get, articles)) >= sizes[self.root]:
            return articles + [
                headline for headline in headlines if headline.in_article
            ]
        if mains or not headlines:
            return mains or [self.root]
        container = headlines[0]
        headline_size = sizes[headlines[0]]
        while 2 * (sizes[container] - headline_size) < sizes[self.root] - headline_size:
            if container.named_as_content and sizes[container] > headline_size:
                break
            container = container.parent
        return [container]

    def main_text(self, template_hashes: Container[int] = ()) -> str:
        """Return the main text, one block per line, excluding subtrees in `template_hashes`."""
        sizes = self._remaining_sizes(template_hashes)
        content_elements = set(self._articles(sizes))
        for element in sizes:
            if element.parent in content_elements:
                content_elements.add(element)
        lines = []
        for block in self.blocks:
            fragments = [
                (element, data)
                for element, data in block
                if element in content_elements
            ]
            # Outside an article or main element, link-only blocks are treated as navigation.
            if any(
                (e.in_article or not e.in_link) and data.strip()
                for e, data in fragments
            ):
                lines.append(" ".join("".join(data for _, data in fragments).split()))
        return "\n".join(lines)
