"""Parse an HTML page into scored containers and extract their text by path.

*Boilerplate* (``is_furniture``) surrounds an article and is always excluded from its text. An
element is *suspected boilerplate* (``is_doubtful``) if the only evidence is a keyword in its name
or a high link density. A suspect element is not selected as the article, but is retained inside
the article unless the caller filters it out.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# Elements that may contain an article.
_CONTAINER_TAGS = {"article", "center", "div", "form", "main", "section", "td"}
# Elements that end a line of text and close an open paragraph.
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks whose class or id usually describes their own topic or their role in a table.
_SELF_NAMED_TAGS = _HEADING_TAGS | set("caption pre tbody td tfoot th thead tr".split())
# Elements without content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose tags are optional.
_IMPLIED_TAGS = {"html", "head", "body"}
# Elements whose content is never rendered as text.
_INVISIBLE_TAGS = set(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Elements that surround an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Keywords in a class, id or role that indicate ads, definite boilerplate and likely boilerplate.
_ADVERT_WORDS = set("ad ads adsbygoogle advert adverts advertisement sponsored".split())
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """alertdialog breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus
    gdpr newsletter pager pagination popup promo replies signup""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | set(
    """advertising alert aside banner complementary copyright dialog discussion foot footer header
    masthead menu menubar modal nav navbar navigation notice recommended related reply share sharing
    sidebar social sponsor subscribe toolbar topbar widget""".split()
)
# Keywords for wrappers that may contain the whole page, and for layout elements in general.
_WRAPPER_WORDS = set("container content layout main page wrap wrapper".split())
_LAYOUT_WORDS = _WRAPPER_WORDS | set(
    """area articles bar block bottom box button buttons global icons inner item left links list
    media outer panel posts primary right secondary section site slot stories tools top""".split()
)
# Keywords in headings that introduce links to other pages on the site.
_TEASER_WORDS = _BOILERPLATE_WORDS | {"also", "latest", "more", "popular"}
# Keywords that indicate article content.
_CONTENT_WORDS = set(
    "article body chapter content entry main part post story text".split()
)
# For each element with an optional end tag: (open tags it closes, tags that bound the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, {"table"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Matches a tag, comment or declaration. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Numbers this long are not valid code points, and Python refuses to convert thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
# Invisible raw-text elements, in which only the matching end tag is parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}

# Class names that describe a page's state or topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(category|has|is|no|tag)[-_]|(.*[-_])?with[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ABSOLUTE_LINK_PATTERN = re.compile(r"\s*(\w+:)?//")
_NUMBERED_PART_PATTERN = re.compile(r"\d[^\W_]*")

_PARENT_SCORE_RATIO = 0.5
_ARTICLE_BONUS = 3.0
_HEADLINE_BONUS = 1.5
_CONTENT_BONUS = 1.2
# A wrapper needs this many times more text to outrank a headline and prose outside boilerplate.
_MAIN_ARTICLE_BONUS = 10
_MENU_LINK_DENSITY = 0.7
_MENU_LABEL_CHARS = 16


@dataclass(eq=False)
class _Container:
    """A candidate article container. ``kind`` combines its tag and classes."""

    parent: "_Container | None"
    tag: str = ""
    kind: str = ""
    step: str = ""
    bonus: float = 1.0
    has_headline: bool = False
    own_chars: int = 0
    weight: float = 0.0
    children: dict[str, "_Container"] = field(default_factory=dict)
    namesakes: Counter = field(default_factory=Counter)

    @property
    def score(self) -> float:
        return self.weight * self.bonus * (_HEADLINE_BONUS if self.has_headline else 1)

    def is_only_a_part(self) -> bool:
        """Return whether the parent adds only a headline, a lead or siblings of the same kind."""
        nonempty_kinds = [
            child.kind for child in self.parent.children.values() if child.weight
        ]
        if len(nonempty_kinds) > 1:
            return set(nonempty_kinds) == {self.kind} and self.kind != self.tag
        return self.parent.own_chars > 0 and self.parent.parent is not None


@dataclass(eq=False)
class _Element:
    parent: "_Element | None"
    tag: str
    container: _Container
    in_link: bool = False
    is_hidden: bool = False
    in_article: bool = False
    in_subheading: bool = False
    is_introduced: bool = False
    is_furniture: bool = False
    is_doubtful: bool = False
    may_wrap: bool = False
    holds_article: bool = False
    holds_headline: bool = False
    holds_prose: bool = False
    chars: int = 0
    plain_chars: int = 0
    link_chars: int = 0
    links: int = 0
    absolute_links: int = 0

    @property
    def is_aside(self) -> bool:
        """Whether this element's text is excluded from container scoring."""
        return self.is_furniture or (self.is_doubtful and not self.in_article)

    def is_list_of_links(self) -> bool:
        is_listing = (
            self.tag in _BLOCK_TAGS
            and self.tag not in ("article", "p")
            and self.links > 1
        )
        is_link_dense = self.link_chars >= _MENU_LINK_DENSITY * self.chars
        return is_listing and is_link_dense and not self.holds_prose

    def leads_through_the_site(self) -> bool:
        """Return whether the links look like site navigation rather than references."""
        is_menu_like = (
            self.links > 2 or self.link_chars < _MENU_LABEL_CHARS * self.links
        )
        return is_menu_like and not self.absolute_links and not self.is_introduced


class Page:
    """An HTML page, parsed leniently and without recursion.

    Containers are addressed by paths such as ``main:0 div.post-:1``. Each segment consists of a
    tag, its classes or id with numbers removed, and its index among siblings with the same name.
    """

    def __init__(self, html: str):
        self._containers = [_Container(None)]
        self._elements = [_Element(None, "", self._containers[0])]
        self._open = [self._elements[0]]
        self._depths: dict[str, list[int]] = {}
        # Text runs as (element, text) pairs; None marks a block boundary.
        self._runs: list[tuple[_Element, str] | None] = []
        # Whether the previous text introduces a list, i.e. was a subheading or ended in a colon.
        self._introduces = False
        self._read(html)
        self._mark_furniture()
        self._unwrap_story()
        self._weigh_containers()

    def best_path(self) -> str | None:
        """Return the likeliest article path based on this page alone, or None if it has no text."""
        best = max(self._containers, key=lambda container: container.score)
        if not best.score:
            return None
        while best.parent and best.tag != "article" and best.is_only_a_part():
            best = best.parent
        ancestors = []
        while best.parent:
            ancestors.append(best)
            best = best.parent
        article_index = next(
            (i for i, node in enumerate(ancestors) if node.tag == "article"), 0
        )
        return " ".join(
            container.step for container in reversed(ancestors[article_index:])
        )

    def score_at(self, path: str) -> float | None:
        """Return the content score of the container at ``path``, or None if it does not exist."""
        container = self._find(path)
        return container and container.score

    def doubts_at(self, path: str) -> set[str]:
        """Return the text of each suspected boilerplate element in the container at ``path``."""
        return set(self._doubts(self._content_of(self._find(path))).values())

    def text_at(
        self, path: str, is_furniture: Callable[[str], bool] | None = None
    ) -> str:
        """Return the text of the container at ``path``, one block per line.

        Suspected boilerplate is dropped if ``is_furniture`` returns True for its text.
        """
        content, blocks = self._content_of(self._find(path)), [[]]
        if is_furniture:
            dropped = {
                suspect
                for suspect, text in self._doubts(content).items()
                if is_furniture(text)
            }
            content = {
                element
                for element, suspect in content.items()
                if suspect not in dropped
            }
        for run in self._runs:
            if run is None and blocks[-1]:
                blocks.append([])
            elif run and run[0] in content:
                blocks[-1].append(run[1])
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _find(self, path: str) -> _Container | None:
        container = self._containers[0]
        for segment in path.split():
            container = container and container.children.get(segment)
        return container

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos, (is_end_tag, name, attributes) = markup.end(), markup.groups("")
            tag = name.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag:
                self._start(tag, attributes)
                if tag in _INVISIBLE_TAGS and attributes.endswith("/"):
                    self._end(tag)
        self._text(html[pos:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_innermost(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _BLOCK_TAGS and self._depths.get("p"):
            self._end_innermost({"p"}, _INVISIBLE_TAGS)
        parent = self._open[-1]
        if (tag in _BLOCK_TAGS or tag == "br") and not parent.is_hidden:
            self._runs.append(None)
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        is_hidden = parent.is_hidden or tag in _INVISIBLE_TAGS
        element = _Element(parent, tag, parent.container, parent.in_link, is_hidden)
        element.in_article = parent.in_article or tag == "article"
        element.in_subheading = parent.in_subheading or (
            tag in _HEADING_TAGS and tag != "h1"
        )
        element.is_introduced, element.may_wrap = self._introduces, tag == "form"
        element.is_furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and parent.in_article
        )
        classes, words = (
            _parse_attributes(element, attributes) if attributes else ([], set())
        )
        if tag in _CONTAINER_TAGS:
            element.container = self._add_container(
                parent.container, tag, classes, words
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self._elements.append(element)

    def _end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self._end_from(depths[-1])
        if tag in _BLOCK_TAGS and not self._open[-1].is_hidden:
            self._runs.append(None)

    def _text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", raw_text))
            self._runs.append((element, text))
            if text := text.strip():
                element.chars += len(text)
                element.plain_chars += 0 if element.in_link else len(text)
                is_list_intro = element.in_subheading or text.endswith(":")
                self._introduces = (
                    is_list_intro and not _split_name_words(text) & _TEASER_WORDS
                )

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _end_innermost(self, tags: set[str], scope_tags: set[str]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _add_container(
        self, parent: _Container, tag: str, classes: list[str], words: set[str]
    ) -> _Container:
        name = ".".join(
            [tag, *sorted({_NUMBERED_PART_PATTERN.sub("", name) for name in classes})]
        )
        is_content = tag == "main" or words & _CONTENT_WORDS
        bonus = (
            _ARTICLE_BONUS
            if tag == "article"
            else _CONTENT_BONUS if is_content else 1.0
        )
        kind = name if is_content else ".".join([tag, *classes])
        segment = f"{name}:{parent.namesakes[name]}"
        parent.namesakes[name] += 1
        parent.children[segment] = _Container(parent, tag, kind, segment, bonus)
        self._containers.append(parent.children[segment])
        return parent.children[segment]

    def _mark_furniture(self) -> None:
        """Flag link lists as suspected or definite boilerplate, and unflag article wrappers."""
        for element in reversed(self._elements[1:]):
            tag, parent = element.tag, element.parent
            if element.in_link:
                element.link_chars, element.links = element.chars, int(tag == "a")
            elif tag == "p":
                element.holds_prose = (
                    element.link_chars < _MENU_LINK_DENSITY * element.chars
                )
            element.holds_headline |= tag == "h1"
            element.holds_article |= tag == "main" or (
                tag == "article" and element.holds_headline
            )
            if element.holds_article:
                element.is_furniture = element.is_doubtful = False
            elif element.is_list_of_links():
                element.is_furniture |= (
                    element.is_doubtful or element.leads_through_the_site()
                )
                element.is_doubtful = True
                parent.is_introduced |= element.is_introduced
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.absolute_links += element.absolute_links
            parent.holds_article |= element.holds_article
            if not element.is_aside:
                parent.plain_chars += element.plain_chars
                parent.holds_headline |= element.holds_headline
                parent.holds_prose |= element.holds_prose

    def _unwrap_story(self) -> None:
        """Unflag a form or layout wrapper that contains more prose than the rest of the page."""
        root = self._elements[0]
        if root.holds_article:
            return
        reachable = {root}
        for element in self._elements:
            if element.parent in reachable and (
                element.may_wrap or not element.is_aside
            ):
                reachable.add(element)
        wrappers = (
            e for e in self._elements if e.is_aside and e.holds_prose and e in reachable
        )
        wrapper = max(wrappers, key=lambda element: element.plain_chars, default=root)
        has_main_article = (
            root.holds_headline and root.holds_prose and not wrapper.holds_headline
        )
        if wrapper.plain_chars > root.plain_chars * (
            _MAIN_ARTICLE_BONUS if has_main_article else 1
        ):
            while wrapper:
                wrapper.is_furniture = wrapper.is_doubtful = False
                wrapper = wrapper.parent

    def _weigh_containers(self) -> None:
        """Weight each container by its own text length plus half the weight of its children.

        Links and boilerplate are excluded. An outer container only scores highest if the text is
        spread across several inner ones.
        """
        included = {None}
        for element in self._elements:
            if element.parent in included and not element.is_aside:
                included.add(element)
        for element, text in filter(None, self._runs):
            if element in included and not element.in_link:
                element.container.own_chars += len(text.strip())
                element.container.has_headline |= element.tag == "h1"
        for container in reversed(self._containers):
            container.weight += container.own_chars
            if container.parent:
                container.parent.weight += _PARENT_SCORE_RATIO * container.weight

    def _content_of(
        self, container: _Container | None
    ) -> dict[_Element, _Element | None]:
        """Map each non-boilerplate element in a container to its outermost enclosing suspect.

        For the root container, suspect blocks are excluded, as nothing indicates they are content.
        """
        content = {}
        is_root = container is self._containers[0]
        for element in self._elements:
            if not content and element.container is container:
                content[element] = None
            elif element.parent in content and not element.is_furniture:
                is_layout_block = (
                    element.tag in _BLOCK_TAGS and element.tag not in _SELF_NAMED_TAGS
                )
                if not (is_root and is_layout_block and element.is_aside):
                    suspect = element if element.is_doubtful else None
                    content[element] = content[element.parent] or suspect
        return content

    def _doubts(self, content: dict[_Element, _Element | None]) -> dict[_Element, str]:
        words_by_suspect = defaultdict(list)
        for element, text in filter(None, self._runs):
            if suspect := content.get(element):
                words_by_suspect[suspect] += text.split()
        return {suspect: " ".join(words) for suspect, words in words_by_suspect.items()}


def _split_name_words(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(text)}


def _parse_attributes(element: _Element, source: str) -> tuple[list[str], set[str]]:
    """Set an element's flags from its attributes; return its classes (or id) and name keywords."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    if element.tag == "a" and "href" in attributes:
        element.in_link = True
        element.absolute_links = int(
            bool(_ABSOLUTE_LINK_PATTERN.match(attributes["href"]))
        )
    style = attributes.get("style")
    if "hidden" in attributes or (style and _HIDDEN_STYLE_PATTERN.search(style)):
        element.is_hidden = True
    classes, ids, roles = (
        (attributes.get(key) or "").split() for key in ("class", "id", "role")
    )
    classes = [name for name in classes if not _MODIFIER_CLASS_PATTERN.match(name)]
    words = _split_name_words(" ".join(classes + ids + roles))
    if words & _BOILERPLATE_WORDS:
        _classify_boilerplate(
            element,
            list(map(_split_name_words, classes + roles)),
            list(map(_split_name_words, ids)),
        )
    element.holds_article = (
        "main" in roles or attributes.get("itemprop") == "articleBody"
    )
    return classes or [f"#{name}" for name in ids], words


def _classify_boilerplate(
    element: _Element, class_words: list[set[str]], id_words: list[set[str]]
) -> None:
    """Classify an element as definite or suspected boilerplate by its class, role and id keywords.

    A name is conclusive if it contains only boilerplate and layout keywords. One strong keyword is
    enough in a class, but not in an id, which may just repeat a heading.
    """
    names = [name for name in class_words + id_words if name & _BOILERPLATE_WORDS]
    words = set().union(*class_words, *id_words)
    strong_words = set().union(
        *(n for n in names if not n - _BOILERPLATE_WORDS - _LAYOUT_WORDS)
    )
    if element.in_article:
        strong_words -= {"header"} if class_words else {"header", "discussion"}
    strong_words |= set().union(*class_words) & _STRONG_BOILERPLATE_WORDS
    is_layout_block = element.tag in _BLOCK_TAGS and element.tag not in _SELF_NAMED_TAGS
    element.is_furniture |= bool(
        strong_words & (_BOILERPLATE_WORDS if is_layout_block else _ADVERT_WORDS)
    )
    element.is_doubtful = True
    if (
        element.tag not in _BOILERPLATE_TAGS
        and not strong_words & _STRONG_BOILERPLATE_WORDS
    ):
        element.may_wrap = not element.is_furniture or bool(words & _WRAPPER_WORDS)
