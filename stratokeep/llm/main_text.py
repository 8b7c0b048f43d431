"""Extract a page's article text from its matched wrapper.

The wrapper records where text varies across a site's pages and how much of it is link text. The
article runs from its title to the end of the element whose slots contain the most variable prose.
Within that range, containers of static text, links, short notes or trailing records are boilerplate.

Tags and names that suggest menus, ads and the like provide additional signals, which matter most
for sites with few pages. They never penalize an element that contains the page's headline and most
of its text, or its only article.
"""

import math
from dataclasses import dataclass, field
from typing import Self

from stratokeep.llm.markup import CAPTION_TAGS, HEADINGS, ElementTraits, traits
from stratokeep.llm.wrappers import PROSE_TAGS, TEXT, Node

# With fewer pages than this, including the current one, identical text may be a coincidence.
_MIN_PAGES_FOR_STATIC_TEXT = 4
_STATIC_TEXT_WEIGHT = 0.01
# Prose score multiplier per content signal, such as a nearby headline or an "article" tag or class.
_SIGNAL_WEIGHT = 3
# A container whose mean text length is below this fraction of a paragraph's holds bylines or ads.
_NOTE_SHARE = 0.4
# A shorter line after the headline may be a byline rather than the start of the article.
_SENTENCE_CHARS = 50


@dataclass(slots=True, eq=False)
class _Element:
    """A wrapper element in the pre-order outline, followed by its descendants up to index ``end``.

    ``texts`` holds its direct text nodes. ``prose`` holds its own body text and that of its
    paragraphs, whose ``home`` points to it. ``first_block`` is infinite if it has no text on this
    page. ``marks`` counts the boilerplate elements among itself and its ancestors, and
    ``header_marks`` counts how many of those are headers.
    """

    node: Node
    traits: ElementTraits
    parent: Self | None
    place: int
    grouped: bool
    end: int = 0
    texts: list[Node] = field(default_factory=list)
    prose: list[Node] = field(default_factory=list)
    home: Self | None = None
    first_block: float = math.inf
    chars: float = 0
    marks: int = 0
    header_marks: int = 0

    def holds(self, other: Self) -> bool:
        return self.place <= other.place <= self.end

    def filled_texts(self) -> list[Node]:
        return [text for text in self.texts if text.blocks]

    def nearest(self, tag: str) -> Self | None:
        """Return this element or its closest ancestor with the given tag, if any."""
        element = self
        while element and element.traits.tag != tag:
            element = element.parent
        return element


def extract_article_text(matched_wrapper: Node) -> str:
    """Return the matched page's article text, one block per line in document order."""
    outline = _build_outline(matched_wrapper)
    headline = _find_headline(outline)
    _count_markup_signals(outline, headline)
    candidates = [element for element in outline if not element.marks]
    containers = list(
        dict.fromkeys(element.home for element in candidates if element.filled_texts())
    )
    if not containers:
        return ""
    threads = _find_comment_threads(candidates, containers, headline)
    body = _find_densest_element(candidates, containers, headline, threads)
    content_root = body.nearest("article") or _expand_to_sibling_sections(body)
    region = (
        content_root
        if content_root.traits.tag == "article"
        else body.nearest("main") or content_root
    )
    titles = _find_titles(outline, region, headline)
    start_block = min((title.first_block for title in titles), default=math.inf)
    article_elements = [
        e
        for e in candidates
        if region.holds(e) or start_block <= e.first_block < region.first_block
    ]
    texts = _remove_boilerplate(article_elements, region, content_root, body, threads)
    if not any(text.chars for text in texts):
        return ""
    texts += [text for title in titles for text in title.filled_texts()]
    return "\n".join(
        block.text for block in sorted({b for text in texts for b in text.blocks})
    )


def _build_outline(matched_wrapper: Node) -> list[_Element]:
    """Return the elements that contain text on this page, in pre-order."""
    elements: list[_Element] = []
    stack = [(matched_wrapper, None, False, False)]
    while stack:
        node, parent, is_grouped, is_paragraph = stack.pop()
        if node.label == TEXT:
            parent.texts.append(node)
            parent.home.prose.append(node)
            continue
        if not node.is_group:
            element = _Element(
                node, traits(node.label), parent, len(elements), is_grouped
            )
            element.home = parent.home if is_paragraph else element
            elements.append(parent := element)
        for index in reversed(range(len(node.parts))):
            stack.append(
                (
                    node.parts[index],
                    parent,
                    node.is_group,
                    _is_paragraph(node.parts, index),
                )
            )
    for element in reversed(elements):
        element.end = max(element.end, element.place)
        for text in element.filled_texts():
            element.first_block = min(element.first_block, text.blocks[0].number)
            element.chars += text.chars / text.pages
        if parent := element.parent:
            parent.end = max(parent.end, element.end)
            parent.first_block = min(parent.first_block, element.first_block)
            parent.chars += element.chars
    return [element for element in elements if element.first_block < math.inf]


def _is_paragraph(siblings: list[Node], index: int) -> bool:
    """Return whether the node at ``index`` is a paragraph rather than a container of paragraphs."""
    node = siblings[index]
    tag = traits(node.label).tag
    if node.label == TEXT or (tag in PROSE_TAGS and tag != "td"):
        return True
    neighbors = siblings[max(index - 1, 0) : index] + siblings[index + 1 : index + 2]
    has_matching_neighbor = any(
        other.label == node.label and _has_only_text(other) for other in neighbors
    )
    return _has_only_text(node) and (
        tag == "td" or node.repeated or has_matching_neighbor
    )


def _has_only_text(node: Node) -> bool:
    return all(child.label == TEXT for child in node.parts)


def _is_static_text(text: Node) -> bool:
    return text.literal is not None and text.pages >= _MIN_PAGES_FOR_STATIC_TEXT


def _mean_length(texts: list[Node]) -> float:
    """Return the highest mean character count among the text nodes, excluding link text."""
    return max((text.chars / text.occurrences for text in texts), default=0)


def _has_variable_text(element: _Element) -> bool:
    return not all(map(_is_static_text, element.filled_texts()))


def _find_headline(outline: list[_Element]) -> _Element | None:
    """Return the first ``h1`` with variable text, falling back to the first such ``h2``."""
    headings = [
        e for e in outline if e.traits.tag in ("h1", "h2") and _has_variable_text(e)
    ]
    return min(headings, key=lambda e: (e.traits.tag, e.first_block), default=None)


def _count_markup_signals(outline: list[_Element], headline: _Element | None) -> None:
    """Count boilerplate signals from tags and names, exempting elements that must contain the article."""
    headline_ancestors = set()
    article_ancestors = set()
    for element in reversed(outline):
        tag = element.traits.tag
        if (
            element in headline_ancestors
            or element is headline
            or tag in ("h1", "main")
        ):
            headline_ancestors.add(element.parent)
        if (
            element in article_ancestors or tag == "article"
        ) and not element.node.repeated:
            article_ancestors.add(element.parent)
    for element in outline[1:]:
        element_traits = element.traits
        parent = element.parent
        is_boilerplate = element_traits.aside or (
            element_traits.suspect and element not in article_ancestors
        )
        is_content = element in headline_ancestors or (
            element_traits.content and not (headline or element_traits.aside)
        )
        is_boilerplate &= not (is_content and 2 * element.chars > outline[0].chars)
        element.marks = parent.marks + is_boilerplate
        element.header_marks = parent.header_marks + (
            is_boilerplate and element_traits.header
        )


def _find_comment_threads(
    candidates: list[_Element], containers: list[_Element], headline: _Element | None
) -> set[_Element]:
    """Find comment threads: containers after the article's start with one repeated kind of text.

    The article starts at the first paragraph after the headline, unless that is a byline or its
    container is named as a preamble. Nothing inside the enclosing ``article`` element is a thread.
    Inside ``main``, a thread must be unnamed and follow a lead paragraph whose container also holds
    the headline.
    """
    articles = (element for element in candidates if element.traits.tag == "article")
    if not (start := headline or next(articles, None)):
        return set()
    paragraphs = [
        element
        for element in candidates
        if element.node.label == "p" and _has_variable_text(element)
    ]
    lead = next((p for p in paragraphs if p.first_block >= start.first_block), None)
    if not lead or lead.home.traits.preamble:
        return set()
    lead_container = lead.home
    article = lead.nearest("article")
    main = lead.nearest("main")
    lead_length = math.inf if article else _mean_length(lead_container.prose)

    def is_thread(container: _Element) -> bool:
        container_traits = container.traits
        if container.first_block <= lead.first_block or (
            article and article.holds(container)
        ):
            return False
        if (
            main
            and main.holds(container)
            and (
                container_traits.named
                or start.home is not lead_container
                or lead_container is main
            )
        ):
            return False
        slots = [text for text in container.prose if not _is_static_text(text)]
        has_single_repeated_slot = (
            len(slots) == 1 and slots[0].occurrences > container.node.occurrences
        )
        is_continuation = (
            container_traits.named and container.node.label == lead_container.node.label
        )
        if container_traits.tag == "section" or len(container.prose) > 1:
            is_continuation |= (
                lead_container.holds(container)
                or lead_container.traits.tag == "section"
            )
        lead_is_byline = lead_length < min(
            _SENTENCE_CHARS, _NOTE_SHARE * _mean_length(slots)
        )
        return has_single_repeated_slot and not (
            container_traits.content or is_continuation or lead_is_byline
        )

    return set(filter(is_thread, containers))


def _find_densest_element(
    candidates: list[_Element],
    containers: list[_Element],
    headline: _Element | None,
    threads: set[_Element],
) -> _Element:
    """Return the container that directly holds the most prose site-wide, weighted by content signals."""
    headline_containers = {
        e.home for e in candidates if e is headline or e.traits.tag == "h1"
    }
    headline_containers = {
        e.parent if e.traits.preamble else e for e in headline_containers
    }

    def score_element(element: _Element) -> float:
        static_chars = sum(
            text.chars for text in element.prose if _is_static_text(text)
        )
        variable_chars = sum(text.chars for text in element.prose) - static_chars
        context = [e for e in (element, element.parent) if e and e.parent]
        signals = sum(e.traits.content - e.traits.suspect for e in context)
        signals += (
            element in headline_containers
            or not headline_containers.isdisjoint(context)
        ) - 3 * (element in threads)
        signals -= 2 * element.traits.preamble
        # Static text can only be the article if all of the site's pages are duplicates.
        is_article = element in headline_containers or element.traits.tag == "article"
        weighted_chars = variable_chars * _SIGNAL_WEIGHT**signals + static_chars * (
            1 if is_article else _STATIC_TEXT_WEIGHT
        )
        return weighted_chars / element.node.occurrences

    return max(containers, key=score_element)


def _expand_to_sibling_sections(body: _Element) -> _Element:
    """Return the ancestor enclosing the body and its sibling sections, or the body if it has none."""
    while body.parent:
        label, siblings = body.node.label, body.parent.node.parts
        has_matching_sibling = (
            "." in label and sum(sibling.label == label for sibling in siblings) > 1
        )
        num_sections = sum(
            traits(sibling.label).tag == "section" for sibling in siblings
        )
        is_section = label == "section" or (
            body.traits.tag == "section" and num_sections > 1
        )
        if not (
            body.node.repeated or body.grouped or has_matching_sibling or is_section
        ):
            break
        body = body.parent
    return body


def _is_standalone_block(element: _Element) -> bool:
    """Return whether an element separates its text from the surrounding body text."""
    tag = element.traits.tag
    is_named = element.traits.named
    return tag not in CAPTION_TAGS and (
        is_named or not (tag in PROSE_TAGS or tag == "section")
    )


def _remove_boilerplate(
    elements: list[_Element],
    region: _Element,
    content_root: _Element,
    body: _Element,
    threads: set[_Element],
) -> list[Node]:
    """Return all plain body text under ``content_root``, plus any other text that is not boilerplate."""
    container_by_element: dict[_Element, _Element] = {}
    record_elements = set()
    for element in elements:
        if not element.holds(body) and _is_standalone_block(element):
            container_by_element[element] = element
        elif element.parent in container_by_element:
            container_by_element[element] = container_by_element[element.parent]
        if element.parent in record_elements or (
            element in container_by_element and _is_record(element)
        ):
            record_elements.add(element)
    texts = [(element, text) for element in elements for text in element.filled_texts()]
    body_texts = [
        (e, text)
        for e, text in texts
        if e not in container_by_element and content_root.holds(e)
    ]
    candidate_texts = [
        (e, text)
        for e, text in texts
        if e in container_by_element or not content_root.holds(e)
    ]
    # If the article is mostly static, the site's pages are duplicates and static text is not boilerplate.
    is_mostly_variable = (
        sum(
            -t.chars if _is_static_text(t) else t.chars
            for e, t in texts
            if content_root.holds(e)
        )
        > 0
    )
    # A separate container only signals boilerplate if the article's own paragraphs are not in one.
    paragraphs = [
        text for element, text in body_texts if element.traits.tag not in HEADINGS
    ]
    paragraph_length = _mean_length(paragraphs)
    last_block = max(
        (block.number for text in paragraphs for block in text.blocks), default=math.inf
    )

    def is_boilerplate(element: _Element, text: Node) -> bool:
        tag = element.traits.tag
        container = container_by_element.get(element)
        is_link_heavy = text.link_chars > 2 * text.chars and tag != "h1"
        is_templated = (
            text.wording is not None and text.pages >= _MIN_PAGES_FOR_STATIC_TEXT
        )
        in_non_content_container = (
            container and container.traits.named and not container.traits.content
        )
        is_short = text.chars < _NOTE_SHARE * paragraph_length * text.occurrences
        is_note = (
            in_non_content_container
            and is_short
            and (tag == "div" or (tag == "p" and is_templated))
        )
        if not (
            region.holds(element)
            or tag in HEADINGS
            or (container and container.traits.content)
        ):
            is_note = is_note or (
                is_short and text.chars < _SENTENCE_CHARS * text.occurrences
            )
        is_comment = element in record_elements or (
            element.home in threads and element.home is not body
        )
        is_trailing_comment = is_comment and text.blocks[0].number > last_block
        return (
            (is_mostly_variable and _is_static_text(text))
            or is_link_heavy
            or is_note
            or is_trailing_comment
        )

    content_texts = [
        (element, text)
        for element, text in candidate_texts
        if not is_boilerplate(element, text)
    ]
    # Headings and table headers repeat across pages, but must be kept with the text they label.
    content_containers = {
        container_by_element[element]
        for element, _ in content_texts
        if element in container_by_element
    }
    caption_texts = [
        (element, text)
        for element, text in candidate_texts
        if element.traits.tag in CAPTION_TAGS
        and container_by_element.get(element) in content_containers
        if is_mostly_variable
        and _is_static_text(text)
        and not text.link_chars
        and element not in record_elements
    ]
    return [text for _, text in body_texts + content_texts + caption_texts]


def _is_record(element: _Element) -> bool:
    """Return whether an element is a repeated multi-field record, such as a comment, and not a section."""
    node = element.node
    child_tags = {traits(child.label).tag for child in node.parts}
    has_fields = len(node.parts) > 1 and not child_tags.isdisjoint(("div", "h5", "h6"))
    return (
        node.repeated and has_fields and child_tags.isdisjoint(("h1", "h2", "h3", "h4"))
    )


def _find_titles(
    outline: list[_Element], region: _Element, headline: _Element | None
) -> list[_Element]:
    """Return the headings in the article's own headers, plus its title if that precedes the region."""
    headings = [
        e for e in outline if e.traits.tag in HEADINGS and e.marks == e.header_marks
    ]
    # A header outside an article element may be the site-wide header.
    article_headings = [
        element
        for element in filter(region.holds, headings)
        if not element.marks
        or region.traits.tag == "article"
        or region.parent
        and _has_variable_text(element)
    ]
    header_headings = [element for element in article_headings if element.marks]
    if any(element.traits.tag == "h1" for element in article_headings):
        return header_headings
    search_scope = region.parent if region.parent and region.parent.parent else region
    preceding_titles = [
        element
        for element in headings
        if element is headline
        or (element.traits.tag == "h1" and _has_variable_text(element))
        if element.first_block < region.first_block
        if not element.marks or search_scope.holds(element)
    ]
    return (
        header_headings
        + sorted(preceding_titles, key=lambda element: element.first_block)[-1:]
    )
