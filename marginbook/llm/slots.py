"""Article extraction from the variable slots of a host's page template.

Static template text is excluded from the article. Every other text block belongs to a slot and is
weighted by its share of that slot's average text length on the host, so a short article still
outranks a long ad. The article is the highest-weighted container plus any content that continues it.
Markup and element names only adjust container scores and remove boilerplate from the selected one.
"""

from collections import Counter, defaultdict
from itertools import accumulate, dropwhile, filterfalse

from marginbook.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    ElementRole,
    Page,
)
from marginbook.llm.nesting import Template

# Text repeated on fewer pages than this may be a copied paragraph rather than template text.
FIXED_TEXT_PAGES = 4
# Template text keeps a small weight so extraction still works when a host serves only copies of one article.
FIXED_TEXT_WEIGHT = 0.01
# Score multipliers for a container that has the headline, is inside an article, or is inside an element named as boilerplate.
HEADLINE_ODDS = 3
ARTICLE_ODDS = 2
NAMED_ODDS = 0.2
# A weight is considered minor if it is below this fraction of another.
MINOR_SHARE = 0.25
MENU_LINKS = 3
# Tags whose template text is kept when it appears within an article.
CAPTION_TAGS = HEADING_TAGS | {"caption", "dt", "td", "th"}


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article text as one line. Slots not covered by the template are weighted from this page alone."""
    slots = TemplateMatch(page, template)
    body = slots.body()
    return (
        " ".join(block.text for block in Article(slots, body).blocks()) if body else ""
    )


class TemplateMatch:
    """A page matched against its template: the ``fixed`` blocks, the known ``varying`` blocks, and each block's ``weight``.

    ``article_of`` and ``furniture_of`` map each element to its nearest article or boilerplate ancestor,
    including itself. Blocks in elements that cannot contain article text are omitted from ``weight``.
    """

    def __init__(self, page: Page, template: Template):
        self.page, self.template = page, template
        self.fixed = set()
        self.varying = set()
        self.weight = {}
        self.article_of = {None: None}
        self.furniture_of = {None: None}
        self._odds = {None: 1.0}
        self._weigh_blocks()
        self._judge_elements()
        self.weight = {
            block: weight
            for block, weight in self.weight.items()
            if self._odds[block.element]
        }

    def body(self) -> Element | None:
        """Return the container most likely to directly hold the article, or None if there is no candidate.

        To avoid returning boilerplate from a page with no article, a boilerplate element counts as a wrapper only if it
        has a page-specific heading, or has more than one bare line and a weight comparable to the host's largest slot.
        """
        weights = Counter()
        structure_counts = Counter()
        with_heading = {None}
        with_headline = set()
        follows_headline = False
        for block, weight in self.weight.items():
            if (boilerplate := self.furniture_of[block.element]) is self.furniture_of[
                block.container
            ]:
                tag = block not in self.fixed and block.element.tag
                weights[block.container] += weight
                structure_counts[boilerplate] += 1 + (
                    block.element is not block.container
                )
                if tag in HEADING_TAGS:
                    with_heading.add(boilerplate)
                if tag == "h1" or follows_headline:
                    with_headline.add(block.container)
                follows_headline = tag == "h1"

        def is_candidate(container: Element) -> bool:
            boilerplate = self.furniture_of[container]
            min_weight = MINOR_SHARE * self.template.heaviest
            return (
                boilerplate in with_heading
                or structure_counts[boilerplate] > 1
                and weights[container] >= min_weight
            )

        def score_container(container: Element) -> float:
            boost = HEADLINE_ODDS ** (
                container in with_headline
            ) * ARTICLE_ODDS ** bool(self.article_of[container])
            return weights[container] * self._odds[container] * boost

        return max(filter(is_candidate, weights), key=score_container, default=None)

    def _weigh_blocks(self) -> None:
        template = self.template
        blocks_by_slot = defaultdict(list)
        matches = list(template.match(self.page.tokens))
        for block in self.page.blocks:
            slot, is_template_text = matches[block.place]
            self.weight[block] = block.prose
            if not is_template_text:
                blocks_by_slot[slot].append(block)
            elif (
                token_class := template.class_of(block.token)
            ).pages >= FIXED_TEXT_PAGES:
                if any(
                    template.class_of(enclosing.role) is token_class
                    for enclosing in (block.element, block.container)
                ):
                    self.fixed.add(block)
                    self.weight[block] *= FIXED_TEXT_WEIGHT
        for slot, blocks in blocks_by_slot.items():
            if (avg_length := template.usual_prose.get(slot)) and (
                total_length := sum(block.prose for block in blocks)
            ):
                self.varying.update(blocks)
                self.weight.update(
                    (block, avg_length * block.prose / total_length) for block in blocks
                )

    def _judge_elements(self) -> None:
        """Classify and score elements. Nested articles count as comments, and headers inside an article as content.

        An element holding the page's own headline is not boilerplate: unlike a site name, the headline varies by page.
        """
        tags = [
            block in self.varying and block.element.tag for block in self.page.blocks
        ]
        cum_headings = list(
            accumulate((tag in HEADING_TAGS for tag in tags), initial=0)
        )
        cum_headlines = list(accumulate((tag == "h1" for tag in tags), initial=0))
        for element in self.page.elements:
            parent = element.parent
            element_role = element.mark
            if element_role is ElementRole.HEADER:
                is_article_header = (
                    self.article_of[parent]
                    or cum_headings[element.last] > cum_headings[element.first]
                )
                element_role = None if is_article_header else ElementRole.NAMED
            elif (
                element_role is ElementRole.NAMED
                and cum_headlines[element.last] - cum_headlines[element.first]
                == cum_headlines[-1]
                == 1
            ):
                element_role = None
            elif (
                not element_role
                and element.tag == "article"
                and self.article_of[parent]
            ):
                element_role = ElementRole.NAMED
            self.article_of[element] = (
                element if element.tag == "article" else self.article_of[parent]
            )
            self.furniture_of[element] = (
                element if element_role else self.furniture_of[parent]
            )
            self._odds[element] = self._odds[parent] * (
                0
                if element_role is ElementRole.APART
                else NAMED_ODDS if element_role else 1
            )


class Article:
    """The article content around a page's ``body``. Boilerplate is excluded unless it shares a name with a wrapper of the body."""

    def __init__(self, slots: TemplateMatch, body: Element):
        self.slots, self.body = slots, body
        wrappers = {
            slots.furniture_of[element] for element in (body, *body.ancestors())
        }
        wrapper_labels = {
            wrapper.label
            for wrapper in wrappers
            if wrapper and wrapper.label != wrapper.tag
        }
        self.weight = {
            block: weight
            for block, weight in slots.weight.items()
            if (boilerplate := slots.furniture_of[block.element]) in wrappers
            or boilerplate.label in wrapper_labels
        }
        self.menus = self._menu_blocks()

    def blocks(self) -> list[Block]:
        """Return the article's blocks in page order. Only leading or top-level link lists are dropped as menus."""
        article = self.slots.article_of[self.body]
        parts = [article] if article else self._parts()
        blocks = self._between(parts[0].first, parts[-1].last)
        blocks = self._without_fixed(
            [*self._lead_in(self._between(0, parts[0].first), blocks), *blocks]
        )
        if article:
            return blocks
        in_menu = self.menus.__contains__
        return list(
            dropwhile(in_menu, blocks)
            if parts[0].parent
            else filterfalse(in_menu, blocks)
        )

    def _between(self, start: int, end: int) -> list[Block]:
        return [
            block for block in self.slots.page.blocks[start:end] if block in self.weight
        ]

    def _parts(self) -> list[Element]:
        """Return the body and the siblings that continue it, or an enclosing container with its own paragraphs.

        A sibling must have the same structure as the body and either the same label or a comparable weight.
        Under a shared headline, matching structure is enough, and text outside a container also qualifies.
        """
        weights, paragraph_weights, signatures = self._measure_elements()
        class_of = self.slots.template.class_of
        blocks = self.slots.page.blocks
        fixed = self.slots.fixed
        content_counts = (
            block in self.weight and block not in fixed and block not in self.menus
            for block in blocks
        )
        content_counts = list(accumulate(content_counts, initial=0))
        h1_indices = (
            idx for idx in range(self.body.first) if blocks[idx].element.tag == "h1"
        )
        headline_idx = max(
            (
                idx
                for idx in h1_indices
                if content_counts[idx + 1] > content_counts[idx]
            ),
            default=-1,
        )

        def is_continuation(part: Element, other: Element) -> bool:
            same_structure = (
                other.tag == part.tag and signatures.get(other) == signatures[part]
            )
            if part.parent.parent and part.parent.first <= headline_idx < min(
                part.first, other.first
            ):
                return (
                    same_structure
                    or other.tag not in CONTAINER_TAGS
                    and content_counts[other.last] > content_counts[other.first]
                )
            # Unnamed containers that always co-occur in the template are separate layout regions.
            co_occur = class_of(part.role) and class_of(part.role) is class_of(
                other.role
            )
            repeats_label = other.label == part.label and not (
                co_occur and part.label in CONTAINER_TAGS - {"section"}
            )
            return same_structure and (
                repeats_label or weights[other] >= MINOR_SHARE * weights[part]
            )

        parts = [part := self.body]
        while parent := part.parent:
            if paragraph_weights[parent] <= MINOR_SHARE * weights[part]:
                siblings = (
                    sibling for group in parent.children.values() for sibling in group
                )
                parts = sorted(
                    (other for other in siblings if is_continuation(part, other)),
                    key=lambda other: other.first,
                )
                if (parts[0].first, parts[-1].last) != (parent.first, parent.last):
                    break
            parts = [part := parent]
        return parts

    def _measure_elements(self) -> tuple[Counter, Counter, dict[Element, int]]:
        """Return each element's total weight, direct paragraph weight and signature (a hash of the path to most of its text)."""
        path_weights = defaultdict(Counter)
        paragraph_weights = Counter()
        signatures = {}
        for block, weight in self.weight.items():
            path_weights[block.element][0] += weight
            paragraph_weights[block.element.parent] += weight * (
                block.element.tag == "p"
            )
        for element in reversed(self.slots.page.elements):
            if element in path_weights:
                ((signatures[element], _),) = path_weights[element].most_common(1)
                path_segment = (
                    element.label if element.tag in CONTAINER_TAGS else "block"
                )
                subpath_hash = (
                    signatures[element] if element.tag in CONTAINER_TAGS else 0
                )
                path_weights[element.parent][
                    hash((path_segment, subpath_hash))
                ] += path_weights[element].total()
        return (
            Counter(
                {element: weights.total() for element, weights in path_weights.items()}
            ),
            paragraph_weights,
            signatures,
        )

    def _lead_in(self, preceding: list[Block], blocks: list[Block]) -> list[Block]:
        """If the article has no headline, return the preceding blocks from the last h1 onward, or else an adjacent heading."""
        preceding, blocks = (
            [block for block in part if block not in self.slots.fixed]
            for part in (preceding, blocks)
        )
        if not (preceding and blocks) or any(
            block.element.tag == "h1" for block in blocks
        ):
            return []
        if h1_indices := [
            idx for idx, block in enumerate(preceding) if block.element.tag == "h1"
        ]:
            body_article = self.slots.article_of[self.body]
            return [
                block
                for block in preceding[h1_indices[-1] :]
                if self.slots.article_of[block.element] in (None, body_article)
            ]
        return (
            preceding[-1:]
            if preceding[-1].element.tag in HEADING_TAGS
            and blocks[0].element.tag not in HEADING_TAGS
            else []
        )

    def _without_fixed(self, blocks: list[Block]) -> list[Block]:
        """Remove template text, unless almost nothing varies, which means the host serves copies of one article."""
        fixed = self.slots.fixed
        content_blocks = [block for block in blocks if block not in fixed]
        if sum(map(self.weight.get, content_blocks)) <= MINOR_SHARE * sum(
            block.prose for block in blocks if block in fixed
        ):
            return blocks
        content_end = content_blocks[-1].place
        return [
            block
            for block in blocks
            if block not in fixed
            or block.element.tag in CAPTION_TAGS
            and block.place < content_end
        ]

    def _menu_blocks(self) -> set[Block]:
        """Return the blocks of lists and bare containers that have several links and high link density."""
        groups = defaultdict(list)
        for block in self.weight:
            if block.element.tag == "li" or block.element is block.container:
                groups[
                    block.element.parent if block.element.tag == "li" else block.element
                ].append(block)
        return {
            block
            for group in groups.values()
            if sum(block.links for block in group) >= MENU_LINKS
            if sum(block.prose for block in group)
            < MINOR_SHARE * sum(len(block.text) for block in group)
            for block in group
        }
