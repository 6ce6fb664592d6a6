"""Model a host's template as nested token classes, and match a page's tokens against it."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Minimum class size. A token that shares its occurrence vector with no other is not evidence of a template.
MIN_TOKENS = 2


class TokenClass(NamedTuple):
    """The ordered tokens emitted by one template fragment, and the number of pages they appear on."""

    class_id: int
    pages: int
    tokens: Sequence[int]


class Slot(NamedTuple):
    """The gap after the token at 1-based ``position`` of a class, qualified by the parent slot containing that class."""

    class_id: int | None = None
    position: int | None = None
    parent_id: int | None = None
    parent_slot: int | None = None


ROOT_SLOT = Slot()


class Template:
    """Token classes plus ``usual_prose``, each slot's mean character count over the pages that fill it, if any."""

    def __init__(
        self,
        classes: Iterable[TokenClass] = (),
        mean_chars_by_slot: Mapping[Slot, float | None] | None = None,
    ):
        self.usual_prose = mean_chars_by_slot or {}
        self.heaviest = max(filter(None, self.usual_prose.values()), default=0)
        self._places = {
            token: (token_class, position)
            for token_class in classes
            for position, token in enumerate(token_class.tokens, 1)
        }

    def class_of(self, token: int) -> TokenClass | None:
        """Return the class containing the token, or None if there is none."""
        return self._places.get(token, (None,))[0]

    def admits(self, slot: Slot) -> bool:
        """Return whether the slot's class may be nested in the given parent slot."""
        return slot in self.usual_prose

    def match(self, tokens: Iterable[int]) -> Iterator[tuple[Slot, bool]]:
        """Yield ``(opened slot, True)`` for each template token and ``(enclosing slot, False)`` for each data token.

        A class matches only within its parent slot; elsewhere its tokens are treated as data. If a
        page is missing some tokens of a class, matching resumes at the next one present.
        """
        open_slots = {None: ROOT_SLOT}
        for token in tokens:
            enclosing_slot = next(reversed(open_slots.values()))
            token_class, position = self._places.get(token, (None, 0))
            if token_class and token_class.class_id in open_slots:
                while (
                    enclosing_slot := open_slots.popitem()[1]
                ).class_id != token_class.class_id:
                    pass
                slot = Slot(
                    token_class.class_id,
                    position,
                    enclosing_slot.parent_id,
                    enclosing_slot.parent_slot,
                )
            elif position != 1 or not self.admits(
                slot := Slot(
                    token_class.class_id,
                    1,
                    enclosing_slot.class_id,
                    enclosing_slot.position,
                )
            ):
                yield enclosing_slot, False
                continue
            if position < len(token_class.tokens):
                open_slots[token_class.class_id] = slot
            yield slot, True


class PageTemplate(Template):
    """The valid token classes of a single page. Their nesting is not yet known, so any slot is allowed.

    ``candidates`` maps each frequent token to its occurrence vector hash and page count. A class is
    ordered if its tokens always repeat in the same sequence, and nested if each repetition falls within
    a single slot of any other class. When two classes cross, the rarer is split into non-crossing parts.
    """

    def __init__(
        self, tokens: Sequence[int], candidates: Mapping[int, tuple[int, int]]
    ):
        occurrences_by_class = defaultdict(list)
        for token in tokens:
            if token in candidates:
                occurrences_by_class[candidates[token]].append(token)
        ordered_classes = [
            TokenClass(vector_hash, page_count, occurrences[:size])
            for (vector_hash, page_count), occurrences in occurrences_by_class.items()
            if occurrences
            == occurrences[: (size := len(set(occurrences)))]
            * (len(occurrences) // size)
        ]
        super().__init__(_split_crossing_classes(tokens, ordered_classes))

    def admits(self, slot: Slot) -> bool:
        return True


def _split_crossing_classes(
    tokens: Sequence[int], classes: Sequence[TokenClass]
) -> Iterator[TokenClass]:
    """Yield the non-crossing parts that have at least ``MIN_TOKENS`` tokens, using each token sequence's hash as its id."""
    token_positions = {
        token: (token_class, position)
        for token_class in classes
        for position, token in enumerate(token_class.tokens, 1)
    }
    open_classes, split_points = {}, defaultdict(set)
    for token_class, position in filter(None, map(token_positions.get, tokens)):
        while (
            token_class.class_id in open_classes
            and (inner_class := next(reversed(open_classes.values()))[0])
            is not token_class
        ):
            rarer_class = (
                inner_class if inner_class.pages <= token_class.pages else token_class
            )
            split_points[rarer_class.class_id].add(
                open_classes.pop(rarer_class.class_id)[1]
            )
        open_classes[token_class.class_id] = token_class, position
        if position == len(token_class.tokens):
            del open_classes[token_class.class_id]
    for token_class in classes:
        for start, end in pairwise(
            [0, *sorted(split_points[token_class.class_id]), len(token_class.tokens)]
        ):
            if len(part := token_class.tokens[start:end]) >= MIN_TOKENS:
                yield TokenClass(
                    xxh64_intdigest(repr(part).encode()) >> 1, token_class.pages, part
                )
