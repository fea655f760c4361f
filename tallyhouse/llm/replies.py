"""Detect reader comments in an article using only its structure.

Comments appear as an element that repeats after the article body. Each page votes on each of its elements, and the
template drops those that most pages classify as comments. A false positive would remove article text, so a page
requires a substantial body first, and votes against any element that has subheadings or is much longer than that body.
"""

from collections.abc import Container, Iterable
from dataclasses import dataclass

from tallyhouse.llm.markup import OPENINGS, TokenKind

# Minimum length of a body paragraph. Shorter blocks, such as bylines, do not count.
PARAGRAPH_CHARS = 80

# A single paragraph may be just the lead, unless it is this many times the mean length of the repeated element.
LEAD_RATIO = 1.25

# Bare paragraphs in a wrapper may continue the body, unless body paragraphs average this many times their length.
BARE_RATIO = 2

# A repeated element is treated as the article itself if it has more than this many times the text preceding it.
BULK_RATIO = 4


@dataclass
class _ElementOccurrences:
    """Statistics for all occurrences of one element, and for the body preceding the first occurrence."""

    is_bare: bool
    body_prose: int
    body_paragraphs: int
    body_subheads: int
    count: int = 0
    prose: int = 0
    has_subhead: bool = False

    def vote(self, total_chars: int) -> int:
        if self.has_subhead or self.body_prose + self.prose < total_chars:
            return -1
        if self.count < 2:
            return 0
        mean_chars = self.prose / self.count
        paragraph_count = self.body_paragraphs
        if self.is_bare:
            is_distinct_from_body = (
                self.body_prose >= BARE_RATIO * mean_chars * paragraph_count
            )
        else:
            is_distinct_from_body = (
                paragraph_count > 1 or self.body_prose >= LEAD_RATIO * mean_chars
            )
        return (
            1
            if paragraph_count
            and is_distinct_from_body
            and self.prose <= BULK_RATIO * self.body_prose
            else -1
        )


def compute_reply_votes(
    tokens: Iterable[tuple[int, int, int]], fixed: Container[int]
) -> dict[int, int]:
    """Vote on each element given an article's (role, kind, text length) tokens: 1 for a likely comment, else -1 or 0."""
    stats_by_role, stack, total_chars, paragraph_count, subhead_count = {}, [], 0, 0, 0
    for role, kind, length in tokens:
        if kind in OPENINGS:
            is_bare = (
                kind == TokenKind.OPEN_PARAGRAPH
                and bool(stack)
                and stack[-1][1] == TokenKind.OPEN_DIVISION
            )
            if role not in stats_by_role and (
                is_bare or kind in (TokenKind.OPEN_DIVISION, TokenKind.OPEN_ARTICLE)
            ):
                stats_by_role[role] = _ElementOccurrences(
                    is_bare, total_chars, paragraph_count, subhead_count
                )
            stack.append((role, kind, total_chars))
        elif kind == TokenKind.CLOSE:
            closed_role, _, chars_at_open = stack.pop()
            if stats := stats_by_role.get(closed_role):
                stats.count += 1
                stats.prose += total_chars - chars_at_open
                stats.has_subhead = subhead_count > stats.body_subheads
        elif kind == TokenKind.TEXT and role not in fixed:
            total_chars, paragraph_count = total_chars + length, paragraph_count + (
                length >= PARAGRAPH_CHARS
            )
        elif kind == TokenKind.SUBHEAD:
            subhead_count += 1
    return {role: stats.vote(total_chars) for role, stats in stats_by_role.items()}
