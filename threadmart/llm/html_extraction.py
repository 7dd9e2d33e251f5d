"""Main text extraction from web pages using two-pass block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block by length, stop word density and link density. Short and ambiguous blocks are
left undecided, and the second pass labels them from their nearest classified neighbours.

Markup handles two cases that the densities cannot. Elements marked as menus, sidebars, notices or
comments are boilerplate regardless of their text. And when the article container can be identified,
the neighbour search is restricted to it, which preserves its lists, tables and closing lines.

Pages are processed independently, so the job is a single scan with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import DataFrame

from threadmart.llm.html_blocks import Block, Element, split_into_blocks
from threadmart.llm.stop_words import ALL_STOP_WORDS
from threadmart.llm.tasks import apply_text_udf


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


_VOTES = {Label.GOOD: True, Label.NEAR_GOOD: None, Label.SHORT: None, Label.BAD: False}
_VOTES_IN_ARTICLE = _VOTES | {Label.NEAR_GOOD: True}
_ROOT_TAGS = ("", "html", "body")
# Matches comment section headings in the languages covered by the stop word lists.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    most_link_density: float = 0.3
    most_article_link_density: float = 0.7
    stop_words: frozenset[str] = ALL_STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = split_into_blocks(html)
        return self._text_of(blocks) or self._text_of(_unmark_layout_wrapper(blocks))

    def _text_of(self, blocks: Sequence[Block]) -> str:
        prose_indices = (
            i
            for i, block in enumerate(blocks)
            if self.first_pass(block) in (Label.GOOD, Label.NEAR_GOOD)
        )
        blocks = _mark_comment_sections(blocks, next(prose_indices, len(blocks)))
        labels = [self.first_pass(block) for block in blocks]
        if article := _find_article(blocks):
            article_slice = slice(article.first, article.beyond)
            blocks = blocks[article_slice]
            labels = [
                self._in_article(block, label)
                for block, label in zip(blocks, labels[article_slice])
            ]
        return "\n".join(
            block.text
            for block, keep in zip(
                blocks, classify_by_context(blocks, labels, bool(article))
            )
            if keep
        )

    def first_pass(self, block: Block) -> Label:
        """Classify a block without considering its neighbours."""
        if _is_boilerplate(block) or block.link_density > self.most_link_density:
            return Label.BAD
        if len(block.text) < self.short_length or block.element.heading:
            return Label.SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) > self.long_length
        ):
            return Label.GOOD
        return Label.NEAR_GOOD if stop_density >= self.low_stop_density else Label.BAD

    def _in_article(self, block: Block, label: Label) -> Label:
        """Relax BAD to SHORT for an article block rejected only for few stop words or moderate link density."""
        is_link = (
            block.link_density > self.most_article_link_density
            and block.element.heading != "h1"
        )
        return (
            Label.SHORT
            if label is Label.BAD and not is_link and not _is_boilerplate(block)
            else label
        )


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], in_article: bool
) -> list[bool]:
    """Return whether to keep each block, based on its own label and those of its neighbours.

    Without an article container, the page boundaries count as bad. A near-good block needs a good neighbour on either
    side, a heading needs one after it, and a short block needs one on both sides. If there are no good blocks,
    near-good blocks are kept as a fallback. Within an article, the boundaries count as good, and an undecided block is
    dropped only if it lies between two bad blocks.
    """
    if in_article:
        # Ignore boilerplate such as inline adverts, which says nothing about the surrounding paragraphs.
        votes = [
            None if _is_boilerplate(block) else _VOTES_IN_ARTICLE[label]
            for block, label in zip(blocks, labels)
        ]
        contexts = zip(labels, *_nearest_votes(votes, edge=True))
        return [
            before or after if label is Label.SHORT else label is not Label.BAD
            for label, before, after in contexts
        ]
    votes, no_good_blocks = [
        _VOTES[label] for label in labels
    ], Label.GOOD not in labels
    contexts = zip(labels, votes, *_nearest_votes(votes, edge=False))
    votes = [
        (before or after or no_good_blocks) if label is Label.NEAR_GOOD else vote
        for label, vote, before, after in contexts
    ]
    return [
        (after and (before or bool(block.element.heading))) if vote is None else vote
        for block, vote, before, after in zip(
            blocks, votes, *_nearest_votes(votes, edge=False)
        )
    ]


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text, one block per line, with HTML entities decoded and whitespace collapsed.

    Null pages, empty pages and pages with no main content yield an empty string. Malformed HTML is parsed on a
    best-effort basis, and long pages are not truncated. Rows are processed independently, so duplicates are preserved
    and empty input yields empty output. An existing ``text_column`` is overwritten; other columns pass through.
    """
    text = apply_text_udf(
        pages.sparkSession,
        lambda batch: list(map(rules.main_text, batch)),
        "string",
        html_column,
    )
    return pages.withColumn(text_column, text)


def _is_boilerplate(block: Block) -> bool:
    element = block.element
    is_title = element.frame == "header" and element.heading and element.article
    return bool(element.furniture or (element.frame and not is_title))


def _with_boilerplate_marker(block: Block, marker: Element | None) -> Block:
    return replace(block, element=replace(block.element, furniture=marker))


def _unmark_layout_wrapper(blocks: Sequence[Block]) -> list[Block]:
    """Clear the boilerplate marker of a wrapper that contains both a title and a content element.

    This is a fallback for pages that appear to be all boilerplate, caused by a layout wrapper named after its sidebar
    or by an unclosed menu. Returns an empty list if there is no such wrapper.
    """
    title_wrappers = {
        block.element.furniture for block in blocks if block.element.heading == "h1"
    }
    content_wrappers = (
        block.element.article.furniture for block in blocks if block.element.article
    )
    for wrapper in content_wrappers:
        if wrapper and wrapper in title_wrappers and wrapper.tag != "aside":
            return [
                (
                    _with_boilerplate_marker(block, None)
                    if block.element.furniture is wrapper
                    else block
                )
                for block in blocks
            ]
    return []


def _mark_comment_sections(
    blocks: Sequence[Block], first_prose_index: int
) -> list[Block]:
    """Mark blocks as boilerplate from a comment section heading to the end of its parent element.

    A matching heading is ignored if it precedes the first prose block (a byline) or is followed by another heading
    of equal or higher rank (a section of the article).
    """
    marked_blocks = list(blocks)
    highest_later_heading = "h7"
    end = len(blocks)
    for i in reversed(range(first_prose_index, len(blocks))):
        element = blocks[i].element
        if (
            element.heading
            and element.heading < highest_later_heading
            and not _is_boilerplate(blocks[i])
        ):
            if element.heading != "h1" and _COMMENTS_HEADING.fullmatch(blocks[i].text):
                comment_slice, end = slice(i, min(element.parent.beyond, end)), i
                marked_blocks[comment_slice] = [
                    _with_boilerplate_marker(block, element)
                    for block in blocks[comment_slice]
                ]
            else:
                highest_later_heading = element.heading
    return marked_blocks


def _nearest_votes(
    votes: Sequence[bool | None], edge: bool
) -> tuple[list[bool], list[bool]]:
    """Return the nearest non-null vote before and after each position, defaulting to ``edge``."""

    def forward_fill(values: Iterable[bool | None]) -> list[bool]:
        return list(
            accumulate(
                values,
                lambda previous, vote: previous if vote is None else vote,
                initial=edge,
            )
        )[:-1]

    return forward_fill(votes), forward_fill(reversed(votes))[::-1]


def _find_article(blocks: Sequence[Block]) -> Element | None:
    """Return the article container, or None if it cannot be identified.

    Looks for the title's nearest ancestor that either holds over a third of the page's text or is a non-empty content
    element. If only the page root qualifies, falls back to the content element with the most text of its own.
    """
    content_mask = [not _is_boilerplate(block) for block in blocks]
    weights = [
        (1 - block.link_density) * len(block.text) * is_content
        for block, is_content in zip(blocks, content_mask)
    ]
    prefix_sums = [
        0,
        *accumulate(
            weight * (not block.element.heading)
            for block, weight in zip(blocks, weights)
        ),
    ]
    titles = [
        block.element
        for block, is_content in zip(blocks, content_mask)
        if is_content and block.element.heading == "h1"
    ]
    node = max(titles, key=lambda title: bool(title.article), default=None)
    while node and node.tag not in _ROOT_TAGS:
        if prefix_sums[node.beyond] - prefix_sums[node.first] > (
            0 if node.article is node else prefix_sums[-1] / 3
        ):
            return (
                node.article if node.article and node.article.tag == "article" else node
            )
        node = node.parent
    article_weights: Counter[Element] = Counter()
    for block, weight in zip(blocks, weights):
        if block.element.article and weight:
            article_weights[block.element.article] += weight
    return max(article_weights, key=article_weights.get, default=None)
