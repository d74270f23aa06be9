"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently. High link density indicates boilerplate. A long
block is prose if it has enough stop words, and a keyword list if it has few. Short or borderline
blocks stay undecided until the second pass, which classifies them from the nearest decided block
on each side.

Markup is also used, since an ad or a user comment can be fluent prose. Blocks inside elements
marked as menus, comments or similar are dropped. If a page marks up its article, or keeps it in
one element with its title, blocks outside the article are dropped too. The article boundaries then
count as good neighbors, which preserves short lines and tables and supports articles in any
language.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from procure_spark.llm.page_blocks import HEADINGS, Block, Element, parse_page_blocks
from procure_spark.llm.stop_words import STOP_WORDS
from procure_spark.llm.workers import batch_udf, prepare_workers

# Minimum fraction of the text an element without the page title needs to qualify as the article.
MIN_ARTICLE_RATIO = 0.25


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; densities are fractions of words or letters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> BlockLabel:
        link_threshold = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_density > link_threshold:
            return (
                BlockLabel.SHORT
                if in_article and block.box.tag == "h1"
                else BlockLabel.BAD
            )
        if len(block.text) < self.short_length:
            return (
                BlockLabel.BAD
                if "©" in block.text and not in_article
                else BlockLabel.SHORT
            )
        words = [word.strip(string.punctuation) for word in block.text.lower().split()]
        stop_word_count = sum(map(self.stop_words.__contains__, words))
        stop_density = stop_word_count / max(len(words) - words.count(""), 1)
        if stop_density < self.low_stop_density:
            return BlockLabel.NEARLY_GOOD if in_article else BlockLabel.BAD
        is_prose = (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        )
        return BlockLabel.GOOD if is_prose else BlockLabel.NEARLY_GOOD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. The text is empty if ``html`` is null or has no article. Pages are never
    truncated. Null ids, null URLs and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows. No shuffle is required.
    """
    prepare_workers(pages.sparkSession)

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", rules) for html in batch.to_pylist()], pa.string()
        )

    text_df = pages.select(
        "page_id", "url", batch_udf(extract, "string")("html").alias("text")
    )
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks, root = parse_page_blocks(html)
    blocks = [block for block in blocks if not _is_boilerplate(block, root)]
    article_blocks = _find_marked_article(blocks) or _find_titled_section(blocks)
    blocks, in_article = article_blocks or blocks, bool(article_blocks)
    labels = [rules.classify(block, in_article) for block in blocks]
    if not in_article and BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEARLY_GOOD else label
            for label in labels
        ]
    keep_mask = _classify_by_context(blocks, labels, in_article)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _is_boilerplate(block: Block, root: Element) -> bool:
    """Return whether the block is inside a boilerplate element.

    An article's own heading is exempt, as are wrappers such as a form around the whole page.
    """
    container = block.box.furniture
    if container and container.article and block.box.tag in HEADINGS:
        if block.box.tag == "h1" or (
            container.tag == "header" and container.article.claim == 3
        ):
            container = container.parent.furniture
    if container is None or container.has_main:
        return False
    is_page_wrapper = container.has_title and 2 * container.prose > root.prose
    return not (
        is_page_wrapper and container.tag in ("article", "div", "form", "section")
    )


def _find_marked_article(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks under the strongest article markup that has a title or enough text."""
    sizes: Counter[Element | None] = Counter()
    for block in blocks:
        sizes[block.box.article] += len(block.text) * (1 - block.link_density)
    total = sizes.total()
    for priority in (3, 2, 1):
        containers = {
            element: _enclosing_article(element, priority) for element in sizes
        }
        container_sizes: Counter[Element] = Counter()
        for element, container in containers.items():
            if container:
                container_sizes[container] += sizes[element]
        titled = {container for container in container_sizes if container.has_title}
        if titled or container_sizes.total() >= MIN_ARTICLE_RATIO * total > 0:
            dominant = {
                container
                for container, size in container_sizes.items()
                if 2 * size > total
            }
            selected = (
                titled | dominant if titled and priority == 3 else container_sizes
            )
            return [
                block for block in blocks if containers[block.box.article] in selected
            ]
    return []


def _find_titled_section(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks from a title to the last paragraph in the same section.

    This is the fallback for pages without article markup.
    """
    sections = defaultdict(list)
    for i, block in enumerate(blocks):
        section = _enclosing_section(block.box)
        if block.box.tag == "h1" or (section in sections and block.box.tag != "div"):
            sections[section].append(i)
    total = sum(len(block.text) for block in blocks)
    best = 0, []
    for section, indices in sections.items():
        size = sum(
            len(blocks[i].text) * (1 - blocks[i].link_density) for i in indices[1:]
        )
        # A single paragraph may be just the lead of an article that continues elsewhere.
        min_ratio = MIN_ARTICLE_RATIO if len(indices) > 2 else 2 * MIN_ARTICLE_RATIO
        if (
            section.tag not in ("", "html", "body")
            and size >= min_ratio * total
            and size > best[0]
        ):
            best = size, blocks[indices[0] : indices[-1] + 1]
    return best[1]


def _enclosing_article(article: Element | None, priority: int) -> Element | None:
    while article and article.claim > priority:
        article = article.parent.article
    return article if article and article.claim == priority else None


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], in_article: bool
) -> list[bool]:
    """Return a keep mask, resolving each run of undecided blocks from its two decided neighbors.

    A run is kept if both neighbors are good and dropped if both are bad. Otherwise it is kept from
    the good neighbor up to the farthest block that is nearly good or shares that neighbor's parent
    element. Within an article, one good neighbor or nearly good block keeps the whole run.
    """
    keep_mask = [label is BlockLabel.GOOD for label in labels]
    boundaries = [
        i
        for i, label in enumerate(labels)
        if label in (BlockLabel.GOOD, BlockLabel.BAD)
    ]
    for left, right in zip([-1, *boundaries], [*boundaries, len(blocks)]):
        run = range(left + 1, right)
        neighbor_is_good = [
            keep_mask[i] if 0 <= i < len(blocks) else in_article for i in (left, right)
        ]
        if in_article:
            keep_indices = (
                run
                if any(neighbor_is_good)
                or any(labels[i] is BlockLabel.NEARLY_GOOD for i in run)
                else ()
            )
        elif neighbor_is_good[0] == neighbor_is_good[1]:
            keep_indices = run if neighbor_is_good[0] else ()
        else:
            section = _enclosing_section(
                blocks[left if neighbor_is_good[0] else right].box
            )
            scan_order = run if neighbor_is_good[0] else run[::-1]
            content_mask = [
                labels[i] is BlockLabel.NEARLY_GOOD
                or (neighbor_is_good[1] and blocks[i].box.tag == "h1")
                or (
                    blocks[i].box.tag != "div"
                    and _enclosing_section(blocks[i].box) is section
                )
                for i in scan_order
            ]
            keep_indices = scan_order[
                : max(
                    (n for n, is_content in enumerate(content_mask, 1) if is_content),
                    default=0,
                )
            ]
        for i in keep_indices:
            keep_mask[i] = True
    return keep_mask


def _enclosing_section(element: Element) -> Element | None:
    """Return the nearest block-level ancestor, skipping one enclosing list or blockquote."""
    parent = element.parent and element.parent.box
    return (
        parent.parent.box
        if parent and parent.tag in ("blockquote", "ol", "ul")
        else parent
    )
