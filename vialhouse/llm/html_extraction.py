"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and the scores propagate to ancestor containers,
where they are discounted by link density. The top container is selected, along with siblings that
continue the article. Pages are processed independently, so the job is one scan without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import read_corpus, text_or_empty
from vialhouse.llm.html_tree import CONTAINERS, HEADINGS, Block, Element, parse_page
from vialhouse.sources.inputs import ensure_min_parallelism

# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of every page, with boilerplate removed."""
    pages = ensure_min_parallelism(read_corpus(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text``, one block per line, and its length ``n_chars`` in code points.

    Character references are decoded and whitespace within a block is collapsed to one space. Null or
    empty markup and pages without an article yield empty text. Malformed markup is parsed on a
    best-effort basis, in linear time. All rows, including duplicates, and all other columns are
    preserved; existing columns with the output names are overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(markup.as_py()) for markup in html_batch), pa.string()
        )

    return pages.withColumn(
        "text", extract_text_batch(text_or_empty(html_col))
    ).withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article_text(markup: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(markup)
    if not blocks:
        return ""
    scores = _score_containers(elements, blocks)
    selected = set(
        _expand_to_siblings(
            max(scores, key=scores.get), _max_subtree_scores(elements, scores)
        )
    )
    for element in elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


def _score_containers(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, float]:
    """Compute a content score for every container that holds text."""
    raw_scores = {
        element: 0.0
        for element in elements
        if element.chars and element.tag in CONTAINERS
    }
    for _, owner, text, _ in blocks:
        block_score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        container = owner.container
        for weight in _ANCESTOR_WEIGHTS:
            raw_scores[container] += block_score * weight
            if container.parent is None:
                break
            container = container.parent.container
    return {
        element: (raw_score + 5 * element.is_content)
        * (1 + 0.5 * element.is_content + 0.25 * element.has_headline)
        * (1 - element.link_density)
        for element, raw_score in raw_scores.items()
    }


def _max_subtree_scores(
    elements: Sequence[Element], scores: dict[Element, float]
) -> dict[Element, float]:
    """Return the maximum score in each element's subtree, so siblings nested in wrappers are not penalized."""
    subtree_scores = {element: scores.get(element, 0.0) for element in elements}
    for element in reversed(elements[1:]):
        subtree_scores[element.parent] = max(
            subtree_scores[element.parent], subtree_scores[element]
        )
    return subtree_scores


def _expand_to_siblings(
    candidate: Element, subtree_scores: dict[Element, float]
) -> list[Element]:
    """Expand the top candidate to its enclosing article and siblings, moving up the tree while all siblings qualify."""
    min_score = _SIBLING_SCORE_RATIO * subtree_scores[candidate]
    candidate = candidate.article or candidate
    while candidate.parent is not None:
        siblings = [
            child
            for child in candidate.parent.children
            if child.chars and not child.is_furniture
        ]
        in_article = [
            child is candidate
            or _is_article_continuation(
                child, candidate, subtree_scores[child], min_score
            )
            for child in siblings
        ]
        last_index = max(i for i, flag in enumerate(in_article) if flag)
        selected = [
            child
            for i, child in enumerate(siblings)
            if in_article[i] or i < last_index and child.tag in HEADINGS
        ]
        if sum(child.chars for child in selected) < candidate.parent.chars:
            return selected
        candidate = candidate.parent
    return [candidate]


def _is_article_continuation(
    sibling: Element, candidate: Element, score: float, min_score: float
) -> bool:
    """Return whether a sibling is part of the same article as the candidate."""
    if sibling.link_density > 1 / 3:
        return False
    same_tag_and_class = (sibling.tag, sibling.classes) == (
        candidate.tag,
        candidate.classes,
    )
    if candidate.tag in ("article", "main") or candidate.has_headline:
        return (
            same_tag_and_class
            and score >= min_score
            and bool(candidate.classes or candidate.tag != "div")
        )
    if (
        sibling.has_headline
        or same_tag_and_class
        and (
            score >= min_score or bool(candidate.classes) or candidate.tag == "section"
        )
    ):
        return True
    if sibling.tag in CONTAINERS:
        return score >= max(min_score, _MIN_SIBLING_SCORE)
    return sibling.chars >= 80 or candidate.parent.is_content


def _is_link_list(element: Element) -> bool:
    if element.tag == "p":
        return element.links >= 3 and element.link_density > 0.8
    return (
        element.block is element and element.links >= 2 and element.link_density > 2 / 3
    )
