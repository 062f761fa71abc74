"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is classified as ``FRAME`` (a wrapper around the article), ``CONTENT`` or ``CLUTTER``
(boilerplate). Pairwise potentials link each node to its parent, so a one-word paragraph inside an
article is kept, while a long comment is dropped with the rest of the comment section. The main
text consists of the text blocks whose content probability exceeds 0.5.

The model is fitted on a bounded number of pages and has a fixed size. Extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from fairdays.llm.common.arrays import sum_by_group
from fairdays.llm.common.columns import per_block, sanitize_text
from fairdays.llm.common.fitting import hash_features, sample_rows
from fairdays.llm.dom import CLUTTER_HINT, CONTENT_HINT, TEXT, DomForest
from fairdays.llm.page_examples import LabelledPage, generate_pages
from fairdays.llm.tree_crf import TreeCrf, TreeBatch

FRAME, CONTENT, CLUTTER = range(3)

_BOILERPLATE_TAGS = (
    "nav",
    "aside",
    "footer",
    "form",
    "button",
    "label",
    "dialog",
    "menu",
)
_SHARE_BIN_EDGES = (0.001, 0.05, 0.15, 0.3, 0.5, 0.7, 0.9, 0.999)
_LINK_DENSITY_BIN_EDGES = (0.001, 0.2, 0.5, 0.8)
_LENGTH_BIN_EDGES = (12, 40, 100, 200, 500, 1500)
_BLOCK_BYTES = 2 << 20


def fit_content_model(
    pages: DataFrame,
    labelled_df: DataFrame | None = None,
    html: str = "html",
    generated: int = 1000,
    sample_size: int = 200,
    max_page_chars: int = 200_000,
) -> ContentModel:
    """Fit a content model on labelled pages from three sources.

    The training set combines ``generated`` synthetic pages in common layouts, up to ``sample_size``
    rows of ``pages`` weakly labelled by their single ``article`` element, and up to ``sample_size``
    rows of ``labelled_df`` (``html``, ``main_text``). Pages longer than ``max_page_chars`` are
    excluded from sampling.
    """
    articles_df = pages.select(sanitize_text(html).alias("html")).filter(
        "contains(html, '<article')"
    )
    sample = sample_rows(
        articles_df.filter(length("html") <= max_page_chars), sample_size
    )
    training_pages = [
        *generate_pages(generated),
        *_label_from_markup([row.html for row in sample]),
    ]
    if labelled_df is not None:
        valid_df = (
            labelled_df.select("html", "main_text")
            .dropna()
            .filter(length("html") <= max_page_chars)
        )
        training_pages += [
            LabelledPage(*row) for row in sample_rows(valid_df, sample_size)
        ]
    return ContentModel.fit(training_pages)


def extract_main_text(
    pages: DataFrame, model: ContentModel, html: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the space-joined content blocks in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages
    are never truncated, regardless of length or nesting depth. Null or empty pages, and pages with
    no content, produce an empty string. No rows are dropped.
    """
    main_text = per_block(model.extract, "string", html, block_bytes=_BLOCK_BYTES)
    return pages.withColumn("text", main_text)


@dataclass(frozen=True)
class ContentModel:
    """A fitted tree CRF that classifies DOM nodes for main text extraction."""

    field: TreeCrf

    @classmethod
    def fit(cls, pages: Sequence[LabelledPage]) -> ContentModel:
        """Fit the model, skipping pages whose main text does not align with whole text blocks."""
        block_masks = [
            _match_main_text_blocks(DomForest.parse([p.html]).texts, p.main_text)
            for p in pages
        ]
        forest = DomForest.parse(page.html for page in compress(pages, block_masks))
        if not forest.texts:
            raise ValueError("No page has a main text that is made of its own blocks")
        trees = TreeBatch(forest.parents, forest.depths)
        is_main = forest.has_tag(TEXT)
        is_main[is_main] = np.concatenate([mask for mask in block_masks if mask])
        features = _extract_features(forest, trees)
        states = _assign_node_states(forest, trees, is_main)
        return cls(TreeCrf.fit(features, trees, states, 3, ridge=1, iterations=80))

    def extract(self, pages: pa.Array) -> pa.Array:
        """Return the main text of each page in a batch."""
        forest = DomForest.parse(pages.to_pylist())
        trees = TreeBatch(forest.parents, forest.depths)
        marginals = self.field.marginals(_extract_features(forest, trees), trees)
        return pa.array(_joined(forest, marginals[:, CONTENT] > 0.5), pa.string())


def _joined(forest: DomForest, is_selected: np.ndarray) -> list[str]:
    is_text = forest.has_tag(TEXT)
    texts = list(compress(forest.texts, is_selected[is_text]))
    page_indices = np.arange(np.count_nonzero(forest.parents < 0) + 1)
    offsets = np.searchsorted(forest.pages[is_selected & is_text], page_indices)
    return [" ".join(texts[start:end]) for start, end in pairwise(offsets)]


def _is_likely_boilerplate(forest: DomForest) -> np.ndarray:
    return forest.has_tag(*_BOILERPLATE_TAGS) | (forest.hints >= CLUTTER_HINT)


def _label_from_markup(pages: Sequence[str]) -> list[LabelledPage]:
    forest = DomForest.parse(pages)
    trees = TreeBatch(forest.parents, forest.depths)
    is_article = forest.has_tag("article")
    boilerplate_depth = trees.sums_above(_is_likely_boilerplate(forest))
    texts = _joined(
        forest, (trees.sums_above(is_article) > 0) & (boilerplate_depth == 0)
    )
    has_single_article = sum_by_group(forest.pages, is_article, len(pages)) == 1
    return [
        page
        for page in compress(map(LabelledPage, pages, texts), has_single_article)
        if page.main_text
    ]


def _match_main_text_blocks(blocks: Sequence[str], main_text: str) -> list[bool] | None:
    """Return a mask of the blocks that concatenate to ``main_text``, or None if there is no match.

    If two alignments match the same prefix, the one ending in the later block is used.
    """
    target = "".join(f"{word} " for word in main_text.split())
    paths_by_offset: dict[int, tuple | None] = {0: None}
    for block_index, block in enumerate(blocks):
        for offset, path in list(paths_by_offset.items()):
            if target.startswith(f"{block} ", offset):
                paths_by_offset[offset + len(block) + 1] = block_index, path
    if len(target) not in paths_by_offset:
        return None
    mask = [False] * len(blocks)
    path = paths_by_offset[len(target)]
    while path:
        block_index, path = path
        mask[block_index] = True
    return mask


def _assign_node_states(
    forest: DomForest, trees: TreeBatch, is_main: np.ndarray
) -> np.ndarray:
    """Return the training label of each node.

    Ancestors of the innermost container that holds the entire main text are labelled ``FRAME``.
    """
    main_counts = trees.sums_below(is_main)
    contains_all = (main_counts > 0) & (
        main_counts == main_counts[trees.roots][forest.pages]
    )
    is_container = contains_all & ~forest.has_tag(TEXT, "p") & (forest.parents >= 0)
    states = np.where(main_counts > 0, CONTENT, CLUTTER)
    states[forest.parents[is_container]] = FRAME
    return states


def _extract_features(forest: DomForest, trees: TreeBatch) -> np.ndarray:
    """Return the hashed feature indices of each node.

    *Prose* means text outside links and likely boilerplate.
    """
    tags = forest.tags
    hints = forest.hints
    root = trees.roots[forest.pages]
    parents = np.where(forest.parents < 0, root, forest.parents)
    is_text = forest.has_tag(TEXT)
    is_headline = forest.has_tag("h1")
    chars, link_chars, block_counts, headline_counts = (
        trees.sums_below(node_values)
        for node_values in (forest.chars, forest.link_chars, is_text, is_headline)
    )

    is_boilerplate = _is_likely_boilerplate(forest)
    outside_boilerplate = trees.sums_above(is_boilerplate & (headline_counts == 0)) == 0
    node_prose = (forest.chars - forest.link_chars) * outside_boilerplate
    subtree_prose = trees.sums_below(node_prose)
    paragraph_prose = trees.sums_below(node_prose * forest.has_tag("p")[parents])
    direct_prose = sum_by_group(
        parents, subtree_prose * forest.has_tag("p", TEXT), len(tags)
    )

    def encode_relative_position(mask: np.ndarray) -> np.ndarray:
        """Encode whether each node is inside, contains, follows or precedes a node in ``mask``."""
        is_inside = trees.sums_above(mask) > mask
        subtree_counts = trees.sums_below(mask)
        running_counts = np.cumsum(mask)
        return np.select(
            [
                is_inside,
                subtree_counts > 0,
                running_counts > running_counts[root],
                subtree_counts[root] > 0,
            ],
            [1, 2, 3, 4],
        )

    is_article = forest.has_tag("article") & (subtree_prose > 0)
    is_landmark = is_article | (forest.has_tag("main") | (hints == CONTENT_HINT)) & (
        subtree_prose > 0
    )
    headline_position = encode_relative_position(is_headline)
    landmark_position = encode_relative_position(is_landmark)

    # Likely boilerplate gets separate weights so its paragraphs don't outweigh its tags and hints.
    # Pages with no better candidate use a third set, as the article may be in a misnamed wrapper.
    has_content_candidate = (landmark_position > 0) | (headline_position > 0) & (
        paragraph_prose[root] > 0
    )
    weight_group = np.select([outside_boilerplate, has_content_candidate], [1, 2])
    is_container = forest.has_tag("div", "section", "td", "article", "main")
    node_type = np.select([is_text, is_container], [1, 2])
    prose_share_bin = np.digitize(
        subtree_prose / subtree_prose[root].clip(1), _SHARE_BIN_EDGES
    )
    templates = [
        (node_type,),
        (tags,),
        (hints,),
        (tags, hints),
        (tags, tags[parents]),
        (forest.names,),
        (node_type, np.digitize(link_chars / chars.clip(1), _LINK_DENSITY_BIN_EDGES)),
        (node_type, np.digitize(chars, _LENGTH_BIN_EDGES)),
        (
            node_type,
            np.digitize(chars / block_counts.clip(1), _LENGTH_BIN_EDGES),
            block_counts.clip(max=3),
        ),
        (node_type, prose_share_bin),
        (
            node_type,
            np.digitize(direct_prose / subtree_prose[root].clip(1), _SHARE_BIN_EDGES),
        ),
        (
            node_type,
            np.digitize(paragraph_prose / chars.clip(1), _LINK_DENSITY_BIN_EDGES),
        ),
        (node_type, np.digitize(chars / chars[parents].clip(1), _SHARE_BIN_EDGES)),
        (node_type, landmark_position),
        (node_type, headline_position),
        (node_type, encode_relative_position(is_article)),
        (encode_relative_position(is_article & (headline_counts > 0)),),
        (is_boilerplate, headline_counts > 0, prose_share_bin > 4),
        (
            node_type,
            sum_by_group(parents, is_headline, len(tags)) > 0,
            direct_prose > 0,
        ),
    ]
    return np.array(
        [hash_features(i, weight_group, *values) for i, values in enumerate(templates)]
    )
