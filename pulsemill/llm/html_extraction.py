"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block a cost for the content label and for the boilerplate label;
these are its capacities to the two terminals. Adjacent blocks and DOM siblings are connected by
edges whose weight decreases with tree distance. Solving for the maximum flow gives the labelling
with the lowest total cost, so a short line in an article is kept and a long one in a menu is
dropped.

No manual labelling is needed: the classifier trains on pages whose markup identifies the article.
Pages are processed within their partitions, without a shuffle.
"""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsemill.llm import batches
from pulsemill.llm.columns import sanitize_text
from pulsemill.llm.html_blocks import (
    BOILERPLATE,
    BOILERPLATE_TAGS,
    CONTENT,
    HEADING_TAGS,
    PLAIN,
    Block,
    Element,
    parse,
)
from pulsemill.llm.min_cut import Edge, min_cut_source_side
from pulsemill.llm.tables import hashed_sample

SAMPLE_PAGES = 1_000
SAMPLE_BLOCKS_PER_PAGE = 100

# Classifier features and their prior weights. Training starts from and regularises towards these.
PRIOR_WEIGHTS = {
    "intercept": -4.0,
    "log_length": 0.4,
    "link_share": -8.0,
    "ends_sentence": 0.3,
    "is_prose": 0.4,
    "is_headline": 1.5,
    "in_main_container": 4.5,
}
_PRIOR_PENALTY = 0.2

# Offsets for each markup-derived label, and edge weights, all in log odds.
_LABEL_LOGITS = {CONTENT: 5.0, PLAIN: 0.0, BOILERPLATE: -12.0}
_ADJACENT, _SIBLING = 1.5, 0.75
_CAPACITY_UNIT = 0.01
_MAX_TREE_DISTANCE = 12
# Score multiplier for a container whose text directly follows a headline.
_HEADLINE_FACTOR = 4

_PROSE_TAGS = frozenset(("p", "blockquote", "pre")) | HEADING_TAGS
# Tags that form part of a text rather than its container.
_TEXT_COMPONENT_TAGS = _PROSE_TAGS | {"li", "ul", "ol", "dl", "dt", "dd"}


def train_block_classifier(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, html_column: str = "html"
) -> dict[str, float]:
    """Fit the weights on up to `SAMPLE_BLOCKS_PER_PAGE` blocks from each of `sample_pages` pages.

    Labels are derived from the markup and are not included in the features. Returns
    `PRIOR_WEIGHTS` if there are no labelled blocks.
    """

    def build_examples(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_sample_training_examples, batches.to_python_list(html_batch)),
            pa.list_(pa.float32()),
        )

    examples_col = batches.apply_arrow_udf(
        build_examples, sanitize_text(html_column), "array<float>"
    )
    sample_df = hashed_sample(
        pages.select(html_column), sample_pages, examples_col.alias("examples")
    )
    flat_values = sample_df.toArrow()["examples"].combine_chunks().flatten().to_numpy()
    rows = flat_values.astype(float).reshape(-1, len(PRIOR_WEIGHTS) + 1)
    labels, features = rows[:, 0], rows[:, 1:]

    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    l2_penalty = _PRIOR_PENALTY * max(len(rows), 1)
    for _ in range(20):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = (probs - labels) @ features + l2_penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        weights = weights - np.linalg.solve(hessian, gradient)
    return dict(zip(PRIOR_WEIGHTS, weights.round(6).tolist()))


def extract_text(
    pages: DataFrame, weights: dict[str, float] | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the content blocks in page order, one per line.

    Null pages yield an empty string. If `weights` is not given, the classifier is first trained on
    a sample of `pages`.
    """
    weights = weights or train_block_classifier(pages, html_column=html_column)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html, weights)
                for html in batches.to_python_list(html_batch)
            ],
            "string",
        )

    return pages.withColumn(
        "text",
        batches.apply_arrow_udf(extract_batch, sanitize_text(html_column), "string"),
    )


def extract_main_text(html: str, weights: dict[str, float] = PRIOR_WEIGHTS) -> str:
    """Return the main text of a single page."""
    elements, blocks = parse(html)
    labels = _label_blocks(elements, blocks)
    weight_vector = [weights[name] for name in PRIOR_WEIGHTS]
    # The costs are -log p and -log (1 - p). Only their difference, the log odds, affects the cut.
    terminal_capacities = [
        round(
            (sum(map(mul, weight_vector, features)) + _LABEL_LOGITS[label])
            / _CAPACITY_UNIT
        )
        for features, label in zip(_extract_features(elements, blocks, labels), labels)
    ]
    is_content = min_cut_source_side(
        terminal_capacities, _build_edges(elements, blocks, labels)
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _sample_training_examples(html: str) -> list[float]:
    """Sample markup-labelled blocks evenly across a page, as flattened (label, *features) rows."""
    elements, blocks = parse(html)
    labels = _label_blocks(elements, blocks)
    feature_rows = _extract_features(elements, blocks, [PLAIN] * len(blocks))
    rows = [
        (float(label == CONTENT), *features)
        for label, features in zip(labels, feature_rows)
        if label != PLAIN
    ]
    stride = max(math.ceil(len(rows) / SAMPLE_BLOCKS_PER_PAGE), 1)
    return [value for row in rows[::stride] for value in row]


def _label_blocks(elements: Sequence[Element], blocks: Sequence[Block]) -> list[int]:
    """Label each block as CONTENT, PLAIN or BOILERPLATE based on the markup.

    Everything inside a boilerplate element is boilerplate, unless that element is just a page
    wrapper. Among the remaining elements, the article is the innermost one marked as content that
    contains most of the marked text. Its headline counts as content even inside a header.
    """
    char_counts = _subtree_sums(
        elements, [(block.element, _count_non_link_chars(block)) for block in blocks]
    )
    landmark_counts = _subtree_sums(
        elements, [(i, e.tag in ("h1", "main")) for i, e in enumerate(elements)]
    )
    in_boilerplate = [False] * len(elements)
    in_content = [False] * len(elements)
    for i, element in enumerate(elements):
        is_wrapper = (
            element.tag not in BOILERPLATE_TAGS
            and landmark_counts[i]
            and char_counts[i] > 0.75 * char_counts[0]
        )
        in_boilerplate[i] = in_boilerplate[element.parent] or (
            element.hint == BOILERPLATE and not is_wrapper
        )
        in_content[i] = in_content[element.parent] or (
            element.hint == CONTENT and not in_boilerplate[i]
        )

    content_blocks = [
        block
        for block in blocks
        if in_content[block.element] and not in_boilerplate[block.element]
    ]
    content_chars = _subtree_sums(
        elements,
        [(block.element, _count_non_link_chars(block)) for block in content_blocks],
    )
    articles = [
        i for i, e in enumerate(elements) if e.tag == "article" and content_chars[i]
    ]
    containers = [
        i
        for i, e in enumerate(elements)
        if e.hint == CONTENT and 2 * content_chars[i] > content_chars[0]
    ]
    if articles:
        containers = [
            max(articles, key=lambda i: (landmark_counts[i] > 0, content_chars[i]))
        ]
    in_article = _mark_subtrees(elements, containers[-1:])

    def get_label(i: int) -> int:
        if in_content[i] and elements[i].tag == "h1":
            return CONTENT
        return BOILERPLATE if in_boilerplate[i] else CONTENT if in_article[i] else PLAIN

    return [get_label(block.element) for block in blocks]


def _find_main_containers(
    elements: Sequence[Element], blocks: Sequence[Block], labels: Sequence[int]
) -> set[int]:
    """Find the element whose own paragraphs have the most non-link text, and matching siblings.

    Only blocks with the page's best label are counted. Text outside a paragraph is split equally
    between its own element and the parent.
    """
    best_label = max([*labels, PLAIN])
    scores = Counter()
    after_headline, headline_containers = False, set()
    for block in (block for block, label in zip(blocks, labels) if label == best_label):
        container = block.element
        for _ in range(_MAX_TREE_DISTANCE):
            if elements[container].tag not in _TEXT_COMPONENT_TAGS:
                break
            container = elements[container].parent
        secondary_container = (
            elements[container].parent if container == block.element else container
        )
        scores[container] += _count_non_link_chars(block)
        scores[secondary_container] += _count_non_link_chars(block)
        if after_headline and _count_non_link_chars(block):
            headline_containers = {container, secondary_container}
        after_headline = elements[block.element].tag == "h1"
    if not any(scores.values()):
        return set()

    best_index = max(
        scores,
        key=lambda i: scores[i] * (_HEADLINE_FACTOR if i in headline_containers else 1),
    )
    best_element = elements[best_index]
    if not best_element.attributes and best_element.tag != "section":
        return {best_index}
    return {i for i in scores if elements[i] == best_element}


def _extract_features(
    elements: Sequence[Element], blocks: Sequence[Block], labels: Sequence[int]
) -> list[tuple[float, ...]]:
    """Return a feature vector for each block, in `PRIOR_WEIGHTS` order."""
    in_main = _mark_subtrees(elements, _find_main_containers(elements, blocks, labels))
    return [
        (
            1.0,
            math.log(min(len(block.text), 500)),
            block.link_chars / len(block.text),
            float(block.text[-1] in '.!?…。"”'),
            float(elements[block.element].tag in _PROSE_TAGS),
            float(elements[block.element].tag == "h1"),
            float(in_main[block.element]),
        )
        for block in blocks
    ]


def _build_edges(
    elements: Sequence[Element], blocks: Sequence[Block], labels: Sequence[int]
) -> list[Edge]:
    """Connect each block to the previous block and to its last sibling with the same tag and label.

    Sibling edges skip over any blocks in between.
    """
    edges, last_sibling = [], {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(elements, blocks[i - 1].element, block.element)
            # Changing label is cheaper where the markup indicates a boilerplate boundary.
            is_boundary = (labels[i - 1] == BOILERPLATE) != (labels[i] == BOILERPLATE)
            edge_weight = (
                _ADJACENT / max(distance - 1, 1) ** 2 / (4 if is_boundary else 1)
            )
            edges.append((i - 1, i, round(edge_weight / _CAPACITY_UNIT)))
        element = elements[block.element]
        sibling_key = element.parent, element.tag, labels[i]
        if sibling_key in last_sibling:
            edges.append(
                (last_sibling[sibling_key], i, round(_SIBLING / _CAPACITY_UNIT))
            )
        last_sibling[sibling_key] = i
    return edges


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _subtree_sums(
    elements: Sequence[Element], values: Sequence[tuple[int, int]]
) -> list[int]:
    """Sum the (element index, value) pairs over each element and its descendants."""
    totals = [0] * len(elements)
    for i, value in values:
        totals[i] += value
    for i in range(len(elements) - 1, 0, -1):
        totals[elements[i].parent] += totals[i]
    return totals


def _mark_subtrees(elements: Sequence[Element], roots: Collection[int]) -> list[bool]:
    in_subtree = [False] * len(elements)
    for i, element in enumerate(elements):
        in_subtree[i] = i in roots or in_subtree[element.parent]
    return in_subtree


def _tree_distance(elements: Sequence[Element], u: int, v: int) -> int:
    distance = 0
    while u != v and distance < _MAX_TREE_DISTANCE:
        if elements[u].depth < elements[v].depth:
            u, v = v, u
        u, distance = elements[u].parent, distance + 1
    return distance
