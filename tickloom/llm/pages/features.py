"""Node features for the boosted trees, based on subtree, attributes, position and siblings. No lexical features."""

import numpy as np

from tickloom.llm.pages.dom import (
    HINT_BITS,
    NODE_KIND_IDS,
    NODE_KINDS,
    TEXT,
    Node,
    Page,
)

SENTENCE_TERMINATORS = tuple(".!?…。")
MAX_TITLE_CHARS = 300
LANDMARKS = ("title", "article", "main")

# Hints that indicate boilerplate anywhere on the page. "header" is excluded because it may belong to the article.
BOILERPLATE_HINT_MASK = sum(
    bit for name, bit in HINT_BITS.items() if name not in ("article", "header")
)


class Forest:
    """The nodes of several pages flattened in document order, so that each subtree is a contiguous index range."""

    def __init__(self, pages: list[Page]) -> None:
        self.pages = pages
        self.nodes = [node for page in pages for node in page.nodes]
        page_sizes = np.array([len(page.nodes) for page in pages])
        self.places = np.arange(len(self.nodes))
        self.roots = np.repeat(np.cumsum(page_sizes) - page_sizes, page_sizes)
        self._fields = Node(*zip(*self.nodes, strict=True))
        self.parents = self.field("parent") + self.roots
        last_child = self.places.copy()
        np.maximum.at(last_child, self.parents, self.places)
        self.ends = _find_pointer_roots(last_child) + 1

    def field(self, name: str) -> np.ndarray:
        """Return a numeric field of all nodes as an array."""
        return np.array(getattr(self._fields, name), np.int64)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def sums_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(
            self.parents, values * (self.places != self.roots), len(self.places)
        )

    def page_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` on each node's page."""
        maxima = values.copy()
        np.maximum.at(maxima, self.roots, values)
        return maxima[self.roots]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self matching ``mask``, or its root if none does."""
        return _find_pointer_roots(np.where(mask, self.places, self.parents))


def build_node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    kinds = forest.field("kind")
    hints = forest.field("cues")
    depths = forest.field("depth")
    runs = [node.text.strip() for node in forest.nodes]
    own_text_len = np.array(list(map(len, runs)))
    own_link_len = np.minimum(forest.field("link_characters"), own_text_len)
    text_len = forest.subtree_sums(own_text_len)
    subtree_sizes = forest.ends - forest.places
    run_counts = forest.subtree_sums(kinds == TEXT)
    link_density = forest.subtree_sums(own_link_len) / np.maximum(text_len, 1)
    page_share = text_len / np.maximum(text_len[forest.roots], 1)

    titles = [page.title[:MAX_TITLE_CHARS] for page in forest.pages for _ in page.nodes]
    in_title = np.array(
        [
            3 * len(run) > len(title) and run in title
            for run, title in zip(runs, titles, strict=True)
        ]
    )
    landmark_masks = [
        (kinds == NODE_KIND_IDS[name]) & (hints & BOILERPLATE_HINT_MASK == 0)
        for name in LANDMARKS
    ]
    landmark_masks.append(in_title & (own_link_len == 0))
    landmark_counts = [forest.subtree_sums(mask) for mask in landmark_masks]
    num_landmark_types = sum(np.minimum(count, 1) for count in landmark_counts)

    # Find the container with the most non-link text. A run counts fully for its grandparent and half for its parent.
    direct_prose_len = forest.child_sums(own_text_len - own_link_len)
    prose_score = forest.child_sums(direct_prose_len) + direct_prose_len / 2
    prose_ratio = prose_score / np.maximum(forest.page_maxima(prose_score), 1)
    common_ancestor = forest.nearest(forest.subtree_sums(prose_ratio == 1) > 0)

    features = [
        *(kinds == kind_id for kind_id in range(len(NODE_KINDS))),
        depths,
        text_len,
        subtree_sizes,
        text_len / subtree_sizes,
        text_len / np.maximum(run_counts, 1),
        text_len[forest.roots],
        link_density,
        page_share,
        prose_ratio,
        forest.subtree_sums(forest.field("inline_tags")) / np.maximum(text_len, 1),
        forest.subtree_sums(
            np.array([run.endswith(SENTENCE_TERMINATORS) for run in runs])
        )
        / np.maximum(run_counts, 1),
        forest.subtree_sums(np.array(["©" in run for run in runs]))
        / np.maximum(run_counts, 1),
        forest.sums_before(own_text_len) / np.maximum(text_len[forest.roots], 1),
        text_len[forest.roots] - forest.sums_before(own_text_len) - text_len,
        *landmark_counts,
        *(count[forest.roots] for count in landmark_counts),
        forest.sums_before(landmark_masks[0] | landmark_masks[-1]),
        prose_ratio[common_ancestor],
        depths - depths[common_ancestor],
        *_build_ancestor_features(forest, kinds, hints, page_share, num_landmark_types),
        *_build_non_boilerplate_features(forest, hints, own_text_len, own_link_len),
        *_build_headline_features(
            forest,
            landmark_counts[0] + landmark_counts[-1] > 0,
            page_share,
            forest.subtree_sums(own_link_len),
        ),
        *_build_parent_sibling_features(
            forest, kinds, text_len, link_density, prose_ratio, num_landmark_types
        ),
    ]
    return np.array(features, np.float32)


def _build_ancestor_features(
    forest: Forest,
    kinds: np.ndarray,
    hints: np.ndarray,
    page_share: np.ndarray,
    num_landmark_types: np.ndarray,
) -> list[np.ndarray]:
    """For each hint and container kind, measure how much of the page the nearest matching ancestor-or-self covers.

    Coverage matters because a hint on an element that wraps nearly the whole page is uninformative.
    """
    masks = [hints & bit != 0 for bit in (*HINT_BITS.values(), BOILERPLATE_HINT_MASK)]
    masks += [
        kinds == NODE_KIND_IDS[name]
        for name in ("article", "main", "section", "list", "table")
    ]
    ancestors = map(forest.nearest, masks)
    coverage = page_share + 2 * num_landmark_types
    return [
        np.where(mask[nearest], coverage[nearest], -1)
        for mask, nearest in zip(masks, ancestors, strict=True)
    ]


def _build_non_boilerplate_features(
    forest: Forest,
    hints: np.ndarray,
    own_text_len: np.ndarray,
    own_link_len: np.ndarray,
) -> list[np.ndarray]:
    """Measure the distribution of text outside boilerplate hints, and the share of link text outside them."""
    has_hint = hints & ~HINT_BITS["article"] != 0
    unhinted = ~has_hint[forest.nearest(has_hint)]
    text_len = forest.subtree_sums(own_text_len * unhinted)
    link_len = forest.subtree_sums(own_link_len * unhinted)
    link_density = link_len / np.maximum(text_len, 1)
    return [
        text_len / np.maximum(forest.subtree_sums(own_text_len), 1),
        text_len / np.maximum(text_len[forest.roots], 1),
        text_len[forest.parents] / np.maximum(text_len[forest.roots], 1),
        link_density[forest.parents],
        (link_len[forest.roots] + 1)
        / (forest.subtree_sums(own_link_len)[forest.roots] + 2),
    ]


def _build_headline_features(
    forest: Forest,
    contains_headline: np.ndarray,
    page_share: np.ndarray,
    link_len: np.ndarray,
) -> list[np.ndarray]:
    """Return the share of the page's text and links under the lowest common ancestor of each node and the headline."""
    common_ancestor = forest.nearest(contains_headline)
    return [
        page_share[common_ancestor],
        link_len[common_ancestor] / np.maximum(link_len[forest.roots], 1),
    ]


def _build_parent_sibling_features(
    forest: Forest,
    kinds: np.ndarray,
    text_len: np.ndarray,
    link_density: np.ndarray,
    *extra_features: np.ndarray,
) -> list[np.ndarray]:
    """Build parent, grandparent and sibling features. A text run that is an only child uses its parent's siblings."""
    parents = forest.parents
    child_counts = forest.child_sums(np.ones(len(parents)))
    ref_node = np.where(
        (kinds == TEXT) & (child_counts[parents] == 1), parents, forest.places
    )
    ref_parent = parents[ref_node]
    next_sibling = np.where(forest.ends < forest.ends[parents], forest.ends, -1)
    prev_sibling = np.full(len(parents), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = np.flatnonzero(next_sibling >= 0)
    style_group = np.unique_inverse(
        parents << 32 | forest.field("style")
    ).inverse_indices
    features = [
        child_counts[ref_parent],
        np.bincount(style_group)[style_group][ref_node],
        np.bincount(style_group, text_len)[style_group][ref_node]
        / np.maximum(text_len[ref_parent], 1),
        text_len[ref_parent] / np.maximum(child_counts[ref_parent], 1),
        text_len / np.maximum(text_len[ref_parent], 1),
        forest.child_sums(text_len * (kinds == NODE_KIND_IDS["paragraph"]))[ref_parent]
        / np.maximum(text_len[ref_parent], 1),
    ]
    for ancestor in (parents, parents[parents]):
        features += [
            values[ancestor] for values in (kinds, link_density, *extra_features)
        ]
    for sibling in (prev_sibling[ref_node], next_sibling[ref_node]):
        features += [
            np.where(sibling >= 0, values[sibling], -1)
            for values in (kinds, text_len, link_density)
        ]
    return features


def _find_pointer_roots(pointers: np.ndarray) -> np.ndarray:
    """Find the end of each pointer chain using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
