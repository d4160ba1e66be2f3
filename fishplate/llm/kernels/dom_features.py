"""Feature extraction for DOM nodes, and decoding of classifier scores into a tree-consistent node selection."""

import numpy as np

from fishplate.llm.kernels.dom import (
    HINT_BIT_BY_KEYWORD,
    KEYWORDS_BY_HINT,
    KIND_BY_TAG,
    TAGS_BY_KIND,
    DomForest,
)
from fishplate.llm.kernels.ragged import counts_to_offsets, concat_ranges, runs


class NodeArrays:
    """Array representation of a ``DomForest``, with subtree and ancestor aggregations."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.numbers = np.arange(len(self.parents))
        self.roots = np.repeat(
            forest.roots, np.diff([*forest.roots, len(self.parents)])
        )
        self.chars = np.fromiter(map(len, forest.texts), np.int64)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        kinds = np.array(self.forest.kinds)
        hints = np.array(self.forest.hints)
        is_leaf = self.chars > 0
        link_chars = np.array(self.forest.link_chars)
        chars = self.below(self.chars)
        non_link_chars = self.below(self.chars - link_chars)
        n_blocks = self.below(is_leaf)
        text_share = _safe_ratio(non_link_chars, non_link_chars[self.roots])
        link_density = _safe_ratio(chars - non_link_chars, chars)
        n_sentences = self.below(
            np.array(
                [text.count(". ") + text.endswith(".") for text in self.forest.texts]
            )
        )
        density_features = [
            chars,
            n_blocks,
            text_share,
            link_density,
            _safe_ratio(chars, n_blocks),
            _safe_ratio(n_sentences, n_blocks),
        ]
        density_features.append(
            _safe_ratio(chars, self.below(np.array(self.forest.n_tags)))
        )

        is_headline = is_leaf & (kinds == KIND_BY_TAG["h1"])
        is_article = ~is_leaf & (kinds == KIND_BY_TAG["article"])
        # A wrapper around the headline and most of the page is not boilerplate, even if named e.g. "with-sidebar".
        is_wrapper = (self.below(is_headline) > 0) & (n_blocks > 2) & (text_share > 0.5)
        is_boilerplate = (hints & ~HINT_BIT_BY_KEYWORD["content"] > 0) & ~is_wrapper
        in_boilerplate = self.above(is_boilerplate) > 0
        is_content = (hints == HINT_BIT_BY_KEYWORD["content"]) & ~in_boilerplate
        body_chars = self.below((self.chars - link_chars) * ~in_boilerplate)
        body_share = _safe_ratio(body_chars, body_chars[self.roots])
        context_features = [
            in_boilerplate,
            body_share,
            _safe_ratio(body_chars, chars),
            self.above(np.ones(len(kinds))),
        ]
        for mask in (is_content, is_article & ~in_boilerplate, is_headline):
            context_features += [
                self.above(mask),
                self.below(mask),
                self.below(mask)[self.roots],
            ]
        context_features.append(
            self.above(
                is_boilerplate
                & (
                    hints & ~HINT_BIT_BY_KEYWORD["content"]
                    != HINT_BIT_BY_KEYWORD["header"]
                )
            )
        )
        # The core (score 1) is the element with the most non-link, non-boilerplate text in its own and its children's blocks.
        direct_chars = np.bincount(self.parents, body_chars * is_leaf, len(kinds))
        local_chars = direct_chars + np.bincount(
            self.parents, direct_chars * (self.parents != self.numbers), len(kinds)
        )
        core_score = _safe_ratio(
            local_chars,
            np.maximum.reduceat(local_chars, self.forest.roots)[
                np.cumsum(self.roots == self.numbers) - 1
            ],
        )
        context_features += [
            core_score,
            core_score[self.parents],
            self.above(core_score == 1),
            self.below(core_score == 1),
        ]
        for counts in (self.chars - link_chars, is_headline):
            prefix_sums = counts_to_offsets(counts)
            page_totals = self.below(counts)[self.roots]
            context_features += [
                _safe_ratio(prefix_sums[bound] - prefix_sums[self.roots], page_totals)
                for bound in (self.numbers, self.ends)
            ]

        node_stats = (chars, link_density, body_share, self.below(is_headline))
        ancestor_features = [
            values[ancestors]
            for ancestors in (self.parents, self.parents[self.parents])
            for values in node_stats
        ]
        indicator_features = [kinds == kind for kind in range(len(TAGS_BY_KIND))] + [
            hints >> bit & 1 for bit in range(len(KEYWORDS_BY_HINT))
        ]
        return np.array(
            [
                is_leaf,
                *density_features,
                *context_features,
                *ancestor_features,
                *self._siblings(chars, link_density),
                *indicator_features,
            ],
            "f4",
        )

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely node selection as a boolean mask.

        Every selected node must have a selected parent and, unless it is a leaf, at least one selected child.
        """
        parents = self.forest.parents
        is_leaf = (self.chars > 0).tolist()
        scores = log_odds.tolist()
        child_gains = [0.0] * len(parents)
        best_child_scores = [-np.inf] * len(parents)
        for node in reversed(range(len(parents))):
            if not is_leaf[node]:
                scores[node] += child_gains[node] or best_child_scores[node]
            if (parent := parents[node]) != node:
                child_gains[parent] += max(scores[node], 0)
                best_child_scores[parent] = max(best_child_scores[parent], scores[node])
        scores = np.array(scores)
        is_best_child = (self.parents != self.numbers) & (
            scores == np.array(best_child_scores)[self.parents]
        )
        return self.above(~((scores > 0) | is_best_child)) == 0

    def _siblings(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        group_keys = np.where(self.parents == self.numbers, ~self.numbers, self.parents)
        order = np.argsort(group_keys, kind="stable")
        counts = runs(group_keys[order])[1]
        n_before = concat_ranges(0, counts)
        n_after = np.repeat(counts, counts) - 1 - concat_ranges(0, counts)
        sorted_features = [n_before, n_after]
        for values in (chars[order], link_density[order]):
            sorted_features += [
                np.where(n_before > 0, np.roll(values, 1), -1),
                np.where(n_after > 0, np.roll(values, -1), -1),
            ]
        return [
            _safe_ratio(chars, chars[self.parents]),
            *np.array(sorted_features)[:, np.argsort(order)],
        ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
