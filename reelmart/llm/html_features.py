"""Per-node features for the content extraction model: tag, text statistics and position in the page."""

from bisect import bisect

from reelmart.llm.html_tree import TEXT_TAG, Tree

_LENGTH_THRESHOLDS = (1, 25, 80, 250)
_LINK_DENSITY_THRESHOLDS = (0.01, 0.35, 0.75)

# An element with a headline and this fraction of the page's non-link text is an article wrapper, even if hinted aside.
_WRAPPER_RATIO = 0.5

# Non-link characters needed, excluding the headline, to treat an element as the article rather than just its header.
_MIN_BODY_CHARS = 120


def _subtree_sums(tree: Tree, values: list[int]) -> list[int]:
    sums = list(values)
    for node in range(len(sums) - 1, 0, -1):
        sums[tree.parents[node]] += sums[node]
    return sums


def _inherited_hints(tree: Tree, non_link_chars: list[int]) -> list[str]:
    """Propagate hints down the tree, in order of precedence: ``aside``, ``article``, ``main`` or none."""
    headline_counts = _subtree_sums(tree, [tag in ("h1", "main") for tag in tree.tags])
    zones = [""]
    for node in range(1, len(tree.tags)):
        parent_zone, hint = zones[tree.parents[node]], tree.hints[node]
        if hint == "header":
            hint = "" if parent_zone else "aside"
        elif (
            hint == "aside"
            and headline_counts[node]
            and non_link_chars[node] >= _WRAPPER_RATIO * non_link_chars[0]
        ):
            hint = ""
        zones.append(
            next(
                (
                    zone
                    for zone in ("aside", "article", "main")
                    if zone in (parent_zone, hint)
                ),
                "",
            )
        )
    return zones


def _find_article_root(tree: Tree, zones: list[str]) -> tuple[int, str]:
    """Return the likely article root and the name of the heuristic that found it.

    Prefers the smallest element containing a headline and a body, and falls back to the highest text density.
    """
    node_chars = [
        (len(text) - tree.link_chars[node]) * (zones[node] != "aside")
        for node, text in enumerate(tree.texts)
    ]
    leaves = [node for node, text in enumerate(tree.texts) if text]
    headline_indices = [
        i
        for i, leaf in enumerate(leaves)
        if node_chars[leaf] and tree.tags[tree.parents[leaf]] == "h1"
    ]
    if headline_indices:
        subtree_chars = _subtree_sums(tree, node_chars)
        title_index = max(
            headline_indices,
            key=lambda i: sum(node_chars[leaf] for leaf in leaves[i + 1 : i + 4]),
        )
        node = title = leaves[title_index]
        while node and subtree_chars[node] - node_chars[title] < min(
            _MIN_BODY_CHARS, (subtree_chars[0] - node_chars[title]) / 2
        ):
            node = tree.parents[node]
        return node, "headline"
    density = [0.0] * len(node_chars)
    for leaf in leaves:
        node = leaf
        for weight in (0.9, 1.0, 0.4):
            node = max(tree.parents[node], 0)
            density[node] += weight * node_chars[leaf]
            if not node:
                break
    return density.index(max(density)), "density"


def _relative_positions(tree: Tree, article_root: int) -> list[str]:
    """Return each node's position relative to the article root: above, before, after, or its depth (capped at 4)."""
    positions = ["before"] * article_root + ["0"]
    child_depth = {"0": "1", "1": "2", "2": "3", "3": "4", "4": "4"}
    for parent in tree.parents[article_root + 1 :]:
        positions.append(child_depth.get(positions[parent], "after"))
    node = article_root
    while (node := tree.parents[node]) >= 0:
        positions[node] = "above"
    return positions


def node_features(tree: Tree) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of categorical features for each node."""
    total_chars = _subtree_sums(tree, list(map(len, tree.texts)))
    link_chars = _subtree_sums(tree, tree.link_chars)
    zones = _inherited_hints(
        tree,
        [total - linked for total, linked in zip(total_chars, link_chars, strict=True)],
    )
    article_root, heuristic = _find_article_root(tree, zones)
    positions = _relative_positions(tree, article_root)
    article_chars = _subtree_sums(
        tree,
        [
            len(text) * (zones[node] == "article")
            for node, text in enumerate(tree.texts)
        ],
    )

    features = []
    for node, (tag, zone, position) in enumerate(
        zip(tree.tags, zones, positions, strict=True)
    ):
        node_type = "text" if tag == TEXT_TAG else "element"
        tag_name = tree.tags[tree.parents[node]] if tag == TEXT_TAG else tag
        coarse_position = "within" if position.isdigit() else position
        length_bin = bisect(_LENGTH_THRESHOLDS, total_chars[node])
        link_density_bin = bisect(
            _LINK_DENSITY_THRESHOLDS, link_chars[node] / (total_chars[node] or 1)
        )
        article_location = (
            "here"
            if article_chars[node]
            else "elsewhere" if article_chars[0] else "unmarked"
        )
        features.append(
            (
                f"tag {node_type} {tag_name}",
                f"zone {zone}",
                f"side {coarse_position} {heuristic}",
                f"place {node_type} {position} {article_location}",
                f"article {article_location} {coarse_position} {zone}",
                f"length {node_type} {length_bin}",
                f"links {node_type} {link_density_bin}",
                f"shape {zone} {coarse_position} {link_density_bin}",
            )
        )
    return features
