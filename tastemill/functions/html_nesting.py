"""Derive a page's element hierarchy from its sequence of tag names.

This is the only parsing step that needs a stack. Elements are never inserted or reparented. An end
tag closes all elements opened inside it, and unmatched end tags are ignored.
"""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TEXT_NODE = "#text"

# Void elements have no content. Block elements implicitly close an open paragraph.
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_ELEMENTS = set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)

# Rules for optional end tags, as (triggers, targets, scope boundaries). A trigger's start tag
# closes the innermost open target, unless a boundary element is open inside that target.
_IMPLIED_END_TAGS = [
    ({"body"}, {"head"}, set()),
    (_BLOCK_ELEMENTS, {"p"}, {"button"}),
    ({"a"}, {"a"}, {"table"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"optgroup"}, {"optgroup"}, {"select"}),
    ({"td", "th"}, {"td", "th"}, {"table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"tbody", "tfoot"}, {"thead", "tbody"}, {"table"}),
]

_Node = tuple[int | None, int, int]


def compute_nesting(names: Column) -> Column:
    """Return `(parent_id, depth, last_descendant_id)` for each start tag and text node in `names`.

    `names` lists tag names, with a leading '/' for end tags, and `TEXT_NODE` for text. Node ids
    start at 1 and follow source order. Top-level nodes have depth 1 and a null parent.
    """

    @arrow_udf("array<struct<parent_id: int, depth: int, last_descendant_id: int>>")
    def compute_batch_nesting(pages: pa.Array) -> pa.Array:
        fields = dict.fromkeys(("parent_id", "depth", "last_descendant_id"), pa.int32())
        page_nodes = [
            _compute_page_nesting(page) for page in pages.to_numpy(zero_copy_only=False)
        ]
        return pa.array(page_nodes, pa.list_(pa.struct(fields)))

    return compute_batch_nesting(names)


def _compute_page_nesting(names: Iterable[str]) -> list[_Node]:
    nodes: list[_Node] = []
    stack: list[tuple[str, int]] = []
    open_depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])

    def max_depth(tags: Iterable[str]) -> int:
        return max([open_depths[name][-1] for name in tags], default=0)

    def close_elements(depth: int) -> None:
        while len(stack) >= depth > 0:
            name, node_id = stack.pop()
            open_depths[name].pop()
            nodes[node_id - 1] = (*nodes[node_id - 1][:2], len(nodes))

    for name in names:
        if name.startswith("/"):
            close_elements(open_depths[name[1:]][-1])
            continue
        for triggers, targets, boundaries in _IMPLIED_END_TAGS:
            if (
                name in triggers
                and (depth := max_depth(targets))
                and depth > max_depth(boundaries)
            ):
                close_elements(depth)
        nodes.append((stack[-1][1] if stack else None, len(stack) + 1, len(nodes) + 1))
        if name != TEXT_NODE and name not in _VOID_ELEMENTS:
            stack.append((name, len(nodes)))
            open_depths[name].append(len(stack))
    close_elements(1)
    return nodes
