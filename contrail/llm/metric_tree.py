"""An M-tree over integer vectors, searched best first for the greatest inner products.

With one more coordinate that gives every vector the same norm, the greatest
inner product is the smallest distance, and a distance follows from an inner
product alone. Nodes are pages of a routing vector, a covering radius and the
distance to the parent's routing vector; entries carry their distance to their
page's. The triangle inequality then rules out pages and entries unseen.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

PAGE, FANOUT = 128, 8
SLIP = 1e-6


@dataclass
class Page:
    """A node: rows ``low`` to ``high`` of the tree lie below it; a leaf has no children."""

    route: int
    radius: float
    low: int
    high: int
    children: list[int]
    routes: np.ndarray | None = None
    radii: np.ndarray | None = None
    to_parent: np.ndarray | None = None


@dataclass
class Tree:
    ids: np.ndarray
    rows: np.ndarray
    norm: float
    pages: list[Page]


def build(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """A tree over ``vectors``; equal vectors are no trouble, halves are always even."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    order, pages = np.arange(len(ids)), []

    def gaps(row: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[rows] - points[row]) ** 2).sum(axis=1))

    def grow(low: int, high: int) -> int:
        rows = order[low:high]
        route = rows[np.argmin(((points[rows] - points[rows].mean(axis=0)) ** 2).sum(axis=1))]
        page = Page(int(route), 0.0, low, high, [])
        pages.append(page)
        me = len(pages) - 1
        if high - low > PAGE:
            cuts = [(low, high)]
            while len(cuts) < FANOUT and max(b - a for a, b in cuts) > PAGE:
                a, b = cuts.pop(int(np.argmax([b - a for a, b in cuts])))
                part = order[a:b]
                one = part[np.argmax(gaps(part[0], part))]
                to_one = gaps(one, part)
                side = np.argsort(to_one - gaps(part[np.argmax(to_one)], part), kind="stable")
                order[a:b] = part[side]
                cuts += [(a, (a + b) // 2), ((a + b) // 2, b)]
            page.children = [grow(a, b) for a, b in sorted(cuts)]
            page.routes = np.array([pages[c].route for c in page.children])
            page.radii = np.array([pages[c].radius for c in page.children])
            page.to_parent = gaps(route, page.routes)
            page.radius = float(gaps(route, order[low:high]).max())
        else:
            page.to_parent = gaps(route, rows)
            page.radius = float(page.to_parent.max())
        return me

    grow(0, len(ids))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    for page in pages:
        page.route = int(place[page.route])
        if page.routes is not None:
            page.routes = place[page.routes]
    return Tree(ids[order], vectors[order], float(squares.max()), pages)


def search(tree: Tree, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows other than ``query_id``, ties to the smaller id."""
    reach = float(query @ query) + tree.norm
    ids, scores, limit = np.zeros(0, np.int64), np.zeros(0), np.inf

    def distance(score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(reach - 2 * score, 0))

    start = float(distance(tree.rows[tree.pages[0].route] @ query))
    heap = [(max(0.0, start - tree.pages[0].radius), 0, start)]
    while heap and heap[0][0] <= limit:
        _, number, gap = heapq.heappop(heap)
        page = tree.pages[number]
        if page.children:
            for c in np.flatnonzero(np.abs(gap - page.to_parent) - page.radii <= limit):
                found = float(distance(tree.rows[page.routes[c]] @ query))
                least = max(0.0, found - page.radii[c])
                if least <= limit:
                    heapq.heappush(heap, (least, page.children[c], found))
            continue
        near = page.low + np.flatnonzero(np.abs(gap - page.to_parent) <= limit)
        near = near[tree.ids[near] != query_id]
        score = tree.rows[near] @ query
        if len(scores) == k:
            better = score >= scores[-1]
            near, score = near[better], score[better]
        if len(near):
            ids, scores = np.concatenate([ids, tree.ids[near]]), np.concatenate([scores, score])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                limit = float(distance(scores[-1])) + SLIP * (1 + np.sqrt(reach))
    return ids, scores
