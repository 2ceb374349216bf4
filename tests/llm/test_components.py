"""Connected components against following links one at a time."""

from __future__ import annotations

import random

from vatstream.llm.components import connected_components


def _smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *[(500, i) for i in range(501, 560)], *[(i, 900) for i in range(860, 900)]]
    edges += [(-rng.randint(1, 60), -rng.randint(1, 60)) for _ in range(35)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _smallest_reachable(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
