"""Connected components, compared with a search through the whole graph."""

import random

from assay.llm.components import connected_components


def searched(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for node in sorted(near):
        reached = [] if node in root else [node]
        while reached:
            one = reached.pop()
            if one not in root:
                root[one] = node
                reached += near[one]
    return root


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.root for r in rows}


def test_random_graphs_paths_and_stars(spark):
    draw = random.Random(5)
    sparse = [(draw.randrange(400), draw.randrange(400)) for _ in range(220)]
    path = [(1000 + i, 1001 + i) for i in range(60)]
    star = [(2030, 2000 + i) for i in range(60)]
    edges = sparse + path + star + [(2, 1), (2, 1), (1, 2), (7, 7)]
    assert found(spark, edges) == searched(edges)


def test_no_edges_and_only_loops(spark):
    assert found(spark, []) == {} == found(spark, [(3, 3)])
