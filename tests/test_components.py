"""Connected components against a plain search, on small made-up graphs."""

import random

from tripwise.operators.components import connected_components


def _brute(links):
    found = {x: x for link in links for x in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found.get(a, a), found.get(b, b))
            for x in (a, b):
                if x in found and found[x] != low:
                    found[x], changed = low, True
    return found


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(500, x) for x in range(501, 560)] + [(7, 7), (1, 2), (2, 1), (1, 2)]
    links += [(rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(50)]
    rows = connected_components(spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == _brute(links)
    assert len(rows) == len({r["node"] for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
