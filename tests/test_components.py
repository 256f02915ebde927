"""Connected components on a long chain, a star and separate pairs."""

from ledgerlens.operators.components import connected_components


def test_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(500)] + [(1000, 1000 + i) for i in range(1, 50)] + [(2001, 2000), (3000, 3000), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(501)} == {0}
    assert {found[1000 + i] for i in range(50)} == {1000}
    assert found[2001] == 2000 and found[3000] == 3000 and len(found) == 554
