"""Connected components against a plain search, on small graphs."""

import random

import pytest

from tidewater.llm.components import connected_components


def plain_components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("at_once", [1 << 18, 150])
def test_components_match_a_plain_search(spark, at_once):
    picked = random.Random(3)
    links = [(i, i + 1) for i in range(-100, 100)] + [(picked.randrange(500, 900), picked.randrange(500, 900)) for _ in range(150)]
    picked.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(6), at_once).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_components(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_path_takes_few_jobs(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    spark.sparkContext.setJobGroup("components", "a long path")
    try:
        assert connected_components(links).filter("component = 0").count() == 301
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components")) <= 8
