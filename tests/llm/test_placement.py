from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketlens.llm.numbering import numbered
from ticketlens.llm.placement import even_tree, place, with_region


def shards(docs, tree):
    return {r.doc_id: (r.region, r.rack, r.shard) for r in place(docs, tree).collect()}


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(20_000).withColumnRenamed("id", "doc_id")


def test_rows_follow_the_weights(ids):
    tree = {"a": {"x": {0: 1.0, 1: 3.0}, "empty": {7: 0.0}}, "b": {"y": {2: 4.0}, "z": {3: 2.0}}}
    found = defaultdict(int)
    for place_of in shards(ids, tree).values():
        found[place_of] += 1
    for key, share in {("a", "x", 0): 0.1, ("a", "x", 1): 0.3, ("b", "y", 2): 0.4, ("b", "z", 3): 0.2}.items():
        assert found.pop(key) == pytest.approx(20_000 * share, rel=0.1)
    assert not found


def test_a_new_region_moves_rows_only_into_itself(ids):
    tree = even_tree(3, 2, 2)
    before, after = shards(ids, tree), shards(ids, with_region(tree, "new", {"rack": {12: 1.0}}))
    moved = {after[k] for k in before if after[k] != before[k]}
    assert moved == {("new", "rack", 12)}
    with pytest.raises(ValueError):
        with_region(tree, "region 0", {"rack": {12: 1.0}})


def test_only_subtrees_whose_weight_changes_lose_or_gain_rows(ids):
    tree = even_tree(3, 2, 2)
    # Within one rack, weight moves from shard 0 to shard 1: every other rack keeps its weight.
    other = {**tree, "region 0": {**tree["region 0"], "rack 0": {0: 0.5, 1: 1.5}}}
    before, after = shards(ids, tree), shards(ids, other)
    assert {(before[k][2], after[k][2]) for k in before if after[k] != before[k]} == {(0, 1)}
    # A heavier shard makes its rack and region heavier: no other region gains a row.
    heavier = {**tree, "region 0": {**tree["region 0"], "rack 0": {0: 1.0, 1: 3.0}}}
    after = shards(ids, heavier)
    assert {after[k][0] for k in before if after[k] != before[k]} == {"region 0"}


def test_odd_rows_and_numbers_without_gaps(docs):
    placed = place(docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}), even_tree(2, 1, 2))
    assert placed.count() == docs.count()
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    rows = numbered(placed, ["doc_id", "text"], within=["shard"], into="slot").collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append((r.slot, r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    for found in by_shard.values():
        found.sort()
        assert [f[0] for f in found] == list(range(len(found))) and [f[1:] for f in found] == sorted(f[1:] for f in found)
    assert place(docs.limit(0), even_tree(1, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        place(docs, {"a": {"b": {0: 0.0}}})


def test_numbers_over_the_whole_table_and_null_groups(spark):
    df = spark.createDataFrame([(k % 7 or None, k) for k in range(5000)], "part int, k long").repartition(9, "k")
    assert [r.number for r in numbered(df, ["k"]).orderBy("k").collect()] == list(range(5000))
    rows = numbered(df, ["k"], within=["part"]).collect()
    assert all(r.number == r.k // 7 for r in rows if r.part is None)
    assert numbered(df.limit(0), ["k"]).count() == 0
