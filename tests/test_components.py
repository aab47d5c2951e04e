import random

from ingestkit.operators.components import connected_components


def brute_force(links):
    label = {x: x for e in links for x in e if None not in e and e[0] != e[1]}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
    return sorted(label.items())


def test_random_graphs_and_odd_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3), (1000, 1001), (1000, 1001)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == brute_force(links)


def test_chain_of_a_thousand_is_one_component(spark):
    order = [f"id{i:04}" for i in range(1_000)]
    random.Random(5).shuffle(order)
    found = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a string, b string")).collect()
    assert len(found) == 1_000 and {r.component for r in found} == {"id0000"}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tables_of_earlier_steps_are_removed_and_others_stay(spark, tmp_path):
    from ingestkit.session import discard, materialize

    held, other = materialize(spark.range(5).toDF("a"), "held"), materialize(spark.range(5).toDF("a"), "other")
    spark.range(3).write.parquet(f"{tmp_path}/given")
    given = spark.read.parquet(f"{tmp_path}/given")
    discard(held, given)
    assert other.count() == 5 and given.count() == 3
    assert not spark._jvm.java.io.File(held.inputFiles()[0].removeprefix("file://")).exists()
