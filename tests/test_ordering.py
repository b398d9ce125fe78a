import itertools
import random

import pytest
from pyspark.sql import functions as F

from stormledger.operators import ordering
from stormledger.operators.components import (
    connected_components,
    grid_connected_components,
)
from stormledger.session import create_small_df
from tests.comparing import ordered


def test_row_numbers_are_consecutive_across_partitions_with_skewed_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice([50, rng.randint(0, 100)]), rng.choice("ab"))
        for row_id in range(5_000)
    ]
    df = create_small_df(spark, rows, "id long, score int, kind string")
    order_by = [F.desc("score"), "id"]
    rows.sort(key=lambda row: (-row[1], row[0]))

    numbered = ordering.with_row_number(df, "position", order_by)
    assert ordered(numbered) == ordered(
        (*row, position) for position, row in enumerate(rows, 1)
    )
    assert (
        max(
            size
            for _, size in numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1_250
    )

    expected_by_kind = [
        (*row, n)
        for kind in "ab"
        for n, row in enumerate((row for row in rows if row[2] == kind), 1)
    ]
    assert ordered(
        ordering.with_row_number(df, "position", order_by, within="kind")
    ) == ordered(expected_by_kind)


def test_top_k_breaks_ties_by_code_point_and_puts_nulls_last(spark):
    rows = [
        ("none", None),
        ("É", 1.0),
        ("a", 1.0),
        ("Z", 1.0),
        ("😀", 1.0),
        ("￮", 1.0),
        ("low", -5.0),
    ]
    ranked = ordering.top_k(
        create_small_df(spark, rows, "city string, value double"), "city", "value", 10
    )
    assert ordered(ranked.select("rank", "city")) == list(
        enumerate(["Z", "a", "É", "￮", "😀", "low", "none"], 1)
    )


def groups(labels):
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    return sorted(sorted(nodes) for _, nodes in components)


def find_components(nodes, get_neighbours):
    components, unvisited = [], set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        components.append(sorted(component))
    return sorted(components)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    chain_edges = [(n, n + 1) for n in range(999)]
    star_edges = [(2_000, n) for n in range(2_001, 2_500)]
    edges = create_small_df(
        spark,
        [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-1, -2), (-1, -1)],
        "a long, b long",
    )
    assert groups(connected_components(edges)) == [
        [-2, -1],
        list(range(1_000)),
        list(range(2_000, 2_500)),
    ]


@pytest.mark.parametrize("block_side", [1, 4, 64])
def test_grid_connected_components_matches_flood_fill(spark, block_side):
    rng = random.Random(block_side)
    random_cells = {tuple(rng.randint(-10, 10) for _ in range(3)) for _ in range(800)}
    cells = list(
        random_cells
        | {(n, 30 + n % 2, -n) for n in range(200)}
        | {(10**15, -(10**15), 0)}
    )
    node_ids = {cell: node for node, cell in enumerate(cells)}

    def get_neighbours(node):
        return map(
            node_ids.get,
            itertools.product(
                *((coord - 1, coord, coord + 1) for coord in cells[node])
            ),
        )

    df = create_small_df(
        spark,
        [(node, *cell) for cell, node in node_ids.items()],
        "node long, x long, y long, z long",
    )
    assert groups(
        grid_connected_components(df, ["x", "y", "z"], block_side)
    ) == find_components(node_ids.values(), get_neighbours)
