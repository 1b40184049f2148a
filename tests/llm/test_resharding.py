from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.flows import min_cost_flow
from tallyward.llm.resharding import (
    files_as_shards,
    load_layout,
    plan_transfers,
    read_shards,
    reshard,
    row_size,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    random_text,
    to_sorted_tuples,
)


def stored(spark, output_dir, *row_batches):
    """Write each list of rows as one shard and return the layout, ordered by shard length."""
    for rows in row_batches:
        make_documents(spark, rows).coalesce(1).write.parquet(
            str(output_dir), mode="append"
        )
    return files_as_shards(spark.read.parquet(str(output_dir)))


def make_document_rows(doc_ids: range) -> list[tuple]:
    return [(doc_id, random_text(doc_id, 20 + doc_id % 30)) for doc_id in doc_ids]


def collect_shard_rows(spark, layout) -> list:
    return read_shards(spark, layout).withColumn("size", row_size()).collect()


def sum_sizes_by_shard(rows) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=16, max_size=16))
def test_min_cost_flow_solves_assignment_problems(costs):
    arcs = [(("a", n // 4), ("b", n % 4), 1, cost) for n, cost in enumerate(costs)]
    terminal_arcs = [
        arc for n in range(4) for arc in (("s", ("a", n), 1, 0), (("b", n), "t", 1, 0))
    ]
    flow = min_cost_flow(arcs + terminal_arcs, "s", "t")
    min_cost = min(
        sum(costs[4 * a + b] for a, b in enumerate(assignment))
        for assignment in permutations(range(4))
    )
    assert sum(flow.values()) == 12
    assert (
        sum(flow.get((tail, head), 0) * cost for tail, head, _, cost in arcs)
        == min_cost
    )


def test_transfer_plan_moves_only_surplus():
    assert plan_transfers({0: 70, 1: 10, 5: 20}, [40, 30, 30]) == {
        (0, 0): 40,
        (0, 1): 20,
        (0, 2): 10,
        (1, 1): 10,
        (5, 2): 20,
    }


def test_transfer_plan_is_optimal_for_large_shard_counts():
    sizes = {shard: 100 + shard % 201 for shard in range(20_100)}
    transfers = plan_transfers(sizes, [150] * 26_800)
    moved_bytes = sum(
        amount for (source, target), amount in transfers.items() if source != target
    )
    assert moved_bytes == sum(max(0, size - 150) for size in sizes.values())


def test_adding_shards_minimizes_data_movement_and_reuses_unaffected_files(
    spark, tmp_path
):
    row_batches = (
        make_document_rows(range(1500)),
        make_document_rows(range(1500, 1800)),
        make_document_rows(range(1800, 2000)),
    )
    old_layout = stored(spark, tmp_path / "old + new", *row_batches)
    new_layout = reshard(
        spark, old_layout, [1, 1, 1, 2], str(tmp_path / "new"), file_bytes=50_000
    )
    assert load_layout(spark, str(tmp_path / "new")) == new_layout
    old_rows = collect_shard_rows(spark, old_layout)
    new_rows = collect_shard_rows(spark, new_layout)

    unit_bytes = sum(row.size for row in old_rows) / 5
    assert sum_sizes_by_shard(new_rows) == pytest.approx(
        {0: unit_bytes, 1: unit_bytes, 2: unit_bytes, 3: 2 * unit_bytes}, rel=0.01
    )
    old_shard_by_id = {row.doc_id: row.shard for row in old_rows}
    moved_bytes = sum(
        row.size for row in new_rows if row.shard != old_shard_by_id[row.doc_id]
    )
    assert moved_bytes == pytest.approx(
        sum_sizes_by_shard(old_rows)[0] - unit_bytes, rel=0.01
    )
    assert (
        set(old_layout) & set(new_layout) == set(old_layout[1:]) and len(new_layout) > 8
    )
    assert to_sorted_tuples(row[:4] for row in new_rows) == to_sorted_tuples(
        row[:4] for row in old_rows
    )
    for shard, n_rows in Counter(row.shard for row in new_rows).items():
        assert sorted(row.slot for row in new_rows if row.shard == shard) == list(
            range(n_rows)
        )


def test_files_that_fit_are_reassigned_without_rewriting(spark, tmp_path):
    old_layout = stored(
        spark, tmp_path / "old", *([(doc_id, "same size")] for doc_id in range(4))
    )
    new_layout = reshard(spark, old_layout, [1, 1], str(tmp_path / "new"))
    assert {file.path for file in new_layout} == {file.path for file in old_layout}
    assert [file.shard for file in new_layout] == [0, 0, 1, 1] and not (
        tmp_path / "new/rows"
    ).exists()


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    texts = [
        random_text(0, 30) if n % 3 == 0 else random_text(1 + n % 400, 30)
        for n in range(1800)
    ]
    rows = list(enumerate(texts))
    old_layout = stored(spark, tmp_path / "old", rows[:1000], rows[1000:])
    new_rows = collect_shard_rows(
        spark,
        reshard(spark, old_layout, [1] * 8, str(tmp_path / "new"), together="text"),
    )
    shards_by_text = defaultdict(set)
    for row in new_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        random_text(0, 30)
    ]
    assert len(new_rows) == 1800 and max(
        sum_sizes_by_shard(new_rows).values()
    ) < 1.03 * min(sum_sizes_by_shard(new_rows).values())


def test_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    docs_df.coalesce(1).write.parquet(path := str(tmp_path / "old"))
    old_layout = files_as_shards(spark.read.parquet(path))
    new_layout = reshard(
        spark, old_layout, [0, 1, 1], str(tmp_path / "new"), together="text"
    )
    assert to_sorted_tuples(
        spark.read.parquet(*(file.path for file in new_layout))
    ) == to_sorted_tuples(docs_df)
    assert {row.shard for row in read_shards(spark, new_layout).collect()} == {1, 2}


def test_rejects_zero_total_capacity(spark, tmp_path):
    with pytest.raises(ValueError):
        reshard(spark, [], [0, 0], str(tmp_path))
