"""Test that per-task memory for product pair counting stays bounded as the input grows."""

import random
import tracemalloc

import pyarrow as pa

from tillroll.operators.products import pair_counts


def baskets(
    num_baskets: int, basket_size: int, num_products: int, start_id: int = 0
) -> pa.Table:
    rng = random.Random(1)
    names = [f"Product {start_id + i}" for i in range(num_products)]
    return pa.table(
        {
            "product": [
                ", ".join(rng.sample(names, basket_size)) for _ in range(num_baskets)
            ]
        }
    )


def measure_pair_counting(
    batches, include_duplicates: bool = False
) -> tuple[int, int, float]:
    """Return a task's output row count, sum of pair counts and peak memory usage in MiB."""
    row_count = total = peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for counts in pair_counts._count_pairs_in_partition(
            include_duplicates, batches
        ):
            row_count, total = (
                row_count + len(counts),
                total + counts["basket_count"].sum().as_py(),
            )
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        return (
            row_count,
            total,
            (tracemalloc.get_traced_memory()[1] + peak_arrow_bytes) / 2**20,
        )
    finally:
        tracemalloc.stop()


def test_many_baskets_use_bounded_memory_and_emit_each_pair_once():
    row_count, total, peak_mib = measure_pair_counting(
        baskets(400_000, 5, 100).to_batches(10_000)
    )
    assert (row_count, total) == (100 * 101 // 2, 400_000 * 15)
    assert peak_mib < 48


def test_single_large_batch_uses_bounded_memory():
    _, total, peak_mib = measure_pair_counting(baskets(400_000, 5, 100).to_batches())
    assert total == 400_000 * 15
    assert peak_mib < 48


def test_large_baskets_with_duplicate_items_use_bounded_memory():
    duplicated = [
        f"{basket}, {basket}"
        for basket in baskets(12_000, 60, 100)["product"].to_pylist()
    ]
    _, total, peak_mib = measure_pair_counting(
        pa.table({"product": duplicated}).to_batches(10_000), True
    )
    assert total == 12_000 * (60 * 61 // 2) * 4
    assert peak_mib < 48


def test_high_product_cardinality_uses_bounded_memory():
    table = pa.concat_tables(baskets(10_000, 5, 10_000, i * 10_000) for i in range(20))
    _, total, peak_mib = measure_pair_counting(table.to_batches())
    assert total == 200_000 * 15
    assert peak_mib < 48
