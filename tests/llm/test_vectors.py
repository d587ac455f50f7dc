import numpy as np
import pytest

from haulpay.llm.vectors import sum_across_partitions


@pytest.mark.parametrize(
    ("exact", "values_at_once"), [(True, 1000), (True, 1), (False, 12)]
)
def test_sum_is_independent_of_reduction_tree_shape(spark, exact, values_at_once):
    scale = 2**70 + 1 if exact else 0.5

    def compute_partial_sums(batches):
        for batch in batches:
            ids = batch["id"].to_pylist()
            yield np.array([[len(ids), scale * sum(ids)], [0, -len(ids)]], object)

    df = spark.range(100, numPartitions=5).filter("id >= 30")
    total = sum_across_partitions(
        df, compute_partial_sums, (2, 2), exact, values_at_once
    )
    assert total.tolist() == [[70, scale * sum(range(30, 100))], [0, -70]]
