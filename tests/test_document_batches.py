"""Tests that report files are sent to Python workers in Arrow batches of a few megabytes."""

import pyarrow as pa
import pytest

from haulpay.operators.documents import extract_table_rows


@pytest.mark.parametrize(("own_size", "most_bytes"), [(None, 8 << 20), ("1m", 2 << 20)])
def test_parser_input_batches_stay_below_size_limit(
    spark, monkeypatch, own_size, most_bytes
):
    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    documents_df = session.range(100, numPartitions=1).selectExpr(
        "string(id) AS report_id", "repeat('x', 200000) AS html"
    )
    map_in_arrow = type(documents_df).mapInArrow

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    monkeypatch.setattr(
        type(documents_df),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, get_batch_sizes, "size bigint"),
    )
    assert (
        max(batch.size for batch in extract_table_rows(documents_df).collect())
        < most_bytes
    )
