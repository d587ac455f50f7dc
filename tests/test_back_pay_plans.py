"""Query plan tests for selecting the reports whose pay must be recalculated."""

from unittest.mock import patch

from pytest import approx

from haulpay.analytics import back_pay
from tests.builders import settings, trips
from tests.test_plans import count_shuffles_with_column


def test_small_report_list_is_broadcast_to_avoid_shuffling_trips(spark, rules):
    unmeasured_trip = {"km": "440", "km_per_l": ""}
    trips_df = trips(
        spark,
        *(unmeasured_trip | {"job_no": f"job {max(n, 2)}"} for n in range(20_000)),
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}),
        patch.object(back_pay, "stage", wraps=back_pay.stage) as stage_spy,
    ):
        adjustments_df = back_pay.compute_duplicate_line_adjustments(trips_df, rules)
        assert count_shuffles_with_column(stage_spy.call_args.args[0], "job_no") == 0
    # Three duplicate lines were each paid half of 100 litres; the deduplicated line is paid in full.
    assert [row.adjustment for row in adjustments_df.collect()] == [approx(-1500)]
