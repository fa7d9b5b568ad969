"""Test shuffle behaviour when building the funnel from the raw event history."""

from daybook.plans.features import run_feature_init
from tests.test_execution import steps
from tests.writes import (
    assert_raw_events_not_shuffled,
    write_single_funnel_export,
    written_plans,
)


def test_init_shuffles_only_aggregates_and_sorts_before_shuffle(spark, tmp_path):
    with written_plans() as plans:
        assert (
            run_feature_init(spark, write_single_funnel_export(tmp_path)).count() == 16
        )
    assert_raw_events_not_shuffled(plans)
    for plan in plans[-2:]:
        operators = [op for op in steps(plan) if op in ("Sort", "Exchange")]
        assert operators[-3:] == ["Sort", "Exchange", "Sort"]
