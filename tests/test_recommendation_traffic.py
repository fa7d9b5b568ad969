"""Test that the recommender trains on integer-encoded IDs and returns the original IDs."""

from daybook.models import recommendations
from tests.rows import ALLOWLIST, assert_same_rows, day, make_event, frame


def test_training_uses_only_integer_columns_and_ties_break_by_name(spark, monkeypatch):
    seen_dtypes = set()
    original_fit = recommendations._fit_groups

    def spy_fit_groups(history, devices):
        seen_dtypes.update(dtype for _, dtype in history.dtypes + devices.dtypes)
        return original_fit(history, devices)

    monkeypatch.setattr(recommendations, "_fit_groups", spy_fit_groups)
    events = frame(
        spark,
        [
            make_event(),
            *(make_event(device=device_id, value="z^a^m^b") for device_id in "xyz"),
        ],
    )
    result = recommendations.product_recommendations(events, ALLOWLIST, day(1))
    assert_same_rows(
        result.drop("score"), [("d", 1, "B"), ("d", 2, "M"), ("d", 3, "Z")]
    )
    assert seen_dtypes == {"int", "bigint"}
