"""Generate a small export with far more dirty data than the samples contain.

All rows are synthetic, and the malformed dates and ids are intentional. Low cardinality makes ties
and duplicates common, and the data is skewed: one device sends a third of the events.
"""

import random
from datetime import date, timedelta

LISTED_KEYS = [
    "lipstick_sku_guid",
    "lipstick_item_guid",
    "hairDye_sku_guid",
    "hairdye_sku_guid_list",
    "face_contour_item_guid_list",
    "eyewear_SKU_guid",
    "glitter",
]
UNLISTED_KEYS = [
    "nailcolor_sku_guid",
    "freckles_pattern_guid",
    "Lipstick_sku_guid",
    "mode",
    "",
    " ",
]
EVENT_NAMES = (
    ["tryout"] * 6
    + ["capture"] * 5
    + ["save"] * 5
    + ["launch", "Tryout", "save ", "", None]
)
COUNTRIES = ["US"] * 9 + ["JP", "JP", "All", "All", "us", "JP ", "", None]
OPERATING_SYSTEMS = ["ios"] * 9 + ["web", "All", "", None]
PRODUCT_IDS = ["a"] * 8 + [
    "A",
    "A",
    "b",
    "b",
    " a",
    "a ",
    "é",
    "É",
    "彩",
    "😀",
    "Ａ",
    "All",
    "",
    "a\n",
]
MALFORMED_DATES = [
    None,
    "",
    "unknown",
    "2024-02-30",
    "0000-00-00",
    "2024-3-9",
    " 2024-03-09",
    "2024-03-09 ",
    "2024-03-09\n",
    "2024-03-09T10:00",
    "09/03/2024",
    "٢٠٢٤-٠٣-٠٩",
    "1970-01-01",
    "9999-12-31",
]
DELAY_DAYS = [0] * 8 + [1, 1, 2, 6, 7, 8, 14, 29, 30]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate every export table, satisfying only the documented data contract."""
    dice = random.Random(seed)

    def generate_with_duplicates(make_row, count):
        rows = [make_row(dice) for _ in range(count)]
        return rows + dice.choices(rows, k=count // 5)

    events = generate_with_duplicates(_random_event, 2500)
    return {
        "app_events": events
        + [_make_redelivered_event(dice, row) for row in dice.sample(events, 200)],
        "feature_keys": [
            (key,) for key in [*LISTED_KEYS, LISTED_KEYS[0], "never_sent"]
        ],
        "feature_store": generate_with_duplicates(_count, 3000),
        "device_store": generate_with_duplicates(
            lambda dice: (*_random_store_dates(dice), _random_device_id(dice)), 300
        ),
        "event_count": generate_with_duplicates(_random_funnel_row, 1500),
        "active_users": generate_with_duplicates(_random_users_row, 150),
        "run_requests": [_random_request(dice, request_id) for request_id in range(80)],
    }


def _random_day(dice, start_date, n_days):
    """Sample a date from a clustered distribution with gaps of up to two weeks."""
    offsets = [
        offset for offset in range(n_days) if offset % 37 < 22 and offset % 5 != 3
    ]
    return start_date + timedelta(days=dice.choice(offsets + offsets[::6] * 8))


def _random_device_id(dice):
    return dice.choice(
        ["0000"] * 10 + [None, "", "D1"] + [f"d{dice.randrange(120)}"] * 17
    )


def _random_segment_value(dice):
    if dice.random() < 0.15:
        return dice.choice([None, "", "^", "^^", "^a", "a^^"])
    product_ids = dice.choices(PRODUCT_IDS, k=dice.choice([1, 1, 2, 3]))
    pair_id = dice.randrange(dice.choice([5, 150]))
    cooccurring_ids = [f"p{pair_id}", f"q{pair_id}"]
    return "^".join(product_ids + cooccurring_ids[: dice.choice([0, 0, 0, 1, 2, 2])])


def _random_event(dice):
    received_date = _random_day(dice, date(2024, 3, 1), 95)
    event_date = received_date - timedelta(days=dice.choice([*DELAY_DAYS, -1, 31]))
    raw_date = (
        dice.choice(MALFORMED_DATES) if dice.random() < 0.1 else event_date.isoformat()
    )
    keys = dice.sample(LISTED_KEYS + UNLISTED_KEYS, dice.randrange(6))
    segments = (
        None
        if dice.random() < 0.05
        else {key: _random_segment_value(dice) for key in keys}
    )
    dimensions = (
        dice.choice(COUNTRIES),
        dice.choice(OPERATING_SYSTEMS),
        _random_device_id(dice),
    )
    return (
        dice.choice(EVENT_NAMES),
        raw_date,
        segments,
        *dimensions,
        received_date,
        dice.choice(["am", "pm", "", None]),
    )


def _make_redelivered_event(dice, event):
    name, raw_date, segments, country, os_name, device_id, received_date, delivery = (
        event
    )
    reordered_segments = segments and dict(reversed(segments.items()))
    redelivery_date = received_date + timedelta(days=dice.choice([0, 1, 5]))
    return (
        name,
        raw_date,
        reordered_segments,
        country,
        os_name,
        device_id,
        redelivery_date,
        delivery,
    )


def _random_store_dates(dice):
    received_date = _random_day(dice, date(2024, 1, 1), 118)
    return received_date, received_date - timedelta(days=dice.choice(DELAY_DAYS))


def _count(dice):
    dimensions = (
        dice.choice(EVENT_NAMES),
        dice.choice(COUNTRIES),
        dice.choice(OPERATING_SYSTEMS),
    )
    key = dice.choice(LISTED_KEYS + LISTED_KEYS[:1] * 4 + UNLISTED_KEYS[:1])
    return (
        *_random_store_dates(dice),
        *dimensions,
        key,
        dice.choice(PRODUCT_IDS),
        dice.choice([1, 1, 2, 3 * 10**9]),
    )


def _random_published_date_and_flag(dice):
    day = _random_day(dice, date(2023, 12, 20), 125)
    return day, int(not (day.month in (1, 3) and dice.random() < 0.4))


def _random_funnel_row(dice):
    day, is_latest = _random_published_date_and_flag(dice)
    dimension_values = [
        ["US", "JP ", "All"],
        ["ios", "All"],
        ["lipstick", "All"],
        ["A", "", "All"],
    ]
    counts = dice.choices([0, 1, 1, 1, 2], k=3)
    return (
        day,
        *map(dice.choice, dimension_values),
        dice.choice(["sku", "item"]),
        *counts,
        is_latest,
    )


def _random_users_row(dice):
    day, is_latest = _random_published_date_and_flag(dice)
    duration = dice.choice(["daily", "daily", "weekly", "daily ", "monthly"])
    return day, duration, dice.randrange(3), dice.randrange(2), is_latest


def _random_request(dice, request_id):
    start = _random_day(dice, date(2024, 2, 20), 110)
    end = start + timedelta(days=dice.choice([-1, 0, 2, 9]))
    return (
        request_id,
        dice.choice([date(2024, 6, 1), date(2024, 3, 20), date(1989, 12, 31)]),
        dice.choice(["feature", "user"] * 3 + ["users", "User", " user", "", None]),
        dice.choice(["update"] * 5 + ["updates", "init", "initial", "Init", "", None]),
        dice.choice([start.isoformat()] * 4 + [dice.choice(MALFORMED_DATES[:-2])]),
        dice.choice(
            [end.isoformat()] * 3 + [None, "", dice.choice(MALFORMED_DATES[:-2])]
        ),
    )
