"""Validate models against reference solutions, or against simple baselines on held-out days."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from daybook.models.churn import churn_prediction
from daybook.models.embeddings import (
    nearest_products,
    product_embeddings,
    run_product_embeddings,
)
from daybook.models.forecast import active_users_forecast
from daybook.models.propensity import save_propensity
from daybook.models.recommendations import product_recommendations
from daybook.models.segments import device_segments
from daybook.models.unusual import detect_anomalous_devices
from daybook.reports.products.affinity import saved_looks
from daybook.statements import load_statement
from tests.rows import (
    KEY,
    ALLOWLIST,
    assert_same_rows,
    day,
    make_event,
    frame,
    query_duckdb,
    collect_tuples,
    write_export,
)

ACTIVE_EVENTS_SQL = (
    f"(FROM ({load_statement('timely_events')}) WHERE f_device_id IS NOT NULL)"
)
PRODUCT_USES_SQL = (
    f"(FROM ({load_statement('product_uses')}) WHERE f_device_id IS NOT NULL)"
)
MAY, CUTOFF = date(2024, 5, 1), date(2024, 5, 10)


def area_under_roc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def table(export, sql):
    return query_duckdb(export.folder, sql).to_pandas()


@pytest.mark.parametrize("name", ["awkward", "sf0.01"])
def test_forecast_matches_least_squares_fit(exports, name):
    export = exports[name]
    received_dates = table(export, "SELECT received_date FROM app_events").received_date
    days = pd.date_range(
        received_dates.min(), received_dates.max() + timedelta(days=14)
    )
    design_matrix = np.column_stack([np.arange(len(days)), np.eye(7)[days.weekday]])
    daily_sql = f"SELECT country, date, count(DISTINCT f_device_id) AS n FROM {ACTIVE_EVENTS_SQL} GROUP BY ALL"
    expected = []
    for country, series in table(export, daily_sql).groupby("country"):
        users = series.set_index("date").n.reindex(days.date[:-44], fill_value=0)
        if users.any():
            predicted = (
                design_matrix[-44:] @ np.linalg.lstsq(design_matrix[:-44], users)[0]
            )
            expected += [
                (country, *row) for row in zip(days.date[-44:], predicted.tolist())
            ]
    assert_same_rows(active_users_forecast(export.events()), expected)


@pytest.mark.parametrize(("last_day", "rows"), [(42, 0), (43, 44)])
def test_forecast_requires_two_weeks_of_finalized_data(spark, last_day, rows):
    assert (
        active_users_forecast(
            frame(spark, [make_event(), make_event(on=last_day)])
        ).count()
        == rows
    )


def test_churn_model_beats_idle_days_baseline_and_is_calibrated(exports):
    scored = churn_prediction(exports["sf0.1"].events(), CUTOFF).toPandas()
    baseline_auc = area_under_roc(scored.churned, scored.days_idle)
    assert (
        area_under_roc(scored.churned, scored.churn_probability) > baseline_auc + 0.01
    )
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.05
    )


def test_future_events_affect_churn_labels_but_not_scores(exports):
    export = exports["awkward"]
    scored = churn_prediction(export.events(), CUTOFF)
    labels_sql = f"""
        SELECT f_device_id, min(age) FILTER (age >= 0) AS idle, NOT bool_or(age BETWEEN -14 AND -1)
        FROM (SELECT f_device_id, DATE '{CUTOFF}' - date AS age FROM {ACTIVE_EVENTS_SQL})
        GROUP BY ALL HAVING idle < 28
    """
    assert_same_rows(
        scored.drop("churn_probability"), query_duckdb(export.folder, labels_sql)
    )
    past_events = export.events().where(col("f_timestamp_day") <= CUTOFF.isoformat())
    scored_without_future = churn_prediction(past_events, CUTOFF)
    assert_same_rows(
        scored.drop("churned"), scored_without_future.drop("churned"), tolerance=1e-6
    )


def test_models_return_probabilities_without_training_data(spark):
    events = frame(spark, [make_event()])
    assert collect_tuples(churn_prediction(events, day(0))) == [("d", 0, True, 0.5)]
    assert collect_tuples(save_propensity(events, ALLOWLIST, day(0))) == [
        (day(0), "d", "A", False, 0.5)
    ]


def trials(export):
    return table(
        export,
        f"""
        SELECT date, f_device_id, product, bool_or(e_key = 'save') AS saved
        FROM {PRODUCT_USES_SQL} GROUP BY ALL HAVING bool_or(e_key = 'tryout')
        """,
    )


def test_propensity_model_beats_product_rate_baseline_and_is_calibrated(exports):
    export = exports["sf0.1"]
    scored = (
        save_propensity(export.events(), export.allowlist(), MAY).toArrow().to_pandas()
    )
    training = trials(export).query("date < @MAY")
    save_rates = scored["product"].map(training.groupby("product").saved.mean())
    baseline_auc = area_under_roc(
        scored.saved, save_rates.fillna(training.saved.mean())
    )
    assert area_under_roc(scored.saved, scored.save_probability) > baseline_auc + 0.02
    assert scored.save_probability.mean() == pytest.approx(
        scored.saved.mean(), abs=0.03
    )


def test_future_saves_affect_propensity_labels_but_not_scores(exports):
    export = exports["awkward"]
    scored = save_propensity(export.events(), export.allowlist(), MAY)
    expected = trials(export).query("date >= @MAY").itertuples(index=False)
    assert_same_rows(scored.drop("save_probability"), expected)
    is_past_or_tryout = (col("f_timestamp_day") < MAY.isoformat()) | (
        col("e_key") == "tryout"
    )
    scored_without_future_saves = save_propensity(
        export.events().where(is_past_or_tryout), export.allowlist(), MAY
    )
    assert_same_rows(
        scored.drop("saved"), scored_without_future_saves.drop("saved"), tolerance=1e-6
    )


@pytest.mark.parametrize("name", ["awkward", "sf0.1"])
def test_recommendations_are_complete_and_beat_popularity_baseline(exports, name):
    export = exports[name]
    pairs_sql = f"SELECT DISTINCT f_device_id, product FROM {PRODUCT_USES_SQL} WHERE e_key = 'tryout' AND date"
    history = table(export, f"{pairs_sql} < '{MAY}'")
    held_out = table(export, f"{pairs_sql} >= '{MAY}'")
    device_counts = history["product"].value_counts()
    candidates = [
        (-count, product) for product, count in device_counts.items() if count >= 3
    ]
    popular_products = [product for _, product in sorted(candidates)]
    candidates = set(popular_products)
    tried_by_device = (
        history[history["product"].isin(candidates)]
        .groupby("f_device_id")["product"]
        .agg(set)
    )

    result = (
        product_recommendations(export.events(), export.allowlist(), MAY)
        .toArrow()
        .to_pandas()
    )
    assert set(result.f_device_id) == set(tried_by_device.index)
    for device, recommendations in result.sort_values("place").groupby("f_device_id"):
        untried = candidates - tried_by_device[device]
        assert list(recommendations.place) == list(range(1, min(10, len(untried)) + 1))
        assert (
            recommendations["product"].is_unique
            and set(recommendations["product"]) <= untried
        )
        assert recommendations.score.is_monotonic_decreasing

    if name == "sf0.1":
        held_out_pairs = set(held_out.itertuples(index=False, name=None))
        baseline_pairs = {
            (device, product)
            for device, tried in tried_by_device.items()
            for product in [
                p for p in popular_products[: len(tried) + 10] if p not in tried
            ][:10]
        }
        assert len(
            held_out_pairs & set(zip(result.f_device_id, result["product"]))
        ) > 2 * len(held_out_pairs & baseline_pairs)


@pytest.mark.parametrize("untried", [0, 4, 25])
def test_recommends_remaining_products_when_device_tried_nearly_all(spark, untried):
    products = [f"P{i:03}" for i in range(400)]
    remaining = products[::16][:untried]
    events = [make_event(device=f"fan {i}", value="^".join(products)) for i in range(3)]
    events.append(
        make_event(
            value="^".join(product for product in products if product not in remaining)
        )
    )
    recommendations = product_recommendations(
        frame(spark, events), ALLOWLIST, day(1)
    ).collect()
    assert sorted(row.place for row in recommendations) == list(
        range(1, min(untried, 10) + 1)
    )
    assert {(row.f_device_id, row.product) for row in recommendations} == {
        ("d", p) for p in remaining[:10]
    }


def lloyd_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 8, replace=False)
    assignments = None
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(assignments, assignments := squared_distances.argmin(axis=1)):
            return squared_distances.min(axis=1).sum()
        for segment in np.unique(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)


@pytest.mark.parametrize("name", ["awkward", "sf0.1"])
def test_segments_converge_with_cost_close_to_reference_k_means(exports, name):
    export = exports[name]
    uses = table(
        export,
        f"""
        SELECT f_device_id, lower(split_part(map_key, '_', 1)) AS feature
        FROM ({load_statement("listed_entries")}) WHERE e_key = 'tryout' AND f_device_id IS NOT NULL
        """,
    )
    counts = pd.crosstab(uses.f_device_id, uses.feature)
    segments = device_segments(export.events(), export.allowlist())
    result = segments.toPandas().set_index("f_device_id")
    assert result.uses.to_dict() == counts.sum(axis=1).to_dict()
    points = counts.loc[result.index].to_numpy() / result.uses.to_numpy()[:, None]
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment]
    assert np.allclose(result.distance, assigned_distances, atol=1e-9)
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.98
    rng = np.random.default_rng(1)
    assert (result.distance**2).sum() <= 1.25 * min(
        lloyd_cost(points, rng) for _ in range(10)
    )


def test_identical_profiles_share_a_segment_with_fewer_than_eight_profiles(spark):
    events = [
        make_event(device="light"),
        make_event(device="heavy"),
        make_event(device="heavy", value=""),
    ]
    segments = device_segments(frame(spark, events), ALLOWLIST)
    assert_same_rows(segments, [("light", 1, 0, 0.0), ("heavy", 2, 0, 0.0)])


def test_classifies_injected_anomalies_without_flagging_normal_devices(spark):
    # All of these devices are synthetic.
    events = [
        make_event(on=day_offset, device=f"ordinary {i}", value=str(event_index))
        for i in range(60)
        for day_offset in range(1 + i % 5)
        for event_index in range(2 + i % 3)
    ]
    events += [make_event(device="shared", country=f"C{i}") for i in range(10)]
    events += [make_event(on=i % 3, device="bot", value=str(i)) for i in range(300)]
    events += [make_event(on=i % 4, device="replay") for i in range(24)]
    events += [make_event(on=i // 3, device="rig", value=str(i)) for i in range(900)]
    scored = detect_anomalous_devices(
        frame(spark, [*events, make_event(device=None), make_event(device="")])
    )
    assert scored.count() == 65
    assert dict(
        collect_tuples(scored.where("is_unusual").select("f_device_id", "suspicion"))
    ) == {
        "shared": "shared_id",
        "bot": "bot",
        "replay": "replayed_events",
        "rig": "test_rig",
    }


def test_placeholder_id_is_classified_as_shared_and_anomaly_rate_is_low(exports):
    scored = (
        detect_anomalous_devices(exports["sf0.1"].events())
        .toPandas()
        .set_index("f_device_id")
    )
    assert scored.suspicion["00000000-0000-0000-0000-000000000000"] == "shared_id"
    assert scored.is_unusual.mean() < 0.03


def test_embeddings_find_substitutes_that_never_cooccur(spark):
    looks = [
        make_event(
            name="save",
            value=f"lip {style} {shade}^blush {style} {blush}^liner {style}",
        )
        for style in "abcd"
        for shade in range(3)
        for blush in range(3)
    ]
    edge_cases = [
        make_event(name="save", value=v)
        for v in ("alone", "twin 1^twin 2^liner a", "^", None)
    ]
    vectors = product_embeddings(
        saved_looks(frame(spark, looks * 2 + edge_cases), ALLOWLIST), dimensions=8
    )
    by_product = dict(collect_tuples(vectors.select("product", "embedding")))
    assert len(by_product) == 31 and by_product["TWIN 1"] == by_product["TWIN 2"]
    assert by_product.pop("ALONE") == [0.0] * 8
    assert np.allclose(np.linalg.norm(list(by_product.values()), axis=1), 1)
    nearest = nearest_products(vectors, "LIP B 0", places=2)
    assert {row.product for row in nearest.collect()} == {"LIP B 1", "LIP B 2"}


def test_products_that_only_occur_together_share_an_embedding_at_any_stage(
    spark, tmp_path
):
    stages = ("tryout", "capture", "save")
    events = [
        make_event(name=name, value=f"{name} 1^{name} 2") for name in (*stages, "share")
    ] * 50
    folder = write_export(tmp_path, app_events=events, feature_keys=[(KEY,)])
    vectors = dict(
        collect_tuples(run_product_embeddings(spark, str(folder)).drop("looks"))
    )
    first_vectors, second_vectors = (
        np.array([vectors.pop(f"{s.upper()} {n}") for s in stages]) for n in "12"
    )
    assert not vectors and np.allclose(first_vectors, second_vectors)
    assert np.array_equal(first_vectors @ second_vectors.T > 0.99, np.eye(3))


def exact_factorisation(cooccurrences, dimensions):
    """Return unit-length embeddings from the leading eigenvectors of the full positive PMI matrix."""
    counts = cooccurrences.pivot(index="a", columns="b", values="looks").fillna(0)
    marginals = counts.sum().to_numpy()
    lift = counts.to_numpy() * marginals.sum() / np.outer(marginals, marginals)
    eigenvalues, eigenvectors = np.linalg.eigh(np.log(np.maximum(lift, 1)))
    embeddings = eigenvectors[:, -dimensions:] * eigenvalues[-dimensions:]
    return dict(
        zip(
            counts.index,
            embeddings / np.linalg.norm(embeddings, axis=1).clip(1e-12)[:, None],
        )
    )


def pair_accuracy(vectors, pairs):
    """Return the ROC AUC of embedding similarity on observed versus randomly shuffled pairs."""
    a, b = (np.stack(pairs[side].map(vectors)) for side in "ab")
    shuffled = np.random.default_rng(1).permutation(b)
    similarity = np.concatenate([(a * b).sum(axis=1), (a * shuffled).sum(axis=1)])
    return area_under_roc(np.arange(len(similarity)) < len(a), similarity)


def test_embeddings_match_exact_factorisation_auc_on_held_out_month(exports):
    export = exports["sf0.1"]
    training_events = export.events().where(col("f_timestamp_day") < MAY.isoformat())
    embeddings = product_embeddings(saved_looks(training_events, export.allowlist()))
    learned = dict(collect_tuples(embeddings.drop("looks")))
    pairs = table(
        export,
        f"""
        WITH saved AS MATERIALIZED (FROM ({load_statement("product_uses")}) WHERE e_key = 'save')
        SELECT x.product AS a, y.product AS b, count(*) FILTER (x.date < '{MAY}') AS looks,
            max(x.date) >= '{MAY}' AS saved_later
        FROM saved x JOIN saved y ON x.event_no = y.event_no AND x.product <> y.product
        GROUP BY ALL ORDER BY ALL
        """,
    )
    exact = exact_factorisation(pairs.query("looks > 0"), dimensions=24)
    held_out = pairs[pairs.saved_later & pairs.a.isin(exact) & pairs.b.isin(exact)]
    for eval_pairs in (held_out, held_out.query("looks == 0")):
        assert (
            pair_accuracy(learned, eval_pairs)
            > pair_accuracy(exact, eval_pairs) - 0.01
            > 0.5
        )
