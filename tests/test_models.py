"""Tests for the models, using synthetic traffic with known patterns and held-out splits of a recorded dataset."""

import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from clickmill.models import day_shapes, forecast, robots
from clickmill.plans import models
from tests.support import (
    frame,
    make_history_row,
    make_request,
    collect_sorted_rows,
    write_tables,
)

SECONDS_PER_HOUR = 3600


def make_hourly_history_rows(click_counts):
    """Build click history rows from a mapping of (url, hour) to click count."""
    return [
        make_history_row(hour * SECONDS_PER_HOUR + 1, url)
        for (url, hour), count in click_counts.items()
        for _ in range(count)
    ]


def area_under_roc(labeled_scores):
    """Compute ROC AUC by comparing every robot score with every human score."""
    robot_scores, human_scores = (
        np.array([score for score, label in labeled_scores if label == is_robot])
        for is_robot in (True, False)
    )
    return (np.sign(robot_scores[:, None] - human_scores).mean() + 1) / 2


def test_each_url_is_assigned_to_nearest_centroid(spark, folder):
    rng = random.Random(8)
    url_specs = [
        (f"/{i}", rng.randrange(24), rng.randrange(24, 90)) for i in range(150)
    ]
    clicks = Counter(
        (url, int(rng.gauss(peak + 48, 3)))
        for url, peak, count in url_specs
        for _ in range(count)
    )
    clicks.update({("", 7): 12, ("", 3): 12, ("/quiet", 0): 23, (None, 0): 50})
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for (url, hour), count in clicks.items():
        hourly_counts[url][hour % 24] += count
    actual = collect_sorted_rows(
        models.url_day_shape_clusters(
            spark, write_tables(folder, click_history=make_hourly_history_rows(clicks))
        )
    )
    eligible_urls = sorted(hourly_counts.keys() - {"/quiet", None})
    assert [row[:3] for row in actual] == [
        (url, hourly_counts[url].sum(), hourly_counts[url].argmax())
        for url in eligible_urls
    ]
    profiles = np.array(
        [hourly_counts[url] / hourly_counts[url].sum() for url in eligible_urls]
    )
    clusters = np.array([cluster for *_, cluster, _ in actual])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters)
    assert [distance for *_, distance in actual] == pytest.approx(distances.min(axis=1))


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, folder):
    history = make_hourly_history_rows({("/a", 1): 24, ("/b", 25): 48, ("/c", 2): 30})
    first, second, third = collect_sorted_rows(
        models.url_day_shape_clusters(
            spark, write_tables(folder, click_history=history)
        )
    )
    assert first[3] == second[3] != third[3]
    assert first[4] == second[4] == third[4] == 0


def test_forecast_learns_seasonality_despite_outlier_without_test_leakage(
    spark, tmp_path
):
    seasonal_clicks = {
        ("/a", hour): 8 if hour % 24 in range(9, 17) else 0
        for hour in range(28 * 24 + 10)
    }
    edge_case_clicks = {("/a", 100): 2000, (None, 5): 3, ("/unlisted", 5): 3}
    lookup = [("/a",), ("/a",), ("/never",), ("",), (None,)]

    def run_forecast(name, clicks):
        (tmp_path / name).mkdir()
        data_dir = write_tables(
            str(tmp_path / name),
            click_history=make_hourly_history_rows(clicks),
            url_lookup=lookup,
        )
        return collect_sorted_rows(models.hourly_click_forecast(spark, data_dir))

    actual = run_forecast("usual", seasonal_clicks | edge_case_clicks)
    test_hours = range(21 * 24, 28 * 24)
    expected = [
        (url, hour * SECONDS_PER_HOUR, seasonal_clicks.get((url, hour), 0))
        for url in ("/a", "/never")
        for hour in test_hours
    ]
    assert [row[:3] for row in actual] == expected
    assert {(url, mean) for url, *_, mean, _ in actual} == {
        ("/a", (21 * 64 + 2000) / (21 * 24)),
        ("/never", 0),
    }
    assert all(abs(predicted - clicks) <= 1 for _, _, clicks, _, predicted in actual)
    perturbed = run_forecast(
        "disturbed",
        seasonal_clicks | edge_case_clicks | {("/a", hour): 40 for hour in test_hours},
    )
    assert [row[3:] for row in perturbed] == [row[3:] for row in actual]


def test_forecast_beats_mean_baseline_on_recorded_data(spark, large_data):
    hourly_rows = np.array(
        collect_sorted_rows(
            models.hourly_click_forecast(spark, large_data),
            "actual",
            "baseline",
            "forecast",
        )
    )
    actual, baseline, predicted = hourly_rows.T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() <= 0.9 * abs(baseline - actual).sum()


def test_only_spikes_and_outages_are_anomalous(spark, folder):
    rng, hours = random.Random(6), range(3, 7 * 24)
    clicks = {
        ("/busy", hour): rng.randrange(35, 60) if hour % 24 > 6 else 0 for hour in hours
    }
    clicks |= {
        ("/busy", 36): 0,
        ("/busy", 60): 900,
        ("", 50): 100,
        ("/quiet", 50): 99,
        (None, 3): 200,
    }
    actual = collect_sorted_rows(
        models.hourly_traffic_anomalies(
            spark, write_tables(folder, click_history=make_hourly_history_rows(clicks))
        )
    )

    def make_expected_row(url, hour):
        baseline = median(
            clicks.get((url, other_hour), 0)
            for other_hour in hours
            if other_hour % 24 == hour % 24
        )
        is_anomaly = (url, hour) in {("/busy", 36), ("/busy", 60), ("", 50)}
        return (
            url,
            hour * SECONDS_PER_HOUR,
            clicks.get((url, hour), 0),
            baseline,
            is_anomaly,
        )

    assert actual == [
        make_expected_row(url, hour) for url in ("", "/busy") for hour in hours
    ]


def generate_browsing_requests():
    """Generate web requests in which every third visitor is a robot.

    Robots use a browser user agent, but have shorter gaps between requests and rarely send a referrer.
    """
    rng, requests = random.Random(9), []
    for visitor in range(150):
        is_robot = visitor % 3 == 0
        time = rng.randrange(50_000)
        for _ in range(rng.randrange(2, 12)):
            time += rng.expovariate(1 / (3 if is_robot else 60))
            referrer = None if rng.random() < (0.8 if is_robot else 0.3) else "/a"
            requests.append(
                make_request(len(requests), time, referrer=referrer, visitor=visitor)
            )
    return requests + [
        make_request(-1, 0, None, visitor=-7, status=None, agent=None),
        make_request(-2, 0, visitor=None),
    ]


def test_robot_classifier_uses_only_training_labels(spark, tmp_path):
    requests = generate_browsing_requests()

    def score_visitors(name, label_fn):
        (tmp_path / name).mkdir()
        labels = [(visitor, label_fn(visitor)) for visitor in [*range(140), 999]]
        data_dir = write_tables(
            str(tmp_path / name),
            web_requests=requests + requests[:50],
            visitor_labels=labels,
        )
        return collect_sorted_rows(models.robot_visitor_scores(spark, data_dir))

    actual = score_visitors("true", lambda visitor: visitor % 3 == 0)
    request_counts = Counter(row[3] for row in requests if row[3] is not None)
    subsets = {visitor: "train" if visitor % 5 else "test" for visitor in range(140)}
    assert [row[:3] for row in actual] == [
        (visitor, n, subsets.get(visitor, "unlabelled"))
        for visitor, n in sorted(request_counts.items())
    ]
    assert all(0 <= score <= 1 for *_, score in actual)
    assert (
        area_under_roc(
            [
                (score, visitor % 3 == 0)
                for visitor, _, subset, score in actual
                if subset == "test"
            ]
        )
        >= 0.9
    )
    with_flipped_test_labels = score_visitors(
        "false", lambda visitor: (visitor % 3 == 0) != (visitor % 5 == 0)
    )
    assert [score for *_, score in with_flipped_test_labels] == pytest.approx(
        [score for *_, score in actual]
    )


@pytest.mark.parametrize("labels", [[(1, True), (2, False)], [(1, True)], []])
def test_visitors_with_identical_features_get_same_score(spark, folder, labels):
    write_tables(
        folder,
        web_requests=[make_request(visitor, 0, visitor=visitor) for visitor in (1, 2)],
        visitor_labels=labels,
    )
    (first,), (second,) = collect_sorted_rows(
        models.robot_visitor_scores(spark, folder), "robot_score"
    )
    assert 0 < first == second < 1


def test_robot_classifier_meets_auc_threshold_on_held_out_recorded_data(
    spark, large_data
):
    labels_df = spark.read.parquet(f"{large_data}/visitor_labels.parquet")
    test_df = (
        models.robot_visitor_scores(spark, large_data)
        .filter("subset = 'test'")
        .join(labels_df, "visitor_id")
    )
    auc = area_under_roc(collect_sorted_rows(test_df, "robot_score", "is_robot"))
    assert auc >= 0.8
    assert robots.compute_roc_auc(test_df).first().area_under_roc == pytest.approx(
        auc, abs=1e-9
    )


def test_roc_auc_counts_ties_as_half(spark):
    scored_df = frame(
        spark,
        "robot_score double, is_robot boolean",
        [(0.9, True), (0.5, True), (0.5, False)],
    )
    assert collect_sorted_rows(robots.compute_roc_auc(scored_df)) == [(2, 1, 0.75)]


def test_label_overrides_score_in_daily_counts_by_visitor_type(spark, folder):
    requests = generate_browsing_requests()
    labels = {
        visitor: visitor % 3 == 0 or visitor == 1 for visitor in [*range(150), -7]
    }
    write_tables(folder, web_requests=requests * 2, visitor_labels=list(labels.items()))
    counts_by_label = Counter(
        labels.get(row[3]) for row in requests if row[4] is not None
    )
    actual = collect_sorted_rows(
        models.daily_counts_without_robots(spark, folder),
        "url",
        "by_people",
        "by_robots",
        "anonymous",
    )
    assert actual == [
        ("/a", counts_by_label[False], counts_by_label[True], counts_by_label[None])
    ]


def test_url_templates_keep_static_segments_and_replace_ids_and_slugs(spark, folder):
    words = "amber birch cedar dune elm fern gorse heath iris".split()
    urls = [
        *(f"/item/{i}?ref=x" for i in range(10)),
        *(f"/Blog/{word}/" for word in words),
        *(f"/shop/{word}-{i}/reviews" for i, word in enumerate(words)),
        *(f"/item/{'new' if i % 2 else 'old'}/{i}/photos" for i in range(10)),
        *(f"/item/{age}/{i}" for age in ("new", "old") for i in range(8)),
        *["/blog/elm"] * 50,
        *["/about", "/rare/7", "", "//", None],
    ]
    templates_df = models.url_template_mining(
        spark,
        write_tables(folder, click_history=[make_history_row(0, url) for url in urls]),
    )
    assert collect_sorted_rows(templates_df) == [
        ("/", 2, 1, 2, "/"),
        ("/about", 1, 1, 1, "/about"),
        ("/blog/{slug}", 59, 9, 10, "/blog/elm"),
        ("/item/new/{id}", 8, 8, 8, "/item/new/0"),
        ("/item/old/{id}", 8, 8, 8, "/item/old/0"),
        ("/item/{id}", 10, 10, 10, "/item/0"),
        ("/item/{slug}/{id}/photos", 10, 10, 10, "/item/new/1/photos"),
        ("/rare/7", 1, 1, 1, "/rare/7"),
        ("/shop/{slug}-{id}/reviews", 9, 9, 9, "/shop/amber-0/reviews"),
    ]


def test_few_url_templates_cover_all_recorded_clicks(spark, large_data):
    history_df = spark.read.parquet(f"{large_data}/click_history.parquet")
    templates = np.array(
        collect_sorted_rows(
            models.url_template_mining(spark, large_data), "clicks", "urls"
        )
    )
    assert tuple(templates.sum(axis=0)) == tuple(
        history_df.selectExpr("count(url)", "count(DISTINCT url)").first()
    )
    assert len(templates) <= 0.05 * templates[:, 1].sum()


def test_roc_auc_does_not_treat_nearly_equal_scores_as_ties(spark):
    scored_df = frame(
        spark, "robot_score double, is_robot boolean", [(2e-9, True), (1e-9, False)]
    )
    assert collect_sorted_rows(robots.compute_roc_auc(scored_df)) == [(1, 1, 1.0)]


def test_oldest_weeks_contribute_to_weekly_rates(spark):
    urls_df = frame(spark, "url_lookup", [("/a",)])
    hours = range(13 * 168)
    hourly_rows = [
        ("/a", hour, 20 if hour < 4 * 168 and hour % 24 == 9 else 10) for hour in hours
    ]
    rates_df = forecast.fit_weekly_rates(
        urls_df,
        frame(spark, "url string, hour_no bigint, clicks bigint", hourly_rows),
        hours,
    )
    rate_by_hour = dict(collect_sorted_rows(rates_df, "hour_of_week", "rate"))
    assert rate_by_hour[9] / rate_by_hour[8] == pytest.approx(17 / 13, rel=0.01)


def test_fit_centroids_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(day_shapes, "_MAX_ITERATIONS", 1)
    profiles_df = frame(
        spark, "shape array<double>", [([float(i)],) for i in range(100)]
    )
    with pytest.raises(RuntimeError, match="not converged"):
        day_shapes.fit_centroids(profiles_df)
