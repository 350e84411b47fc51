"""Tests for daily scoring, request scoring and the maintenance planning reports."""

import math
import random
from collections import defaultdict
from itertools import compress

import pytest
from pyspark.sql.functions import array, expr

from hangarcast.errors import MissingInputError
from hangarcast.model.store import save_tree
from hangarcast.operators import alerts
from hangarcast.operators.features import filter_complete_rows, build_feature_rows
from hangarcast.operators.scoring import (
    answer_cases,
    answer_cases_as_asked,
    daily_risk_scores,
    parse_requests,
)
from hangarcast.queries import scoring, upkeep
from hangarcast.queries.fleet import FleetInputs
from hangarcast.runtime import create_local_df
from tests.brute_force import find_leaf
from tests.builders import (
    AIRCRAFT,
    OTHER_AIRCRAFT,
    SMALL_TREE,
    day,
    interruption_row,
    flown,
    random_tree,
    reading,
    request_row,
    table,
    write_tables,
)
from tests.compare import assert_rows


def run_answer_operator(spark, operator, requests, readings, utilization):
    answers_df = operator(
        parse_requests(table(spark, "scoring_requests", requests)),
        table(spark, "sensor_readings", readings),
        table(spark, "aircraftutilization", utilization),
        SMALL_TREE,
    )
    return answers_df.select(
        "request_id", "status", "avg_sensor_val", "probability", "verdict"
    )


def make_risks_df(spark, scores):
    rows = [
        (aircraft, day(offset), probability) for aircraft, offset, probability in scores
    ]
    return create_local_df(
        spark, rows, "aircraftid string, timeid date, probability double"
    )


@pytest.mark.parametrize("operator", [answer_cases, answer_cases_as_asked])
def test_request_gets_first_matching_status(spark, operator):
    readings = [reading(offset, 70.0) for offset in (1, 3, 4, 5)] + [
        reading(2, None),
        reading(6, 65.0),
    ]
    utilization = [flown(0), flown(2), flown(3, math.nan), flown(5, 2.0), flown(6)]
    utilization += [flown(4, 1.0), flown(4), flown(4, None)]
    requests = [request_row(i, i) for i in range(7)] + [
        request_row(7, "2024-02-30"),
        request_row(8, 4, None),
    ]
    expected = [
        (0, "no_sensor", None, None, None),
        (1, "no_kpi", 70.0, None, None),
        (2, "incomplete", None, None, None),
        (3, "incomplete", 70.0, None, None),
        (4, "scored", 70.0, 0.9, "Maintenance"),
        (5, "scored", 70.0, 0.5, "NonMaintenance"),
        (6, "scored", 65.0, 0.2, "NonMaintenance"),
        (7, "bad_date", None, None, None),
        (8, "no_sensor", None, None, None),
    ]
    assert_rows(
        run_answer_operator(spark, operator, requests, readings, utilization), expected
    )


def test_point_in_time_scoring_uses_only_data_available_at_request_time(spark):
    second = 1 / 86_400
    readings = [reading(0, 60.0, received=1), reading(0, 80.0, received=3 + 2 * second)]
    utilization = [flown(0, 1.0, loaded=2), flown(0, 9.0, loaded=4)]
    request_times = [1 - second, 1, 2, 3 + second, 3 + 2 * second, 4, 4]
    requests = [
        request_row(request_id, 0, asked=request_time)
        for request_id, request_time in enumerate(request_times)
    ]
    answers_df = run_answer_operator(
        spark, answer_cases_as_asked, requests, readings, utilization
    )
    assert [row[1:4] for row in sorted(answers_df.collect())] == [
        ("no_sensor", None, None),
        ("no_kpi", 60.0, None),
        ("scored", 60.0, 0.2),
        ("scored", 60.0, 0.2),
        ("scored", 70.0, 0.5),
        ("scored", 70.0, 0.9),
        ("scored", 70.0, 0.9),
    ]


@pytest.mark.parametrize("depth", [0, 3, 7])
def test_daily_risk_is_max_leaf_probability_across_rows(spark, depth):
    rng = random.Random(depth)
    tree = random_tree(seed=depth, depth=depth)
    readings_df = table(
        spark,
        "sensor_readings",
        [reading(n, float(rng.randint(54, 71))) for n in range(150)],
    )
    kpi_rows = [
        (rng.randrange(150), float(rng.randint(0, 13)), *rng.choices("01234", k=2))
        for _ in range(400)
    ]
    utilization_df = table(
        spark, "aircraftutilization", [flown(*row) for row in kpi_rows]
    )
    expected = defaultdict(float)
    for row in filter_complete_rows(
        build_feature_rows(readings_df, utilization_df)
    ).collect():
        expected[row.timeid] = max(
            expected[row.timeid], find_leaf(tree, row).probability
        )
    assert_rows(
        daily_risk_scores(readings_df, utilization_df, tree).drop("aircraftid"),
        expected.items(),
    )


def test_alert_episode_ends_on_day_without_alert_or_score(spark):
    scores = [
        (AIRCRAFT, n, p) for n, p in ((0, 0.6), (1, 0.9), (2, 0.5), (3, 0.7), (5, 0.8))
    ]
    scores.append((OTHER_AIRCRAFT, 4, 0.6))
    assert_rows(
        alerts.build_alert_episodes(
            make_risks_df(spark, scores),
            table(
                spark,
                "operationinterruption",
                [interruption_row(10), interruption_row(-1)],
            ),
        ),
        [
            (AIRCRAFT, day(0), day(1), 0.9, False),
            (AIRCRAFT, day(3), day(3), 0.7, True),
            (AIRCRAFT, day(5), day(5), 0.8, True),
            (OTHER_AIRCRAFT, day(4), day(4), 0.6, False),
        ],
    )


def test_watchlist_ranks_by_risk_then_recency_then_aircraft_id(spark):
    scores = [("b", 0, 0.9), ("b", 5, 0.2), ("a", 3, 0.6), ("C", 5, 0.6), ("B", 5, 0.6)]
    watchlist_df = alerts.build_watchlist(make_risks_df(spark, scores)).select(
        "risk_rank", "aircraftid", "age_days"
    )
    assert_rows(watchlist_df, [(1, "B", 0), (2, "C", 0), (3, "a", 2), (4, "b", 0)])


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_fleet_days,
        scoring.score_request_batch,
        upkeep.stream_daily_score,
        upkeep.stream_request_scoring,
    ],
)
def test_scoring_fails_fast_without_model(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path, sensor_readings=[], aircraftutilization=[], scoring_requests=[]
    )
    with pytest.raises(MissingInputError, match="no saved model"):
        query(spark, data_dir)
    assert not spark.streams.active


def test_warning_rule_matches_exactly_the_rows_in_its_leaf(spark, odd_fleet):
    fleet = FleetInputs(spark, odd_fleet)
    tree = fleet.load_tree()
    features_df = filter_complete_rows(
        build_feature_rows(fleet.readings, fleet.utilization)
    )
    rules = [tree.rule_of(leaf) for leaf in tree.leaves]
    expected = []
    for row in features_df.withColumn("holds", array(*map(expr, rules))).collect():
        leaf = find_leaf(tree, row)
        assert list(compress(tree.leaves, row.holds)) == [leaf]
        if leaf.probability > 0.5:
            expected.append((*row[:-1], leaf.probability, tree.rule_of(leaf)))
    assert expected
    assert_rows(scoring.warning_reasons(spark, odd_fleet), expected)


def test_same_day_alert_is_neither_false_alarm_nor_advance_warning(spark):
    scores = [(AIRCRAFT, 0, 0.9), (AIRCRAFT, 9, 0.2), (AIRCRAFT, 10, 0.9)]
    log_df = table(
        spark,
        "operationinterruption",
        [interruption_row(10), interruption_row(10.5), interruption_row(50)],
    )
    assert_rows(
        alerts.compute_threshold_tradeoff(make_risks_df(spark, scores), log_df),
        [(0.9, 2, 1, 0, 0.0), (0.2, 3, 1, 1, 0.5)],
    )


def test_query_uses_specified_model_path(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_readings=[reading(0, 70.0)], aircraftutilization=[flown(0)]
    )
    save_tree(spark, SMALL_TREE, f"{tmp_path}/model")
    watchlist_df = scoring.fleet_watchlist(
        spark, data_dir, model_path=f"{tmp_path}/model"
    )
    assert_rows(watchlist_df, [(AIRCRAFT, day(0), 0.9, "Maintenance", 0, 1)])
