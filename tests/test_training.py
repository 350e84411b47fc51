"""Test fitted trees against a brute-force reference, Spark ML on the raw rows, and holdout metrics."""

from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from hangarcast.domain import FEATURES
from hangarcast.model.exact import grow_exact_tree
from hangarcast.model.spark_ml import from_spark_model
from hangarcast.model.store import get_current_version, load_tree
from hangarcast.model.training import TreeSettings, fit_tree
from hangarcast.model.tree import Node, Tree
from hangarcast.operators.features import prepare_training_examples
from hangarcast.operators.tree_reports import raw_and_probability_areas
from hangarcast.plans import modelling
from hangarcast.plans.export import export_spark_ml_model
from hangarcast.queries import training
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    COMPLETE_FEATURES_FILTER,
    LABELLED_DAYS_CTES,
    build_query,
)
from tests import brute_force
from tests.brute_force import (
    impurity,
    read_examples,
    roc_area,
    split_examples,
    find_leaf,
)
from tests.builders import table, write_tables
from tests.compare import assert_rows, fetch_sql_rows


def sensor_auc(examples) -> float:
    return roc_area(
        [example.avg_sensor_val for example in examples],
        [example.num_label for example in examples],
    )


def tree_auc(tree: Tree, examples) -> float:
    return roc_area(
        [find_leaf(tree, row).probability for row in examples],
        [row.num_label for row in examples],
    )


def labelled_examples(data_dir: str, columns: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        build_query(
            *LABELLED_DAYS_CTES,
            f"SELECT {columns} FROM labelled WHERE {COMPLETE_FEATURES_FILTER}",
        ),
    )


@pytest.mark.parametrize("fleet", ["sample_fleet", "odd_fleet"])
def test_exact_tree_matches_brute_force(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    expected = brute_force.fit_exact_tree(read_examples(data_dir), max_depth=5, bins=32)
    assert_rows(training.exact_tree_growth(spark, data_dir), expected.nodes.values())


def test_exact_tree_breaks_ties_by_feature_order_and_lowest_threshold(spark):
    rows = [
        (n, float(n), n, n, float(n), "Maintenance" if n in (0, 3) else None)
        for n in range(4)
    ]
    tree = grow_exact_tree(
        prepare_training_examples(table(spark, "training_rows", rows)), max_depth=1
    )
    assert tree.root == Node("T", "flighthours", 0.0, 2, 2)


def test_saved_tree_has_exact_counts_and_impurity_no_worse_than_best_single_split(
    spark, odd_fleet, tmp_path
):
    tree = Tree(
        Node(*row)
        for row in training.saved_tree_nodes(spark, odd_fleet, str(tmp_path)).collect()
    )
    assert tree == load_tree(spark, str(tmp_path))
    examples = read_examples(odd_fleet)
    leaf_labels = [
        (find_leaf(tree, example).path, example.num_label) for example in examples
    ]
    for node in tree.nodes.values():
        label_counts = Counter(
            label for path, label in leaf_labels if path.startswith(node.path)
        )
        assert (
            (node.negatives, node.positives)
            == (label_counts[0], label_counts[1])
            != (0, 0)
        )
    best_split_impurity = min(
        sum(map(impurity, split_examples(examples, feature, threshold)))
        for feature in FEATURES
        for threshold in {getattr(example, feature) for example in examples}
    )
    assert (
        sum(2 * leaf.positives * leaf.negatives / leaf.size for leaf in tree.leaves)
        <= best_split_impurity
    )


def test_fit_on_aggregated_counts_matches_spark_ml_on_raw_rows(spark, larger_fleet):
    binned_features = {
        "flighthours": expr("least(floor(flighthours / 2), 5)"),
        "flightcycles": expr("greatest(least(flightcycles, 4), 1)"),
        "delays": expr("greatest(least(delays, 2), 0)"),
        "avg_sensor_val": expr("greatest(least(round(avg_sensor_val), 68), 56)"),
    }
    examples_df = FleetInputs(spark, larger_fleet).examples.withColumns(binned_features)
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples_df)
    spark_ml_tree = from_spark_model(
        DecisionTreeClassifier(labelCol="num_label", maxDepth=4).fit(assembled_df)
    )
    assert len(spark_ml_tree.leaves) > 2
    assert (
        fit_tree(examples_df, TreeSettings(max_depth=4, merge_leaves=True))
        == spark_ml_tree
    )
    unmerged_tree = fit_tree(examples_df, TreeSettings(max_depth=4))
    assert all(
        unmerged_tree.nodes[path] == node
        for path, node in spark_ml_tree.nodes.items()
        if not node.is_leaf
    )


def test_tree_can_split_on_rare_count_value(spark):
    rows = [
        (n, 5.0, 2, 3 if n < 5 else n % 2, 60.0, "Maintenance" if n < 5 else None)
        for n in range(1000)
    ]
    tree = fit_tree(prepare_training_examples(table(spark, "training_rows", rows)))
    assert [(leaf.negatives, leaf.positives) for leaf in tree.leaves] == [
        (995, 0),
        (0, 5),
    ]


@pytest.mark.parametrize("merge_leaves", [False, True])
@pytest.mark.parametrize(("label", "counts"), [("Maintenance", (0, 1)), (None, (1, 0))])
def test_single_example_produces_single_leaf(spark, merge_leaves, label, counts):
    examples_df = prepare_training_examples(
        table(spark, "training_rows", [(1, 5.0, 2, 0, 60.0, label)])
    )
    assert fit_tree(examples_df, TreeSettings(merge_leaves=merge_leaves)) == Tree(
        [Node.leaf("T", *counts)]
    )


def test_holdout_probabilities_use_only_training_rows(spark, odd_fleet):
    rows = training.tree_holdout_predictions(spark, odd_fleet).collect()
    assert sorted(row.row_id for row in rows) == sorted(
        example.row_id for example in read_examples(odd_fleet)
    )
    assert all(
        row.part == ("train" if row.row_id % 10 < 7 else "validation") for row in rows
    )
    for leaf, probability in {(row.leaf, row.probability) for row in rows}:
        train_labels = [
            row.num_label for row in rows if (row.leaf, row.part) == (leaf, "train")
        ]
        assert probability == pytest.approx(fmean(train_labels))


def test_retraining_evaluates_both_models_on_same_holdout_and_saves_best(
    spark, larger_fleet, tmp_path
):
    new, stored = sorted(
        training.retrain_and_promote(spark, larger_fleet, str(tmp_path)).collect()
    )
    holdout = [
        example for example in read_examples(larger_fleet) if example.row_id % 10 >= 7
    ]
    assert new.validation_rows == stored.validation_rows == len(holdout)
    assert stored.roc_area == pytest.approx(
        tree_auc(FleetInputs(spark, larger_fleet).load_tree(), holdout)
    )
    assert new.roc_area > sensor_auc(holdout) - 0.03
    assert (new.is_current, stored.is_current) == (
        new.roc_area > stored.roc_area,
        new.roc_area <= stored.roc_area,
    )
    assert tree_auc(load_tree(spark, str(tmp_path)), holdout) == pytest.approx(
        max(new.roc_area, stored.roc_area)
    )


def test_tree_is_promoted_only_if_strictly_better(spark, odd_fleet, tmp_path):
    examples_df = FleetInputs(spark, odd_fleet).examples
    current_tree = Tree([Node.leaf("T", 1, 1)])
    for expected_model in ("new", "stored"):
        report_df = modelling.retrain_and_promote(
            examples_df, current_tree, str(tmp_path)
        )
        assert_rows(report_df.filter("is_current").select("model"), [(expected_model,)])
        current_tree = load_tree(spark, str(tmp_path))


def test_cross_validation_saves_depth_with_best_mean_auc(spark, larger_fleet, tmp_path):
    rows = training.tree_depth_cross_validation(
        spark, larger_fleet, str(tmp_path)
    ).collect()
    assert sorted((row.max_depth, row.fold) for row in rows) == [
        (d, fold) for d in (3, 5, 8) for fold in range(3)
    ]
    examples = read_examples(larger_fleet)
    for row in rows:
        fold = [example for example in examples if example.row_id % 3 == row.fold]
        assert (row.train_rows, row.validation_rows) == (
            len(examples) - len(fold),
            len(fold),
        )
        assert row.roc_area > sensor_auc(fold) - 0.05
    best_depth = max(
        (3, 5, 8),
        key=lambda depth: fmean(row.roc_area for row in rows if row.max_depth == depth),
    )
    assert {row.max_depth for row in rows if row.chosen} == {best_depth}
    saved_tree = load_tree(spark, str(tmp_path))
    assert (saved_tree.root.size, max(leaf.depth for leaf in saved_tree.leaves)) == (
        len(examples),
        best_depth,
    )


def test_cross_validation_auc_matches_row_by_row_holdout_scoring(
    spark, odd_fleet, tmp_path
):
    examples_df = FleetInputs(spark, odd_fleet).examples
    report_df = modelling.cross_validate_depth(
        examples_df, str(tmp_path), depths=(1, 7), folds=2
    ).filter("fold = 0")
    tree = fit_tree(
        examples_df.filter("pmod(row_id, 2) != 0"), TreeSettings(max_depth=7)
    )
    holdout = [
        example for example in read_examples(odd_fleet) if example.row_id % 2 == 0
    ]
    expected = [(depth, tree_auc(tree.cut(depth), holdout)) for depth in (1, 7)]
    assert_rows(report_df.select("max_depth", "roc_area"), expected)


@pytest.mark.parametrize("fleet", ["larger_fleet", "odd_fleet"])
def test_exported_spark_ml_model_metrics_match_native_tree(
    spark, request, fleet, tmp_path
):
    data_dir = request.getfixturevalue(fleet)
    report_df = training.spark_ml_export(spark, data_dir, f"{tmp_path}/ml")
    tree = load_tree(spark, f"{tmp_path}/ml")
    holdout_df = FleetInputs(spark, data_dir).examples.filter("pmod(row_id, 10) >= 7")
    prob_metrics, raw_metrics = sorted(
        raw_and_probability_areas(holdout_df, tree).collect()
    )
    assert prob_metrics.roc_area == pytest.approx(tree_auc(tree, holdout_df.collect()))
    assert tree.root.size + prob_metrics.row_count == len(read_examples(data_dir))
    counts = len(tree.leaves), tree.root.size, prob_metrics.row_count
    assert_rows(
        report_df,
        [
            (
                *counts,
                raw_metrics.roc_area,
                raw_metrics.pr_area,
                prob_metrics.roc_area,
                prob_metrics.pr_area,
            )
        ],
    )


def test_export_reports_null_auc_for_single_class_data(spark, tmp_path):
    examples_df = prepare_training_examples(
        table(spark, "training_rows", [(n, 5.0, 2, 0, 60.0, None) for n in range(10)])
    )
    assert_rows(
        export_spark_ml_model(examples_df, f"{tmp_path}/ml"),
        [(1, 7, 3, None, None, None, None)],
    )


def test_walk_forward_trains_only_on_final_labels(spark, larger_fleet):
    examples = labelled_examples(
        larger_fleet,
        "date_trunc('month', timeid)::DATE, timeid + 7, avg_sensor_val, num_label",
    )
    report = training.walk_forward_validation(spark, larger_fleet).collect()
    assert [row.month_start for row in report] == sorted(
        {month for month, *_ in examples}
    )[1:]
    for row in report:
        holdout = [
            (mean, label)
            for month_start, _, mean, label in examples
            if month_start == row.month_start
        ]
        assert row.train_rows == sum(
            label_final_date < row.month_start for _, label_final_date, *_ in examples
        )
        assert row.validation_rows == len(holdout)
        assert row.roc_area > roc_area(*zip(*holdout, strict=True)) - 0.1


def test_unseen_aircraft_are_evaluated_separately(spark, larger_fleet):
    examples = labelled_examples(
        larger_fleet, "md5(aircraftid) < 'b333', avg_sensor_val, num_label"
    )
    report = training.unseen_aircraft_validation(spark, larger_fleet).collect()
    assert sorted(row.part for row in report) == ["train", "validation"]
    for row in report:
        means, labels = zip(
            *(
                rest
                for is_train, *rest in examples
                if is_train == (row.part == "train")
            ),
            strict=True,
        )
        assert (row.row_count, row.positives) == (len(labels), sum(labels))
        assert row.roc_area > roc_area(means, labels) - 0.1


def test_each_frequently_interrupted_subsystem_gets_its_own_labels_and_model(
    spark, odd_fleet, tmp_path
):
    report = training.trees_per_subsystem(spark, odd_fleet, str(tmp_path)).collect()
    assert_rows(
        [row[:3] for row in report],
        fetch_sql_rows(odd_fleet, training.SUBSYSTEM_LABEL_COUNTS_SQL),
    )
    for row in report:
        tree = load_tree(
            spark, modelling.subsystem_model_folder(str(tmp_path), row.subsystem)
        )
        assert (len(tree.leaves), tree.root.positives) == (row.leaves, row.positives)
        assert row.correct >= max(row.positives, row.row_count - row.positives)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (training.exact_tree_growth, 0),
        (training.saved_tree_nodes, 0),
        (training.spark_ml_export, 0),
        (training.tree_holdout_predictions, 0),
        (training.retrain_and_promote, 2),
        (training.tree_depth_cross_validation, 9),
        (training.walk_forward_validation, 0),
        (training.unseen_aircraft_validation, 0),
        (training.trees_per_subsystem, 0),
    ],
)
def test_training_without_examples_does_not_fail(spark, empty_fleet, query, rows):
    assert len(query(spark, empty_fleet).collect()) == rows


def test_validation_allows_invalid_labels_but_blocks_training_on_invalid_features(
    spark, tmp_path
):
    rows = [
        (row_id, 5.0, 2, 0, 60.0 + row_id % 2, "Maintenance" if row_id % 2 else "odd")
        for row_id in range(40)
    ]
    data_dir = write_tables(tmp_path, training_rows=rows)
    model_dir = f"{tmp_path}/model"
    passed_checks = [(name, 40, 0, None, "trained") for name in FEATURES]
    assert_rows(
        training.training_set_gate(spark, data_dir, model_dir),
        [*passed_checks, ("label", 40, 20, 0, "trained")],
    )
    write_tables(
        tmp_path, training_rows=[(77, float("inf"), 2, None, 60.0, "Maintenance")]
    )
    failed_checks_df = training.training_set_gate(spark, data_dir, model_dir).filter(
        "first_row_id = 77"
    )
    assert_rows(
        failed_checks_df,
        [(name, 41, 1, 77, "stopped") for name in ("flighthours", "delays")],
    )
    assert get_current_version(spark, model_dir) == 1


def test_all_classifiers_score_same_holdout_with_auc_comparable_to_sensor_baseline(
    spark, larger_fleet
):
    holdout = [row for row in read_examples(larger_fleet) if row.row_id % 10 >= 7]
    scores = training.compare_classifiers(spark, larger_fleet).collect()
    assert len(scores) == 4 * len(holdout)
    for model in ("tree", "forest", "boosted", "logistic"):
        _, row_ids, labels, probabilities, aucs = zip(
            *(row for row in scores if row.model == model), strict=True
        )
        assert_rows(
            zip(row_ids, labels, strict=True),
            [(row.row_id, row.num_label) for row in holdout],
        )
        assert list(set(aucs)) == pytest.approx([roc_area(probabilities, labels)])
        assert (
            aucs[0] > sensor_auc(holdout) - 0.05
            and 0 <= min(probabilities) <= max(probabilities) <= 1
        )


def test_classifier_comparison_is_empty_for_single_class_training_set(spark, tmp_path):
    rows = [
        (row_id, 5.0, 2, 0, 60.0, "Maintenance" if row_id == 7 else None)
        for row_id in range(10)
    ]
    assert training.compare_classifiers(
        spark, write_tables(tmp_path, training_rows=rows)
    ).isEmpty()
