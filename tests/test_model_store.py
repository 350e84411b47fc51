"""Tests for the decision tree's node table representation and model persistence."""

from pathlib import Path

import pytest

from hangarcast.errors import InvalidModelError, MissingInputError
from hangarcast.model.store import ServingModel, load_tree, save_tree, version_path
from hangarcast.model.tree import Node, Tree
from tests.builders import SMALL_TREE, random_tree, write_tables

NODES = list(SMALL_TREE.nodes.values())
OTHER_TREE = random_tree(seed=1, depth=3)


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        (NODES[1:], "no root"),
        (NODES[:-1], "lacks a threshold or a child"),
        ([*NODES, NODES[-1]], "twice"),
        ([*NODES, Node.leaf("TLL", 1, 1)], "hangs on no split"),
        ([*NODES, Node.leaf("T'", 1, 1)], "not a path"),
        ([NODES[0]._replace(feature="altitude"), *NODES[1:]], "unknown feature"),
        ([NODES[0]._replace(positives=-1), *NODES[1:]], "class counts"),
    ],
)
def test_rejects_invalid_tree(nodes, fault):
    with pytest.raises(InvalidModelError, match=fault):
        Tree(nodes)


def test_pruning_converts_splits_to_leaves():
    assert SMALL_TREE.cut(1).leaves == [Node.leaf("TL", 80, 20), Node.leaf("TR", 6, 14)]
    assert SMALL_TREE.cut(5) == SMALL_TREE


def test_rule_includes_only_tightest_bounds():
    subtree = [
        Node("TL", "avg_sensor_val", 60.0, 80, 20),
        Node.leaf("TLL", 70, 10),
        Node.leaf("TLR", 10, 10),
    ]
    tree = Tree([NODES[0], *subtree, *NODES[2:]])
    assert [tree.rule_of(tree.nodes[path]) for path in ("T", "TLL", "TLR", "TRL")] == [
        "true",
        "avg_sensor_val <= 60.0",
        "avg_sensor_val > 60.0 AND avg_sensor_val <= 65.0",
        "flighthours <= 2.0 AND avg_sensor_val > 65.0",
    ]


def test_loads_latest_version_by_default_and_older_version_by_path(spark, tmp_path):
    folder = str(tmp_path)
    assert [save_tree(spark, tree, folder) for tree in (SMALL_TREE, OTHER_TREE)] == [
        1,
        2,
    ]
    assert load_tree(spark, folder) == OTHER_TREE
    assert load_tree(spark, version_path(folder, 1)) == SMALL_TREE


def test_serves_previous_model_after_interrupted_save(spark, tmp_path):
    folder = str(tmp_path)
    save_tree(spark, SMALL_TREE, folder)
    model = ServingModel(spark, folder)
    incomplete_dir = Path(version_path(folder, 2))
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    model.refresh()
    assert load_tree(spark, folder) == model.tree == SMALL_TREE
    save_tree(spark, OTHER_TREE, folder)
    model.refresh()
    assert (model.version, model.tree) == (3, OTHER_TREE)


def test_untrained_tree_does_not_replace_saved_model(spark, tmp_path):
    for tree in (SMALL_TREE, Tree.untrained()):
        save_tree(spark, tree, str(tmp_path))
    assert load_tree(spark, str(tmp_path)) == SMALL_TREE


def test_untrained_tree_is_not_saved_or_loaded(spark, tmp_path):
    assert save_tree(spark, Tree.untrained(), f"{tmp_path}/model") is None
    with pytest.raises(MissingInputError):
        load_tree(spark, f"{tmp_path}/model")
    write_tables(tmp_path, stored_tree=Tree.untrained().nodes.values())
    with pytest.raises(InvalidModelError, match="no rows"):
        load_tree(spark, f"{tmp_path}/stored_tree.parquet")


def test_load_tree_raises_on_missing_model(spark, tmp_path):
    write_tables(tmp_path, stored_tree=[])
    Path(version_path(str(tmp_path / "unfinished"), 1)).mkdir(parents=True)
    for name in ("absent", "stored_tree.parquet", "unfinished"):
        with pytest.raises(MissingInputError, match="no saved model"):
            load_tree(spark, str(tmp_path / name))


def test_load_tree_rejects_oversized_node_table(spark, tmp_path):
    write_tables(tmp_path, stored_tree=random_tree(seed=1, depth=11).nodes.values())
    with pytest.raises(InvalidModelError, match="more than"):
        load_tree(spark, str(tmp_path / "stored_tree.parquet"))
