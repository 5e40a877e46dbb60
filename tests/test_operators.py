"""Test the generic operators against brute-force Python reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from creditweir.operators.components import connected_components
from creditweir.operators.distributions import describe_integers, compute_auc_ks
from creditweir.operators.logistic import fit_logistic_per_group
from creditweir.operators.running import RunningAggregate, with_running
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from tests.support import assert_same_rows, index_by_key, make_df, collect_rows

KEYS = ["hot", "hot", "hot", "a", "b", None]


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


@pytest.mark.parametrize("slices", ["place div 7", "0", "place", None])
def test_running_aggregates_are_independent_of_slicing(spark, settings, slices):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(KEYS),
            "place": position,
            "value": rng.choice([None, *range(-3, 4)]),
        }
        for position in [None, *range(300)]
    ]
    result_df = with_running(
        make_df(
            spark, rows, schemas.struct(key="string", place="bigint", value="bigint")
        ),
        ["key"],
        ["place"],
        slices,
        sum_before=RunningAggregate("sum", "value"),
        max_before=RunningAggregate("max", "value * place"),
        next_place=RunningAggregate("min", "place", "after"),
        total=RunningAggregate("sum", "value", "all"),
    )

    expected = []
    for group in group_rows(rows).values():
        for index, row in enumerate(group):
            factors = [(r["value"], r["place"]) for r in group[:index]]
            products = [math.prod(pair) for pair in factors if None not in pair]
            aggregates = {
                "sum_before": sum(r["value"] or 0 for r in group[:index]),
                "max_before": max(products, default=None),
                "next_place": min(
                    (r["place"] for r in group[index + 1 :]), default=None
                ),
                "total": sum(r["value"] or 0 for r in group),
            }
            expected.append(row | aggregates)
    assert_same_rows(collect_rows(result_df), expected)


def test_percentiles_are_exact_across_slices(spark):
    rng = random.Random(2)
    values = [
        None,
        -(2**62),
        -65537,
        -1,
        0,
        65535,
        65536,
        2**62,
        *range(100, 10**6, 9973),
    ]
    rows = [{"key": rng.choice(KEYS), "took": rng.choice(values)} for _ in range(600)]
    rows += [
        {"key": "unmeasured"},
        *({"key": "twenty", "took": n} for n in range(1, 21)),
    ]
    df = make_df(spark, rows, schemas.struct(key="string", took="bigint"))

    expected = []
    for key, group in group_rows(rows).items():
        durations = sorted(row["took"] for row in group if row.get("took") is not None)
        percentiles = {
            f"p{p}": durations[-(-p * len(durations) // 100) - 1] if durations else None
            for p in (1, 50, 95)
        }
        counts = {"row_count": len(group), "value_count": len(durations)}
        expected.append(
            {"key": key, "maximum": max(durations, default=None)} | percentiles | counts
        )
    assert_same_rows(
        collect_rows(describe_integers(df, ["key"], "took", (1, 50, 95))), expected
    )


def test_auc_and_ks_match_their_definitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    scores = [-math.inf, -0.0, 0.0, math.inf, *(rng.random() for _ in range(40))]
    rows = [
        {
            "key": rng.choice(KEYS),
            "score": rng.choice(scores),
            "label": rng.randrange(2),
        }
        for _ in range(400)
    ]
    expected = [{"key": "one class", "auc": None, "ks": None}]
    for key, group in group_rows(rows).items():
        negatives, positives = (
            np.array([r["score"] for r in group if r["label"] == y]) for y in (0, 1)
        )
        auc = np.mean(
            [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
        )
        ks = max(
            abs(np.mean(positives <= threshold) - np.mean(negatives <= threshold))
            for threshold in scores
        )
        expected.append({"key": key, "auc": auc, "ks": ks})

    rows.append({"key": "one class", "score": 0.5, "label": 1})
    df = make_df(
        spark, rows, schemas.struct(key="string", score="double", label="bigint")
    )
    assert_same_rows(
        collect_rows(compute_auc_ks(df, ["key"], "score", "label")), expected
    )


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1999, leaf) for leaf in range(1000, 1300)] + [(5000, 5000), (7, 7)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(260)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        {"node": n, "root": min(c)} for n, c in component_by_node.items() if n != min(c)
    ]

    rows = [{"a": a, "b": b} for a, b in edges]
    edges_df = make_df(spark, rows, schemas.struct(a="bigint", b="bigint"))
    with Scratch(spark) as scratch:
        assert_same_rows(
            collect_rows(connected_components(edges_df, scratch)), expected
        )


def test_logistic_regression_converges_even_with_separable_classes(spark):
    rng = random.Random(5)
    label_rules = {
        "noisy": lambda x, y: rng.random() < (x + y) / 2,
        "separable": lambda x, y: x > 0.5,
        "rare": lambda x, y: x > 0.995,
        "one label": lambda x, y: True,
    }
    rows = [
        {"key": key, "x": x, "y": y, "label": int(rule(x, y))}
        for key, rule in label_rules.items()
        for x, y in ((rng.random(), rng.random()) for _ in range(3000))
    ]
    rows += [
        {"key": "constant", "x": 1.0, "y": 1.0, "label": label} for label in (0, 1, 1)
    ]
    training_df = make_df(
        spark,
        rows,
        schemas.struct(key="string", x="double", y="double", label="bigint"),
    )

    models = index_by_key(
        fit_logistic_per_group(training_df, "key", ["x", "y"], "label"), "key"
    )

    assert set(models) == {"noisy", "separable", "rare", "constant"}
    for key, model in models.items():
        group = group_rows(rows)[key]
        features = np.array([[1, row["x"], row["y"]] for row in group])
        labels = np.array([row["label"] for row in group])
        weights = np.array(model["coefficients"])
        gradient = features.T @ (
            1 / (1 + np.exp(-features @ weights)) - labels
        ) + weights * [0, 1, 1]
        assert np.abs(gradient).max() < 1e-7
        assert (model["training_rows"], model["positives"]) == (
            len(group),
            labels.sum(),
        )
