"""Test alternating least squares against a reference solver that handles one ID at a time."""

import math
import os
import subprocess
import sys
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.comparison import rows_of, run_sql
from tillwise.functions.matrices import Penalty, ridge_by_lookup
from tillwise.operators.als import by_broadcast, by_joins
from tillwise.operators.als import training as als
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import (
    add_random_holdout,
    build_interactions,
    aggregate_pair_totals,
)
from tillwise.plans import recommender_training as training
from tillwise.plans.recommender_training_sql import DENSE_IDS, INTERACTIONS
from tillwise.settings import RecommenderSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

REG_PARAM = 0.1
CUSTOMER, PRODUCT = 0, 1


def load_ratings(data_dir):
    rows = run_sql(INTERACTIONS, data_dir).to_pylist()
    return {(row["customer_id"], row["product_id"]): row["interaction"] for row in rows}


def collect_factors(factors):
    return {row[0]: np.array(row.features) for row in factors.collect()}


def collect_factors_by_side(factors):
    sides = (factors.where(col("side") == side) for side in ("customer", "product"))
    return [collect_factors(side.drop("side")) for side in sides]


def solve_side(ratings, side, fixed_factors, weighted=False):
    examples = defaultdict(list)
    for pair, rating in ratings.items():
        examples[pair[side]].append((fixed_factors[pair[1 - side]], rating))
    factors = {}
    for key, rows in examples.items():
        inputs, targets = map(np.array, zip(*rows))
        ridge = REG_PARAM * (len(rows) if weighted else 1) * np.eye(inputs.shape[1])
        factors[key] = np.linalg.solve(inputs.T @ inputs + ridge, inputs.T @ targets)
    return factors


def compute_loss(ratings, customers, products, weighted=False):
    sse = sum(
        (rating - customers[c] @ products[p]) ** 2 for (c, p), rating in ratings.items()
    )
    l2_penalty = 0
    for factors, counts in zip((customers, products), map(Counter, zip(*ratings))):
        l2_penalty += sum(
            (counts[key] if weighted else 1) * v @ v for key, v in factors.items()
        )
    return sse / len(ratings), sse + REG_PARAM * l2_penalty


def fit_reference_als(ratings, saved_products, epochs, weighted=False):
    products = defaultdict(lambda: np.zeros(30), saved_products)
    losses = []
    for _ in range(epochs):
        customers = solve_side(ratings, CUSTOMER, products, weighted)
        products = solve_side(ratings, PRODUCT, customers, weighted)
        losses.append(compute_loss(ratings, customers, products, weighted))
    return customers, products, losses


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, rtol=0, atol=1e-9, err_msg=key)


@pytest.mark.parametrize(
    "limits",
    [
        [
            (by_broadcast, "MAX_PARTITION_RATINGS", 5),
            (by_broadcast, "CHUNK_RATINGS", 5),
        ],
        [(by_broadcast, "MAX_MOMENT_BYTES", 0), (by_joins, "MAX_GROUP_RATINGS", 6)],
    ],
    ids=["broadcast_over_many_partitions", "joins_with_salted_ids"],
)
@pytest.mark.parametrize("weighted", [False, True], ids=["plain", "weighted"])
def test_broadcast_and_join_plans_match_reference(
    spark, awkward_dir, monkeypatch, limits, weighted
):
    for limit in limits:
        monkeypatch.setattr(*limit)
    saved_products = FactorModel.load(spark, awkward_dir).products
    interactions = training.interactions(spark, awkward_dir)
    fit = als.refine_als(
        interactions,
        saved_products,
        RecommenderSettings(epochs=2, weighted_penalty=weighted),
    )

    customers, products, losses = fit_reference_als(
        load_ratings(awkward_dir), collect_factors(saved_products), 2, weighted
    )
    assert_same_vectors(collect_factors(fit.model.customers), customers)
    assert_same_vectors(collect_factors(fit.model.products), products)
    np.testing.assert_allclose(
        [row[2:] for row in rows_of(fit.loss_curve())], losses, rtol=1e-9
    )


@pytest.mark.parametrize("rank", [4, 30])
@pytest.mark.parametrize("weighted", [False, True], ids=["plain", "weighted"])
def test_batched_ridge_solver_matches_reference(rank, weighted):
    rng = np.random.default_rng(0)
    products = rng.normal(size=(50, rank))
    sizes = rng.choice([1, 3, 16, 17, 40], 1500)
    pairs = [(c, p) for c, size in enumerate(sizes) for p in rng.permutation(50)[:size]]
    ratings = rng.uniform(size=len(pairs))
    product_indices = np.array(pairs)[:, PRODUCT]
    actual = ridge_by_lookup(
        products, product_indices, ratings, sizes, Penalty(REG_PARAM, weighted)
    )
    expected = solve_side(dict(zip(pairs, ratings)), CUSTOMER, products, weighted)
    np.testing.assert_allclose(actual, list(expected.values()), rtol=0, atol=1e-9)


def test_epochs_read_packed_blocks_instead_of_per_customer_rows(spark, monkeypatch):
    block_counts = []
    run_epoch = by_broadcast._run_epoch

    def run_epoch_spy(blocks, *args):
        block_counts.append(blocks.count())
        return run_epoch(blocks, *args)

    monkeypatch.setattr(by_broadcast, "_run_epoch", run_epoch_spy)
    columns = (
        "string(id) AS customer_id",
        "string(id % 50) AS product_id",
        "1D AS interaction",
    )
    interactions = spark.range(4000).selectExpr(*columns)
    fit = als.train_als(
        interactions, interactions, RecommenderSettings(rank=2, epochs=2)
    )
    assert fit.model.customers.count() == 4000
    assert len(block_counts) == 2 and max(block_counts) <= 2


def test_warm_start_runs_five_epochs_from_saved_product_factors(spark, medium_dir):
    saved_products = collect_factors(FactorModel.load(spark, medium_dir).products)
    *expected_sides, _ = fit_reference_als(
        load_ratings(medium_dir), saved_products, epochs=5
    )
    for actual, expected in zip(
        collect_factors_by_side(training.als_warm_start(spark, medium_dir)),
        expected_sides,
    ):
        assert_same_vectors(actual, expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_new_customers_are_folded_in_from_known_products(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model = FactorModel.load(spark, data_dir)
    known_customers = collect_factors(model.customers)
    products = collect_factors(model.products)
    eligible_ratings = {
        (customer, product): rating
        for (customer, product), rating in load_ratings(data_dir).items()
        if customer not in known_customers and product in products
    }
    new_factors = training.fold_in_new_customers(spark, data_dir)
    assert_same_vectors(
        collect_factors(new_factors), solve_side(eligible_ratings, CUSTOMER, products)
    )
    assert (
        new_factors.agg(F.sum("rated_products")).first()[0] == len(eligible_ratings) > 0
    )


def test_ids_without_purchases_keep_initial_factors_and_count_in_objective(
    spark, awkward_dir
):
    totals = aggregate_pair_totals(RetailTables(spark, awkward_dir).sales)
    settings = RecommenderSettings(epochs=2)
    fit = als.train_als(build_interactions(totals), totals, settings)
    untrained = als.train_als(
        build_interactions(totals).limit(0), totals.repartition(5), settings
    )

    customers = collect_factors(fit.model.customers)
    initial_factors = collect_factors(untrained.model.customers)
    assert customers.keys() == initial_factors.keys()
    np.testing.assert_array_equal(customers["blank"], initial_factors["blank"])
    initial_values = np.concatenate(list(initial_factors.values()))
    assert (initial_values.mean(), initial_values.std()) == pytest.approx(
        (0, 0.01), abs=0.001
    )

    expected = compute_loss(
        load_ratings(awkward_dir), customers, collect_factors(fit.model.products)
    )
    assert rows_of(fit.loss_curve())[-1][2:] == pytest.approx(expected, rel=1e-9)


@pytest.mark.slow
def test_saved_model_covers_all_ids_and_fits_interactions(spark, small_dir, tmp_path):
    factors = training.train_als(spark, small_dir, str(tmp_path))
    ids = run_sql(
        f"SELECT side, entity_id FROM ({DENSE_IDS}) ORDER BY ALL", small_dir
    ).to_pylist()
    assert rows_of(factors, "side", "entity_id") == [tuple(row.values()) for row in ids]

    ratings = load_ratings(small_dir)
    customers, products = collect_factors_by_side(factors)
    minimisers = solve_side(ratings, PRODUCT, customers)
    assert_same_vectors({key: products[key] for key in minimisers}, minimisers)

    model_dir = Outputs(spark, str(tmp_path)).latest_model_folder(
        training.RECOMMENDER_JOB
    )
    reloaded_loss = (
        FactorModel.load(spark, model_dir)
        .loss(training.interactions(spark, small_dir))
        .first()
    )
    assert reloaded_loss.mse == pytest.approx(
        compute_loss(ratings, customers, products)[0]
    )
    assert reloaded_loss.mse < np.var(list(ratings.values())) / 10


@pytest.mark.slow
def test_objective_is_non_increasing(spark, small_dir):
    epochs, pair_counts, mse, objective = np.array(
        rows_of(training.als_loss_curve(spark, small_dir))
    ).T
    assert epochs.tolist() == list(range(1, 51))
    assert set(pair_counts) == {len(load_ratings(small_dir))}
    assert (np.diff(objective) <= 1e-9 * objective[:-1]).all()
    assert 0 <= mse[-1] < mse[0]


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
@pytest.mark.parametrize(
    "query", [training.als_holdout_metrics, training.weighted_als_holdout_metrics]
)
def test_holdout_precision_beats_random_baseline(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    split = training.interaction_holdout(spark, data_dir)
    counts = split.groupBy("customer_id").agg(F.sum("is_test"), count("*")).collect()
    n_products = training.interaction_stats(spark, data_dir).first().products
    baseline_precisions = [
        n_test / max(n_products - (n_total - n_test), 5)
        for _, n_test, n_total in counts
        if n_test
    ]

    metrics = query(spark, data_dir).first()
    assert metrics.evaluated_users == len(baseline_precisions)
    assert metrics.held_out_pairs == sum(n_total for _, _, n_total in counts) // 5
    assert metrics.precision_at_k > np.mean(baseline_precisions)


def test_training_runs_in_fresh_spark_session(awkward_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tillwise",
        "query",
        "recommender_selection_job",
        awkward_dir,
    ]
    command += ["--output-dir", str(tmp_path), "--set", "candidates=epochs:1"]
    command += [
        "--conf",
        "spark.master=local[2]",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(command, cwd=tmp_path, env=environment, check=True)


def test_holdout_metrics_are_zero_without_purchases(spark, no_sales_dir):
    for query in (training.als_holdout_metrics, training.weighted_als_holdout_metrics):
        assert rows_of(query(spark, no_sales_dir)) == [(0,) * 7]


def test_weighted_als_scales_penalty_by_rating_count(spark, awkward_dir):
    interactions = training.interactions(spark, awkward_dir)
    settings = RecommenderSettings(rank=3, epochs=2, weighted_penalty=True)
    model = als.train_als(interactions, interactions, settings).model
    customers = collect_factors(model.customers)
    products = collect_factors(model.products)
    ratings = load_ratings(awkward_dir)
    assert customers.keys() == {customer for customer, _ in ratings}

    gradients = defaultdict(float)
    for (c, p), rating in ratings.items():
        gradients[p] += (customers[c] @ products[p] - rating) * customers[
            c
        ] + REG_PARAM * products[p]
    np.testing.assert_allclose(list(gradients.values()), 0, atol=1e-9)


@pytest.mark.slow
def test_model_selection_improves_precision_and_all_runs_have_low_mse(
    spark, medium_dir, tmp_path
):
    runs = sorted(
        training.recommender_selection_job(spark, medium_dir, str(tmp_path)).collect()
    )
    assert runs[1].precision_at_k > runs[0].precision_at_k
    variance = np.var(list(load_ratings(medium_dir).values()))
    assert all(0 < run.final_training_mse < variance / 4 for run in runs)


@pytest.mark.parametrize("pairs, held_out", [(0, 0), (3, 1), (14, 2), (15, 3)])
def test_holdout_has_exact_size(frame, pairs, held_out):
    interactions = frame(
        "customer_id string, product_id string", *[("c", f"p{n}") for n in range(pairs)]
    )
    flags = [row.is_test for row in add_random_holdout(interactions).collect()]
    assert (len(flags), sum(flags)) == (pairs, held_out)


def test_holdout_depends_on_seed_but_not_partitioning_id_or_rating(spark, medium_dir):
    split = training.interaction_holdout(spark, medium_dir)
    interactions = split.drop("is_test")
    assert rows_of(
        add_random_holdout(interactions.repartition(3, "product_id"))
    ) == rows_of(split)
    reseeded = add_random_holdout(interactions, replace(RecommenderSettings(), seed=1))
    assert rows_of(reseeded) != rows_of(split)

    split_pdf = split.toPandas()
    for column in ("customer_id", "product_id", "interaction"):
        assert abs(split_pdf[column].rank().corr(split_pdf["is_test"])) < 3 / math.sqrt(
            len(split_pdf)
        )
