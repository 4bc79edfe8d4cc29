"""Tests for physical plans when tables are too large to broadcast and join keys are skewed."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from tests.comparison import assert_matches_sql
from tests.sample_tables import (
    timestamp_at,
    make_edge_case_tables,
    make_sale,
    write_table,
    write_tables,
)
from tillwise import workspace
from tillwise.functions.matrices import Penalty
from tillwise.operators import score_tiles
from tillwise.operators.als import by_joins
from tillwise.plans import (
    customers,
    customers_sql,
    data_quality,
    data_quality_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    recommender_scoring,
    recommender_scoring_sql,
    recommender_training,
    recommender_training_sql,
    trade,
)

TINY_PARTITION_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def large_masters(session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def nothing_broadcast(large_masters, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="module")
def hot_key_dir(tmp_path_factory):
    """Write the edge-case dataset with heavy skew on one customer, product, lot and date."""
    data_dir = tmp_path_factory.mktemp("hot-key")
    tables = make_edge_case_tables()
    skewed_rows_by_table = {
        "sales_transactions": [
            make_sale(f"hot{n}", timestamp_at(34), promotion_id="a", po_id="o1")
            for n in range(20_000)
        ],
        "score_requests": [
            (1000 + n, timestamp_at(34), "c4", "p1") for n in range(20_000)
        ],
    }
    for name, skewed_rows in skewed_rows_by_table.items():
        rows = tables.pop(name) + skewed_rows
        for part in range(4):
            write_table(
                data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::4]
            )
    return write_tables(data_dir, tables)


@pytest.mark.usefixtures("large_masters")
@pytest.mark.parametrize(
    "query",
    [features.demand_features_job, features.expiry_features, trade.daily_stock_balance],
    ids=lambda query: query.__name__,
)
def test_exploded_panel_has_full_parallelism_one_sort_and_no_shuffle(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    post_explode_plan, _ = get_final_plan(result_df).split("Generate posexplode", 1)
    assert "Exchange" not in post_explode_plan
    assert len(re.findall(r"\bSort \[", post_explode_plan)) == 1
    assert result_df.rdd.getNumPartitions() == workspace.get_full_parallelism(spark)


@pytest.mark.usefixtures("large_masters")
def test_model_matrix_avoids_window_functions_and_encodes_each_series_once(
    spark, awkward_dir
):
    plan = get_final_plan(features.demand_model_matrix(spark, awkward_dir))
    post_explode_plan, _ = plan.split("Generate posexplode", 1)
    assert "Window" not in post_explode_plan
    assert re.findall(r"\w+Join", post_explode_plan) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]


def test_feature_codegen_stays_below_jit_method_size_limit(spark, awkward_dir, capsys):
    matrix_df = features.demand_model_matrix(spark, awkward_dir)
    matrix_df.collect()
    matrix_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_scans_prune_unused_columns(spark, awkward_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(features.daily_demand(spark, awkward_dir)),
    )
    assert re.sub(r"#\d+", "", columns) == "datetime,product_id,qty,store_id"


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(
    "query, sql",
    [
        (preparation.sale_pricing, preparation_sql.SALE_PRICING),
        (preparation.attribute_promotions, preparation_sql.ATTRIBUTE_PROMOTIONS),
        (
            data_quality.promo_window_violations,
            data_quality_sql.PROMO_WINDOW_VIOLATIONS,
        ),
        (data_quality.sale_batch_violations, data_quality_sql.SALE_BATCH_VIOLATIONS),
        (
            recommender_scoring.saved_model_scoring_job,
            recommender_scoring_sql.SCORED_REQUESTS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_row_level_joins_split_skewed_partitions(
    spark, hot_key_dir, session_settings, query, sql
):
    session_settings(TINY_PARTITION_CONF)
    result_df = query(spark, hot_key_dir)
    joins = re.findall(r"\w*Join\S*", get_final_plan(result_df))
    assert set(joins) == {"SortMergeJoin(skew=true)"}
    assert_matches_sql(result_df, sql, hot_key_dir)


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("weighted", [False, True], ids=["plain", "weighted"])
def test_als_solver_splits_skewed_product_ratings(
    spark, frame, session_settings, weighted
):
    session_settings(TINY_PARTITION_CONF)
    customers_df = spark.range(5000, numPartitions=4).withColumn(
        "customer_id", expr("string(id)")
    )
    ratings_df = customers_df.withColumns(
        {"product_id": lit("p"), "interaction": lit(1.0)}
    ).checkpoint()
    product_factors_df = frame(
        "product_id string, features array<double>", ("p", [1.0]), ("q", [2.0])
    )
    customer_salted_df = by_joins.salt_skewed_keys(ratings_df, "customer_id")
    penalty = Penalty(0.1, weighted)
    result_df = by_joins.solve_side(
        customer_salted_df, "customer_id", product_factors_df, 1, penalty
    )
    joins = re.findall(r"(\w*Join\S*) \[product_id", get_final_plan(result_df))
    assert set(joins) == {"SortMergeJoin(skew=true)"}

    product_salted_df = by_joins.salt_skewed_keys(
        ratings_df.union(ratings_df).union(ratings_df), "product_id"
    )
    assert (
        product_salted_df.groupBy("piece").count().agg(F.max("count")).first()[0] < 6000
    )
    customer_factors_df = customers_df.select(
        "customer_id", array(lit(1.0)).alias("features")
    )
    (solved,) = by_joins.solve_side(
        product_salted_df, "product_id", customer_factors_df, 1, penalty
    ).collect()
    assert solved.features == pytest.approx(
        [1 / 1.1 if weighted else 15_000 / 15_000.1]
    )


def test_shuffled_top_k_excludes_purchases_without_join(
    spark, hot_key_dir, monkeypatch
):
    monkeypatch.setattr(score_tiles, "MAX_BROADCAST_BYTES", 0)
    assert "Join" not in get_final_plan(
        recommender_scoring.recommend_top_k(spark, hot_key_dir)
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_features_match_reference_sql_with_broadcast_disabled(spark, hot_key_dir):
    result_df = features.demand_features_job(spark, hot_key_dir)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_matches_sql(result_df, features_sql.DEMAND_FEATURES, hot_key_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (customers.rfm_scores, customers_sql.RFM_SCORES),
        (recommender_training.dense_ids, recommender_training_sql.DENSE_IDS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_intermediate_results_survive_executor_loss(spark, awkward_dir, query, sql):
    result_df = query(spark, awkward_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result_df, sql, awkward_dir)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.make_unique_path(spark, "scratch").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    def stage_table(label):
        staged_df = workspace.stage_as_parquet(spark.range(3), label)
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    existing_file = stage_table("before")
    with pytest.raises(InterruptedError), workspace.scratch(spark):
        scratch_files = [
            stage_table("direct"),
            *workspace.run_concurrently(spark, [lambda: stage_table("thread")]),
        ]
        with workspace.scratch(spark):
            nested_file = stage_table("nested")
        assert all(file.exists() for file in scratch_files) and not nested_file.exists()
        raise InterruptedError
    assert not any(file.exists() for file in scratch_files)
    assert (
        existing_file.exists()
        and stage_table("after").parents[1] == existing_file.parents[1]
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
