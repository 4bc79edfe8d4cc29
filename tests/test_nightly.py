"""End-to-end tests for the nightly batch and the CLI on small sample datasets."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, rows_of, run_sql
from tests.sample_tables import make_edge_case_tables, write_tables
from tillwise import cli
from tillwise.operators.demand_model import DemandModel
from tillwise.operators.factors import FactorModel
from tillwise.plans.customers_sql import CUSTOMER_SCORECARD, CUSTOMER_SEGMENTS
from tillwise.plans.data_quality_sql import DATA_QUALITY_REPORT
from tillwise.plans.features import forecast_horizon_inputs
from tillwise.plans.loading import retail_tables_csv_export_load
from tillwise.plans.nightly import nightly_batch_run, run_nightly_batch
from tillwise.plans.recommender_scoring_sql import RECOMMEND_PROMOTIONS, SCORED_REQUESTS
from tillwise.plans.recommender_training import promotion_recommendation_job
from tillwise.plans.shared_sql import DAILY_DEMAND
from tillwise.settings import BoostingSettings, DemandSettings, RecommenderSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables, TableFolder

FAST_TRAINING_SETTINGS = {
    "demand_settings": DemandSettings(boosting=BoostingSettings(max_trees=3)),
    "recommender_settings": RecommenderSettings(epochs=2),
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("nightly")


@pytest.fixture(scope="module")
def outputs(spark, output_dir):
    return Outputs(spark, str(output_dir))


@pytest.fixture(scope="module")
def counts(spark, awkward_dir, outputs):
    return rows_of(
        run_nightly_batch(
            RetailTables(spark, awkward_dir), outputs, **FAST_TRAINING_SETTINGS
        )
    )


@pytest.fixture(scope="module")
def retrained_dir(spark, outputs, counts, tmp_path_factory):
    """Write the edge-case dataset, replacing its factor tables with the nightly batch's model."""
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if "factors" not in name
    }
    data_dir = write_tables(tmp_path_factory.mktemp("retrained"), tables)
    FactorModel.load(
        spark, outputs.latest_model_folder("promotion_recommendations")
    ).save(data_dir)
    return data_dir


def test_batch_reports_counts_for_published_tables(counts, retrained_dir):
    def run_aggregates(expressions, sql):
        (row,) = run_sql(
            f"SELECT {expressions} FROM ({sql})", retrained_dir
        ).to_pylist()
        return tuple(row.values())

    (pair_count,) = run_aggregates(
        "count(DISTINCT (product_id, store_id))", DAILY_DEMAND
    )
    (customer_count,) = run_aggregates("count(*)", CUSTOMER_SEGMENTS)
    offer_counts = run_aggregates(
        "count(DISTINCT customer_id), count(DISTINCT (customer_id, product_id)), count(*)",
        RECOMMEND_PROMOTIONS,
    )
    assert counts == [
        ("customer_segments", customer_count, customer_count, customer_count),
        ("demand_forecast", pair_count, 14 * pair_count, 14 * pair_count),
        ("promotion_recommendations", *offer_counts),
    ]


def test_published_offers_match_saved_model(outputs, retrained_dir):
    offers_df = outputs.published(
        "promotion_recommendations",
        "customer_id string, product_id string, recommended_promotion_id string, discount int, "
        "promo_type string, score double",
    )
    expected_sql = f"SELECT * EXCLUDE (product_name) FROM ({RECOMMEND_PROMOTIONS})"
    assert_matches_sql(
        offers_df.fillna({"product_id": ""}), expected_sql, retrained_dir
    )


@pytest.mark.usefixtures("counts")
def test_batch_promotes_latest_recommender_to_serving(outputs):
    serving_dir = outputs.model_versions("recommender").folder()
    assert serving_dir == outputs.latest_model_folder("promotion_recommendations")


@pytest.mark.usefixtures("counts")
def test_jobs_save_diagnostics_parameters_and_metrics(outputs, output_dir):
    def get_artifact_names(job):
        return {path.name for path in output_dir.glob(f"runs/{job}/*/*")} - {
            "model",
            "metrics",
        }

    assert get_artifact_names("demand_forecast") == {
        "feature_importance",
        "forecast",
        "residual_histogram",
        "residuals",
        "top_product_trends",
        "validation_curve",
    }
    assert get_artifact_names("promotion_recommendations") == {
        "loss_curve",
        "matrix_size",
        "offers",
        "score_histogram",
        "segment_counts",
    }
    run_log = {row.job: row for row in outputs.run_log().collect()}
    assert run_log["demand_forecast"].parameters["boosting.learning_rate"] == "0.05"
    assert {"rmse", "mae", "mape", "wmape", "r2"} < run_log[
        "demand_forecast"
    ].metrics.keys()
    assert run_log["promotion_recommendations"].parameters["rank"] == "30"
    assert {"ndcg_at_k", "final_training_mse"} < run_log[
        "promotion_recommendations"
    ].metrics.keys()


def test_rerun_overwrites_published_rows(spark, awkward_dir, outputs, counts):
    tables = RetailTables(spark, awkward_dir)
    rerun_df = run_nightly_batch(
        tables, outputs, promo_only=True, **FAST_TRAINING_SETTINGS
    )
    assert rows_of(rerun_df) == [counts[0], counts[2]]


def test_batch_supports_csv_input(spark, small_dir, tmp_path):
    retail_tables_csv_export_load(spark, small_dir, str(tmp_path))
    tables = RetailTables(spark, TableFolder(str(tmp_path / "tables"), "csv"))
    result_df = run_nightly_batch(
        tables, Outputs(spark), demand_only=True, **FAST_TRAINING_SETTINGS
    )
    ((name, pair_count, entry_count, row_count),) = result_df.collect()
    assert (name, entry_count, row_count) == (
        "demand_forecast",
        14 * pair_count,
        14 * pair_count,
    )


@pytest.mark.usefixtures("counts")
def test_saved_demand_model_reproduces_forecast(outputs, awkward_dir):
    schema = (
        "product_id string, store_id string, forecast_date date, predicted_qty double"
    )
    original_rows = rows_of(outputs.published("demand_forecast", schema))
    assert cli.main(["forecast", awkward_dir, outputs.folder]) == 0
    assert rows_of(outputs.published("demand_forecast", schema)) == original_rows


def test_requests_are_scored_with_latest_model(
    spark, outputs, awkward_dir, retrained_dir, tmp_path
):
    scores_path = str(tmp_path / "scores")
    assert cli.main(["score", awkward_dir, outputs.folder, "--save", scores_path]) == 0
    scores_df = spark.read.parquet(scores_path)
    assert_matches_sql(scores_df, SCORED_REQUESTS, retrained_dir)
    assert not scores_df.filter(col("predicted_score") != 0).isEmpty()


@pytest.mark.usefixtures("spark")
def test_demand_only_with_promo_only_is_noop(awkward_dir, tmp_path):
    assert (
        cli.main(
            ["nightly", awkward_dir, str(tmp_path), "--demand-only", "--promo-only"]
        )
        == 0
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_cli_returns_nonzero_exit_code_on_error(no_sales_dir, tmp_path, caplog):
    assert cli.main(["nightly", str(tmp_path / "missing"), str(tmp_path)]) == 1
    assert cli.main(["nightly", no_sales_dir, str(tmp_path), "--demand-only"]) == 1
    assert "No training row is left" in caplog.text


@pytest.mark.usefixtures("spark")
def test_queries_can_be_listed_and_run_by_name(awkward_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "orphan_keys: Product, store and customer ids" in capsys.readouterr().out
    assert cli.main(["query", "orphan_keys", awkward_dir]) == 0
    assert "outlet" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_job_that_writes_files_requires_output_dir(awkward_dir, tmp_path, caplog):
    command = ["query", "customer_profile_refresh_job", awkward_dir]
    assert cli.main(command) == 1
    assert "needs --output-dir" in caplog.text
    assert cli.main([*command, "--output-dir", str(tmp_path)]) == 0
    assert (tmp_path / "tables" / "customer_profiles.csv").is_dir()


def run_and_read(spark, result_dir, *command):
    assert cli.main([*command, "--save", str(result_dir)]) == 0
    return spark.read.parquet(str(result_dir))


@pytest.mark.slow
def test_jobs_run_with_default_settings(spark, awkward_dir, counts, tmp_path):
    default_counts = rows_of(nightly_batch_run(spark, awkward_dir, str(tmp_path)))
    assert [row[:3] for row in default_counts] == [row[:3] for row in counts]
    assert (
        promotion_recommendation_job(spark, awkward_dir, str(tmp_path)).count()
        == default_counts[2][3]
    )


def test_query_command_supports_csv_input(spark, small_dir, tmp_path):
    retail_tables_csv_export_load(spark, small_dir, str(tmp_path))
    input_args = ["--format", "csv"]
    for table_path in (tmp_path / "tables").iterdir():
        input_args += ["--table", f"{table_path.stem}={table_path}"]
    job = [
        "query",
        "csv_customer_scorecard_job",
        "unused",
        "--output-dir",
        str(tmp_path / "out"),
    ]
    scorecard_df = run_and_read(
        spark, tmp_path / "saved", *job, *input_args, "--set", "quantiles=5"
    )
    assert_matches_sql(scorecard_df, CUSTOMER_SCORECARD, small_dir)

    query = [
        "query",
        "data_quality_report_job",
        str(tmp_path / "tables"),
        "--format",
        "csv",
    ]
    report_df = run_and_read(spark, tmp_path / "report", *query)
    assert_matches_sql(report_df, DATA_QUALITY_REPORT, small_dir)
    published_df = Outputs(spark, f"{tmp_path}/out").published(
        "data_quality_report", report_df.schema
    )
    assert rows_of(published_df) == rows_of(report_df)


def test_saved_model_with_custom_lags_reproduces_forecast(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    job = [
        "query",
        "saved_demand_model_forecast_job",
        awkward_dir,
        "--output-dir",
        out_dir,
    ]
    first_df = run_and_read(
        spark, tmp_path / "first", *job, "--set", "settings.boosting.max_trees=3"
    )
    rerun_df = run_and_read(spark, tmp_path / "again", "forecast", awkward_dir, out_dir)
    assert rows_of(rerun_df) == rows_of(first_df)

    model = DemandModel.load(
        spark, Outputs(spark, out_dir).latest_model_folder("demand_forecast")
    )
    assert (model.lags, model.windows, len(model.feature_names)) == (
        (1, 2, 7, 21),
        (7, 21),
        42,
    )
    key_cols = first_df.columns[:3]
    shared_features = ["day_of_week", "lag_7", "price", "rolling_max_7"]
    feature_cols = (
        col("features")[model.feature_names.index(name)].alias(name)
        for name in shared_features
    )
    default_inputs_df = forecast_horizon_inputs(spark, awkward_dir)
    assert rows_of(first_df.select(*key_cols, *feature_cols)) == rows_of(
        default_inputs_df, *key_cols, *shared_features
    )
    published_df = spark.read.csv(f"{out_dir}/tables/demand_forecast.csv", header=True)
    assert published_df.columns == first_df.drop("features").columns


def test_best_recommender_is_served_and_can_be_rolled_back(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    job = ["query", "recommender_selection_job", awkward_dir, "--output-dir", out_dir]
    candidates = "candidates=rank:2+epochs:2,rank:4+penalty:1+epochs:2"
    runs = (
        run_and_read(spark, tmp_path / "runs", *job, "--set", candidates)
        .orderBy("run_no")
        .collect()
    )
    assert [run[:3] for run in runs] == [(1, 2, 0.1), (2, 4, 1.0)]
    best_run, other_run = sorted(runs, key=lambda run: -run.ndcg_at_k)
    assert (best_run.selected, other_run.selected) == (1, 0)
    assert best_run.held_out_pairs == other_run.held_out_pairs
    assert Outputs(spark, out_dir).run_log().count() == 2

    def get_model_rank(version):
        versions = Outputs(spark, out_dir).model_versions("recommender")
        return FactorModel.load(spark, versions.folder(version)).rank

    assert [get_model_rank(1), get_model_rank("latest"), get_model_rank("serving")] == [
        2,
        4,
        best_run.n_factors,
    ]
    assert cli.main(["serve", out_dir, str(other_run.run_no)]) == 0
    assert cli.main(["serve", out_dir, "3"]) == 1
    assert get_model_rank("serving") == other_run.n_factors
    assert cli.main(["score", awkward_dir, out_dir, "--version", "serving"]) == 0
