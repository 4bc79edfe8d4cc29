"""Tests for publishing offers from versioned models: serving, rollback and version selection."""

import pytest

from tests.comparison import assert_matches_sql, rows_of
from tests.sample_tables import make_edge_case_tables, write_tables
from tillwise import cli
from tillwise.operators.als import training
from tillwise.operators.factors import FactorModel
from tillwise.plans.recommender_scoring import recommend_promotions
from tillwise.plans.recommender_scoring_sql import RECOMMEND_PROMOTIONS, RECOMMEND_TOP_K
from tillwise.plans.recommender_serving import publish_offers, serving_model_offers_job
from tillwise.plans.recommender_training import (
    RECOMMENDER,
    RECOMMENDER_JOB,
    als_warm_start,
)
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

RECOMMENDATION_COLUMNS = ["customer_id", "rank", "product_id", "raw_score"]


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("serving")


@pytest.fixture(scope="module")
def publications(spark, awkward_dir, output_dir):
    return serving_model_offers_job(
        spark, awkward_dir, str(output_dir), f"{output_dir}/models"
    )


@pytest.fixture(scope="module")
def versions(spark, output_dir, publications):
    return Outputs(spark, f"{output_dir}/models").model_versions(RECOMMENDER)


@pytest.fixture(scope="module")
def tables_of_version(spark, awkward_dir, versions, tmp_path_factory):
    """Map each model version to an edge-case data directory with that version's factor tables."""
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if "factors" not in name
    }
    refreshed_dir = write_tables(tmp_path_factory.mktemp("refreshed"), tables)
    FactorModel.load(spark, versions.folder(2)).save(refreshed_dir)
    return {1: awkward_dir, 2: refreshed_dir}


def assert_published(spark, output_dir, data_dir):
    schema = "customer_id string, product_id string, recommended_promotion_id string, score double"
    offers_df = Outputs(spark, str(output_dir)).published(RECOMMENDER_JOB, schema)
    expected_sql = (
        f"SELECT {', '.join(offers_df.columns)} FROM ({RECOMMEND_PROMOTIONS})"
    )
    assert_matches_sql(offers_df.fillna({"product_id": ""}), expected_sql, data_dir)


@pytest.mark.parametrize("publication, version", [(1, 2), (2, 1)])
def test_published_offers_match_model_version(
    publications, tables_of_version, publication, version
):
    published_df = publications.filter(f"publication = {publication}")
    data_dir = tables_of_version[version]
    assert rows_of(published_df.select("model_version").distinct()) == [(version,)]
    assert_matches_sql(
        published_df.select(*RECOMMENDATION_COLUMNS).distinct(),
        RECOMMEND_TOP_K,
        data_dir,
    )
    offers_df = published_df.drop("publication", "model_version", "rank", "raw_score")
    assert_matches_sql(offers_df, RECOMMEND_PROMOTIONS, data_dir)


def test_rollback_changes_offers_and_retains_newer_version(
    spark, awkward_dir, publications, versions
):
    before, after = (
        rows_of(publications.filter(f"publication = {n}"), *RECOMMENDATION_COLUMNS[:3])
        for n in (1, 2)
    )
    assert before != after
    assert (versions.number("serving"), versions.number("latest")) == (1, 2)
    latest_vectors = rows_of(
        FactorModel.load(spark, versions.folder("latest")).vectors()
    )
    warm_start_vectors = rows_of(als_warm_start(spark, awkward_dir))
    assert latest_vectors == [
        (side, key, pytest.approx(vector, abs=1e-9))
        for side, key, vector in warm_start_vectors
    ]


def test_offers_command_publishes_without_retraining(
    spark, awkward_dir, output_dir, tables_of_version, monkeypatch
):
    def read_model_files():
        return {
            file: file.read_bytes()
            for file in output_dir.glob("models/**/*.snappy.parquet")
        }

    monkeypatch.delattr(training, "refine_als")
    command = [
        "offers",
        awkward_dir,
        str(output_dir),
        "--models-dir",
        f"{output_dir}/models",
    ]
    files_before = read_model_files()
    for options, version in [
        (["--version", "latest"], 2),
        ([], 1),
        (["--version", "2"], 2),
    ]:
        assert cli.main([*command, *options]) == 0
        assert_published(spark, output_dir, tables_of_version[version])
    for unknown_version in ("3", "0", "best"):
        assert cli.main([*command, "--version", unknown_version]) == 1
    assert_published(spark, output_dir, tables_of_version[2])
    assert read_model_files() == files_before != {}


def test_scoring_queries_accept_model_version_dir(
    spark, awkward_dir, versions, tables_of_version
):
    offers_df = recommend_promotions(spark, awkward_dir, versions.folder(2))
    assert_matches_sql(offers_df, RECOMMEND_PROMOTIONS, tables_of_version[2])


def test_publish_fails_without_serving_version(spark, awkward_dir, tmp_path):
    tables = RetailTables(spark, awkward_dir)
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no recommender version 'serving'"):
        publish_offers(tables, outputs, outputs.folder)
    assert not list(tmp_path.iterdir())


def test_rerun_returns_same_rows(spark, awkward_dir, publications, tmp_path):
    for _ in range(2):
        rerun_df = serving_model_offers_job(spark, awkward_dir, str(tmp_path))
    assert rows_of(rerun_df) == rows_of(publications)
    assert ", ".join(f"{name} {dtype}" for name, dtype in rerun_df.dtypes) == (
        "publication int, model_version int, customer_id string, rank int, product_id string, "
        "raw_score double, recommended_promotion_id string, discount int, promo_type string, "
        "score double, product_name string"
    )


def test_publications_are_empty_without_sales_or_customers(spark, no_sales_dir):
    assert serving_model_offers_job(spark, no_sales_dir).isEmpty()
