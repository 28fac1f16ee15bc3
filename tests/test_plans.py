"""Tests for the structure of the main query plans, which determines their cost on large tables."""

import re

import pytest

from cartlake.entities import ENTITIES
from cartlake.operators.cleaning import clean
from cartlake.plans.sales.categories import get_top_products
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize
from cartlake.sources.topics import FolderTopics
from tests.support import settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_parses_each_payload_once_and_never_shuffles(
    spark, sample, plan_of, entity
):
    plan = plan_of(clean(FolderTopics(spark, sample).read(entity), entity))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_top_products_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(get_top_products(Lake.open(spark, sample))),
    )


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)
