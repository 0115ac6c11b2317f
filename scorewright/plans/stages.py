"""Stage tables that several jobs build on: the base table and its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.drift import quarter_label
from ..operators.scoring import score
from ..sources.card import Card, load_card
from ..sources.stages import Stages
from . import loaders

EXTRACT = ["loan_extract"]
CARD = ["card_bins", "card_characteristics", "card_settings"]


def base_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The base table, written by split when first asked for and read from then on."""
    stages = Stages.of(spark, data_dir, EXTRACT, folder)
    return stages.table("base_table", lambda: loaders.base(spark, data_dir), "split")


def scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[Card, DataFrame]:
    """The frozen card, and every base-table account with its bins, WOE, points, PD and scores.

    The scores are written once, from the written base table."""
    card = load_card(spark, data_dir)

    def build() -> DataFrame:
        return score(loaders.with_features(base_table(spark, data_dir, folder)), card, keep=loaders.SCORED_KEEP)

    return card, Stages.of(spark, data_dir, EXTRACT + CARD, folder).table("scores", build, "split")


def labelled_quarters(scored: DataFrame) -> DataFrame:
    """Accounts with a known outcome, and their issue quarter as ``period``, 'YYYYQn'."""
    return loaders.labelled(scored).withColumn("period", quarter_label("vintage"))
