"""Tests that a retraining run minimizes the number and size of weekly row shuffles. The records are synthetic."""

from plantcast.operators.weekly import prepare_demand
from tests.helpers import (
    LARGE_DATA_CONF,
    make_orders,
    records_table,
    collect_rows,
    settings,
)


def test_item_code_variants_are_filtered_and_merged_in_one_shuffle_of_weekly_sums(
    spark, capsys
):
    records = (
        make_orders(10, "a")
        + make_orders(11, " A")
        + make_orders(3, "A ")
        + make_orders(12, None)
        + make_orders(2, "B")
    )
    with settings(spark, LARGE_DATA_CONF):
        histories_df = prepare_demand(records_table(spark, records)).histories(
            store=lambda df: df
        )
        histories_df.explain("formatted")
        assert {
            row["item_code"]: row["demand"] for row in collect_rows(histories_df)
        } == {"A": [21.0], "NA": [12.0]}
    plan_nodes = capsys.readouterr().out.split("\n\n")
    # The first of the two shuffles computes the weekly sums.
    assert (
        sum(") Exchange" in node and "week_number" in node for node in plan_nodes) == 2
    )
