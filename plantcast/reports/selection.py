"""Reports on the series and records that the eligibility rule includes and excludes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import months_before
from plantcast.functions.numbers import sum_where
from plantcast.functions.text import normalized_code_columns, fill_missing_code
from plantcast.operators.cleaning import is_demand, series_records
from plantcast.operators.eligibility import (
    apply_eligibility_rule,
    in_lookback,
    evaluate_eligibility,
    get_as_of_timestamp,
    sum_lookback_counts,
)
from plantcast.reports.quality import count_duplicates
from plantcast.schema import SERIES_KEY
from plantcast.settings import EligibilityRule

SWEEP_RULES = tuple(
    EligibilityRule(*values) for values in product((1, 3, 6), (6, 12, 24), (5, 10, 20))
)


def eligibility_funnel(
    records_df: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Count the records and series remaining after each selection step, per plant."""
    as_of = get_as_of_timestamp(records_df)
    is_series_record = is_demand() & F.col("org").isNotNull()
    series_counts_df = (
        count_duplicates(records_df)
        .groupBy("org", fill_missing_code("item_code"))
        .agg(
            F.sum("copies").alias("raw_records"),
            F.count("*").alias("distinct_records"),
            F.count_if(is_demand()).alias("cleaned_records"),
            F.count_if(is_series_record & in_lookback(as_of, rule.active_months)).alias(
                "recent_records"
            ),
            F.count_if(
                is_series_record & in_lookback(as_of, rule.frequency_months)
            ).alias("order_frequency"),
        )
    )
    return (
        apply_eligibility_rule(series_counts_df, rule)
        .groupBy("org")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_records", "distinct_records", "cleaned_records")
            ),
            sum_where(F.col("is_active"), "cleaned_records").alias("active_records"),
            sum_where(F.col("is_eligible"), "cleaned_records").alias(
                "eligible_records"
            ),
            F.count_if(F.col("org").isNotNull() & (F.col("cleaned_records") > 0)).alias(
                "series"
            ),
            F.count_if("is_active").alias("active_series"),
            F.count_if("is_eligible").alias("eligible_series"),
        )
    )


def eligibility_sweep(
    records_df: DataFrame, rules: Sequence[EligibilityRule] = SWEEP_RULES
) -> DataFrame:
    """Count the series, plants and records eligible under each rule. Records are aggregated once for all rules."""
    as_of = get_as_of_timestamp(records_df)
    lookbacks = sorted(
        {
            months
            for rule in rules
            for months in (rule.active_months, rule.frequency_months)
        }
    )
    counts_by_lookback = F.map_from_arrays(
        F.lit(lookbacks),
        F.array(*(F.count_if(in_lookback(as_of, n)) for n in lookbacks)),
    )
    series_counts_df = (
        series_records(records_df)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("records"), counts_by_lookback.alias("orders"))
    )

    rule_cols = ["active_months", "frequency_months", "min_orders"]
    rules_sql = ", ".join(
        f"struct({r.active_months}, {r.frequency_months}, {r.min_orders})"
        for r in dict.fromkeys(rules)
    )
    exploded_rules = F.inline(F.expr(f"array({rules_sql})")).alias(*rule_cols)
    is_eligible = F.expr(
        "orders[active_months] >= 1 AND orders[frequency_months] >= min_orders"
    )
    rule_stats_df = (
        series_counts_df.select("*", exploded_rules)
        .groupBy(rule_cols)
        .agg(
            F.count_if(is_eligible).alias("series"),
            F.count_distinct(F.when(is_eligible, F.col("org"))).alias("plants"),
            sum_where(is_eligible, "records").alias("records"),
            (sum_where(is_eligible, "records") / F.sum("records")).alias(
                "record_share"
            ),
        )
    )
    all_rules_df = records_df.sparkSession.range(1, numPartitions=1).select(
        exploded_rules
    )
    return all_rules_df.join(rule_stats_df, rule_cols, "left").fillna(
        0, ["series", "plants", "records"]
    )


def eligibility_history(
    records_df: DataFrame, rule: EligibilityRule = EligibilityRule(), months: int = 12
) -> DataFrame:
    """Evaluate the rule at monthly cutoffs and count eligible, newly eligible and dropped series per plant."""
    as_of = get_as_of_timestamp(records_df)
    cutoffs = [months_before(as_of, months_back) for months_back in range(months + 1)]
    eligibility_flags = [
        (F.count_if(in_lookback(cutoff, rule.active_months)) >= 1)
        & (F.count_if(in_lookback(cutoff, rule.frequency_months)) >= rule.min_orders)
        for cutoff in cutoffs
    ]
    months_back = F.col("months_back")
    is_eligible = F.col("verdicts")[months_back]
    was_eligible = F.col("verdicts")[months_back + 1]
    return (
        series_records(records_df)
        .groupBy(*SERIES_KEY)
        .agg(F.array(*eligibility_flags).alias("verdicts"))
        .withColumn("months_back", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy("org", "months_back")
        .agg(
            F.array(*cutoffs)[months_back].alias("cutoff"),
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(is_eligible & ~was_eligible).alias("entered"),
            F.count_if(was_eligible & ~is_eligible).alias("dropped"),
        )
    )


def item_code_spellings(
    records_df: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Find series split across item code variants and count the records dropped by evaluating each separately."""
    merged_df = (
        evaluate_eligibility(records_df, rule)
        .withColumns(normalized_code_columns("item_code"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("spellings"),
            F.count_if("is_eligible").alias("eligible_spellings"),
            sum_where(~F.col("is_eligible"), "records").alias("dropped_records"),
            *sum_lookback_counts(),
        )
        .filter(F.col("spellings") > 1)
    )
    count_cols = ["spellings", "eligible_spellings", "records", "dropped_records"]
    return apply_eligibility_rule(merged_df, rule).select(
        *SERIES_KEY, *count_cols, F.col("is_eligible").alias("eligible_if_merged")
    )
