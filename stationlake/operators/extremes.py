"""Climate extremes from current daily data: record highs and lows, heat waves and annual indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stationlake.functions.measures import WET_DAY_MM, rounded_sum
from stationlake.operators.columns import unpivot_cases
from stationlake.schemas import CORE_ELEMENTS, DAY_KEY

# Frost days have tmin below the frost threshold; summer days have tmax above the summer threshold.
FROST_THRESHOLD_C = 0
SUMMER_THRESHOLD_C = 25


def find_record_breaking_days(daily_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Find new record highs and lows per calendar date, given at least ``min_years`` prior values."""
    prior_years_window = (
        Window.partitionBy("ghcn_id", "calendar_date")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_cols, cols_by_element = {}, {}
    for name in CORE_ELEMENTS:
        # Negate tmin so that the same max aggregation finds record lows.
        sign = -1 if name == "tmin" else 1
        signed_value = sign * F.col(name)
        candidate = F.when(
            signed_value.isNotNull(), F.struct(signed_value.alias("merit"), "obs_date")
        )
        history_cols[f"{name}_best"] = F.max(candidate).over(prior_years_window)
        history_cols[f"{name}_years"] = (
            F.count(name).over(prior_years_window).cast("int")
        )
        prior_record = F.col(f"{name}_best")
        cols_by_element[name] = {
            "new_record": F.when(signed_value > prior_record["merit"], F.col(name)),
            "old_record": sign * prior_record["merit"],
            "old_record_date": prior_record["obs_date"],
            "earlier_years": F.col(f"{name}_years"),
        }
    return (
        daily_df.withColumn(
            "calendar_date", 100 * F.month("obs_date") + F.day("obs_date")
        )
        .withColumns(history_cols)
        .select(*DAY_KEY, unpivot_cases("element", cols_by_element))
        .filter(F.col("new_record").isNotNull() & (F.col("earlier_years") >= min_years))
    )


def find_heat_waves(
    daily_df: DataFrame,
    percentile: int = 90,
    min_length: int = 3,
    min_values: int = 365,
) -> DataFrame:
    """Find runs of consecutive days whose tmax exceeds the given ``percentile`` for the station.

    The percentile is exact and does not require sorting rows by temperature, so date order is kept.
    """
    station_window = Window.partitionBy("ghcn_id")
    # Subtract an epsilon: in floating point, 0.55 * 100 exceeds 55 and would skip a rank.
    quantile = min(max(percentile / 100 - 1e-12, 0), 1)
    threshold = F.expr(f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY tmax)")
    tmax_df = (
        daily_df.filter("tmax IS NOT NULL")
        .select(
            *DAY_KEY,
            "tmax",
            threshold.over(station_window).alias("threshold"),
            F.count("*").over(station_window).alias("value_count"),
        )
        .filter(F.col("value_count") >= min_values)
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = F.unix_date("obs_date") - F.row_number().over(
        station_window.orderBy("obs_date")
    )
    return (
        tmax_df.filter("tmax > threshold")
        .withColumn("run", run_id)
        .groupBy("ghcn_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min("threshold").alias("threshold"),
            F.max("tmax").alias("peak_tmax"),
            F.min_by("obs_date", F.struct(-F.col("tmax"), "obs_date")).alias(
                "peak_date"
            ),
            rounded_sum(F.col("tmax") - F.col("threshold")).alias("excess"),
        )
        .filter(F.col("day_count") >= min_length)
        .drop("run")
    )


def compute_annual_indices(daily_df: DataFrame) -> DataFrame:
    """Compute climate indices per station and year.

    The indices are frost and summer day counts, maximum 1-day and 5-day precipitation, and the
    longest dry and wet spells.
    """
    date_window = Window.partitionBy("ghcn_id", "obs_year").orderBy("obs_date")
    precip, is_wet = F.col("precip"), F.col("is_wet")
    five_day_total = sum(
        (F.lag(precip, offset).over(date_window) for offset in range(1, 5)), precip
    )
    continues_spell = _days_since(1, date_window).eqNullSafe(1) & is_wet.eqNullSafe(
        F.lag(is_wet).over(date_window)
    )
    annotated_df = daily_df.withColumns(
        {"obs_year": F.year("obs_date"), "is_wet": precip >= WET_DAY_MM}
    ).withColumns(
        {
            "five_day_total": F.when(_days_since(4, date_window) == 4, five_day_total),
            "spell_start": F.when(~continues_spell, F.col("obs_date")),
        }
    )
    spell_length = F.datediff("obs_date", F.max("spell_start").over(date_window)) + 1
    return (
        annotated_df.withColumn("spell", spell_length)
        .groupBy("ghcn_id", "obs_year")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.count_if(F.col("tmin") < FROST_THRESHOLD_C)
            .cast("int")
            .alias("frost_days"),
            F.count_if(F.col("tmax") > SUMMER_THRESHOLD_C)
            .cast("int")
            .alias("summer_days"),
            F.max(precip).alias("max_1day_precip"),
            F.round(F.max("five_day_total"), 9).alias("max_5day_precip"),
            F.max(F.when(~is_wet, F.col("spell")).otherwise(0)).alias(
                "longest_dry_spell"
            ),
            F.max(F.when(is_wet, F.col("spell")).otherwise(0)).alias(
                "longest_wet_spell"
            ),
        )
    )


def _days_since(offset: int, date_window: WindowSpec) -> Column:
    return F.datediff("obs_date", F.lag("obs_date", offset).over(date_window))
