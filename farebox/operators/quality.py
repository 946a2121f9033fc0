"""Default fills, plausibility rules, cleaning and rule audits.

Rules are plain boolean Column expressions so that the same rule drives a
filter, an audit count and a quarantine reason. A null in a rule's input
makes the rule null, which a filter drops and an audit counts as rejected.
Range rules on raw columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import seconds_between
from farebox.functions.codes import UNKNOWN_PAYMENT
from farebox.operators.features import DROPOFF, PICKUP, add_features
from farebox.schemas import CANONICAL_COLUMNS, CLEANED_COLUMNS

SECONDS_PER_DAY = 24 * 60 * 60


@dataclass(frozen=True)
class CleaningRules:
    """Bounds of the three cleaning rules.

    The defaults keep 0.00001 <= trip_distance <= 100 (both ends inclusive),
    0 < passenger_count < 5 (so five passengers are dropped) and trips whose
    elapsed days, rounded half away from zero, are at most 0 (under twelve
    hours; zero and negative durations pass).
    """

    min_distance: float = 0.00001
    max_distance: float = 100.0
    min_passengers: int = 0
    max_passengers: int = 5
    passengers_inclusive: bool = False
    max_elapsed_days: int = 0
    calendar_days: bool = False


DEFAULT_RULES = CleaningRules()

# Default values that replace null (and NaN) in these columns.
TRIP_DEFAULTS = {
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "payment_type": UNKNOWN_PAYMENT,
}


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace null, and NaN for floating columns, by a default per column.

    Columns absent from ``df`` are skipped (``DataFrame.fillna`` would fail).
    """
    defaults = TRIP_DEFAULTS if defaults is None else defaults
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    fills = {}
    for name, value in defaults.items():
        if name not in types:
            continue
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = F.nanvl(c, F.lit(float(value)).cast(types[name]))
        fills[name] = F.coalesce(c, F.lit(value).cast(types[name]))
    return df.withColumns(fills)


def distance_rule(rules: CleaningRules = DEFAULT_RULES, column: str = "trip_distance") -> Column:
    """0.00001 <= trip_distance <= 100 (bounds from ``rules``); null and NaN fail."""
    return F.col(column).between(rules.min_distance, rules.max_distance)


def passenger_rule(rules: CleaningRules = DEFAULT_RULES, column: str = "passenger_count") -> Column:
    """0 < passenger_count < 5, or an inclusive range (bounds from ``rules``)."""
    c = F.col(column)
    if rules.passengers_inclusive:
        return c.between(rules.min_passengers, rules.max_passengers)
    return (c > rules.min_passengers) & (c < rules.max_passengers)


def elapsed_rule(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Elapsed whole days, rounded half away from zero, at most the bound.

    With ``calendar_days`` the calendar dates of pickup and drop-off are
    compared instead.
    """
    if rules.calendar_days:
        days = F.datediff(F.to_date(DROPOFF), F.to_date(PICKUP))
        return days <= rules.max_elapsed_days
    seconds = seconds_between(DROPOFF, PICKUP)
    if rules.max_elapsed_days >= 0:
        # round(s / 86400) <= k  <=>  s < 86400 * k + 43200, in integers.
        return seconds < F.lit(SECONDS_PER_DAY * rules.max_elapsed_days + SECONDS_PER_DAY // 2)
    return F.round(seconds / F.lit(float(SECONDS_PER_DAY))) <= rules.max_elapsed_days


def rule_columns(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """The cleaning rules by name, in reporting order."""
    return {
        "distance": distance_rule(rules),
        "passengers": passenger_rule(rules),
        "elapsed": elapsed_rule(rules),
    }


def all_rules(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """All cleaning rules together."""
    conds = list(rule_columns(rules).values())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def filter_distance(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows meeting the distance rule."""
    return df.where(distance_rule(rules))


def filter_passengers(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows meeting the passenger rule."""
    return df.where(passenger_rule(rules))


def filter_elapsed_days(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows meeting the elapsed-days rule."""
    return df.where(elapsed_rule(rules))


def filter_day_type(df: DataFrame, on_weekends: bool, column: str = "is_weekend") -> DataFrame:
    """Weekend or weekday rows; a null flag matches neither."""
    return df.where(F.col(column) == F.lit(on_weekends))


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill defaults, drop implausible trips and add the six features.

    Input: canonical trips. Output: the 25 cleaned columns in their declared
    order, then the ``keep`` columns. Row-local only: no shuffle, and
    cleaning twice equals cleaning once.
    """
    filled = fill_defaults(df.select(*CANONICAL_COLUMNS, *keep))
    kept = filled.where(distance_rule(rules)).where(passenger_rule(rules)).where(elapsed_rule(rules))
    return add_features(kept).select(*CLEANED_COLUMNS, *keep)


def failed_rules(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Names of the rules a row breaks, in rule order; a null input breaks its rule."""
    reasons = [
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name))
        for name, cond in rule_columns(rules).items()
    ]
    return F.array_compact(F.array(*reasons))


def quarantine_split(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(cleaned trips, rejected trips with ``failed_rules``) from canonical trips.

    Every input row lands in exactly one side.
    """
    filled = fill_defaults(df.select(*CANONICAL_COLUMNS))
    passed = F.coalesce(all_rules(rules), F.lit(False))
    rejected = filled.where(~passed).select(*CANONICAL_COLUMNS, failed_rules(rules).alias("failed_rules"))
    return clean(df, rules), rejected


def _stack(names_and_cols: list[tuple[str, list[str]]], out_cols: list[str]) -> str:
    parts = []
    for name, cols in names_and_cols:
        parts.append(", ".join([f"'{name}'"] + cols))
    return f"stack({len(names_and_cols)}, {', '.join(parts)}) as ({', '.join(out_cols)})"


def range_audit(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows inside and outside the distance and passenger ranges.

    One aggregation pass; rejected = total - kept, so nulls and NaN count as
    out of range. ``pct_out_of_range`` is rounded to two decimals and null
    for an empty input.
    """
    agg = df.agg(
        F.count_if(distance_rule(rules)).alias("d_in"),
        F.count_if(passenger_rule(rules)).alias("p_in"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    stacked = agg.selectExpr(
        _stack([("distance", ["d_in", "total_rows"]), ("passengers", ["p_in", "total_rows"])],
               ["rule", "rows_in_range", "total_rows"])
    )
    out = F.col("total_rows") - F.col("rows_in_range")
    return stacked.select(
        "rule",
        F.col("rows_in_range").cast("bigint").alias("rows_in_range"),
        out.cast("bigint").alias("rows_out_of_range"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.round(F.try_divide(out * F.lit(100.0), F.col("total_rows")), 2).alias("pct_out_of_range"),
    )


def cleaning_rule_audit(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Kept and rejected counts per cleaning rule alone and for all together.

    Input: canonical trips; the default fills are applied first. Law: kept
    for ``all`` equals the row count of :func:`clean`.
    """
    filled = fill_defaults(df)
    named = rule_columns(rules)
    aggs = [F.count_if(c).alias(f"k_{n}") for n, c in named.items()]
    aggs.append(F.count_if(all_rules(rules)).alias("k_all"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    agg = filled.agg(*aggs)
    stacked = agg.selectExpr(
        _stack([(n, [f"k_{n}", "total"]) for n in [*named, "all"]], ["rule", "kept", "total"])
    )
    return stacked.select(
        "rule",
        F.col("kept").cast("bigint").alias("kept"),
        (F.col("total") - F.col("kept")).cast("bigint").alias("rejected"),
        F.col("total").cast("bigint").alias("total"),
    )


def cleaning_yield(df: DataFrame, key: Column | str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows before cleaning, kept by every rule and rejected, per ``key``.

    The fills do not touch any rule's column, so the kept count equals the
    row count of :func:`clean` per key. One pass with partial aggregation.
    """
    k = F.col(key) if isinstance(key, str) else key
    agg = df.groupBy(k).agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
        F.count_if(all_rules(rules)).cast("bigint").alias("kept_rows"),
    )
    return agg.withColumn("rejected_rows", F.col("input_rows") - F.col("kept_rows"))


def rule_rejections(df: DataFrame, key: Column | str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per ``key``: input rows, rows failing each rule (a null fails) and rows kept."""
    k = F.col(key) if isinstance(key, str) else key
    named = rule_columns(rules)
    return df.groupBy(k).agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
        *[F.count_if(~F.coalesce(c, F.lit(False))).cast("bigint").alias(f"failed_{n}") for n, c in named.items()],
        F.count_if(all_rules(rules)).cast("bigint").alias("kept_rows"),
    )


def speed_rule(max_mph: float = 100.0) -> Column:
    """A candidate fourth rule: positive duration and an average speed under ``max_mph``."""
    minutes = F.col("trip_duration_in_minutes")
    return (minutes > 0) & (F.col("trip_distance") / (minutes / F.lit(60.0)) < F.lit(max_mph))


def speed_rule_audit(cleaned: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Per pickup year, cleaned trips the speed rule would keep and reject."""
    agg = cleaned.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(speed_rule(max_mph)).cast("bigint").alias("kept"),
    )
    rejected = F.col("trips") - F.col("kept")
    return agg.select(
        "year", "trips", "kept", rejected.alias("rejected"), (rejected / F.col("trips")).alias("rejected_share")
    )
