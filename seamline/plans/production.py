"""Production-log reports.

Tonnage entries may be negative (entry errors); those count as 0 tons but
their grades still count in the mean.  All sums are exact decimals and
every rounded value is rounded down exactly (see
:mod:`seamline.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.numeric import clamp_negative, floor_quotient
from seamline.functions.timeparse import month_start
from seamline.operators.quality import Rule, failing, passing

TONS_SCALE = 2
GRADE_SCALE = 1
SHIFTS = ("Day", "Night")


def _production_aggregates() -> list:
    tons = F.col("tons_extracted")
    grade = F.col("quality_grade")
    return [
        F.sum(clamp_negative(tons)).alias("_tons"),
        F.sum(grade).alias("_grade_sum"),
        F.count(grade).alias("_grade_n"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(tons < 0).alias("negative_entries"),
    ]


def _mean_grade() -> F.Column:
    return floor_quotient(F.col("_grade_sum"), F.col("_grade_n"), 2, GRADE_SCALE)


def daily_production(logs: DataFrame) -> DataFrame:
    """Per production date, all mines: clamped tonnage and the floored mean grade."""
    daily = logs.groupBy("date").agg(*_production_aggregates())
    return daily.select(
        "date",
        F.col("_tons").cast("double").alias("total_production_daily"),
        _mean_grade().alias("average_quality_grade"),
    )


def mine_daily_production(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Per mine and date: clamped tonnage, floored mean grade and entry counts."""
    daily = logs.groupBy("mine_id", "date").agg(*_production_aggregates())
    named = daily.join(mines.select("mine_id", "mine_code", "mine_name"), "mine_id", "left")
    return named.select(
        "mine_id", "mine_code", "mine_name", "date",
        F.col("_tons").cast("double").alias("total_production"),
        _mean_grade().alias("average_quality_grade"),
        "entries", "negative_entries",
    )


def mine_daily_totals(logs: DataFrame) -> DataFrame:
    """Per mine and date: clamped tonnage (double) and the floored mean grade."""
    daily = logs.groupBy("mine_id", "date").agg(*_production_aggregates())
    return daily.select(
        "mine_id", "date",
        F.col("_tons").cast("double").alias("total_production"),
        _mean_grade().alias("average_quality_grade"),
    )


def clean_shift(shift: F.Column) -> F.Column:
    """Trimmed, case-insensitive shift names shown as 'Day' / 'Night'."""
    trimmed = F.trim(shift)
    out = trimmed
    for name in reversed(SHIFTS):
        out = F.when(F.lower(trimmed) == name.lower(), F.lit(name)).otherwise(out)
    return out


def shift_daily_production(logs: DataFrame) -> DataFrame:
    """Clamped tonnage per date and cleaned shift."""
    return logs.groupBy("date", clean_shift(F.col("shift")).alias("shift")).agg(
        F.sum(clamp_negative(F.col("tons_extracted"))).cast("double").alias("total_production"),
        F.count(F.lit(1)).alias("entries"),
    )


def monthly_production_rollup(logs: DataFrame) -> DataFrame:
    """Monthly clamped tonnage per mine, month subtotals and a grand total."""
    rolled = logs.rollup(month_start(F.col("date")).alias("month"), "mine_id").agg(
        F.sum(clamp_negative(F.col("tons_extracted"))).cast("decimal(20,2)").alias("total_production"),
        F.count(F.lit(1)).alias("entries"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "mine").when(F.col("_gid") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "mine_id", "total_production", "entries")


def negative_tonnage_logs(logs: DataFrame) -> DataFrame:
    """Entries whose tonnage is below zero (NULL is not)."""
    return logs.filter(F.col("tons_extracted") < 0)


def grade_median_by_mine_month(logs: DataFrame) -> DataFrame:
    """Exact median grade per mine and month.

    ``median`` keeps a count per distinct value, and grades have one
    decimal, so its state stays small however many entries a mine has.
    """
    return logs.groupBy("mine_id", month_start(F.col("date")).alias("month")).agg(
        F.count("quality_grade").alias("entries"),
        F.median(F.col("quality_grade").cast("double")).alias("median_grade"),
    )


def approx_grade_median_by_mine(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median grade per mine (rank error about 1/accuracy)."""
    graded = logs.filter(F.col("quality_grade").isNotNull())
    return graded.groupBy("mine_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx(F.col("quality_grade").cast("double"), 0.5, accuracy).alias("median_grade"),
    )


def production_7day_average(mine_daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of each mine's daily production.

    The window is a range over day numbers, so dates missing from the log
    are simply absent rather than counted as zero.  Partitions hold one
    row per mine and date, bounded by the calendar.
    """
    day = F.unix_date(F.col("date"))
    w = Window.partitionBy("mine_id").orderBy(day).rangeBetween(-6, 0)
    return mine_daily.select(
        "mine_id", "date", "total_production",
        F.avg("total_production").over(w).alias("avg_7d"),
        F.count("total_production").over(w).alias("days_in_window"),
    )


def production_day_change(mine_daily: DataFrame) -> DataFrame:
    """Change of each mine's production since its previous production date."""
    w = Window.partitionBy("mine_id").orderBy("date")
    prev = mine_daily.select(
        "mine_id", "date", "total_production",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("total_production").over(w).alias("previous_production"),
    )
    return prev.withColumn("change", F.col("total_production") - F.col("previous_production"))


def sampled_daily_production(logs: DataFrame, seed: int, fraction: float = 0.1) -> DataFrame:
    """Daily production estimated from an independent per-entry sample.

    Each entry is kept when a seeded hash of its key falls below
    ``fraction``; the decision depends only on the seed and the entry, not
    on partitioning or task retries, so the sample is reproducible.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("log_id")), 11).cast("double") / F.lit(float(2 ** 53))
    kept = logs.filter(u < F.lit(fraction))
    daily = kept.groupBy("date").agg(
        F.count(F.lit(1)).alias("sampled_entries"),
        F.coalesce(F.sum(clamp_negative(F.col("tons_extracted"))), F.lit(0)).alias("_tons"),
    )
    return daily.select("date", "sampled_entries",
                        (F.col("_tons").cast("double") / F.lit(fraction)).alias("estimated_production"))


def production_log_rules(mines: DataFrame) -> list[Rule]:
    """Data rules for production entries; needs ``_known_mine`` (see below)."""
    tons = F.col("tons_extracted")
    return [
        Rule("missing tonnage", lambda: tons.isNull()),
        Rule("negative tonnage", lambda: tons < 0),
        Rule("missing grade", lambda: F.col("quality_grade").isNull()),
        Rule("bad shift", lambda: ~F.coalesce(F.col("shift").isin(*SHIFTS), F.lit(False))),
        Rule("unknown mine", lambda: ~F.col("_known_mine")),
    ]


def with_known_mine(logs: DataFrame, mines: DataFrame) -> DataFrame:
    known = mines.select("mine_id", F.lit(True).alias("_known_mine")).distinct()
    return logs.join(known, "mine_id", "left").withColumn(
        "_known_mine", F.coalesce(F.col("_known_mine"), F.lit(False)))


def production_log_split(logs: DataFrame, mines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean entries, failing entries with sorted ``reasons``)."""
    cols = logs.columns
    marked = with_known_mine(logs, mines)
    rules = production_log_rules(mines)
    bad = failing(marked, rules).select(*cols, "reasons")
    good = passing(marked, rules).select(*cols)
    return good, bad


def production_sigma_clip(daily: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Flag outlier days by repeated sigma clipping of daily totals.

    Each round computes the mean and population deviation of the days not
    yet flagged and flags those further than ``sigmas`` deviations away;
    it stops after a round that flags nothing.  The daily totals, one row per
    date, are kept between rounds, and each round is one aggregate over them.
    """
    days = daily.filter(F.col("total_production_daily").isNotNull()).select("date", "total_production_daily").cache()
    x = F.col("total_production_daily")
    bounds: list[tuple[float, float]] = []

    def flagging() -> Column:
        """The rounds, as (round, mean, limit), that flag a day."""
        rounds = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(mean).alias("mean"), F.lit(limit).alias("limit"))
                           for k, (mean, limit) in enumerate(bounds, 1)])
        return F.filter(rounds, lambda b: F.abs(x - b["mean"]) > b["limit"])

    before = None
    while True:
        kept = days.filter(F.size(flagging()) == 0) if bounds else days
        stats = kept.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s"), F.count(F.lit(1)).alias("n")).first()
        if stats["n"] == before or not stats["s"]:
            break
        before = stats["n"]
        bounds.append((float(stats["m"]), sigmas * float(stats["s"])))
    rnd = F.get(flagging(), F.lit(0))["k"] if bounds else F.lit(None).cast("int")
    return days.select("date", "total_production_daily", rnd.isNotNull().alias("outlier"), rnd.alias("round"))


# Daily production as a Spark SQL statement over a production-log table
# named by ``{logs}``, for rebuilding warehouse tables from SQL.  Grades
# have one decimal, so ``sum * 100`` is a whole number and integral
# division floors the non-negative mean exactly.
DAILY_PRODUCTION_SQL = """
SELECT date,
       CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_production_daily,
       CASE WHEN count(quality_grade) > 0
            THEN CAST(div(CAST(sum(quality_grade) * 100 AS DECIMAL(38,0)), count(quality_grade)) AS DOUBLE) / 100
       END AS average_quality_grade
FROM {logs}
GROUP BY date
"""
