"""Bronze-to-silver cleaning rules, shared by batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import match_kda
from matchlake.functions.clock import LOCAL_TIMEZONE, local_time
from matchlake.schemas import COUNTERS, ITEM_SLOTS, NESTED_FIELDS, SILVER

# The narrowest types that fit typical values of each counter, for compact exports.
NARROW_TYPES = {
    "kills": "tinyint",
    "deaths": "tinyint",
    "assists": "tinyint",
    "totalDamageDealtToChampions": "int",
    "goldEarned": "int",
    "visionScore": "tinyint",
    "totalMinionsKilled": "smallint",
    **dict.fromkeys(ITEM_SLOTS, "smallint"),
}


@dataclass(frozen=True)
class CleaningRules:
    """Filter criteria for games and the time zone used for local timestamps."""

    # The two ranked game modes.
    ranked_queues: tuple[int, ...] = (420, 440)
    # Placeholder values for a missing lane. SQL NULL is not treated as a placeholder.
    junk_lanes: tuple[str, ...] = ("NONE", "nan", "null", "NA", "")
    zone: str = LOCAL_TIMEZONE


DEFAULT_RULES = CleaningRules()


def is_ranked(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether the game was played in a ranked queue, or null if ``queueId`` is null."""
    return F.col("queueId").isin(*rules.ranked_queues)


def has_usable_lane(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return false only for placeholder lanes. A bare ``NOT IN`` would also drop null lanes."""
    lane = F.col("lane")
    return lane.isNull() | ~lane.isin(*rules.junk_lanes)


def has_valid_counters() -> Column:
    """Return whether every counter is non-null and fits a 32-bit integer. Never returns null."""
    return F.expr(" AND ".join(map(_is_valid_counter_sql, COUNTERS)))


def filter_ranked_rows(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter bronze to ranked rows without a placeholder lane.

    The nested columns, which account for most of bronze's size, are pruned from the scan.
    """
    return bronze.filter(is_ranked(rules) & has_usable_lane(rules)).drop(*NESTED_FIELDS)


def find_bad_counter_rows(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return ranked rows that fail validation, listing the invalid columns in ``bad_counters``."""
    invalid_names = (
        F.expr(f"if({_is_valid_counter_sql(counter)}, NULL, '{counter}')")
        for counter in COUNTERS
    )
    rejected = filter_ranked_rows(bronze, rules).filter(~has_valid_counters())
    return rejected.withColumn("bad_counters", F.concat_ws(",", *invalid_names))


def select_typed_games(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Select valid rows and cast their source columns to silver's types, without deduplicating."""
    return (
        filter_ranked_rows(bronze, rules)
        .filter(has_valid_counters())
        .selectExpr(
            "puuid",
            "gameCreation",
            "championName",
            "lane",
            "coalesce(win, false) AS win",
            *(f"int({counter}) AS {counter}" for counter in COUNTERS),
            *extra_cols,
        )
    )


def with_silver_columns(
    games: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add local time and KDA to the output of ``select_typed_games``, in silver's column order."""
    derived_cols = {
        "fecha_local": local_time("gameCreation", rules.zone),
        "kda": match_kda("kills", "deaths", "assists"),
    }
    return games.withColumns(derived_cols).selectExpr(*SILVER.names)


def clean(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean and deduplicate ``bronze`` into silver rows.

    The only shuffle is keyed on the whole row, so high-volume players cause no partition skew.
    Derived columns are added after the shuffle, so they cost nothing in jobs that do not use them.
    """
    return with_silver_columns(select_typed_games(bronze, rules).distinct(), rules)


def cleaning_funnel(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per fetch date, the bronze rows dropped by each rule and those that reach silver."""
    cleaning_status = (
        F.when(~has_usable_lane(rules), "junk_lane")
        .when(~is_ranked(rules).eqNullSafe(True), "unranked")
        .when(~has_valid_counters(), "bad_counter")
        .otherwise("clean")
    )
    drop_reasons = ("junk_lane", "unranked", "bad_counter")
    with_fetch_date = bronze.withColumn("fetch_date", F.col("fetched_at").cast("date"))
    daily_counts = (
        with_fetch_date.withColumn("verdict", cleaning_status)
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("bronze_rows"),
            *(
                F.count_if(F.col("verdict") == status).alias(status)
                for status in (*drop_reasons, "clean")
            ),
        )
    )
    games = select_typed_games(with_fetch_date, rules, "fetch_date")
    first_seen_counts = (
        games.groupBy(*(name for name in games.columns if name != "fetch_date"))
        .agg(F.min("fetch_date").alias("fetch_date"))
        .groupBy("fetch_date")
        .agg(F.count("*").alias("kept"))
    )
    return (
        daily_counts.join(first_seen_counts, "fetch_date", "left")
        .fillna({"kept": 0})
        .selectExpr(
            "fetch_date",
            "bronze_rows",
            *drop_reasons,
            "clean - kept AS repeated",
            "kept",
        )
    )


def _is_valid_counter_sql(counter: str) -> str:
    return (
        f"({counter} IS NOT NULL AND {counter} >= {-(2**31)} AND {counter} < {2**31})"
    )
