"""Reports on item builds, perks and challenge metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from matchlake.bronze.fetches import get_latest_fetches
from matchlake.functions.arithmetic import percent
from matchlake.functions.items import distinct_items, format_items
from matchlake.functions.json_text import (
    variant_to_number,
    normalise_quotes,
    explode_entries,
    with_parsed_json,
)
from matchlake.gold.champions import filter_known_champions
from matchlake.operators.joins import Lookup, lookup_join, union_by_name
from matchlake.schemas import BUILD_SLOTS, ITEM_SLOTS
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules, is_ranked
from matchlake.sources.workspace import materialize, materialize_with


def item_win_rates(games: DataFrame) -> DataFrame:
    """Compute the usage rate and win rate per champion and item."""
    # Append a null sentinel item to every game to get each champion's total in the same pass.
    item = F.explode(
        F.array_append(distinct_items(ITEM_SLOTS), F.lit(None).cast("int"))
    )
    item_counts = materialize(
        filter_known_champions(games)
        .select("championName", "win", item.alias("item_code"))
        .groupBy("championName", "item_code")
        .agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    )
    champion_totals = item_counts.filter("item_code IS NULL").selectExpr(
        "championName", "games AS all_games"
    )
    return lookup_join(
        item_counts.filter("item_code IS NOT NULL"), champion_totals, ["championName"]
    ).select(
        "championName",
        "item_code",
        "games",
        F.expr("games / all_games AS carry_share"),
        percent("wins", "games").alias("win_rate"),
    )


def frequent_item_sets(games: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find all itemsets that occur in at least ``min_percent`` of games, using exact counts.

    Uses Apriori: itemsets grow one item at a time, and only frequent ones are extended. A game has
    at most 20 itemsets of a given size, so at most ``2000 / min_percent`` per size can be frequent.
    """
    builds, stats = materialize_with(
        games.groupBy(distinct_items(BUILD_SLOTS).alias("build")).agg(
            F.count("*").alias("games"), F.count_if("win").alias("wins")
        ),
        games=F.zeroifnull(F.sum("games")),
    )
    candidates = builds.withColumn("items", F.array().cast("array<int>"))
    itemsets_by_size = []
    for _ in BUILD_SLOTS:
        candidates = (
            candidates.withColumn("item", F.explode("build"))
            .filter("coalesce(item > try_element_at(items, -1), true)")
            .selectExpr("build", "games", "wins", "array_append(items, item) AS items")
        )
        frequent_itemsets = Lookup.of(
            candidates.groupBy("items")
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .filter(F.col("games") * 100 >= stats["games"] * min_percent)
        )
        itemsets_by_size.append(frequent_itemsets.rows)
        # Stop early: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if frequent_itemsets.count <= len(itemsets_by_size):
            break
        candidates = frequent_itemsets.join_to(candidates, ["items"], "left_semi")
    return union_by_name(itemsets_by_size).select(
        format_items("items").alias("item_set"),
        F.size("items").alias("set_size"),
        "games",
        percent("wins", "games").alias("win_rate"),
    )


def challenge_stats(bronze: DataFrame) -> DataFrame:
    """Compute count, mean and max of each numeric challenge metric per champion, in all queues."""
    games = filter_known_champions(
        get_latest_fetches(bronze, ["championName", "challenges"])
    )
    parsed_games = with_parsed_json(
        games, "metrics", normalise_quotes("challenges"), VariantType()
    )
    metric_value = variant_to_number("value")
    return (
        explode_entries(parsed_games.select("championName", "metrics"), "metrics")
        .groupBy("championName", F.col("key").alias("metric"))
        .agg(
            F.count(metric_value).alias("games"),
            F.avg(metric_value).alias("mean_value"),
            F.max(metric_value).alias("max_value"),
        )
        .filter("games > 0")
    )


def perk_win_rates(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ranked game count and win rate per champion and primary/secondary perk style.

    Games are pre-aggregated by raw perk JSON, so each distinct string is parsed once per champion.
    """

    def extract_style(index: int) -> Column:
        value = F.try_variant_get("chosen", f"$.styles[{index}].style", "variant")
        return variant_to_number(value, "bigint")

    games = filter_known_champions(
        get_latest_fetches(bronze, ["queueId", "championName", "win", "perks"])
    )
    perk_counts = (
        games.filter(is_ranked(rules))
        .groupBy("championName", "perks")
        .agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    )
    return (
        with_parsed_json(
            perk_counts, "chosen", normalise_quotes("perks"), VariantType()
        )
        .groupBy(
            "championName",
            extract_style(0).alias("primary_style"),
            extract_style(1).alias("secondary_style"),
        )
        .agg(
            F.sum("games").alias("games"),
            percent(F.sum("wins"), F.sum("games")).alias("win_rate"),
        )
        .filter("primary_style IS NOT NULL")
    )
