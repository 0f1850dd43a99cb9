"""Manager ratings from all games in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.session import checkpoint_root, fresh_location

START, STEP, SPREAD = 1500.0, 32.0, 400.0


def _after(ratings: DataFrame, games: DataFrame) -> DataFrame:
    """Everyone's games and rating after the ``games`` of one week.

    Ratings are joined by shuffling both sides: a broadcast would send all managers
    through the driver twice a week.
    """
    own, other = (ratings.select(F.col("user_id").alias(who), F.col("rating").alias(f"{who}_rating")).hint("merge") for who in ("user", "opponent"))
    rated = games.join(own, "user").join(other, "opponent")
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opponent_rating") - F.col("user_rating")) / SPREAD))
    change = STEP * (F.col("share") - expected)
    one = F.lit(1).cast("long").alias("games")
    changes = rated.select(F.inline(F.array(F.struct(F.col("user").alias("user_id"), one, change.alias("rating")),
                                            F.struct(F.col("opponent").alias("user_id"), one, (-change).alias("rating")))))
    return ratings.unionByName(changes).groupBy("user_id").agg(F.sum("games").alias("games"), F.sum("rating").alias("rating"))


def manager_ratings(matchup_rows: DataFrame) -> DataFrame:
    """Every manager's Elo rating after all games, so that a win over a strong opponent counts for more.

    All games of a week, in whatever league, use the ratings from before it, so
    the weeks follow one another and each is one distributed step: ratings join
    the week's games, and the changes are added up per manager.  Every step is
    written to the shared checkpoint folder, which keeps the plans short and
    lets a lost executor repeat no more than its own week.  Games of a manager
    against themselves and games without both scores do not count.
    """
    spark = matchup_rows.sparkSession
    folder = fresh_location(checkpoint_root(spark), "manager-ratings")
    a, b = F.col("points_root"), F.col("points_challenger")
    share = F.when(a > b, 1.0).when(a < b, 0.0).when(a == b, 0.5)
    # Every pair of rosters is there in both directions; one of them is the game, the other only names a manager.
    rows = matchup_rows.select("season", "week", F.col("user_id_root").alias("user"), F.col("user_id_challenger").alias("opponent"),
                               F.when((F.col("roster_id_root") < F.col("roster_id_challenger")) & (F.col("user") != F.col("opponent")), share).alias("share"))
    rows.write.partitionBy("season", "week").parquet(f"{folder}/games")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/games")
    games = rows.where("share is not null")

    ratings = rows.where("user is not null").select(F.col("user").alias("user_id")).distinct().select(
        "user_id", F.lit(0).cast("long").alias("games"), F.lit(START).alias("rating"))

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    ratings = written(ratings, "start")
    for season, week in sorted(tuple(r) for r in games.select("season", "week").distinct().collect()):
        week_games = games.where((F.col("season") == season) & (F.col("week") == week))
        ratings = written(_after(ratings, week_games), f"after-{season}-{week}")
    return ratings
