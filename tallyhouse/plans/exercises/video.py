"""Video service queries: highly rated titles and genres, heavy viewers, unwatched titles and the top title's cast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, min_by, posexplode

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.compare import above_average, groups_above_overall_mean
from tallyhouse.operators.matching import without_match
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ranking import most_frequent
from tallyhouse.plans.loads.video import title_genres
from tallyhouse.plans.questions import make_question
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed, video
from tallyhouse.sources.scratch import materialize


def _scores_by_title(ratings: DataFrame) -> DataFrame:
    by_title = ratings.filter(isnotnull("score")).groupBy("content_id")
    return materialize(
        by_title.agg(F.sum("score").alias("points"), count("*").alias("rating_count"))
    )


def titles_above_mean_score(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return titles whose ``mean_score`` exceeds the overall mean, which includes ratings of unknown titles."""
    scores = _scores_by_title(ratings)
    above_mean = titles.join(
        groups_above_overall_mean(scores, "points", "rating_count", scores),
        "content_id",
    )
    return above_mean.select(
        *titles.columns,
        "rating_count",
        ratio("points", "rating_count").alias("mean_score")
    )


def genres_above_mean_score(
    title_genre_pairs: DataFrame, ratings: DataFrame, genre_col: str
) -> DataFrame:
    """Return genres whose ``mean_score`` exceeds ``overall_mean``. Expects distinct (title, genre) pairs.

    A rating counts towards each genre of its title, but only once towards the overall mean.
    """
    scores = _scores_by_title(ratings)
    by_genre = title_genre_pairs.join(scores, "content_id").groupBy(genre_col)
    by_genre = by_genre.agg(
        F.sum("points").alias("points"), F.sum("rating_count").alias("rating_count")
    )
    above_mean = groups_above_overall_mean(by_genre, "points", "rating_count", scores)
    return above_mean.select(
        genre_col,
        "rating_count",
        ratio("points", "rating_count").alias("mean_score"),
        "overall_mean",
    )


def viewers_above_mean(
    users: DataFrame, viewings: DataFrame, bases: Sequence[str] = ("total",)
) -> DataFrame:
    """Return users with above-average watch time, either in total (``basis`` "total") or per viewing ("view")."""
    by_user = viewings.filter(isnotnull("watch_minutes")).groupBy("user_id")
    by_user = by_user.agg(
        F.sum("watch_minutes").alias("total_minutes"), count("*").alias("viewings")
    )
    viewers = materialize(users.join(by_user, "user_id"))
    results_by_basis = {
        "total": above_average(viewers, "total_minutes"),
        "view": groups_above_overall_mean(
            viewers, "total_minutes", "viewings", viewers
        ).drop("overall_mean"),
    }
    return union_all(
        results_by_basis[basis].withColumn("basis", lit(basis)) for basis in bases
    )


def named_genres_above_mean_score(
    genres: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Deduplicate the title-genre bridge table, apply ``genres_above_mean_score`` and join the genre attributes."""
    title_genre_pairs = links.select("content_id", "genre_id").distinct()
    return genres.join(
        genres_above_mean_score(title_genre_pairs, ratings, "genre_id"), "genre_id"
    )


def cast_of_top_titles(
    titles: DataFrame, viewings: DataFrame, roles: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return the cast of the most watched titles, with one row per title and actor even for multiple roles."""
    top_titles = most_frequent(
        titles.select("content_id", "title"), viewings, "content_id", "viewings"
    )
    return actors.join(
        roles.select("content_id", "actor_id")
        .join(top_titles, "content_id")
        .distinct(),
        "actor_id",
    )


VIDEO_QUESTIONS = {
    "well_rated_titles": make_question(
        titles_above_mean_score, video.CONTENTS, video.RATINGS
    ),
    "heavy_viewers": make_question(
        viewers_above_mean, video.USERS, video.WATCH_HISTORY
    ),
    "well_rated_genres": make_question(
        named_genres_above_mean_score, video.GENRES, video.CONTENT_GENRES, video.RATINGS
    ),
    "unwatched_titles": make_question(
        without_match, video.CONTENTS, video.WATCH_HISTORY, on="content_id"
    ),
    "top_title_cast": make_question(
        cast_of_top_titles,
        video.CONTENTS,
        video.WATCH_HISTORY,
        video.CONTENT_ACTORS,
        video.ACTORS,
    ),
}


def _deduplicate_viewings(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate viewings, selecting only ``watch_id`` and ``columns`` first to reduce shuffle size."""
    return history.select("watch_id", *columns).distinct()


def well_rated_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return titles whose mean viewer score is above the mean of all scores."""
    titles, history = read_tables(spark, source, feed.TITLES, feed.WATCH_HISTORY)
    return titles_above_mean_score(
        titles.select("content_id", "title"),
        _deduplicate_viewings(history, "content_id", "score"),
    )


def heavy_viewers(spark: SparkSession, source: str) -> DataFrame:
    """Return shoppers with above-average watch time, separately by total minutes and by minutes per viewing."""
    shoppers, history = read_tables(spark, source, feed.SHOPPERS, feed.WATCH_HISTORY)
    users = shoppers.select(col("customer_id").alias("user_id"), "customer_name")
    above_mean = viewers_above_mean(
        users,
        _deduplicate_viewings(history, "user_id", "watch_minutes"),
        bases=("total", "view"),
    )
    return above_mean.select(
        "basis", "user_id", "customer_name", "total_minutes", "viewings"
    )


def well_rated_genres(spark: SparkSession, source: str) -> DataFrame:
    """Return genres whose mean viewer score is above the mean of all scores."""
    titles, history = read_tables(spark, source, feed.TITLES, feed.WATCH_HISTORY)
    ratings = _deduplicate_viewings(history, "content_id", "score")
    return genres_above_mean_score(title_genres(titles), ratings, "genre")


def unwatched_titles(spark: SparkSession, source: str) -> DataFrame:
    """The titles with no viewing record."""
    titles, history = read_tables(spark, source, feed.TITLES, feed.WATCH_HISTORY)
    return without_match(
        titles.select("content_id", "title", "age_rating"), history, "content_id"
    )


def top_title_cast(spark: SparkSession, source: str) -> DataFrame:
    """Return the cast of the most watched title, including ties. Duplicate actors keep their first listed name."""
    titles, history = read_tables(spark, source, feed.TITLES, feed.WATCH_HISTORY)
    viewings = _deduplicate_viewings(history, "content_id")
    top_titles = most_frequent(
        titles.select("content_id", "actors"), viewings, "content_id", "viewings"
    )
    credits = top_titles.select(
        "content_id", "viewings", posexplode("actors").alias("billing", "actor")
    )
    by_actor = credits.filter(isnotnull("actor.actor_id")).groupBy(
        "content_id", "actor.actor_id", "viewings"
    )
    deduplicated_cast = by_actor.agg(
        min_by("actor.actor_name", "billing").alias("actor_name")
    )
    return deduplicated_cast.select("content_id", "actor_id", "actor_name", "viewings")
