"""Movie rating jobs over ``ratings`` (user_id, movie_id, rate, ts) and the small
``movies`` dimension (movie_id, movie_name, movie_type).

Movie ids match only as identical strings ('01' is not '1'). A rating is valid
when its rate is between 1 and 5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.enrich import enrich, lookup_misses
from loglens.operators.ordering import top_n_per_group
from loglens.operators.similarity import most_similar_sets
from loglens.operators.sizing import sized_broadcast
from loglens.plans.tables import table
from loglens.session import run_dir
from loglens.sources.records import read_movie_tables
from loglens.sources.sinks import write_delimited

MOVIE_ATTRS = ["movie_name", "movie_type"]
ENRICHED_COLUMNS = ["movie_id", "user_id", "rate", "movie_name", "movie_type", "ts"]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "movies")


def valid_ratings(df: DataFrame) -> DataFrame:
    return df.where(F.col("rate").between(1, 5))


def enrichment_job(rates: DataFrame, films: DataFrame, out_dir: str) -> DataFrame:
    """Enrich ratings map-side, write them as tab-separated text in
    ``ENRICHED_COLUMNS`` order, and set aside unknown and ambiguous ones."""
    enriched = enrich(rates, films, "movie_id", MOVIE_ATTRS, on_missing="drop").select(
        *ENRICHED_COLUMNS)
    write_delimited(enriched, f"{out_dir}/enriched")
    lookup_misses(rates, films, "movie_id").write.mode("overwrite").parquet(f"{out_dir}/misses")
    return enriched


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's name and type; unmatched ratings set aside."""
    return enrichment_job(ratings(spark, data_dir), movies(spark, data_dir),
                          run_dir(spark, "enriched_ratings"))


def enriched_ratings_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating, with null movie fields when the movie is unknown or ambiguous."""
    return enrich(ratings(spark, data_dir), movies(spark, data_dir), "movie_id", MOVIE_ATTRS,
                  on_missing="null").select(*ENRICHED_COLUMNS)


def movie_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie id is unknown or listed more than once."""
    return lookup_misses(ratings(spark, data_dir), movies(spark, data_dir), "movie_id").select(
        "user_id", "movie_id", "rate", "ts", "reason")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id: valid ratings, distinct raters and mean rate."""
    return valid_ratings(ratings(spark, data_dir)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"),
        F.avg("rate").alias("avg_rate"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean rate, first and last time."""
    return valid_ratings(ratings(spark, data_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("movie_id").alias("movies"),
        F.avg("rate").alias("avg_rate"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def latest_by_key(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The valid rating with the greatest (ts, rate) per (user_id, movie_id) and
    any ``extra_keys``."""
    keys = list(extra_keys or []) + ["user_id", "movie_id"]
    best = F.max(F.struct("ts", "rate"))
    per = valid_ratings(df).groupBy(*keys).agg(best.alias("_b"))
    return per.select(*keys, F.col("_b.rate").alias("rate"), F.col("_b.ts").alias("ts"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every user for every movie."""
    return latest_by_key(ratings(spark, data_dir))


def movie_genres(films: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) from the '|'-joined types of every movies row."""
    g = films.select("movie_id", F.explode(F.split("movie_type", "[|]")).alias("genre"))
    return g.where(F.col("genre") != "").distinct()


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-rated movies of every genre (ties by movie id)."""
    counts = valid_ratings(ratings(spark, data_dir)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    genres = movie_genres(movies(spark, data_dir))
    top = top_n_per_group(genres.join(counts, "movie_id"), n, ["genre"],
                          [F.desc("ratings"), F.asc("movie_id")])
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "ratings")


def similar_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every movie, the ``n`` others whose audiences overlap most with its own."""
    audiences = valid_ratings(ratings(spark, data_dir)).select(
        F.col("movie_id").alias("set"), F.col("user_id").alias("member")).distinct()
    return most_similar_sets(audiences, n).select(
        F.col("set").alias("movie_id"), "rank", F.col("similar").alias("similar_id"), "shared", "similarity")


def rating_files_job(spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str) -> DataFrame:
    """Enrich the ratings of ``::``-separated text files with movies from such a file.

    Of several lines for one movie the last wins. Writes the enriched ratings to
    ``out_dir/enriched`` as tab-separated text in ``ENRICHED_COLUMNS`` order, and the lines
    left out, movies included, to ``out_dir/rejected`` with the ``reason``: 'malformed' or
    'unknown_movie'.
    """
    films, rates = read_movie_tables(spark, movies_path, ratings_path, on_malformed="keep")
    last = F.max_by(F.struct(*MOVIE_ATTRS), "place").alias("m")
    current = films.where("is_valid").groupBy("movie_id").agg(last).select("movie_id", "m.*", F.lit(True).alias("known"))
    reason = F.when(~F.col("is_valid"), "malformed").when(F.col("known").isNull(), "unknown_movie")
    judged = rates.join(sized_broadcast(current), "movie_id", "left").withColumn("reason", reason)
    judged.write.parquet(f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    enriched = judged.where("reason IS NULL").select(*ENRICHED_COLUMNS)
    write_delimited(enriched, f"{out_dir}/enriched", inputs=[movies_path, ratings_path])
    rejected = ["file_path", "line", "reason"]
    judged.where("reason IS NOT NULL").select(*rejected).unionByName(
        films.where(~F.col("is_valid")).withColumn("reason", F.lit("malformed")).select(*rejected)
    ).write.parquet(f"{out_dir}/rejected")
    return enriched


def seen_tiers(most: int, first: int = 16, factor: int = 4) -> list[tuple[int, int]]:
    """Ranges (above, up to) of seen movies from 0 to ``most``, each ``factor`` times as far as the last."""
    ends = [0, first]
    while ends[-1] < most:
        ends.append(ends[-1] * factor)
    return list(zip(ends, [*ends[1:-1], most]))


def rating_recommendation(spark: SparkSession, data_dir: str, k: int = 10,
                          rank: int = 8, seed: int = 11) -> DataFrame:
    """Top ``k`` unseen movies per user from an ALS factorisation of the latest
    valid ratings, with the movie name and the predicted score.

    Ids are numbered densely in parallel (no driver-side index). ALS ranks every
    movie for a user; to keep ``k`` unseen ones after removing the seen ones, a
    user who has seen s movies needs the top k + s. Users are served in tiers of
    similar s, so all lists together grow with the ratings, and one heavy user does
    not widen the lists of others. Without a valid rating there are no rows.
    """
    from pyspark.ml.recommendation import ALS

    from loglens.operators.ordering import with_global_position

    latest = latest_by_key(ratings(spark, data_dir))
    users = with_global_position(latest.select("user_id").distinct(), ["user_id"], "_u")
    items = with_global_position(latest.select("movie_id").distinct(), ["movie_id"], "_m")
    train = latest.join(users, "user_id").join(items, "movie_id").select(
        F.col("_u").cast("int").alias("u"), F.col("_m").cast("int").alias("m"),
        F.col("rate").cast("float").alias("r"))
    if train.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, movie_id string, movie_name string, score double")
    model = ALS(userCol="u", itemCol="m", ratingCol="r", rank=rank, maxIter=10, regParam=0.1,
                seed=seed, coldStartStrategy="drop").fit(train)
    seen = train.groupBy("u").agg(F.count(F.lit(1)).alias("_seen")).persist()
    tiers = [model.recommendForUserSubset(seen.where(F.col("_seen").between(low + 1, high)).select("u"), k + high)
             for low, high in seen_tiers(seen.agg(F.max("_seen")).first()[0])]
    tiers = reduce(DataFrame.unionByName, tiers)
    recs = tiers.select("u", F.explode("recommendations").alias("_rec")).select(
        "u", F.col("_rec.m").alias("m"), F.col("_rec.rating").alias("score"))
    unseen = recs.join(train.select("u", "m"), ["u", "m"], "left_anti")
    top = top_n_per_group(unseen, k, ["u"], [F.desc("score"), F.asc("m")])
    named = top.join(users.select(F.col("_u").cast("int").alias("u"), "user_id"), "u").join(
        items.select(F.col("_m").cast("int").alias("m"), "movie_id"), "m")
    titles = movies(spark, data_dir).groupBy("movie_id").agg(F.min("movie_name").alias("movie_name"))
    return named.join(titles, "movie_id", "left").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "movie_name",
        F.col("score").cast("double"))


# --- reference SQL (DuckDB) -------------------------------------------------------

MOVIE_KEYS_SQL = """
WITH m AS (SELECT movie_id, count(*) AS copies, min(movie_name) AS movie_name,
                  min(movie_type) AS movie_type FROM movies GROUP BY movie_id)
"""

ENRICHED_RATINGS_SQL = MOVIE_KEYS_SQL + """
SELECT r.movie_id, r.user_id, r.rate, m.movie_name, m.movie_type, r.ts
FROM ratings r JOIN m ON r.movie_id = m.movie_id WHERE m.copies = 1
"""

ENRICHED_KEEP_MISSING_SQL = MOVIE_KEYS_SQL + """
SELECT r.movie_id, r.user_id, r.rate,
       CASE WHEN m.copies = 1 THEN m.movie_name END AS movie_name,
       CASE WHEN m.copies = 1 THEN m.movie_type END AS movie_type, r.ts
FROM ratings r LEFT JOIN m ON r.movie_id = m.movie_id
"""

LOOKUP_MISSES_SQL = MOVIE_KEYS_SQL + """
SELECT r.user_id, r.movie_id, r.rate, r.ts,
       CASE WHEN m.copies IS NULL THEN 'unknown' ELSE 'ambiguous' END AS reason
FROM ratings r LEFT JOIN m ON r.movie_id = m.movie_id WHERE m.copies IS NULL OR m.copies > 1
"""

VALID_RATINGS_SQL = "WITH v AS (SELECT * FROM ratings WHERE rate BETWEEN 1 AND 5)\n"

MOVIE_STATS_SQL = VALID_RATINGS_SQL + """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rate) AS avg_rate
FROM v GROUP BY movie_id
"""

USER_STATS_SQL = VALID_RATINGS_SQL + """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rate) AS avg_rate,
       min(ts) AS first_ts, max(ts) AS last_ts FROM v GROUP BY user_id
"""

LATEST_RATINGS_SQL = VALID_RATINGS_SQL + """
SELECT user_id, movie_id, rate, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rate DESC) AS r FROM v)
WHERE r = 1
"""

TOP_MOVIES_PER_GENRE_SQL = VALID_RATINGS_SQL + """
, g AS (SELECT DISTINCT movie_id, unnest(string_split(movie_type, '|')) AS genre FROM movies),
c AS (SELECT movie_id, count(*) AS ratings FROM v GROUP BY movie_id)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, ratings FROM (
  SELECT g.genre, c.movie_id, c.ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY c.ratings DESC, c.movie_id) AS rank
  FROM (SELECT DISTINCT * FROM g WHERE genre <> '') g JOIN c ON g.movie_id = c.movie_id)
WHERE rank <= 10
"""

SIMILAR_MOVIES_SQL = """
WITH a AS (SELECT DISTINCT movie_id, user_id FROM ratings WHERE rate BETWEEN 1 AND 5),
n AS (SELECT movie_id, count(*) AS size FROM a GROUP BY 1),
s AS (SELECT x.movie_id, y.movie_id AS similar_id, count(*) AS shared
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2),
f AS (SELECT s.*, shared / (n.size + m.size - shared) AS similarity
      FROM s JOIN n ON n.movie_id = s.movie_id JOIN n m ON m.movie_id = s.similar_id)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, shared DESC, similar_id) AS rank FROM f)
WHERE rank <= 10
"""

RATING_FILES_SQL = """
WITH clean AS (
  SELECT regexp_replace(concat(movie_id, '::', movie_name, '::', movie_type), '[\\r\\n]', ' ', 'g') AS line FROM movies),
m AS (SELECT f[1] AS movie_id, arg_max(f[2], line) AS movie_name, arg_max(f[3], line) AS movie_type
      FROM (SELECT line, string_split(line, '::') AS f FROM clean) WHERE len(f) >= 3 GROUP BY 1),
r AS (SELECT string_split(regexp_replace(concat(user_id, '::', movie_id, '::', rate, '::', ts), '[\\r\\n]', ' ', 'g'), '::') AS f
      FROM ratings),
g AS (SELECT f[1] AS user_id, f[2] AS movie_id, TRY_CAST(f[3] AS INTEGER) AS rate, TRY_CAST(f[4] AS BIGINT) AS ts
      FROM r WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+'))
SELECT movie_id, user_id, rate, movie_name, movie_type, ts FROM g JOIN m USING (movie_id)
WHERE rate IS NOT NULL AND ts IS NOT NULL
"""
