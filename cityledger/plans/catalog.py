"""Film and car catalogs: date repair, revenue, ratings, keyword matching, typed loads,
and pairings of members with groups and owners with listed items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger.functions.numeric import truncating_mean
from cityledger.functions.time import pivot_year_date, strict_two_digit_date
from cityledger.operators.joins import membership_join, pair_join
from cityledger.sources.files import read_json, read_json_strict, read_table

# Declared car record type.
CARS_SCHEMA = ("Name string, Miles_per_Gallon double, Cylinders bigint, Displacement double, "
               "Horsepower bigint, Weight_in_lbs bigint, Acceleration double, Year string, Origin string")

# Declared film record type.
MOVIES_SCHEMA = ("Title string, US_Gross bigint, Worldwide_Gross bigint, US_DVD_Sales bigint, "
                 "Production_Budget bigint, Release_Date string, MPAA_Rating string, Running_Time_min int, "
                 "Distributor string, Major_Genre string, Director string, IMDB_Rating double, IMDB_Votes bigint, "
                 "Rotten_Tomatoes_Rating int")

# Car make keywords searched for in names, in priority order.
MAKE_KEYWORDS = ["volkswagen", "vw", "volvo", "mercedes", "bmw"]


# ---------------------------------------------------------------- movies

def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Film catalog from JSON Lines with the declared types; absent fields are null."""
    return read_json(spark, path, MOVIES_SCHEMA)


def release_dates(movies: DataFrame) -> DataFrame:
    """Release dates parsed with 'dd-MMM-yy' exactly as written (yy means 20yy)."""
    return movies.select("Title", strict_two_digit_date("Release_Date").alias("parsed_date"))


def repair_release_dates(movies: DataFrame, pivot: int = 20) -> DataFrame:
    """Release dates with one-digit days padded and the century restored."""
    return movies.select("Title", pivot_year_date("Release_Date", pivot).alias("release_date"))


def movie_revenue(movies: DataFrame, genre: str | None = None, min_rating: float | None = None,
                  pivot: int = 20) -> DataFrame:
    """DVD sales + US gross + worldwide gross per movie (missing figures as 0).

    Derived per row, so repeated or null titles are never paired with each
    other.  Optional genre and minimum-rating filters.
    """
    rows = movies
    if genre is not None:
        rows = rows.filter(F.col("Major_Genre") == genre)
    if min_rating is not None:
        rows = rows.filter(F.col("IMDB_Rating") > min_rating)
    revenue = sum((F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("US_DVD_Sales", "US_Gross", "Worldwide_Gross")),
                  F.lit(0).cast("long"))
    return rows.select("Title", pivot_year_date("Release_Date", pivot).alias("release_date"),
                       revenue.alias("revenue"))


def total_revenue(movies: DataFrame) -> DataFrame:
    """One row: the sum of every movie's revenue under the label 'Total'."""
    return movie_revenue(movies).agg(F.sum("revenue").alias("total_revenue")).select(
        F.lit("Total").alias("income"), "total_revenue")


def director_averages(movies: DataFrame, null_as_zero: bool = True) -> DataFrame:
    """Mean rating and US gross per director; by default a missing figure counts as 0."""
    def fig(c):
        return F.coalesce(F.col(c), F.lit(0)) if null_as_zero else F.col(c)
    return movies.groupBy("Director").agg(F.avg(fig("IMDB_Rating")).alias("avg_rating"),
                                          F.avg(fig("US_Gross")).alias("avg_us_gross"))


def _rated(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("Major_Genre").isNotNull() & F.col("IMDB_Rating").isNotNull())


def genres(movies: DataFrame) -> DataFrame:
    """Distinct genres among movies that have both a genre and a rating."""
    return _rated(movies).select("Major_Genre").distinct()


def good_movies(movies: DataFrame, genre: str = "Drama", above: float = 6) -> DataFrame:
    """Movies of ``genre`` rated strictly above ``above``; null genres or ratings are left out."""
    return (movies.filter((F.col("Major_Genre") == genre) & (F.col("IMDB_Rating") > above))
            .select("Title", "Major_Genre", "IMDB_Rating"))


def genre_ratings(movies: DataFrame) -> DataFrame:
    """Mean rating per genre over movies with a genre and a rating (missing ratings left out)."""
    return _rated(movies).groupBy("Major_Genre").agg(F.avg("IMDB_Rating").alias("avg_rating"))


# ---------------------------------------------------------------- cars

def load_cars_strict(spark: SparkSession, path: str) -> DataFrame:
    """Car catalog from JSON Lines with the declared types; any malformed record fails the load."""
    return read_json_strict(spark, path, CARS_SCHEMA)


def _keyword_hits(name: str, keywords: Sequence[str]):
    words = [k.lower() for k in keywords]
    hits = F.array(*[F.struct(F.instr(F.col(name), F.lit(w)).alias("pos"), F.lit(i).alias("i"),
                              F.lit(w).alias("kw")) for i, w in enumerate(words)])
    return F.filter(hits, lambda h: h["pos"] > 0)


def extract_keyword(cars: DataFrame, keywords: Sequence[str] = MAKE_KEYWORDS, col: str = "Name") -> DataFrame:
    """Rows whose ``col`` contains a keyword (literal, case-sensitive), with the keyword found.

    The keyword whose match starts first wins; at the same start, the earlier
    keyword in the list.  No keywords, no rows.
    """
    if not keywords:
        return cars.select(col, F.lit(None).cast("string").alias("extract")).filter(F.lit(False))
    found = F.array_min(_keyword_hits(col, keywords))
    return cars.select(col, found["kw"].alias("extract")).filter(F.col("extract").isNotNull())


def filter_keywords(cars: DataFrame, keywords: Sequence[str] = MAKE_KEYWORDS, col: str = "Name") -> DataFrame:
    """Rows whose ``col`` contains any keyword (literal, case-sensitive); no keywords, no rows."""
    cond = F.lit(False)
    for w in keywords:
        cond = cond | F.col(col).contains(w.lower())
    return cars.filter(F.coalesce(cond, F.lit(False)))


def mean_horsepower(cars: DataFrame) -> DataFrame:
    """Whole-number mean horsepower, missing as 0, truncated toward zero."""
    return cars.agg(truncating_mean(F.sum(F.coalesce(F.col("Horsepower"), F.lit(0))),
                                    F.count(F.lit(1))).alias("mean_hp"))


# ---------------------------------------------------------------- pairings

def members_with_groups(members: DataFrame, groups: DataFrame, member_group: str = "group_id",
                        group_id: str = "group_id") -> DataFrame:
    """Each member paired with its group, both kept whole as ``member`` and ``group`` records.

    Members of unknown groups and groups without members give no row.
    """
    return pair_join(members, groups, member_group, group_id, "member", "group")


def owners_with_items(owners: DataFrame, items: DataFrame, owner_id: str = "owner_id",
                      ids: str = "item_ids", item_id: str = "item_id") -> DataFrame:
    """Full outer pairing of owners with the items their id arrays list (see ``membership_join``)."""
    return membership_join(owners, owner_id, ids, items, item_id)


# ---------------------------------------------------------------- runners

def _m(spark, d):
    return read_table(spark, d, "movies")


def _c(spark, d):
    return read_table(spark, d, "cars")


def run_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates parsed with 'dd-MMM-yy' exactly as written (yy means 20yy). Reads movies from
    ``tables_dir``.
    """
    return release_dates(_m(spark, tables_dir))


def run_repair_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates with one-digit days padded and the century restored. Reads movies from ``tables_dir``."""
    return repair_release_dates(_m(spark, tables_dir))


def run_movie_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DVD sales + US gross + worldwide gross per movie (missing figures as 0). Reads movies from
    ``tables_dir``.
    """
    return movie_revenue(_m(spark, tables_dir))


def run_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the sum of every movie's revenue under the label 'Total'. Reads movies from ``tables_dir``."""
    return total_revenue(_m(spark, tables_dir))


def run_director_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and US gross per director; by default a missing figure counts as 0. Reads movies from
    ``tables_dir``.
    """
    return director_averages(_m(spark, tables_dir))


def run_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genres among movies that have both a genre and a rating. Reads movies from ``tables_dir``."""
    return genres(_m(spark, tables_dir))


def run_good_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drama movies rated strictly above 6. Reads movies from ``tables_dir``."""
    return good_movies(_m(spark, tables_dir))


def run_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per genre over movies with a genre and a rating (missing ratings left out). Reads movies
    from ``tables_dir``.
    """
    return genre_ratings(_m(spark, tables_dir))


def run_extract_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars whose name contains one of the make keywords (volkswagen, vw, volvo, mercedes, bmw), with the
    keyword found first. Reads cars from ``tables_dir``.
    """
    return extract_keyword(_c(spark, tables_dir))


def run_filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars whose name contains any of the make keywords (volkswagen, vw, volvo, mercedes, bmw). Reads cars
    from ``tables_dir``.
    """
    return filter_keywords(_c(spark, tables_dir))


def run_mean_horsepower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number mean horsepower, missing as 0, truncated toward zero. Reads cars from ``tables_dir``."""
    return mean_horsepower(_c(spark, tables_dir))


# ---------------------------------------------------------------- SQL statement
# The same results in plain SQL (DuckDB dialect) over views named like the tables.

_MONTHS = "'Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'"
_SHAPE = "'^([0-9]{1,2})-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{2})$'"
_REPAIRED = (f"CASE WHEN regexp_matches(Release_Date, {_SHAPE}) THEN try_cast(make_date("
             f"CASE WHEN CAST(regexp_extract(Release_Date, {_SHAPE}, 3) AS INTEGER) >= 20 "
             f"THEN 1900 ELSE 2000 END + CAST(regexp_extract(Release_Date, {_SHAPE}, 3) AS INTEGER), "
             f"list_position([{_MONTHS}], regexp_extract(Release_Date, {_SHAPE}, 2)), "
             f"CAST(regexp_extract(Release_Date, {_SHAPE}, 1) AS INTEGER)) AS DATE) END")

RELEASE_DATES_SQL = f"""
SELECT Title, CASE WHEN regexp_matches(Release_Date, '^[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{2}}$')
                   THEN CAST(try_strptime('20' || substr(Release_Date, 8, 2) || '-' || substr(Release_Date, 4, 3)
                                          || '-' || substr(Release_Date, 1, 2), '%Y-%b-%d') AS DATE) END AS parsed_date
FROM movies
"""

REPAIR_RELEASE_DATES_SQL = f"SELECT Title, {_REPAIRED} AS release_date FROM movies"

MOVIE_REVENUE_SQL = f"""
SELECT Title, {_REPAIRED} AS release_date,
       CAST(coalesce(US_DVD_Sales, 0) + coalesce(US_Gross, 0) + coalesce(Worldwide_Gross, 0) AS BIGINT) AS revenue
FROM movies
"""

TOTAL_REVENUE_SQL = """
SELECT 'Total' AS income,
       CAST(sum(coalesce(US_DVD_Sales, 0) + coalesce(US_Gross, 0) + coalesce(Worldwide_Gross, 0)) AS BIGINT)
         AS total_revenue
FROM movies
"""

DIRECTOR_AVERAGES_SQL = """
SELECT Director, avg(coalesce(IMDB_Rating, 0)) AS avg_rating, avg(coalesce(US_Gross, 0)) AS avg_us_gross
FROM movies GROUP BY 1
"""

GENRES_SQL = "SELECT DISTINCT Major_Genre FROM movies WHERE Major_Genre IS NOT NULL AND IMDB_Rating IS NOT NULL"

GOOD_MOVIES_SQL = "SELECT Title, Major_Genre, IMDB_Rating FROM movies WHERE Major_Genre = 'Drama' AND IMDB_Rating > 6"

GENRE_RATINGS_SQL = """
SELECT Major_Genre, avg(IMDB_Rating) AS avg_rating FROM movies
WHERE Major_Genre IS NOT NULL AND IMDB_Rating IS NOT NULL GROUP BY 1
"""

_KW = "(VALUES ('volkswagen', 1), ('vw', 2), ('volvo', 3), ('mercedes', 4), ('bmw', 5)) k(kw, i)"

EXTRACT_KEYWORD_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, Name FROM cars)
SELECT any_value(c.Name) AS Name, arg_min(k.kw, instr(c.Name, k.kw) * 100 + k.i) AS extract
FROM c JOIN {_KW} ON instr(c.Name, k.kw) > 0 GROUP BY c.rid
"""

FILTER_KEYWORDS_SQL = """
SELECT * FROM cars WHERE contains(Name, 'volkswagen') OR contains(Name, 'vw') OR contains(Name, 'volvo')
                      OR contains(Name, 'mercedes') OR contains(Name, 'bmw')
"""

MEAN_HORSEPOWER_SQL = """
SELECT CASE WHEN count(*) > 0 THEN CAST(trunc(sum(coalesce(Horsepower, 0)) / count(*)) AS BIGINT) END AS mean_hp
FROM cars
"""
