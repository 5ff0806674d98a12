"""Entry points that run the matching jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.matching import company_names, cross_feed, vacancies
from hirelake.sources.tables import FeedTables


def cross_feed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids used by both feeds and whether they refer to the same posting."""
    return cross_feed.find_id_collisions(FeedTables(spark, data_dir).listings())


def cross_feed_same_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match array postings to the same vacancy in the envelope feed."""
    return cross_feed.match_vacancies(FeedTables(spark, data_dir).listings())


def vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the staged postings into vacancies."""
    return vacancies.group_vacancies(FeedTables(spark, data_dir).listings())


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored company names across spelling variants and typos."""
    return company_names.group_company_names(FeedTables(spark, data_dir).postings())
