"""Entry points for running the reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.reports import companies, dashboard, salaries, sketches, tags, trends
from hirelake.sources.tables import FeedTables
from hirelake.workspace import new_folder_path


def jobs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings at each of the six charted seniority levels."""
    metrics = dashboard.level_figures(FeedTables(spark, data_dir).postings())
    return dashboard.jobs_by_level(metrics)


def min_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest `salary_min` and the mean salary midpoint per level."""
    metrics = dashboard.level_figures(FeedTables(spark, data_dir).postings())
    return dashboard.min_salary_by_level(metrics)


def max_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest `salary_max` and the mean salary midpoint per level."""
    metrics = dashboard.level_figures(FeedTables(spark, data_dir).postings())
    return dashboard.max_salary_by_level(metrics)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five companies with the most postings."""
    return dashboard.top_companies(FeedTables(spark, data_dir).postings())


def salary_spread_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and the maximum salary per level."""
    return salaries.salary_spread_by_level(FeedTables(spark, data_dir).postings())


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose salary is far from their level's median."""
    return salaries.salary_outliers(FeedTables(spark, data_dir).postings())


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles by level and remote flag."""
    return salaries.approx_salary_quantiles(FeedTables(spark, data_dir).postings())


def postings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count, share, remote count and median salary per location."""
    return salaries.postings_by_location(FeedTables(spark, data_dir).postings())


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries of remote and non-remote postings with the same title, per level."""
    return salaries.remote_pay_gap(FeedTables(spark, data_dir).postings())


def monthly_postings_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly posting trend for each level."""
    return trends.monthly_postings_by_level(FeedTables(spark, data_dir).postings())


def level_remote_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's drill-down totals by level, remote flag and year."""
    return trends.level_remote_year_totals(FeedTables(spark, data_dir).postings())


def rolling_posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily postings, with trailing 28-day totals of postings and companies."""
    return trends.rolling_posting_volume(FeedTables(spark, data_dir).postings())


def top_companies_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five companies with the most postings at each level."""
    return companies.top_companies_by_level(FeedTables(spark, data_dir).postings())


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hiring profile for each company."""
    return companies.company_hiring_profile(FeedTables(spark, data_dir).postings())


def repost_pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days elapsed and pay ratio between consecutive postings of a vacancy."""
    return companies.repost_pay_changes(FeedTables(spark, data_dir).postings())


def salary_by_industry_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand and salary per industry or skill tag."""
    return tags.salary_by_industry_tag(FeedTables(spark, data_dir).postings())


def top_tags_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each quarter."""
    return tags.top_tags_by_quarter(FeedTables(spark, data_dir).postings())


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that frequently co-occur in postings."""
    return tags.frequent_tag_sets(FeedTables(spark, data_dir).postings())


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per week from saved daily sketches."""
    listings = FeedTables(spark, data_dir).listings()
    daily_sketches = sketches.save_daily_sketches(
        listings, new_folder_path(spark, "daily_sketches")
    )
    return sketches.estimate_weekly_distinct_counts(daily_sketches)


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that appear most frequently in the feeds (heavy hitters)."""
    return sketches.find_frequent_companies(FeedTables(spark, data_dir).listings())


def approx_known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged ids against a saved Bloom filter of the stored ids."""
    tables = FeedTables(spark, data_dir)
    bloom_filter = sketches.save_id_bloom_filter(
        tables.postings().select("id"), new_folder_path(spark, "sketches")
    )
    return sketches.probe_id_bloom_filter(tables.listings(), bloom_filter)
