"""Industry and skill demand reports. A posting is counted once for each of its tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count_distinct,
    explode,
    size,
    trunc,
    zeroifnull,
)

from hirelake.functions.salary import disclosed_salary
from hirelake.functions.tags import posting_tags
from hirelake.operators.itemsets import find_frequent_itemsets
from hirelake.operators.periods import prior_period_count
from hirelake.operators.ranking import (
    count_jobs,
    order_by_job_count_desc,
    top_n_per_group,
)
from hirelake.reports.trends import drop_undated_postings
from hirelake.workspace import materialize

TOP_N_TAGS = 10
MAX_TAG_SET_SIZE = 4
# A frequent tag set must appear in at least MIN_SUPPORT_COUNT postings and in at least
# 1 / MIN_SUPPORT_DIVISOR of all tagged postings.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DIVISOR = 1000


def salary_by_industry_tag(postings: DataFrame) -> DataFrame:
    """Compute posting, distinct company and disclosed salary counts and mean salary per tag."""
    return (
        postings.withColumn("pay", disclosed_salary())
        .withColumn("tag", explode(posting_tags()))
        .groupBy("tag")
        .agg(
            F.count("*").alias("job_count"),
            count_distinct("company").alias("company_count"),
            F.count("pay").alias("paid_count"),
            avg("pay").alias("average_salary"),
        )
    )


def top_tags_by_quarter(postings: DataFrame, count: int = TOP_N_TAGS) -> DataFrame:
    """Return each quarter's top tags with their share of postings and prior-quarter count."""
    quarterly = drop_undated_postings(postings).withColumn(
        "quarter_start", trunc("date_posted", "quarter")
    )
    tagged = quarterly.withColumn("tag", explode(posting_tags()))
    counts = count_jobs(tagged, "quarter_start", "tag").withColumn(
        "previous_count", prior_period_count("tag", "quarter_start", months=3)
    )
    top_tags = top_n_per_group(
        counts, ["quarter_start"], order_by_job_count_desc("tag"), count
    )
    totals = quarterly.groupBy("quarter_start").agg(F.count("*").alias("quarter_total"))
    share = (col("job_count") / col("quarter_total")).alias("job_share")
    return top_tags.join(totals, "quarter_start").select(
        "quarter_start", "place", "tag", "job_count", share, "previous_count"
    )


def frequent_tag_sets(postings: DataFrame) -> DataFrame:
    """Find frequent itemsets of two to four tags that co-occur in postings."""
    baskets = materialize(
        postings.groupBy("job_industry")
        .agg(F.count("*").alias("weight"))
        .select(posting_tags().alias("items"), "weight"),
        "baskets",
    ).where(size("items") > 0)
    tagged_count = baskets.agg(zeroifnull(F.sum("weight"))).first()[0]
    min_support = max(MIN_SUPPORT_COUNT, -(-tagged_count // MIN_SUPPORT_DIVISOR))
    return (
        find_frequent_itemsets(baskets, min_support, MAX_TAG_SET_SIZE)
        .where(size("itemset") > 1)
        .select(
            array_join("itemset", ",").alias("tag_set"),
            size("itemset").alias("set_size"),
            col("support").alias("job_count"),
            (col("support") / tagged_count).alias("job_share"),
        )
    )
