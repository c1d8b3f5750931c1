"""Multiset comparisons of trips. Both sides are counted in a single aggregation to avoid join fan-out on duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, least, lit

from tripmart.functions.times import utc_date
from tripmart.months import collect_distinct_months, filter_months
from tripmart.operators.joins import broadcast_if_small, join_on_keys
from tripmart.operators.ordering import number_rows
from tripmart.operators.trips import FIRST_ISSUE, cast_trip_columns, clean_trips
from tripmart.schemas import FACT_COLUMNS, TRIP_COLUMNS


def diff_issues(raw: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the trip keys that each reissue `added`, `removed` or `changed` relative to the month's previous issue.

    An issue with no valid rows is still compared, so all keys of the previous issue are reported as removed.
    """
    previous_issue = lag("issue_no", default=FIRST_ISSUE).over(
        Window.partitionBy("file_month").orderBy("issue_no")
    )
    comparisons = broadcast_if_small(
        reissues.select("file_month", "issue_no")
        .distinct()
        .withColumn("compared", array(previous_issue, "issue_no"))
        .selectExpr(
            "file_month", "explode(compared) AS issue_no", "issue_no AS new_issue"
        )
    )
    reissued_months = collect_distinct_months(comparisons, "file_month")
    first_issues = filter_months(raw, reissued_months, "file_month").withColumn(
        "issue_no", lit(FIRST_ISSUE)
    )
    facts = clean_trips(first_issues.unionByName(reissues), carry=["issue_no"])
    change_type = expr(
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    )
    return (
        facts.join(
            comparisons.withColumnRenamed("file_month", "month"), ["month", "issue_no"]
        )
        .groupBy("month", "new_issue", *FACT_COLUMNS)
        .agg(
            expr("count_if(issue_no != new_issue) AS old"),
            expr("count_if(issue_no = new_issue) AS new"),
        )
        .groupBy("month", col("new_issue").alias("issue_no"), "trip_key")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            expr("any(old != new) AS differs"),
        )
        .filter("differs")
        .select("month", "issue_no", "trip_key", change_type, "old_rows", "new_rows")
    )


def reconcile(file_rows: DataFrame, source: DataFrame) -> DataFrame:
    """Count matched and unmatched rows between a monthly file and the operational table, per pickup date.

    No cleaning is applied. A row that occurs a times on one side and b times on the other matches min(a, b) times.
    """
    tagged_file = cast_trip_columns(file_rows).selectExpr(
        *TRIP_COLUMNS, "true AS in_file"
    )
    tagged_source = source.selectExpr(*TRIP_COLUMNS, "false AS in_file")
    return (
        tagged_file.unionByName(tagged_source)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            expr("count_if(in_file) AS file_copies"),
            expr("count_if(NOT in_file) AS source_copies"),
        )
        .groupBy(utc_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.sum("file_copies").alias("file_rows"),
            F.sum("source_copies").alias("source_rows"),
            F.sum(least("file_copies", "source_copies")).alias("matched_rows"),
        )
        .selectExpr(
            "*",
            "file_rows - matched_rows AS only_in_file",
            "source_rows - matched_rows AS only_in_source",
        )
    )


def find_duplicate_rows(source: DataFrame) -> DataFrame:
    """Find rows that duplicate an earlier row under a new id, with the original id and their position in the group.

    All duplicate groups are numbered in a single distributed sort, so a group can be arbitrarily large.
    """
    groups = source.groupBy(*TRIP_COLUMNS).agg(
        F.min("trip_id").alias("first_trip_id"), count("*").alias("copies")
    )
    duplicates = join_on_keys(
        source,
        broadcast_if_small(groups.filter("copies > 1")),
        TRIP_COLUMNS,
        nulls_match=True,
    )
    numbered = number_rows(
        duplicates.select("first_trip_id", "trip_id"),
        ["first_trip_id", "trip_id"],
        "place",
    )
    group_offsets = numbered.filter("trip_id = first_trip_id").selectExpr(
        "first_trip_id", "place AS first_place"
    )
    return (
        numbered.filter("trip_id != first_trip_id")
        .join(broadcast_if_small(group_offsets), "first_trip_id")
        .selectExpr("trip_id", "first_trip_id", "place - first_place + 1 AS copy_no")
    )
