"""Data quality checks on party, VAT code and account master data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.amounts import net_debit, total
from vatloom.functions.journals import is_zero_rated_sale
from vatloom.functions.text import clean_code, clean_name
from vatloom.operators.graphs import connected_components
from vatloom.operators.joins import lookup_join, salted_left_join
from vatloom.operators.similarity import find_similar_pairs
from vatloom.plans.parties import deduplicate_parties
from vatloom.sources.schemas import PARTIES
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_chart, read_lines, read_parties, read_vat_codes

# Values shorter than this after cleaning are placeholders such as "n/a", not real identifiers.
_MIN_VAT_NUMBER_LENGTH = 8
# Shorter names fall within edit distance 2 by chance, causing false positives.
_MIN_FUZZY_NAME_LENGTH = 10


def find_orphan_references(
    lines: DataFrame, parties: DataFrame, vat_codes: DataFrame, chart: DataFrame
) -> DataFrame:
    """Summarize references to parties, VAT codes and accounts missing from the master data."""
    master_tables = {"custsupid": parties, "vatid": vat_codes, "accid": chart}
    orphans = (
        _find_missing_keys(lines, table, column)
        for column, table in master_tables.items()
    )
    return (
        reduce(DataFrame.unionByName, orphans)
        .groupBy("column_name", "missing_value")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("nr").alias("transaction_count"),
            total(F.abs("amnt")).alias("amount"),
            F.min("trdt").alias("first_date"),
            F.max("trdt").alias("last_date"),
        )
    )


def find_party_conflicts(parties: DataFrame, lines: DataFrame) -> DataFrame:
    """Return duplicate party IDs with their conflicting columns and transaction counts."""
    diff_cols = (
        F.when(_has_multiple_values(name), name)
        for name in PARTIES.columns
        if name != "custsupid"
    )
    conflicts = (
        parties.groupBy(*PARTIES.columns)
        .count()
        .groupBy("custsupid")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.nullif(F.concat_ws(",", *diff_cols), F.lit("")).alias(
                "differing_columns"
            ),
        )
        .filter("row_count > 1")
    )
    txn_counts = lines.groupBy("custsupid").agg(
        F.count_distinct("nr").alias("transaction_count")
    )
    return conflicts.join(txn_counts, "custsupid", "left").fillna(
        0, ["transaction_count"]
    )


def find_vat_number_problems(lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Return parties with zero-rated sales and a missing, malformed or wrong-country VAT number."""
    zero_rated_sales = (
        lines.filter(is_zero_rated_sale())
        .groupBy("custsupid")
        .agg(F.count("*").alias("line_count"), total(-net_debit()).alias("sales_total"))
    )
    problem_expr = """CASE WHEN vat_number IS NULL THEN 'missing'
                      WHEN vat_number NOT RLIKE '^[A-Z]{2}[A-Z0-9]{2,12}$' THEN 'malformed'
                      WHEN custbillingcountry != left(vat_number, 2) THEN 'other_country'
                 END AS problem"""
    return (
        deduplicate_parties(parties, "custtaxregident", "custbillingcountry")
        .withColumn("vat_number", clean_code("custtaxregident"))
        .selectExpr("custsupid", "vat_number", "custbillingcountry", problem_expr)
        .filter("problem IS NOT NULL")
        .join(zero_rated_sales, "custsupid")
    )


def cluster_parties(parties: DataFrame) -> DataFrame:
    """Cluster party IDs that are transitively linked by VAT number, or by name and postal code.

    Each ID is linked to the smallest ID with the same match key. Unlike pairwise linking, this
    keeps the edge count linear in the number of parties, even when many share one VAT number.
    """
    match_keys = materialize(_build_match_keys(parties))
    min_ids = match_keys.groupBy("trait").agg(F.min("custsupid").alias("a"))
    edges = (
        lookup_join(match_keys, min_ids, "trait", "inner")
        .selectExpr("a", "custsupid AS b")
        .filter("a != b")
    )
    members = connected_components(materialize(edges)).withColumnRenamed(
        "node", "custsupid"
    )
    clusters = members.groupBy("component").agg(
        F.min("custsupid").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        parties.select("custsupid")
        .distinct()
        .join(lookup_join(members, clusters, "component", "inner"), "custsupid", "left")
        .selectExpr(
            "custsupid",
            "coalesce(cluster_id, custsupid) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_similar_party_names(parties: DataFrame) -> DataFrame:
    """Return all pairs of parties whose cleaned names are within edit distance 2.

    The similarity search runs on distinct names; party IDs are then joined back to the matches.
    """
    party_names = materialize(
        deduplicate_parties(parties, "custsupname")
        .select("custsupid", clean_name("custsupname").alias("text"))
        .filter(F.length("text") >= _MIN_FUZZY_NAME_LENGTH)
    )
    names = party_names.groupBy("text").count()
    exact_matches = names.filter("count > 1").selectExpr(
        "text AS a", "text AS b", "0 AS distance"
    )
    pairs = find_similar_pairs(names.select("text")).unionByName(exact_matches)
    for side in ("a", "b"):
        pairs = salted_left_join(pairs, party_names.toDF(f"id_{side}", side), [side])
    return pairs.filter("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS custsupid_a",
        "greatest(id_a, id_b) AS custsupid_b",
        "distance",
    )


def _find_missing_keys(
    lines: DataFrame, master_table: DataFrame, key: str
) -> DataFrame:
    valid_keys = master_table.select(key).distinct()
    return lookup_join(
        lines.filter(F.isnotnull(key)), valid_keys, key, "left_anti"
    ).selectExpr(
        f"'{key}' AS column_name",
        f"string({key}) AS missing_value",
        "nr",
        "amnt",
        "trdt",
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, counting null."""
    return F.expr(
        f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def _build_match_keys(parties: DataFrame) -> DataFrame:
    # Cleaning strips punctuation, so a "name|postal_code" key cannot collide with a VAT number.
    match_keys_expr = f"""array(if(length(vat_number) >= {_MIN_VAT_NUMBER_LENGTH}, vat_number, NULL),
                       nullif(name, '') || '|' || nullif(postal_code, ''))"""
    return (
        parties.select(
            "custsupid",
            clean_name("custtaxregident").alias("vat_number"),
            clean_name("custsupname").alias("name"),
            clean_name("custbillingpostalcode").alias("postal_code"),
        )
        .selectExpr("custsupid", f"explode({match_keys_expr}) AS trait")
        .filter("trait IS NOT NULL")
    )


def orphan_references_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced parties, VAT codes and accounts that are missing from the master data."""
    return find_orphan_references(
        read_lines(spark, folder),
        read_parties(spark, folder),
        read_vat_codes(spark, folder),
        read_chart(spark, folder),
    )


def party_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate party IDs, whose conflicting rows cause join fan-out in the VAT records."""
    return find_party_conflicts(read_parties(spark, folder), read_lines(spark, folder))


def vat_number_problems_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find buyers whose VAT number doesn't qualify them for the zero rate applied."""
    return find_vat_number_problems(
        read_lines(spark, folder), read_parties(spark, folder)
    )


def party_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster party IDs that belong to the same company."""
    return cluster_parties(read_parties(spark, folder))


def similar_party_names_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of parties with near-duplicate names that exact matching would miss."""
    return find_similar_party_names(read_parties(spark, folder))
