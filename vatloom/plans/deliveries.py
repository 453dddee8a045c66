"""Transaction versioning. For each `nr`, rows with the latest `workdate` replace all older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.journals import is_invoice_or_memo
from vatloom.operators.joins import lookup_join
from vatloom.operators.ranges import filter_by_keys
from vatloom.plans.vat_table import (
    VAT_TABLE_SCHEMA,
    MasterData,
    read_master_data,
    vat_table_by_transaction,
)
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_deliveries, read_lines


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the rows with the latest work date for each delivered transaction."""
    latest = deliveries.groupBy("nr").agg(F.max("workdate").alias("workdate"))
    return lookup_join(deliveries, latest, ["nr", "workdate"], "left_semi").select(
        deliveries.columns
    )


def vat_table_changes(
    lines: DataFrame,
    deliveries: DataFrame,
    master_data: MasterData,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return the rows that the deliveries have `added` to or `removed` from the exported VAT table.

    Neither table is built in full. Only the old and new versions of delivered transactions are
    processed, plus transactions without an OrderID, since one of those may produce a row identical
    to one that a delivery would add or remove.
    """
    delivered_keys = deliveries.select("nr").distinct()
    without_order_id = lines.filter(~F.col("nr").between(-(2**31), 2**31 - 1))
    versions = {
        "removed": filter_by_keys(lines, delivered_keys, "nr"),
        "added": latest_versions(deliveries).drop("workdate"),
        "kept": lookup_join(without_order_id, delivered_keys, "nr", "left_anti"),
    }
    old, new, unchanged = (
        df.withColumn("change", F.lit(change)) for change, df in versions.items()
    )
    affected = materialize(
        old.unionByName(new).unionByName(unchanged).filter(is_invoice_or_memo())
    )
    return (
        vat_table_by_transaction(affected, master_data, accounts, by=["change"])
        .groupBy(*VAT_TABLE_SCHEMA.names)
        .agg(
            F.when(F.expr("every(change = 'added')"), "added")
            .when(F.expr("every(change = 'removed')"), "removed")
            .alias("change")
        )
        .filter("change IS NOT NULL")
        .select("change", *VAT_TABLE_SCHEMA.names)
    )


def vat_table_changes_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the rows to add and remove downstream to apply later deliveries to the VAT table."""
    return vat_table_changes(
        read_lines(spark, folder),
        read_deliveries(spark, folder),
        read_master_data(spark, folder),
        accounts,
    )
