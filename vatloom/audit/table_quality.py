"""Data quality checks for omitted records, double counting and missing values in the VAT table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import TOTAL, subtract_amounts, total
from vatloom.functions.dates import posting_year
from vatloom.functions.journals import is_coded_memo, is_invoice, is_invoice_or_memo
from vatloom.functions.text import is_whole_number, to_int
from vatloom.plans.scope import filter_in_scope
from vatloom.plans.sides import line_sides
from vatloom.sources.tables import read_lines, read_parties


def find_record_id_failures(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find lines whose transaction or line number can't be cast to an int OrderID or RecordID."""
    line_number = F.col("transnr")
    order_id_error = F.when(
        accounts.is_trade() & F.expr("try_cast(nr AS int) IS NULL"), "out_of_range"
    )
    record_id_error = F.when(
        accounts.is_base(),
        F.when(line_number.isNull(), "missing")
        .when(~is_whole_number(line_number), "not_a_number")
        .when(to_int(line_number).isNull(), "out_of_range"),
    )
    return (
        filter_in_scope(lines)
        .withColumns({"OrderID": order_id_error, "RecordID": record_id_error})
        .unpivot(["nr", "transnr"], ["OrderID", "RecordID"], "target", "reason")
        .filter("reason IS NOT NULL")
        .groupBy("nr", "transnr", "target", "reason")
        .agg(F.count("*").alias("line_count"))
    )


def compute_vat_coverage(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Sum the ledger's stated VAT by year and outcome: included in the VAT table, or why not.

    Lines are pre-aggregated by transaction, year, journal type and account class, so each
    transaction's window partition holds only a few rows regardless of its line count.
    """
    has_vat = F.expr("vatamnt != 0")
    transaction_window = Window.partitionBy("nr")
    outcome_expr = """CASE WHEN jrntp IS NULL THEN 'other_journal'
                      WHEN NOT in_scope THEN 'memo_without_vat'
                      WHEN on_base IS NOT TRUE THEN 'not_base_account'
                      WHEN has_gross IS NOT TRUE THEN 'no_gross_line'
                      ELSE 'included' END AS outcome"""
    return (
        lines.filter(
            has_vat | is_coded_memo() | (is_invoice_or_memo() & accounts.is_trade())
        )
        .withColumn("jrntp", F.when(is_invoice_or_memo(), F.col("jrntp")))
        .groupBy("nr", posting_year(), "jrntp", accounts.is_base().alias("on_base"))
        .agg(
            F.bool_or(is_coded_memo()).alias("coded"),
            F.bool_or(accounts.is_trade()).alias("on_trade"),
            F.count_if(has_vat).alias("line_count"),
            F.sum(F.abs("vatamnt")).alias("vat_amount"),
        )
        .withColumn(
            "in_scope", is_invoice() | F.bool_or("coded").over(transaction_window)
        )
        .withColumn(
            "has_gross",
            F.expr("bool_or(jrntp IS NOT NULL AND in_scope AND on_trade)").over(
                transaction_window
            ),
        )
        .filter("line_count > 0")
        .groupBy("posting_year", F.expr(outcome_expr))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("nr").alias("transaction_count"),
            total("vat_amount").alias("vat_amount"),
        )
    )


def find_vat_overcounts(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions whose VAT total differs between the VAT records and the base lines.

    A transaction's records are the Cartesian product of its distinct gross totals, base lines and
    VAT accounts. Their count and sum are derived by multiplication, without materializing them.
    """
    sides = line_sides(lines.filter("try_cast(nr AS int) IS NOT NULL"), accounts)
    unpivot_sides_expr = """stack(3, gross, NULL, NULL,
                                NULL, base, NULL,
                                NULL, NULL, vat_account) AS (gross, base, vat_account)"""
    distinct_sides = (
        sides.selectExpr("nr", "from_invoice", "coded", unpivot_sides_expr)
        .filter(
            "coded OR gross IS NOT NULL OR base IS NOT NULL OR vat_account IS NOT NULL"
        )
        .groupBy("nr", "gross", "base", "vat_account")
        .agg(
            F.bool_or("coded").alias("coded"),
            F.count("*").alias("all_lines"),
            F.count_if("from_invoice").alias("invoice_lines"),
        )
    )

    def sum_over_distinct_sides(value: str) -> Column:
        return _sum_in_scope(value, f"if(invoice_lines > 0, {value}, NULL)")

    def sum_over_lines(value: str) -> Column:
        return _sum_in_scope(f"{value} * all_lines", f"{value} * invoice_lines")

    return (
        distinct_sides.groupBy("nr")
        .agg(
            sum_over_distinct_sides("int(gross IS NOT NULL)").alias("totals"),
            sum_over_distinct_sides("int(base IS NOT NULL)").alias("bases"),
            sum_over_distinct_sides("int(vat_account IS NOT NULL)").alias(
                "vat_accounts"
            ),
            sum_over_distinct_sides("base.VAT_Amount_LocalCurrency").alias("vat_once"),
            sum_over_lines("int(base IS NOT NULL)").alias("base_line_count"),
            sum_over_lines("base.VAT_Amount_LocalCurrency")
            .cast(TOTAL)
            .alias("line_vat"),
        )
        .filter("totals > 0")
        .withColumn("times_shown", F.expr("totals * greatest(vat_accounts, 1)"))
        .selectExpr(
            "int(nr) AS OrderID",
            "times_shown * greatest(bases, 1) AS record_count",
            "base_line_count",
            f"CAST(times_shown * vat_once AS {TOTAL}) AS record_vat",
            "line_vat",
        )
        .withColumn("overcount", subtract_amounts("record_vat", "line_vat"))
        .filter("overcount != 0")
    )


def _sum_in_scope(with_memos: str, without_memos: str) -> Column:
    return F.expr(
        f"zeroifnull(if(bool_or(coded), sum({with_memos}), sum({without_memos})))"
    )


def find_unresolved_parties(
    lines: DataFrame, parties: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Aggregate in-scope gross lines whose party has a missing or unknown ID or an invalid type."""
    party_totals = (
        filter_in_scope(lines)
        .filter(accounts.is_trade())
        .groupBy("custsupid")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("nr").alias("transaction_count"),
            total(F.abs("amnt")).alias("amount"),
        )
    )
    party_lookup = parties.groupBy("custsupid").agg(
        F.min("custsupname").alias("custsupname"),
        F.expr("bool_and((custsuptp IN ('C', 'S')) IS TRUE) AS well_typed"),
    )
    reason_expr = """CASE WHEN custsupid IS NULL THEN 'no_id'
                     WHEN well_typed IS NULL THEN 'unknown_id'
                     WHEN NOT well_typed THEN 'bad_type' END AS reason"""
    return (
        party_totals.join(party_lookup, "custsupid", "left")
        .selectExpr(
            "custsupid",
            reason_expr,
            "custsupname",
            "line_count",
            "transaction_count",
            "amount",
        )
        .filter("reason IS NOT NULL")
    )


def record_id_failures_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find lines that produce a null RecordID or OrderID in the VAT table."""
    return find_record_id_failures(read_lines(spark, folder), accounts)


def vat_coverage_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report how much ledger VAT is included in the VAT table, and why the rest is excluded."""
    return compute_vat_coverage(read_lines(spark, folder), accounts)


def vat_overcount_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions whose VAT would be misstated by summing the VAT table."""
    return find_vat_overcounts(read_lines(spark, folder), accounts)


def unresolved_parties_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find parties that appear as 'Error' in the VAT table, with the affected amounts."""
    return find_unresolved_parties(
        read_lines(spark, folder), read_parties(spark, folder), accounts
    )
