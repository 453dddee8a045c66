"""Cash-basis VAT, bad debt relief and allocation of payments to invoices.

An invoice and its payments share the same key: party and `invref`. For a credit note or reissued
invoice, `invref` instead holds the `docref` of the document it corrects. These chains are resolved
to their root so that an invoice, its corrections and all related payments are grouped together.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.audit.documents import trace_corrections
from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import TOTAL, net_debit, scale_to_cents, total
from vatloom.functions.dates import quarter_start
from vatloom.functions.journals import is_invoice, is_payment
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows
from vatloom.plans.signs import signed_lines, with_signed_amounts
from vatloom.reports.party_ledgers import DEFAULT_REPORTING_DATE, party_entries
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_lines

_INVOICE_KEY = ["custsupid", "invoice", "jrntp"]


def with_invoice(lines: DataFrame) -> DataFrame:
    """Add `invoice`, the number of the original invoice that a line books, corrects or pays.

    Invoices without an `invref` fall back to `docref`. Lines with no reference get null.
    """
    documents = (
        lines.filter(is_invoice() & F.isnotnull("docref"))
        .groupBy(F.col("docref").alias("root"))
        .agg(F.min("invref").alias("number"))
    )
    lineage = lookup_join(
        documents.selectExpr("root AS node"), trace_corrections(lines), "node"
    )
    roots = lineage.selectExpr("node AS mentioned", "nvl2(parent, root, node) AS root")
    invoice_lookup = materialize(
        lookup_join(roots, documents, "root", "inner")
        .selectExpr("mentioned", "nvl(number, root) AS invoice")
        .filter("invoice != mentioned")
    )
    reference = F.coalesce("invref", F.when(~is_payment(), F.col("docref")))
    resolved = lookup_join(
        lines.withColumn("mentioned", reference), invoice_lookup, "mentioned"
    )
    return resolved.withColumn("invoice", F.coalesce("invoice", "mentioned")).drop(
        "mentioned"
    )


def cash_basis_vat_return(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compute base and VAT per quarter, journal type and VAT code under cash accounting.

    At each quarter end, VAT is due on the paid share of an invoice, including corrections to date.
    Each quarter reports the delta with `basis` set to 'paid'. A partial payment makes VAT due pro
    rata, a refund or credit note reverses it as of its own date, and an overpayment adds nothing.
    Later postings don't change earlier quarters, and a fully paid invoice is declared to the cent.

    Memos, and invoices missing a party, number, date or gross total, can't be matched to a payment.
    They are reported in their posting quarter with `basis` set to 'unmatched'.
    """
    lines = with_invoice(lines)
    booked = materialize(_booked_by_quarter(lines, accounts))
    matched = booked.filter("matched")
    group_cols = ("quarter_start", "jrntp", "vatid")
    unmatched = booked.filter("NOT matched").selectExpr(
        *group_cols, "'unmatched'", "base", "vat"
    )

    def compute_delta(col_name: str) -> Column:
        after, before = (
            F.zeroifnull(
                scale_to_cents(
                    f"{col_name}_{state}", f"{state}.settled", f"{state}.gross"
                )
            )
            for state in ("after", "before")
        )
        return (after - before).alias(col_name)

    amounts = matched.selectExpr(
        *_INVOICE_KEY, "quarter_start AS booked_in", "vatid", "base", "vat"
    )
    paid = (
        _settlements(matched, lines, accounts)
        .join(amounts.filter("base != 0 OR vat != 0"), _INVOICE_KEY)
        .filter("booked_in <= quarter_start")
        .groupBy(*_INVOICE_KEY, "quarter_start", "vatid", "after", "before")
        .agg(
            *(
                total(F.expr(f"if({condition}, {col_name}, 0)")).alias(
                    f"{col_name}_{state}"
                )
                for col_name in ("base", "vat")
                for state, condition in (
                    ("after", "true"),
                    ("before", "booked_in < quarter_start"),
                )
            )
        )
        .select(
            *group_cols,
            F.lit("paid").alias("basis"),
            compute_delta("base"),
            compute_delta("vat"),
        )
    )
    return (
        paid.union(unmatched)
        .filter("base != 0 OR vat != 0")
        .groupBy(*group_cols, "basis")
        .agg(
            F.count("*").alias("invoice_count"),
            total("base").alias("base_total"),
            total("vat").alias("vat_total"),
        )
    )


def bad_debt_relief(
    lines: DataFrame,
    reporting_date: date,
    waiting_months: int = 12,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return sales invoices unpaid after the waiting period, with the VAT on the unpaid amount.

    This VAT was remitted to the tax authority but never collected, so it can be reclaimed.
    Corrections are grouped with the original invoice, and reissuing restarts the waiting period.
    """
    is_sale = F.expr("jrntp = 'S'")
    is_gross = is_sale & accounts.is_trade()
    sales_and_payments = (
        with_invoice(lines)
        .dropna(subset=_INVOICE_KEY)
        .filter(
            (F.col("trdt") <= reporting_date)
            & (is_sale | (is_payment() & accounts.is_trade()))
        )
    )
    return (
        with_signed_amounts(sales_and_payments, accounts)
        .groupBy("custsupid", F.col("invoice").alias("invref"))
        .agg(
            F.max(F.when(is_gross & (F.col("saldo") > 0), F.col("trdt"))).alias(
                "invoiced_on"
            ),
            total(F.when(is_gross, F.col("saldo"))).alias("gross"),
            total(F.when(is_sale & accounts.is_base(), F.col("saldo_vat"))).alias(
                "vat"
            ),
            total(F.when(accounts.is_trade(), net_debit())).alias("unpaid"),
        )
        .withColumn("claimable_from", F.add_months("invoiced_on", waiting_months))
        .filter("gross > 0 AND vat > 0 AND unpaid > 0")
        .filter(F.col("claimable_from") <= reporting_date)
        .withColumn(
            "claimable_vat", scale_to_cents("vat", "least(unpaid, gross)", "gross")
        )
    )


def payment_allocation(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Allocate each party's credits to its debits in FIFO order.

    No invoice references are needed. Separate running totals of debits and credits map each entry
    to an interval, and the allocated amount is the overlap of a debit and a credit interval. The
    interval that starts later looks up the last preceding entry on the opposite side, which avoids
    joining debits to credits.

    Journal types distinguish payments from credit notes and memos. `days_open` is the number of
    days from invoice to settlement and is negative for a prepayment.
    """
    entries = (
        party_entries(lines, accounts)
        .filter("movement != 0")
        .selectExpr("*", "movement > 0 AS is_debit", "abs(movement) AS size")
    )
    intervals = (
        OrderedRows.of(
            entries, [F.asc_nulls_last("trdt"), "nr"], group=["custsupid", "is_debit"]
        )
        .running_sums(reach=F.col("size"))
        .rows.selectExpr(
            "custsupid",
            "is_debit",
            "reach - size AS start",
            "struct(reach, nr, trdt, jrntp) AS entry",
        )
    )
    return (
        OrderedRows.of(intervals, ["start", "is_debit"], group=["custsupid"])
        .greatest_before(
            last_debit=F.expr("if(is_debit, entry, NULL)"),
            last_credit=F.expr("if(is_debit, NULL, entry)"),
        )
        .rows.selectExpr(
            "*",
            "if(is_debit, entry, last_debit) AS debit",
            "if(is_debit, last_credit, entry) AS credit",
        )
        .filter("debit.reach > start AND credit.reach > start")
        .selectExpr(
            "custsupid",
            "debit.nr AS debit_nr",
            "debit.jrntp AS debit_jrntp",
            "debit.trdt AS debit_date",
            "credit.nr AS credit_nr",
            "credit.jrntp AS credit_jrntp",
            "credit.trdt AS credit_date",
            f"CAST(least(debit.reach, credit.reach) - start AS {TOTAL}) AS amount",
            """if(credit.jrntp = 'P' OR debit.jrntp IN ('B', 'C'), -1, 1)
               * datediff(credit.trdt, debit.trdt) AS days_open""",
        )
    )


def _booked_by_quarter(lines: DataFrame, accounts: Accounts) -> DataFrame:
    """Sum `base`, `vat` and `gross` per invoice, quarter and VAT code.

    `matched` flags the rows that are eligible for payment matching.
    """
    is_base = accounts.is_base()
    is_trade = accounts.is_trade()
    # Window partitions are small: one row per quarter and VAT code.
    has_gross = F.bool_or("has_gross").over(
        Window.partitionBy(*_INVOICE_KEY).orderBy("quarter_start")
    )
    has_valid_key = F.expr(
        "jrntp != 'M' AND custsupid IS NOT NULL AND invoice IS NOT NULL"
    )
    return (
        signed_lines(lines, accounts)
        .groupBy(*_INVOICE_KEY, quarter_start(), "vatid")
        .agg(
            total(F.when(is_base, F.col("saldo"))).alias("base"),
            total(F.when(is_base, F.col("saldo_vat"))).alias("vat"),
            total(F.when(is_trade, F.col("saldo"))).alias("gross"),
            (F.count_if(is_trade & F.isnotnull("trdt")) > 0).alias("has_gross"),
        )
        .withColumn("matched", has_valid_key & has_gross)
    )


def _settlements(booked: DataFrame, lines: DataFrame, accounts: Accounts) -> DataFrame:
    """Compute cumulative (gross, settled) per invoice, `before` and `after` each active quarter."""
    # Payments don't indicate purchase or sale, so emit one row for each journal type.
    payments = (
        lines.filter(is_payment() & accounts.is_trade())
        .dropna(subset=["custsupid", "invoice", "trdt"])
        .select("custsupid", "invoice", quarter_start(), net_debit().alias("debit"))
        .selectExpr("*", "stack(2, 'P', debit, 'S', -debit) AS (jrntp, paid)")
    )
    # Window partitions are small: one row per quarter.
    cumulative_window = Window.partitionBy(*_INVOICE_KEY).orderBy("quarter_start")
    settled_expr = (
        "least(greatest(paid, least(gross, 0)), greatest(gross, 0)) AS settled"
    )
    return (
        booked.unionByName(payments, allowMissingColumns=True)
        .groupBy(*_INVOICE_KEY, "quarter_start")
        .agg(total("gross").alias("gross"), total("paid").alias("paid"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window).cast(TOTAL)
                for name in ("gross", "paid")
            }
        )
        .selectExpr(
            *_INVOICE_KEY, "quarter_start", f"struct(gross, {settled_expr}) AS after"
        )
        .withColumn("before", F.lag("after").over(cumulative_window))
    )


def cash_basis_vat_return_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Build the cash-basis VAT return, where VAT is due on payment."""
    return cash_basis_vat_return(read_lines(spark, folder), accounts)


def bad_debt_relief_query(
    spark: SparkSession,
    folder: str,
    reporting_date: date = DEFAULT_REPORTING_DATE,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Report reclaimable VAT on sales invoices unpaid for at least a year."""
    return bad_debt_relief(read_lines(spark, folder), reporting_date, accounts=accounts)


def payment_allocation_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report the FIFO allocation of payments to invoices per party, with days to settlement."""
    return payment_allocation(read_lines(spark, folder), accounts)
