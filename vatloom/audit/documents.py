"""Detect duplicate, reversed and corrected invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import invoiced_amount, total
from vatloom.functions.dates import quarter_start
from vatloom.functions.journals import is_invoice
from vatloom.functions.text import clean_code
from vatloom.operators.graphs import find_roots
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows
from vatloom.sources.tables import read_lines


def find_duplicate_invoices(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return purchases that match an earlier booking's supplier, invoice number and gross amount.

    Invoice numbers are compared ignoring punctuation and case. Lines are deduplicated first, so a
    line delivered twice is counted once.
    """
    invoice_keys = ["custsupid", "invoice_key", "gross"]
    bookings = (
        lines.filter(
            F.expr("jrntp = 'P' AND custsupid IS NOT NULL") & accounts.is_trade()
        )
        .distinct()
        .groupBy("nr", "custsupid", clean_code("invref").alias("invoice_key"))
        .agg(total(invoiced_amount()).alias("gross"), F.min("trdt").alias("trdt"))
        .filter("invoice_key IS NOT NULL AND gross > 0")
    )
    originals = (
        bookings.groupBy(*invoice_keys)
        .agg(
            F.expr("min(struct(trdt IS NULL, trdt, nr)) AS original"),
            F.count("*").alias("times"),
        )
        .filter("times > 1")
    )
    return (
        lookup_join(bookings, originals, invoice_keys, "inner")
        .filter("nr IS DISTINCT FROM original.nr")
        .selectExpr(
            "nr",
            *invoice_keys,
            "trdt",
            "original.nr AS original_nr",
            "datediff(trdt, original.trdt) AS days_apart",
        )
    )


def reversal_pairs(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Match each reversal to the latest unmatched earlier booking with the same party and amount.

    Matching is LIFO, as in bracket matching. A booking increments the running count of open
    bookings to some depth, and its reversal is the next entry to decrement from that depth.
    Partitioning by depth avoids a row-by-row loop.
    """
    keys = ["jrntp", "custsupid", "size"]
    bookings = (
        lines.filter(is_invoice() & accounts.is_trade() & F.isnotnull("custsupid"))
        .groupBy("nr", "jrntp", "custsupid")
        .agg(total(invoiced_amount()).alias("gross"))
        .withColumn("size", F.abs("gross"))
    )
    reversed_amounts = bookings.filter("gross < 0").select(*keys).distinct()
    return (
        OrderedRows.of(
            lookup_join(bookings, reversed_amounts, keys, "left_semi"), ["nr"], keys
        )
        .running_sums(still_open=F.expr("if(gross > 0, 1, -1)"))
        .split_by(level=F.expr("if(gross > 0, still_open, still_open + 1)"))
        .greatest_before(original_nr=F.expr("if(gross > 0, nr, NULL)"))
        .rows.filter("gross < 0")
        .select("nr", "jrntp", "custsupid", "gross", "original_nr")
    )


def compute_reversal_rates(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compute reversal counts, totals and rates per user, quarter and journal type."""
    return (
        lines.filter(is_invoice() & accounts.is_trade())
        .groupBy("nr", "sourceid", quarter_start(), "jrntp")
        .agg(F.sum(invoiced_amount()).alias("gross"))
        .groupBy("sourceid", "quarter_start", "jrntp")
        .agg(
            F.count("*").alias("booking_count"),
            F.expr("count_if(gross < 0) AS reversal_count"),
            total(F.expr("greatest(gross, 0)")).alias("normal_total"),
            total(F.expr("greatest(-gross, 0)")).alias("reversed_total"),
        )
        .selectExpr("*", "reversal_count / booking_count AS reversal_rate")
    )


def trace_corrections(lines: DataFrame) -> DataFrame:
    """Run `find_roots` on the documents whose `invref` matches another document's `docref`."""
    invoices = lines.filter(is_invoice() & F.isnotnull("docref"))
    documents = invoices.select("docref").distinct()
    edges = invoices.filter("invref != docref").selectExpr(
        "docref AS node", "invref AS parent"
    )
    return find_roots(
        lookup_join(edges.distinct(), documents.toDF("parent"), "parent", "left_semi")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


def build_correction_chains(lines: DataFrame) -> DataFrame:
    """Return every purchase and sales document with its parent and root in the correction chain.

    The parent is the document it corrects. Documents in or leading into a cycle have no root. The
    iterative traversal runs only on corrections, which are a small fraction of all documents.
    """
    documents = (
        lines.filter(is_invoice() & F.isnotnull("docref")).select("docref").distinct()
    )
    corrections = trace_corrections(lines)
    correction_counts = corrections.groupBy(F.col("root").alias("root_docref")).count()
    chains = documents.join(corrections, F.expr("docref = node"), "left").selectExpr(
        "docref",
        "parent AS parent_docref",
        "nvl2(parent, root, docref) AS root_docref",
        "int(nvl2(parent, depth, 0)) AS depth",
    )
    return lookup_join(chains, correction_counts, "root_docref").selectExpr(
        *chains.columns, "nvl2(root_docref, zeroifnull(count) + 1, NULL) AS family_size"
    )


def duplicate_invoices_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find supplier invoices booked more than once, whose VAT would be claimed twice."""
    return find_duplicate_invoices(read_lines(spark, folder), accounts)


def reversal_pairs_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Match each reversal to the booking it cancels, if any."""
    return reversal_pairs(read_lines(spark, folder), accounts)


def reversal_rates_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compute reversal rates and reversed amounts for each user."""
    return compute_reversal_rates(read_lines(spark, folder), accounts)


def correction_chains_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every credit note and reissued invoice back to its original document."""
    return build_correction_chains(read_lines(spark, folder))
