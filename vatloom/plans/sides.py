"""The sides of a VAT record, and bringing those of one transaction together.

A record has a gross side, a base side and a VAT account. Nearly every transaction has a handful of
lines, so one aggregation gathers its distinct sides: each line is shuffled once and nothing is
joined. Transactions are counted first, and any that is too large for that goes through joins that
spread it over many tasks.

Wherever a function takes `by`, those are extra columns of the lines that tell separate ledgers
apart, such as a company or a delivery. They are never null, and lines that differ in them never
meet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.functions.accounts import Accounts
from vatloom.functions.amounts import TOTAL
from vatloom.functions.journals import is_coded_memo, is_invoice, is_invoice_or_memo
from vatloom.functions.text import to_int
from vatloom.operators.joins import lookup_join, salted_left_join
from vatloom.operators.ranges import prefilter_by_key_ranges
from vatloom.plans.line_classes import memo_gross
from vatloom.plans.signs import foreign_vat_in_cents, with_signed_amounts
from vatloom.sources.scratch import materialize, materialize_with_metrics

# A transaction is gathered in one row only within both limits. They don't change any result. The
# bytes are those of all copies of that row, of which each gross total gets one.
MAX_COLLECTED_LINES = 10_000
MAX_COLLECTED_BYTES = 16 << 20
_LINE_BYTES = "200 + octet_length(concat_ws('', transdesc, docref, jrndesc))"


def line_sides(
    lines: DataFrame, accounts: Accounts, by: Sequence[str] = ()
) -> DataFrame:
    """What each purchase, sales or memo line gives to records, whether in scope or not.

    `gross`, `base` and `vat_account` are null where a line has no such side. A memo's gross totals
    have rows of their own. A row is in scope if it is `from_invoice` or if any row of its
    transaction is `coded`.
    """
    own = with_signed_amounts(lines.filter(is_invoice_or_memo()), accounts).select(
        *by,
        "nr",
        is_invoice().alias("from_invoice"),
        is_coded_memo().alias("coded"),
        F.when(is_invoice() & accounts.is_trade(), _gross_side()).alias("gross"),
        F.when(accounts.is_base(), _base_side()).alias("base"),
        F.when(accounts.is_vat(), F.col("accid")).alias("vat_account"),
    )
    memo_totals = memo_gross(lines, accounts, by).select(
        *by, "nr", F.lit(False).alias("from_invoice"), _gross_side().alias("gross")
    )
    return own.unionByName(memo_totals, allowMissingColumns=True)


def combine_sides(
    lines: DataFrame,
    accounts: Accounts,
    by: Sequence[str] = (),
    shuffle_first: bool = False,
) -> DataFrame:
    """The columns of each gross side in scope, with its transaction's `bases` and `vat_accounts`.

    Records made from these rows differ from all others, with or without the party's id among their
    columns, unless `may_repeat` is true. Calling this runs the job that counts the transactions.

    To gather sides before the shuffle, a scanning task holds and sorts all that it reads. With
    `shuffle_first` it passes them on as they come, which suits a session with small shuffle tasks.
    """
    transaction = [*by, "nr"]
    large, seen = materialize_with_metrics(
        _large_transactions(lines, accounts, by), count=F.count("*")
    )
    if not seen["count"]:
        return _combine_by_aggregation(
            line_sides(lines, accounts, by), transaction, shuffle_first
        )

    of_ordinary = lookup_join(lines, large, transaction, "left_anti")
    of_large = lookup_join(
        prefilter_by_key_ranges(lines, large, "nr"), large, transaction, "left_semi"
    )
    gathered = _combine_by_aggregation(
        line_sides(of_ordinary, accounts, by), transaction, shuffle_first
    )
    return gathered.unionByName(
        _combine_by_join(line_sides(of_large, accounts, by), transaction)
    )


def _gross_side() -> Column:
    # Despite its name, the foreign base amount is the gross total in the document's currency.
    return F.expr(f"""
        struct(custsupid,
               try_cast(nr AS int) AS OrderID,
               docref AS DocumentID,
               jrntp AS DocumentType,
               jrnid AS JournalCode,
               jrndesc AS JournalName,
               sourceid AS UserID,
               trdt AS PostingDate_Invoice,
               effdate AS DocumentDate_Invoice,
               curcode AS CurrencyCode_ForeignCurrency,
               CAST(saldo AS {TOTAL}) AS VAT_TotalAmount_LocalCurrency,
               CAST(saldo_fx AS {TOTAL}) AS VAT_BaseAmount_ForeignCurrency)""")


def _base_side() -> Column:
    return F.struct(
        to_int(F.col("transnr")).alias("RecordID"),
        F.col("saldo").alias("VAT_BaseAmount_LocalCurrency"),
        F.col("saldo_vat").alias("VAT_Amount_LocalCurrency"),
        foreign_vat_in_cents().alias("VAT_Amount_ForeignCurrency"),
        F.col("vatperc").alias("VAT_Percentage"),
        F.col("transdesc").alias("TransactionDescription"),
        F.col("accid").alias("COST_LedgerAccountCode"),
        F.col("vatid").alias("VAT_ItemGroup"),
    )


def _large_transactions(
    lines: DataFrame, accounts: Accounts, by: Sequence[str]
) -> DataFrame:
    return (
        lines.filter(is_invoice_or_memo())
        .groupBy(*by, "nr")
        .agg(
            F.count("*").alias("lines"),
            F.greatest(F.count_if(accounts.is_trade()), F.lit(1)).alias("copies"),
            F.expr(f"sum({_LINE_BYTES}) AS bytes"),
        )
        .filter(
            f"lines > {MAX_COLLECTED_LINES} OR bytes > {MAX_COLLECTED_BYTES} / copies"
        )
        .select(*by, "nr")
    )


def _collect_distinct_sides(side: str) -> Column:
    """Aggregate: the transaction's different sides of one kind, as an array."""
    of_invoices = f"collect_set({side}) FILTER (WHERE from_invoice)"
    of_memos = f"collect_set({side}) FILTER (WHERE NOT from_invoice)"
    return F.expr(
        f"if(bool_or(coded), array_union({of_invoices}, {of_memos}), {of_invoices})"
    )


def _combine_by_aggregation(
    sides: DataFrame, transaction: list[str], shuffle_first: bool
) -> DataFrame:
    if shuffle_first:
        sides = sides.repartition(*transaction)
    # Without an OrderID nothing tells two transactions apart, and two parties can look the same.
    may_repeat = (
        "get(totals, 0).OrderID IS NULL OR size(array_distinct(totals.custsupid)) > 1"
    )
    return (
        sides.groupBy(*transaction)
        .agg(
            _collect_distinct_sides("gross").alias("totals"),
            _collect_distinct_sides("base").alias("bases"),
            _collect_distinct_sides("vat_account").alias("vat_accounts"),
        )
        .withColumn("may_repeat", F.expr(may_repeat))
        .selectExpr(
            *transaction, "inline(totals)", "bases", "vat_accounts", "may_repeat"
        )
    )


def _combine_by_join(sides: DataFrame, transaction: list[str]) -> DataFrame:
    """The same combinations as `_gathered` gives, but with a row per base side."""
    different = materialize(sides.distinct())
    # The width of the VAT range bounds this set, however large the transaction is.
    facts = different.groupBy(*transaction).agg(
        F.bool_or("coded").alias("memo_counts"),
        _collect_distinct_sides("vat_account").alias("vat_accounts"),
    )
    scoped = lookup_join(different, facts, transaction, "inner").filter(
        "from_invoice OR memo_counts"
    )
    return salted_left_join(
        scoped.filter("gross IS NOT NULL").select(
            *transaction, "gross.*", "vat_accounts"
        ),
        scoped.filter("base IS NOT NULL").selectExpr(
            *transaction, "array(base) AS bases"
        ),
        transaction,
    ).withColumn("may_repeat", F.lit(True))
