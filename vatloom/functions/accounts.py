"""Classification of ledger accounts as trade (gross totals), VAT or base (costs and revenue)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Accounts:
    """A company's account classes, as predicates on `accid`. A null account matches no class."""

    # The debtor and creditor accounts, on which a transaction's gross total is booked.
    trade: tuple[int, ...] = (16000, 16001, 36000, 36001, 38360)
    # Inclusive bounds of the VAT account range.
    first_vat: int = 15000
    last_vat: int = 15999

    def __post_init__(self) -> None:
        if not self.trade:
            raise ValueError("at least one trade account is needed")
        if self.first_vat > self.last_vat:
            raise ValueError("the VAT account range is empty")

    def is_trade(self) -> Column:
        """Match debtor and creditor accounts, whose lines are gross totals."""
        return F.expr(self._trade_sql())

    def is_vat(self) -> Column:
        """Match accounts on which VAT is declared or claimed."""
        return F.expr(f"accid BETWEEN {self.first_vat:d} AND {self.last_vat:d}")

    def is_base(self) -> Column:
        """Match cost, revenue and other accounts whose lines carry a taxable base.

        The suspense account just below the VAT range is excluded. Trade accounts are excluded only
        above that range, so a trade account below it is both a trade and a base account.
        """
        suspense_account = self.first_vat - 1
        return F.expr(
            f"accid < {suspense_account:d} OR (accid > {self.last_vat:d} AND NOT {self._trade_sql()})"
        )

    def _trade_sql(self) -> str:
        account_ids = ", ".join(f"{account:d}" for account in self.trade)
        return f"accid IN ({account_ids})"


DEFAULT_ACCOUNTS = Accounts()
