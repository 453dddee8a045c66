"""Registry of the queries that can run against a data folder, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vatloom.audit import (
    amounts,
    completeness,
    deliveries,
    documents,
    master_data,
    table_quality,
    tie_outs,
)
from vatloom.models import forecast, suggestions, unusual
from vatloom.plans import line_classes, parties, records, scope, signs, vat_table, views
from vatloom.plans.deliveries import vat_table_changes_query
from vatloom.reports import (
    balances,
    estimates,
    filing,
    foreign_trade,
    party_ledgers,
    payments,
    vat_returns,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # The VAT table and its intermediate steps
    "coded_memo_numbers": scope.coded_memo_numbers_query,
    "memo_scope": scope.memo_scope_query,
    "vat_scope": scope.vat_scope_query,
    "signed_amounts": signs.signed_amounts_query,
    "line_classes": line_classes.classify_lines_query,
    "memo_gross": line_classes.memo_gross_query,
    "gross_lines": line_classes.gross_lines_query,
    "base_lines": line_classes.base_lines_query,
    "vat_lines": line_classes.vat_lines_query,
    "vat_records": records.vat_records_query,
    "company_records": parties.company_records_query,
    "party_roles": parties.party_roles_query,
    "ship_fields": parties.ship_fields_query,
    "vat_table": vat_table.vat_table_query,
    "duplicate_record_keys": vat_table.duplicate_record_keys_query,
    "vat_table_changes": vat_table_changes_query,
    "view_summaries": views.view_summaries_query,
    # Reports
    "deductible_proportion": filing.deductible_proportion_query,
    "vat_return": vat_returns.vat_return_query,
    "vat_return_corrections": vat_returns.vat_return_corrections_query,
    "late_postings": vat_returns.late_postings_query,
    "vat_position": vat_returns.vat_position_query,
    "trial_balance": balances.trial_balance_query,
    "account_rollup": balances.account_rollup_query,
    "cost_by_account": balances.cost_by_account_query,
    "cross_border_sales": foreign_trade.cross_border_sales_query,
    "trade_flows": foreign_trade.trade_flows_query,
    "foreign_currency_totals": foreign_trade.foreign_currency_totals_query,
    "top_parties": party_ledgers.top_parties_query,
    "party_statements": party_ledgers.party_statements_query,
    "open_items": party_ledgers.open_items_query,
    "payment_allocation": payments.payment_allocation_query,
    "cash_basis_vat_return": payments.cash_basis_vat_return_query,
    "bad_debt_relief": payments.bad_debt_relief_query,
    "active_parties": estimates.active_parties_query,
    "amount_quantiles": estimates.amount_quantiles_query,
    # Audit checks
    "debit_credit_totals": completeness.debit_credit_totals_query,
    "reconciled_totals": completeness.reconcile_totals_query,
    "reconciled_exports": completeness.reconcile_exports_query,
    "unbalanced_transactions": completeness.unbalanced_transactions_query,
    "number_gaps": completeness.number_gaps_query,
    "vat_rate_mismatches": tie_outs.vat_rate_mismatches_query,
    "vat_account_tie_out": tie_outs.vat_account_tie_out_query,
    "gross_tie_out": tie_outs.gross_tie_out_query,
    "reverse_charge_gaps": tie_outs.reverse_charge_gaps_query,
    "record_id_failures": table_quality.record_id_failures_query,
    "vat_coverage": table_quality.vat_coverage_query,
    "vat_overcount": table_quality.vat_overcount_query,
    "unresolved_parties": table_quality.unresolved_parties_query,
    "orphan_references": master_data.orphan_references_query,
    "party_conflicts": master_data.party_conflicts_query,
    "vat_number_problems": master_data.vat_number_problems_query,
    "party_clusters": master_data.party_clusters_query,
    "similar_party_names": master_data.similar_party_names_query,
    "duplicate_invoices": documents.duplicate_invoices_query,
    "reversal_pairs": documents.reversal_pairs_query,
    "reversal_rates": documents.reversal_rates_query,
    "correction_chains": documents.correction_chains_query,
    "fx_rate_outliers": amounts.fx_rate_outliers_query,
    "first_digits": amounts.first_digits_query,
    "monetary_unit_sample": amounts.monetary_unit_sample_query,
    "column_profile": deliveries.column_profile_query,
    "delivery_changes": deliveries.delivery_changes_query,
    # Models
    "suggested_vat_codes": suggestions.suggest_vat_codes_query,
    "suggested_cost_accounts": suggestions.suggest_cost_accounts_query,
    "vat_forecast": forecast.vat_forecast_query,
    "unusual_bookings": unusual.unusual_bookings_query,
}
