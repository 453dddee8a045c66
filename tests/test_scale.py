"""Tests for behavior at scale: shuffles, skew, pruning, and intermediate storage."""

import re

from pyspark.sql import functions as F

from tests.compare import max_partition_share, get_physical_plan
from tests.rows import make_df, make_sale
from vatloom.audit.completeness import debit_credit_totals_query
from vatloom.models.forecast import vat_forecast_query
from vatloom.operators.ranges import prefilter_by_key_ranges
from vatloom.operators.voting import suggest_labels
from vatloom.plans.records import vat_records, vat_records_query
from vatloom.plans.vat_table import read_master_data, vat_table
from vatloom.reports.party_ledgers import party_statements
from vatloom.reports.vat_returns import vat_position_query
from vatloom.sources.schemas import VAT_CODES
from vatloom.sources.scratch import materialize, scratch_scope
from vatloom.sources.tables import read_lines


def replicate_rows(spark, rows, num_copies, **column_exprs):
    """Replicate `rows`, setting columns from SQL expressions over the 1-based copy index `n`."""
    copies_df = make_df(spark, rows).withColumn(
        "n", F.expr(f"explode(sequence(1L, {num_copies}))")
    )
    return copies_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")


def test_ordinary_transactions_are_shuffled_once_and_never_joined(spark, small_folder):
    records_df = vat_records_query(spark, small_folder)
    records_df.collect()
    plan = get_physical_plan(records_df)
    assert len(re.findall(r"- Exchange hashpartitioning\(nr#\d+L, 8\)", plan)) == 1
    assert not re.search(r"Join \[nr#", plan)


def test_large_transaction_is_distributed_across_partitions(spark, as_if_large):
    lines_df = replicate_rows(spark, make_sale(1), 30_000, transnr="string(n)")
    records_df = vat_records(lines_df, make_df(spark, [], VAT_CODES))
    assert records_df.count() == 30_000
    assert max_partition_share(records_df) < 0.25


def test_transaction_with_few_wide_rows_is_distributed_across_partitions(
    spark, as_if_large
):
    lines_df = replicate_rows(
        spark,
        make_sale(1)[1:2],
        4_000,
        transnr="string(n)",
        transdesc="repeat('x', 5000)",
    )
    records_df = vat_records(
        lines_df.union(make_df(spark, make_sale(1)[:1])), make_df(spark, [], VAT_CODES)
    )
    assert max_partition_share(records_df) < 0.5


def test_vat_table_distributes_skewed_party_across_partitions(
    spark, as_if_large, small_folder
):
    lines_df = materialize(replicate_rows(spark, make_sale(1), 10_000, nr="n"))
    assert (
        max_partition_share(vat_table(lines_df, read_master_data(spark, small_folder)))
        < 0.3
    )


def test_small_reports_write_no_intermediate_files(spark, small_folder, shared_folder):
    paths_before = set(shared_folder.rglob("*"))
    assert vat_position_query(spark, small_folder).collect()
    assert vat_forecast_query(spark, small_folder).collect()
    assert set(shared_folder.rglob("*")) == paths_before


def test_transaction_lines_are_deduplicated_before_fan_out(spark):
    lines_df = replicate_rows(spark, make_sale(1), 200_000)
    assert vat_records(lines_df, make_df(spark, [], VAT_CODES)).count() == 1


def test_statement_distributes_skewed_party_across_partitions(spark, as_if_large):
    statement_df = party_statements(replicate_rows(spark, make_sale(1), 20_000, nr="n"))
    assert statement_df.filter("entry_no = nr AND balance = 121 * nr").count() == 20_000
    assert max_partition_share(statement_df) < 0.5


def test_scoring_partition_count_scales_with_cases_and_labels(spark):
    for num_labels, num_cases in [(100, 100_000), (1_000, 100_000), (1_000, 300_000)]:
        training_df = spark.range(num_labels).selectExpr(
            "id AS account", "array(id) AS clues"
        )
        unlabeled_df = spark.range(num_cases).selectExpr("array(id) AS clues")
        plan = get_physical_plan(suggest_labels(training_df, unlabeled_df, "account"))
        num_partitions, shuffle_origin = re.search(
            r"\(case#\d+, (\d+)\), (REPARTITION\w+)", plan
        ).groups()
        assert num_labels * num_cases / int(num_partitions) <= 500_000
        # AQE would coalesce the partitions for any other shuffle origin.
        assert shuffle_origin == "REPARTITION_BY_NUM"


def test_scan_prunes_unused_columns(spark, small_folder):
    plan = get_physical_plan(debit_credit_totals_query(spark, small_folder))
    assert "ReadSchema: struct<amnttp:string,amnt:decimal(18,2)>" in plan


def test_key_range_filters_are_pushed_down_to_parquet_scan(spark, small_folder):
    filtered_df = prefilter_by_key_ranges(
        read_lines(spark, small_folder), spark.range(7, 10).toDF("nr"), "nr"
    )
    assert "GreaterThanOrEqual(nr,7), LessThanOrEqual(nr,9)" in get_physical_plan(
        filtered_df
    )


def test_intermediate_tables_are_stored_in_shared_folder_until_scope_exit(
    spark, shared_folder
):
    outer_df = materialize(spark.range(3))
    paths_before = set(shared_folder.rglob("*"))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(4))
        assert all(
            str(shared_folder) in path
            for path in scoped_df.union(outer_df).inputFiles()
        )
    assert set(shared_folder.rglob("*")) == paths_before
    assert outer_df.count() == 3
