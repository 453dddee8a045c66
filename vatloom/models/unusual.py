"""Detect transactions that are anomalous for their party, account, VAT code or user.

Each feature has a baseline distribution within a context, such as the VAT codes used for one party.
Baselines count distinct transactions, so one large or heavily duplicated transaction can't dominate
them. A value's surprisal measures, in bits, how much rarer it is than a typical value in the same
context. For amounts, it is derived from the distance to the context's mean on a log scale. New or
highly variable contexts produce no anomalies.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows
from vatloom.plans.line_classes import base_lines
from vatloom.plans.parties import deduplicate_parties
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_lines, read_parties

_LOG_AMOUNT = "ln(abs(saldo) + 1)"
# Floor on the log-scale standard deviation: a factor of 1.6 is normal even if amounts barely vary.
_MIN_SPREAD = 0.5
# Rounding to cents distorts the effective rate of small amounts, so use the stated rate for those.
_CHARGED_RATE = (
    "if(abs(amnt) >= 10, 100 * double(vatamnt) / double(amnt), zeroifnull(vatperc))"
)

# Maps each anomaly reason to (context columns, feature expression).
_ANOMALY_FEATURES = {
    "account_for_party": ("custsupid", "accid"),
    "amount_for_account": ("accid", _LOG_AMOUNT),
    "amount_for_party": ("custsupid", _LOG_AMOUNT),
    "journal_for_user": ("sourceid", "jrnid"),
    "party_type_for_journal": ("jrntp", "custsuptp"),
    "rate_for_vat_code": (
        "vatid",
        f"greatest(least(floor({_CHARGED_RATE} + 0.25), 100), -100)",
    ),
    "vat_code_for_account": ("jrntp, accid, custbillingcountry", "vatid"),
    "vat_code_for_party": ("jrntp, custsupid", "vatid"),
}


def detect_anomalous_bookings(
    lines: DataFrame,
    parties: DataFrame,
    min_surprisal: float = 5.0,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return anomalous VAT-relevant transactions, ranked by descending score.

    A feature is anomalous at `min_surprisal` bits or more: by default, 32 times rarer than usual.
    `score` sums the surprisal of the anomalous features and `reasons` lists them.
    """
    party_details = materialize(
        deduplicate_parties(parties, "custsuptp", "custbillingcountry")
    )
    features = _explode_features(
        lookup_join(base_lines(lines, accounts), party_details, "custsupid")
    )
    categorical = features.filter("amount IS NULL")
    numeric = features.filter("amount IS NOT NULL")
    rare = materialize(
        _categorical_surprisal(categorical).filter(F.col("surprise") >= min_surprisal)
    )
    outliers = _with_amount_surprisal(numeric).filter(
        F.col("surprise") >= min_surprisal
    )
    anomalies = _summarise_anomalies(
        lookup_join(
            categorical, rare, ["habit", "context", "trait"], "inner"
        ).unionByName(outliers)
    )
    ranked = OrderedRows.of(anomalies, [F.desc("score"), "nr"]).running_sums(
        place=F.lit(1)
    )
    return ranked.rows.select("place", *anomalies.columns)


def _explode_features(lines: DataFrame) -> DataFrame:
    """Return one row per line and feature (`habit`), with its `context` and `trait` or `amount`."""
    stack_args = ", ".join(
        f"{feature_id}, xxhash64({context}), xxhash64({feature}),"
        f" double({feature if feature == _LOG_AMOUNT else 'NULL'})"
        for feature_id, (context, feature) in enumerate(_ANOMALY_FEATURES.values())
    )
    stack_expr = f"stack({len(_ANOMALY_FEATURES)}, {stack_args}) AS (habit, context, trait, amount)"
    return lines.selectExpr("*", stack_expr)


def _with_amount_surprisal(features: DataFrame) -> DataFrame:
    """Add surprisal using Student's t with 4 degrees of freedom, as amounts are heavy-tailed."""
    stats = (
        features.select("habit", "context", "nr", "amount")
        .distinct()
        .groupBy("habit", "context")
        .agg(
            F.round(F.avg("amount"), 6).alias("mean"),
            F.round(F.greatest(F.stddev_pop("amount"), F.lit(_MIN_SPREAD)), 6).alias(
                "spread"
            ),
        )
    )
    surprisal = "2.5 * log2(1 + pow((amount - mean) / spread, 2) / 4) AS surprise"
    return lookup_join(features, stats, ["habit", "context"]).selectExpr(
        *features.columns, surprisal
    )


def _categorical_surprisal(features: DataFrame) -> DataFrame:
    # This window only sees one row per account, code, journal or integer percentage.
    window = Window.partitionBy("habit", "context")
    typical_count = F.sum(F.pow("count", 2)).over(window) / F.sum("count").over(window)
    return (
        features.groupBy("habit", "context", "trait")
        .agg(F.count_distinct("nr").alias("count"))
        .withColumn("surprise", F.log2(typical_count / F.col("count")))
        .drop("count")
    )


def _summarise_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return each transaction's score, reasons and most anomalous line."""
    line_cols = (
        "transnr, trdt, jrntp, custsupid, sourceid, accid, vatid, saldo, saldo_vat"
    )
    reasons = (F.when(F.isnotnull(reason), reason) for reason in _ANOMALY_FEATURES)
    return (
        anomalies.groupBy("nr")
        .agg(
            *(
                F.expr(f"max(if(habit = {feature_id}, surprise, NULL)) AS {reason}")
                for feature_id, reason in enumerate(_ANOMALY_FEATURES)
            ),
            F.expr(f"max(struct(surprise, struct({line_cols}) AS line)).line AS line"),
        )
        .select(
            "nr",
            F.round(sum(F.zeroifnull(reason) for reason in _ANOMALY_FEATURES), 3).alias(
                "score"
            ),
            F.concat_ws(",", *reasons).alias("reasons"),
            "line.*",
        )
    )


def unusual_bookings_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions that are anomalous for their party, account or user, ranked by score."""
    return detect_anomalous_bookings(
        read_lines(spark, folder), read_parties(spark, folder), accounts=accounts
    )
