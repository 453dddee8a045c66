"""Suggest VAT codes and cost accounts, trained on the lines posted before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.journals import is_invoice
from vatloom.functions.text import ascii_upper
from vatloom.operators.joins import lookup_join
from vatloom.operators.voting import make_feature, suggest_labels
from vatloom.plans.parties import deduplicate_parties
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_lines, read_parties, read_vat_codes

DEFAULT_LEARN_BEFORE = date(2024, 7, 1)


def suggest_vat_codes(
    lines: DataFrame,
    parties: DataFrame,
    vat_codes: DataFrame,
    learn_before: date,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Suggest a VAT code for each cost or revenue line that is new, undated or has no known code.

    The features describe what was traded and with whom: the account, the journal, the party and its
    country. A line's own VAT columns are never used as features.
    """
    known_codes = vat_codes.selectExpr("vatid", "true AS known_code")
    countries = materialize(deduplicate_parties(parties, "custbillingcountry"))
    features = (
        lookup_join(
            lines.filter(is_invoice() & accounts.is_base()), countries, "custsupid"
        )
        .join(known_codes, "vatid", "left")
        .withColumn(
            "clues",
            F.array(
                make_feature("journal type", "jrntp"),
                make_feature("country", "jrntp", "custbillingcountry"),
                make_feature(
                    "account and country", "jrntp", "accid", "custbillingcountry"
                ),
                make_feature("party", "jrntp", "custsupid"),
                make_feature("journal and account", "jrnid", "accid"),
            ),
        )
    )
    is_train = (F.col("known_code") & (F.col("trdt") < learn_before)).eqNullSafe(True)
    suggestions = suggest_labels(
        features.filter(is_train), features.filter(~is_train), "vatid"
    )
    return suggestions.selectExpr(
        "nr",
        "transnr",
        "trdt",
        "accid",
        "vatid",
        "suggestion AS suggested_vatid",
        "confidence",
    )


def suggest_cost_accounts(
    lines: DataFrame, learn_before: date, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Suggest a cost account for each new or undated purchase line.

    The features are the supplier, the VAT code, and the unigrams and bigrams of the full
    description. Numbers, punctuation and ASCII case in the description are ignored.
    """
    text = ascii_upper(F.ifnull("transdesc", F.lit("")))
    next_words = F.expr("slice(words, 2, size(words))")
    features = (
        lines.filter(F.expr("jrntp = 'P'") & accounts.is_base())
        .withColumn("words", F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
        .withColumn(
            "clues",
            F.array_distinct(
                F.concat(
                    F.transform("words", lambda word: make_feature("word", word)),
                    F.zip_with(
                        "words",
                        next_words,
                        lambda word, next_word: make_feature("pair", word, next_word),
                    ),
                    F.array(
                        make_feature("supplier", "custsupid"),
                        make_feature("code", "vatid"),
                        make_feature("supplier and code", "custsupid", "vatid"),
                    ),
                )
            ),
        )
    )
    is_train = F.col("trdt") < learn_before
    to_predict = features.filter(~is_train | F.isnull("trdt"))
    return suggest_labels(features.filter(is_train), to_predict, "accid").selectExpr(
        "nr",
        "transnr",
        "custsupid",
        "accid",
        "suggestion AS suggested_accid",
        "confidence",
    )


def suggest_vat_codes_query(
    spark: SparkSession,
    folder: str,
    learn_before: date = DEFAULT_LEARN_BEFORE,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Suggest VAT codes for new and uncoded lines based on historical bookings."""
    return suggest_vat_codes(
        read_lines(spark, folder),
        read_parties(spark, folder),
        read_vat_codes(spark, folder),
        learn_before,
        accounts,
    )


def suggest_cost_accounts_query(
    spark: SparkSession,
    folder: str,
    learn_before: date = DEFAULT_LEARN_BEFORE,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Suggest cost accounts for new purchase lines based on historical bookings."""
    return suggest_cost_accounts(read_lines(spark, folder), learn_before, accounts)
