"""Table definitions and schemas for a flattened audit file."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PERCENTAGE = DecimalType(5, 2)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the columns given as keyword arguments."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def schema_cast_exprs(schema: StructType) -> list[str]:
    """Return SQL expressions that cast each column to its declared type, in schema order."""
    return [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, its file name in the flattened export, and its schema."""

    name: str
    export_name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


LINES = TableDefinition(
    "transaction_lines",
    "transactionLines",
    build_schema(
        nr=LONG,  # transaction number, never null
        transnr=TEXT,  # line number
        jrntp=TEXT,  # journal type
        jrnid=TEXT,
        jrndesc=TEXT,
        periodnumber=INT,
        sourceid=TEXT,  # user who posted the entry
        trdt=DATE,  # posting date
        effdate=DATE,  # document date
        accid=LONG,
        custsupid=TEXT,  # party ID (customer or supplier)
        amnttp=TEXT,  # side: D debit, C credit
        amnt=MONEY,
        vatid=TEXT,
        vatperc=PERCENTAGE,
        vatamnt=MONEY,
        vatamnttp=TEXT,
        curcode=TEXT,  # document currency
        curamnt=MONEY,
        transdesc=TEXT,
        docref=TEXT,  # document number
        invref=TEXT,  # invoice that the line posts, pays or corrects
    ),
)

DELIVERIES = TableDefinition(
    "line_deliveries", "line_deliveries", build_schema(*LINES.schema, workdate=DATE)
)

PARTIES = TableDefinition(
    "customer_supplier",
    "customerSupplier",
    build_schema(
        custsupid=TEXT,
        custsupname=TEXT,
        custsuptp=TEXT,  # C customer, S supplier
        custtaxregident=TEXT,  # VAT number
        custbillingstreetname=TEXT,
        custbillingnumber=TEXT,
        custbillingcity=TEXT,
        custbillingpostalcode=TEXT,
        custbillingcountry=TEXT,
        custtransstreetname=TEXT,  # custtrans* columns hold the delivery address
        custtransnumber=TEXT,
        custtranspostalcode=TEXT,
        custtranscity=TEXT,
        custtranscountry=TEXT,
    ),
)

HEADER = TableDefinition(
    "company_header",
    "company_header",
    build_schema(
        fiscalyear=TEXT,
        maincompanyname=TEXT,
        curcode=TEXT,
        maintaxregident=TEXT,
        maintaxregistrationcountry=TEXT,
    ),
)

VAT_CODES = TableDefinition(
    "vat_codes", "vatCodes", build_schema(vatid=TEXT, vatdesc=TEXT)
)

VAT_RULES = TableDefinition(
    "vat_code_rules",
    "vat_code_rules",
    build_schema(
        vatid=TEXT,
        direction=TEXT,  # sale or purchase
        kind=TEXT,  # standard, reduced, exempt, zero_rated or reverse_charge
        returnbox=TEXT,  # null if the code isn't reported on the VAT return
        assessperc=PERCENTAGE,  # rate the buyer self-assesses under the reverse charge
    ),
)

CHART = TableDefinition(
    "general_ledger",
    "generalLedger",
    build_schema(accid=LONG, accdesc=TEXT, acctp=TEXT, parentaccid=LONG),
)

DECLARED_TOTALS = TableDefinition(
    "transactions_total",
    "transactions_total",
    build_schema(
        exportid=LONG,
        firstnr=LONG,
        lastnr=LONG,
        linescount=LONG,
        totaldebit=MONEY,
        totalcredit=MONEY,
    ),
)

AUDIT_FILE_TABLES = (LINES, PARTIES, HEADER, VAT_CODES, CHART, DECLARED_TOTALS)
TABLES = (*AUDIT_FILE_TABLES, DELIVERIES, VAT_RULES)
