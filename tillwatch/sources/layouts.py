"""Schema definitions for the source tables."""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    header: str | None = None
    """The column's header in CSV exports."""


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the key column, which is always the first field."""
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_TRANSACTION_ID = Field("transaction_id", "bigint", "TransactionID")
_CUSTOMER_ID = Field("customer_id", "bigint", "CustomerID")
_MERCHANT_ID = Field("merchant_id", "bigint", "MerchantID")

RECORDS = Layout(
    "transaction_records",
    (_TRANSACTION_ID, Field("amount", "double", "Amount"), _CUSTOMER_ID),
)
METADATA = Layout(
    "transaction_metadata",
    (
        _TRANSACTION_ID,
        Field("transaction_ts", "timestamp_ntz", "Timestamp"),
        _MERCHANT_ID,
    ),
)
AMOUNTS = Layout(
    "amount_data",
    (_TRANSACTION_ID, Field("transaction_amount", "double", "TransactionAmount")),
)
SCORES = Layout(
    "anomaly_scores",
    (_TRANSACTION_ID, Field("anomaly_score", "double", "AnomalyScore")),
)
FLAGS = Layout(
    "fraud_indicators",
    (_TRANSACTION_ID, Field("fraud_indicator", "int", "FraudIndicator")),
)
CATEGORIES = Layout(
    "transaction_category_labels",
    (_TRANSACTION_ID, Field("category", "string", "Category")),
)
CUSTOMERS = Layout(
    "customer_data",
    (
        _CUSTOMER_ID,
        Field("customer_name", "string", "Name"),
        Field("age", "int", "Age"),
        Field("address", "string", "Address"),
    ),
)
ACTIVITY = Layout(
    "account_activity",
    (
        _CUSTOMER_ID,
        Field("account_balance", "double", "AccountBalance"),
        Field("last_login", "timestamp_ntz", "LastLogin"),
    ),
)
SUSPICIOUS = Layout(
    "suspicious_activity",
    (_CUSTOMER_ID, Field("suspicious_flag", "int", "SuspiciousFlag")),
)
MERCHANTS = Layout(
    "merchant_data",
    (
        _MERCHANT_ID,
        Field("merchant_name", "string", "MerchantName"),
        Field("merchant_location", "string", "Location"),
    ),
)
REVIEWS = Layout(
    "fraud_reviews",
    (
        Field("review_id", "bigint"),
        Field("transaction_id", "bigint"),
        Field("fraud_indicator", "int"),
        Field("reviewed_at", "timestamp_ntz"),
    ),
)
DELIVERIES = Layout(
    "csv_deliveries",
    (
        Field("file_id", "bigint"),
        Field("delivery_id", "bigint"),
        Field("source_name", "string"),
        Field("csv_text", "string"),
    ),
)

FRAGMENTS = (RECORDS, METADATA, AMOUNTS, SCORES, FLAGS, CATEGORIES)
WAREHOUSE_SOURCES = (*FRAGMENTS, CUSTOMERS, ACTIVITY, SUSPICIOUS, MERCHANTS)

# Source-to-warehouse mapping for renamed columns.
WAREHOUSE_NAMES = {
    "transaction_ts": "fecha_completa",
    "transaction_amount": "monto",
    "fraud_indicator": "es_fraude",
    "category": "categoria",
    "customer_name": "nombre",
    "age": "edad",
    "address": "direccion",
    "account_balance": "saldo_cuenta",
    "last_login": "ultimo_login",
    "suspicious_flag": "es_sospechoso",
    "merchant_name": "nombre_comercio",
    "merchant_location": "ubicacion",
}
