"""Warehouse table definitions. The star schema uses Spanish names to match its users' reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillwatch.functions.numbers import MONEY, SCORE
from tillwatch.operators.columns import coerce_to_schema


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    types: Mapping[str, str]
    text_limits: Mapping[str, int] = field(default_factory=dict)
    """Maximum string length per column, in code points, that downstream systems accept."""

    @property
    def surrogate_key(self) -> str:
        return list(self.types)[0]

    @property
    def natural_key(self) -> str:
        return list(self.types)[1]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_ in self.types.items())

    @property
    def patches(self) -> "Table":
        """The companion table of changed rows, each numbered with the table version it follows."""
        return Table(f"{self.name}_patches", {**self.types, "patch_no": "bigint"})

    def conform(self, df: DataFrame) -> DataFrame:
        """Coerce ``df`` to this table's columns, column order and types."""
        return coerce_to_schema(df, self.types)


# In all four star schema tables, the first column is the surrogate key and the second the natural key.
CUSTOMERS = Table(
    "dim_clientes",
    {
        "cliente_key": "bigint",
        "customer_id": "string",
        "nombre": "string",
        "edad": "int",
        "direccion": "string",
        "saldo_cuenta": MONEY,
        "ultimo_login": "timestamp_ntz",
        "es_sospechoso": "int",
    },
    text_limits={"nombre": 100},
)
MERCHANTS = Table(
    "dim_comercios",
    {
        "comercio_key": "bigint",
        "merchant_id": "string",
        "nombre_comercio": "string",
        "ubicacion": "string",
    },
    text_limits={"nombre_comercio": 150, "ubicacion": 150},
)
TIMES = Table(
    "dim_tiempo",
    {
        "tiempo_key": "bigint",
        "fecha_completa": "timestamp_ntz",
        "anio": "int",
        "mes": "int",
        "dia": "int",
        "hora": "int",
        "minuto": "int",
        "dia_semana": "int",
        "es_fin_de_semana": "boolean",
    },
)
FACTS = Table(
    "fact_transacciones",
    {
        "transaccion_key": "bigint",
        "transaction_id": "string",
        "cliente_key": "bigint",
        "comercio_key": "bigint",
        "tiempo_key": "bigint",
        "monto": MONEY,
        "anomaly_score": SCORE,
        "categoria": "string",
        "es_fraude": "int",
        "tarjeta_simulada_hash": "string",
    },
    text_limits={"categoria": 100},
)
DIMENSIONS = (CUSTOMERS, MERCHANTS, TIMES)
STAR = (*DIMENSIONS, FACTS)

# Data quality and audit tables for a load's input.
QUARANTINE = Table(
    "quarantined_facts",
    {
        "reason": "string",
        "transaction_id": "string",
        "customer_id": "bigint",
        "merchant_id": "bigint",
        "fecha_completa": "timestamp_ntz",
        "monto": "double",
        "anomaly_score": "double",
        "categoria": "string",
        "es_fraude": "int",
        "repeats": "bigint",
    },
)
ISSUES = Table(
    "load_issues",
    {
        "tabla": "string",
        "issue": "string",
        "column_name": "string",
        "key_value": "string",
        "row_count": "bigint",
    },
)
REJECTED_RECORDS = Table(
    "refused_records",
    {
        "file_id": "bigint",
        "record_no": "bigint",
        "source_name": "string",
        "key_value": "string",
        "reason": "string",
        "raw_record": "string",
    },
)
STAGED_COUNTS = Table("staged_row_counts", {"tabla": "string", "filas": "bigint"})

# Completed steps of a resumable load.
LOAD_PROGRESS = Table("load_progress", {"load_id": "string", "step": "string"})

# Tables that track changes since the last full load.
INCREMENTS = Table("fact_increments", {"load_no": "int", "after_key": "bigint"})
CUSTOMER_MERGES = Table(
    "customer_merges", {"customer_id": "string", "inserted": "boolean"}
)
PLACEHOLDERS = Table("placeholders", {"tabla": "string", "natural_key": "string"})
CHANGE_LOGS = (INCREMENTS, CUSTOMER_MERGES, PLACEHOLDERS, REJECTED_RECORDS)
