"""Names, keys and declared schemas of the raw tables. Columns keep the CRM's Spanish names."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = _schema(
    id_cliente=TEXT,
    nombre=TEXT,
    dni=TEXT,
    telefono=TEXT,
    email=TEXT,
    region=TEXT,
    departamento=TEXT,
    tipo_plan=TEXT,
    fecha_alta=TEXT,
)

COMPLAINTS = _schema(
    id_reclamo=TEXT,
    id_cliente=TEXT,
    fecha_apertura=TEXT,
    fecha_cierre=TEXT,
    tipo_reclamo=TEXT,
    canal_ingreso=TEXT,
    region=TEXT,
    departamento=TEXT,
    estado=TEXT,
    num_reescalamientos=INTEGER,
    duracion_horas=NUMBER,
    resuelto_primer_contacto=FLAG,
    reabierto_7dias=FLAG,
    csat_score=NUMBER,
)

APP_LOGS = _schema(
    id_log=TEXT,
    id_cliente=TEXT,
    timestamp=TEXT,
    evento=TEXT,
    detalle_json=TEXT,
    canal=TEXT,
    version_app=TEXT,
    sistema_operativo=TEXT,
)

CALLS = _schema(
    id_atencion=TEXT,
    id_cliente=TEXT,
    fecha_llamada=TEXT,
    tiempo_espera_seg=INTEGER,
    tiempo_atencion_seg=INTEGER,
    agente=TEXT,
    resultado=TEXT,
)

COMPLAINT_CHANGES = StructType(
    _schema(id_cambio=INTEGER, fecha_cambio=TimestampType(), borrado=FLAG).fields
    + COMPLAINTS.fields
)

CUSTOMER_CHANGES = _schema(
    id_cambio=INTEGER,
    fecha_cambio=TimestampType(),
    id_cliente=TEXT,
    tipo_plan=TEXT,
    region=TEXT,
)

# One row per delivered file.
CRM_FILES = _schema(ruta=TEXT, fuente=TEXT, contenido=TEXT)
REGULATOR_FILES = _schema(ruta=TEXT, contenido=BinaryType())

# Required sources. Each is ingested as `<source>_raw`, with its first column as the primary key.
SOURCES = {
    "clientes": CUSTOMERS,
    "reclamos": COMPLAINTS,
    "logs_app": APP_LOGS,
    "call_center": CALLS,
}
KEYS = {source: schema.names[0] for source, schema in SOURCES.items()}

# The serving-layer name of each source's cleaned table.
SERVING_NAMES = {
    "clientes": "clientes",
    "reclamos": "reclamos",
    "logs_app": "logs_app",
    "call_center": "atenciones_callcenter",
}
