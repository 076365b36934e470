"""Business reference data, and default dates and thresholds for job parameters."""

from datetime import date, datetime

# Canonical complaint types, mapped to the normalised spellings that agents enter.
TYPE_SPELLINGS = {
    "facturación": ("facturacion", "facturación", "cobro", "cobro indebido", "cargo"),
    "cobertura": ("cobertura", "señal", "sin señal", "sin cobertura"),
    "velocidad": ("velocidad", "internet lento", "ancho de banda"),
    "portabilidad": ("portabilidad", "numero portado"),
    "equipos": ("equipos", "dispositivo", "chip", "sim"),
    "otro": ("otro", "otros", "general"),
}
COMPLAINT_TYPES = tuple(TYPE_SPELLINGS)
SPELLING_TO_TYPE = {
    spelling: name
    for name, spellings in TYPE_SPELLINGS.items()
    for spelling in spellings
}
FALLBACK_TYPE = "otro"

# Allowed values of the other categorical columns.
INTAKE_CHANNELS = (
    "call_center",
    "app_movil",
    "portal_web",
    "redes_sociales",
    "tienda_fisica",
)
UNKNOWN_CHANNEL = "desconocido"
CHANNELS = (*INTAKE_CHANNELS, UNKNOWN_CHANNEL)
COMPLAINT_STATES = ("cerrado", "resuelto", "en_proceso", "escalado")
PLANS = ("prepago", "postpago_basico", "postpago_premium", "empresarial", "hogar")
CALL_RESULTS = ("resuelto", "escalado", "abandonado", "callback")
APP_EVENTS = (
    "login",
    "logout",
    "consulta_saldo",
    "recarga",
    "reporte_falla",
    "cambio_plan",
    "descarga_factura",
    "chat_soporte",
    "consulta_cobertura",
    "pago_factura",
)
FAULT_EVENT = "reporte_falla"
CHAT_EVENT = "chat_soporte"
PAYMENT_EVENT = "pago_factura"
ABANDONED = "abandonado"

# Placeholder values that shops enter when a customer gives no ID number, phone or email.
PLACEHOLDERS = {
    "dni": "00000000",
    "telefono": "900000000",
    "email": "sincorreo@correo.example",
}

# CSV values treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Minimum expected row count for a complete load of each serving table.
MINIMUM_ROWS = {
    "reclamos": 140_000,
    "clientes": 49_000,
    "logs_app": 190_000,
    "atenciones_callcenter": 29_000,
}

# Deadline for resolving a complaint.
DEADLINE_WORKING_DAYS = 15

# Bounds of plausible values. All times are UTC.
CSAT_RANGE = (1, 5)
MAX_DURATION_HOURS = 8760
EARLIEST_TIME = datetime(2020, 1, 1)

# Default as-of timestamp, and the inclusive date range for daily reports.
AS_OF = datetime(2026, 1, 1)
REPORT_PERIOD = (date(2024, 1, 1), date(2025, 12, 31))
