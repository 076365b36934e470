"""Generate synthetic source data of any size for demos and load tests.

Values are derived from a hash of the seed, a per-column salt and the row ID. The output is
therefore deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    element_at,
    format_string,
    initcap,
    lit,
    parse_json,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from carelake import catalogs
from carelake.functions.service import first_contact_flag
from carelake.functions.times import (
    DAY,
    HOUR,
    TIME_FORMAT,
    duration_hours,
    timestamp_literal,
    add_seconds,
)
from carelake.session import configure
from carelake.sinks.files import overwrite_csv, overwrite_json_arrays

# Synthetic locations: twelve regions with four districts each.
DISTRICTS = {
    f"Región {number}": tuple(f"Distrito {number}{letter}" for letter in "ABCD")
    for number in range(1, 13)
}

# Percentage of complaints by escalation count.
ESCALATION_PERCENT = {0: 60, 1: 20, 2: 10, 3: 7, 4: 3}

# Values sampled to generate app events and customer names.
APP_VERSIONS = tuple(f"1.{minor}.0" for minor in range(6))
OPERATING_SYSTEMS = ("Android", "iOS")
FAULT_TYPES = ("sin_señal", "lentitud", "caída_llamada")
SYLLABLES = (
    "al",
    "be",
    "cor",
    "da",
    "el",
    "fén",
    "ga",
    "lu",
    "mi",
    "ña",
    "os",
    "re",
    "su",
    "ve",
)


@dataclass(frozen=True)
class SyntheticSources:
    """Generates the four required raw sources. Data is valid except for 5% null channels."""

    spark: SparkSession
    customer_count: int = 50_000
    complaint_count: int = 150_000
    app_log_count: int = 200_000
    call_count: int = 30_000
    agent_count: int = 200
    seed: int = 42
    as_of: datetime = catalogs.AS_OF
    districts: Mapping[str, Sequence[str]] = field(default_factory=DISTRICTS.copy)

    def scaled(self, factor: float) -> SyntheticSources:
        """Return a copy with the row and agent counts scaled by `factor`."""
        counts = {name: n for name, n in vars(self).items() if name.endswith("_count")}
        return replace(
            self, **{name: max(1, round(n * factor)) for name, n in counts.items()}
        )

    def customers(self) -> DataFrame:
        """Generate customers who signed up in the five years before `as_of`."""
        words = [
            concat(*[self._pick(f"name{word}{part}", SYLLABLES) for part in range(3)])
            for word in range(3)
        ]
        return self._rows(
            self.customer_count,
            id_cliente=format_string("CLI%06d", "id"),
            nombre=initcap(concat_ws(" ", *words)),
            dni=format_string("%08d", self._between("dni", 0, 99_999_999)),
            telefono=format_string("9%08d", self._between("phone", 0, 99_999_999)),
            email=format_string("cliente%d@correo.example", "id"),
            **self._place("home"),
            tipo_plan=self._pick("plan", catalogs.PLANS),
            fecha_alta=date_format(self._past("signup", years=5), "yyyy-MM-dd"),
        )

    def complaints(self) -> DataFrame:
        """Generate complaints opened in the two years before `as_of`, lasting 1 hour to 30 days."""
        opened_at = self._past("opened", years=2)
        closed_at = add_seconds(opened_at, self._between("duration", HOUR, 30 * DAY))
        weighted = [
            count
            for count, percent in ESCALATION_PERCENT.items()
            for _ in range(percent)
        ]
        escalations = self._pick("escalations", weighted).cast("long")
        channel = self._pick("channel", catalogs.INTAKE_CHANNELS)
        return self._rows(
            self.complaint_count,
            id_reclamo=format_string("REC%07d", "id"),
            id_cliente=self._customer("complainer"),
            fecha_apertura=date_format(opened_at, TIME_FORMAT),
            fecha_cierre=date_format(closed_at, TIME_FORMAT),
            tipo_reclamo=self._pick("type", catalogs.COMPLAINT_TYPES),
            canal_ingreso=when(self._chance("has_channel", 95), channel),
            **self._place("origin"),
            estado=self._pick("state", catalogs.COMPLAINT_STATES),
            num_reescalamientos=escalations,
            duracion_horas=duration_hours(opened_at, closed_at),
            resuelto_primer_contacto=first_contact_flag(escalations),
            reabierto_7dias=self._chance("reopened", 10),
            csat_score=self._between("score", 10, 50) / 10,
        )

    def app_logs(self) -> DataFrame:
        """Generate app events for the two years before `as_of`, with event-specific payloads."""
        event = self._pick("event", catalogs.APP_EVENTS)
        field_specs = {
            "tipo_falla": (catalogs.FAULT_EVENT, self._pick("fault", FAULT_TYPES)),
            "intensidad_señal": (
                catalogs.FAULT_EVENT,
                self._between("signal", -120, -50),
            ),
            "saldo_disponible_pen": (
                "consulta_saldo",
                self._between("balance", 0, 100_00) / 100,
            ),
            "monto_pagado_pen": (
                catalogs.PAYMENT_EVENT,
                self._between("paid", 30_00, 300_00) / 100,
            ),
        }
        payload = [
            when(event == kind, value).alias(name)
            for name, (kind, value) in field_specs.items()
        ]
        return self._rows(
            self.app_log_count,
            id_log=format_string("LOG%08d", "id"),
            id_cliente=self._customer("user"),
            timestamp=date_format(self._past("logged", years=2), TIME_FORMAT),
            evento=event,
            detalle_json=to_json(struct(*payload), {"ignoreNullFields": "true"}),
            canal=lit("app_movil"),
            version_app=self._pick("version", APP_VERSIONS),
            sistema_operativo=self._pick("system", OPERATING_SYSTEMS),
        )

    def calls(self) -> DataFrame:
        """Generate calls for the two years before `as_of`."""
        return self._rows(
            self.call_count,
            id_atencion=format_string("CC%06d", "id"),
            id_cliente=self._customer("caller"),
            fecha_llamada=date_format(self._past("called", years=2), TIME_FORMAT),
            tiempo_espera_seg=self._between("wait", 30, 1200),
            tiempo_atencion_seg=self._between("talk", 60, 1800),
            agente=format_string(
                "AGT%03d", self._between("agent", 1, self.agent_count)
            ),
            resultado=self._pick("result", catalogs.CALL_RESULTS),
        )

    def write_delivery(self, folder: str) -> None:
        """Write all four sources as the CSV and JSON files that the extract stage reads."""
        overwrite_csv(self.customers(), f"{folder}/clientes")
        overwrite_csv(self.complaints(), f"{folder}/reclamos")
        overwrite_csv(self.calls(), f"{folder}/call_center")
        nested_logs = self.app_logs().withColumn(
            "detalle_json", parse_json("detalle_json")
        )
        overwrite_json_arrays(nested_logs, f"{folder}/logs_app")

    def _rows(self, count: int, **columns: Column) -> DataFrame:
        return (
            configure(self.spark)
            .range(1, count + 1)
            .select(*columns.values())
            .toDF(*columns)
        )

    def _between(self, salt: str, low: int, high: int | Column) -> Column:
        return low + pmod(
            xxhash64(lit(f"{self.seed}:{salt}"), "id"), lit(high - low + 1)
        )

    def _chance(self, salt: str, percent: int) -> Column:
        return self._between(salt, 1, 100) <= percent

    def _pick(self, salt: str, choices: Sequence | Column) -> Column:
        array = choices if isinstance(choices, Column) else lit(list(choices))
        return element_at(array, self._between(salt, 1, size(array)).cast("int"))

    def _past(self, salt: str, years: int) -> Column:
        return add_seconds(
            timestamp_literal(self.as_of), -self._between(salt, 1, years * 365 * DAY)
        )

    def _customer(self, salt: str) -> Column:
        return format_string("CLI%06d", self._between(salt, 1, self.customer_count))

    def _place(self, salt: str) -> dict[str, Column]:
        """Sample a region and district. Reusing the salt matches the district list to the region."""
        districts = self._pick(salt, [list(names) for names in self.districts.values()])
        return {
            "region": self._pick(salt, list(self.districts)),
            "departamento": self._pick(f"{salt}_district", districts),
        }
