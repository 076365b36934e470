"""Test data builders. All people, numbers, addresses and data quality defects are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake import schemas
from carelake.lake import TABLE_SCHEMAS

NAN = float("nan")
HOUR, DAY = 3600, 86400

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "\ttab\t",
    "NA",
    "null",
    "a, b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "bare\rreturn",
    "#hash",
    "Ñuñoa señal 📵",
    "line separator",
    "long " * 2000,
]


def customer(id_cliente: str | None = "C1", **overrides) -> dict:
    return {
        "id_cliente": id_cliente,
        "nombre": "Alosa Verequez Dalomuín",
        "region": "Valmerí",
        "departamento": "Centro",
        "tipo_plan": "prepago",
        "fecha_alta": "2024-01-01",
    } | overrides


def complaint(id_reclamo: str | None = "R1", **overrides) -> dict:
    return {
        "id_reclamo": id_reclamo,
        "id_cliente": "C1",
        "fecha_apertura": "2025-01-05 10:00:00",
        "fecha_cierre": "2025-01-05 12:00:00",
        "tipo_reclamo": "cobertura",
        "canal_ingreso": "call_center",
        "region": "Valmerí",
        "departamento": "Centro",
        "estado": "cerrado",
        "num_reescalamientos": 0,
        "duracion_horas": 2.0,
        "resuelto_primer_contacto": True,
        "reabierto_7dias": False,
        "csat_score": 4.0,
    } | overrides


def app_log(id_log: str = "L1", **overrides) -> dict:
    return {
        "id_log": id_log,
        "id_cliente": "C1",
        "timestamp": "2025-01-05 10:00:00",
        "evento": "reporte_falla",
        "detalle_json": "{}",
    } | overrides


def call(id_atencion: str = "A1", **overrides) -> dict:
    return {
        "id_atencion": id_atencion,
        "id_cliente": "C1",
        "fecha_llamada": "2025-01-05 10:00:00",
        "tiempo_espera_seg": 30,
        "tiempo_atencion_seg": 90,
        "agente": "G1",
        "resultado": "resuelto",
    } | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False))


def make_dataframe(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_lake(output_dir: Path, **tables: list[dict]) -> str:
    """Write all landing tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def to_csv_text(columns: list[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_crm_file(source: str, content: str | list[dict], name: str = "1") -> dict:
    """Build an `archivos_crm` row for a source file from raw text or a list of records."""
    if not isinstance(content, str):
        is_json = source == "logs_app"
        content = (
            json.dumps(content)
            if is_json
            else to_csv_text(schemas.SOURCES[source].names, content)
        )
    return {"ruta": f"{source}/{name}", "fuente": source, "contenido": content}


class EdgeCaseGenerator:
    """Generate random low-cardinality rows so that ties and boundary values are common."""

    ANCHORS = [
        datetime(2025, 9, 30, 23, 30),
        datetime(2025, 9, 30, 23, 30),
        datetime(2025, 10, 1),
        datetime(2025, 6, 24),
        datetime(2025, 12, 31),
        datetime(2023, 12, 31),
        datetime(2019, 12, 31),
    ]
    STEPS = [
        0,
        0,
        0,
        17,
        18,
        60,
        900,
        1800,
        HOUR,
        DAY,
        2 * DAY,
        3 * DAY,
        7 * DAY,
        31 * DAY,
    ]
    UNREADABLE = [
        None,
        "",
        "2025-10-01",
        "2025-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "soon",
    ]
    PAYLOADS = [
        '{"tipo_falla": "sin_señal", "intensidad_señal": -110}',
        '{"intensidad_se\\u00f1al": -109, "tipo_falla": "lentitud", "más": {"tipo_falla": "x"}}',
        '{"tipo_falla": 7, "intensidad_señal": "-80", "monto_pagado_pen": "12.5"}',
        '{"tipo_falla": "", "intensidad_señal": -80.5, "saldo_disponible_pen": 3}',
        ' {"monto_pagado_pen": -20.25, "saldo_disponible_pen": 1e2}\n',
        '{"monto_pagado_pen": 30, "Tipo_Falla": "case", "intensidad_señal": true}',
        '{"tipo_falla": "cut", "monto_pagado_pen": 5',
        '{"tipo_falla": "tail", "monto_pagado_pen": 5} junk',
        '{"tipo_falla": "twice"},{"tipo_falla": "twice"}',
        "{'tipo_falla': 'single'}",
        '[{"tipo_falla": "list"}]',
        '"{}"',
        "null",
        "",
        None,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *choices):
        return self.random.choice(choices)

    def later(self, ts: datetime) -> datetime:
        return ts + timedelta(
            seconds=self.one_of(*self.STEPS) + self.one_of(0, 0, 0, 0, 1, -1)
        )

    def moment(self) -> datetime:
        return self.later(self.later(self.one_of(*self.ANCHORS)))

    def written(self, ts: datetime) -> str | None:
        unpadded = "{}-{}-{} {}:{}:{}".format(*ts.timetuple())
        edge_cases = [
            f" \t{ts}.250 hrs",
            unpadded,
            self.one_of(ts.isoformat(), *self.UNREADABLE),
        ]
        return self.one_of(*[str(ts)] * 9, *edge_cases)

    def customer_id(self) -> str | None:
        random_id = f"C{self.random.randrange(45)}"
        return self.one_of(
            *["C0"] * 4,
            "C1",
            "C2",
            random_id,
            random_id,
            self.one_of(None, "", "c1", "C2 "),
        )

    def region(self) -> str | None:
        return self.one_of(*["Valmerí"] * 4, " Valmerí ", "VALMERÍ", "Ñaurel", "", None)

    def plan(self) -> str | None:
        return self.one_of("prepago", "prepago", " PREPAGO", "hogar", "", None)

    def customer(self) -> dict:
        index = self.random.randrange(40)
        return {
            "id_cliente": self.one_of(*[f"C{index}"] * 12, None, ""),
            "nombre": self.one_of(*EDGE_CASE_STRINGS, "Alosa Verequez", None),
            "dni": self.one_of(
                f"0{index % 25}", f" 0{index % 7} ", "00000000", "", None
            ),
            "telefono": self.one_of(f"0{self.random.randrange(30)}", "900000000", None),
            "email": self.one_of(
                f"Ñ{index % 9}@a.example", " SINCORREO@correo.example", None
            ),
            "region": self.region(),
            "departamento": self.one_of("Centro", "Centro ", "Sur", None),
            "tipo_plan": self.plan(),
            "fecha_alta": self.one_of(
                "2025-07-03", "2025-07-04", "2025-10-01", "2025-2-3", "", None
            ),
        }

    def complaint(self, ids: int) -> dict:
        opened_at = self.moment()
        return {
            "id_reclamo": self.one_of(
                *[f"R{self.random.randrange(ids)}"] * 60, None, ""
            ),
            "id_cliente": self.customer_id(),
            "fecha_apertura": self.written(opened_at),
            "fecha_cierre": self.one_of(
                *[self.written(self.later(opened_at))] * 7, None
            ),
            "tipo_reclamo": self.one_of(
                "cobro", " SEÑAL ", "señal", "senal", "simm", "", None
            ),
            "canal_ingreso": self.one_of(
                *["call_center"] * 4, "app_movil", " a/b=c", " ", "\t", None
            ),
            "region": self.region(),
            "departamento": self.one_of(*EDGE_CASE_STRINGS[:-1], None),
            "estado": self.one_of("cerrado", "otro", "", None),
            "num_reescalamientos": self.one_of(0, 0, 0, 1, 2, 3, 9, -1, None),
            "duracion_horas": self.one_of(
                24.0, 0.0, -0.0, -1.0, 8760.0, 8760.01, NAN, None
            ),
            "resuelto_primer_contacto": self.one_of(True, False, None),
            "reabierto_7dias": self.one_of(True, False, False, None),
            "csat_score": self.one_of(1.0, 2.5, 3.1, 5.0, 0.9, 10.0, NAN, None),
        }

    def app_log(self, index: int) -> dict:
        events = [
            "reporte_falla",
            " Reporte_Falla",
            "chat_soporte",
            "pago_factura",
            "LOGIN ",
        ]
        return {
            "id_log": f"L{index}",
            "id_cliente": self.customer_id(),
            "timestamp": self.written(self.moment()),
            "evento": self.one_of(*events, *events, "", None),
            "detalle_json": self.one_of(*self.PAYLOADS),
            "canal": self.one_of("app_movil", "", None),
            "version_app": self.one_of(
                "5.9.1", "5.10.0", "5.010.0", "5.9", "6.0.0-beta", "5.9.2\n", None
            ),
            "sistema_operativo": self.one_of("Android", " android", "iOS", None),
        }

    def call(self, index: int) -> dict:
        return {
            "id_atencion": f"A{index}",
            "id_cliente": self.customer_id(),
            "fecha_llamada": self.written(self.moment()),
            "tiempo_espera_seg": self.one_of(
                0, 0, 1, 60, 61, 900, 1800, HOUR, -1, None
            ),
            "tiempo_atencion_seg": self.one_of(
                1, 17, 60, 900, 1800, HOUR, 2 * DAY, 0, None
            ),
            "agente": self.one_of(f"G{self.random.randrange(40)}", "G0", "", None),
            "resultado": self.one_of(
                "resuelto", " ABANDONADO", "callback", "escalado", "", None
            ),
        }

    def complaint_change(self, index: int) -> dict:
        return self.complaint(ids=1) | {
            "id_cambio": index * 3,
            "fecha_cambio": self.later(self.ANCHORS[0]),
            "borrado": self.one_of(False, False, False, True),
            "id_reclamo": f"R{self.random.randrange(560, 640)}",
        }

    def customer_change(self, index: int) -> dict:
        return {
            "id_cambio": index * 3,
            "fecha_cambio": self.moment()
            + timedelta(microseconds=self.one_of(0, 0, 0, 5)),
            "id_cliente": self.customer_id() or "C3",
            "tipo_plan": self.plan(),
            "region": self.one_of("Valmerí", "Valmerí ", None),
        }

    def sent_again(self, rows: list[dict]) -> list[dict]:
        """Simulate redelivery: duplicate some rows, add many copies of the first, and shuffle."""
        rows = rows + self.random.sample(rows, len(rows) // 5) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def csv_files(self, source: str, rows: list[dict]) -> list[dict]:
        columns = schemas.SOURCES[source].names
        header = ",".join(columns)
        full_row = ",".join(["x"] * len(columns))
        texts = [
            to_csv_text(columns, rows[0::3]),
            to_csv_text(
                columns, rows[1::3], quoting=csv.QUOTE_ALL, lineterminator="\n"
            ).rstrip("\n"),
            "\n" + to_csv_text(columns, rows[2::3], lineterminator="\r\n\n"),
            f'{header}\nshort,record\n{full_row},\n \n""\nin"side{full_row}\n{"," * (len(columns) - 1)}\n',
            to_csv_text(columns[::-1], rows[:3]),
            header,
            "",
        ]
        return [
            make_crm_file(source, text, str(index)) for index, text in enumerate(texts)
        ]

    def json_files(self, rows: list[dict]) -> list[dict]:
        payloads = [
            {"señal": -1, "más": {"a": [1.5, None], "b": {}}},
            {},
            [1],
            '{"a": 1}',
            3,
            None,
        ]
        nested = [row | {"detalle_json": self.one_of(*payloads)} for row in rows]
        texts = [
            json.dumps(nested[0::2]),
            json.dumps(nested[1::2], ensure_ascii=False, indent=2),
            '[{"id_log": "N1", "version_app": 4.5, "canal": true, "id_cliente": 12, "other": [1]}]',
            '[{"id_log": "N2", "detalle_json": {"a": 1, "a": 2}}]',
            " [\n]\n",
            json.dumps(nested[:4])[:-20],
            json.dumps(nested[:2]) + " junk",
            json.dumps(nested[:2]) * 2,
            json.dumps(nested[0]),
            json.dumps([nested[0], None]),
            json.dumps([nested[0], 5]),
            json.dumps([[nested[0]]]),
            "[{'id_log': 'N3'}]",
            "null",
            "",
        ]
        return [
            make_crm_file("logs_app", text, str(index))
            for index, text in enumerate(texts)
        ]


REGULATOR_REPORTS = [
    'periodo,operador,presentados,fundados\n2025-01,"Señalvia, S.A.",10,4\n2025-01,B,10\n'.encode(),
    'operador,periodo,presentados,días\r\n"Señalvia, S.A.",2025-01,007,1.5\r\n'.encode(
        "latin-1"
    ),
    "periodo,operador,presentados,días\n2025-02,B,0,2\n\n2025-02,C,-3,-0.5\n".encode(
        "utf-8-sig"
    ),
    b'periodo,operador,presentados,nota\n2025-01,B,7,"two\nlines"\n2025-01,NA,1,\n,B,x,Jun\xedn',
    b"periodo,Periodo,,ruta,a.b `c`\n1,2,3,4,5\n",
    b"periodo,operador\n",
    b"periodo,periodo\n1,2\n",
    b'periodo,operador\n2025-01,"B\n',
    b"periodo,operador\n2025-01,B,9\n",
    b"\xef\xbb\xbf\n\n",
    b"",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all landing tables: small, with many nulls, duplicates, ties and a hot customer key."""
    gen = EdgeCaseGenerator(seed)
    customers = gen.sent_again([gen.customer() for _ in range(70)] + [customer("C0")])
    complaints = gen.sent_again([gen.complaint(ids=600) for _ in range(900)])
    app_logs = gen.sent_again([gen.app_log(index) for index in range(900)])
    calls = gen.sent_again([gen.call(index) for index in range(500)])
    return {
        "clientes_raw": customers,
        "reclamos_raw": complaints,
        "logs_app_raw": app_logs,
        "call_center_raw": calls,
        "reclamos_cambios": gen.sent_again(
            [gen.complaint_change(n) for n in range(200)]
        ),
        "clientes_cambios": gen.sent_again(
            [gen.customer_change(n) for n in range(300)]
        ),
        "archivos_crm": [
            *gen.csv_files("clientes", customers),
            *gen.csv_files("reclamos", complaints),
            *gen.csv_files("call_center", calls),
            *gen.json_files(app_logs),
            make_crm_file("otra_fuente", "a,b\n1,2\n"),
        ],
        "archivos_regulador": [
            {"ruta": f"informe_{index}.csv", "contenido": content}
            for index, content in enumerate(REGULATOR_REPORTS)
        ],
    }
