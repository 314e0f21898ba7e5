"""A small synthetic test dataset with a high density of edge cases.

One hot sensor accounts for a third of each log. Offsets tie across partitions and reach both ends of their range.
Timestamps lie on a coarse grid to produce ties and gaps exactly at a threshold. Some payloads are corrupted on purpose.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import plain_avro

HOT_SENSOR_ID = "uav-patrol-01"
NULL_ONLY_SENSOR_ID = "sends-only-nulls"
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "o'hare",
    "100%",
    "café",
    "café",
    "～",
    "\U0001f681",
    "x" * 400,
]
SENSOR_IDS = [
    NULL_ONLY_SENSOR_ID,
    *EDGE_CASE_IDS,
    *(f"unit-{number}" for number in range(40)),
]
FIRST_OFFSETS = [0, 0, -(2**63), 2**63 - 10**7, 2**32 - 50]
NUMBERS = [None, None, None, math.nan, math.inf, 0.0, -0.0, 1.5, 1.5, 20.25, -99.9]
LATITUDES = [
    None,
    None,
    None,
    math.nan,
    91.0,
    0.0,
    -0.0005,
    21.5,
    21.5003,
    21.5011,
    21.53,
]
LONGITUDES = [
    None,
    None,
    None,
    math.nan,
    -181.0,
    0.0,
    179.9997,
    -179.9996,
    179.98,
    179.9989,
]


def write_tables(output_dir: Path, sample_dir: Path) -> str:
    """Write the tables using the sample data's schemas and schema registry, and return the output directory."""
    rng = random.Random(7)
    registry = pq.read_table(sample_dir / "schema_versions.parquet").to_pylist()
    position_choices = {"latitude": LATITUDES, "longitude": LONGITUDES}
    drone_choices = {**position_choices, "altitude": NUMBERS}
    weather_choices = {
        **position_choices,
        "temperature": NUMBERS,
        "humidity": [None, 0, 55, 100],
        "wind_speed": NUMBERS,
        "raining": [None, True, False],
        "health": [None, None, "ok", "ok", "ok", "OK", "ok ", "", "gestört"],
    }
    cargo_choices = {
        "gps": [None, {}, {"latitude": 1.0, "longitude": math.nan, "satellites": 7}],
        "probe_temps": [
            None,
            [],
            [None],
            [3.5, None, math.nan],
            [float(n) for n in range(400)],
        ],
        "settings": [
            None,
            [],
            [("b", None), ("B", ""), ("\U0001f681", "1"), ("～", "2")],
        ],
        "load_kg": [None, Decimal("0.00"), Decimal("-9999999.99"), Decimal("1.28")],
        "serviced_on": [None, date(1969, 12, 31), date(2025, 2, 28)],
        "battery_pct": [None, 0, 40, 100],
        "alarm": [None, True, False],
        "diagnostic": [None, b"", bytes(range(256)) * 8],
        "remark": [None, "", 'a "quoted"\nline 温度 ' * 200],
    }
    sensor_types = [
        None,
        "../x",
        "weather_readings",
        "cargo_telemetry",
        *["drone_locations"] * 4,
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "sensor_type": rng.choice(sensor_types),
            "sensorid": _random_sensor_id(rng, "new"),
        }
        for request_id in range(300)
    ]
    tables = {
        "drone_locations": _with_duplicates(
            rng,
            [
                _random_reading(rng, drone_choices) | metadata
                for metadata in _places(rng, 600)
            ],
        ),
        "weather_readings": _with_duplicates(
            rng,
            [
                _random_reading(rng, weather_choices) | metadata
                for metadata in _places(rng, 600)
            ],
        ),
        "cargo_telemetry": _with_duplicates(
            rng,
            [
                _random_reading(rng, cargo_choices) | metadata
                for metadata in _places(rng, 200)
            ],
        ),
        "topic_messages": _with_duplicates(
            rng, list(_generate_messages(rng, registry))
        ),
        "drone_inserts": [
            _random_reading(rng, drone_choices) | {"insert_id": n}
            for n in rng.sample(range(-500, 500), 200)
        ],
        "lookup_requests": _with_duplicates(rng, requests),
        "schema_versions": registry,
        "type_commands": _generate_commands(),
        "erasure_requests": [
            request | {"erasure_id": request["request_id"]}
            for request in requests[:30] * 2
        ],
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(sample_dir / f"{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = rng.choice(
        [timedelta(0)] * 4 + [timedelta(microseconds=1), timedelta(hours=2, minutes=30)]
    )
    return datetime(2025, 2, 27) + timedelta(hours=12 * rng.randrange(70)) + jitter


def _random_sensor_id(rng: random.Random, *extra_ids: str) -> str | None:
    return (
        HOT_SENSOR_ID if rng.random() < 1 / 3 else rng.choice([*SENSOR_IDS, *extra_ids])
    )


def _random_reading(rng: random.Random, choices: dict[str, list]) -> dict:
    sensor_id = _random_sensor_id(rng)
    return {
        "sensorid": sensor_id,
        **{
            name: rng.choice(values)
            for name, values in choices.items()
            if sensor_id != NULL_ONLY_SENSOR_ID
        },
    }


def _places(rng: random.Random, count: int) -> list[dict]:
    next_offsets = list(FIRST_OFFSETS)
    metadata_rows = []
    for _ in range(count):
        partition, appended_at = rng.randrange(len(next_offsets)), _random_timestamp(
            rng
        )
        near_epoch = datetime(1970, 1, 1) + timedelta(minutes=rng.randint(-15, 15))
        sent_at = rng.choice(
            [
                None,
                near_epoch,
                *(
                    appended_at - timedelta(minutes=m)
                    for m in (-60, 0, 10, 20, 31, 9000)
                ),
            ]
        )
        log_position = {
            "log_partition": partition,
            "log_offset": next_offsets[partition],
        }
        metadata_rows.append(
            log_position | {"appended_at": appended_at, "sent_at": sent_at}
        )
        next_offsets[partition] += rng.choice([1, 1, 1, 1, 2, 64, 5000])
    return metadata_rows


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_messages(rng: random.Random, registry: list[dict]):
    choices_by_type = {
        "int": [None, 0, -1, 2**31 - 1],
        "long": [None, 64, -(2**63), 2**40],
        "double": NUMBERS,
        "string": [None, "", "nuit été"],
        "boolean": [None, True, False],
    }
    for topic in ("power_meters", "door_contacts"):
        versions = [entry for entry in registry if entry["subject"] == f"{topic}-value"]
        for metadata in _places(rng, 300):
            version = rng.choice(versions)
            schema = json.loads(version["avro_schema"])
            field_types = {
                field["name"]: field["type"][1] for field in schema["fields"]
            }
            record = {
                name: (
                    _random_sensor_id(rng)
                    if name.lower() == "sensorid"
                    else rng.choice(choices_by_type[field_type])
                )
                for name, field_type in field_types.items()
            }
            payload = plain_avro.encode_message(version["schema_id"], record, schema)
            pos = rng.randrange(len(payload))
            random_schema_payload = (
                b"\x00"
                + rng.choice(registry)["schema_id"].to_bytes(4, "big")
                + payload[5:]
            )
            corrupt_payloads = [
                None,
                b"{}",
                payload[:pos],
                payload + b"\x00",
                payload[:pos] + b"\xff" + payload[pos + 1 :],
                random_schema_payload,
            ]
            yield metadata | {
                "topic": topic,
                "payload": (
                    rng.choice(corrupt_payloads) if rng.random() < 0.3 else payload
                ),
            }


def _generate_commands() -> list[dict]:
    commands = [
        ("remove", "drones", None),
        ("add", "drones", "drone_locations"),
        ("add", "Drones", "soil_probes"),
        ("add", "drones", "no_such_topic"),
        ("ADD", "shouted", "drone_locations"),
        ("add", "line\n", "drone_locations"),
        ("add", "valves", "valve_states"),
        ("add", "valves", "no_such_topic"),
        ("remove", "drones", None),
        ("add", "drones", "cargo_telemetry"),
        ("add", "_" + "long" * 100, "leak_alarms"),
        ("remove", None, None),
    ]
    return [
        {
            "command_id": command_id,
            "issued_at": datetime(2025, 3, 1),
            "verb": verb,
            "sensor_type": sensor_type,
            "topic": topic,
        }
        for command_id, (verb, sensor_type, topic) in enumerate(commands)
    ][::-1]
