"""Scalar reference implementation of the Avro binary encoding spec, used to verify the vectorized code."""

import io
import struct


def encode_varint(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def write(value, schema) -> bytes:
    if isinstance(schema, list):
        branch = next(
            i
            for i, branch_schema in enumerate(schema)
            if (branch_schema == "null") == (value is None)
        )
        return encode_varint(branch) + write(value, schema[branch])
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_varint(value)
        case "float" | "double" as avro_type:
            return struct.pack("<" + avro_type[0], value)
        case "string":
            return write(value.encode(), "bytes")
        case "bytes":
            return encode_varint(len(value)) + value
        case "record":
            return b"".join(
                write(value.get(field["name"]), field["type"])
                for field in schema["fields"]
            )
        case "array":
            items = [write(item, schema["items"]) for item in value]
        case _:
            items = [
                write(key, "string") + write(item, schema["values"])
                for key, item in value
            ]
    return (encode_varint(len(items)) if items else b"") + b"".join(items) + b"\x00"


def read(body: bytes, schema):
    """Decode exactly one Avro value, raising ``ValueError`` on malformed input or trailing bytes."""
    stream = io.BytesIO(body)
    value = _read_value(stream, schema)
    _check(not stream.read(1))
    return value


def encode_message(schema_id: int, value, schema) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + write(value, schema)


def _check(condition: bool) -> None:
    if not condition:
        raise ValueError("not a valid Avro value")


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    _check(0 <= size <= len(stream.getvalue()) - stream.tell())
    return stream.read(size)


def _read_varint(stream: io.BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_bytes(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    _check(byte < 0x80 and zigzag < 1 << bits)
    return (zigzag >> 1) ^ -(zigzag & 1)


def _read_value(stream: io.BytesIO, schema):
    if isinstance(schema, list):
        branch = _read_varint(stream)
        _check(0 <= branch < len(schema))
        return _read_value(stream, schema[branch])
    match avro_type := schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return None
        case "boolean":
            (byte,) = _read_bytes(stream, 1)
            _check(byte < 2)
            return bool(byte)
        case "int" | "long":
            return _read_varint(stream, 32 if avro_type == "int" else 64)
        case "float" | "double":
            return struct.unpack(
                "<" + avro_type[0],
                _read_bytes(stream, 4 if avro_type == "float" else 8),
            )[0]
        case "string":
            return _read_value(stream, "bytes").decode()
        case "bytes":
            return _read_bytes(stream, _read_varint(stream))
        case "record":
            return {
                field["name"]: _read_value(stream, field["type"])
                for field in schema["fields"]
            }
    items = []
    while count := _read_varint(stream):
        if count < 0:
            _read_varint(stream)
        for _ in range(abs(count)):
            key = _read_value(stream, "string") if avro_type == "map" else None
            items.append(
                _read_value(stream, schema["items"])
                if key is None
                else (key, _read_value(stream, schema["values"]))
            )
    return items
