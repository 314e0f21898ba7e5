"""Avro binary encoding as column expressions, because PySpark does not bundle the package that ``to_avro`` requires."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    floor,
    format_number,
    greatest,
    isnan,
    least,
    length,
    lit,
    log2,
    lpad,
    map_entries,
    nanvl,
    nullifzero,
    pmod,
    regexp_replace,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    translate,
    unhex,
    unix_date,
    unix_micros,
    when,
)

from lastknown.functions.avro_schema import AvroType
from lastknown.functions.clock import EPOCH, elapsed, moment

# Exponent and fraction bit widths of the IEEE 754 formats.
FLOAT_LAYOUTS = {"float": (8, 23), "double": (11, 52)}

# This charset maps characters to bytes one-to-one, so string functions can operate on binary data.
_BINARY_CHARSET = "ISO-8859-1"


def encode_avro(value: Column, schema: AvroType) -> Column:
    """Return the shortest Avro encoding of a value of the schema's Spark type, or null if it violates the schema."""
    match schema.kind:
        case "null":
            return when(value.isNull(), lit(b""))
        case "boolean":
            return when(value, lit(b"\x01")).when(~value, lit(b"\x00"))
        case "int" | "long":
            return _encode_zigzag_varint(
                _as_integer(value, schema), 32 if schema.kind == "int" else 64
            )
        case "float" | "double":
            return _encode_float(value.cast("double"), *FLOAT_LAYOUTS[schema.kind])
        case "enum":
            return _encode_zigzag_varint(
                nullifzero(array_position(lit(schema.spec["symbols"]), value)) - 1
            )
        case "record":
            fields = [
                encode_avro(value[name], field_type)
                for name, field_type in zip(schema.names, schema.parts)
            ]
            return concat(when(value.isNotNull(), lit(b"")), *fields)
        case "union":
            return _encode_union(value, schema)
        case "array" | "map":
            return _encode_collection(
                value if schema.kind == "array" else map_entries(value), schema.item
            )
    raw_bytes = (
        _encode_decimal(value, schema) if schema.is_decimal else value.cast("binary")
    )
    if schema.kind == "fixed":
        return when(length(raw_bytes) == schema.spec["size"], raw_bytes)
    return concat(_encode_zigzag_varint(length(raw_bytes)), raw_bytes)


def _encode_union(value: Column, schema: AvroType) -> Column:
    def encode_branch(branch: AvroType) -> Column:
        is_struct_member = (
            len(schema.choices) > 1 and branch in schema.choices and not schema.widest
        )
        member = (
            value[f"member{schema.choices.index(branch)}"]
            if is_struct_member
            else value
        )
        tag = _encode_zigzag_varint(
            lit(schema.parts.index(branch)), bits=len(schema.parts).bit_length() + 1
        )
        return concat(tag, encode_avro(member, branch))

    branches = [
        branch
        for branch in schema.parts
        if schema.widest in (None, branch) or branch.kind == "null"
    ]
    return coalesce(
        *map(encode_branch, sorted(branches, key=lambda branch: branch.kind == "null"))
    )


def _encode_collection(items: Column, item_type: AvroType) -> Column:
    """Encode all items as one count-prefixed block, followed by an empty terminating block.

    An invalid item becomes ``??`` in the hex string, so ``unhex`` returns null for the whole collection.
    """
    block = unhex(
        array_join(
            transform(items, lambda item: F.hex(encode_avro(item, item_type))), "", "??"
        )
    )
    count = when(F.size(items) > 0, _encode_zigzag_varint(F.size(items))).otherwise(
        lit(b"")
    )
    return concat(count, block, lit(b"\x00"))


def _encode_zigzag_varint(number: Column, bits: int = 32) -> Column:
    """Encode a zigzag varint: sign in the lowest bit, seven data bits per byte, high bit as the continuation flag."""
    number = number.cast("bigint")
    zigzag = shiftleft(number, 1).bitwiseXOR(shiftright(number, 63))
    shifted = [shiftrightunsigned(zigzag, shift) for shift in range(0, bits, 7)]
    first, *rest = (
        char(when(n.between(0, 127), n).otherwise(n.bitwiseAND(127) + 128))
        for n in shifted
    )
    continuation_bytes = [
        when(remaining_bits != 0, byte)
        for remaining_bits, byte in zip(shifted[1:], rest)
    ]
    return encode(concat(first, concat_ws("", *continuation_bytes)), _BINARY_CHARSET)


def _as_integer(value: Column, schema: AvroType) -> Column:
    match schema.spark_type().simpleString():
        case "date":
            return unix_date(value)
        case "timestamp":
            micros = unix_micros(value)
        case "timestamp_ntz":
            micros = elapsed(moment(EPOCH), value, timedelta(microseconds=1))
        case _:
            return value
    return (
        floor(micros.cast("decimal(19,0)") / 1000)
        if schema.logical.endswith("millis")
        else micros
    )


def _encode_float(value: Column, exponent_bits: int, fraction_bits: int) -> Column:
    """Encode as little-endian IEEE 754 with a canonical NaN. All scaling is by powers of two, so it is exact."""
    bias = 2 ** (exponent_bits - 1) - 1
    implicit_bit = 2**fraction_bits
    magnitude = nanvl(F.abs(value), lit(float("inf")))
    nearest_exponent = least(
        greatest(floor(log2(magnitude) + 0.5), lit(2 - bias)), lit(bias)
    )
    ratio = magnitude / F.pow(2.0, nearest_exponent)
    # Floats are twice as dense below a power of two as above it, and infinity's bit pattern directly follows
    # that of the largest finite value.
    significand = (least(ratio, 2 * ratio - 1, lit(2.0)) * implicit_bit).cast("bigint")
    is_negative = (value < 0) | (F.pow(value, -1.0) < 0)
    sign_bit = shiftleft(is_negative.cast("bigint"), exponent_bits + fraction_bits)
    quiet_nan_bit = when(isnan(value), implicit_bit // 2).otherwise(0)
    bits = (
        sign_bit
        + (nearest_exponent + bias - 1) * implicit_bit
        + significand
        + quiet_nan_bit
    )
    hex_digits = lpad(F.hex(bits), (1 + exponent_bits + fraction_bits) // 4, "0")
    return encode(reverse(decode(unhex(hex_digits), _BINARY_CHARSET)), _BINARY_CHARSET)


def _encode_decimal(value: Column, schema: AvroType) -> Column:
    """Encode the unscaled value as a big-endian integer of the schema's fixed size, or else of minimal length."""
    size = schema.spec.get("size")
    scale = schema.spec.get("scale", 0)
    unscaled = translate(format_number(value, scale), ".,", "").cast("decimal(38,0)")
    word_modulus = lit(str(2**64)).cast("decimal(38,0)")
    low = pmod(unscaled, word_modulus)
    high = call_function("div", unscaled, word_modulus) - (
        (unscaled < 0) & (low > 0)
    ).cast("int")
    hex_digits = concat(
        lpad(F.hex(high), 16, "0"), lpad(conv(low.cast("string"), 10, 16), 16, "0")
    )
    minimal_hex = regexp_replace(hex_digits, "^(00)+(?=[0-7])|^(FF)+(?=[89A-F])", "")
    return unhex(
        lpad(minimal_hex, 2 * size, when(unscaled < 0, "F").otherwise("0"))
        if size
        else minimal_hex
    )
