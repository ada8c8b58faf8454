"""Text formatting as Column expressions: numbers, greetings, replies and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JAVA_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _at_least_two_digits(s: Column) -> Column:
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def float_text(x: Column) -> Column:
    """A double as the shortest decimal that round-trips, in the style of Python's ``repr``.

    Spark's cast to string switches to exponent notation outside [1e-3, 1e7) (``1.0E7``);
    Python does so outside [1e-4, 1e16) and writes ``1e+16``. The digits are the same, so the
    cast's mantissa and exponent are re-laid out here, inside the JVM.
    """
    java = x.cast("string")
    sign = F.regexp_extract(java, _JAVA_SCI, 1)
    lead = F.regexp_extract(java, _JAVA_SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(java, _JAVA_SCI, 3), "0+$", "")
    exp = F.regexp_extract(java, _JAVA_SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    int_part = F.rpad(digits, exp + 1, "0")
    frac_part = F.substr(digits, exp + 2)
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    positional_big = F.concat(sign, int_part, F.lit("."), frac_part)
    positional_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(
        sign, lead, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), _at_least_two_digits(F.abs(exp).cast("string")),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(~java.contains("E"), java)
        .when((exp >= 0) & (exp < 16), positional_big)
        .when((exp < 0) & (exp >= -4), positional_small)
        .otherwise(scientific)
    )


def list_text(values: Column) -> Column:
    """An array of doubles as ``[1.0, -2.5]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, float_text), ", ", "None"), F.lit("]"))


def text_or_empty(c: Column) -> Column:
    """An unset text field reads as the empty string, as in proto3."""
    return F.coalesce(c, F.lit(""))


def greeting_rest(name: Column, institution: Column) -> Column:
    """REST: ``Hello World!`` without a name; the ``from`` clause only for a non-empty institution."""
    no_name = name.isNull() | (name == "")
    no_inst = institution.isNull() | (institution == "")
    return (
        F.when(no_name, F.lit("Hello World!"))
        .when(no_inst, F.concat(F.lit("Hello "), name, F.lit("!")))
        .otherwise(F.concat(F.lit("Hello "), name, F.lit(" from "), institution, F.lit("!")))
    )


def greeting_grpc(name: Column, institution: Column) -> Column:
    """gRPC: ``Hello NAME from INST!`` with unset fields as empty strings."""
    return F.concat(F.lit("Hello "), text_or_empty(name), F.lit(" from "), text_or_empty(institution), F.lit("!"))


def greeting_rmi(name: Column, institution: Column) -> Column:
    """Java RMI: ``Hello NAME from INST!`` with a null written as ``null``, as Java string concatenation does."""
    def java(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(F.lit("Hello "), java(name), F.lit(" from "), java(institution), F.lit("!"))


def greeting(transport: Column, name: Column, institution: Column) -> Column:
    """The greeting the call's own transport returns."""
    return (
        F.when(transport == "rest", greeting_rest(name, institution))
        .when(transport == "grpc", greeting_grpc(name, institution))
        .when(transport == "rmi", greeting_rmi(name, institution))
    )


def stats_reply(name: Column, institution: Column, values: Column, lo: Column, hi: Column, mean: Column) -> Column:
    """``Hi NAME from INST! For LIST: min=MIN; max=MAX, avg=AVG``."""
    return F.concat(
        F.lit("Hi "), text_or_empty(name), F.lit(" from "), text_or_empty(institution),
        F.lit("! For "), list_text(values),
        F.lit(": min="), float_text(lo), F.lit("; max="), float_text(hi), F.lit(", avg="), float_text(mean),
    )


def log_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff``, with the dot and fraction left out when the fraction is zero."""
    # The plain text form drops trailing zeros of the fraction, and all of it when it is zero.
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def heartbeat_line(ts: Column) -> Column:
    """The publisher's log line for one tick: ``Hello at time = <timestamp>``."""
    return F.concat(F.lit("Hello at time = "), log_timestamp_text(ts))
