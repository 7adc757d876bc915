"""JSON payload parsing.

Payloads are parsed once per row with ``from_json`` against a superset struct.
Missing keys, JSON nulls, NULL text and text that is not JSON all give NULL
fields; a repeated key keeps its last value. ``with_payload`` adds the parsed
payload as a column, so however many fields a query reads, it parses once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enclosed(text: Column, value: DataType) -> Column:
    """Parse ``{"v":<text>,"end":1}``: the end is only reached if all of the text is one JSON value."""
    whole = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    return F.from_json(whole, StructType().add("v", value).add("end", IntegerType()), _STRICT)


def parse_payload(text: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct of ``schema``; text that is not wholly valid JSON gives NULL."""
    parsed = _enclosed(text, schema)
    return F.when(parsed["end"] == 1, parsed["v"])


def with_payload(rows: DataFrame, schema: StructType, fields: list[str] | None = None, text: str = "parameters") -> DataFrame:
    """``rows`` with the struct ``payload`` parsed from ``text``, holding ``fields`` of ``schema`` or all of them.

    The parsed value is a column of its own before its fields are read, which
    keeps Spark from parsing again for every field. A filter on a parsed field is
    pushed below that column and parses once more; flag such rows instead.
    """
    wanted = StructType([schema[name] for name in fields]) if fields else schema
    parsed = rows.withColumn("_json", _enclosed(F.col(text), wanted))
    return parsed.withColumn("payload", F.when(F.col("_json.end") == 1, F.col("_json.v"))).drop("_json")


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON value; repeated keys are allowed. NULL for NULL."""
    parsed = _enclosed(text, StringType())
    whole = (parsed["end"] == 1) & (parsed["v"].isNotNull() | (F.trim(text) == "null"))
    return F.when(text.isNotNull(), F.coalesce(whole, F.lit(False)))


def payload_field(text: Column, schema: StructType, name: str) -> Column:
    """One top-level field of a JSON payload."""
    return parse_payload(text, schema).getField(name)
