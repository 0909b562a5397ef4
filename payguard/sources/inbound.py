"""Raw scoring requests: JSON validation, the strict batch-API record rules, and normalisation.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so validation,
type checks and field access are native expressions with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display names of the record fields and their snake_case alternatives, in feed order.
RECORD_FIELDS = [
    ("ts_text", "Timestamp", "timestamp"),
    ("from_bank", "From Bank", "from_bank"),
    ("from_account", "From Account", "from_account"),
    ("to_bank", "To Bank", "to_bank"),
    ("to_account", "To Account", "to_account"),
    ("amount_received", "Amount Received", "amount_received"),
    ("receiving_currency", "Receiving Currency", "receiving_currency"),
    ("amount_paid", "Amount Paid", "amount_paid"),
    ("payment_currency", "Payment Currency", "payment_currency"),
    ("payment_format", "Payment Format", "payment_format"),
    ("is_laundering", "Is Laundering", "is_laundering"),
]
AMOUNT_FIELDS = {"amount_received", "amount_paid"}

# The strict batch-API record: fields that must hold JSON strings, and fields that must be numbers.
STRICT_TEXT_FIELDS = [("Timestamp",), ("From Bank", "From_Bank"), ("To Bank", "To_Bank"), ("from_account",),
                      ("to_account",), ("Receiving Currency",), ("Payment Currency",), ("Payment Format",)]
STRICT_NUMBER_FIELDS = ["Amount Received", "Amount Paid"]


# A JSON string counts as a number if it is written like one.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parsed_json(records: DataFrame, body: str) -> Column:
    """The body as a variant, null if it is no JSON. An object that repeats a key reads as
    its last value, as common JSON readers do; Spark has a session setting for that."""
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.col(body))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant (null when absent)."""
    return F.try_variant_get(v, _path(key), "variant")


def json_type(v: Column) -> Column:
    """Top-level JSON type name of a variant: OBJECT, ARRAY, STRING, BIGINT, DOUBLE, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def validate_records(records: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``valid`` (body is a JSON object) and ``reason`` ('not_json' / 'not_object')."""
    parsed = records.withColumn("_v", parsed_json(records, body))
    kind = json_type(F.col("_v"))
    return parsed.withColumns({
        "valid": F.col("_v").isNotNull() & (kind == "OBJECT"),
        "reason": F.when(F.col("_v").isNull(), "not_json").when(kind != "OBJECT", "not_object"),
    }).drop("_v")


def number_value(x: Column) -> Column:
    """A JSON number, or a JSON string that reads as a number, as a double; else null."""
    t, text = json_type(x), F.try_variant_get(x, "$", "string")
    return (F.when(_is_number_type(t), F.try_variant_get(x, "$", "double"))
            .when((t == "STRING") & text.rlike(NUMBER_TEXT), text.try_cast("double")))


def strict_check(records: DataFrame, body: str = "body") -> DataFrame:
    """``valid`` when the body is an object holding the ten required fields, non-null, with
    text fields as JSON strings and amounts as numbers or numeric strings."""
    v = parsed_json(records, body)
    cond = v.isNotNull() & (json_type(v) == "OBJECT")
    for keys in STRICT_TEXT_FIELDS:
        ok = F.lit(False)
        for k in keys:
            ok = ok | F.coalesce(json_type(field(v, k)) == "STRING", F.lit(False))
        cond = cond & ok
    for k in STRICT_NUMBER_FIELDS:
        cond = cond & F.coalesce(number_value(field(v, k)).isNotNull(), F.lit(False))
    return records.withColumn("valid", F.coalesce(cond, F.lit(False)))


def _text_value(x: Column) -> Column:
    t = json_type(x)
    return (F.when(t == "STRING", F.try_variant_get(x, "$", "string"))
            .when(x.isNotNull() & (t != "VOID"), F.to_json(x)))


def normalize_records(valid: DataFrame, body: str = "body", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Accepted requests as payment rows with the feed's columns (``ts_text`` kept raw).

    Each field takes the display-name key, else the snake_case key, else null. Amounts
    take a number or a numeric string, else 0.0; the label takes the number 0 or 1, else null.
    """
    v = parsed_json(valid, body)
    cols = []
    for name, display, snake in RECORD_FIELDS:
        x = F.coalesce(F.when(json_type(field(v, display)) != "VOID", field(v, display)),
                       F.when(json_type(field(v, snake)) != "VOID", field(v, snake)))
        if name in AMOUNT_FIELDS:
            c = F.coalesce(number_value(x), F.lit(0.0))
        elif name == "is_laundering":
            num = F.when(_is_number_type(json_type(x)), F.try_variant_get(x, "$", "double"))
            c = F.when(num.isin(0.0, 1.0), num.cast("int"))
        else:
            c = _text_value(x)
        cols.append(c.alias(name))
    return valid.select(*keep, *cols)
