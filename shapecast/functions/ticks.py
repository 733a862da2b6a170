"""Column expressions that read JSON tick payloads.

A tick payload is a JSON object such as ``{"StockID":"FX:ABC.SP","price":"312.76"}``
whose two fields are strings. Everything here is a plain Spark column expression,
so parsing runs inside whole-stage code generation; ``with_tick_fields`` parses each payload once.

Strict JSON: Spark's ``try_parse_json`` stops after the first value and so accepts
``{}x``. The text is therefore parsed as the first element of an array whose second
element is a hash of the text: whatever closes the array early or adds an element
leaves the hash out of its place. Repeated field names already give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order in which they are tested.
NO_INPUT = "No input data"
NO_PRICE = "No price data"
NO_STOCK_ID = "No Stock ID"
BAD_PRICE = "Bad price"

# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. White space may surround it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_INF = float("inf")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that later expressions use several times.

    Spark would otherwise copy their expressions into each place that uses them. The one-element array prevents that.
    """
    return df.select(F.inline(F.array(F.struct("*", *[c.alias(name) for name, c in columns.items()]))))


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _only_object(text: Column, wrapped: Column) -> Column:
    two = (F.try_variant_get(wrapped, "$[1]", "long") == F.xxhash64(text)) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(two & text.rlike(r"^[ \t\r\n]*\{"), F.variant_get(wrapped, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """The payload as a VARIANT when it is one standard JSON object, else null.

    White space around the object is allowed; a repeated field name, single
    quotes, trailing text or a non-object top level give null.
    """
    return _only_object(text, _wrapped(text))


def field(obj: Column, name: str) -> Column:
    """A top-level field of a VARIANT object as VARIANT, null when absent."""
    return F.variant_get(obj, f"$.{name}", "variant")


def string_field(obj: Column, name: str) -> Column:
    """A top-level field when it is a JSON string, exact and untrimmed, else null."""
    value = field(obj, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def usable_number(text: Column) -> Column:
    """The finite double value of decimal text trimmed of white space, else null."""
    value = text.try_cast("double")  # ignores white space around the number
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < _INF), value)


def with_tick_fields(df: DataFrame, text: str) -> DataFrame:
    """Adds the parsed parts of the tick payload in column ``text``.

    New columns: ``stock_id`` (the ``StockID`` when a JSON string, exact and
    untrimmed, else null), ``price`` (the usable double value, null unless the
    payload has a non-empty string id), ``is_object`` (the payload is one JSON
    object), ``number`` (the usable price whatever the id), ``has_price`` (the
    payload is an object with a non-empty ``price`` field) and ``reason`` (the
    first reject reason, null for a usable tick). The payload is parsed once.
    """
    wrapped = computed_once(df, _wrapped=_wrapped(F.col(text)))
    parsed = computed_once(wrapped, _obj=_only_object(F.col(text), F.col("_wrapped"))).drop("_wrapped")
    obj = F.col("_obj")
    staged = computed_once(parsed, stock_id=string_field(obj, "StockID"), _raw_price=field(obj, "price"), _price_text=string_field(obj, "price"))
    staged = computed_once(staged, number=usable_number(F.col("_price_text")))
    number = F.col("number")
    stock_id, price_text, txt = F.col("stock_id"), F.col("_price_text"), F.col(text)
    has_id = stock_id.isNotNull() & (stock_id != "")
    reason = (
        F.when(txt.isNull() | (txt == ""), F.lit(NO_INPUT))
        .when(obj.isNull() | F.col("_raw_price").isNull() | (price_text == ""), F.lit(NO_PRICE))
        .when(~has_id, F.lit(NO_STOCK_ID))
        .when(number.isNull(), F.lit(BAD_PRICE))
    )
    out = staged.select(
        "*",
        obj.isNotNull().alias("is_object"),
        (price_text == "").alias("_empty_price"),
        F.when(has_id, number).alias("price"),
        reason.alias("reason"),
    )
    out = out.withColumn("has_price", F.col("is_object") & F.col("_raw_price").isNotNull() & ~F.coalesce(F.col("_empty_price"), F.lit(False)))
    return out.drop("_obj", "_raw_price", "_price_text", "_empty_price")


def strip_line_marks(line: Column) -> Column:
    """Removes one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.regexp_replace(no_cr, "\\A\ufeff", "")


def utf16_length(text: Column) -> Column:
    """Length of text in UTF-16 code units, as UTF-16 string types count it."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")
