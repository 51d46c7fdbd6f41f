"""Parsing feed pages into typed records.

A page body is text that should hold a JSON array of flat objects. Pages are
parsed twice, both times by built-in JVM expressions:

* as a VARIANT (``try_parse_json``), which gives each array element's JSON type
  and its numbers exactly;
* with ``from_json(..., 'array<string>')``, which yields every element as text
  and keeps numbers exactly as sent (``4.5``, ``0.0``, ``"5"``), so the casting
  rules below can tell an integer rating from a fractional one.

Field casts never raise: a present value that does not cast becomes NULL and is
flagged, so data-quality reports can say which rule a record broke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierbook.schemas import AMOUNT

# Order in which the records of a feed were sent; source breaks the rare tie
# between two sources' pages of the same day and offset.
RECORD_ORDER = ["update_ts", "page_offset", "position", "source"]

# A timestamp as sent: date, a space or 'T', time, up to six fractional digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# An integer written without fraction or exponent.
INTEGER_TEXT = r"^-?\d+$"
# A decimal number with at most two significant decimals (trailing zeros allowed).
AMOUNT_TEXT = r"^-?\d+(\.\d{0,2}0*)?$"

DELIVERY_FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address",
                   "delivery_ts", "rate", "sum", "tip_sum"]
DELIVERY_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in DELIVERY_FIELDS])
SNAPSHOT_TEXT_SCHEMA = T.StructType([T.StructField("_id", T.StringType()),
                                     T.StructField("name", T.StringType())])
# Fields a delivery record must carry, and the fields that are cast from text.
REQUIRED_DELIVERY_FIELDS = ["delivery_id", "order_id", "courier_id", "address", "order_ts",
                            "delivery_ts", "sum", "tip_sum"]
CAST_DELIVERY_FIELDS = ["rate", "sum", "tip_sum", "order_ts", "delivery_ts"]


def parse_timestamp(text: Column) -> Column:
    """Text to TIMESTAMP_NTZ; NULL when the text is not a timestamp."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))


def parse_rate(text: Column) -> Column:
    """Integer text to INT; fractional or non-numeric text gives NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.IntegerType()))


def parse_amount(text: Column) -> Column:
    """Number text with at most two decimals to DECIMAL(18,2); else NULL."""
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(AMOUNT))


# Strict JSON: without these the parser also takes single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "columnNameOfCorruptRecord": "_malformed"}


def parse_number_field(elem: Column, field: str) -> Column:
    """A JSON number of at most two decimals as DECIMAL(18,2), however large.

    The text of an element writes large fractions with an exponent; its VARIANT
    holds them exactly.
    """
    is_number = F.schema_of_variant(F.try_variant_get(elem, f"$.{field}", "variant")).rlike("^(DECIMAL|BIGINT|DOUBLE)")
    exact = F.when(is_number, F.try_variant_get(elem, f"$.{field}", "decimal(38,18)"))
    amount = exact.try_cast(AMOUNT)
    return F.when(amount == exact, amount)


def page_kind(object_value: Column) -> Column:
    """'array', 'not_array' (valid JSON of another kind) or 'malformed'.

    The text is parsed as the only field of an object, so text after the first
    value makes it malformed. A key that an object repeats does not.
    """
    wrapped = F.concat(F.lit('{"v":'), object_value, F.lit("}"))
    parsed = F.from_json(wrapped, "v string, _malformed string", STRICT_JSON)
    valid = parsed["_malformed"].isNull() & (F.size(F.json_object_keys(wrapped)) == 1)
    return (F.when(~F.coalesce(object_value.isNotNull() & valid, F.lit(False)), F.lit("malformed"))
            .when(object_value.rlike(r"^\s*\["), F.lit("array"))
            .otherwise(F.lit("not_array")))


def with_page_kind(pages: DataFrame) -> DataFrame:
    return pages.withColumn("kind", page_kind(F.col("object_value")))


# A number outside of strings, after anything that is not one; a string ends at a quote after an even number of backslashes.
BEFORE_NUMBER = r'\G((?:[^"\-\d]++|(?>"(?s:.*?)(?<!\\)(?:\\\\)*"))*+)(-?\d[\d.eE+\-]*+)'
NUMBER_MARK = r"\u0001number:"


def marked_elements(object_value: Column) -> Column:
    """The elements of a page as text in which every number is a marked string, and so keeps all its digits."""
    mark = NUMBER_MARK.replace("\\", "\\\\")
    return F.from_json(F.regexp_replace(object_value, BEFORE_NUMBER, f'$1"{mark}$2"'), T.ArrayType(T.StringType()))


def without_marks(element: Column, quote: str = "") -> Column:
    """An element of :func:`marked_elements` with its numbers as sent, or as strings if ``quote`` is a quote."""
    mark = NUMBER_MARK.replace("\\", "\\\\")
    return F.regexp_replace(F.regexp_replace(element, f'"{mark}([^"]*)"', f"{quote}$1{quote}"), "^\u0001number:", "")


def explode_elements(pages: DataFrame, keep=("source", "update_ts", "page_offset", "batch_id")) -> DataFrame:
    """One row per element of every page that is a JSON array.

    Columns: the ``keep`` columns, ``position`` (0-based index in the array),
    ``elem`` (the element as VARIANT), ``text`` (the element as JSON text, or the
    decoded string for string elements) and ``is_object``. Pages that are not
    arrays yield nothing; report them with :func:`page_kind`.
    """
    # A page in which an object repeats a key is no VARIANT as a whole, but its other elements are.
    whole = F.try_variant_get(F.try_parse_json(F.col("object_value")), "$", "array<variant>")
    marked = marked_elements(F.col("object_value"))
    variants = F.coalesce(whole, F.transform(marked, lambda e: F.try_parse_json(without_marks(e))))
    texts = F.coalesce(F.when(whole.isNull(), F.transform(marked, lambda e: without_marks(e, '"'))),
                       F.from_json(F.col("object_value"), T.ArrayType(T.StringType())),
                       F.transform(variants, lambda e: F.to_json(e)))
    zipped = F.arrays_zip(variants.alias("elem"), texts.alias("text"))
    arrays = pages.where(page_kind(F.col("object_value")) == "array")
    exploded = arrays.select(*keep, F.posexplode(zipped).alias("position", "z"))
    elem, text = F.col("z.elem"), F.col("z.text")
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        elem.alias("elem"),
        text.alias("text"),
        F.coalesce(F.schema_of_variant(elem).startswith("OBJECT"), elem.isNull() & text.startswith("{"),
                   F.lit(False)).alias("is_object"),
    )


def with_fields(elements: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_raw``: the fields of each object element as text (NULL for other elements).

    Exploding an array of one keeps the parsed struct as a column. Otherwise a
    filter on typed fields would be moved below the parsing and parse the text
    again for each field that it names.
    """
    raw = F.when(F.col("is_object"), F.from_json(F.col("text"), schema))
    return elements.select("*", F.explode(F.array(raw)).alias("_raw"))


def delivery_records(elements: DataFrame) -> DataFrame:
    """Typed delivery fields of exploded elements, with per-field flags.

    Adds the nine typed fields plus ``present_<f>`` (value sent and not JSON
    null) and ``cast_failed_<f>`` for the cast fields, and ``valid``: every
    required field present and cast, rate NULL or 1-5, amounts non-negative.
    Non-object elements keep NULL fields and ``valid`` false.
    """
    df = with_fields(elements, DELIVERY_TEXT_SCHEMA)
    typed = {
        "delivery_id": F.col("_raw.delivery_id"),
        "order_id": F.col("_raw.order_id"),
        "courier_id": F.col("_raw.courier_id"),
        "address": F.col("_raw.address"),
        "order_ts": parse_timestamp(F.col("_raw.order_ts")),
        "delivery_ts": parse_timestamp(F.col("_raw.delivery_ts")),
        "rate": parse_rate(F.col("_raw.rate")),
        "sum": F.coalesce(parse_amount(F.col("_raw.sum")), parse_number_field(F.col("elem"), "sum")),
        "tip_sum": F.coalesce(parse_amount(F.col("_raw.tip_sum")), parse_number_field(F.col("elem"), "tip_sum")),
    }
    cols = [F.col(c) for c in elements.columns]
    cols += [expr.alias(name) for name, expr in typed.items()]
    cols += [F.col(f"_raw.{f}").isNotNull().alias(f"present_{f}") for f in DELIVERY_FIELDS]
    df = df.select(*cols)
    for f in CAST_DELIVERY_FIELDS:
        df = df.withColumn(f"cast_failed_{f}", F.col(f"present_{f}") & F.col(f).isNull())
    valid = F.col("is_object")
    for f in REQUIRED_DELIVERY_FIELDS:
        valid = valid & F.col(f).isNotNull()
    for f in CAST_DELIVERY_FIELDS:
        valid = valid & ~F.col(f"cast_failed_{f}")
    valid = valid & (F.col("rate").isNull() | F.col("rate").between(1, 5))
    valid = valid & (F.col("sum") >= 0) & (F.col("tip_sum") >= 0)
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def snapshot_records(elements: DataFrame) -> DataFrame:
    """``_id`` and ``name`` of courier or restaurant snapshot elements.

    ``object_id`` is the id as text; ``name`` the decoded name; ``name_is_string``
    tells whether the name was sent as a JSON string (not a number or null).
    """
    raw = F.col("_raw")
    name_type = F.schema_of_variant(F.try_variant_get(F.col("elem"), "$.name", "variant"))
    return with_fields(elements, SNAPSHOT_TEXT_SCHEMA).select(
        *[F.col(c) for c in elements.columns],
        raw.getField("_id").alias("object_id"),
        raw.getField("name").alias("name"),
        (F.col("is_object") & F.when(F.col("elem").isNull(), raw.getField("name").isNotNull())
         .otherwise(F.coalesce(name_type == "STRING", F.lit(False)))).alias("name_is_string"),
    )
