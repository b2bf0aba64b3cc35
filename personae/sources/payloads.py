"""Raw responses of the person source: validity checks and record extraction.

A response body is parsed once with a fixed schema into allow-listed
person structs.  A JSON number read into a text field keeps its JSON text; a
value of the wrong type becomes NULL (and is then reported as a missing
field).  An element of ``results`` that is not an object would blank the
whole typed array, so for those rare bodies the elements are parsed one by
one and such an element becomes a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from personae import schemas
from personae.sources.records import person_columns, person_leaves


def _text_fields(schema: T.StructType) -> list[str]:
    """Names of all text fields, at any depth."""
    return sorted({name for f in schema.fields
                   for name in (_text_fields(f.dataType) if isinstance(f.dataType, T.StructType)
                                else [f.name] if isinstance(f.dataType, T.StringType) else [])})


# A bare number as the value of a text field.  Within a string, the quote after
# the name would be escaped, so only real fields match.
_BARE_NUMBER = (rf'("(?:{"|".join(_text_fields(schemas.PERSON))})"\s*:\s*)'
                r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])")


def _quoted_body() -> Column:
    """The body with numbers in text fields quoted, so parsing keeps them as written."""
    return F.regexp_replace("body", _BARE_NUMBER, '$1"$2"')


def _typed_results() -> Column:
    return F.from_json(_quoted_body(), schemas.TYPED_ENVELOPE).getField("results")


def _text_results(body: Column | str = "body") -> Column:
    return F.from_json(body, schemas.ENVELOPE).getField("results")


def _is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object.

    The parsers read one value and ignore what follows it.  Within brackets, text
    after the value is an error, and as a field's value a second element is one too.
    A text that passes both is one value, and an object if it begins with a brace.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    as_value = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return body.rlike(r"^[ \t\r\n]*\{") & alone.isNotNull() & as_value.isNotNull()


def payload_reason() -> Column:
    """Why a payload would stop a load, or NULL for a good one.

    'status' for a failed request, 'unreadable' when the body is not a JSON
    object, 'no_results' when it has no ``results`` array.  First match wins.
    A typed parse that fails only because an element is not an object still
    leaves an array, so the one-level parse decides those few cases.
    """
    body = F.col("body")
    return (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
            .when(body.isNull() | ~_is_json_object(body), F.lit("unreadable"))
            .when(_typed_results().isNull() & _text_results().isNull(), F.lit("no_results")))


def find_bad_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that would stop a load, with the reason."""
    return (payloads.select("payload_id", "batch_id", "status", payload_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def classify_payloads(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each payload with its ``reason`` (NULL when good) and ``results`` as person structs.

    The body is parsed once into the typed envelope.  Only when that yields
    no array (an element that is not an object blanks the typed array) are
    the elements parsed one by one, so such an element becomes a NULL person
    instead of hiding its neighbours.
    """
    keep = keep or ["payload_id", "batch_id", "status"]
    typed = _typed_results()
    per_element = F.transform(_text_results(_quoted_body()), lambda e: F.from_json(e, schemas.PERSON))
    return payloads.select(*keep, payload_reason().alias("reason"),
                           F.when(typed.isNotNull(), typed).otherwise(per_element).alias("results"))


def payload_elements(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each good payload: ``keep``, ``position`` (0-based), ``user``."""
    keep = keep or ["payload_id"]
    return (classified.where(F.col("reason").isNull())
            .select(*keep, F.posexplode("results").alias("position", "user")))


def element_leaves(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leaf columns of each payload element."""
    keep = keep or ["payload_id"]
    return person_leaves(elements, keep=[*keep, "position"])


def payload_record_leaves(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leaf columns of every record in good payloads."""
    keep = keep or ["payload_id"]
    return element_leaves(payload_elements(classify_payloads(payloads, keep), keep), keep)


def payload_element_texts(payloads: DataFrame) -> DataFrame:
    """Each element of each good payload's results array as JSON text."""
    return (payloads.where(payload_reason().isNull())
            .select("payload_id", F.posexplode(_text_results()).alias("position", "element")))


def read_person_batches(payloads: DataFrame) -> DataFrame:
    """One flat row per record of each good payload: payload_id, position, 17 person columns."""
    return payload_record_leaves(payloads).select("payload_id", "position", *person_columns())


def payload_count_check(payloads: DataFrame) -> DataFrame:
    """Good payloads whose number of records differs from the number requested."""
    return (payloads
            .where(payload_reason().isNull())
            .select("payload_id", "batch_id", "requested",
                    F.size(_text_results()).cast("bigint").alias("delivered"))
            .where(F.col("delivered") != F.col("requested")))


def _json_type(v: Column) -> Column:
    """JSON type name of a variant value; 'missing' when the path is absent."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit("missing"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def payload_type_drift(payloads: DataFrame) -> DataFrame:
    """JSON types actually carried at each required person path of good payloads."""
    elements = payload_element_texts(payloads).select(F.try_parse_json("element").alias("v"))
    per_path = F.explode(F.array(*[
        F.struct(F.lit(path).alias("path"),
                 _json_type(F.try_variant_get("v", f"$.{path}", "variant")).alias("json_type"))
        for path, _ in schemas.REQUIRED_PATHS
    ])).alias("t")
    return (elements.select(per_path).select("t.*")
            .groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("elements")))
