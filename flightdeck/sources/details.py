"""Parsing of landed flight detail documents.

Each ``flight_details`` row carries one JSON document as text. Whether it is a JSON object is decided
apart from the types of its fields: truncated documents, HTML error pages and text behind the object
make it unusable, while a field of an unexpected type, or below a NULL or absent parent, is only
NULL. Epochs may be written as floats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.functions import effective_airline_code, effective_arrival, manufacturer_of_model

def _field(document: Column, path: str, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.struct(*[_field(document, f"{path}.{f.name}", f.dataType).alias(f.name) for f in kind.fields])
    if isinstance(kind, T.LongType):
        return F.try_variant_get(document, path, "double").try_cast("bigint")
    return F.try_variant_get(document, path, kind.simpleString())


def _read(details: DataFrame) -> DataFrame:
    """``details`` plus ``_document`` (a list with the payload as its element) and ``parsable``."""
    payload = F.btrim(F.col("payload"), F.lit(" \t\r\n"))
    # As the only element of a list, the object can have no text behind it.
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    whole = payload.startswith("{") & payload.endswith("}") & F.try_variant_get("_document", "$[1]", "variant").isNull()
    read = details.withColumn("_document", listed)
    return read.withColumn("parsable", F.coalesce(F.col("_document").isNotNull() & whole, F.lit(False)))


def parsed(details: DataFrame) -> DataFrame:
    """``details`` plus ``doc`` (the fields of the declared schema) and ``parsable`` (payload is a JSON object)."""
    doc = _field(F.col("_document"), "$[0]", schemas.DETAIL_PAYLOAD)
    return _read(details).select(*details.columns, doc.alias("doc"), "parsable")


def trail_points(details: DataFrame) -> DataFrame:
    """(id, time, latitude, longitude) of every trail entry of every parsable document."""
    trail = F.try_variant_get("_document", "$[0].trail", "array<variant>")
    entries = _read(details).where("parsable").select("id", F.explode(trail).alias("entry"))
    value = lambda name: F.try_variant_get("entry", f"$.{name}", "double")
    return entries.select(
        "id", value("ts").try_cast("bigint").alias("time"), value("lat").alias("latitude"), value("lng").alias("longitude")
    )


def parsable_documents(details: DataFrame) -> DataFrame:
    """Rows whose payload parses as a JSON object, with the parsed ``doc``; repeats kept."""
    return parsed(details).where(F.col("parsable"))


def unparsable_documents(details: DataFrame) -> DataFrame:
    """Rows whose payload is NULL or not a JSON object, with the raw text."""
    return parsed(details).where(~F.col("parsable")).select("snapshot_epoch", "id", "fetched_at", "payload")


def model_text(doc: Column | None = None) -> Column:
    doc = F.col("doc") if doc is None else doc
    return doc["aircraft"]["model"]["text"]


def field_columns(doc: Column | None = None) -> dict[str, Column]:
    """The document fields the indicators read, as named Columns."""
    doc = F.col("doc") if doc is None else doc
    real_arrival = doc["time"]["real"]["arrival"]
    estimated_arrival = doc["time"]["estimated"]["arrival"]
    iata = doc["airline"]["code"]["iata"]
    icao = doc["airline"]["code"]["icao"]
    return {
        "real_departure": doc["time"]["real"]["departure"],
        "real_arrival": real_arrival,
        "estimated_arrival": estimated_arrival,
        "effective_arrival": effective_arrival(real_arrival, estimated_arrival),
        "model_text": model_text(doc),
        "airline_iata": iata,
        "airline_icao": icao,
        "airline_code": effective_airline_code(iata, icao),
        "origin_country": doc["airport"]["origin"]["position"]["country"]["name"],
    }


def detail_fields(details: DataFrame) -> DataFrame:
    """One row per parsable document: keys plus the fields the indicators read."""
    docs = parsable_documents(details)
    cols = field_columns()
    return docs.select("snapshot_epoch", "id", *[c.alias(n) for n, c in cols.items()])


def with_manufacturer(docs: DataFrame) -> DataFrame:
    """Parsed documents plus ``manufacturer`` from the model text ('Autre' when absent)."""
    return docs.withColumn("manufacturer", manufacturer_of_model(model_text()))
