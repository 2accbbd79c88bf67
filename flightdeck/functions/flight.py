"""Flight-level expressions: durations, effective times and codes, manufacturers, phases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manufacturer names matched, in this order, as case-insensitive substrings of a model text.
MANUFACTURERS = ("Airbus", "Boeing", "Embraer", "Bombardier", "ATR", "Cessna", "Tecnam")

# Label given to a model text that matches no manufacturer, or to an absent one.
OTHER_MANUFACTURER = "Autre"

# Vertical speed, in feet per minute, beyond which an airborne aircraft climbs or descends.
LEVEL_FLIGHT_FPM = 256


def non_empty(c: Column) -> Column:
    """NULL for NULL or the empty string, else the value."""
    return F.nullif(c, F.lit(""))


def duration_hours(departure: Column, arrival: Column) -> Column:
    """(arrival - departure) in hours as a double; NULL if either is NULL, negative kept."""
    return (arrival.cast("double") - departure.cast("double")) / F.lit(3600.0)


def effective_arrival(real_arrival: Column, estimated_arrival: Column) -> Column:
    """Real arrival unless it is NULL or 0 (the feed's 'not landed yet'), else the estimate."""
    return F.coalesce(F.nullif(real_arrival, F.lit(0)), estimated_arrival)


def effective_airline_code(iata: Column, icao: Column) -> Column:
    """IATA code unless NULL or empty, else the ICAO code."""
    return F.coalesce(non_empty(iata), icao)


def manufacturer_of_model(model_text: Column, manufacturers=MANUFACTURERS) -> Column:
    """First manufacturer whose name occurs in the model text ignoring case, else 'Autre'.

    Matching is by substring and list order decides between two matches, so 'Albatros' is ATR.
    A NULL text falls through to 'Autre'.
    """
    lowered = F.lower(model_text)
    result = None
    for name in manufacturers:
        cond = lowered.contains(name.lower())
        result = F.when(cond, F.lit(name)) if result is None else result.when(cond, F.lit(name))
    return result.otherwise(F.lit(OTHER_MANUFACTURER))


def flight_phase(on_ground: Column, vertical_speed: Column) -> Column:
    """'unknown', 'ground', 'climb', 'descent' or 'cruise' from the ground flag and vertical speed."""
    return (
        F.when(on_ground.isNull(), F.lit("unknown"))
        .when(on_ground == 1, F.lit("ground"))
        .when(vertical_speed > LEVEL_FLIGHT_FPM, F.lit("climb"))
        .when(vertical_speed < -LEVEL_FLIGHT_FPM, F.lit("descent"))
        .otherwise(F.lit("cruise"))
    )
