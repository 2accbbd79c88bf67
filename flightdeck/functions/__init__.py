"""Column expressions shared by the jobs.

Each function maps Columns to a Column built only from Spark's built-in expressions, so every use
stays inside whole-stage code generation and never leaves the JVM.
"""
from flightdeck.functions.flight import (
    MANUFACTURERS,
    duration_hours,
    effective_airline_code,
    effective_arrival,
    flight_phase,
    manufacturer_of_model,
    non_empty,
)
from flightdeck.functions.timekeys import (
    PARIS,
    epoch_micros,
    local_date,
    local_hour,
    local_time,
    partition_keys,
    utc_instant,
    utc_time,
)

__all__ = [
    "MANUFACTURERS",
    "PARIS",
    "duration_hours",
    "epoch_micros",
    "effective_airline_code",
    "effective_arrival",
    "flight_phase",
    "local_date",
    "local_hour",
    "local_time",
    "manufacturer_of_model",
    "non_empty",
    "partition_keys",
    "utc_instant",
    "utc_time",
]
