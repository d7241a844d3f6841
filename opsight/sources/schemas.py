"""Declared schemas of the raw input tables.

Every job reads its inputs with one of these, so a drifting file fails loudly instead of
changing types silently. Text columns that hold times or lists are kept as landed text;
the silver layer parses them.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CALLS = _struct(
    ("call_id", _L), ("call_start_ts", _TS), ("agent_id", _L), ("customer_id", _L),
    ("channel", _S), ("call_type", _S), ("call_handle_type", _S), ("agent_tenure_months", _I),
    ("handle_time_sec", _D), ("after_call_work_sec", _I), ("hold_time_sec", _I),
    ("km_time_sec", _D), ("km_search_count", _I), ("km_articles_viewed", _I),
    ("is_anomaly", _I), ("anomaly_reason", _S), ("loaded_at", _TS),
)

VEHICLES = _struct(
    ("vin", _S), ("production_date", _S), ("assembly_plant", _S), ("fuel_pump_supplier", _S),
    ("engine_series", _S), ("model_year", _I), ("row_seq", _L),
)

TELEMETRY = _struct(
    ("vin", _S), ("odometer_km", _D), ("vibration_x_g", _D), ("fuel_rail_pressure_psi", _D),
    ("active_dtcs", _S), ("snapshot_timestamp", _S),
)

CLAIMS = _struct(
    ("claim_id", _S), ("vin", _S), ("claim_date", _S), ("primary_defect", _S),
    ("repair_cost", _D), ("labor_hours", _D),
)

RISK_SCORES = _struct(
    ("vin", _S), ("scored_at", _TS), ("failure_probability", _D), ("model_version", _S),
    ("written_at", _TS),
)

ORDER_CHANGES = _struct(
    ("change_id", _L), ("o_orderkey", _L), ("o_comment", _S), ("action", _S),
    ("is_update", _B), ("changed_at", _TS),
)

EXPLANATIONS = _struct(
    ("call_id", _L), ("explanation_ts", _TS), ("model_name", _S), ("anomaly_explanation", _S),
)

LINEITEM = _struct(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
)

EMBEDDINGS = _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

RAW = {
    "calls": CALLS,
    "vehicles": VEHICLES,
    "telemetry": TELEMETRY,
    "claims": CLAIMS,
    "risk_scores": RISK_SCORES,
    "order_changes": ORDER_CHANGES,
    "explanations": EXPLANATIONS,
    "lineitem": LINEITEM,
    "embeddings": EMBEDDINGS,
}

# Typed silver layer of the warranty tables.
SILVER_VEHICLES = _struct(
    ("vin", _S), ("production_date", T.DateType()), ("assembly_plant", _S),
    ("fuel_pump_supplier", _S), ("engine_series", _S), ("model_year", _I),
)
SILVER_TELEMETRY = _struct(
    ("vin", _S), ("odometer_km", _D), ("vibration_x_g", _D), ("fuel_rail_pressure_psi", _D),
    ("active_dtcs", T.ArrayType(_S)), ("snapshot_timestamp", _TS),
)
SILVER_CLAIMS = _struct(
    ("claim_id", _S), ("vin", _S), ("claim_date", _TS), ("primary_defect", _S),
    ("repair_cost", _D), ("labor_hours", _D),
)
