"""Declared schemas of the shop-floor tables.

Sources are read under these schemas and cast once on entry, so every operator
can rely on typed timestamps and dates instead of text slices.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PASSAGES = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("knr1", S), ("werk0", S), ("status0", S),
    ("fanlage2", S), ("anlbgr3", S), ("geraetename3", S), ("mdatum", D), ("mzeit", S),
    ("mdatumzeit", TS),
)

VEHICLE_ORDERS = _struct(
    ("werk", S), ("spj", S), ("knr", S), ("kanr0", S), ("modell", S), ("vzgi", S),
    ("farbau", S), ("farbin", S), ("fgstwelt", S), ("fgstspez", S), ("fgsttm", S),
    ("fgstpz", S), ("fgstmj", S), ("fgstwk", S), ("fgstlfd", S), ("pnrstring", S),
)

TEST_RESULTS = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("capture_time", TS), ("result_name", S),
    ("result_value_id", S), ("geraetename", S), ("user_id", S),
)

TEST_MEASUREMENTS = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("capture_time", TS), ("result_name", S),
    ("unit", S), ("value", S), ("msr_value_id", S),
)

VEHICLE_CHECKS = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("capture_time", TS), ("check_name", S),
    ("check_value_id", S), ("geraetename", S), ("user_id", S), ("kanr_mdatumzeit", TS),
    ("lastcheck", S),
)

DEFECTS = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("defect_ts", TS), ("defectstate", S),
    ("defectclose_ts", TS), ("coordinate_x", T.DoubleType()), ("coordinate_y", T.DoubleType()),
    ("geraetename_nio", S), ("geraetename_io", S), ("user_id_nio", S), ("user_id_io", S),
    ("eqs_reading_open", S), ("eqs_reading_close", S), ("capturetime_nio", TS),
    ("capturetime_io", TS), ("repair_ts", TS), ("repair_nio_ts", TS),
    ("geraetename_repair", S), ("geraetename_repair_nio", S), ("user_id_repair", S),
    ("user_id_repair_nio", S), ("supergroup_id", S), ("type_id", S), ("loc_id", S),
    ("locpos_id", S), ("pos_id", S),
)

PART_SCANS = _struct(
    ("werk", S), ("spj", S), ("kanr", S), ("module", S), ("meldekz", S), ("station_ts", TS),
)

QUALITY_TEXTS = _struct(
    ("werk", S), ("type", S), ("id", S), ("lang_id", S), ("text_ascii", S),
)

MODEL_CATALOG = _struct(("code_6", S), ("modell", S), ("brand", S))

PLANT_SCHEDULE = _struct(
    ("factory", S), ("start_date", D), ("end_date", D), ("start_time", S), ("end_time", S),
)

SHIFT_SEGMENTS = _struct(
    ("werk", S), ("shiftid", T.LongType()), ("plantcode", S), ("shiftname", S),
    ("isneedbreak", S), ("seqno", T.IntegerType()), ("starttime", S), ("endtime", S),
)

SHIFT_DAYS = _struct(("werk", S), ("shiftid", T.LongType()), ("shopname", S), ("shiftdate", D))

TRANSFER_RULES = _struct(
    ("werk", S), ("source_plant", S), ("target_plant", S), ("code", S), ("checkpoint", S), ("pr", S),
    ("start_date", D), ("end_date", D),
)

SPACING_MODELS = _struct(("description", S), ("six_code", S), ("modell", S), ("car_kind", S), ("pr", S))

ROOF_COLOURS = _struct(("colour", S))

TABLES = {
    "passages": PASSAGES,
    "vehicle_orders": VEHICLE_ORDERS,
    "test_results": TEST_RESULTS,
    "test_measurements": TEST_MEASUREMENTS,
    "vehicle_checks": VEHICLE_CHECKS,
    "defects": DEFECTS,
    "part_scans": PART_SCANS,
    "quality_texts": QUALITY_TEXTS,
    "model_catalog": MODEL_CATALOG,
    "plant_schedule": PLANT_SCHEDULE,
    "shift_segments": SHIFT_SEGMENTS,
    "shift_days": SHIFT_DAYS,
    "transfer_rules": TRANSFER_RULES,
    "spacing_models": SPACING_MODELS,
    "roof_colours": ROOF_COLOURS,
}
