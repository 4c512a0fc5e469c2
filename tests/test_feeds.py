"""Volume feed, work in progress and spacing on made-up rows with known results."""

from __future__ import annotations

import datetime as dt

from plantflow.plans import spacing
from plantflow.schemas import TABLES

T0 = dt.datetime(2025, 1, 31, 8, 0)


def table(spark, name, found):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema)


def passage(kanr, status, minute=0, werk="78", fanlage2="xCP3", knr1=None, **more):
    at = T0 + dt.timedelta(minutes=minute)
    return {"werk": werk, "spj": "2025", "kanr": kanr, "knr1": knr1 or f"10{kanr}", "status0": status, "fanlage2": fanlage2,
            "mdatumzeit": at, "mdatum": at.date(), "mzeit": at.strftime("%H:%M:%S"), **more}


def order(knr, werk="78", **more):
    return {"werk": werk, "spj": "2025", "knr": knr, "vzgi": "766", **more}


def test_spacing_by_time(spark):
    """Equal times share a position; a passage delivered twice shows up only among the roofs."""
    def at(kanr, minute):
        return passage(kanr, "M100", minute, werk="C6", anlbgr3="MB3H")

    passages = table(spark, "passages", [at("1", 0), at("2", 1), at("3", 1), at("4", 2), at("5", 3), at("5", 3), at("6", -60 * 24 * 70)])
    orders = table(spark, "vehicle_orders", [
        order("101", "C6", modell="AAAAAA ", farbau="R1"), order("102", "C6", modell="BBBBBB", pnrstring="1X1"),
        order("103", "C6", modell="AAAAAA"), order("104", "C6", modell="CCCCCC", pnrstring="X11 OPT"),
        order("105", "C6", modell="AAAAAA", farbau="R1"), order("106", "C6", modell="AAAAAA")])
    models = table(spark, "spacing_models", [{"description": "a", "six_code": "AAAAAA", "modell": "x", "car_kind": "large"},
                                             {"description": "a", "six_code": "AAAAAA", "modell": "x", "car_kind": "large"},
                                             {"description": "c", "six_code": "CCCCCC", "modell": "y", "pr": "OPT"},
                                             {"description": "none", "six_code": "CCCCCC", "modell": "y", "pr": "ZZZ"}])
    roofs = table(spark, "roof_colours", [{"colour": "R1"}, {"colour": "R1"}])
    found = spacing.spacing_by_time(passages, orders, models, roofs).collect()
    assert sorted((r.description, r.knr, r.car_num, r.last_car_num, r.dif_num) for r in found) == [
        ("1X1", "102", 2, 0, 2), ("a", "101", 1, 0, 1), ("a", "103", 2, 1, 1), ("a", "105", 4, 2, 2), ("c", "104", 3, 0, 3),
        ("roof colour", "101", 1, 0, 1), ("roof colour", "105", 4, 1, 3), ("roof colour", "105", 4, 4, 0)]
