"""Quality gates: first-pass counters per vehicle and the yield ledger.

Every gate returns rows of ``GATE_COLUMNS``: plant, gate name (``checkpoint``),
vehicle, time, plant day and the counters ``bhg`` (fail), ``hg`` (pass) and
``zs`` (total).  The gates come in four shapes:

* first attempt per vehicle and day (road, water, bench, rolling status);
* totals with failures booked against them (VP3, filling, ZP5, ZP5A, ZP8);
* all attempts must pass over the vehicle's whole history (ALS, rolling
  results, torque) -- computed with a grouped aggregate, which combines
  map-side, so a vehicle with a huge history never sits in one task;
* no open evidence (ZP7).

``day_start`` travels with each row so the ledger can put it on the plant
clock of the schedule row that defined its plant day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.functions import clock
from plantflow.functions import plant as PL
from plantflow.operators import joins as J
from plantflow.operators import passages as P
from plantflow.operators.ranking import first_rows, first_with_ties
from plantflow.plans import facts
from plantflow.sources import sinks
from plantflow.sources.releases import PART, Releases
from plantflow.sources.tables import Tables

V = list(R.VEHICLE)
GATE_COLUMNS = ["plant", "checkpoint", "werk", "spj", "kanr", "capture_time", "plant_date",
                "bhg", "hg", "zs"]


def _counters(bhg: Column | int, hg: Column | int, zs: Column | int) -> list[Column]:
    def c(x):
        return (F.lit(x) if isinstance(x, int) else x).cast("int")
    return [c(bhg).alias("bhg"), c(hg).alias("hg"), c(zs).alias("zs")]


def _gate(df: DataFrame, name: str | Column, ts: str, bhg, hg, zs) -> DataFrame:
    chk = F.lit(name) if isinstance(name, str) else name
    return df.select("plant", chk.alias("checkpoint"), *V, F.col(ts).alias("capture_time"),
                     "plant_date", *_counters(bhg, hg, zs), "day_start")


# ---------------------------------------------------------------- first attempt

def _mapped(col: str, mapping: dict) -> Column:
    expr = None
    for (plant, key), gate in mapping.items():
        cond = (F.col("plant") == plant) & (F.col(col) == key)
        expr = F.when(cond, F.lit(gate)) if expr is None else expr.when(cond, F.lit(gate))
    return expr


def gate_road_water(check_rows: DataFrame) -> DataFrame:
    """First check per vehicle, plant day and gate: value 4 fails, another
    value passes, NULL counts nothing."""
    df = check_rows.withColumn("checkpoint", _mapped("check_name", R.CHECK_GATES)) \
                   .where(F.col("checkpoint").isNotNull())
    restricted = None
    for (plant, gate), values in R.CHECK_GATE_VALUES.items():
        cond = (F.col("plant") == plant) & (F.col("checkpoint") == gate)
        restricted = cond if restricted is None else restricted | cond
    if restricted is not None:
        allowed = None
        for (plant, gate), values in R.CHECK_GATE_VALUES.items():
            cond = ((F.col("plant") == plant) & (F.col("checkpoint") == gate)
                    & F.col("check_value_id").isin(*values))
            allowed = cond if allowed is None else allowed | cond
        df = df.where(~restricted | allowed)
    first = first_rows(df, [*V, "plant_date", "checkpoint"],
                       ["capture_time", F.col("check_value_id").asc_nulls_last(), "plant", "day_start"])
    v = F.col("check_value_id")
    return _gate(first, F.col("checkpoint"), "capture_time",
                 F.when(v == R.CHECK_FAIL, 1).otherwise(0),
                 F.when(v.isNotNull() & (v != R.CHECK_FAIL), 1).otherwise(0),
                 F.when(v.isNotNull(), 1).otherwise(0))


def gate_vp_measured(result_rows: DataFrame) -> DataFrame:
    """First measured bench verdict per vehicle, plant day and bench."""
    df = result_rows.where((F.col("result_name") == R.VP_TEST)
                           & F.col("value").isin(R.MEASURED_PASS, R.MEASURED_FAIL)
                           & F.col("plant").isNotNull())
    bench = None
    for gate, spec in R.VP_GATES.items():
        ids = F.col("msr_value_id").isin(*spec["ids"])
        for plant, extra in spec["extra"].items():
            ids = ids | ((F.col("plant") == plant) & F.col("msr_value_id").isin(*extra))
        cond = ids
        if spec["plants"] is not None:
            cond = cond & F.col("plant").isin(*spec["plants"])
        if spec["excluded"]:
            cond = cond & ~F.col("plant").isin(*spec["excluded"])
        bench = F.when(cond, F.lit(gate)) if bench is None else bench.when(cond, F.lit(gate))
    df = df.withColumn("checkpoint", bench).where(F.col("checkpoint").isNotNull())
    # The failing spelling sorts after the passing one in binary order, so a
    # descending value puts failures first among equal times.
    first = first_rows(df, [*V, "plant_date", "checkpoint"],
                       ["capture_time", F.col("value").desc(), "plant", "day_start"])
    double = None
    for plant, gate in R.VP_DOUBLE_COUNT:
        cond = (F.col("plant") == plant) & (F.col("checkpoint") == gate)
        double = cond if double is None else double | cond
    fail = F.col("value") == R.MEASURED_FAIL
    bhg = F.when(fail, 1).otherwise(0)
    hg = F.when(double, F.when(fail, 1).otherwise(0)).otherwise(F.when(fail, 0).otherwise(1))
    zs = F.when(double, F.when(fail, 2).otherwise(0)).otherwise(1)
    return _gate(first, F.col("checkpoint"), "capture_time", bhg, hg, zs)


def gate_rolling_status(passage_rows: DataFrame) -> DataFrame:
    """CPA3 rolling road: first Q710 (pass) and Q705 (fail) per vehicle,
    production day and status."""
    df = passage_rows.where(F.col("plant").isin(*R.ROLLING_STATUS_PLANTS)
                            & F.col("status0").isin("Q710", "Q705"))
    first = first_rows(df, [*V, "plant_date", "status0"], ["mdatumzeit", "plant", "day_start"])
    fail = F.col("status0") == "Q705"
    return _gate(first, "Rolling", "mdatumzeit", F.when(fail, 1).otherwise(0),
                 F.when(fail, 0).otherwise(1), 1)


# ---------------------------------------------------------------- totals and failures

def _first_daily_z700(passage_rows: DataFrame) -> DataFrame:
    df = passage_rows.where(F.col("status0") == "Z700")
    return first_rows(df, [*V, "plant_date"], ["mdatumzeit", "plant", "day_start"])


def _vehicles_at(passages: DataFrame, status: str) -> DataFrame:
    return passages.where(F.col("status0") == status).select(*V).distinct()


def gate_vp3_counted(passage_rows: DataFrame, result_rows: DataFrame,
                     passages: DataFrame) -> DataFrame:
    """VP3 at CPA2 and CPM: each first daily Z700 is one total; a vehicle whose
    latest 000700 result failed (and that has a Z700) adds one failure."""
    plants = R.VP3_COUNTED_PLANTS
    totals = _first_daily_z700(passage_rows.where(F.col("plant").isin(*plants)))
    totals = _gate(totals, "VP3", "mdatumzeit", 0, 0, 1)
    tests = result_rows.where(F.col("result_name") == R.VP3_COUNTED_TEST)
    latest = first_rows(tests, V, [F.col("capture_time").desc(),
                                   (F.col("result_value_id") == R.RESULT_FAIL).desc(),
                                   F.col("plant").asc_nulls_last(), "plant_date"])
    failed = latest.where((F.col("result_value_id") == R.RESULT_FAIL) & F.col("plant").isin(*plants))
    failed = failed.join(_vehicles_at(passages, "Z700"), V, "left_semi")
    return totals.unionByName(_gate(failed, "VP3", "capture_time", 1, 0, 0))


def gate_filling(passage_rows: DataFrame, result_rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Filling: each first daily Z700 passes once; a filling test whose first
    result failed books one failure (and takes the pass back) on the first
    such failure of the plant day."""
    totals = _gate(_first_daily_z700(passage_rows), "Filling", "mdatumzeit", 0, 1, 1)
    df = result_rows.where(F.col("result_value_id").isin(R.RESULT_PASS, R.RESULT_FAIL)
                           & F.col("geraetename").contains(R.FILLING_DEVICE_MARK))
    first_try = first_rows(df, [*V, "result_name"],
                           ["capture_time", (F.col("result_value_id") == R.RESULT_FAIL).desc(),
                            "plant", "plant_date"])
    failures = first_try.where(F.col("result_value_id") == R.RESULT_FAIL)
    failures = failures.join(_vehicles_at(passages, "Z700"), V, "left_semi")
    first_fail = first_rows(failures, [*V, "plant_date"], ["capture_time", "plant", "result_name"])
    return totals.unionByName(_gate(first_fail, "Filling", "capture_time", 1, -1, 0))


def gate_zp5(passage_rows: DataFrame) -> DataFrame:
    """Body shop ZP5: the first passage of each reporting group and production
    day counts when it is R500 (pass) or R480 (fail, taking back a pass)."""
    df = P.at_checkpoints(passage_rows, R.FACT_CHECKPOINTS) \
        .withColumn("_group", PL.reporting_name("status0"))
    first = first_rows(df, [*V, "_group", "plant_date"],
                       ["mzeit", "mdatumzeit", "status0", "plant", "geraetename3", "day_start"])
    first = first.where(F.col("status0").isin("R500", "R480"))
    fail = F.col("status0") == "R480"
    return _gate(first, "ZP5", "mdatumzeit", F.when(fail, 1).otherwise(0),
                 F.when(fail, -1).otherwise(1), F.when(fail, 0).otherwise(1))


def gate_zp5a(passage_rows: DataFrame) -> DataFrame:
    """Paint shop ZP5A: every passage tied for first per status and production
    day counts; L500 passes, L480 fails and takes back a pass."""
    df = passage_rows.where(F.col("plant").isin(*R.ZP5A_PLANTS) & F.col("status0").isin("L500", "L480"))
    first = first_with_ties(df, [*V, "plant_date", "status0"], ["mdatumzeit"])
    fail = F.col("status0") == "L480"
    return _gate(first, "ZP5A", "mdatumzeit", F.when(fail, 1).otherwise(0),
                 F.when(fail, -1).otherwise(1), F.when(fail, 0).otherwise(1))


def gate_zp8(passages: DataFrame, schedule: DataFrame, zp8_rules=R.ZP8_RULES,
             suffixes=R.ZP8_DEVICE_SUFFIXES) -> DataFrame:
    """Final inspection per calendar day: the first entry counts a pass, the
    first reject a failure.  The schedule only places the rows on the plant
    clock."""
    df = P.with_plant(passages).where(F.col("mdatumzeit").isNotNull())
    listed = F.lit(False)
    for s in suffixes:
        listed = listed | F.col("geraetename3").endswith(s)
    kind = None
    for plant, (entry, entry_dev, reject, reject_dev) in zp8_rules.items():
        at = F.col("plant") == plant
        e = at & F.col("status0").isin(*entry) & (listed if entry_dev else F.lit(True))
        r = at & F.col("status0").isin(*reject) & (listed if reject_dev else F.lit(True))
        kind = F.when(e, F.lit("entry")) if kind is None else kind.when(e, F.lit("entry"))
        kind = kind.when(r, F.lit("reject"))
    df = df.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    df = P.with_production_day(df, schedule).withColumn("plant_date", F.to_date("mdatumzeit"))
    first = first_rows(df, [*V, "plant_date", "_kind"], ["mdatumzeit", "status0", "plant", "day_start"])
    rej = F.col("_kind") == "reject"
    return _gate(first, "ZP8", "mdatumzeit", F.when(rej, 1).otherwise(0),
                 F.when(rej, 0).otherwise(1), F.when(rej, 0).otherwise(1))


# ---------------------------------------------------------------- whole history

def _history_verdict(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the earliest failure if any row failed, else the earliest pass
    if every non-NULL value passed.  One grouped aggregate; ties on time go to
    the smaller plant, and to none only without any."""
    val = F.col("result_value_id")
    payload = F.struct("capture_time", F.col("plant").isNull().alias("no_plant"), "plant", "plant_date", "day_start")
    agg = rows.groupBy(*keys).agg(
        F.max((val == R.RESULT_FAIL).cast("int")).alias("_any_fail"),
        F.min(F.when(val.isNotNull(), (val == R.RESULT_PASS).cast("int"))).alias("_all_pass"),
        F.min(F.when(val == R.RESULT_FAIL, payload)).alias("_fail"),
        F.min(F.when(val == R.RESULT_PASS, payload)).alias("_pass"))
    fail = F.col("_any_fail") == 1
    chosen = F.when(fail, F.col("_fail")).when(F.col("_all_pass") == 1, F.col("_pass"))
    out = agg.withColumn("_c", chosen).where(F.col("_c").isNotNull())
    return out.select(*keys, F.col("_c.capture_time").alias("capture_time"),
                      F.col("_c.plant").alias("plant"), F.col("_c.plant_date").alias("plant_date"),
                      F.col("_c.day_start").alias("day_start"),
                      F.when(fail, 1).otherwise(0).alias("_fail"))


def _suffix_match(col: str, suffixes) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col(col).endswith(s)
    return cond


def _history_gate(result_rows: DataFrame, suffixes, plants, name: str) -> DataFrame:
    df = result_rows.where(_suffix_match("result_name", suffixes))
    verdict = _history_verdict(df, V).where(F.col("plant").isin(*plants))
    fail = F.col("_fail") == 1
    return _gate(verdict, name, "capture_time", F.when(fail, 1).otherwise(0),
                 F.when(fail, 0).otherwise(1), 1)


def gate_als(result_rows: DataFrame) -> DataFrame:
    """ALS tests: one verdict per vehicle over its whole history."""
    return _history_gate(result_rows, R.ALS_SUFFIXES, R.ALS_PLANTS, "ALS")


def gate_rolling_results(result_rows: DataFrame) -> DataFrame:
    """Rolling-road tests: one verdict per vehicle over its whole history."""
    return _history_gate(result_rows, R.ROLLING_SUFFIXES, R.ROLLING_PLANTS, "Rolling")


def bolt_tests() -> Column:
    """Whether a result row is a bolt-torque test at its plant."""
    name = F.col("result_name")
    plant = F.col("plant")
    return ((plant.isin(*R.BOLT_DASH_PLANTS) & name.contains("-"))
            | (plant.isin(*R.BOLT_VW_PLANTS) & name.contains("_VW"))
            | (plant.isin(*R.BOLT_TEN_D_PLANTS) & (F.length(name) == 10) & name.endswith("D")))


def gate_torque(result_rows: DataFrame, passage_rows: DataFrame) -> DataFrame:
    """Bolt torque: a verdict per (vehicle, bolt), tallied per vehicle and
    time; the day's latest tally carries the daily total when the vehicle
    started assembly (M100) that production day."""
    df = result_rows.where(bolt_tests() & F.col("result_value_id").isin(R.RESULT_PASS, R.RESULT_FAIL)
                           & F.col("geraetename").isNotNull())
    verdict = _history_verdict(df, [*V, "result_name"])
    fail = F.col("_fail") == 1
    tally = verdict.groupBy(*V, "capture_time").agg(
        F.sum(F.when(fail, 1)).alias("torque_bhg"),
        F.sum(F.when(~fail, 1)).alias("torque_hg"),
        F.count(F.lit(1)).alias("torque_zs"),
        F.min(F.struct(F.col("plant").isNull().alias("no_plant"), "plant", "plant_date", "day_start")).alias("_p"))
    tally = tally.select(*V, "capture_time", "torque_bhg", "torque_hg", "torque_zs",
                         F.col("_p.plant").alias("plant"), F.col("_p.plant_date").alias("plant_date"),
                         F.col("_p.day_start").alias("day_start"))
    latest = first_rows(tally, [*V, "plant_date"], [F.col("capture_time").desc()]) \
        .select(*V, "plant_date", "capture_time").withColumn("_latest", F.lit(1))
    m100 = (passage_rows.where(F.col("status0") == "M100").select(*V, "plant_date").distinct()
            .withColumn("_m100", F.lit(1)))
    out = tally.join(latest, [*V, "plant_date", "capture_time"], "left") \
               .join(m100, [*V, "plant_date"], "left")
    zs = F.when(F.col("_latest").isNotNull() & F.col("_m100").isNotNull(), 1).otherwise(0)
    return out.select("plant", F.lit("Torque").alias("checkpoint"), *V, "capture_time",
                      "plant_date", *_counters(0, 0, zs), "torque_bhg", "torque_hg",
                      "torque_zs", "day_start")


# ---------------------------------------------------------------- open evidence

def open_quality_evidence(results: DataFrame, checks: DataFrame, scans: DataFrame,
                          defects: DataFrame, since: _dt.datetime) -> DataFrame:
    """Vehicles with open quality evidence and the source that reports it:
    a test whose latest result failed, a check whose latest value failed, an
    open module scan, or a defect at listed equipment."""
    def latest_failing(df: DataFrame, name: str, value: str, fail: str, source: str) -> DataFrame:
        recent = df.where(F.col("capture_time") >= F.lit(since))
        # A failure among rows tied at the latest time counts as failing.
        per_key = recent.groupBy(*V, name).agg(
            F.max_by((F.col(value) == fail).cast("int"),
                     F.struct("capture_time", (F.col(value) == fail).cast("int"))).alias("_f"))
        return per_key.where(F.col("_f") == 1).select(*V).distinct() \
                      .withColumn("source", F.lit(source))

    res = latest_failing(results, "result_name", "result_value_id", R.RESULT_FAIL, "result")
    chk = latest_failing(checks, "check_name", "check_value_id", R.CHECK_FAIL, "check")
    scn = facts.open_scans(scans).select(*V).distinct().withColumn("source", F.lit("scan"))
    eq = R.ZP7_EQUIPMENT
    dfc = defects.where((F.col("defect_ts") >= F.lit(since))
                        & (F.col("geraetename_nio").isin(*eq) | F.col("geraetename_io").isin(*eq))) \
        .select(*V).distinct().withColumn("source", F.lit("defect"))
    return res.unionByName(chk).unionByName(scn).unionByName(dfc)


def gate_zp7(passage_rows: DataFrame, evidence: DataFrame, since_day: _dt.date) -> DataFrame:
    """End of line ZP7: the first daily Z700 from ``since_day`` fails when the
    vehicle has any open evidence, else passes."""
    z = _first_daily_z700(passage_rows.where(F.col("plant").isin(*R.ZP7_PLANTS)
                                             & (F.col("plant_date") >= F.lit(since_day))))
    bad = evidence.select(*V).distinct().withColumn("_open", F.lit(1))
    z = z.join(bad, V, "left")
    fail = F.col("_open").isNotNull()
    return _gate(z, "ZP7", "mdatumzeit", F.when(fail, 1).otherwise(0),
                 F.when(fail, 0).otherwise(1), 1)


# ---------------------------------------------------------------- ledger

class GateInputs:
    """The shared inputs of all gates, built once per run from the tables.

    With ``first`` and ``last`` they serve the plant days from the one to the
    other: daily gates then read the passages, results and checks of those days
    only, and gates that judge a whole history that of vehicles with results in
    those days, since no other vehicle's verdict can fall on them.
    """

    def __init__(self, t: Tables, as_of: _dt.datetime = R.AS_OF, first: _dt.date | None = None,
                 last: _dt.date | None = None):
        self.t = t
        self.as_of = as_of
        self.first, self.last = first, last
        self.passages = self.recent(t.passages, "mdatumzeit")
        results = self.recent(t.test_results, "capture_time")
        histories = t.test_results
        if first is not None:
            histories = histories.join(results.select(*V).distinct(), V, "left_semi")
        self.passage_rows = P.passage_rows(self.passages, t.plant_schedule)
        self.result_rows = facts.result_rows(results, t.test_measurements, t.quality_texts, t.passages, t.plant_schedule)
        self.verdict_rows = facts.verdict_rows(histories, t.passages, t.plant_schedule)
        self.check_rows = facts.check_rows(self.recent(t.vehicle_checks, "capture_time"), t.quality_texts, t.passages,
                                           t.plant_schedule)

    def recent(self, df: DataFrame, ts: str) -> DataFrame:
        """The rows of the run's plant days; a plant day ends at most a day after its date."""
        if self.first is None:
            return df
        start, end = (_dt.datetime.combine(d, _dt.time()) for d in (self.first, self.last + _dt.timedelta(days=2)))
        return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))

    def stored(self) -> GateInputs:
        """The same inputs, written once and read back by every gate."""
        spark = self.passages.sparkSession
        place = sinks.fresh_location(spark, "gate_inputs")
        for name in ("passage_rows", "verdict_rows"):
            rows = getattr(self, name)
            sinks.overwrite_table(rows, f"{place}/{name}")
            setattr(self, name, sinks.read_back(spark, f"{place}/{name}", schema=rows.schema))
        return self

    def evidence(self) -> DataFrame:
        since = self.as_of - _dt.timedelta(days=R.EVIDENCE_DAYS)
        t = self.t
        return open_quality_evidence(t.test_results, t.vehicle_checks, t.part_scans, t.defects, since)


def history_gates(g: GateInputs) -> DataFrame:
    """Rows of the gates that judge a vehicle's whole history: all but ZP7."""
    return _united(g, [])


def all_gates(g: GateInputs, bizdate: _dt.date = R.BIZDATE) -> DataFrame:
    """Rows of all thirteen gates, with torque tallies where they apply."""
    return _united(g, [gate_zp7(g.passage_rows, g.evidence(), bizdate - _dt.timedelta(days=1))])


def _united(g: GateInputs, more: list[DataFrame]) -> DataFrame:
    parts = [
        gate_road_water(g.check_rows),
        gate_vp_measured(g.result_rows),
        gate_vp3_counted(g.passage_rows, g.verdict_rows, g.t.passages),
        gate_filling(g.passage_rows, g.verdict_rows, g.t.passages),
        gate_zp8(g.passages, g.t.plant_schedule),
        gate_zp5(g.passage_rows),
        gate_zp5a(g.passage_rows),
        gate_als(g.verdict_rows),
        gate_rolling_status(g.passage_rows),
        gate_rolling_results(g.verdict_rows),
        *more,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("*", *[F.lit(None).cast("bigint").alias(c)
                            for c in ("torque_bhg", "torque_hg", "torque_zs")])
    return out.unionByName(gate_torque(g.verdict_rows, g.passage_rows))


def gate_ledger(g: GateInputs, bizdate: _dt.date = R.BIZDATE) -> DataFrame:
    """Ledger rows of all gates for the plant days of ``g``, by default from
    ``bizdate - 1`` to the reporting day, with the slice on the plant clock and
    the vehicle's model series."""
    first = g.first or bizdate - _dt.timedelta(days=1)
    rows = _united(g, [gate_zp7(g.passage_rows, g.evidence(), first)]).where(
        (F.col("plant_date") >= F.lit(first)) & (F.col("plant_date") <= F.lit(g.last or g.as_of.date())))
    rows = rows.withColumn("plant_time_slice", clock.plant_clock_slice("capture_time", "day_start"))
    order_of = (g.t.passages.where(F.col("knr1").isNotNull())
                .groupBy(*V).agg(F.max("knr1").alias("knr1")))
    with_order = rows.join(order_of, V, "left")
    with_order = J.attach_order(with_order, g.t.vehicle_orders, ["modell"])
    with_model = J.lookup_model(with_order, g.t.model_catalog)
    return with_model.select(*GATE_COLUMNS, "plant_time_slice", "code_6", "series_name",
                             "torque_bhg", "torque_hg", "torque_zs")


def yield_rollup(ledger: DataFrame) -> DataFrame:
    """Counters summed per plant, plant day, gate and slice.

    A failure may be booked in another slice than the total it belongs to, so a
    yield only makes sense over the sums of whole days.
    """
    return ledger.groupBy("plant", "plant_date", "checkpoint", "plant_time_slice").agg(
        *[F.sum(c).alias(c) for c in ("bhg", "hg", "zs", "torque_bhg", "torque_hg", "torque_zs")])


def refresh_ledger(store: Releases, t: Tables, first: _dt.date, last: _dt.date,
                   as_of: _dt.datetime = R.AS_OF) -> tuple[DataFrame, DataFrame]:
    """Brings the stored ledger and its roll-up up to date for some plant days and returns both.

    Both tables are kept by plant day and change together; other days are
    neither read nor written.  After a late delivery, start at its first day.
    """
    ledger = gate_ledger(GateInputs(t, as_of, first, last).stored())
    days = [str(first + _dt.timedelta(days=k)) for k in range((last - first).days + 1)]
    entries = store.stage("gate_ledger", ledger.withColumn(PART, F.col("plant_date").cast("string")), days)
    rollup = yield_rollup(store.staged(entries, ledger.schema))
    entries += store.stage("yield_rollup", rollup.withColumn(PART, F.col("plant_date").cast("string")), days)
    store.commit(entries)
    return store.read("gate_ledger", ledger.schema), store.read("yield_rollup", rollup.schema)


def first_pass_yield_checks(road_water: DataFrame) -> DataFrame:
    """Road and water first-pass yield per plant, plant day, gate and slice."""
    df = road_water.withColumn("plant_time_slice",
                               clock.plant_clock_slice("capture_time", "day_start"))
    agg = df.groupBy("plant", "plant_date", "checkpoint", "plant_time_slice").agg(
        F.sum("bhg").cast("bigint").alias("bhg"), F.sum("hg").cast("bigint").alias("hg"),
        F.sum("zs").cast("bigint").alias("zs"))
    return agg.withColumn("fpy", F.when(F.col("zs") != 0, F.col("hg") / F.col("zs")))


# ---------------------------------------------------------------- jobs

def _gate_job(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(GateInputs(Tables(spark, root))).select(*GATE_COLUMNS)
    job.__name__ = fn.__name__ + "_job"
    job.__doc__ = fn.__doc__
    return job


gate_road_water_job = _gate_job(lambda g: gate_road_water(g.check_rows))
gate_vp_measured_job = _gate_job(lambda g: gate_vp_measured(g.result_rows))
gate_vp3_counted_job = _gate_job(lambda g: gate_vp3_counted(g.passage_rows, g.verdict_rows, g.t.passages))
gate_filling_job = _gate_job(lambda g: gate_filling(g.passage_rows, g.verdict_rows, g.t.passages))
gate_zp8_job = _gate_job(lambda g: gate_zp8(g.t.passages, g.t.plant_schedule))
gate_zp5_job = _gate_job(lambda g: gate_zp5(g.passage_rows))
gate_zp5a_job = _gate_job(lambda g: gate_zp5a(g.passage_rows))
gate_als_job = _gate_job(lambda g: gate_als(g.verdict_rows))
gate_rolling_status_job = _gate_job(lambda g: gate_rolling_status(g.passage_rows))
gate_rolling_results_job = _gate_job(lambda g: gate_rolling_results(g.verdict_rows))
gate_zp7_job = _gate_job(lambda g: gate_zp7(g.passage_rows, g.evidence(),
                                            R.BIZDATE - _dt.timedelta(days=1)))


def gate_torque_job(spark: SparkSession, root: str) -> DataFrame:
    g = GateInputs(Tables(spark, root))
    return gate_torque(g.verdict_rows, g.passage_rows).select(
        *GATE_COLUMNS, "torque_bhg", "torque_hg", "torque_zs")


def open_quality_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    return GateInputs(Tables(spark, root)).evidence()


def _ledger_run(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The scheduled run: rewrites the plant days from the one before the business date to the reporting day."""
    store = Releases(spark, sinks.fresh_location(spark, "gate_ledger"))
    return refresh_ledger(store, Tables(spark, root), R.BIZDATE - _dt.timedelta(days=1), R.AS_OF.date())


def gate_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ledger's recent plant days and reads them back."""
    return _ledger_run(spark, root)[0]


def yield_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolls the ledger up and truncate-reloads the serving copy in batches."""
    rollup = _ledger_run(spark, root)[1]
    target = sinks.fresh_location(spark, "yield_rollup")
    sinks.serving_reload(rollup, target, batchsize=10_000)
    return sinks.read_back(spark, target, schema=rollup.schema)


def first_pass_yield_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Road and water yield, truncate-reloaded into the serving copy in batches of 10,000."""
    g = GateInputs(Tables(spark, root))
    fpy = first_pass_yield_checks(gate_road_water(g.check_rows))
    target = sinks.fresh_location(spark, "first_pass_yield_checks")
    sinks.serving_reload(fpy, target, batchsize=10_000)
    return sinks.read_back(spark, target, schema=fpy.schema)
