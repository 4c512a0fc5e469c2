"""Plant rules held as configuration.

Every constant that decides how a shop-floor row is classified lives here, so a
site can be added or a checkpoint renamed without touching the operators.  The
operators take these structures as arguments and default to the preset below.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Reporting instant of the bundled presets; production runs pass their own.
AS_OF = _dt.datetime(2025, 2, 1, 0, 0, 0)
BIZDATE = _dt.date(2025, 1, 31)

VEHICLE = ("werk", "spj", "kanr")
ORDER = ("werk", "spj", "knr")

# Series name given to model codes the catalog does not know.
DEFAULT_SERIES = "OTHERS"


@dataclass(frozen=True)
class PlantRule:
    """One row of the site-to-plant table; the first matching rule wins.

    ``op`` is ``always``, ``equals``, ``endswith`` or ``contains`` applied to
    ``column``; a rule may list several values, any of which matches.
    """

    werk: str
    plant: str
    op: str = "always"
    column: str | None = None
    values: tuple[str, ...] = ()


# Site code, condition and plant, in the order in which they are tried.
PLANT_RULES: tuple[PlantRule, ...] = (
    PlantRule("CS", "CPC"),
    PlantRule("C6", "CPH1", "endswith", "anlbgr3", ("H",)),
    PlantRule("C6", "CPH2", "endswith", "anlbgr3", ("J", "K")),
    PlantRule("C2", "CPN"),
    PlantRule("C5", "CPY", "equals", "werk0", ("C5",)),
    PlantRule("78", "CPA2", "contains", "fanlage2", ("CP2",)),
    PlantRule("78", "CPA3", "contains", "fanlage2", ("CP3",)),
    PlantRule("78", "CPM", "contains", "fanlage2", ("MEB",)),
)

# Checkpoints kept by the enriched passage fact.
FACT_CHECKPOINTS = (
    "A700", "R100", "R480", "R500", "R700", "L000", "L100", "L480", "L500", "L800",
    "M100", "M7X0", "M795", "M800", "M810", "Z700", "Q705", "Q710", "Q800", "Q801",
    "Z800", "Z897", "Z898", "Z89X", "Z900", "V900",
)

# Checkpoints kept by the ten-minute fixed passage fact.
FIXED_FACT_CHECKPOINTS = (
    "A700", "R100", "R500", "R700", "L000", "L100", "L500", "L800", "M100", "M7X0",
    "Z700", "Z897", "Z898", "Z900", "V900",
)

# Reporting name of a checkpoint; unlisted checkpoints have none.
REPORTING_NAMES = {
    "R500": "ZP5", "L500": "ZP5A", "M100": "M01", "Z700": "ZP7",
    "Z897": "Z89X", "Z898": "Z89X", "Z89X": "Z89X", "Z900": "ZP8", "V900": "V900",
}

# Shop letter of a checkpoint: A assembly, B body, P paint.
SHOPS = {
    "M000": "A", "M100": "A", "Z700": "A", "Z900": "A", "V900": "A",
    "Z897": "A", "Z898": "A", "Z89X": "A",
    "R100": "B", "R500": "B",
    "L100": "P", "L500": "P", "L800": "P",
}

SHIP_CHECKPOINT = "V900"
DIVERSION_CHECKPOINTS = ("Z897", "Z898", "Z89X")

# Milestones of the work-in-progress snapshot: checkpoint and output column.
MILESTONES = (
    ("R100", "r1_time"), ("R500", "zp5_time"), ("L000", "l000_time"),
    ("L100", "l100_time"), ("L500", "zp5a_time"), ("L800", "l800_time"),
    ("M100", "m1_time"), ("Z700", "zp7_time"), ("M7X0", "m7x0_time"),
    ("Z900", "zp8_time"), ("V900", "v900_time"),
)
# Milestone columns left empty for some plants.
MILESTONE_BLANKS = {"m7x0_time": ("CPA3", "CPY"), "l100_time": ("CPH1",)}

# Volume labels; Z700 and Z900 lose theirs on orders of the excluded type.
VOLUME_CHECKPOINTS = ("R100", "R500", "L100", "L500", "M100", "Z700", "Z897", "Z898", "Z900", "V900")
VOLUME_LABELS = {"M100": "M01", "R100": "R1", "R500": "R8", "L100": "L1", "L500": "L5", "V900": "V900"}
VOLUME_TYPED_LABELS = {"Z700": "Z7", "Z900": "Z8"}
VOLUME_EXCLUDED_TYPE = "743"

# Standard route of a vehicle through the shops.
STANDARD_ROUTE = ("R100", "R500", "R700", "L000", "L100", "L500", "L800", "M100", "M7X0", "Z700", "Z900", "V900")


@dataclass(frozen=True)
class OptionTransfer:
    """An order option that credits a finished vehicle to another plant.

    The rule applies from ``start`` (inclusive) to ``end`` (exclusive) on the
    passage date; ``None`` leaves a side open.
    """

    werk: str
    code: str
    plant: str | None
    start: _dt.date | None = None
    end: _dt.date | None = None


# Built-in option transfers, in priority order per site.
OPTION_TRANSFERS: tuple[OptionTransfer, ...] = (
    OptionTransfer("78", "SE2", "CPH1"),
    OptionTransfer("78", "SV3", "CPH1"),
    OptionTransfer("78", "SE3", "CPC"),
    OptionTransfer("78", "SV6", "CPC"),
    OptionTransfer("C2", "SE1", "CPA2", None, _dt.date(2025, 1, 1)),
    OptionTransfer("C2", "SE1", "CPA3", _dt.date(2025, 1, 1), None),
    OptionTransfer("C2", "SE2", "CPH1", _dt.date(2025, 1, 1), None),
    OptionTransfer("C2", "SE3", "CPY"),
)
TRANSFER_CHECKPOINTS = ("Z900", "V900")

# Priority lists of the transfer-code table (the order table's own view).
TRANSFER_CODE_PRIORITY = {"78": ("SE2", "SV3", "SE3", "SV6"), "C2": ("SE1", "SE3")}

# Fixed minutes after midnight at which each plant's production day starts.
DAY_OFFSET_MINUTES = {"CPC": 330, "CPH1": 360, "CPH2": 360, "CPN": 390, "CPY": 300,
                      "CPA2": 300, "CPA3": 300, "CPM": 300}

# Plant recoding of result and check facts: CPH1 reports as CPH2.
RESULT_PLANT_RECODE = {"CPH1": "CPH2"}

# CPA3 lines by checkpoint and station group.
CPA3_LINES = {
    ("R100", "IR11"): "PFA3 L1", ("R100", "IR12"): "PFA3 L2",
    ("R500", "IR52"): "PFA3 L1", ("R500", "IR51"): "PFA3 L2",
}
CPA3_ASSEMBLY_LINES = {"IM11": "PFA3 L1", "IM12": "PFA3 L2"}


# ---------------------------------------------------------------- quality gates

# Road and Water checks: (plant, check_name) -> gate.
CHECK_GATES = {
    ("CPM", "CHK0101"): "Road", ("CPH2", "CHK0205"): "Road",
    ("CPC", "CHK0301"): "Road", ("CPY", "CHK0307"): "Road",
    ("CPM", "CHK0102"): "Water", ("CPH2", "CHK0210"): "Water",
    ("CPC", "CHK0307"): "Water", ("CPY", "CHK0412"): "Water",
}
# Gates that count only some check values.
CHECK_GATE_VALUES = {("CPH2", "Road"): ("2", "4"), ("CPH2", "Water"): ("2", "4"), ("CPC", "Road"): ("2", "4")}
CHECK_FAIL = "4"

RESULT_PASS = "10"
RESULT_FAIL = "13"
MEASURED_PASS = "DLQ"
MEASURED_FAIL = "dlq"

# Measured bench gates: gate -> (measurement ids, plants); CPM adds extra ids.
VP_TEST = "000800"
VP_GATES = {
    "VP1": {"ids": ("110",), "extra": {"CPM": ("150",)}, "plants": None, "excluded": ("CPN",)},
    "VP2": {"ids": ("510",), "extra": {"CPM": ("520",)}, "plants": None, "excluded": ("CPN",)},
    "VP3": {"ids": ("700",), "extra": {}, "plants": ("CPY", "CPC", "CPA3", "CPH2"), "excluded": ()},
}
# Plants and gates where a failed measurement also counts as a pass.
VP_DOUBLE_COUNT = {("CPM", "VP1"), ("CPM", "VP2")}

VP3_COUNTED_PLANTS = ("CPA2", "CPM")
VP3_COUNTED_TEST = "000700"
FILLING_DEVICE_MARK = "FL"

# Final inspection: plant -> (entry checkpoints, entry needs a listed device,
# reject checkpoints, reject needs a listed device).
ZP8_RULES = {
    "CPN": (("M800", "M810"), False, ("Z800", "Q800"), False),
    "CPY": (("M795", "M800"), True, ("Z800", "Q800"), True),
    "CPC": (("M795", "M800"), False, ("Z800", "Q801"), True),
    "CPA2": (("M795",), True, ("Z800", "Q801"), True),
    "CPA3": (("M795",), True, ("Z800", "Q800"), True),
    "CPM": (("M795",), True, ("Z800", "Q800"), True),
    "CPH1": (("M800",), False, ("Z800", "Q801"), False),
    "CPH2": (("M800",), False, ("Z800", "Q801"), False),
}
ZP8_DEVICE_SUFFIXES = ("_01", "_02")

ZP5A_PLANTS = ("CPM", "CPA3", "CPH2", "CPC", "CPY")
ALS_SUFFIXES = ("258", "259", "701", "2813")
ALS_PLANTS = ("CPM", "CPH2", "CPC", "CPY")
ROLLING_SUFFIXES = ("702", "298")
ROLLING_PLANTS = ("CPM", "CPH2", "CPA2", "CPC", "CPY")
ROLLING_STATUS_PLANTS = ("CPA3",)
ZP7_PLANTS = ("CPM", "CPH2", "CPC", "CPY")
ZP7_EQUIPMENT = ("QS1", "QS2", "QS3")
EVIDENCE_DAYS = 45

# Bolt tests by plant: name contains '-', contains '_VW', or is ten characters ending 'D'.
BOLT_DASH_PLANTS = ("CPA2", "CPA3", "CPY", "CPC", "CPM", "CPH2")
BOLT_VW_PLANTS = ("CPA2", "CPA3", "CPY", "CPC")
BOLT_TEN_D_PLANTS = ("CPM",)

# Open-scan codes that close a module.
CLOSING_SCAN_CODES = ("HV", "AV", "HA")


# ---------------------------------------------------------------- spacing rules

@dataclass(frozen=True)
class SpacingRule:
    """A stream of constrained vehicles on one line.

    A vehicle belongs to the stream when its trimmed model code is listed, or
    when its option string holds ``option`` (and, with both given, when both
    hold).  ``min_gap`` is the smallest allowed distance in line positions.
    """

    name: str
    models: tuple[str, ...] = ()
    option: str | None = None
    min_gap: int | None = None


CPA3_SPACING_RULES: tuple[SpacingRule, ...] = (
    SpacingRule("gap2", ("BA12C4", "BA12C5"), min_gap=2),
    SpacingRule("gap5", ("BE44M1", "BE44M2"), min_gap=5),
    SpacingRule("gap1", ("CA11U1",), min_gap=1),
    SpacingRule("1X1", option="1X1"),
)

# Option with a spacing stream of its own at CPH.
CPH_SPACING_OPTION = "1X1"

SPACING_OPTIONS = ("1X1", "3FA", "8IV")
SPACING_DAYS = 60


# ---------------------------------------------------------------- shifts

# Shift plant by plant code; PFH2 shifts of shop PFHB belong to CPH1.
SHIFT_PLANTS = {"PFM": "CPM", "PFA2": "CPA2", "PFA3": "CPA3", "PFH1": "CPH1", "PFH2": "CPH2",
                "PFY": "CPY", "PFN": "CPN", "PFC": "CPC"}
SHIFT_SHOP_OVERRIDES = {"PFHB": ("CPH1", "PFH1")}
SHIFT_LINE_SHOPS = {"PFA3A1": "PFA3 L1", "PFA3B1": "PFA3 L1", "PFA3A2": "PFA3 L2", "PFA3B2": "PFA3 L2"}
# Marker characters removed from shift names: anywhere, and except in first place.
SHIFT_NAME_STRIP_ANYWHERE = "*/~&@#"
SHIFT_NAME_STRIP_INNER = "=ABCLT"
SHIFT_BREAK_HOURS = 0.5
SHIFT_BREAK_OVER_HOURS = 4.0
SHIFT_OUTPUT_CHECKPOINTS = {"M100": "A", "R100": "B", "L100": "P"}
