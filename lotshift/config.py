"""Rule parameters of the change-of-use analysis.

Every literal the analysis depends on (borough, focus neighborhoods, class
lists, thresholds, stock year) lives here as a field of :class:`Rules`, so a
caller can rerun the reports for another borough, year or set of zones without
touching the plans.  Two presets exist:

* ``SCRIPT`` - the full rule set: zero building areas are treated as unknown
  before the site totals, the conversion gate tests area change, residential
  size and building year, and the share report uses the lenient office area.
* ``NOTEBOOK`` - the lighter variant: no zero-area step, the gate only asks for
  a standing office-to-residential transition, the share numerator is the
  residential area of the listed sites and event areas come from the first
  residential row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Borough codes as delivered and the borough digit each one stands for.
BOROUGH_DIGITS = (("MN", "1"), ("BX", "2"), ("BK", "3"), ("QN", "4"), ("SI", "5"))

# Neighborhoods the reports are restricted to.
FOCUS_ZONES = ("Financial District", "Tribeca", "Civic Center", "Midtown")

# Building classes outside group O that still count as office classes.
OFFICE_CLASSES_OUTSIDE_O = ("RB", "RC", "R5")

# Class groups whose classes are residential without further test.
RESIDENTIAL_GROUPS = ("C", "D")

# Group R classes that are not residential (condominium office, retail,
# garage, storage and similar units).
NON_RESIDENTIAL_R_CLASSES = ("RA", "R5", "RB", "RC", "RG", "RH", "RI", "RK", "RW", "RS")

# Class groups kept in the conversion history.
HISTORY_GROUPS = ("C", "D", "O", "R")

# Use categories assigned to each row of a changed site.
OFF, RES, OTHER = "OFF", "RES", "OTHER"


@dataclass(frozen=True)
class Rules:
    """Parameters of the conversion analysis; defaults reproduce the full rule set."""

    preset: str = "script"
    borough: str = "MN"
    focus_zones: tuple[str, ...] = FOCUS_ZONES
    stock_year: int = 2017
    # Residential test: more than this many units or square feet.
    min_res_units: int = 2
    min_res_area: float = 2500.0
    # Conversion gate.
    max_area_change: float = 0.5
    min_res_median: float = 75000.0
    built_after: int = 2003
    # Variant switches.
    null_zero_areas: bool = True
    full_gate: bool = True
    repair_stock_coords: bool = True
    share_uses_res_area: bool = False
    strict_office_bldg_area: bool = False
    event_area_is_median: bool = True
    # Opt-in fixes of known weaknesses of the rule set; off by default.
    repair_null_area: bool = False
    repair_office_area: bool = False

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


SCRIPT = Rules()

NOTEBOOK = Rules(
    preset="notebook",
    null_zero_areas=False,
    full_gate=False,
    repair_stock_coords=False,
    share_uses_res_area=True,
    strict_office_bldg_area=True,
    event_area_is_median=False,
)

PRESETS = {"script": SCRIPT, "notebook": NOTEBOOK}


def preset(name: str) -> Rules:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown preset {name!r}; choose one of {sorted(PRESETS)}") from None
