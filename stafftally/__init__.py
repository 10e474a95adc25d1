"""Staff activity reporting on Spark: data entry by staff member, agency and report month."""

from stafftally.period import ReportingPeriod
from stafftally.specs import (
    PERSON,
    POSITION,
    STANDARD_MODULES,
    ModuleSpec,
    RosterLayout,
)

__all__ = [
    "PERSON",
    "POSITION",
    "STANDARD_MODULES",
    "ModuleSpec",
    "ReportingPeriod",
    "RosterLayout",
]
