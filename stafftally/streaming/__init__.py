"""Streaming jobs that incrementally update tables as files arrive. Safe to stop at any time."""

from stafftally.streaming.counts import CollaboratorCounts, OwnerMonthCounts
from stafftally.streaming.job import StreamJob
from stafftally.streaming.nightly import LatestRecords, NightlyIntake, ZeroEntryWatch
from stafftally.streaming.pairing import CollaboratorPairing
from stafftally.streaming.readiness import WorkbookReadiness
from stafftally.streaming.sittings import EntrySittings

__all__ = [
    "CollaboratorCounts",
    "CollaboratorPairing",
    "EntrySittings",
    "LatestRecords",
    "NightlyIntake",
    "OwnerMonthCounts",
    "StreamJob",
    "WorkbookReadiness",
    "ZeroEntryWatch",
]
