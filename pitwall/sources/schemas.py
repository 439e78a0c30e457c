"""Declared schemas of the input tables and of the ingested lap table.

Durations and session clocks are ``bigint`` microseconds, wall clocks are
``timestamp_ntz``. Reading with these schemas avoids inference on every file
and lets a mismatching file be rejected instead of silently widening types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LAP_FIELDS = [
    ("event_id", _L), ("Time", _L), ("Driver", _S), ("DriverNumber", _S), ("LapTime", _L),
    ("LapNumber", _I), ("Stint", _I), ("PitOutTime", _L), ("PitInTime", _L),
    ("Sector1Time", _L), ("Sector2Time", _L), ("Sector3Time", _L),
    ("Sector1SessionTime", _L), ("Sector2SessionTime", _L), ("Sector3SessionTime", _L),
    ("SpeedI1", _D), ("SpeedI2", _D), ("SpeedFL", _D), ("SpeedST", _D),
    ("IsPersonalBest", _B), ("Compound", _S), ("TyreLife", _I), ("FreshTyre", _B), ("Team", _S),
    ("LapStartTime", _L), ("LapStartDate", T.TimestampNTZType()), ("TrackStatus", _S),
    ("Position", _I), ("Deleted", _B), ("DeletedReason", _S), ("FeedGenerated", _B),
    ("IsAccurate", _B),
]
LAP_SCHEMA = _struct(LAP_FIELDS)

CALENDAR_SCHEMA = _struct([
    ("event_id", _L), ("Season", _I), ("RoundNumber", _I), ("EventName", _S),
    ("EventDate", T.TimestampNTZType()), ("EventFormat", _S), ("Laps", _I),
])

TELEMETRY_SCHEMA = _struct([
    ("event_id", _L), ("Driver", _S), ("SessionTime", _L), ("Speed", _D),
    ("Throttle", _D), ("Brake", _B), ("nGear", _I),
])

# Column order of an ingested lap: the raw lap columns with race context in front.
INGESTED_COLUMNS = [
    "event_id", "Season", "RoundNumber", "GrandPrix", "Driver", "DriverNumber", "LapNumber",
    "Time", "LapTime", "LapTimeSeconds", "Stint", "PitOutTime", "PitInTime",
    "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound", "TyreLife",
    "FreshTyre", "Team", "LapStartTime", "LapStartDate", "TrackStatus", "Position",
    "Deleted", "DeletedReason", "FeedGenerated", "IsAccurate",
]

ANNOTATION_COLUMNS = ["Round", "stint_lap", "RacePct"] + [f"TS_{d}" for d in range(1, 8)]
ANNOTATED_COLUMNS = INGESTED_COLUMNS + ANNOTATION_COLUMNS

# Columns the cleaning step drops once they have served their rules.
CLEANING_DROPPED = ["PitOutTime", "PitInTime", "Deleted", "DeletedReason", "FeedGenerated",
                    "TS_3", "TS_4", "TS_5", "TS_6", "TS_7"]
CLEAN_COLUMNS = [c for c in ANNOTATED_COLUMNS if c not in CLEANING_DROPPED]

TABLE_SCHEMAS = {
    "lap_times": LAP_SCHEMA,
    "race_calendar": CALENDAR_SCHEMA,
    "car_telemetry": TELEMETRY_SCHEMA,
    "season_laps": LAP_SCHEMA,
    "season_calendar": CALENDAR_SCHEMA,
    "season_telemetry": TELEMETRY_SCHEMA,
}

_LAP_TYPES = dict(LAP_FIELDS)
_CONTEXT_TYPES = {"Season": _I, "RoundNumber": _I, "GrandPrix": _S, "LapTimeSeconds": _D}
INGESTED_SCHEMA = _struct([(c, _LAP_TYPES.get(c) or _CONTEXT_TYPES[c]) for c in INGESTED_COLUMNS])
