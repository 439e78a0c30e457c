"""Race reports and traffic features on a few invented laps, with results worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from pitwall.operators import cleaning, features, pits, reports, tyres

SECOND = 1_000_000
FLAGS = [f"TS_{d}" for d in range(1, 8)]


def laps_of(spark, rows, columns):
    return spark.createDataFrame([(2024, "Here", *r) for r in rows], "Season int, GrandPrix string, " + columns)


def test_dirty_air_and_pack_count(spark):
    # Sector clocks in seconds. On lap 1, B is 1.5 s behind A at every line and C 2 s behind B at the last one only; D has no clocks.
    clocks = [("A", 1, 10, 20, 30), ("B", 1, 11.5, 21.5, 31.5), ("C", 1, 15, 25, 33.5), ("D", 1, None, None, None), ("A", 2, 31, 41, 51)]
    laps = laps_of(spark, [(d, n, *[None if t is None else int(t * SECOND) for t in ts]) for d, n, *ts in clocks],
                   "Driver string, LapNumber int, Sector1SessionTime long, Sector2SessionTime long, Sector3SessionTime long")
    got = {(r.Driver, r.LapNumber): r for r in features.pack_count(features.dirty_air(laps)).collect()}
    endless = float("inf")
    want = {("A", 1): (endless, endless, endless, 0, 2), ("B", 1): (1.5, 1.5, 1.5, 1, 2), ("C", 1): (3.5, 3.5, 2.0, 1, 2),
            ("D", 1): (endless, endless, endless, 0, 2), ("A", 2): (endless, endless, endless, 0, 0)}
    assert {k: (r.GapAhead_S1, r.GapAhead_S2, r.GapAhead_S3, r.DirtyAir, r.PackCount_S3) for k, r in got.items()} == want


def test_pit_stops(spark):
    # Pit entry and exit in seconds, and whether the lap is neutralised.
    rows = [("A", 1, 100, None, False), ("A", 2, None, 122.5, False),    # a stop of 22.5 s
            ("B", 1, 100, None, False), ("B", 3, None, 120, False),      # the lap after the in-lap is missing
            ("C", 1, 100, None, False), ("C", 2, None, 120, True),       # comes out behind the safety car
            ("D", 1, 100, None, False), ("D", 2, None, 160, False),      # a minute is a repair, not a stop
            ("E", 1, 100, None, False), ("E", 2, 200, 120, False), ("E", 3, None, 221, False)]
    laps = laps_of(spark, [(d, n, "T", *[None if t is None else int(t * SECOND) for t in (i, o)], neutral) for d, n, i, o, neutral in rows],
                   "Driver string, LapNumber int, Team string, PitInTime long, PitOutTime long, TS_4 boolean")
    laps = laps.withColumns({c: F.lit(False) for c in FLAGS if c != "TS_4"})
    got = sorted((r.Driver, r.LapNumber, r.duration_s) for r in pits.pit_stops(laps).collect())
    assert got == [("A", 1, 22.5), ("E", 1, 20.0), ("E", 2, 21.0)]


def test_neutralised_spans(spark):
    # Lap 3 is neutralised for one driver only; lap 6 does not exist, so laps 5 and 7 are apart. A yellow flag (2) does not count.
    rows = [("A", 1, "1"), ("A", 2, "4"), ("A", 3, "1"), ("B", 3, "16"), ("A", 4, "2"), ("A", 5, "5"), ("A", 7, "67"), ("A", 8, None)]
    laps = cleaning.add_track_status_flags(laps_of(spark, rows, "Driver string, LapNumber int, TrackStatus string"))
    assert sorted((r.start_lap, r.end_lap) for r in reports.neutralised_spans(laps).collect()) == [(2, 3), (5, 5), (7, 7)]


def test_finishing_order(spark):
    # B starts the last lap before A; C is a lap down; D has no clock and comes after A; E retired at 80 of 100.
    rows = [("A", 100, 1.0, 50), ("B", 100, 1.0, 40), ("C", 99, 0.99, 10), ("D", 100, 1.0, None), ("E", 80, 0.8, 5), ("F", 90, 0.9, 1)]
    final = laps_of(spark, rows, "Driver string, LapNumber int, RacePct double, LapStartTime long")
    got = {r.Driver: r.FinalPos for r in reports.finishing_order(final).collect()}
    assert got == {"B": 1, "A": 2, "D": 3, "C": 4, "F": 5}


def test_participation(spark):
    # Two of three rounds are exactly two thirds: part of the season.
    rows = [("A", 1), ("A", 1), ("A", 2), ("A", 3), ("B", 1), ("B", 3), ("C", 2)]
    got = {r.Driver: (r.rounds, r.max_round, r.part_season, r.label) for r in
           reports.participation(laps_of(spark, rows, "Driver string, Round int")).collect()}
    assert got == {"A": (3, 3, False, "A"), "B": (2, 3, True, "B*"), "C": (1, 3, True, "C*")}


def test_rounds_by_name_and_by_date(spark):
    rows = [(2024, "Zed", datetime(2024, 3, 1)), (2024, "Zed", datetime(2024, 3, 2)), (2024, "Able", datetime(2024, 5, 1)),
            (2024, "Moor", None), (2024, "Bay", datetime(2024, 4, 1)), (2025, "Able", datetime(2025, 1, 1))]
    laps = spark.createDataFrame(rows, "Season int, GrandPrix string, LapStartDate timestamp_ntz")
    rounds = lambda by: {(r.Season, r.GrandPrix): r.Round for r in cleaning.race_rounds(laps, by).collect()}
    assert rounds("name") == {(2024, "Able"): 1, (2024, "Bay"): 2, (2024, "Moor"): 3, (2024, "Zed"): 4, (2025, "Able"): 1}
    assert rounds("date") == {(2024, "Zed"): 1, (2024, "Bay"): 2, (2024, "Able"): 3, (2024, "Moor"): 4, (2025, "Able"): 1}


def test_compound_deltas_of_best_and_median_laps(spark):
    rows = [("SOFT", 0.1), ("SOFT", 0.5), ("SOFT", 0.6), ("MEDIUM", 0.4), ("MEDIUM", 0.8), ("MEDIUM", None)]
    laps = laps_of(spark, rows, "Compound string, adjusted double")
    best, usual = tyres.compound_deltas(laps).first(), tyres.compound_deltas(laps, F.median).first()
    assert abs(best.soft_minus_medium + 0.3) < 1e-12 and abs(usual.soft_minus_medium + 0.1) < 1e-12
    assert best.medium_minus_hard is None and usual.HARD is None
