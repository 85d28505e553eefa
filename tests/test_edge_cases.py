"""Hand-worked cases for the null, tie, frame and boundary rules."""

from __future__ import annotations

import decimal

from paddock import jobs
from paddock.functions.durations import duration_text_seconds, format_duration_seconds
from paddock.plans import race_analysis, reports, season_analysis, session_feed, timing_feed
from tests.rows import result_row, schedule_row, table, ts

AS_OF = "2026-07-01T00:00:00Z"


def _schedule(spark, rounds, season=2025):
    return table(spark, "event_schedule", [schedule_row(1, season, r, f"{season}-03-0{r}T10:00:00+00:00")
                                           for r in rounds])


def _results(spark, rows, rounds=range(1, 6)):
    res = session_feed.complete_race_results(table(spark, "classified_results", rows), _schedule(spark, rounds),
                                             AS_OF)
    return res


def test_rolling_form_spans_missed_rounds(spark):
    rows = [result_row(r, "AAA", p) for r, p in zip(range(1, 6), [2.0, 1.0, None, 1.0, 16.0])]
    out = reports.driver_rolling_form(_results(spark, rows)).orderBy("round").collect()
    assert [r.rolling_3race_avg_position for r in out] == [decimal.Decimal(x) for x in ("2.00", "1.50", "1.33", "6.00")]


def test_cumulative_points_share_round_total_across_teams(spark):
    rows = [result_row(1, "AAA", 1.0, "T1", 10.0), result_row(2, "AAA", 3.0, "T1", 4.0),
            result_row(2, "AAA", 2.0, "T2", 6.0)]
    pts = session_feed.driver_points_per_round(_results(spark, rows))
    out = reports.cumulative_championship_points(pts).orderBy("round", "team").collect()
    assert [r.cumulative_points for r in out] == [10.0, 20.0, 20.0]


def test_consistency_ranks_rounded_deviation_with_gaps(spark):
    rows = []
    for code, finishes in {"AAA": [1, 2, 3, 4, 5], "BBB": [6, 7, 8, 9, 10], "CCC": [1, 3, 5, 7, 9],
                           "DDD": [1, 2, 3, 4]}.items():
        rows += [result_row(r, code, float(p)) for r, p in enumerate(finishes, start=1)]
    out = {r.driver: r for r in reports.driver_consistency_ranking(_results(spark, rows)).collect()}
    assert set(out) == {"AAA", "BBB", "CCC"}
    assert [str(out[c].finish_stddev) for c in ("AAA", "BBB", "CCC")] == ["1.58", "1.58", "3.16"]
    assert [out[c].consistency_rank for c in ("AAA", "BBB", "CCC")] == [1, 1, 3]


def test_places_gained_uses_qualifying_position(spark):
    res = _results(spark, [result_row(1, "AAA", 20.0, grid=5.0), result_row(1, "BBB", 1.0)])
    q = table(spark, "qualifying_times", [{"DriverNumber": 1, "Abbreviation": "AAA", "FullName": "A",
                                           "TeamName": "Team A", "Position": 3.0, "SeriesId": 1, "Season": 2025,
                                           "Round": 1}])
    qual = session_feed.qualifying_results(q, _schedule(spark, [1]), AS_OF)
    out = reports.qualifying_vs_race_delta(res, qual).collect()
    assert [(r.driver, r.places_gained) for r in out] == [("AAA", -17.0)]


def test_momentum_counts_round_numbers_not_rows(spark):
    rows = [result_row(r, "AAA", 1.0, "T1", 10.0) for r in (1, 2, 4, 5)]
    pts = session_feed.driver_points_per_round(_results(spark, rows))
    standings = table(spark, "team_standings", [
        {"SeriesId": 1, "Season": 2025, "position": 1, "positionText": "1", "points": 40.0, "wins": 4,
         "constructorId": "t1", "constructorUrl": "u", "constructorName": "T1", "constructorNationality": "n"},
        {"SeriesId": 1, "Season": 2025, "position": 2, "positionText": "2", "points": 0.0, "wins": 0,
         "constructorId": "t2", "constructorUrl": "u", "constructorName": "T2", "constructorNationality": "n"}])
    out = {r.team: r.points_last_3_rounds for r in reports.constructor_momentum(pts, standings).collect()}
    assert out == {"T1": 20.0, "T2": None}


def test_started_events_cutoff_is_strict_and_keeps_null_format(spark):
    sched = table(spark, "event_schedule", [
        schedule_row(1, 2026, 1, "2026-06-30T23:59:59+00:00"),
        schedule_row(1, 2026, 2, "2026-07-01T00:00:00+00:00"),
        schedule_row(1, 2026, 3, "2026-05-01T00:00:00+00:00", fmt=None),
        schedule_row(1, 2026, 0, "2026-02-01T00:00:00+00:00", fmt="testing")])
    rounds = sorted(r.RoundNumber for r in session_feed.started_events(sched, AS_OF).collect())
    assert rounds == [1, 3]


def _sessions(spark):
    base = {"series_id": 1, "year": 2025, "gmt_offset": "+00:00:00", "session_type": "Race"}
    rows = [
        {**base, "session_key": 1, "meeting_key": 10, "session_name": "RACE",
         "date_start": "2025-03-01T10:00:00+00:00", "date_end": "2025-03-01T12:00:00+00:00", "rec_no": 1},
        {**base, "session_key": 2, "meeting_key": 11, "session_name": "Sprint",
         "date_start": "2025-03-02T10:00:00+00:00", "date_end": "2025-03-02T11:00:00+00:00", "rec_no": 2},
        {**base, "session_key": 3, "meeting_key": 12, "session_name": "Race", "is_cancelled": True,
         "date_start": "2025-03-03T10:00:00+00:00", "date_end": "2025-03-03T12:00:00+00:00", "rec_no": 3},
        {**base, "session_key": 4, "meeting_key": 13, "session_name": "Race", "is_cancelled": None,
         "date_start": "2025-03-04T10:00:00+00:00", "date_end": "2026-07-01T00:00:00+00:00", "rec_no": 4},
        {**base, "session_key": 5, "meeting_key": 14, "session_name": "Race",
         "date_start": "2025-03-05T10:00:00+00:00", "date_end": "TBC", "rec_no": 5},
        {**base, "session_key": 6, "meeting_key": 15, "session_name": "Race ",
         "date_start": "2025-03-06T10:00:00+00:00", "date_end": "2025-03-06T12:00:00+00:00", "rec_no": 6},
    ]
    meetings = [{"meeting_key": 10, "series_id": 1, "year": 2025, "meeting_name": "Old", "rec_no": 1},
                {"meeting_key": 10, "series_id": 1, "year": 2025, "meeting_name": "Alpha GP", "rec_no": 2}]
    return table(spark, "timing_sessions", rows), table(spark, "timing_meetings", meetings)


def test_race_calendar_filters_and_names(spark):
    sessions, meetings = _sessions(spark)
    out = timing_feed.race_calendar(sessions, meetings, AS_OF).orderBy("Round").collect()
    assert [(r.session_key, r.Round, r.EventName) for r in out] == [(1, 1, "Alpha GP"), (4, 2, "Round 2")]


def test_driver_code_last_usable_entry_wins(spark):
    drivers = table(spark, "timing_drivers", [
        {"session_key": 1, "driver_number": 7, "name_acronym": c, "full_name": "x", "team_name": "t", "rec_no": i}
        for i, c in enumerate(["AAA", "BBB", ""], start=1)])
    assert [r.Driver for r in timing_feed.driver_codes(drivers).collect()] == ["BBB"]


def _lap_inputs(spark, laps, stints, pits):
    sessions, meetings = _sessions(spark)
    cal = timing_feed.race_calendar(sessions, meetings, AS_OF)
    drivers = table(spark, "timing_drivers", [{"session_key": 1, "driver_number": 7, "name_acronym": "AAA",
                                               "full_name": "x", "team_name": "t", "rec_no": 1}])
    return (table(spark, "timing_laps", laps), table(spark, "timing_stints", stints),
            table(spark, "timing_pits", pits), drivers, cal)


def _lap(n, t=90.0, rec=None):
    return {"session_key": 1, "driver_number": 7, "lap_number": n, "date_start": "2025-03-01T10:00:00+00:00",
            "lap_duration": t, "duration_sector_1": 30.0, "duration_sector_2": 30.0, "duration_sector_3": 30.0,
            "is_pit_out_lap": False, "rec_no": rec or n, "fetched_at": ts("2025-03-01T12:00:00+00:00")}


def _stint(rec, lo, hi, age, number=1, compound="SOFT"):
    return {"session_key": 1, "driver_number": 7, "stint_number": number, "compound": compound, "lap_start": lo,
            "lap_end": hi, "tyre_age_at_start": age, "rec_no": rec}


def test_first_covering_stint_tyre_life_and_freshness(spark):
    laps = [_lap(n) for n in (1, 10, 11, 21)]
    stints = [_stint(1, 1, 0, 0, 1), _stint(2, 1, 10, 3, 2), _stint(3, 10, 20, 0, 3)]
    out = timing_feed.enrich_laps(*[x for i, x in enumerate(_lap_inputs(spark, laps, stints, [])) if i != 2])
    got = {r.LapNumber: (r.Stint, r.TyreLife, r.FreshTyre) for r in out.collect()}
    assert got == {1.0: (2.0, 3.0, False), 10.0: (2.0, 12.0, False), 11.0: (3.0, 1.0, True),
                   21.0: (None, None, False)}


def test_pit_entry_on_in_lap_and_exit_on_next_existing_lap(spark):
    laps = [_lap(n) for n in (4, 5, 6, 8, 9)]
    pits = [{"session_key": 1, "driver_number": 7, "lap_number": 5, "date": "2025-03-01T10:10:00+00:00",
             "lane_duration": 22.5, "rec_no": 1, "fetched_at": ts("2025-03-01T12:00:00+00:00")},
            {"session_key": 1, "driver_number": 7, "lap_number": 7, "date": "2025-03-01T10:20:00+00:00",
             "lane_duration": 20.0, "rec_no": 2, "fetched_at": ts("2025-03-01T12:00:00+00:00")},
            {"session_key": 1, "driver_number": 7, "lap_number": 8, "date": "2025-03-01T10:30:00+00:00",
             "lane_duration": 21.0, "rec_no": 3, "fetched_at": ts("2025-03-01T12:00:00+00:00")},
            {"session_key": 1, "driver_number": 7, "lap_number": 8, "date": "2025-03-01T10:31:00+00:00",
             "lane_duration": None, "rec_no": 4, "fetched_at": ts("2025-03-01T12:00:00+00:00")}]
    laps_df, stints, pits_df, drivers, cal = _lap_inputs(spark, laps, [], pits)
    out = timing_feed.lap_by_lap_data(laps_df, stints, pits_df, drivers, cal)
    secs = {r.LapNumber: (r.PitInTime and r.PitInTime.total_seconds(), r.PitOutTime and r.PitOutTime.total_seconds())
            for r in out.collect()}
    # Lap 7 is missing, so its stop's exit lands on lap 8; lap 8's later record has no lane time.
    assert secs == {4.0: (None, None), 5.0: (600.0, None), 6.0: (None, 622.5), 8.0: (1860.0, 1220.0),
                    9.0: (None, None)}
    summary = timing_feed.pit_stop_summary(pits_df, stints, drivers, cal).filter("LapNumber = 8").collect()
    assert len(summary) == 2 and sorted(r.PitOutTime is None for r in summary) == [False, True]


def test_stint_rollup_and_fastest_lap_ties(spark):
    laps = [_lap(1, None), _lap(2, 80.0), _lap(4, 80.0), _lap(5, 85.0)]
    stints = [_stint(1, 1, 4, 0, 1), _stint(2, 5, 9, 0, 2, None)]
    laps_df, stints_df, pits_df, drivers, cal = _lap_inputs(spark, laps, stints, [])
    table_ = timing_feed.lap_by_lap_data(laps_df, stints_df, pits_df, drivers, cal)
    roll = timing_feed.stints_from_laps(table_).collect()
    assert [(r.StintStartLap, r.StintEndLap, r.TotalLapsOnStint) for r in roll] == [(1.0, 4.0, 3)]
    fast = timing_feed.fastest_laps(table_).collect()
    assert [(r.LapNumber, r.LapTime_Seconds) for r in fast] == [(2.0, 80.0)]


def test_duration_text_both_ways(spark):
    df = spark.createDataFrame([(80.0,), (79.507,), (-1.5,), (None,)], "s double")
    text = [r[0] for r in df.select(format_duration_seconds("s")).collect()]
    assert text == ["0 days 00:01:20", "0 days 00:01:19.507000", "-1 days +23:59:58.500000", None]
    back = spark.createDataFrame([(t,) for t in text] + [("junk",), ("",)], "t string")
    assert [r[0] for r in back.select(duration_text_seconds("t")).collect()] == [80.0, 79.507, -1.5, None, None, None]


def test_title_contention_counts_remaining_non_testing_rounds(spark):
    rows = [result_row(1, "AAA", 1.0, points=25.0), result_row(1, "BBB", 2.0, points=0.0)]
    res = _results(spark, rows, rounds=[1])
    sched = table(spark, "event_schedule", [schedule_row(1, 2025, r, "2025-03-01T10:00:00+00:00") for r in (1, 2)]
                  + [schedule_row(1, 2025, 3, "2025-03-01T10:00:00+00:00", fmt="testing")])
    standings = season_analysis.computed_driver_standings(session_feed.driver_points_per_round(res))
    out = {r.driver: (r.remaining_rounds, r.can_win) for r in
           season_analysis.title_contention(standings, res, sched).collect()}
    assert out == {"AAA": (1, True), "BBB": (1, True)}


def test_plans_have_no_python_udf_or_cartesian(spark, small_dir):
    from paddock import jobs
    for name in ("lap_by_lap_data", "laps_with_weather", "race_position_trace", "teammate_head_to_head",
                 "fastest_laps", "driver_rolling_form", "constructor_momentum"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from paddock import jobs
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(map(str, jobs.fastest_laps(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(str, jobs.fastest_laps(spark, small_dir).collect()))
    assert a == b


def test_lap_count_is_preserved(spark, small_dir):
    from paddock import jobs
    laps = spark.read.parquet(f"{small_dir}/timing_laps.parquet")
    cal = jobs.race_calendar(spark, small_dir)
    assert jobs.lap_by_lap_data(spark, small_dir).count() == laps.join(cal, "session_key", "left_semi").count()


def test_scans_read_only_needed_columns(spark, small_dir):
    from paddock import jobs
    plan = jobs.lap_by_lap_data(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lap_scans = [line for line in plan.splitlines() if "timing_laps" in line and "FileScan" in line]
    assert lap_scans
    for line in lap_scans:
        assert "st_speed" not in line and "fetched_at" not in line and "date_start" not in line
    sessions = [line for line in plan.splitlines() if "timing_sessions" in line and "FileScan" in line]
    assert any("PushedFilters: [" in line and "session_name" in line for line in sessions)


def test_as_of_weather_ties_gaps_and_boundaries(spark):
    from paddock.plans.race_analysis import laps_with_weather

    sessions, meetings = _sessions(spark)
    cal = timing_feed.race_calendar(sessions, meetings, AS_OF)

    def lap(n, start):
        return {**_lap(n), "date_start": start}

    def sample(rec, date, air, rain=0):
        return {"session_key": 1, "date": date, "air_temperature": air, "humidity": 50.0, "pressure": 1000.0,
                "rainfall": rain, "track_temperature": air + 10, "wind_speed": 1.0, "rec_no": rec,
                "fetched_at": ts("2025-03-01T12:00:00+00:00")}

    laps = table(spark, "timing_laps", [
        lap(1, "2025-03-01T09:59:00+00:00"),   # before any sample
        lap(2, "2025-03-01T10:00:00+00:00"),   # exactly at a sample time
        lap(3, "2025-03-01T10:00:30+00:00"),
        lap(4, "2025-03-01T13:00:00+00:00"),   # hours after the last sample
        lap(5, "not a time")])
    weather = table(spark, "timing_weather", [
        sample(1, "2025-03-01T10:00:00+00:00", 20.0),
        sample(2, "2025-03-01T10:00:00+00:00", 21.0, 1),   # same instant, higher rec_no wins
        sample(3, "2025-03-01T10:05:00+00:00", 22.0),
        sample(4, "n/a", 99.0)])
    got = {r.lap_number: (r.air_temperature, r.rain) for r in laps_with_weather(laps, weather, cal).collect()}
    assert got == {1: (None, None), 2: (21.0, True), 3: (21.0, True), 4: (22.0, False), 5: (None, None)}


def test_position_trace_ties_and_repeated_records(spark):
    from paddock.plans.race_analysis import race_position_trace

    sessions, meetings = _sessions(spark)
    cal = timing_feed.race_calendar(sessions, meetings, AS_OF)
    start = "2025-03-01T10:00:00+00:00"
    rows = [
        {**_lap(1, 90.0, rec=1), "driver_number": 7, "date_start": start},
        {**_lap(1, 90.0, rec=2), "driver_number": 8, "date_start": start},      # ties car 7
        {**_lap(1, 91.5, rec=3), "driver_number": 9, "date_start": start},
        {**_lap(1, 95.0, rec=4), "driver_number": 9, "date_start": start},      # later record for car 9 wins
        {**_lap(1, None, rec=5), "driver_number": 10, "date_start": start},     # no duration: no row
    ]
    rows.append(dict(rows[0]))                                                  # exact repeat counts once
    out = {r.driver_number: (r.position, r.gap_to_leader_seconds)
           for r in race_position_trace(table(spark, "timing_laps", rows), cal).collect()}
    assert out == {7: (1, 0.0), 8: (1, 0.0), 9: (3, 5.0)}


def test_team_changes_and_teammate_pairs(spark):
    rows = [
        result_row(1, "AAA", 1.0, "T1"), result_row(1, "BBB", 2.0, "T1"),
        result_row(2, "AAA", 5.0, "T1"), result_row(2, "BBB", 3.0, "T1"),
        result_row(2, "BBB", 3.0, "T1"),                                   # repeated row counts once
        result_row(3, "AAA", 4.0, "T2"), result_row(3, "CCC", 6.0, "T2"),
        result_row(4, "AAA", 2.0, "T2"), result_row(4, "CCC", None, "T2"),  # unclassified: no shared race
    ]
    res = _results(spark, rows)
    changes = {(r.driver, r.team): (r.first_round, r.last_round, r.rounds)
               for r in season_analysis.mid_season_team_changes(res).collect()}
    assert changes == {("AAA", "T1"): (1, 2, 2), ("AAA", "T2"): (3, 4, 2)}
    pairs = {(r.team, r.driver_a, r.driver_b): (r.races, r.a_ahead, r.b_ahead)
             for r in season_analysis.teammate_head_to_head(res).collect()}
    assert pairs == {("T1", "AAA", "BBB"): (2, 1, 1), ("T2", "AAA", "CCC"): (1, 1, 0)}


def _shuffles_over_laps(spark, folder):
    from paddock import jobs

    executed = jobs.lap_by_lap_data(spark, folder)._jdf.queryExecution().executedPlan()
    if executed.nodeName().startswith("AdaptiveSparkPlan"):
        executed = executed.executedPlan()
    shuffles_over_laps = []

    def walk(node, shuffles):
        name = node.nodeName()
        if (name.startswith("Exchange") or name.startswith("ShuffleQueryStage")) and "Broadcast" not in name:
            shuffles += 1
        if "Scan" in name and "timing_laps" in node.toString():
            shuffles_over_laps.append(shuffles)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i), shuffles)

    walk(executed, 0)
    return shuffles_over_laps


def test_laps_are_shuffled_at_most_once(spark, small_dir, mid_dir):
    # Small inputs may be joined by broadcast (no shuffle of laps at all); never more than one.
    for folder in (small_dir, mid_dir):
        counts = _shuffles_over_laps(spark, folder)
        assert counts and max(counts) <= 1, (folder, counts)


def test_running_order_counts_cars_of_earlier_time_spans(spark):
    # Made-up field of 60 cars, a second apart in pairs, so that one lap spans several time spans.
    rows = [{"session_key": 1, "driver_number": n, "lap_number": 3, "date_start": "2025-03-02T14:00:00+00:00",
             "lap_duration": 80.0 + n // 2, "rec_no": n} for n in range(60)]
    trace = race_analysis.race_position_trace(table(spark, "timing_laps", rows), spark.createDataFrame([(1,)], "session_key long"))
    got = {r.driver_number: (r.position, r.gap_to_leader_seconds) for r in trace.collect()}
    assert got == {n: (n // 2 * 2 + 1, float(n // 2)) for n in range(60)}


def test_places_gained_by_season_does_not_sort(spark, small_dir):
    plan = jobs.places_gained_by_season(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan
