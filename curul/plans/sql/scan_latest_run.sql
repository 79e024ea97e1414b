-- Every raw row of the snapshot with the greatest name.
SELECT * FROM raw_profiles WHERE run_ts = (SELECT max(run_ts) FROM raw_profiles)
