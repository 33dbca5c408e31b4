SELECT * EXCLUDE (split) FROM repaired_specs WHERE split = 'test'
