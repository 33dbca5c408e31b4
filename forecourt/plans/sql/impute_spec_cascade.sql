SELECT * FROM repaired_specs
