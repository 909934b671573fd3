-- Extract rows of a run type the close does not know.
SELECT * FROM payroll_feed WHERE run_type IS NULL OR run_type NOT IN (0, 1, 2)
