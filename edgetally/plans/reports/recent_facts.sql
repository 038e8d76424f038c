-- The classified rows of the last 30 days.
-- uses: classify
SELECT * FROM classify WHERE ts > TIMESTAMPTZ '2024-01-01 00:00:00+00'
