-- The dashboard's periods. A row is in one if its ts is after the cutoff.
SELECT period, coalesce(TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(24 * days), '-infinity') AS cutoff
FROM (VALUES ('day', 1), ('week', 7), ('quarter', 90), ('semester', 180), ('year', 365), ('all', NULL))
    AS lengths(period, days)
