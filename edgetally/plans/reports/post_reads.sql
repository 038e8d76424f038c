-- The archive rows in which a post was served.
SELECT * FROM requests_hourly WHERE starts_with(path, '/blog/') AND status IN (200, 304)
