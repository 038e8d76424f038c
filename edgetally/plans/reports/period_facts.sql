-- Every classified row, once for each period that holds it.
-- uses: classify, periods
SELECT classify.*, period
FROM classify JOIN periods ON ts > cutoff
