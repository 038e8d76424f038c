-- Every archive row with its category under the default rules.
-- uses: path_categories
SELECT requests_hourly.*, category
FROM requests_hourly JOIN path_categories USING (path)
