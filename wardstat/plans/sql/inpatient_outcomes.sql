-- Ended stays per facility and month of discharge, by outcome, with their mean and median length in days.
WITH ended AS (
  SELECT DISTINCT * FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND status_code IN (16, 17, 19, 21) AND discharge_ts >= admit_ts)
SELECT facility_id, CAST(year(discharge_ts) AS INTEGER) AS year, CAST(month(discharge_ts) AS INTEGER) AS month, COUNT(*) AS stay_count,
       COUNT(*) FILTER (status_code = 16) AS discharged_count, COUNT(*) FILTER (status_code = 17) AS transferred_count,
       COUNT(*) FILTER (status_code = 19) AS left_count, COUNT(*) FILTER (status_code = 21) AS died_count,
       AVG(epoch_us(discharge_ts) - epoch_us(admit_ts)) / 86400000000 AS mean_days,
       MEDIAN(epoch_us(discharge_ts) - epoch_us(admit_ts)) / 86400000000 AS median_days
FROM ended GROUP BY 1, 2, 3
