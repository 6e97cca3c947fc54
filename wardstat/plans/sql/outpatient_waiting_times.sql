-- Minutes from each registration to the patient's first saved prescription there on the same day, per facility and month.
WITH registered AS (
  SELECT DISTINCT episode_no, facility_id, patient_id, entry_ts FROM episodes
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL AND entry_ts <> date_trunc('day', entry_ts)),
waits AS (
  SELECT r.episode_no, r.facility_id, r.entry_ts, (epoch_us(MIN(p.entry_ts)) - epoch_us(r.entry_ts)) / 6e7 AS minutes
  FROM registered r LEFT JOIN prescriptions p
    ON p.is_valid = 1 AND p.is_autosave = 0 AND p.facility_id = r.facility_id AND p.patient_id = r.patient_id
   AND CAST(p.entry_ts AS DATE) = CAST(r.entry_ts AS DATE) AND p.entry_ts >= r.entry_ts
  GROUP BY r.episode_no, r.facility_id, r.entry_ts)
SELECT facility_id, CAST(year(entry_ts) AS INTEGER) AS year, CAST(month(entry_ts) AS INTEGER) AS month, COUNT(*) AS registration_count,
       COUNT(minutes) AS seen_count, quantile_disc(minutes, 0.5) AS median_minutes, quantile_disc(minutes, 0.9) AS p90_minutes
FROM waits GROUP BY 1, 2, 3
