-- Shared CTE: saved prescriptions of a facility with a readable document, copies once.
saved AS (
  SELECT DISTINCT rx_id, facility_id, patient_id, entry_ts, ehr_json FROM prescriptions
  WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND json_valid(ehr_json) AND json_type(ehr_json) = 'OBJECT')
