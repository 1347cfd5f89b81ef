-- The admissions extract as stored.
SELECT admission_id, admission_no, patient_id, insurer_id, service_id, physician_id, admission_room_id, admit_date, discharge_date, discharge_time, current_icd10 FROM admissions
