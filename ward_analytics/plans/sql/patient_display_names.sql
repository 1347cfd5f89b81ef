-- Each patient's report name.
SELECT patient_id, trim(surname) || ', ' || trim(given_name) AS patient_name FROM patients
