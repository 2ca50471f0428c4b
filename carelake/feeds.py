"""The seven hospital feeds: where each lands, what its tables are called and
which columns form its primary key.

Keys are given in normalized (lower-case) header names. The misspellings
(``doctore_id``, ``diease_name``, ``insurence_*``) belong to the feeds' own
headers and are kept on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str  # short entity name
    source: str  # landed feed table / CSV prefix name
    csv_prefix: str  # landed file names start with this, e.g. Patient_records_20240101.csv
    raw_table: str
    bronze_table: str
    silver_table: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]  # business columns in header order; record hashes cover these


PATIENT = Feed("patient", "patient_records", "Patient_records", "raw_patient_records",
               "bronze_patient", "silver_patient", ("patient_id",),
               ("patient_id", "patient_name", "sex", "state", "age", "diease_name", "doctor_id",
                "doctors_name", "dob", "contact", "email", "address"))
APPOINTMENT = Feed("appointment", "appointment_records", "Appointment_record", "raw_appointment_records",
                   "bronze_appointment", "silver_appointment", ("appointment_id",),
                   ("patient_id", "appointment_id", "doctor_name", "doctore_id", "booking_date", "department",
                    "visit_type", "status_y_n"))
DIAGNOSIS = Feed("diagnosis", "diagnosis_records", "Diagnosis_record", "raw_diagnosis_records",
                 "bronze_diagnosis", "silver_diagnosis", ("record_id",),
                 ("record_id", "patient_id", "doctor_name", "doctor_id", "disease_name", "diagnosis_description",
                  "encounter_id", "rank", "checkup_date", "diagnosis_code", "doctor_charge_inr"))
MEDICATION = Feed("medication", "medications", "Medication", "raw_medication",
                  "bronze_medication", "silver_medication", ("medication_id",),
                  ("medication_id", "doctor_id", "patient_id", "encounter_id", "medication_name", "dosage",
                   "route", "start_date", "end_date", "is_active", "disease", "medicine_price"))
LAB = Feed("lab", "lab_reports", "Lab_report", "raw_lab_reports",
           "bronze_lab", "silver_lab", ("serial_number",),
           ("serial_number", "patient_id", "doctor_s_id", "lab_test_name", "test_result",
            "normal_range_min", "normal_range_max", "booking_date", "collect_report_date",
            "collect_report_y_n", "cost"))
BILLING = Feed("billing", "billing_records", "Billing_record", "raw_billing_records",
               "bronze_billing", "silver_billing", ("bill_id",),
               ("bill_id", "patient_id", "patient_name", "appointment_id", "treatment_cost",
                "insurence_number", "insurence_coverage", "payment_status", "payment_mode_upi_cash",
                "payment_date", "insurence_provider"))
HISTORY = Feed("patient_history", "patient_history", "Patient_history", "raw_patient_history",
               "bronze_patient_history", "silver_patient_history", ("appointment_id", "patient_id"),
               ("appointment_id", "patient_id", "doctor_name", "doctor_id", "visit_type", "current_visit_date",
                "prior_visit_date"))

FEEDS: tuple[Feed, ...] = (PATIENT, APPOINTMENT, DIAGNOSIS, MEDICATION, LAB, BILLING, HISTORY)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Columns every landed feed row carries besides its business columns.
DELIVERY_FILE = "delivery_file"
DELIVERED_AT = "delivered_at"
DELIVERY_COLUMNS = (DELIVERY_FILE, DELIVERED_AT)

# Lineage columns added when a feed lands in raw.
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file_name", "load_date", "record_hash")

DQ_RULES_TABLE = "dq_rules"
REJECTION_LOG = "dq_rejection_log"

# Gold marts in build order; the risk mart is derived from the stored master.
GOLD_MARTS = (
    "patient_master",
    "patient_clinical_summary",
    "patient_financial_summary",
    "doctor_performance_summary",
    "medication_adherence_summary",
    "patient_risk_summary",
)
SUMMARY_TABLES = ("kpi_summary", "risk_distribution")
