"""DuckDB SQL that states independently what the queries return.

Each statement reads the landed feed tables (registered as views under their
own names: ``patient_records``, ``appointment_records``, ...) and rebuilds
bronze, silver and the marts in plain SQL, so a query can be checked against
text that shares no code with it. The run date is the default ``as_of``
(2026-01-07) and the run instant the default ``run_ts``.

The rule conditions are stated here as SQL, as the rule table states them.
Money sums run in DECIMAL; ratios divide exact integers (cents) as doubles
and round half up through DECIMAL, as the library does.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-07'"
RUN_TS = "TIMESTAMP '2026-01-07 06:00:00'"

MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '{MDY}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_matches({c}, '{ISO}') THEN TRY_CAST({c} AS DATE) END)")


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({c}), '{NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _r(expr: str, digits: int) -> str:
    """Half-up rounding of a number, returned as DOUBLE."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def _dsum(c: str) -> str:
    return f"sum(CAST({c} AS DECIMAL(38,6)))"


def _davg(c: str) -> str:
    return f"avg(CAST({c} AS DECIMAL(38,6)))"


def _pct(n: str, d: str) -> str:
    """n * 100 / d for integer counts; NULL when d is 0 or NULL."""
    return f"(CAST({n} AS DOUBLE) * 100 / NULLIF(CAST({d} AS DOUBLE), 0))"


def _money_pct(n: str, d: str) -> str:
    """n / d * 100 for money with two decimals, as one division of integers."""
    return (f"(CAST(CAST({n} AS DECIMAL(38,6)) * 10000 AS DOUBLE) / "
            f"NULLIF(CAST(CAST({d} AS DECIMAL(38,6)) * 100 AS DOUBLE), 0))")


# Feed headers in landed order, with the key columns of each feed.
FEED_COLUMNS = {
    "patient_records": (["Patient_ID", "Patient_NAME", "SEX", "State", "Age", "Diease_name", "Doctor_id",
                         "Doctors_name", "DOB", "Contact", "email", "address"], ["Patient_ID"]),
    "appointment_records": (["Patient_id", "Appointment_id", "doctor_name", "doctore_id", "booking_date",
                             "department", "visit_type", "status_y_n"], ["Appointment_id"]),
    "diagnosis_records": (["Record_Id", "Patient_Id", "Doctor_name", "Doctor_Id", "Disease_name",
                           "diagnosis_description", "encounter_id", "rank", "checkup_date", "diagnosis_code",
                           "Doctor_Charge_INR"], ["Record_Id"]),
    "medications": (["medication_id", "Doctor_id", "Patient_id", "encounter_id", "medication_name", "dosage",
                     "route", "start_date", "end_date", "is_active", "Disease", "medicine_price"], ["medication_id"]),
    "lab_reports": (["Serial_number", "Patient_id", "Doctor_s_id", "lab_test_name", "test_result",
                     "normal_range_min", "normal_range_max", "Booking_date", "Collect_report_date",
                     "collect_report_y_n", "cost"], ["Serial_number"]),
    "billing_records": (["bill_id", "patient_id", "Patient_name", "appointment_id", "treatment_cost",
                         "insurence_number", "insurence_coverage", "payment_status", "payment_mode_UPI_cash",
                         "Payment_Date", "insurence_provider"], ["bill_id"]),
    "patient_history": (["appointment_id", "patient_id", "doctor_name", "doctor_id", "visit_type",
                         "current_visit_date", "prior_visit_date"], ["appointment_id", "patient_id"]),
}

BRONZE_NAMES = {
    "patient_records": "b_patient", "appointment_records": "b_appointment", "diagnosis_records": "b_diagnosis",
    "medications": "b_medication", "lab_reports": "b_lab", "billing_records": "b_billing",
    "patient_history": "b_history",
}


def _bronze(table: str) -> str:
    cols, keys = FEED_COLUMNS[table]
    hashed = "md5(concat_ws('|', " + ", ".join(f'"{c}"' for c in cols) + "))"
    trimmed = ", ".join(f'trim("{c}") AS {c.lower()}' for c in cols)
    part = ", ".join(f'trim("{k}")' for k in keys)
    return (f"{BRONZE_NAMES[table]} AS (SELECT {trimmed}, (delivered_at AT TIME ZONE 'UTC') AS ingestion_timestamp, "
            f"delivery_file AS source_file_name, {hashed} AS record_hash FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY delivered_at DESC, {hashed} DESC) = 1)")


SILVER_CTES = ",\n".join([_bronze(t) for t in FEED_COLUMNS] + [
    f"""sp0 AS (SELECT patient_id, upper(trim(patient_name)) AS patient_name, upper(trim(sex)) AS sex,
        upper(trim(state)) AS state,
        CASE WHEN abs({_num('age')}) < 2147483648 THEN CAST(trunc({_num('age')}) AS INTEGER) END AS age,
        diease_name, doctor_id, doctors_name, {_date('dob')} AS dob,
        regexp_replace(contact, '[^0-9]', '', 'g') AS contact, lower(trim(email)) AS email, address
        FROM b_patient WHERE patient_id IS NOT NULL)""",
    f"sp AS (SELECT * FROM sp0 WHERE regexp_matches(email, '{EMAIL}') AND age BETWEEN 0 AND 120)",
    f"""sa0 AS (SELECT appointment_id, patient_id, doctor_name, doctore_id, {_date('booking_date')} AS booking_date,
        upper(trim(department)) AS department, lower(trim(visit_type)) AS visit_type, status_y_n,
        coalesce(status_y_n = 'y', false) AS status_flag
        FROM b_appointment WHERE appointment_id IS NOT NULL)""",
    f"sa AS (SELECT * FROM sa0 WHERE booking_date <= {AS_OF})",
    f"""sd AS (SELECT record_id, patient_id, doctor_name, doctor_id, upper(trim(disease_name)) AS disease_name,
        diagnosis_description, encounter_id, rank, {_date('checkup_date')} AS checkup_date,
        upper(trim(diagnosis_code)) AS diagnosis_code, {_num('doctor_charge_inr')} AS doctor_charge_inr
        FROM b_diagnosis WHERE diagnosis_code IS NOT NULL)""",
    f"""sm0 AS (SELECT medication_id, doctor_id, patient_id, encounter_id, medication_name, dosage,
        lower(trim(route)) AS route, {_date('start_date')} AS start_date, {_date('end_date')} AS end_date,
        is_active, disease, {_num('medicine_price')} AS medicine_price,
        ({_date('end_date')} IS NULL OR {_date('end_date')} >= {AS_OF}) AS is_active_flag
        FROM b_medication)""",
    "sm AS (SELECT * FROM sm0 WHERE medicine_price >= 0)",
    f"""sl AS (SELECT serial_number, patient_id, doctor_s_id, lab_test_name, test_result,
        {_num('test_result')} AS test_result_num, {_num('normal_range_min')} AS normal_range_min,
        {_num('normal_range_max')} AS normal_range_max, {_date('booking_date')} AS booking_date,
        {_date('collect_report_date')} AS collect_report_date, collect_report_y_n, {_num('cost')} AS cost,
        CASE WHEN {_num('test_result')} < {_num('normal_range_min')} THEN 'BELOW_NORMAL'
             WHEN {_num('test_result')} > {_num('normal_range_max')} THEN 'ABOVE_NORMAL'
             ELSE 'NORMAL' END AS lab_status
        FROM b_lab)""",
    f"""sb0 AS (SELECT bill_id, patient_id, patient_name, appointment_id, {_num('treatment_cost')} AS treatment_cost,
        insurence_number, {_num('insurence_coverage')} AS insurance_coverage, payment_status,
        upper(trim(payment_mode_upi_cash)) AS payment_mode, {_date('payment_date')} AS payment_date,
        insurence_provider,
        {_num('treatment_cost')} - coalesce({_num('insurence_coverage')}, 0) AS out_of_pocket
        FROM b_billing)""",
    "sb AS (SELECT * FROM sb0 WHERE treatment_cost >= 0)",
    f"""sh AS (SELECT appointment_id, patient_id, doctor_name, doctor_id, lower(trim(visit_type)) AS visit_type,
        {_date('current_visit_date')} AS current_visit_date, {_date('prior_visit_date')} AS prior_visit_date,
        CAST(date_diff('day', {_date('prior_visit_date')}, {_date('current_visit_date')}) AS INTEGER)
          AS days_between_visits
        FROM b_history)""",
])

GOLD_CTES = ",\n".join([
    f"""m AS (SELECT p.*, a.total_appointments, a.last_appointment_date, g.total_diagnoses, g.unique_diagnoses,
        g.primary_disease, md.active_medications, l.total_lab_tests, l.abnormal_lab_count,
        b.total_treatment_cost, b.total_insurance_coverage
      FROM sp p
      LEFT JOIN (SELECT patient_id, count(*) AS total_appointments, max(booking_date) AS last_appointment_date
                 FROM sa WHERE patient_id IS NOT NULL GROUP BY patient_id) a ON a.patient_id = p.patient_id
      LEFT JOIN (SELECT patient_id, count(record_id) AS total_diagnoses,
                   count(DISTINCT diagnosis_code) AS unique_diagnoses,
                   first(disease_name ORDER BY (CASE WHEN regexp_matches(rank, '^[+-]?[0-9]+$')
                         THEN TRY_CAST(rank AS INTEGER) END) ASC NULLS LAST, record_id ASC NULLS LAST)
                     AS primary_disease
                 FROM sd WHERE patient_id IS NOT NULL GROUP BY patient_id) g ON g.patient_id = p.patient_id
      LEFT JOIN (SELECT patient_id, count_if(is_active_flag) AS active_medications
                 FROM sm WHERE patient_id IS NOT NULL GROUP BY patient_id) md ON md.patient_id = p.patient_id
      LEFT JOIN (SELECT patient_id, count(serial_number) AS total_lab_tests,
                   count_if(lab_status <> 'NORMAL') AS abnormal_lab_count
                 FROM sl WHERE patient_id IS NOT NULL GROUP BY patient_id) l ON l.patient_id = p.patient_id
      LEFT JOIN (SELECT patient_id, CAST({_dsum('treatment_cost')} AS DOUBLE) AS total_treatment_cost,
                   CAST({_dsum('insurance_coverage')} AS DOUBLE) AS total_insurance_coverage
                 FROM sb WHERE patient_id IS NOT NULL GROUP BY patient_id) b ON b.patient_id = p.patient_id)""",
    """c AS (SELECT d.patient_id, d.total_diagnoses, d.unique_diseases, d.last_checkup_date, l.total_lab_tests,
        l.above_normal_count, l.below_normal_count, x.active_med_count, x.active_medications,
        coalesce(l.above_normal_count + l.below_normal_count > 2, false) AS lab_risk_flag
      FROM (SELECT patient_id, count(record_id) AS total_diagnoses, count(DISTINCT disease_name) AS unique_diseases,
              max(checkup_date) AS last_checkup_date FROM sd GROUP BY patient_id) d
      LEFT JOIN (SELECT patient_id, count(serial_number) AS total_lab_tests,
                   count_if(lab_status = 'ABOVE_NORMAL') AS above_normal_count,
                   count_if(lab_status = 'BELOW_NORMAL') AS below_normal_count
                 FROM sl WHERE patient_id IS NOT NULL GROUP BY patient_id) l ON l.patient_id = d.patient_id
      LEFT JOIN (SELECT patient_id, count(*) AS active_med_count,
                   coalesce(string_agg(medication_name, ', ' ORDER BY medication_name), '') AS active_medications
                 FROM sm WHERE is_active_flag AND patient_id IS NOT NULL GROUP BY patient_id) x
        ON x.patient_id = d.patient_id)""",
    f"""f AS (SELECT b.patient_id, p.state, CAST(b.cost AS DOUBLE) AS total_treatment_cost,
        CAST(b.coverage AS DOUBLE) AS total_insurance_coverage, CAST(b.avg_cost AS DOUBLE) AS avg_treatment_cost,
        b.total_bills, b.paid_bills, b.upi_payments, b.cash_payments,
        {_r(_money_pct('b.coverage', 'b.cost'), 2)} AS insurance_coverage_pct
      FROM (SELECT patient_id, {_dsum('treatment_cost')} AS cost, {_dsum('insurance_coverage')} AS coverage,
              {_davg('treatment_cost')} AS avg_cost, count(bill_id) AS total_bills,
              count(*) FILTER (WHERE payment_status = 'PAID') AS paid_bills,
              count(*) FILTER (WHERE payment_mode = 'UPI') AS upi_payments,
              count(*) FILTER (WHERE payment_mode = 'CASH') AS cash_payments
            FROM sb GROUP BY patient_id) b
      LEFT JOIN sp p ON p.patient_id = b.patient_id)""",
    f"""doc AS (SELECT a.doctore_id, a.doctor_name, a.department, a.total_appointments, a.unique_patients,
        g.doctor_id, g.avg_charge_inr, g.total_revenue_inr
      FROM (SELECT doctore_id, doctor_name, department, count(*) AS total_appointments,
              count(DISTINCT patient_id) AS unique_patients FROM sa GROUP BY ALL) a
      LEFT JOIN (SELECT doctor_id, CAST({_davg('doctor_charge_inr')} AS DOUBLE) AS avg_charge_inr,
                   CAST({_dsum('doctor_charge_inr')} AS DOUBLE) AS total_revenue_inr
                 FROM sd WHERE doctor_id IS NOT NULL GROUP BY doctor_id) g ON g.doctor_id = a.doctore_id)""",
    f"""adh AS (SELECT patient_id, disease, count(medication_id) AS total_medications,
        count_if(is_active_flag) AS active_medications,
        CAST({_davg('medicine_price')} AS DOUBLE) AS avg_medicine_price,
        CAST({_dsum('medicine_price')} AS DOUBLE) AS total_medicine_cost,
        {_r(_pct('count_if(is_active_flag)', 'count(medication_id)'), 2)} AS adherence_rate
      FROM sm GROUP BY patient_id, disease)""",
    """rk0 AS (SELECT m.*, diease_name AS disease_name,
        CASE WHEN age >= 65 THEN 'HIGH' WHEN age >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS age_risk,
        CASE WHEN abnormal_lab_count > 3 THEN 'HIGH' WHEN abnormal_lab_count > 1 THEN 'MEDIUM' ELSE 'LOW' END
          AS lab_risk,
        CASE WHEN total_treatment_cost - total_insurance_coverage > 100000 THEN 'HIGH' ELSE 'LOW' END
          AS financial_risk
      FROM m)""",
    """rk AS (SELECT *, CASE WHEN overall_risk_score >= 7 THEN 'HIGH_RISK' WHEN overall_risk_score >= 4
          THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS risk_category
      FROM (SELECT *, CAST((CASE age_risk WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END)
              + (CASE lab_risk WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END)
              + (CASE financial_risk WHEN 'HIGH' THEN 2 ELSE 1 END) AS INTEGER) AS overall_risk_score FROM rk0))""",
])

WITH_SILVER = "WITH " + SILVER_CTES + "\n"
WITH_GOLD = "WITH " + SILVER_CTES + ",\n" + GOLD_CTES + "\n"

ACTIVE_90 = f"last_appointment_date >= {AS_OF} - INTERVAL 90 DAY"
AGE_GROUP = ("CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49' "
             "WHEN age < 65 THEN '50-64' ELSE '65+' END")
VISIT_BAND = ("CASE WHEN total_appointments = 1 THEN '1 visit' WHEN total_appointments BETWEEN 2 AND 5 "
              "THEN '2-5 visits' WHEN total_appointments BETWEEN 6 AND 10 THEN '6-10 visits' ELSE '10+ visits' END")
DISEASES = ("(SELECT primary_disease, count(DISTINCT patient_id) AS patient_count, "
            "avg(CAST(total_treatment_cost AS DECIMAL(38,6))) AS avg_cost FROM m "
            "WHERE primary_disease IS NOT NULL GROUP BY primary_disease)")
MONTH_TS = "CAST(date_trunc('month', last_appointment_date) AS TIMESTAMP)"
DOCTOR_ORDER = "total_appointments DESC, doctore_id ASC NULLS FIRST, doctor_name ASC NULLS FIRST, department ASC NULLS FIRST"
NAMED_DISEASE = "disease IS NOT NULL AND disease <> ''"
EXEC_FIN = (f"{_r(_dsum('total_treatment_cost'), 0)} AS total_revenue_inr, "
            f"{_r(_davg('total_treatment_cost'), 0)} AS avg_treatment_cost_inr, "
            f"{_r(_davg('insurance_coverage_pct') + ' / 100', 4)} AS avg_insurance_pct")
LAB_RATE = _r(_pct("sum(above_normal_count + below_normal_count)", "sum(total_lab_tests)"), 2)
ADHERENCE_BY_DISEASE = (f"SELECT disease, count(DISTINCT patient_id) AS patient_count, "
                        f"{_r(_davg('adherence_rate'), 2)} AS avg_adherence_pct, "
                        f"{_r(_dsum('total_medicine_cost'), 2)} AS total_cost FROM adh GROUP BY disease")
RULE_LOG = f"""log AS (
  SELECT 'DQ006' AS rule_id, 'email_format_valid' AS rule_name, 'email' AS failed_column, 'silver_patient' AS source_table,
         email AS failed_value FROM sp0 WHERE NOT regexp_matches(email, '{EMAIL}')
  UNION ALL SELECT 'DQ008', 'patient_age_valid_range', 'age', 'silver_patient', CAST(age AS VARCHAR)
         FROM sp0 WHERE NOT (age BETWEEN 0 AND 120)
  UNION ALL SELECT 'DQ007', 'booking_date_not_future', 'booking_date', 'silver_appointment',
         strftime(booking_date, '%Y-%m-%d') FROM sa0 WHERE NOT (booking_date <= {AS_OF})
  UNION ALL SELECT 'DQ005', 'medicine_price_non_negative', 'medicine_price', 'silver_medication',
         CAST(medicine_price AS VARCHAR) FROM sm0 WHERE NOT (medicine_price >= 0)
  UNION ALL SELECT 'DQ004', 'treatment_cost_non_negative', 'treatment_cost', 'silver_billing',
         CAST(treatment_cost AS VARCHAR) FROM sb0 WHERE NOT (treatment_cost >= 0))
"""

_G = WITH_GOLD
_S = WITH_SILVER


def _as_known(sql: str, day: str) -> str:
    """``sql`` for the run of another day, over the rows delivered before 06:00 UTC that day."""
    for table in FEED_COLUMNS:
        seen = f"(SELECT * FROM {table} WHERE delivered_at < TIMESTAMPTZ '{day} 06:00:00+00')"
        sql = sql.replace(f"FROM {table} ", f"FROM {seen} ")
    return sql.replace(AS_OF, f"DATE '{day}'")


_RUN_DAYS = ("2025-01-07", "2025-07-07", "2026-01-07")
_TIMELINE = ", events AS (" + " UNION ALL ".join(
    f"SELECT patient_id, {date} AS event_date, '{kind}' AS event_type, {key} AS event_id, {detail} AS detail FROM {table}"
    for kind, table, date, key, detail in [
        ("appointment", "sa", "booking_date", "appointment_id", "department"),
        ("diagnosis", "sd", "checkup_date", "record_id", "disease_name"),
        ("prescription", "sm", "start_date", "medication_id", "medication_name"),
        ("lab", "sl", "booking_date", "serial_number", "lab_test_name"),
        ("bill", "sb", "payment_date", "bill_id", "payment_status"),
    ]) + ") "


def _late_rows(table: str, date: str) -> str:
    """Late rows of a feed by month, and the keys whose current row is one of them."""
    cols, keys = FEED_COLUMNS[table]
    hashed = "md5(concat_ws('|', " + ", ".join(f'"{c}"' for c in cols) + "))"
    key = "to_json([" + ", ".join(f'trim("{k}")' for k in keys) + "])"
    day = _date(f"trim({date})")
    latest = "QUALIFY row_number() OVER (PARTITION BY key ORDER BY delivered_at DESC, hash DESC) = 1"
    return f"""(WITH r AS (SELECT *, coalesce(CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) - day >= 8, false) AS late
          FROM (SELECT {key} AS key, {hashed} AS hash, {day} AS day, delivered_at FROM {table})),
        now AS (SELECT * FROM r {latest}), timely AS (SELECT * FROM r WHERE NOT late {latest})
      SELECT '{table}' AS feed, l.month, l.late_rows, coalesce(k.added, 0) AS added_keys, coalesce(k.changed, 0) AS changed_keys,
        coalesce(k.same, 0) AS unchanged_keys
      FROM (SELECT strftime(day, '%Y-%m') AS month, count(*) AS late_rows FROM r WHERE late GROUP BY 1) l
      LEFT JOIN (SELECT strftime(now.day, '%Y-%m') AS month, count_if(timely.key IS NULL) AS added,
            count_if(timely.hash <> now.hash) AS changed, count_if(timely.hash = now.hash) AS same
          FROM now LEFT JOIN timely ON timely.key = now.key WHERE now.late GROUP BY 1) k ON k.month = l.month)"""


_MASTER_COLUMNS = ["patient_id", "patient_name", "sex", "state", "age", "diease_name", "doctor_id", "doctors_name", "dob", "contact", "email",
                   "address", "total_appointments", "last_appointment_date", "total_diagnoses", "unique_diagnoses", "primary_disease",
                   "active_medications", "total_lab_tests", "abnormal_lab_count", "total_treatment_cost", "total_insurance_coverage"]
_MASTER_CHANGE = "CASE WHEN p.patient_id IS NULL THEN 'ADDED' WHEN c.patient_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
_CHANGED_COLUMNS = "concat_ws(',', " + ", ".join(f"CASE WHEN p.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _MASTER_COLUMNS) + ")"
_MART_COUNTS = " UNION ALL ".join(f"SELECT '{table}' AS gold_table, count(*) AS row_count FROM {cte}" for table, cte in [
    ("patient_clinical_summary", "c"), ("patient_financial_summary", "f"), ("doctor_performance_summary", "doc"),
    ("medication_adherence_summary", "adh"), ("patient_risk_summary", "rk")])

ORACLE_SQL: dict[str, str] = {
    # several runs, and patients over time
    "patient_timeline": _S + _TIMELINE + """SELECT patient_id, row_number() OVER w AS event_no, event_date, event_type, event_id,
        detail, CAST(date_diff('day', lag(event_date) OVER w, event_date) AS INTEGER) AS days_since_previous
      FROM events WHERE patient_id IN (SELECT patient_id FROM sp)
      WINDOW w AS (PARTITION BY patient_id ORDER BY event_date NULLS LAST, event_type, event_id NULLS LAST, detail NULLS LAST)""",
    "master_changes": f"SELECT coalesce(p.patient_id, c.patient_id) AS patient_id, {_MASTER_CHANGE} AS change, "
                      f"CASE WHEN p.patient_id = c.patient_id THEN {_CHANGED_COLUMNS} END AS changed_columns, c.total_appointments, "
                      "c.last_appointment_date, c.active_medications, c.abnormal_lab_count, c.total_treatment_cost "
                      f"FROM ({_as_known(_G, '2026-01-06')} SELECT * FROM m) p FULL JOIN ({_as_known(_G, '2026-01-07')} SELECT * FROM m) c "
                      f"ON c.patient_id = p.patient_id WHERE {_CHANGED_COLUMNS} <> ''",
    "filter_cohort": _G + """SELECT patient_id, sex, risk_category, primary_disease, total_appointments, total_treatment_cost FROM rk
      WHERE sex IN ('F', 'FEMALE') AND risk_category IN ('HIGH_RISK', 'MEDIUM_RISK')
        AND primary_disease IN ('HYPERTENSION', 'TYPE 2 DIABETES', 'ASTHMA')
        AND patient_id IN (SELECT patient_id FROM sa WHERE department IN ('CARDIOLOGY', 'GENERAL MEDICINE'))
        AND patient_id IN (SELECT patient_id FROM sb WHERE payment_mode = 'UPI')""",
    "silver_documented_mappings": _S + """SELECT 'silver_patient' AS silver_table, patient_id AS record_key,
        trim(diease_name) AS disease_name, CAST(NULL AS INTEGER) AS rank, NULL AS doctors_id, CAST(NULL AS BOOLEAN) AS collect_report_flag FROM sp
      UNION ALL SELECT 'silver_diagnosis', record_id, disease_name,
        CASE WHEN regexp_full_match(rank, '[+-]?[0-9]+') THEN TRY_CAST(rank AS INTEGER) END, NULL, NULL FROM sd
      UNION ALL SELECT 'silver_lab', serial_number, NULL, NULL, doctor_s_id, coalesce(collect_report_y_n = 'y', false) FROM sl""",
    "bronze_late_rows": " UNION ALL ".join("SELECT * FROM " + _late_rows(*feed) for feed in [
        ("appointment_records", "booking_date"), ("diagnosis_records", "checkup_date"), ("medications", "start_date"),
        ("lab_reports", "Booking_date"), ("billing_records", "Payment_Date"), ("patient_history", "current_visit_date")]),
    "visit_billing_match": _S + """, matched AS (SELECT a.appointment_id, count(*) AS bills, sum(CAST(b.treatment_cost AS DECIMAL(38,6))) AS amount,
          count_if(a.patient_id IS DISTINCT FROM b.patient_id) AS others
        FROM sa a JOIN sb b ON b.appointment_id = a.appointment_id GROUP BY 1)
      SELECT CASE WHEN m.bills IS NOT NULL THEN 'BILLED' WHEN a.appointment_id IN (SELECT appointment_id FROM b_billing WHERE appointment_id IS NOT NULL)
          THEN 'FAULTY_BILL' ELSE 'UNBILLED' END AS finding, a.department, strftime(a.booking_date, '%Y-%m') AS month, count(*) AS visits,
        coalesce(CAST(sum(m.bills) AS BIGINT), 0) AS bills, coalesce(CAST(sum(m.amount) AS DOUBLE), 0) AS billed_amount,
        coalesce(CAST(sum(m.others) AS BIGINT), 0) AS other_patient_bills
      FROM sa a LEFT JOIN matched m ON m.appointment_id = a.appointment_id GROUP BY 1, 2, 3
      UNION ALL SELECT 'NO_VISIT', NULL, strftime(payment_date, '%Y-%m'), 0, count(*), CAST(sum(CAST(treatment_cost AS DECIMAL(38,6))) AS DOUBLE), 0
      FROM sb WHERE appointment_id IS NULL OR appointment_id NOT IN (SELECT appointment_id FROM sa) GROUP BY 3""",
    # One row per day of the year and group; a gap is a run of days without a prescription.
    "medication_coverage": _S + f""", ran AS (SELECT patient_id, disease, start_date AS s, least(coalesce(end_date, {AS_OF}), {AS_OF}) AS e
        FROM sm WHERE start_date <= {AS_OF} AND (end_date IS NULL OR end_date >= start_date)),
        period AS (SELECT patient_id, disease, greatest(min(s), {AS_OF} - 364) AS first FROM ran GROUP BY ALL),
        days AS (SELECT *, CAST(unnest(generate_series(first, {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS day FROM period),
        marked AS (SELECT d.patient_id, d.disease, d.day, count(r.s) > 0 AS covered FROM days d LEFT JOIN ran r
          ON r.patient_id IS NOT DISTINCT FROM d.patient_id AND r.disease IS NOT DISTINCT FROM d.disease AND d.day BETWEEN r.s AND r.e GROUP BY ALL),
        runs AS (SELECT *, count_if(covered) OVER (PARTITION BY patient_id, disease ORDER BY day) AS run FROM marked),
        gaps AS (SELECT patient_id, disease, run, count(*) AS n, count_if(covered) AS c FROM runs GROUP BY ALL)
      SELECT patient_id, disease, CAST(sum(n) AS INTEGER) AS period_days, CAST(sum(c) AS INTEGER) AS covered_days,
        {_r(_pct('sum(c)', 'sum(n)'), 2)} AS coverage_pct, CAST(max(n - c) AS INTEGER) AS longest_gap_days
      FROM gaps GROUP BY ALL HAVING sum(c) > 0""",
    "patient_versions": """WITH r AS (SELECT trim("Patient_ID") AS patient_id, (delivered_at AT TIME ZONE 'UTC') AS arrived, """ + ", ".join(
        f'trim("{c}") AS {c.lower()}' for c in FEED_COLUMNS["patient_records"][0][1:]) + """ FROM patient_records WHERE "Patient_ID" IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trim("Patient_ID"), delivered_at ORDER BY md5(concat_ws('|', """ + ", ".join(
        f'"{c}"' for c in FEED_COLUMNS["patient_records"][0]) + """)) DESC) = 1),
        c AS (SELECT *, row_number() OVER w AS place, concat_ws(',', """ + ", ".join(
        f"CASE WHEN {c.lower()} IS DISTINCT FROM lag({c.lower()}) OVER w THEN '{c.lower()}' END" for c in FEED_COLUMNS["patient_records"][0][1:]) + """) AS changed
          FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY arrived))
      SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version_no, arrived AS valid_from, lead(arrived) OVER w AS valid_to,
        CASE WHEN place > 1 THEN changed END AS changed_columns, patient_name, state, age, contact, email, address
      FROM c WHERE place = 1 OR changed <> '' WINDOW w AS (PARTITION BY patient_id ORDER BY arrived)""",
    "audit_rejection_history": " UNION ALL ".join(
        f"SELECT TIMESTAMP '{day} {hour}:00:00' AS run_ts, * FROM ({_as_known(_S + ', ' + RULE_LOG, day)} "
        "SELECT rule_id, rule_name, source_table, count(*) AS rejection_count FROM log GROUP BY ALL)"
        for day, hour in [*[(day, "06") for day in _RUN_DAYS], ("2026-01-07", "12")]),
    "audit_stored_marts": "WITH counts AS (" + " UNION ALL ".join(
        f"SELECT DATE '{day}' AS as_of, TIMESTAMP '{updated} 06:00:00' AS last_updated, * FROM ({_as_known(_G, updated)} {marts})"
        # The last run stops after the patient master, so the other marts keep the rows of the run before.
        for day, updated, marts in [
            *[(d, d, "SELECT 'patient_master' AS gold_table, count(*) AS row_count FROM m") for d in _RUN_DAYS],
            *[(d, min(d, "2025-07-07"), _MART_COUNTS) for d in _RUN_DAYS]]) + f""")
      SELECT as_of, gold_table, row_count, before AS prev_count, {_r(_pct('row_count - before', 'before'), 2)} AS change_pct,
        coalesce(abs({_pct('row_count - before', 'before')}) > 20, false) AS alert,
        CASE WHEN row_count > 0 THEN last_updated END AS last_updated, row_count = 0 OR CAST(last_updated AS DATE) < as_of AS stale
      FROM (SELECT *, lag(row_count) OVER (PARTITION BY gold_table ORDER BY as_of) AS before FROM counts)""",
    # bronze and silver
    "bronze_patient": _S + "SELECT * EXCLUDE (ingestion_timestamp, source_file_name) FROM b_patient",
    "bronze_patient_history": _S + "SELECT * EXCLUDE (ingestion_timestamp, source_file_name) FROM b_history",
    "silver_patient": _S + "SELECT * FROM sp",
    "silver_appointment": _S + "SELECT * FROM sa",
    "silver_diagnosis": _S + "SELECT * FROM sd",
    "silver_medication": _S + "SELECT * FROM sm",
    "silver_lab": _S + "SELECT * FROM sl",
    "silver_billing": _S + "SELECT * FROM sb",
    "silver_patient_history": _S + "SELECT * FROM sh",
    "dq_rejection_log": _S + ", " + RULE_LOG + "SELECT rule_id, rule_name, failed_column, source_table, failed_value FROM log",
    "audit_layer_counts": _S + "SELECT 'bronze_patient' AS bronze_table, count(*) AS bronze_count FROM b_patient "
                          "UNION ALL SELECT 'silver_patient', count(*) FROM sp",
    "audit_orphans": _S + "SELECT count(*) AS orphan_appointments FROM sa "
                     "WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM sp)",
    "audit_age_validity": _S + "SELECT CASE WHEN age < 0 OR age > 120 THEN 'OUT_OF_RANGE' ELSE 'VALID' END "
                          "AS age_validity, count(*) AS count FROM sp GROUP BY 1",
    "report_revenue_trend": _S + f"SELECT strftime(payment_date, '%Y-%m') AS month, "
                            f"{_r(_dsum('treatment_cost'), 2)} AS monthly_revenue, count(bill_id) AS bill_count "
                            f"FROM sb GROUP BY 1",
    "report_billing_status": _S + f"SELECT payment_status, count(*) AS bill_count, "
                             f"{_r(_dsum('treatment_cost'), 2)} AS total_amount FROM sb GROUP BY 1",
    "report_lab_trend": _S + "SELECT strftime(booking_date, '%Y-%m') AS month, count(serial_number) AS total_tests, "
                        "count_if(lab_status IN ('BELOW_NORMAL', 'ABOVE_NORMAL')) AS abnormal_tests FROM sl GROUP BY 1",
    "report_top_insurers": _S + f"SELECT insurence_provider AS insurance_provider, "
                           f"{_r(_dsum('insurance_coverage'), 2)} AS covered_amount, count(*) AS bill_count, "
                           f"count(DISTINCT patient_id) AS patient_count FROM sb WHERE insurence_provider IS NOT NULL "
                           f"GROUP BY 1 ORDER BY {_dsum('insurance_coverage')} DESC NULLS LAST, 1 LIMIT 10",
    "filter_lab_status": _S + "SELECT serial_number, patient_id, lab_test_name, lab_status FROM sl",
    # marts
    "patient_master": _G + "SELECT * FROM m",
    "clinical_summary": _G + "SELECT * FROM c",
    "financial_summary": _G + "SELECT * FROM f",
    "doctor_performance": _G + "SELECT * FROM doc",
    "medication_adherence": _G + "SELECT * FROM adh",
    "kpi_summary": _G + f"SELECT count(DISTINCT patient_id) AS total_patients, count(last_appointment_date) AS "
                   f"active_patients, CAST(sum(total_appointments) AS BIGINT) AS total_appointments, "
                   f"CAST({_dsum('total_treatment_cost')} AS DOUBLE) AS total_revenue, "
                   f"CAST({_davg('total_treatment_cost')} AS DOUBLE) AS avg_treatment_cost, {RUN_TS} AS "
                   f"kpi_refresh_timestamp FROM m",
    "risk_distribution": _G + f"SELECT risk_category, count(patient_id) AS patient_count, {RUN_TS} AS "
                         f"kpi_refresh_timestamp FROM rk GROUP BY 1",
    # views and KPIs
    "vw_patient_overview": _G + "SELECT m.patient_id, m.patient_name, m.sex, m.state, m.age, m.diease_name AS "
                           "primary_disease, m.total_appointments, m.last_appointment_date, m.unique_diagnoses, "
                           "m.active_medications, m.total_lab_tests, m.abnormal_lab_count, m.total_treatment_cost, "
                           "m.total_insurance_coverage, rk.risk_category, rk.overall_risk_score FROM m "
                           "LEFT JOIN rk ON rk.patient_id = m.patient_id",
    "vw_executive_kpis": _G + f"SELECT count(DISTINCT patient_id) AS total_patients, count(DISTINCT CASE WHEN "
                         f"{ACTIVE_90} THEN patient_id END) AS active_patients, CAST(sum(total_appointments) AS "
                         f"BIGINT) AS total_appointments, {_r(_dsum('total_treatment_cost'), 2)} AS total_revenue_inr, "
                         f"{_r(_davg('total_treatment_cost'), 2)} AS avg_treatment_cost_inr FROM m",
    "vw_disease_prevalence": _G + f"SELECT primary_disease, patient_count, "
                             f"{_r(_pct('patient_count', 'sum(patient_count) OVER ()'), 2)} AS prevalence_pct, "
                             f"CAST(avg_cost AS DOUBLE) AS avg_treatment_cost FROM {DISEASES}",
    "vw_high_risk_patients": _G + "SELECT patient_id, patient_name, age, state, risk_category, overall_risk_score, "
                             "age_risk, lab_risk, financial_risk, total_treatment_cost, abnormal_lab_count FROM rk "
                             "WHERE risk_category = 'HIGH_RISK' ORDER BY overall_risk_score DESC, patient_id",
    "vw_doctor_revenue": _G + f"SELECT doctor_name, department, total_appointments, unique_patients, "
                         f"{_r('avg_charge_inr', 2)} AS avg_charge_inr, {_r('total_revenue_inr', 2)} AS "
                         f"total_revenue_inr, {_r(_money_pct('total_revenue_inr', 'unique_patients * 100'), 2)} "
                         f"AS revenue_per_patient FROM doc ORDER BY doc.total_revenue_inr DESC NULLS LAST",
    "vw_medication_adherence": _G + ADHERENCE_BY_DISEASE,
    "kpi_headline": _G + f"SELECT count(DISTINCT patient_id) AS total_patients, count(DISTINCT CASE WHEN {ACTIVE_90} "
                    f"THEN patient_id END) AS active_patients, CAST(sum(total_appointments) AS BIGINT) AS "
                    f"total_appointments, count_if(risk_category = 'HIGH_RISK') AS high_risk_count FROM rk",
    "kpi_financial": _G + f"SELECT {_r(_dsum('total_treatment_cost'), 2)} AS total_revenue, "
                     f"{_r(_davg('total_treatment_cost'), 2)} AS avg_treatment_cost_inr, "
                     f"{_r(_davg('insurance_coverage_pct'), 2)} AS avg_insurance_coverage_pct, "
                     f"{_r(_pct('sum(upi_payments)', 'sum(total_bills)'), 2)} AS upi_share FROM f",
    "kpi_clinical_rates": _G + f"SELECT (SELECT {_r(_davg('adherence_rate'), 2)} FROM adh) AS "
                          f"overall_adherence_rate_pct, (SELECT {LAB_RATE} FROM c) AS lab_abnormality_rate_pct",
    "kpi_doctor_counts": _G + f"SELECT count(DISTINCT doctore_id) AS total_doctors, "
                         f"{_r(_davg('unique_patients'), 1)} AS avg_patients_per_doctor FROM doc",
    "kpi_disease_distribution": _G + f"SELECT primary_disease, patient_count, "
                                f"{_r(_pct('patient_count', 'sum(patient_count) OVER ()'), 2)} AS pct FROM {DISEASES} "
                                f"ORDER BY patient_count DESC, primary_disease",
    "kpi_revenue_by_state": _G + f"SELECT state, {_r(_dsum('total_treatment_cost'), 2)} AS total_revenue_inr "
                            f"FROM f GROUP BY state ORDER BY 2 DESC NULLS LAST",
    "kpi_doctor_workload": _G + "SELECT doctor_name, department, total_appointments, unique_patients FROM doc "
                           "ORDER BY total_appointments DESC",
    "kpi_risk_counts": _G + "SELECT risk_category, count(patient_id) AS patient_count FROM rk GROUP BY 1 "
                       "ORDER BY 2 DESC",
    "kpi_avg_out_of_pocket": _G + f"SELECT {_r('avg(CAST(total_treatment_cost AS DECIMAL(38,6)) - CAST(total_insurance_coverage AS DECIMAL(38,6)))', 2)} "
                             f"AS avg_out_of_pocket FROM f WHERE total_treatment_cost IS NOT NULL AND "
                             f"total_insurance_coverage IS NOT NULL",
    "kpi_case_counts": _G + "SELECT (SELECT count_if(patient_id IS NOT NULL AND active_med_count > 0) FROM c) AS "
                       "active_cases, (SELECT CAST(sum(total_diagnoses) AS BIGINT) FROM c) AS total_diagnoses, "
                       "(SELECT count(DISTINCT disease_name) FROM sd) AS distinct_diseases",
    # reports
    "report_totals": _G + f"SELECT count(DISTINCT patient_id) AS total_patients, CAST(sum(total_appointments) AS "
                     f"BIGINT) AS total_appointments, {_r(_dsum('total_treatment_cost'), 2)} AS total_revenue_inr, "
                     f"{_r(_davg('total_treatment_cost'), 2)} AS avg_treatment_cost_inr, count(DISTINCT CASE WHEN "
                     f"{ACTIVE_90} THEN patient_id END) AS active_patients FROM m",
    "report_state_revenue": _G + f"SELECT state, count(DISTINCT patient_id) AS patient_count, "
                            f"{_r(_dsum('total_treatment_cost'), 2)} AS total_revenue_inr, "
                            f"{_r(_davg('total_treatment_cost'), 2)} AS avg_revenue_per_patient FROM f "
                            f"WHERE state IS NOT NULL GROUP BY state ORDER BY 3 DESC",
    "report_appointment_trend": _G + "SELECT strftime(last_appointment_date, '%Y-%m') AS month, count(DISTINCT "
                                "patient_id) AS active_patients, CAST(sum(total_appointments) AS BIGINT) AS "
                                "total_appointments FROM m WHERE last_appointment_date IS NOT NULL GROUP BY 1 ORDER BY 1",
    "report_age_groups": _G + f"SELECT {AGE_GROUP} AS age_group, count(patient_id) AS patient_count FROM m "
                         f"GROUP BY 1 ORDER BY 1",
    "report_top_diseases": _G + f"SELECT primary_disease, patient_count, "
                           f"{_r(_pct('patient_count', 'sum(patient_count) OVER ()'), 2)} AS pct_of_total "
                           f"FROM {DISEASES} ORDER BY patient_count DESC, primary_disease LIMIT 15",
    "report_risk_categories": _G + f"SELECT risk_category, count(patient_id) AS patient_count, "
                              f"{_r('avg(overall_risk_score)', 2)} AS avg_risk_score FROM rk GROUP BY 1 ORDER BY 3 DESC",
    "report_lab_abnormality": _G + f"SELECT patient_id, total_lab_tests, above_normal_count, below_normal_count, "
                              f"{_r(_pct('above_normal_count + below_normal_count', 'total_lab_tests'), 2)} AS "
                              f"abnormality_rate_pct, lab_risk_flag FROM c "
                              f"ORDER BY 5 DESC NULLS LAST, patient_id ASC NULLS LAST LIMIT 50",
    "report_adherence": _G + f"SELECT disease, patient_count, avg_adherence_pct AS avg_adherence_rate, total_cost AS "
                        f"total_medicine_cost FROM ({ADHERENCE_BY_DISEASE}) ORDER BY 3",
    "report_high_risk": _G + "SELECT patient_id, risk_category, overall_risk_score, age_risk, lab_risk, "
                        "financial_risk, total_appointments, total_treatment_cost FROM rk "
                        "WHERE risk_category = 'HIGH_RISK' ORDER BY overall_risk_score DESC, patient_id",
    "report_doctors": _G + f"SELECT doctor_name, department, total_appointments, unique_patients, "
                      f"{_r('avg_charge_inr', 2)} AS avg_charge_inr, {_r('total_revenue_inr', 2)} AS "
                      f"total_revenue_inr FROM doc ORDER BY total_appointments DESC",
    "report_departments": _G + f"SELECT department, CAST(sum(total_appointments) AS BIGINT) AS total_appointments, "
                          f"count(DISTINCT doctore_id) AS doctor_count, {_r('avg(total_appointments)', 1)} AS "
                          f"avg_appts_per_doctor FROM doc GROUP BY 1 ORDER BY 2 DESC",
    "report_visit_frequency": _G + f"SELECT {VISIT_BAND} AS visit_frequency_band, count(patient_id) AS "
                              f"patient_count FROM m GROUP BY 1",
    "report_insurance": _G + f"SELECT patient_id, state, {_r('total_treatment_cost', 2)} AS total_cost, "
                        f"{_r('total_insurance_coverage', 2)} AS total_covered, "
                        f"{_r('CAST(total_treatment_cost AS DECIMAL(38,6)) - CAST(total_insurance_coverage AS DECIMAL(38,6))', 2)} "
                        f"AS out_of_pocket, {_r('insurance_coverage_pct', 2)} AS coverage_pct FROM f "
                        f"ORDER BY 5 DESC NULLS LAST",
    "report_payment_modes": _G + "SELECT 'UPI' AS payment_mode, CAST(sum(upi_payments) AS BIGINT) AS "
                            "transaction_count FROM f UNION ALL SELECT 'CASH', CAST(sum(cash_payments) AS BIGINT) FROM f",
    "report_active_split": _G + f"SELECT 'ACTIVE' AS activity, count(DISTINCT CASE WHEN {ACTIVE_90} THEN patient_id "
                           f"END) AS patient_count FROM m UNION ALL SELECT 'INACTIVE', count(DISTINCT CASE WHEN "
                           f"NOT coalesce({ACTIVE_90}, false) THEN patient_id END) FROM m",
    "report_busiest_department": _G + "SELECT department, CAST(sum(total_appointments) AS BIGINT) AS "
                                 "total_appointments FROM doc GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1",
    # dashboard datasets
    "exec_kpi": _G + f"SELECT count(DISTINCT patient_id) AS total_patients, CAST(sum(total_appointments) AS BIGINT) "
                f"AS total_appointments, count(DISTINCT CASE WHEN {ACTIVE_90} THEN patient_id END) AS "
                f"active_patients FROM m",
    "exec_kpi_fin": _G + f"SELECT {EXEC_FIN} FROM f",
    "exec_by_state": _G + f"SELECT m.state, count(DISTINCT m.patient_id) AS patient_count, "
                     f"CAST(sum(m.total_appointments) AS BIGINT) AS total_appointments, "
                     f"{_r(_dsum('f.total_treatment_cost'), 0)} AS total_revenue_inr, "
                     f"{_r(_davg('f.total_treatment_cost'), 0)} AS avg_treatment_cost_inr "
                     f"FROM m JOIN f ON f.patient_id = m.patient_id WHERE m.state IS NOT NULL "
                     f"GROUP BY m.state ORDER BY 4 DESC",
    "exec_appt_trend": _G + f"SELECT {MONTH_TS} AS appt_month, count(DISTINCT patient_id) AS patient_count, "
                       f"CAST(sum(total_appointments) AS BIGINT) AS total_appointments FROM m "
                       f"WHERE last_appointment_date IS NOT NULL GROUP BY 1 ORDER BY 1",
    "exec_sex_dist": _G + "SELECT coalesce(sex, 'Unknown') AS sex, count(DISTINCT patient_id) AS patient_count "
                     "FROM m GROUP BY 1 ORDER BY 2 DESC",
    "clin_kpi_lab": _G + f"SELECT count(patient_id) AS total_patients, CAST(sum(unique_diseases) AS BIGINT) AS "
                    f"total_disease_records, {_r(LAB_RATE + ' / 100', 4)} AS lab_abnormality_pct, "
                    f"count_if(lab_risk_flag AND patient_id IS NOT NULL) AS lab_risk_patients, "
                    f"CAST(sum(active_med_count) AS BIGINT) AS total_active_medications FROM c",
    "clin_kpi_adherence": _G + f"SELECT {_r(_davg('adherence_rate') + ' / 100', 4)} AS avg_adherence_rate "
                          f"FROM adh WHERE {NAMED_DISEASE}",
    "clin_adherence_detail": _G + f"SELECT disease, count(DISTINCT patient_id) AS patient_count, "
                             f"{_r(_davg('adherence_rate') + ' / 100', 4)} AS avg_adherence_rate, "
                             f"{_r(_dsum('total_medicine_cost'), 0)} AS total_medicine_cost FROM adh "
                             f"WHERE {NAMED_DISEASE} GROUP BY 1 ORDER BY 3",
    "clin_risk_detail": _G + f"SELECT patient_id, risk_category, overall_risk_score, age_risk, lab_risk, "
                        f"financial_risk, total_appointments, {_r('total_treatment_cost', 0)} AS "
                        f"total_treatment_cost FROM rk ORDER BY overall_risk_score DESC, patient_id LIMIT 50",
    "clin_disease_dist": _G + f"SELECT primary_disease, patient_count FROM {DISEASES} "
                         f"ORDER BY patient_count DESC, primary_disease LIMIT 10",
    "clin_unique_diseases": _G + f"SELECT CAST(count(*) AS BIGINT) AS unique_diseases FROM (SELECT * FROM "
                            f"{DISEASES} LIMIT 10)",
    "op_kpi": _G + f"SELECT count(DISTINCT doctor_name) AS total_doctors, count(DISTINCT department) AS "
              f"total_departments, CAST(sum(total_appointments) AS BIGINT) AS total_appointments, "
              f"CAST(sum(unique_patients) AS BIGINT) AS total_unique_patients, "
              f"{_r(_dsum('total_revenue_inr'), 0)} AS total_revenue_inr FROM doc",
    "op_by_dept": _G + "SELECT department, CAST(sum(total_appointments) AS BIGINT) AS total_appointments, "
                  "count(DISTINCT doctore_id) AS doctor_count, CAST(sum(unique_patients) AS BIGINT) AS "
                  "total_patients FROM doc GROUP BY 1 ORDER BY 2 DESC",
    "op_doctor_perf": _G + f"SELECT doctor_name, department, total_appointments, unique_patients, "
                      f"{_r('avg_charge_inr', 0)} AS avg_charge_inr, {_r('total_revenue_inr', 0)} AS "
                      f"total_revenue_inr FROM doc ORDER BY {DOCTOR_ORDER} LIMIT 15",
    "op_revenue_by_doctor": _G + f"SELECT doctor_name, {_r('total_revenue_inr', 0)} AS total_revenue_inr, "
                            f"total_appointments FROM doc WHERE total_revenue_inr IS NOT NULL ORDER BY "
                            f"doc.total_revenue_inr DESC, doctore_id ASC NULLS FIRST, doctor_name ASC NULLS FIRST, "
                            f"department ASC NULLS FIRST LIMIT 12",
    "op_avg_appts_per_dept": _G + "SELECT avg(t) AS avg_appts_per_dept FROM (SELECT department, "
                             "sum(total_appointments) AS t FROM doc GROUP BY 1)",
    "fin_kpi": _G + f"SELECT {EXEC_FIN}, CAST(sum(paid_bills) AS BIGINT) AS total_paid_bills, "
               f"CAST(sum(total_bills) AS BIGINT) AS total_bills, CAST(sum(upi_payments) AS BIGINT) AS "
               f"total_upi_payments, CAST(sum(cash_payments) AS BIGINT) AS total_cash_payments FROM f",
    "fin_by_state": _G + f"SELECT m.state, count(DISTINCT m.patient_id) AS patient_count, "
                    f"{_r(_dsum('f.total_treatment_cost'), 0)} AS total_revenue_inr, "
                    f"{_r(_davg('f.total_treatment_cost'), 0)} AS avg_treatment_cost_inr, "
                    f"{_r(_davg('f.insurance_coverage_pct') + ' / 100', 4)} AS avg_insurance_pct, "
                    f"CAST(sum(f.paid_bills) AS BIGINT) AS paid_bills, CAST(sum(f.total_bills) AS BIGINT) AS "
                    f"total_bills FROM m JOIN f ON f.patient_id = m.patient_id WHERE m.state IS NOT NULL "
                    f"GROUP BY m.state ORDER BY 3 DESC",
    "fin_rev_trend": _G + f"SELECT {MONTH_TS} AS revenue_month, {_r(_dsum('f.total_treatment_cost'), 0)} AS "
                     f"monthly_revenue, count(DISTINCT m.patient_id) AS patient_count FROM m JOIN f ON "
                     f"f.patient_id = m.patient_id WHERE m.last_appointment_date IS NOT NULL GROUP BY 1 ORDER BY 1",
    "fin_patient_detail": _G + f"SELECT f.patient_id, m.state, {_r('f.total_treatment_cost', 0)} AS total_cost, "
                          f"{_r('f.total_insurance_coverage', 0)} AS insurance_covered, "
                          f"{_r('CAST(f.total_treatment_cost AS DECIMAL(38,6)) - CAST(f.total_insurance_coverage AS DECIMAL(38,6))', 0)} "
                          f"AS out_of_pocket, {_r('f.insurance_coverage_pct', 2)} AS coverage_pct, f.upi_payments, "
                          f"f.cash_payments, f.paid_bills, f.total_bills FROM f JOIN m ON m.patient_id = f.patient_id "
                          f"ORDER BY out_of_pocket DESC NULLS LAST, f.patient_id LIMIT 50",
    # filters, sharing and audits
    "filter_master": _G + f"SELECT patient_id, state, last_appointment_date FROM m WHERE last_appointment_date "
                     f"BETWEEN {AS_OF} - INTERVAL 90 DAY AND {AS_OF}",
    "mask_pii": _G + "SELECT patient_id, sex, state, age, CASE WHEN email IS NOT NULL THEN '***@' || "
                "split_part(email, '@', -1) END AS email, CASE WHEN length(contact) <= 4 THEN contact ELSE "
                "repeat('X', length(contact) - 4) || right(contact, 4) END AS contact, total_appointments, "
                "last_appointment_date, primary_disease, total_treatment_cost FROM m",
    "audit_nulls": _G + "SELECT count_if(patient_id IS NULL) AS null_patient_ids, count_if(total_treatment_cost IS "
                   "NULL) AS null_costs, count_if(total_appointments IS NULL) AS null_appts FROM m",
    "audit_raw_counts": " UNION ALL ".join(
        f"SELECT '{raw}' AS table_name, count(*) AS record_count FROM {feed}" for raw, feed in [
            ("raw_patient_records", "patient_records"), ("raw_appointment_records", "appointment_records"),
            ("raw_diagnosis_records", "diagnosis_records"), ("raw_medication", "medications"),
            ("raw_lab_reports", "lab_reports"), ("raw_billing_records", "billing_records"),
            ("raw_patient_history", "patient_history")]),
    "audit_rejections_today": _S + ", " + RULE_LOG + f"SELECT rule_name, source_table, count(*) AS rejection_count, "
                              f"{RUN_TS} AS last_rejected_at FROM log GROUP BY 1, 2 ORDER BY 3 DESC",
}

# Queries over the same rows from other angles ----------------------------------

_LAB_COLS = FEED_COLUMNS["lab_reports"][0]
_FEEDS_RAW = [("patient_records", "raw_patient_records"), ("appointment_records", "raw_appointment_records"),
              ("diagnosis_records", "raw_diagnosis_records"), ("medications", "raw_medication"),
              ("lab_reports", "raw_lab_reports"), ("billing_records", "raw_billing_records"),
              ("patient_history", "raw_patient_history")]
_BRONZE = [("bronze_patient", "b_patient"), ("bronze_appointment", "b_appointment"),
           ("bronze_diagnosis", "b_diagnosis"), ("bronze_medication", "b_medication"), ("bronze_lab", "b_lab"),
           ("bronze_billing", "b_billing"), ("bronze_patient_history", "b_history")]
_SILVER = [("silver_patient", "sp"), ("silver_appointment", "sa"), ("silver_diagnosis", "sd"),
           ("silver_medication", "sm"), ("silver_lab", "sl"), ("silver_billing", "sb"),
           ("silver_patient_history", "sh")]
_GOLD = [("patient_master", "m"), ("patient_clinical_summary", "c"), ("patient_financial_summary", "f"),
         ("doctor_performance_summary", "doc"), ("medication_adherence_summary", "adh"),
         ("patient_risk_summary", "rk")]
# Per table with rules: rows before rules, rows after them.
_RULED = [("silver_appointment", "sa0", "sa"), ("silver_billing", "sb0", "sb"), ("silver_diagnosis", "sd", "sd"),
          ("silver_medication", "sm0", "sm"), ("silver_patient", "sp0", "sp")]
# Per rule: its table before rules and its condition.
_RULE_TESTS = [
    ("DQ001", "sp0", "patient_id IS NOT NULL"), ("DQ002", "sa0", "appointment_id IS NOT NULL"),
    ("DQ003", "sd", "diagnosis_code IS NOT NULL"), ("DQ004", "sb0", "treatment_cost >= 0"),
    ("DQ005", "sm0", "medicine_price >= 0"), ("DQ006", "sp0", f"regexp_matches(email, '{EMAIL}')"),
    ("DQ007", "sa0", f"booking_date <= {AS_OF}"), ("DQ008", "sp0", "age BETWEEN 0 AND 120"),
]
_LOG_COUNTS = ("(SELECT source_table, count(*) AS n FROM log GROUP BY 1) lc")


def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


ORACLE_SQL.update({
    "feed_to_raw": "SELECT " + ", ".join(f'"{c}" AS {c.lower()}' for c in _LAB_COLS)
    + ", (delivered_at AT TIME ZONE 'UTC') AS ingestion_timestamp, delivery_file AS source_file_name, "
      "strftime(delivered_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS load_date, md5(concat_ws('|', "
    + ", ".join(f'"{c}"' for c in _LAB_COLS) + ")) AS record_hash FROM lab_reports",
    "ingest_feeds": _union([f"SELECT '{raw}' AS raw_table, '{feed}' AS source_feed, count(*) AS rows_appended "
                            f"FROM {feed}" for feed, raw in _FEEDS_RAW]),
    "bronze_load": _S + _union([f"SELECT '{t}' AS bronze_table, count(*) AS row_count FROM {cte}"
                                for t, cte in _BRONZE]),
    "upsert_batch": _S + "SELECT appointment_id, patient_id, doctor_name, doctore_id, booking_date, department, "
                    "visit_type, status_y_n, ingestion_timestamp, record_hash FROM b_appointment",
    "silver_build": _S + ", " + RULE_LOG + _union([
        f"SELECT '{t}' AS silver_table, (SELECT count(*) FROM {cte}) AS row_count, "
        f"(SELECT count(*) FROM log WHERE source_table = '{t}') AS rejected_rows" for t, cte in _SILVER]),
    "gold_build": _G + _union([f"SELECT '{t}' AS gold_table, count(*) AS row_count FROM {cte}" for t, cte in _GOLD]),
    "dashboard_refresh": _G + "SELECT 'kpi_summary' AS table_name, CAST(1 AS BIGINT) AS row_count UNION ALL "
                         "SELECT 'risk_distribution', count(DISTINCT risk_category) FROM rk",
    "daily_run": _G + _union(
        [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {cte}" for t, cte in _BRONZE]
        + [f"SELECT 'silver', '{t}', count(*) FROM {cte}" for t, cte in _SILVER]
        + [f"SELECT 'gold', '{t}', count(*) FROM {cte}" for t, cte in _GOLD]
        + ["SELECT 'gold', 'kpi_summary', 1", "SELECT 'gold', 'risk_distribution', count(DISTINCT risk_category) "
           "FROM rk"]),
    "dq_pass_rate": _S + _union([
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {before}) AS total_rows, (SELECT count(*) FROM {after}) "
        f"AS passed_rows, (SELECT count(*) FROM {before}) - (SELECT count(*) FROM {after}) AS failed_rows, "
        f"coalesce({_r(_pct(f'(SELECT count(*) FROM {after})', f'(SELECT count(*) FROM {before})'), 2)}, 0) "
        f"AS pass_pct" for t, before, after in _RULED]),
    "dq_rate_gate": _S + "SELECT rule_id, tested_rows, failed_rows, coalesce("
                    + _r(_pct("failed_rows", "tested_rows"), 2) + ", 0) AS rejection_rate_pct, CASE WHEN "
                    "coalesce(" + _pct("failed_rows", "tested_rows") + ", 0) < 5 THEN 'PASS' ELSE 'FAIL' END AS "
                    "gate FROM (" + _union([
                        f"SELECT '{rid}' AS rule_id, count(*) AS tested_rows, count(*) FILTER (WHERE NOT "
                        f"coalesce({cond}, false)) AS failed_rows FROM {src}" for rid, src, cond in _RULE_TESTS]) + ")",
    "audit_rejection_rows": _S + ", " + RULE_LOG + "SELECT rule_id, rule_name, failed_column, source_table, "
                            f"{RUN_TS} AS rejection_timestamp, failed_value FROM log",
    "audit_rejection_trend": _S + ", " + RULE_LOG + f"SELECT rule_name, source_table, count(*) AS rejection_count, "
                             f"CAST({RUN_TS} AS DATE) AS rejection_date FROM log GROUP BY 1, 2",
    "audit_freshness": _G + _union([f"SELECT '{t}' AS gold_table, CASE WHEN count(*) > 0 THEN {RUN_TS} END AS "
                                    f"last_updated FROM {cte}" for t, cte in _GOLD]),
    "audit_count_drift": "SELECT feed, delivery_date, row_count, prev_count, "
                         + _r(_pct("row_count - prev_count", "prev_count"), 2) + " AS change_pct, coalesce(abs("
                         + _pct("row_count - prev_count", "prev_count") + ") > 20, false) AS alert FROM ("
                         "SELECT *, lag(row_count) OVER (PARTITION BY feed ORDER BY delivery_date) AS prev_count "
                         "FROM (" + _union([
                             f"SELECT '{feed}' AS feed, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS "
                             f"delivery_date, count(*) AS row_count FROM {feed} GROUP BY 2"
                             for feed, _ in _FEEDS_RAW]) + "))",
    "filter_options": _G + "SELECT filter_name, value, CAST(row_number() OVER (PARTITION BY filter_name ORDER BY "
                      "value ASC NULLS FIRST) AS INTEGER) AS position FROM (" + _union([
                          "SELECT DISTINCT 'state' AS filter_name, state AS value FROM m",
                          "SELECT DISTINCT 'disease', primary_disease FROM m WHERE primary_disease IS NOT NULL",
                          "SELECT DISTINCT 'department', department FROM doc",
                          "SELECT DISTINCT 'doctor', doctor_name FROM doc",
                          "SELECT DISTINCT 'insurance_provider', insurence_provider FROM sb"]) + ")",
    "kpi_status": _G + "SELECT kpi_name, value, CASE WHEN value IS NULL THEN 'UNKNOWN' "
                  "WHEN kpi_name = 'high_risk_count' THEN (CASE WHEN value >= 100 THEN 'CRITICAL' ELSE 'OK' END) "
                  "WHEN kpi_name = 'lab_abnormality_rate_pct' THEN (CASE WHEN value >= 40 THEN 'CRITICAL' "
                  "WHEN value >= 20 THEN 'WARNING' ELSE 'OK' END) "
                  "ELSE (CASE WHEN value <= 50 THEN 'CRITICAL' WHEN value <= 70 THEN 'WARNING' ELSE 'OK' END) END "
                  "AS status FROM (SELECT 'high_risk_count' AS kpi_name, CAST(count_if(risk_category = 'HIGH_RISK') "
                  "AS DOUBLE) AS value FROM rk UNION ALL SELECT 'lab_abnormality_rate_pct', (SELECT "
                  + LAB_RATE + " FROM c) UNION ALL SELECT 'overall_adherence_rate_pct', (SELECT "
                  + _r(_davg("adherence_rate"), 2) + " FROM adh))",
})

# Dashboard datasets that show the same rows as a report.
ORACLE_SQL.update({
    "exec_age_dist": ORACLE_SQL["report_age_groups"],
    "op_age_dist_master": ORACLE_SQL["report_age_groups"],
    "clin_by_risk": ORACLE_SQL["report_risk_categories"],
    "fin_payment_mode": ORACLE_SQL["report_payment_modes"],
})

ORACLE_SQL["run_validation"] = (
    WITH_GOLD + ", " + RULE_LOG
    + "SELECT layer, table_name, row_count, CASE WHEN table_name = 'dq_rejection_log' THEN (CASE WHEN "
      "row_count > 1000 THEN 'WARN' ELSE 'OK' END) WHEN row_count IS NULL THEN 'ERROR' WHEN row_count = 0 "
      "THEN 'WARN' ELSE 'OK' END AS status FROM ("
    + _union([f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {cte}"
              for t, cte in _BRONZE]
             + [f"SELECT 'silver', '{t}', count(*) FROM {cte}" for t, cte in _SILVER]
             + [f"SELECT 'gold', '{t}', count(*) FROM {cte}" for t, cte in _GOLD]
             + ["SELECT 'gold', 'kpi_summary', 1", "SELECT 'audit', 'dq_rejection_log', count(*) FROM log"])
    + ")"
)

ORACLE_SQL["silver_billing_documented"] = (
    WITH_SILVER + "SELECT * REPLACE (upper(trim(payment_status)) AS payment_status), trim(insurence_number) AS "
    "insurance_number, trim(insurence_provider) AS insurance_provider FROM sb"
)
