"""Clinic schema: twelve tables covering doctors, patients, appointments, prescriptions and billing."""

from tallyhouse.sources.table import Table, optional, required

DEPARTMENTS = Table(
    "departments",
    required("dept_id", "bigint"),
    optional("dept_name", "string", width=20),
    optional("floor", "int"),
)

DOCTORS = Table(
    "doctors",
    required("doctor_id", "bigint"),
    optional("doctor_name", "string", width=20),
    optional("dept_id", "bigint", parent="departments"),
    optional("position", "string", width=10),
    optional("joined_date", "date"),
)

PATIENTS = Table(
    "patients",
    required("patient_id", "bigint"),
    optional("patient_name", "string", width=20),
    optional("gender", "string", width=1),
    optional("age", "int"),
    optional("city", "string", width=20),
    optional("insurance_type", "string", width=20),
    optional("registered_date", "date"),
)

ROOMS = Table(
    "rooms",
    required("room_id", "bigint"),
    optional("room_no", "string", width=10),
    optional("dept_id", "bigint", parent="departments"),
    optional("bed_count", "int"),
)

DIAGNOSES = Table(
    "diagnoses",
    required("diagnosis_id", "bigint"),
    optional("diagnosis_name", "string", width=30),
    optional("icd_code", "string", width=10),
)

TREATMENTS = Table(
    "treatments",
    required("treatment_id", "bigint"),
    optional("treatment_name", "string", width=30),
    optional("base_cost", "int"),
)

MEDICATIONS = Table(
    "medications",
    required("medication_id", "bigint"),
    optional("medication_name", "string", width=30),
    optional("unit_price", "int"),
)

APPOINTMENTS = Table(
    "appointments",
    required("appointment_id", "bigint"),
    optional("patient_id", "bigint", parent="patients"),
    optional("doctor_id", "bigint", parent="doctors"),
    optional("appointment_date", "date"),
    optional("appointment_time", "string", width=6),
    optional("status", "string", width=10),
)

APPOINTMENT_DIAGNOSES = Table(
    "appointment_diagnoses",
    required("id", "bigint"),
    optional("appointment_id", "bigint", parent="appointments"),
    optional("diagnosis_id", "bigint", parent="diagnoses"),
)

APPOINTMENT_TREATMENTS = Table(
    "appointment_treatments",
    required("id", "bigint"),
    optional("appointment_id", "bigint", parent="appointments"),
    optional("treatment_id", "bigint", parent="treatments"),
    optional("qty", "int"),
)

PRESCRIPTIONS = Table(
    "prescriptions",
    required("prescription_id", "bigint"),
    optional("appointment_id", "bigint", parent="appointments"),
    optional("medication_id", "bigint", parent="medications"),
    optional("days", "int"),
)

BILLINGS = Table(
    "billings",
    required("appointment_id", "bigint", parent="appointments"),
    optional("total_cost", "int"),
    optional("payment_method", "string", width=10),
    optional("billed_date", "date"),
)

TABLES = (
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    ROOMS,
    DIAGNOSES,
    TREATMENTS,
    MEDICATIONS,
    APPOINTMENTS,
    APPOINTMENT_DIAGNOSES,
    APPOINTMENT_TREATMENTS,
    PRESCRIPTIONS,
    BILLINGS,
)
