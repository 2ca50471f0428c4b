"""The events of each patient, from all silver tables, in one dated sequence."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.feeds import APPOINTMENT, BILLING, DIAGNOSIS, LAB, MEDICATION, PATIENT, Feed
from carelake.operators.numbering import number_rows

#: Per kind of event its silver table, and the columns with its date, id and detail.
EVENTS = {
    "appointment": (APPOINTMENT, "booking_date", "appointment_id", "department"),
    "diagnosis": (DIAGNOSIS, "checkup_date", "record_id", "disease_name"),
    "prescription": (MEDICATION, "start_date", "medication_id", "medication_name"),
    "lab": (LAB, "booking_date", "serial_number", "lab_test_name"),
    "bill": (BILLING, "payment_date", "bill_id", "payment_status"),
}


def patient_timeline(silver: Callable[[Feed], DataFrame]) -> DataFrame:
    """Every event of a clean patient, numbered by date, kind and id (NULLs last),
    with the days since the event before.

    ``silver`` gives a feed's silver table. Events without a date, id or detail
    count too. A patient with a large share of all events is spread over tasks.
    """
    kinds = [
        silver(feed).select(
            "patient_id", F.col(date).alias("event_date"), F.lit(kind).alias("event_type"),
            F.col(event_id).alias("event_id"), F.col(detail).alias("detail"),
        )
        for kind, (feed, date, event_id, detail) in EVENTS.items()
    ]
    # Patients are few beside their events; adaptive execution broadcasts them or splits a large patient's part.
    events = reduce(DataFrame.unionByName, kinds).join(silver(PATIENT).select("patient_id"), "patient_id", "left_semi")
    order = [F.col(c).asc_nulls_last() for c in ("event_date", "event_type", "event_id", "detail")]
    numbered = number_rows(events, "patient_id", order, "event_no", {"previous_date": "event_date"})
    return numbered.select(
        "patient_id", "event_no", "event_date", "event_type", "event_id", "detail",
        F.datediff("event_date", "previous_date").alias("days_since_previous"),
    )
