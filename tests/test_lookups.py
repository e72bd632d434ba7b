"""A lookup by key equals that key's rows in the whole list."""

import pytest

from hostelry import jobs


@pytest.mark.parametrize("job, column, option", [
    (jobs.booking_folios, "booking_id", "booking_id"), (jobs.guest_history, "guest_id", "guest_id"),
    (jobs.room_type_catalog, "slug", "slug"), (jobs.list_payments, "booking_ref", "booking_id")])
def test_lookup_equals_filtered_list(spark, sf01, job, column, option):
    whole = job(spark, sf01).drop("position")
    key = value = whole.orderBy(column).select(column).first()[0]
    if column != option:
        key = spark.read.parquet(f"{sf01}/bookings.parquet").filter(f"{column} = '{value}'").first().id
    found = job(spark, sf01, **{option: key}).drop("position").collect()
    assert found and sorted(map(str, found)) == sorted(map(str, whole.filter(whole[column] == value).collect()))
