"""Merging guest records. All guests are made up for this test."""

from helpers import bundle

from hostelry.plans.persons import merge_guests
from hostelry.plans.postings import Output


def guest(i, **more):
    return {"id": i, "uuid": f"u{i}", "first_name": f"First{i}", "last_name": f"Last{i}", **more}


def test_linked_records_become_one_and_references_follow(spark, tmp_path):
    guests = [guest(1, email="A@x.org", phone="  ", id_type="passport"),
              guest(2, email=" a@X.org ", phone="22", id_type="other", id_number="N 1", is_vip=True),
              guest(3, email="c@x.org", phone="33", id_type="other", id_number="n1", address="Lane 3"),
              guest(4, email=" ", is_vip=None), guest(5, email=" ")]
    t = bundle(spark, guests=guests, bookings=[{"id": i, "guest_id": g} for i, g in enumerate([1, 2, 3, 3, 4, 77])],
               payments=[{"id": 1, "guest_id": 2}, {"id": 1, "guest_id": 2}, {"id": 2, "guest_id": 5}],
               lost_found=[{"id": 1, "linked_guest_id": 3}, {"id": 2}])
    got = {r.guest_id: r for r in merge_guests(t, Output(f"{tmp_path}/out")).collect()}
    assert {g: (r.merged, r.bookings, r.is_vip) for g, r in got.items()} == {1: (2, 4, True), 4: (0, 1, False), 5: (0, 0, False)}
    assert tuple(got[1])[2:8] == ("First1", "Last1", "A@x.org", "22", "other", "N 1")
    assert got[4].email == " "

    written = {name: spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in
               ("guests", "bookings", "payments", "lost_found", "replaced_guests")}
    assert sorted(r.guest_id for r in written["bookings"].collect()) == [1, 1, 1, 1, 4, 77]
    assert sorted(r.guest_id for r in written["payments"].collect()) == [1, 1, 5]
    assert {r.id: r.linked_guest_id for r in written["lost_found"].collect()} == {1: 1, 2: None}
    assert sorted(map(tuple, written["replaced_guests"].collect())) == [(2, 1), (3, 1)]
    assert written["guests"].filter("id = 1").first().address == "Lane 3"
    again = merge_guests(t.override(**{n: df for n, df in written.items() if n != "replaced_guests"}), Output(f"{tmp_path}/again"))
    assert {r.guest_id: r.merged for r in again.collect()} == {1: 0, 4: 0, 5: 0}
