"""Calendars and outside scores from landed records, worked by hand."""

import datetime as dt

from stocksight.operators import features

SCHEMA = (
    "record_id long, kind string, supplier_id string, sku_id string, country_code string, name string, status string, "
    "start_date date, end_date date, value double, auto_renewal boolean, updated_at timestamp"
)


def records(spark, *rows):
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    rows = [{"record_id": k, **row} for k, row in enumerate(rows)]
    rows.append(rows[0])  # landed twice
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMA)


def promotion(sku, start, end, value):
    return {"kind": "promotion", "sku_id": sku, "name": "sale", "start_date": start, "end_date": end, "value": value}


def june(day):
    return dt.date(2026, 6, day)


def test_promotions_and_holidays(spark):
    landed = records(
        spark,
        promotion("A", june(2), june(4), 10.0),
        promotion("A", june(3), june(5), 25.0),  # overlaps the first
        promotion("A", june(7), june(7), 50.0),  # empty
        promotion("A", june(8), None, None),  # open-ended, without a discount
        promotion("B", dt.date(2025, 1, 1), june(2), 5.0),  # longer than a bucket
        promotion("C", june(1), june(30), 90.0),  # no such days
        {"kind": "holiday", "country_code": "US", "name": "Day", "start_date": june(4)},
        {"kind": "holiday", "country_code": "DE", "name": "Tag", "start_date": june(4)},
    )
    promos, holidays = features.recorded_promotions(landed), features.recorded_holidays(landed)
    days = spark.createDataFrame([(s, june(d)) for s in "AB" for d in range(1, 10)] + [("A", june(1))], "sku_id string, date date")
    for bucket in (1, 4, 32):
        found = features.promo_flags(days, promos, holidays, bucket).collect()
        assert len(found) == 18
        assert {(r.sku_id, r.date.day): r.discount for r in found if r.promo_flag} == {
            ("A", 2): 10.0, ("A", 3): 25.0, ("A", 4): 25.0, ("A", 8): 0.0, ("A", 9): 0.0, ("B", 1): 5.0,
        }
        assert {r.date.day for r in found if r.holiday_flag} == {4}
    ahead = features.upcoming_signals(promos, holidays, june(4), 4).collect()
    assert sorted((r.sku_id, r.start_date.day) for r in ahead if r.signal == "promotion") == [("A", 3), ("C", 1)]
    assert sorted(r.country_code for r in ahead if r.signal == "holiday") == ["DE", "US"]
    assert {r.sku_id for r in features.upcoming_signals(promos, holidays, june(8), 90).collect()} == {"A", "C", None}
