"""Small hand-built tables shaped like the stored ones, for tests."""

from __future__ import annotations

import datetime as dt

from voltbill.sources.tables import METER_READINGS_SCHEMA

PRICE_ROWS_SCHEMA = (
    "price_row_id bigint, import_id bigint, price_set string, imported_at timestamp_ntz, "
    "row_no bigint, date_text string, hour_text string, price_text string"
)
LOADED = dt.datetime(2024, 2, 10, 8, 0)


def meter_frame(spark, rows):
    """rows: (reading_id, batch, source, row_no, subscriber_id, name, date, hour, kwh)."""
    full = [(*r, None, None, None, LOADED) for r in rows]
    return spark.createDataFrame(full, METER_READINGS_SCHEMA)


def price_frame(spark, rows, price_set="p", import_id=1, imported_at=dt.datetime(2024, 1, 5)):
    """rows: (date_text, hour_text, price_text), in sheet order."""
    full = [(100 + i, import_id, price_set, imported_at, i + 1, d, h, p) for i, (d, h, p) in enumerate(rows)]
    return spark.createDataFrame(full, PRICE_ROWS_SCHEMA)
