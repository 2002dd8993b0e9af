"""From made-up raw workbooks to bills, and what a run stores."""

import pytest

from rows import meter_frame, price_frame
from voltbill.operators import settlement as S

SHEET = "source string, row_no bigint, cells array<string>, read_error string"


def sheets(spark, workbooks):
    rows = []
    for source, content in workbooks.items():
        if isinstance(content, str):
            rows.append((source, 0, None, content))
        else:
            rows.extend((source, i, cells, None) for i, cells in enumerate(content))
    return spark.createDataFrame(rows, SHEET)


METERS = {
    "mart.xlsx": [
        ["Sayaç dökümü"],
        ["ABONE NO", "Tarih", "saat ", "Aktif Çekiş", "Ünvan"],
        ["7", "01.03.2024", "0", "1000", "Fırın"],
        ["7", "01.03.2024", "1", "500,5", None],
        ["8", "01.03.2024 01:00", None, "2000", None],  # its hour stands in the date
        [None, "01.03.2024", "1", "9", None],
    ],
    "bozuk.xls": "not a workbook",
    "tarihsiz.xlsx": [["Abone No", "Saat", "Aktif Çekiş"], ["7", "1", "5"]],
}
PRICES = {
    "ptf.xlsx": [["Tarih", "Saat", "Ptf (TL/MWh) "], ["01.03.2024", "0", "100"], ["01.03.2024", "01:00", "200,50"], ["Ortalama", None, "150"]],
    "eksik.xlsx": [["Tarih", "Saat", "PTF (USD/MWh)"], ["01.03.2024", "0", "3"]],
}


def test_a_blank_unit_in_a_shared_file_has_consumed_nothing(spark):
    rows = [
        (1, "b", "f", 2, "7", None, "01.03.2024", "0", "5"), (2, "b", "f", 3, "8", None, "01.03.2024", "0", None),
        (3, "b", "g", 2, "9", None, "01.03.2024", "0", None),
    ]
    frame = S.settlement_frame(meter_frame(spark, rows), price_frame(spark, [("01.03.2024", "0", "100")]), "p")
    found = {r.subscriber_id: r.status for r in S.run_audit(frame).collect()}
    assert found == {"7": "ok", "8": "zero_consumption", "9": "no_consumption_column"}
