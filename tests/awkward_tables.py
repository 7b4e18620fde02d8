"""A small dataset covering the edge cases that can occur in the input tables.

All rows are synthetic, and the malformed CSV lines are intentional.
"""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortkit.sources.schemas import SCHEMAS, TEMPLATE, template_schema

CLASSES = ["f_to_26", "f_27_35", "f_36_up", "m_to_26", "m_27_35", "m_36_up"]
BIG_ID = "9123456789012345677"
BIG_APP = -9223372036854775807

# This local time does not exist in New York because it falls in the daylight saving time gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59)

_DELIVERED_FILES = {
    ("train", "plain.csv"): [
        "device_id,gender,age,group",
        "00417,F,31,f_27_35",
        "00417,F,31,f_27_35",
        "1e5,NaN,-128,",
        '"a,""b""",M,007,"NaN"',
        "5,M,128,m_36_up",
        "6,M, 31,m_27_35",
        "7,M,31.0,m_27_35",
        "8,M,+31,m_27_35",
        "9,M,,m_27_35",
        '10,M,"31\n",m_27_35',
        "11,M,３１,m_27_35",
        "",
        "12,M,31",
        "13,M,31,m_27_35,extra",
        '14,"M,31,m_27_35',
        '15,M",31,m_27_35',
        '16,"M"x,31,m_27_35',
        "17,M\n,31,m_27_35",
    ],
    ("train", "shuffled.csv"): [
        '\ufeff"age",batch,age,device_id',
        "20,1,99,x",
        "\ufeff21,1,99,y",
    ],
    ("train", "broken.csv"): ['device_id,"gender,age,group', "1,F,20,f_to_26"],
    ("brands", "plain.csv"): [
        "device_model,device_id,phone_brand",
        "new,2,ignored",
        "first,fresh,",
        "second,fresh,Late",
        "none,,NoId",
        "none,NaN,NoId",
        '"' + 'long "" ' * 3000 + '",07,Long',
    ],
    ("brands", "header_only.csv"): ["device_id, phone_brand,device_model"],
    ("events", "types.csv"): [
        "whole,huge,mixed,text,none,whole",
        "-9223372036854775808,9223372036854775808,1,1.,,x",
        "0009223372036854775807,1,-2.5E-3,2,NaN,y",
    ],
    ("events", "one_column.csv"): ["event_id", "", "3"],
    ("other", "plain.csv"): ["", "a", "a,b"],
}

ROWS = {
    "train_devices": [
        ("-7", "F", 22, "f_to_26", 10),
        ("2", "M", 35, "m_27_35", 5),
        ("3", None, 40, "f_36_up", 5),
        ("007", "F", 20, "f_to_26", 11),
        ("7", "F", 21, "f_to_26", 11),
        ("", "M", 30, "m_27_35", 2),
        ("both", "M", 31, "m_27_35", 40),
        ("10", "M", 33, "m_27_35", 41),
        ("11", "F", 25, "f_to_26", 42),
        ("12", "F", 24, "f_to_26", 43),
        ("13", "M", -128, "M_27_35", 44),
    ],
    "test_devices": [
        (BIG_ID, 3),
        ("5", 3),
        ("both", 1),
        ("NaN", 9),
        ("no phone", 20),
        ('q"\n,', 21),
    ],
    TEMPLATE: [
        (device, *[0.1667] * 6)
        for device in (BIG_ID, "both", "NaN", "no phone", 'q"\n,', "", "stranger")
    ],
    "device_brands": [
        (30, "-7", "zz", "x"),
        (1, "-7", "ab", "c"),
        (31, "-7", "zz", "x"),
        (29, "-7", "ab", "c"),
        (2, "2", "a", "bc"),
        (4, BIG_ID, "手机", "c"),
        (5, "5", "a", "C"),
        (6, "007", None, "c"),
        (7, "007", "filled later", "c"),
        (8, "7", "", "NaN"),
        (9, "", "-1", None),
        (10, "both", "a", "bc"),
        (11, "10", "😀", ' 5.5", \\ \r\n'),
        (12, "11", "Ｗ", "null"),
        (13, "12", "A", "x" * 5000),
        (14, "NaN", " a ", "a.b`c"),
        (15, "unlisted", "Aardvark", "\r"),
        (16, "13", "ab", "c"),
    ],
    "device_events": [
        (1, "-7", datetime(2024, 3, 7, 8, 48, 59, 999999), 0.0, 0.0),
        (16, "007", datetime(2024, 3, 7, 23, 59, 59), -1.5, 1e-300),
        (16, "007", datetime(2024, 3, 7, 23, 59, 59), -1.5, 1e-300),
        (2, "007", None, None, float("nan")),
        (3, "2", DST_GAP_TIMESTAMP, 0.1, 0.2),
        (4, BIG_ID, None, None, None),
        (5, "unknown sender", datetime(2024, 2, 29), 1.0, 2.0),
        (6, None, datetime(2024, 2, 29), 1.0, 2.0),
        (7, "7", datetime(2024, 3, 1), 1.0, 2.0),
        (8, "both", datetime(2024, 3, 1), 1.0, 2.0),
        (9, "", datetime(2024, 3, 1), 1.0, 2.0),
    ],
    "app_events": [
        (1, 10, 1, 0),
        (1, 10, 1, 0),
        (1, None, 1, 1),
        (16, 11, 1, 1),
        (16, 10, None, 2),
        (2, 11, 0, 1),
        (3, 11, 1, 1),
        (3, 12, 0, 0),
        (4, BIG_APP, 1, 1),
        (4, 10, 1, None),
        (6, 10, 1, 1),
        (7, None, 1, 1),
        (8, 13, 1, 1),
        (8, 11, 1, 0),
        (99, 10, 1, 1),
    ],
    "app_labels": [
        (10, 2),
        (10, 100),
        (11, 2),
        (11, 2),
        (13, None),
        (13, 7),
        (BIG_APP, 30),
        (50, 31),
    ],
    "label_categories": [
        (2, "puzzle", 1),
        (100, "Puzzle", 0),
        (30, None, None),
        (31, "", 1),
        (32, "NaN", 0),
    ],
    "csv_lines": [
        (100 * line_index + file_index, feed, file_name, line)
        for file_index, ((feed, file_name), lines) in enumerate(
            _DELIVERED_FILES.items()
        )
        for line_index, line in enumerate(lines)
    ],
}


def write_tables(folder: Path, **overrides: list[tuple]) -> str:
    """Write the tables as Parquet in reverse row order. `overrides` replaces the rows of the named tables."""
    schemas = SCHEMAS | {TEMPLATE: template_schema(CLASSES)}
    for name, rows in (ROWS | overrides).items():
        schema = to_arrow_schema(schemas[name])
        records = [dict(zip(schema.names, row)) for row in reversed(rows)]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
