"""Small input tables for the tests.

All data is synthetic, including the malformed dates, numbers and CSV lines.
"""

import datetime
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.sources.schemas import INPUT_SCHEMAS
from shelfpulse.sources.tables import table_path

SALES_SCHEMA = "store bigint, dept bigint, week_date date, weekly_sales double"

FIRST_FRIDAY = datetime.date(2021, 1, 1)
FEED_START = datetime.datetime(2023, 4, 1, tzinfo=datetime.UTC)
N_WEEKS = 116
LARGE_STORE_ID = 2**40
STORE_IDS = (-3, 1, 2, 3, 4, 5, LARGE_STORE_ID)

BAD_DATES = (
    None,
    "",
    "NA",
    "31/02/2022",
    "2022-06-17",
    " 08/04/2022",
    "8/4/22",
    "08/04/2022\n",
)
BAD_NUMBERS = (
    None,
    "NA",
    "",
    "NaN",
    "3d",
    "1,480.00",
    "1e999",
    "Infinity",
    "0x10",
    "٣",
    "-",
    ".",
)


def week(week_idx: int) -> datetime.date:
    """Return the Friday of the week with the given zero-based index."""
    return FIRST_FRIDAY + datetime.timedelta(weeks=week_idx)


def format_week_date(week_idx: int, *, padded: bool = True) -> str:
    """Format the Friday of the given week as day/month/year."""
    day = week(week_idx)
    return f"{day:%d/%m/%Y}" if padded else f"{day.day}/{day.month}/{day.year}"


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, StructType.fromDDL(schema)))


def values(spark: SparkSession, amounts: Iterable[float | None]) -> DataFrame:
    """Build a DataFrame with a single double column, ``x``."""
    return make_df(spark, "x double", [(amount,) for amount in amounts])


def make_series_rows(
    store: int, dept: int, amounts: Iterable[float | None]
) -> list[tuple]:
    """Build ``SALES_SCHEMA`` rows for one series over consecutive weeks."""
    return [
        (store, dept, week(week_idx), amount) for week_idx, amount in enumerate(amounts)
    ]


def write_tables(data_dir: Path, n_files: int = 1, **rows: Sequence[tuple]) -> str:
    """Write each input table round-robin across ``n_files`` files. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_idx in range(n_files):
            chunk = make_arrow_table(rows.get(name, ())[file_idx::n_files], schema)
            pq.write_table(chunk, table_dir / f"{file_idx}.parquet")
    return str(data_dir)


def _is_holiday(week_idx: int) -> bool:
    return week_idx % 13 == 7


def make_dirty_sales() -> list[tuple]:
    """Generate seasonal sales with data quality issues and a hot key with a third of the rows."""
    rng = random.Random(1)
    rows = []

    def add_row(
        store: int | None, dept: int | None, week_idx: int, amount: float | None
    ) -> None:
        is_holiday = rng.choices([_is_holiday(week_idx), True, None], [96, 2, 2])[0]
        rows.append(
            (
                store,
                dept,
                format_week_date(week_idx, padded=rng.random() > 0.1),
                amount,
                is_holiday,
            )
        )

    for store in STORE_IDS:
        for dept in rng.sample(range(1, 7), 4):
            level = rng.uniform(50, 50_000)
            noise = rng.uniform(0.02, 0.6)
            for week_idx in range(N_WEEKS):
                is_closed = store == 3 and 40 <= week_idx < 44
                if not is_closed and rng.random() > 0.04:
                    seasonality = 1 + 0.4 * math.sin(math.tau * week_idx / 52 + dept)
                    add_row(
                        store,
                        dept,
                        week_idx,
                        round(level * seasonality * rng.gauss(1, noise), 2),
                    )

    edge_case_series = {
        10: [0.1] * 60,
        11: [0.1, 0.2, -0.3] * 20,
        12: [-float(amount) for amount in range(1, 21)],
        13: [None] * 15,
        14: [5.0],
        15: [0.0] * 14,
        16: [1.0] * 11,
        17: [10.0] * 55 + [900_000.0, -700.0, 12.345],
    }
    for dept, amounts in edge_case_series.items():
        for store in (1, 99):
            for week_idx, amount in enumerate(amounts):
                add_row(store, dept, week_idx, amount)
    for week_idx in range(6):
        add_row(None, 1, week_idx, 7.5)
        add_row(2, None, week_idx, -7.5)
        add_row(None, None, 0, None)
    rows += [(2, 2, date_str, 3.25, False) for date_str in BAD_DATES * 2]
    rows += [
        (4, 20, date_str, 8.0, False)
        for date_str in ("30/12/2021", "31/12/1999", "1/1/2004")
    ]
    rows += rng.sample(rows, 60)
    for _ in range(len(rows) // 2):
        add_row(
            5,
            7,
            rng.randrange(N_WEEKS),
            rng.choice([100.0, round(rng.lognormvariate(5, 1), 2)]),
        )
    rng.shuffle(rows)
    return rows


def make_dirty_features() -> list[tuple]:
    """Generate features with malformed markdowns, missing weeks, revised rows and a hot key."""
    rng = random.Random(2)

    def make_markdown(week_idx: int) -> str | None:
        if week_idx < 30 or rng.random() < 0.6:
            return rng.choice(BAD_NUMBERS)
        return rng.choice(["{:.2f}", " {:.0f} ", "+{:.1f}", "{:.3E}"]).format(
            rng.uniform(0, 9000)
        )

    def make_row(
        store: int | None, week_idx: int, markdowns: tuple | None = None
    ) -> tuple:
        ranges = ((20, 90), (2, 4), (120, 130), (4, 9))
        temperature, fuel_price, cpi, unemployment = (
            None if rng.random() < 0.02 else round(rng.uniform(*bounds), 2)
            for bounds in ranges
        )
        markdowns = markdowns or tuple(make_markdown(week_idx) for _ in range(5))
        is_holiday = rng.choices([_is_holiday(week_idx), True, None], [94, 3, 3])[0]
        date_str = format_week_date(week_idx, padded=rng.random() > 0.2)
        return (
            store,
            date_str,
            temperature,
            fuel_price,
            *markdowns,
            cpi,
            unemployment,
            is_holiday,
        )

    rows = [
        make_row(s, n)
        for s in (*STORE_IDS, 77)
        for n in range(3, N_WEEKS + 8)
        if rng.random() > 0.03
    ]
    rows += [
        make_row(1, 0, ("0.1", "0.2", "-0.3", "NA", "0")),
        make_row(1, 1, ("5", "-10", "", "", ".5")),
    ]
    rows += [
        make_row(None, 5),
        *((2, date_str, *make_row(2, 5)[2:]) for date_str in BAD_DATES),
    ]
    rows += [make_row(rng.choice(STORE_IDS), rng.randrange(N_WEEKS)) for _ in range(25)]
    rows += rng.sample(rows, 20) + [make_row(2, 50), make_row(2, 50)] * 15
    rng.shuffle(rows)
    return rows


DIRTY_STORES = [
    (-3, "a", 40_000),
    (1, "A", 150_000),
    (2, "A ", 40_000),
    (3, None, 40_000),
    (4, "B", None),
    (5, "B", 91_000),
    (LARGE_STORE_ID, "Ä", 200_001),
    (77, "C", 10),
]


def make_dirty_reports() -> list[tuple]:
    """Generate new, late, tied, duplicate and invalid reports, a third of them for one key."""
    rng = random.Random(3)
    rows = []
    for report_id in rng.sample(range(1, 10_000), 600):
        issued_at = FEED_START + datetime.timedelta(hours=rng.randrange(0, 240, 3))
        store = rng.choice((*STORE_IDS, 8, None))
        dept = rng.choice((1, 2, 3, 14, 16, 30, None))
        date_str = format_week_date(
            rng.randrange(N_WEEKS - 14, N_WEEKS + 5), padded=rng.random() > 0.3
        )
        if rng.random() < 1 / 3:
            store = 5
            dept = 7
            date_str = format_week_date(N_WEEKS - 1)
        if rng.random() < 0.05:
            date_str = rng.choice(BAD_DATES)
        amount = rng.choices(
            [round(rng.uniform(-500, 60_000), 2), 0.0, None], [90, 5, 5]
        )[0]
        is_holiday = rng.choice((True, False, None))
        note = rng.choice((None, "recounted, née 再集計"))
        rows.append(
            (report_id, issued_at, store, dept, date_str, amount, is_holiday, note)
        )
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


FEATURES_HEADER = (
    "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,"
    "CPI,Unemployment,IsHoliday"
)

DIRTY_FILES = {
    "sales/plain + 100%.csv": [
        "Store,Dept,Date,Weekly_Sales,IsHoliday",
        "1,1,07/01/2022,10.5,FALSE",
        "1,1,07/01/2022,10.5,FALSE",
        " +1 ,2,7/1/2022, -1.2E+03 ,tRuE",
        "",
        "NA,,NA,,",
        "2,1,14/01/2022,5,true",
        "1,1,07/01/2022,10.5",
        "1,1,07/01/2022,10.5,FALSE,",
        '1,1,"07/01/2022,10.5,FALSE',
        "1.0,1,07/01/2022,1,FALSE",
        "1,9223372036854775808,07/01/2022,1,FALSE",
        "1,1,29/02/2023,1,FALSE",
        "1,1,07/01/2022,NaN,FALSE",
        "1,1,07/01/2022,1,yes",
        "Store,Dept,Date,Weekly_Sales,IsHoliday",
    ],
    "sales/région 2.csv": [
        '\N{BYTE ORDER MARK}"Remark","IsHoliday","Weekly_Sales","Date","Dept","Store",Remark',
        '"a, ""b""",false,"3.25","07/01/2022",3,1,',
        '"' + 'long, ""very"" ' * 3000 + '",false,"NA","",3,4398046511104,x',
    ],
    "sales/misspelt.csv": [
        "store,Dept,Date,Weekly_Sales,IsHoliday",
        "1,1,07/01/2022,1,FALSE",
    ],
    "sales/doubled.csv": [
        "Store,Dept,Dept,Date,Weekly_Sales,IsHoliday",
        "1,1,1,7/1/2022,1,FALSE",
    ],
    "sales/open quote.csv": ['"Store,Dept,Date,Weekly_Sales,IsHoliday'],
    "sales/header only.csv": ["Store,Dept,Date,Weekly_Sales,IsHoliday"],
    "features/week.csv": [
        FEATURES_HEADER,
        '1,7/1/2022,40.1,3.1,NaN,3d,"1,480.00",-5, 12 ,120.5,5.1,FALSE',
        "1,07/01/2022,41,3.1,NA,NA,NA,NA,NA,NA,,TRUE",
        "2,14/01/2022,cold,3.1,NA,NA,NA,NA,NA,120.5,5.1,FALSE",
        "NA,NA,1,1,1,1,1,1,1,1,1,FALSE",
    ],
    "stores/list.csv": [
        "Size,Type,Store",
        '9,"a, ""big"" one ",1',
        "8,B,1",
        "x,C,2",
        "7,NA,",
    ],
    "notes/other.csv": ["Store,Type,Size", "1,A,1"],
}


def make_dirty_csv_lines() -> list[tuple]:
    """Return the shuffled lines of ``DIRTY_FILES``, plus one file with a missing header."""
    rows = [
        (path, line_no, line)
        for path, lines in DIRTY_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows.append(("sales/headless.csv", 2, "1,1,07/01/2022,1,FALSE"))
    random.Random(4).shuffle(rows)
    return rows


def make_dirty_tables() -> dict[str, list[tuple]]:
    """Return the rows of all five input tables, keyed by name for :func:`write_tables`."""
    return {
        "dept_sales": make_dirty_sales(),
        "store_features": make_dirty_features(),
        "stores": DIRTY_STORES,
        "sales_reports": make_dirty_reports(),
        "csv_lines": make_dirty_csv_lines(),
    }
