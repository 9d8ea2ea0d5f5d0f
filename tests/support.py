"""Test data builders and result comparison helpers."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pandas.testing import assert_frame_equal
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.definitions import definition
from skyledger.schemas import TABLE_SCHEMAS

# Both stations are synthetic, as are all reports, pages and responses in these tests.
WEST, EAST = "QWEST", "QEAST"
STATIONS = [
    dict(
        station_id=WEST,
        alias="WEST",
        city="Peña Cove",
        office="QWO",
        series_ticker="TWEST",
        tz="America/Los_Angeles",
    ),
    dict(
        station_id=EAST,
        alias="EAST",
        city="Eastmoor",
        office="QEO",
        series_ticker="TEAST",
        tz="America/New_York",
    ),
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text: str) -> int:
    return int(parse_utc(text).timestamp())


def get_arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))


class DataFolder:
    """A directory of input tables. Each call to :meth:`add` appends one Parquet file."""

    def __init__(self, path: Path):
        self.path = path
        for name in TABLE_SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)
        self.add("stations", *STATIONS)

    def __str__(self) -> str:
        return str(self.path)

    def add(self, name: str, *rows: dict) -> None:
        self.add_table(name, pa.Table.from_pylist(list(rows), get_arrow_schema(name)))

    def add_table(self, name: str, table: pa.Table) -> None:
        table_dir = self.path / f"{name}.parquet"
        part_path = table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
        pq.write_table(table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(part_path)


def observation(
    at: str, temp_c: float | None, file_path: str | None = None, **overrides
) -> dict:
    row = dict(
        file_path=file_path or f"obs/{at}",
        rec_no=0,
        landed_at=parse_utc(at),
        icao_id=WEST,
    )
    return {**row, "obs_time": to_epoch_seconds(at), "temp_c": temp_c, **overrides}


def make_lake_file(path: str, body: str, at: str = "2026-03-23 20:00") -> dict:
    return dict(file_path=path, modified_at=parse_utc(at), body=body)


def snapshot(
    name: str, *lines: str, day: str = "2026-03-23", at: str = "2026-03-23 20:00"
) -> dict:
    return make_lake_file(
        f"raw/sensor/{WEST}/{day}/{name}.csv", "\n".join(["valid,temp_f", *lines]), at
    )


def make_sensor_reading(
    source_file: str, rec_no: int, at: str, temperature: float | None, **overrides
) -> dict:
    row = dict(
        source_file=source_file,
        rec_no=rec_no,
        published_at=parse_utc(at),
        station_id=WEST,
    )
    return {
        **row,
        "observation_time": to_epoch_seconds(at),
        "temperature": temperature,
        "units": "C",
        **overrides,
    }


def page(
    page_id: int,
    product: str,
    html: str | None,
    at: str = "2026-03-24 09:15",
    **overrides,
) -> dict:
    row = dict(
        page_id=page_id,
        fetched_at=parse_utc(at),
        product=product,
        source_key=WEST,
        version_no=1,
    )
    return {**row, "html": html, **overrides}


def make_climate_page(
    page_id: int, day: int, high: int | str, issued_at: str | None = None
) -> dict:
    """Build a climate report page for a day in March 2026, issued early the next day by default."""
    issued_at = issued_at or f"130 AM PDT TUE MAR {day + 1} 2026"
    summary = f"CLIMATE SUMMARY FOR MARCH {day} 2026"
    return page(
        page_id,
        "CLI",
        f"<pre>CLI\n{issued_at}\n{summary}\nTEMPERATURE (F)\nMAXIMUM  {high}</pre>",
    )


def contract(
    ticker: str | None,
    floor: float | None = None,
    cap: float | None = None,
    **overrides,
) -> dict:
    strike_type = "less" if floor is None else "greater" if cap is None else "between"
    row = dict(
        ticker=ticker,
        strike_type=strike_type,
        floor_strike=floor,
        cap_strike=cap,
        status="active",
    )
    return {**row, **overrides}


def make_market_fetch(
    fetch_id: int, at: str, day: str, *markets: dict, **overrides
) -> dict:
    row = dict(
        fetch_id=fetch_id,
        fetched_at=parse_utc(at),
        series_ticker="TWEST",
        markets=list(markets),
    )
    return {**row, "event_ticker": f"TWEST-{day}", **overrides}


def bar(ticker: str, at: str, bid: int | None, ask: int | None, **overrides) -> dict:
    row = dict(
        market_ticker=ticker, bar_ts=to_epoch_seconds(at), fetched_at=parse_utc(at)
    )
    return {**row, "yes_bid_cents": bid, "yes_ask_cents": ask, **overrides}


def flight(
    origin,
    destination,
    departure_time,
    arrival_time=None,
    delay=None,
    status="scheduled",
    code="Q1",
):
    def make_endpoint(airport, scheduled_time):
        return {
            "iata": airport,
            "scheduled": scheduled_time and f"2026-03-23T{scheduled_time}:00+00:00",
        }

    return {
        "flight_status": status,
        "departure": {**make_endpoint(origin, departure_time), "delay": delay},
        "arrival": make_endpoint(destination, arrival_time),
        "flight": {"icao": code},
    }


def make_flight_page(name, *flights, total=None):
    return {
        "file_path": f"raw/departures/{name}.json",
        "pagination": {"offset": 0, "total": total},
        "data": list(flights),
    }


def add_daily_rises(data, rises_c):
    """Add one day of observations per rise: 10 °C at 08:00 local, plus the rise at 14:00."""
    for day, rise_c in enumerate(rises_c, start=10):
        morning = f"2026-03-{day} 15:00"
        afternoon = f"2026-03-{day} 21:00"
        data.add(
            "observations",
            observation(morning, 10.0),
            observation(afternoon, 10.0 + rise_c),
        )


def metar(at: str, temp: float, **overrides) -> dict:
    row = dict(
        icaoId=WEST,
        obsTime=to_epoch_seconds(at),
        reportTime=parse_utc(at).isoformat(),
        temp=temp,
    )
    return {**row, **overrides}


def polled(poll_id: int, at: str, *records: dict, product: str = "metar") -> dict:
    row = dict(
        poll_id=poll_id, polled_at=parse_utc(at), station_id=WEST, request_url="u"
    )
    return {**row, "product": product, "body": json.dumps(records)}


def write_landing_file(root: Path, path: str, content: str | bytes) -> Path:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content if isinstance(content, bytes) else content.encode())
    return file


def corrupt_file(file: Path) -> None:
    """Corrupt a file, preserving its size and timestamps, so that tests can detect any read."""
    file_stat = file.stat()
    file.write_bytes(b"?" * file_stat.st_size)
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def run_in_subprocess(script: str, work_dir: Path, master: str = "local[2]") -> str:
    """Run ``script`` with its own ``spark`` session and no shared directory; return its stdout."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{work_dir}/tables",
    }
    preamble = "from skyledger.session import build_session\n"
    preamble += f"spark = build_session(master={master!r}, settings={settings})"
    process = subprocess.run(
        [sys.executable, "-c", f"{preamble}\nif True:{script}"],
        env={**os.environ, "SPARK_CONF_DIR": str(work_dir)},
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr
    return process.stdout.strip()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns).toDF(*[f"c{i}" for i in range(len(columns))])
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def connect_duckdb(data_dir: Path | DataFolder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(str(data_dir)) / f"{name}.parquet"
        files = (
            [str(file) for file in path.glob("*.parquet")]
            if path.is_dir()
            else [str(path)]
        )
        if files:
            connection.read_parquet(files).create_view(name)
        else:
            connection.register(name, get_arrow_schema(name).empty_table())
    return connection


def run_reference_sql(name: str, data_dir: Path | DataFolder) -> pa.Table:
    """Run the reference SQL for query ``name`` in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(definition(name)).to_arrow_table()


def assert_matches_reference_sql(
    df: DataFrame, name: str, data_dir: Path | DataFolder
) -> None:
    """Assert that ``df`` has the reference SQL's rows and types, with doubles equal to 9 places."""
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    actual = df.select(*expected.column_names).toArrow()
    for field in expected.schema:
        if not pa.types.is_timestamp(field.type):
            assert actual.schema.field(field.name).type == field.type, field.name
    fields = sorted(expected.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.cast(expected.schema).sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    assert_frame_equal(actual.to_pandas(), expected.to_pandas(), rtol=1e-12, atol=1e-9)
