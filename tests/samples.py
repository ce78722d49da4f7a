"""Small synthetic feeds and catalogue documents, with helpers to build test tables from them."""

import io
import json
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.schemas import STORED_SCHEMAS

MONDAY = date(2026, 6, 1)
WEDNESDAY = date(2026, 6, 3)

# A town with a tram, its replacement bus, an on-demand shuttle and a partly on-demand bus.
TOWN_FEED = {
    "agency.txt": "agency_id,agency_name,agency_lang\nAG,Ville Bus,fr-FR\n",
    "stops.txt": """stop_id,stop_name,stop_lat,stop_lon,parent_station
N:ST:1,GARE DE L'EST,48.8761,2.3581,
Q1,Quai 1,48.8762,2.3582,N:ST:1
Q2,Quai 2,48.8763,2.3583,N:ST:1
S2,avenue saint-rémy,48.9001,2.4001,
S3,Orphelin,48.9101,2.4101,GHOST
""",
    "routes.txt": """route_id,agency_id,route_short_name,route_long_name,route_type
TA,AG,A,tram nord,0
BA,AG,A,bus relais,3
OD,AG,,navette,715
B5,AG,5,ligne cinq,3
""",
    "calendar.txt": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20260101,20260601
OFF,1,1,1,1,1,0,0,20260101,20261231
""",
    "calendar_dates.txt": """service_id,date,exception_type
XTRA,20260601,1
OFF,20260601,1
OFF,20260601,2
OFF,20270101,2
""",
    "trips.txt": """trip_id,route_id,service_id
t1,TA,WK
t2,TA,XTRA
t3,TA,WK
t4,TA,OFF
t5,BA,WK
t6,OD,WK
t7,B5,WK
""",
    "stop_times.txt": """trip_id,stop_id,stop_sequence,arrival_time,pickup_type,drop_off_type
t1,Q1,1,07:00:00,0,0
t1,Q1,1,07:00:00,0,0
t1,S2,2,7:10:00,,
t1,S3,3,07:20:00,0,0
t2,Q1,1,08:59:59,0,1
t2,S2,2,09:00:00,0,0
t3,Q2,2,08:00:00,1,0
t4,Q1,1,07:30:00,0,0
t5,S2,1,07:15:00,0,0
t6,S2,1,07:45:00,2,2
t7,Q1,1,31:00:00,0,0
t7,S2,2,08:10:00,0,2
""",
}

# A second feed that duplicates the town's tram route, with fewer columns in a different order.
DUPLICATE_FEED = {
    "stops.txt": "stop_name,stop_id,stop_lon,stop_lat,Réseau-Zone\nAv. St Remy,X,2.4003,48.9003,3\n",
    "routes.txt": "route_id,route_short_name,route_type\nR,A,900\n",
    "calendar_dates.txt": "service_id,date,exception_type\nD,20260601,1\n",
    "trips.txt": "trip_id,route_id,service_id,shape_id\nt1,R,D,s\nt2,R,D,\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence,arrival_time\nt1,X,1,07:10:00\nt2,X,1,08:10:00\n",
}


def make_zip(
    files: dict[str, str | bytes | None], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive in memory, skipping files whose content is None."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files.items():
            if content is not None:
                archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def archive_row(
    archive_id: int, feed: str, content: bytes, day: date = MONDAY, **extra_fields
) -> dict:
    fetched_at = datetime(day.year, day.month, day.day, 2, 30)
    row = {
        "archive_id": archive_id,
        "dataset_id": feed,
        "date_extraction": day,
        "fetched_at": fetched_at,
    }
    return {**row, "content": content, **extra_fields}


def document(*resources: int | dict, **fields) -> dict:
    """Build a catalogue document. Each resource is either a dict of fields or a resource ID."""
    resource_dicts = [
        resource if isinstance(resource, dict) else {"id": resource}
        for resource in resources
    ]
    return {
        "resources": [{"format": "GTFS", **resource} for resource in resource_dicts],
        **fields,
    }


def document_row(doc_no: int, body: dict | str, day: date = MONDAY) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "doc_no": doc_no,
        "date_extraction": day,
        "fetched_at": datetime(2026, 6, 1),
        "body": text,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(STORED_SCHEMAS[name]))
    )


def stored(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named stored table."""
    return spark.createDataFrame(make_arrow_table(name, rows), STORED_SCHEMAS[name])


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow, so the rows go directly to the JVM without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_tables(path: Path, tables: dict[str, list[dict]]) -> str:
    """Write every stored table as Parquet and return the directory. Tables not in ``tables`` are written empty."""
    path.mkdir(exist_ok=True)
    for name in STORED_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)
